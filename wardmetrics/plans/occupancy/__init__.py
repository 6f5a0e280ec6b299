"""Daily patient census and bed occupancy."""
