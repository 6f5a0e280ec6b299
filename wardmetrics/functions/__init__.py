"""Column expressions for the codes, dates and scores of hospital data."""
