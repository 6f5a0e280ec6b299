"""Data sources: input tables, their schemas, code lists and delimited text deliveries."""
