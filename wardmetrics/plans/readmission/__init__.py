"""Analysis of readmissions within 30 days of an index stay."""
