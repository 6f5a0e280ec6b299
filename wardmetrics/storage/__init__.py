"""Storage for job results: output tables, scratch space and progress tracking."""
