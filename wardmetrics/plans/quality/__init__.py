"""Data quality checks for the discharge files and their record linkage."""
