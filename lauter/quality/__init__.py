"""Data quality checks and repairs for the directory's listings."""
