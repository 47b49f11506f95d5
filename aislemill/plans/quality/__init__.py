"""Data quality checks on the extracted records."""
