"""Data quality checks for invalid, duplicate and late readings."""
