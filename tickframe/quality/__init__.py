"""Data quality checks and repairs for tick data from any market."""
