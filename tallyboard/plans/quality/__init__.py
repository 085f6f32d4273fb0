"""Data quality checks for invalid and anomalous rows."""
