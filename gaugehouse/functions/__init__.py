"""Column expressions for timestamps, numbers, JSON strings and data quality rules."""
