"""Column expressions for log fields, timestamps, URLs and host names."""
