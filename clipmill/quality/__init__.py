"""Data quality checks for keys, value constraints, payload drift and arrival order."""
