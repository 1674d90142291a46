"""Column expressions for parsing and formatting text, timestamps, JSON and CSV in chart records."""
