"""Filter, clean and profile a new delivery of raw extracts."""
