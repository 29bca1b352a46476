"""Column expressions for parsing text, numbers and dates in tender records."""
