"""Column expressions for text parsing, date parts, categories and log fields."""
