"""Column expressions: date, timestamp and number parsing, text clean-up."""
