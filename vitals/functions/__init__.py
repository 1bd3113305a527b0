"""Column expressions: time parsing, week labels, unit conversion, number formatting."""
