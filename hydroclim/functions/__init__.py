"""Column expressions: calendar, geography, periods and strict number parsing."""
