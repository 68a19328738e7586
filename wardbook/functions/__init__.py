"""Column expressions: reporting periods, exact arithmetic, text and CSV records."""
