"""Column expressions for money, months and report text."""
