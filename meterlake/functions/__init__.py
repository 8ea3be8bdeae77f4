"""Column expressions: parsing, calendar labels, energy formulas and rounding."""
