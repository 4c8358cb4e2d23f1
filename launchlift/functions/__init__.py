"""Column expressions: dates, rounding rules and label rules."""
