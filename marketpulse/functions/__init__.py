"""Column expressions: text cleaning, exact ratios and calendar helpers."""
