"""Column expressions: analysis arithmetic, raw text parsing and name normalisation."""
