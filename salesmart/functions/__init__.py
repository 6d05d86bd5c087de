"""Column expressions: scalar rules, guarded ratios and exact money sums."""
