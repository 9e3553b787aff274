"""Column expressions: pharmacy codes, join keys, fingerprints, holiday rules, exact ratios."""
