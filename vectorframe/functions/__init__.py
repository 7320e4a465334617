"""Column expressions: vector arithmetic and numeric cell parsing."""
