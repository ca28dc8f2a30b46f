"""Column expressions for exact money arithmetic, sort keys, and text parsing and cleaning."""
