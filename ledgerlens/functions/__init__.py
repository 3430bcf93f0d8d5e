"""Column expressions for timestamps, monetary amounts, text parsing and row-level fraud signals."""
