"""Column expressions for strict JSON parsing, type conversion and settlement periods."""
