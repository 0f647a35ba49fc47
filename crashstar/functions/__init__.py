"""Column expressions: keys, text parsing and slot arrays (as Spark SQL text)."""
