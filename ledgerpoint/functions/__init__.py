"""Column expressions: text parsing and rendering, age bands, grid geometry,
seeded hashing.  All are built-in Spark expressions (no Python per row)."""
