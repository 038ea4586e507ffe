"""Column expressions built only from native Spark functions, so they run in generated code."""
