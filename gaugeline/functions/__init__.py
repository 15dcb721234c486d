"""Column expressions that use only Spark built-in functions, so no rows are serialized to Python."""
