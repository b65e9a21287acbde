"""Column expressions composed of built-in Spark functions, for both batch and streaming queries."""
