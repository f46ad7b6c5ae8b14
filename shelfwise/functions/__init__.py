"""Column expressions for both batch and streaming queries, and related helpers."""
