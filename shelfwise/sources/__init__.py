"""Readers, writers and table storage. Paths may use any file system accessible to Spark."""
