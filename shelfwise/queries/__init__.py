"""Predefined queries over a directory of input tables. Each takes (spark, data_dir).

Queries that run a job write to a new directory in the application's scratch space. To persist a
job's outputs, call it from `shelfwise.plans` or `shelfwise.streaming` with your own directory.
Modules ending in _sql contain DuckDB reference queries used to verify the results independently.
"""
