"""Helpers shared by the tests."""

import json
import math
import tracemalloc
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb

from shelfwise.cluster import new_scratch_path
from shelfwise.sources.files import glob_paths
from shelfwise.sources.schemas import INPUT_TABLES

RAW_REVIEWS_SCHEMA = (
    "row_no bigint, item_id string, user_id string, rating string, review_text string,"
    " summary string, review_time string"
)
INTERACTIONS_SCHEMA = (
    "row_no bigint, user_id string, item_id string, rating float, sentiment_label int"
)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the input tables in data_dir and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                conn.sql(f"CREATE VIEW {name} AS FROM '{path}'")
        return conn.sql(sql).to_arrow_table()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (2, tuple(map(_sort_key, value)))
    if value is None or value != value:
        return (0, value is None)
    if isinstance(value, datetime):
        return (1, value.timestamp())
    return (1, round(value, 6) if isinstance(value, float) else value)


def _values_match(left, right, tolerance):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            _values_match(*pair, tolerance) for pair in pairs
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def to_sorted_rows(table):
    """Return the rows of a DataFrame, Arrow table or list as a sorted list of tuples."""
    if hasattr(table, "toArrow"):
        table = table.toArrow()
    if hasattr(table, "columns"):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(tuple, table), key=_sort_key)


def assert_rows_equal(actual, expected, tolerance=2e-9):
    """Assert that both inputs contain the same rows, ignoring order."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def measure_peak_memory(func):
    """Call func and return its result and the peak memory allocated by Python and NumPy, in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def corrupt_parquet_files(data_dir):
    """Corrupt every Parquet file under data_dir so that any scan of the data fails."""
    for part_file in Path(data_dir).rglob("*.parquet"):
        part_file.write_bytes(b"spoiled for a test")


def list_scratch_tables(spark):
    """Return this application's scratch table paths. Other applications may share its checkpoint directory."""
    app_dir, _, _ = new_scratch_path(spark, "table").rpartition("/")
    return set(glob_paths(spark, f"{app_dir}/table-*"))


@contextmanager
def configured(spark, settings):
    """Override Spark session settings for the duration of a block."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def force_multi_partition_shuffles(spark):
    """Disable AQE partition coalescing and auto broadcast joins so small inputs shuffle like large ones."""
    return configured(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )


def reported_models(project, report):
    """Return the model registry entries of a final report, in their stored order."""
    models_dir = Path(
        project.path("reported_models", report["model_registry"]["models_version"])
    )
    part_files = sorted(models_dir.glob("*.json"))
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
