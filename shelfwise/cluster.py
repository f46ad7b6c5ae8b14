"""Utilities for Spark sessions, shared scratch storage and partition sizing."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.files import resolve_hadoop_path

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A single book or user can be a hot key, so always split skewed join partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The jobs reuse far more distinct plans than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression makes plan building five times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_lock = threading.Lock()
_scratch_dirs: dict[tuple[str, str], str] = {}
_scratch_tables: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_scratch_scope: ContextVar[list[DataFrame]] = ContextVar(
    "scratch tables of the current scope"
)


def session_builder(app_name: str = "shelfwise") -> SparkSession.Builder:
    """Return a session builder with the recommended config. Jobs also run on any other session."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_DEFAULTS)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    Falls back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    with _scratch_lock:
        checkpoint_dir = get_checkpoint_dir(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
        if cache_key not in _scratch_dirs:
            scratch_dir = f"{checkpoint_dir.rstrip('/')}/shelfwise-{uuid.uuid4().hex}"
            fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _scratch_dirs[cache_key] = scratch_dir
    return f"{_scratch_dirs[cache_key]}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, **options: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage with Parquet `options` and read it back.

    The result survives executor loss, has no lineage, and gives the optimizer accurate size stats.
    As a plain scan, it also lets AQE split skewed partitions of any table joined to it.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    frame.write.options(**options).parquet(path)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    _scratch_tables[materialized_df] = path
    _scratch_scope.get([]).append(materialized_df)
    return materialized_df


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with the named metrics observed during the write."""
    observation = Observation()
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(frame.observe(observation, *agg_exprs))
    return materialized_df, observation.get


def materialize_with_count(frame: DataFrame, **options: str) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(observation, F.count("*").alias("rows")), **options
    )
    return materialized_df, observation.get["rows"]


def release_materialized(frame: DataFrame) -> None:
    """Delete the scratch table backing a `materialize` result. No-op for other DataFrames."""
    scratch_path = _scratch_tables.pop(frame, None)
    if scratch_path is not None:
        fs, hadoop_path = resolve_hadoop_path(frame.sparkSession, scratch_path)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release all tables materialized in the block or decorated function on exit.

    Yields a function that retains a table by moving it to the enclosing scope.
    """
    outer_tables = _scratch_scope.get([])
    scope_tables = []

    def retain(table: DataFrame) -> DataFrame:
        scope_tables.remove(table)
        outer_tables.append(table)
        return table

    token = _scratch_scope.set(scope_tables)
    try:
        yield retain
    finally:
        _scratch_scope.reset(token)
        for table in scope_tables:
            release_materialized(table)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by `key` if it has fewer partitions than cores; otherwise skip the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, key)


def choose_num_partitions(
    spark: SparkSession, num_rows: int, min_rows: int, max_rows: int
) -> int:
    """Choose a partition count for `num_rows` rows.

    Uses up to one partition per core, aiming for at least `min_rows` in each, and adds more if
    needed to stay within `max_rows` per partition.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / min_rows)
    )
    return max(1, parallelism, math.ceil(num_rows / max_rows))


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        wrapped_actions = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
    return [future.result() for future in futures]
