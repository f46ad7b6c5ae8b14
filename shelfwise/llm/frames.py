"""DataFrame helpers for document keys, checkpointing and cached Python worker state."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.cluster import materialize_with_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Composite key of id and text hash, which distinguishes documents with null or duplicate ids.
KEY = ("doc_id", "text_key")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit("")).alias("text")


def text_key(column: str = "text") -> Column:
    """Return a 64-bit hash of the text."""
    return F.xxhash64(text_or_empty(column)).alias("text_key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `KEY` columns and the text."""
    return docs.select(F.col("doc_id").cast("long"), text_key(), text_or_empty())


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a helper column name that does not collide with an existing column."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a build side that is smaller but still grows with the corpus.

    The build side is never broadcast, and the probe side is streamed instead of sorted.
    """
    return df.hint("shuffle_hash")


def join_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to `results` (at most one row per `KEY`), replacing conflicting columns."""
    result_cols = [name for name in results.columns if name not in KEY]
    same_id = F.col("doc.doc_id").eqNullSafe(F.col("result.doc_id"))
    same_text = text_key("doc.text") == F.col("result.text_key")
    left = docs.drop(*result_cols).alias("doc")
    right = hint_shuffle_hash(results).alias("result")
    joined = left.join(right, same_id & same_text, how)
    return joined.select("doc.*", *(f"result.{name}" for name in result_cols))


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Write `df` to the shared checkpoint directory; return the reloaded data and its row count.

    Shuffle files are cleaned up immediately, since nothing depends on them any more. A job with
    several corpus-wide shuffles therefore only needs enough disk space for its largest step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_with_count(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` using `checkpoint_with_count` and return only the DataFrame."""
    return checkpoint_with_count(df)[0]


class WorkerState[State]:
    """State that each Python worker builds once from broadcast data of a bounded size."""

    def __init__(
        self, spark: SparkSession, data: Any, build: Callable[[Any], State]
    ) -> None:
        self._shared = spark.sparkContext.broadcast({"data": data})
        self._build = build

    def get(self) -> State:
        """Return this worker's state, building it lazily. A restarted worker rebuilds it."""
        cache = self._shared.value
        if "state" not in cache:
            cache["state"] = self._build(cache["data"])
        return cache["state"]
