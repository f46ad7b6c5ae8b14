"""Count keys, such as words or byte n-grams, across a corpus and look them up per document.

The key table grows with the corpus, so only a bounded number of its most frequent keys are
broadcast. This resolves most lookups locally and removes hot keys from the join that handles
the remaining keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.cluster import release_materialized
from shelfwise.llm import arrays
from shelfwise.llm.frames import (
    KEY,
    WorkerState,
    select_keyed_texts,
    checkpoint,
    text_or_empty,
)

# Converts texts into a ragged array of keys, which are either positive integers or binary values.
KeyExtractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

_CHUNK_BYTES = 4 * arrays.MEGABYTE
_MAX_BROADCAST_KEY_BYTES = 48
_SLOT_BITS = 22
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def _value_counts(keys: pa.Array) -> list:
    if pa.types.is_integer(keys.type):
        return list(np.unique(keys.to_numpy(), return_counts=True))
    return pc.value_counts(keys).flatten()


def count_keys(docs: DataFrame, extract_keys: KeyExtractor, key_type: str) -> DataFrame:
    """Return a checkpointed table with the `count` of each `key` across all texts."""

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunk_by_text_bytes(batches, _CHUNK_BYTES):
            yield pa.record_batch(
                _value_counts(extract_keys(chunk["text"])[0]), ["key", "count"]
            )

    counts = docs.select(text_or_empty()).mapInArrow(
        compute_partial_counts, f"key {key_type}, count bigint"
    )
    return checkpoint(counts.groupBy("key").agg(F.sum("count").alias("count")))


def _collect_frequent_keys(table: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` of the most frequent short keys, selected using a count histogram."""
    short_keys = table.filter(F.length("key") <= _MAX_BROADCAST_KEY_BYTES)
    count_bucket = F.floor(4 * F.log2("count"))
    min_bucket, cumulative_keys = float("inf"), 0
    for bucket, n_keys in sorted(
        short_keys.groupBy(count_bucket).count().collect(), reverse=True
    ):
        if (cumulative_keys := cumulative_keys + n_keys) <= limit:
            min_bucket = bucket
    frequent_keys = (
        short_keys.filter(count_bucket >= min_bucket)
        .select("key", "value", "count")
        .toArrow()
    )
    return (
        frequent_keys.sort_by([("count", "descending")])
        .drop_columns("count")
        .combine_chunks()
    )


class _BinaryKeyLookup:
    """Lookup table for binary keys, ordered by descending frequency."""

    # Arrow rehashes all keys for each chunk, so use large chunks to amortize the cost.
    chunk_bytes = _CHUNK_BYTES

    def __init__(self, table: pa.Table) -> None:
        self._keys = table["key"]
        # Missing keys have index -1, which selects the appended zero.
        self.values = np.append(table["value"], 0.0)

    def places(self, keys: pa.Array) -> np.ndarray:
        return pc.index_in(keys, value_set=self._keys).fill_null(-1).to_numpy()


class _NumericKeyLookup(_BinaryKeyLookup):
    """Lookup table for positive integer keys.

    Each hash slot points to its most frequent key; other keys fall back to binary search.
    """

    chunk_bytes = arrays.MEGABYTE // 4

    def __init__(self, table: pa.Table) -> None:
        super().__init__(table)
        self._keys = np.append(table["key"], -1)
        self._ascending = np.argsort(self._keys)
        self._sorted_keys = self._keys[self._ascending]
        self._by_slot = np.zeros(2**_SLOT_BITS, np.int32)
        slots, first_indices = np.unique(self._slots(self._keys), return_index=True)
        self._by_slot[slots] = first_indices

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _GOLDEN_RATIO >> 64 - _SLOT_BITS).view(np.int64)

    def places(self, keys: pa.Array) -> np.ndarray:
        query_keys = keys.to_numpy()
        indices = self._by_slot[self._slots(query_keys)].astype(np.intp)
        misses = np.flatnonzero(self._keys[indices] != query_keys)
        candidates = self._ascending[
            np.searchsorted(self._sorted_keys, query_keys[misses], "right") - 1
        ]
        indices[misses] = np.where(
            self._keys[candidates] == query_keys[misses], candidates, -1
        )
        return indices


def sum_key_values(
    docs: DataFrame, extract_keys: KeyExtractor, table: DataFrame, max_broadcast: int
) -> DataFrame:
    """Sum the values of each text's keys, using a checkpointed table of `key`, `count` and `value`.

    Returns a checkpointed table with the `KEY`, a unique `row` id, `n_keys`, the `total` of matched
    values, and the `unseen` keys. `max_broadcast` affects only performance.
    """
    key_type = table.schema["key"].dataType.simpleString()
    lookup_cls = _NumericKeyLookup if key_type == "bigint" else _BinaryKeyLookup
    broadcast_lookup = WorkerState(
        docs.sparkSession, _collect_frequent_keys(table, max_broadcast), lookup_cls
    )

    def look_up_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunk_by_text_bytes(batches, lookup_cls.chunk_bytes):
            keys, offsets = extract_keys(chunk["text"])
            indices = broadcast_lookup.get().places(keys)
            misses = np.flatnonzero(indices < 0)
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in KEY},
                    "n_keys": np.diff(offsets),
                    "total": arrays.row_sums(
                        broadcast_lookup.get().values[indices], offsets
                    ),
                    "rare": arrays.to_lists(
                        keys.take(misses), np.searchsorted(misses, offsets)
                    ),
                }
            )

    schema = (
        f"doc_id long, text_key long, n_keys long, total double, rare array<{key_type}>"
    )
    lookup_results = select_keyed_texts(docs).mapInArrow(look_up_keys, schema)
    partial_totals = checkpoint(
        lookup_results.withColumn("row", F.monotonically_increasing_id())
    )
    rare_totals = (
        partial_totals.select("row", F.explode("rare").alias("key"))
        .join(table, "key", "left")
        .groupBy("row")
        .agg(
            F.sum("value").alias("rare_total"),
            F.collect_list(F.when(F.isnull("value"), F.col("key"))).alias("unseen"),
        )
    )
    total = (F.col("total") + F.zeroifnull("rare_total")).alias("total")
    unseen = F.coalesce("unseen", F.array()).alias("unseen")
    totals = checkpoint(
        partial_totals.join(rare_totals, "row", "left").select(
            *KEY, "row", "n_keys", total, unseen
        )
    )
    release_materialized(partial_totals)
    return totals
