"""Ranking and top-N selection that avoid sorting a whole table or group in a single task."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shelfwise.cluster import materialize_with_metrics

Order = Sequence[Column | str]

# monotonically_increasing_id() puts the row offset in this many low bits, below the partition id.
_COUNTER_BITS = 33
# Maximum number of sorted runs a single task may merge for a global top-N.
_MAX_MERGED_RUNS = 256
# Number of additional key bits resolved by each pass of a rank search.
_BITS_PER_PASS = 12


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so a skewed group shuffles few rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def _extract_row_offset(monotonic_id: Column) -> Column:
    return monotonic_id.bitwiseAND(2**_COUNTER_BITS - 1)


def top_n_rows(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the first `limit` rows of shuffled data, using a two-level merge for many partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if num_partitions > _MAX_MERGED_RUNS:
        df = (
            df.sortWithinPartitions(*order_by)
            .withColumn("_row", _extract_row_offset(F.monotonically_increasing_id()))
            .filter(F.col("_row") < limit)
            .drop("_row")
            .repartition(math.isqrt(num_partitions), *df.columns)
        )
    return df.orderBy(*order_by).limit(limit)


def with_bounded_row_number(
    df: DataFrame, asc_cols: Order, rank_col: str, start: int = 1
) -> DataFrame:
    """Add row numbers to a DataFrame of bounded size, such as the result of a limit."""
    keyed_row = F.struct(F.struct(*asc_cols), F.struct(*df.columns).alias("row"))
    sorted_rows = df.agg(F.sort_array(F.collect_list(keyed_row)).row.alias("rows"))
    numbered = sorted_rows.select(F.posexplode("rows"))
    return numbered.select("col.*", (numbered.pos + start).alias(rank_col))


def with_global_row_number(
    df: DataFrame, order_by: Order, rank_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers ordered by `order_by`, which must have no ties.

    Rows are range-partitioned, sorted and materialized, then offset by the row counts of preceding
    partitions. Materializing fixes the range boundaries, which Spark would otherwise resample.
    """
    monotonic_id = F.col("_slot")
    partition_id = F.shiftright(monotonic_id, _COUNTER_BITS).cast("int")
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized, metrics = materialize_with_metrics(
        sorted_df.withColumn("_slot", F.monotonically_increasing_id()),
        last=F.max(partition_id),
    )
    max_partition_id = metrics["last"] or 0
    sizes = (
        dict(materialized.groupBy(partition_id).count().collect())
        if max_partition_id
        else {}
    )
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max_partition_id)), initial=start
    )
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        partition_id
    ]
    return materialized.withColumn(
        rank_col, offset + _extract_row_offset(monotonic_id)
    ).drop("_slot")


@dataclass
class _RankSearch:
    """Search state for the row at `rank` among a group's `size` rows in a coarse key range."""

    group: Hashable
    rank: int
    size: int = 0
    low: int = 0
    high: int = 0

    def descend(self, buckets: list[Row]) -> None:
        for bucket in sorted(buckets, key=lambda bucket: bucket.low):
            if self.rank <= bucket.size:
                break
            self.rank -= bucket.size
        self.size, self.low, self.high = bucket.size, bucket.low, bucket.high


def _collect_histograms(
    keys: DataFrame, group_col: str, shift: Column
) -> dict[Hashable, list[Row]]:
    bucket = F.call_function("shiftright", "coarse", shift)
    buckets = keys.groupBy(F.col(group_col).alias("owner"), bucket).agg(
        F.count("*").alias("size"),
        F.min("coarse").alias("low"),
        F.max("coarse").alias("high"),
    )
    histograms = defaultdict(list)
    for row in buckets.collect():
        histograms[row.owner].append(row)
    return histograms


def _filter_to_search_ranges(keys: DataFrame, searches: list[_RankSearch]) -> DataFrame:
    """Return the rows in each search's range, with the search index in the `search` column."""
    matches = [
        F.when(
            (keys.group == search.group) & keys.coarse.between(search.low, search.high),
            index,
        )
        for index, search in enumerate(searches)
    ]
    return keys.withColumn("search", F.explode(F.array(*matches))).dropna(
        subset="search"
    )


def find_keys_at_ranks(
    df: DataFrame,
    group: Column,
    key: Column,
    coarse_key: Column,
    get_ranks: Callable[[int], Sequence[int]],
) -> dict[Hashable, list[Any]]:
    """Find the exact keys at the ranks `get_ranks(group_size)` for a small number of groups.

    Ranks are 1-based. `coarse_key` must be a nearly unique 64-bit integer that is non-decreasing
    in `key`. To avoid a large sort, each pass builds a histogram of `coarse_key` and narrows to
    the bucket containing the rank, until only a few thousand candidate keys remain.
    """
    keys = df.select(group.alias("group"), key.alias("key"), coarse_key.alias("coarse"))
    searches = []
    for group_value, buckets in _collect_histograms(
        keys, "group", F.lit(64 - _BITS_PER_PASS)
    ).items():
        for rank in get_ranks(sum(bucket.size for bucket in buckets)):
            searches.append(_RankSearch(group_value, rank))
            searches[-1].descend(buckets)

    while pending := [
        s for s in searches if s.size > 2**_BITS_PER_PASS and s.low < s.high
    ]:
        shifts = [
            max(0, (s.high - s.low).bit_length() - _BITS_PER_PASS) for s in pending
        ]
        shift = F.lit(shifts)[F.col("search")]
        for index, buckets in _collect_histograms(
            _filter_to_search_ranges(keys, pending), "search", shift
        ).items():
            pending[index].descend(buckets)

    candidates = _filter_to_search_ranges(keys, searches).collect() if searches else []
    keys_by_group = defaultdict(list)
    for index, search in enumerate(searches):
        sorted_keys = sorted(row.key for row in candidates if row.search == index)
        keys_by_group[search.group].append(sorted_keys[search.rank - 1])
    return dict(keys_by_group)
