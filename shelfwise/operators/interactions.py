"""User-item interactions: k-core filtering, the train/test split and the rating matrix."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.cluster import (
    run_in_parallel,
    materialize,
    materialize_with_metrics,
    release_materialized,
    scratch_scope,
    choose_num_partitions,
)
from shelfwise.functions.common import explode_structs, record
from shelfwise.functions.vectors import to_numpy
from shelfwise.operators.splits import TEST, TRAIN, random_split
from shelfwise.ordering import with_global_row_number
from shelfwise.settings import RecommenderSettings

INTERACTION_COLUMNS = ("row_no", "user_id", "item_id", "rating", "sentiment_label")
_ENTITY_TYPES = ("user", "item")
_NODE_COLUMNS = ("user_node", "item_node")
# Each k-core pass tracks nodes with at most this much slack (degree minus the required minimum).
# The first pass removes most rows. Later ones track few nodes, keeping each cascade step cheap.
_FIRST_WATCHED_SLACK, _LATER_WATCHED_SLACK = 12, 2
_LINKS_PER_TASK = (250_000, 1_000_000)
_BYTES_PER_NODE = 48
_MAX_BROADCAST_BYTES = 32 << 20


def _node(side: str) -> Column:
    """Build a node key, prefixed by entity type so that user and item ids cannot collide."""
    return F.concat(F.lit(side[0]), F.col(f"{side}_id"))


def _prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Iteratively prune one partition's edges and yield the nodes left with negative slack.

    Slack starts from global degrees and only local edge removals are subtracted, so it is
    never underestimated and no node in the k-core is pruned.
    """
    if not (buffered_batches := list(batches)):
        return
    pruned_nodes = _find_pruned_nodes(pa.Table.from_batches(buffered_batches))
    # An idle worker would otherwise retain the memory used for dictionary encoding.
    pa.default_memory_pool().release_unused()
    yield pa.record_batch({"node": pruned_nodes})


def _find_pruned_nodes(edges: pa.Table) -> pa.Array:
    # Dictionary-encode the ids without concatenating them. All result chunks share one dictionary.
    ids = pa.chunked_array(
        [chunk for node_col in _NODE_COLUMNS for chunk in edges[node_col].chunks]
    )
    encoded_chunks = ids.dictionary_encode().chunks
    nodes = encoded_chunks[-1].dictionary
    endpoints = np.concatenate(
        [to_numpy(chunk.indices) for chunk in encoded_chunks]
    ).reshape(2, -1)
    slack = np.zeros(len(nodes), np.int64)
    slack[endpoints] = [to_numpy(edges[f"{side}_slack"]) for side in _ENTITY_TYPES]
    while (prune_mask := (slack[endpoints] < 0).any(axis=0)).any():
        np.subtract.at(slack, endpoints[:, prune_mask], 1)
        endpoints = endpoints[:, ~prune_mask]
    return nodes.filter(slack < 0)


def _remove_nodes(
    rows: DataFrame, endpoints: list[Column], nodes: DataFrame
) -> DataFrame:
    for endpoint in endpoints:
        rows = rows.join(nodes, endpoint == F.col("node"), "left_anti")
    return rows


def _with_slack(edges: DataFrame, node_slack: DataFrame) -> DataFrame:
    for side in _ENTITY_TYPES:
        edges = edges.join(
            node_slack.toDF(f"{side}_node", f"{side}_slack"), f"{side}_node"
        )
    return edges


def _node_degrees(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.explode(F.array(*_NODE_COLUMNS)).alias("node"))
        .groupBy("node")
        .count()
    )


def _find_low_degree_ids(
    rows: DataFrame,
    candidates: DataFrame,
    most_links: int,
    join_hint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the `candidates` below the minimum degree, initially or after cascading removals.

    Removals only propagate along edges between two candidates, so there are no hot keys. Each
    iteration prunes as far as possible within each partition, then recomputes slack globally.
    Only the first step reads `rows`; later ones work on the remaining edges.
    """

    def find_nodes_to_prune(edges: DataFrame, node_slack: DataFrame) -> DataFrame:
        partitioned_df = _with_slack(edges, join_hint(node_slack)).repartition(
            num_partitions, "user_node"
        )
        locally_pruned_df = partitioned_df.mapInArrow(_prune_partition, "node string")
        return locally_pruned_df.union(node_slack.filter("slack < 0").select("node"))

    num_partitions = choose_num_partitions(
        rows.sparkSession, most_links, *_LINKS_PER_TASK
    )
    edges_df = rows.select(
        *(
            _node(side).alias(node_col)
            for side, node_col in zip(_ENTITY_TYPES, _NODE_COLUMNS)
        )
    )
    if num_partitions == 1:
        return find_nodes_to_prune(edges_df, candidates)

    edges_df = materialize(
        _with_slack(edges_df, join_hint(candidates)).select(*_NODE_COLUMNS)
    )
    # Each node's slack if all its edges to other candidates were removed.
    base_slack_df = materialize(
        candidates.join(_node_degrees(edges_df), "node", "left").select(
            "node", (F.col("slack") - F.zeroifnull("count")).alias("unlinked")
        )
    )
    slack_df, previous_pruned_count = candidates, -1
    while True:
        pruned_df = join_hint(find_nodes_to_prune(edges_df, slack_df))
        remaining_edges_df = materialize(
            _remove_nodes(edges_df, list(map(F.col, _NODE_COLUMNS)), pruned_df)
        )
        slack = (F.col("unlinked") + F.zeroifnull("count")).alias("slack")
        recomputed_df = base_slack_df.join(
            _node_degrees(remaining_edges_df), "node", "left"
        ).select("node", slack)
        next_slack_df, metrics = materialize_with_metrics(
            recomputed_df, short=F.count_if(F.col("slack") < 0)
        )
        release_materialized(edges_df)
        release_materialized(slack_df)
        edges_df = remaining_edges_df
        slack_df = next_slack_df
        if metrics["short"] == previous_pruned_count:
            return slack_df.filter("slack < 0").select("node")
        previous_pruned_count = metrics["short"]


def filter_k_core(
    reviews: DataFrame, min_user_reviews: int = 3, min_item_reviews: int = 3
) -> DataFrame:
    """Return the largest subset of reviews in which every user and item meets its minimum count.

    Removing a user can push an item below its minimum, and so on. Each pass computes all node
    degrees, resolves cascading removals among low-slack nodes, and only then filters the table.
    Iteration stops when no node is below its minimum.
    """
    core_df = materialize(reviews.select(*INTERACTION_COLUMNS))
    is_user = F.col("node").startswith("u")
    slack = F.col("slack")
    min_degree = F.when(is_user, min_user_reviews).otherwise(min_item_reviews)
    degree_sums = [
        F.sum(F.when(side_filter, slack + min_degree))
        for side_filter in (is_user, ~is_user)
    ]
    slack_threshold = _FIRST_WATCHED_SLACK
    while True:
        nodes_df = core_df.select(
            F.explode(F.array(*map(_node, _ENTITY_TYPES))).alias("node")
        )
        slack_df = nodes_df.groupBy("node").agg(
            (F.count("*") - min_degree).alias("slack")
        )
        with scratch_scope() as retain:
            candidates_df, metrics = materialize_with_metrics(
                slack_df.filter(slack <= slack_threshold),
                short_ids=F.count_if(slack < 0),
                most_links=F.least(*degree_sums),
                size=F.sum(F.octet_length("node") + _BYTES_PER_NODE),
            )
            if not metrics["short_ids"]:
                return core_df
            join_hint = (
                F.broadcast
                if metrics["size"] <= _MAX_BROADCAST_BYTES
                else lambda df: df
            )
            pruned_df = join_hint(
                _find_low_degree_ids(
                    core_df, candidates_df, metrics["most_links"], join_hint
                )
            )
            previous_df, core_df = core_df, retain(
                materialize(
                    _remove_nodes(core_df, [*map(_node, _ENTITY_TYPES)], pruned_df)
                )
            )
        release_materialized(previous_df)
        slack_threshold = _LATER_WATCHED_SLACK


def split_interactions(
    reviews: DataFrame, settings: RecommenderSettings = RecommenderSettings()
) -> DataFrame:
    """Filter reviews to their k-core and add data_split, either 'train' or 'test'."""
    core_df = filter_k_core(
        reviews, settings.min_user_reviews, settings.min_item_reviews
    )
    return random_split(core_df, settings.test_share, settings.seed)


def sum_ratings_by_pair(interactions: DataFrame) -> DataFrame:
    """Sum ratings per (user, item) pair, giving the non-empty entries of the rating matrix."""
    return interactions.groupBy("user_id", "item_id").agg(
        F.sum("rating").alias("rating_sum")
    )


def with_dense_index(ids: DataFrame, side: str) -> DataFrame:
    """Add a zero-based user_idx or item_idx, in id order, to a table with one row per id."""
    return with_global_row_number(ids, [f"{side}_id"], f"{side}_idx", start=0)


def build_id_indexes(rows: DataFrame) -> list[DataFrame]:
    """Build dense indexes for the users and the items in `rows`."""
    return run_in_parallel(
        rows.sparkSession,
        lambda: with_dense_index(rows.select("user_id").distinct(), "user"),
        lambda: with_dense_index(rows.select("item_id").distinct(), "item"),
    )


def rating_matrix(interactions: DataFrame) -> DataFrame:
    """Return the output of `sum_ratings_by_pair` with dense user and item indexes."""
    ratings_df = materialize(sum_ratings_by_pair(interactions))
    user_index_df, item_index_df = build_id_indexes(ratings_df)
    indexed_df = ratings_df.join(user_index_df, "user_id").join(
        item_index_df, "item_id"
    )
    return indexed_df.select("user_id", "item_id", "user_idx", "item_idx", "rating_sum")


def liked_items(interactions: DataFrame, min_rating: float = 4.0) -> DataFrame:
    """Return the distinct (user, item) pairs rated at least `min_rating`."""
    liked_df = interactions.filter(F.col("rating") >= min_rating)
    return liked_df.select("user_id", "item_id").distinct()


def liked_item_lists(liked_pairs: DataFrame) -> DataFrame:
    """Aggregate `liked_items` output into one sorted list per user, numbering users in id order.

    For reporting only: evaluation uses the pairs, so a user's items never have to fit in one row.
    """
    item_lists_df = liked_pairs.groupBy("user_id").agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.count("*").alias("relevant_count"),
    )
    numbered_df = with_global_row_number(item_lists_df, ["user_id"], "user_position")
    return numbered_df.select("user_id", "user_position", "item_ids", "relevant_count")


def cold_start_ids(interactions: DataFrame) -> DataFrame:
    """Count train and test rows per test-set user and item, flagging ids with no train rows as cold."""
    entity_ids = explode_structs(
        record(id_kind=side, id_value=F.col(f"{side}_id")) for side in _ENTITY_TYPES
    )
    counts_df = (
        interactions.select(entity_ids, "data_split")
        .groupBy("id_kind", "id_value")
        .agg(
            F.count_if(F.col("data_split") == TRAIN).alias("train_rows"),
            F.count_if(F.col("data_split") == TEST).alias("test_rows"),
        )
    )
    return counts_df.filter(counts_df.test_rows > 0).withColumn(
        "is_cold", counts_df.train_rows == 0
    )
