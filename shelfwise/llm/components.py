"""Connected components of a graph with 64-bit integer node ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.cluster import release_materialized, scratch_scope
from shelfwise.llm.arrays import mix64
from shelfwise.llm.frames import checkpoint, checkpoint_with_count

EDGE_SCHEMA = "left bigint, right bigint"


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into `roots` in place, mapping each index to the smallest in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def spanning_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return node-to-root edges: fewer edges than nodes, regardless of how many pairs matched."""
    non_root = nodes != nodes[roots]
    return pa.record_batch({"left": nodes[non_root], "right": nodes[roots[non_root]]})


def _local_labels(
    seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each node the minimum random label in its connected component within the batch."""
    for batch in batches:
        endpoints = np.concatenate(
            [batch["left"].to_numpy(), batch["right"].to_numpy()]
        )
        random_labels = mix64(endpoints + seed).view(np.int64)
        labels, first_indices, inverse = np.unique(
            random_labels, return_index=True, return_inverse=True
        )
        roots = np.arange(len(labels))
        merge_roots(roots, *np.split(inverse, 2))
        yield pa.record_batch(
            {"node": endpoints[first_indices], "label": labels[roots]}
        )


def _contract_graph(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield a checkpointed `node` to `label` mapping per pass. Labels are the next pass's nodes."""
    for seed in count():
        candidate_labels = edges.mapInArrow(
            partial(_local_labels, seed), "node long, label long"
        )
        labels = checkpoint(
            candidate_labels.groupBy("node").agg(F.min("label").alias("label"))
        )
        yield labels
        relabeled = edges.join(labels.toDF("left", "a"), "left")
        relabeled = relabeled.join(labels.toDF("right", "b"), "right")
        contracted_edges = relabeled.filter("a != b").select(
            F.least("a", "b"), F.greatest("a", "b")
        )
        edges, edge_count = checkpoint_with_count(
            contracted_edges.toDF("left", "right").distinct()
        )
        if not edge_count:
            return


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in checkpointed `edges` to an opaque `component`, and checkpoint the result.

    Each pass assigns random labels, merges every node into the minimum label in its neighborhood,
    and keeps only edges between different labels. Each pass removes a constant fraction of nodes,
    so the number of passes is logarithmic in the size of the largest component. High-degree nodes
    are pre-aggregated and joined against checkpointed tables, so AQE can split skewed partitions.
    """
    with scratch_scope() as keep:
        first_labels, *later_labels = _contract_graph(edges)
        # Labels are unique only within a pass, so a component id is its final label and that pass.
        resolved = first_labels.withColumn("depth", F.lit(0))
        for depth, labels in enumerate(later_labels):
            label_map = labels.toDF("label", "next").withColumn("depth", F.lit(depth))
            resolved = resolved.join(label_map, ["label", "depth"], "left").select(
                "node",
                F.coalesce("next", "label").alias("label"),
                (F.col("depth") + F.col("next").isNotNull().cast("int")).alias("depth"),
            )
        return keep(
            checkpoint(
                resolved.select("node", F.struct("depth", "label").alias("component"))
            )
        )


def with_component_min_key(
    members: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add `first`, the minimum `KEY` in each row's component, to checkpointed `members`.

    Rows with the same `node_col` value always share a component. Null ids sort last.
    """
    components = connected_components(edges)
    singleton_component = F.struct(
        F.lit(-1).alias("depth"), F.col(node_col).alias("label")
    )
    joined = members.join(components.toDF(node_col, "component"), node_col, "left")
    labeled = checkpoint(
        joined.withColumn("component", F.coalesce("component", singleton_component))
    )
    release_materialized(components)
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    min_keys = checkpoint(
        labeled.groupBy("component").agg(F.min(sort_key).alias("first"))
    )
    return labeled.join(min_keys, "component").drop("component")
