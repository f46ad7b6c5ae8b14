"""A static byte-level language model using prediction by partial matching (PPM).

Each byte is predicted from the longest context in which it occurred during training. Every longer
context in the model adds an escape cost, estimated by method D: a byte seen c times has weight
2c - 1, and the escape weight is the number of distinct bytes. After an escape, the bytes seen in
the longer context are excluded. The empty context backs off to a uniform distribution over the
remaining bytes.

The trie is stored as two DataFrames. A node is encoded as an integer: a sentinel 1 bit followed by
its bytes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.cluster import release_materialized
from shelfwise.llm import arrays
from shelfwise.llm.frames import KEY, checkpoint
from shelfwise.llm.key_tables import count_keys, sum_key_values

# Marks the start and end of each text. Whitespace is normalized to spaces, so no text contains it.
_BOUNDARY_BYTE = ord("\n")
_ALPHABET_SIZE = 256
_ROOT = 1
_MAX_ORDER = 6


def _max_order_nodes(order: int, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the full-context node for every byte of each text, including the end symbol."""
    data, offsets = arrays.to_bytes(arrays.normalize_words(texts))
    terminated = np.insert(data, offsets[1:], _BOUNDARY_BYTE)
    offsets = offsets + np.arange(len(offsets))
    last_eight_bytes = np.ndarray(
        len(terminated), ">i8", np.pad(terminated, (7, 0)), strides=1
    )
    sentinel_bit = 1 << 8 * (order + 1)
    nodes = last_eight_bytes & (sentinel_bit - 1)
    nodes |= sentinel_bit

    boundary_node = sentinel_bit | int.from_bytes(bytes([_BOUNDARY_BYTE]) * (order + 1))
    for position in range(order):
        indices = (offsets[:-1] + position)[np.diff(offsets) > position]
        text_mask = (1 << 8 * (position + 1)) - 1
        nodes[indices] = nodes[indices] & text_mask | boundary_node & ~text_mask
    return pa.array(nodes), offsets


def _suffix_node(node: Column, length: Column) -> Column:
    """Return the node that encodes the last `length` bytes of `node`."""
    sentinel_bit = F.call_function("shiftleft", F.lit(1).cast("long"), 8 * length)
    return node.bitwiseAND(sentinel_bit - 1).bitwiseOR(sentinel_bit)


def _explode_suffixes(keys: DataFrame, order: int) -> DataFrame:
    """Explode each `key` into one row per suffix `length`, with the suffix's `node` and `context`."""
    return (
        keys.withColumn("length", F.explode(F.sequence(F.lit(1), F.lit(order + 1))))
        .withColumn("node", _suffix_node(F.col("key"), F.col("length")))
        .withColumn("context", F.shiftright("node", 8))
    )


@dataclass(frozen=True)
class PartialMatchModel:
    """A PPM model with log10 probabilities for the last byte per `node` and the escape per `context`.

    Escape values include the renormalization for bytes excluded from the next shorter context.
    """

    order: int
    nodes: DataFrame
    escapes: DataFrame

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 5) -> PartialMatchModel:
        """Fit the model by counting contexts of up to `order` bytes in all rows, including duplicates.

        Each text is modelled as its ASCII-lowercased words joined by spaces, plus one end symbol.
        """
        if not 0 <= order <= _MAX_ORDER:
            raise ValueError(f"order must be between 0 and {_MAX_ORDER}")
        max_order_counts = count_keys(docs, partial(_max_order_nodes, order), "bigint")
        counts = checkpoint(
            _explode_suffixes(max_order_counts, order)
            .groupBy("node", "context", "length")
            .agg(F.sum("count").alias("count"))
        )
        weight = 2 * F.col("count") - 1
        exclusion_weights = counts.select(
            F.col("node").alias("shorter"), weight.alias("excluded")
        )
        contexts = checkpoint(
            counts.withColumn(
                "shorter", _suffix_node(F.col("node"), F.col("length") - 1)
            )
            .join(exclusion_weights, "shorter", "left")
            .groupBy("context", (F.col("length") - 1).alias("order"))
            .agg(
                (2 * F.sum("count")).alias("total"),
                F.count("*").alias("distinct"),
                F.sum(F.coalesce("excluded", F.lit(1))).alias("excluded"),
            )
        )
        nodes = checkpoint(
            counts.join(contexts, "context").select(
                "node",
                "length",
                "count",
                F.log10(weight / F.col("total")).alias("value"),
            )
        )
        totals = contexts.select(
            F.col("context").alias("shorter"), F.col("total").alias("below")
        )
        backoff_context = F.when(
            F.col("context") != _ROOT,
            _suffix_node(F.col("context"), F.col("order") - 1),
        )
        backoff_total = F.coalesce("below", F.lit(_ALPHABET_SIZE))
        escape = (
            F.col("distinct")
            / F.col("total")
            * backoff_total
            / (backoff_total - F.col("excluded"))
        )
        escapes = checkpoint(
            contexts.withColumn("shorter", backoff_context)
            .join(totals, "shorter", "left")
            .select("context", F.log10(escape).alias("escape"))
        )
        for df in (max_order_counts, counts, contexts):
            release_materialized(df)
        return cls(order, nodes, escapes)

    def score(self, docs: DataFrame, max_broadcast: int = 1_500_000) -> DataFrame:
        """Return each row's `KEY`, `n_symbols`, `score` (log10 probability) and `bits_per_symbol`.

        An empty text consists of only the end symbol. A model fitted on no texts scores 8 bits per
        symbol.
        """
        leaf_nodes = self.nodes.filter(
            F.col("length") == self.order + 1
        ).withColumnRenamed("node", "key")
        doc_totals = sum_key_values(
            docs, partial(_max_order_nodes, self.order), leaf_nodes, max_broadcast
        )
        unseen = doc_totals.select("row", F.posexplode("unseen").alias("place", "key"))
        escape_sum = F.zeroifnull(F.sum(F.when(F.isnull("value"), F.col("escape"))))
        longest_match = F.max_by("value", F.when(F.isnotnull("value"), F.col("length")))
        backoff_scores = (
            _explode_suffixes(unseen, self.order)
            .join(self.nodes.select("node", "value"), "node", "left")
            .join(self.escapes, "context", "left")
            .groupBy("row", "place")
            .agg(
                (
                    escape_sum
                    + F.coalesce(longest_match, F.lit(-math.log10(_ALPHABET_SIZE)))
                ).alias("cost")
            )
            .groupBy("row")
            .agg(F.sum("cost").alias("escaped"))
        )
        score = F.col("total") + F.zeroifnull("escaped")
        return doc_totals.join(backoff_scores, "row", "left").select(
            *KEY,
            F.col("n_keys").alias("n_symbols"),
            score.alias("score"),
            (-score * math.log2(10) / F.col("n_keys")).alias("bits_per_symbol"),
        )
