"""MinHash signatures over word shingles, and near-duplicate clustering with LSH banding.

Two signatures match at a position with probability equal to the Jaccard similarity of their
shingle sets. Texts that match on a whole band are candidate pairs, which are then verified by
exact Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.cluster import release_materialized
from shelfwise.llm import arrays
from shelfwise.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    merge_roots,
    spanning_edges,
    with_component_min_key,
)
from shelfwise.llm.frames import KEY, hint_shuffle_hash, select_keyed_texts, checkpoint

Batches = Iterable[pa.RecordBatch]

_CHUNK_BYTES = arrays.MEGABYTE // 2


@dataclass(frozen=True)
class MinHash:
    """A MinHash permutation family. The default bands give 99.8% recall at similarity 0.8.

    ASCII letters are lowercased. An empty text, or one with fewer than `shingle_words` words,
    produces a single shingle.
    """

    shingle_words: int = 5
    bands: int = 21
    band_rows: int = 6
    seed: int = 42

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit shingle hashes of each text as a ragged array."""
        words, offsets = arrays.split_words(pc.ascii_lower(texts))
        encoded = words.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        pad_lengths = np.maximum(self.shingle_words - np.diff(offsets), 0)
        padded = np.insert(
            word_hashes[encoded.indices.to_numpy()], offsets[1:].repeat(pad_lengths), 0
        )
        offsets = offsets + arrays.lengths_to_offsets(pad_lengths)

        counts = np.diff(offsets) - self.shingle_words + 1
        starts = arrays.concat_ranges(offsets[:-1], counts)
        hashes = np.zeros(len(starts), np.uint64)
        for shift in range(self.shingle_words):
            hashes = arrays.mix64(hashes + padded[starts + shift])
        return hashes, arrays.lengths_to_offsets(counts)

    def _minima(self, texts: pa.Array) -> np.ndarray:
        """Return the minimum universal hash, (a * x + b mod 2^64) div 2^32, per text and permutation."""
        hashes, offsets = self.shingles(texts)
        keys = hashes >> 32
        permuted = np.empty_like(hashes)
        shape = (self.bands * self.band_rows, 2)
        minima = []
        for a, b in np.random.default_rng(self.seed).integers(
            0, 2**64, shape, np.uint64
        ):
            np.add(np.multiply(keys, a, out=permuted), b, out=permuted)
            minima.append(np.minimum.reduceat(permuted, offsets[:-1]))
        return np.column_stack(minima) >> 32

    def _band_hashes(self, texts: pa.Array) -> np.ndarray:
        hashes = np.arange(self.bands, dtype=np.uint64) << 32
        for row in (
            self._minima(texts)
            .reshape(-1, self.bands, self.band_rows)
            .transpose(2, 0, 1)
        ):
            hashes = arrays.mix64(hashes + row)
        return hashes

    def signature(self, text: Column) -> Column:
        """Return the MinHash signature: one unsigned 32-bit minimum per permutation."""
        return _apply_matrix_udf(self._minima, text)

    def buckets(self, text: Column) -> Column:
        """Return the LSH bucket keys: one hash per band of the signature."""
        return _apply_matrix_udf(self._band_hashes, text)


def _apply_matrix_udf(matrix_fn, text: Column) -> Column:
    def compute_hash_lists(texts: pa.Array) -> pa.Array:
        matrix = matrix_fn(texts).view(np.int64)
        return arrays.to_lists(
            matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1]
        )

    @F.arrow_udf("array<bigint>")
    def minhash(texts: pa.Array) -> pa.Array:
        return arrays.map_chunks(compute_hash_lists, texts, _CHUNK_BYTES)

    return minhash(F.coalesce(text, F.lit("")))


def estimate_jaccard(signature: Column, other: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of matching signature positions."""
    matches = F.array_remove(
        F.zip_with(signature, other, lambda left, right: left == right), False
    )
    return F.size(matches) / F.size(signature)


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a string with eight hex digits per position."""
    digits = F.transform(signature, lambda value: F.lpad(F.hex(value), 8, "0"))
    return F.lower(F.array_join(digits, ""))


def _chunk_by_tile(batches: Batches) -> Iterator[pa.RecordBatch]:
    return arrays.chunk_by_group(batches, ["tile"], 256)


def _chunk_with_pivots(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split tiles into small chunks, repeating the pivot in each. Tiles must start with their pivot."""
    pivot = None
    for chunk in arrays.chunk_by_text_bytes(batches, _CHUNK_BYTES):
        if not chunk["probes"][0].as_py():
            chunk = pa.concat_batches([pivot, chunk])
        pivot = chunk.take(pc.indices_nonzero(chunk["probes"])[-1:])
        yield chunk


def _verify_tiles(
    hasher: MinHash, threshold: float, chunks: Batches
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with all texts in its tile by exact Jaccard and yield spanning edges."""
    for chunk in chunks:
        hashes, offsets = hasher.shingles(chunk["text"])
        num_shingles = len(hashes)
        pair_keys = np.sort(
            arrays.offsets_to_row_indices(offsets) * num_shingles
            + arrays.factorize(hashes)
        )
        rows, shingle_ids = np.divmod(
            pair_keys[arrays.run_offsets(pair_keys)[:-1]], num_shingles
        )
        offsets = arrays.run_offsets(rows)
        sizes = np.diff(offsets)
        tile_offsets = arrays.run_offsets(chunk["tile"].to_numpy())
        is_probe = chunk["probes"].to_numpy(zero_copy_only=False)

        roots = np.arange(len(sizes))
        last_probe = np.full(num_shingles, -1)
        for start, end in pairwise(tile_offsets):
            tile_shingles = shingle_ids[offsets[start] : offsets[end]]
            for probe in start + np.flatnonzero(is_probe[start:end]):
                last_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = probe
                is_shared = last_probe[tile_shingles] == probe
                intersection = arrays.row_sums(
                    is_shared, offsets[start : end + 1] - offsets[start]
                )
                jaccard = intersection / (
                    sizes[probe] + sizes[start:end] - intersection
                )
                matches = start + np.flatnonzero(jaccard >= threshold)
                merge_roots(roots, matches, np.full(len(matches), probe))
        yield spanning_edges(chunk["text_key"].to_numpy(), roots)


def _build_pivot_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Pair blocks of texts with their bucket's pivot, deduplicating pairs across bands.

    Block size and pivot replication both grow only with the square root of the bucket size.
    """
    bucket_size = F.max("size")
    num_blocks = F.ceil(F.least(bucket_size / block_size, F.sqrt(bucket_size))).alias(
        "blocks"
    )
    pairs = (
        members.filter("text_key != pivot").groupBy("text_key", "pivot").agg(num_blocks)
    )
    pair_members = F.stack(F.lit(2), "pivot", F.lit(True), "text_key", F.lit(False))
    tile = F.xxhash64("pivot", F.pmod("text_key", "blocks")).alias("tile")
    tiles = pairs.select(tile, pair_members.alias("member", "probes"))
    return tiles.toDF("tile", "text_key", "probes").distinct()


def _build_remaining_tiles(
    members: DataFrame, edges: DataFrame, block_size: int
) -> DataFrame:
    """Pair each block of texts not yet connected to their pivot with every block in its bucket."""
    components = connected_components(edges)
    non_pivots = checkpoint(
        members.filter("text_key != pivot AND size > 2")
        .join(components.toDF("text_key", "own"), "text_key", "left")
        .join(components.toDF("pivot", "pivots"), "pivot", "left")
        .select(
            "bucket", "text_key", F.expr("(own = pivots) IS NOT TRUE").alias("loose")
        )
    )
    release_materialized(components)
    unmatched_blocks = F.ceil(F.count_if("loose") / block_size)
    total_blocks = unmatched_blocks + F.ceil(F.count_if(~F.col("loose")) / block_size)
    unresolved_buckets = checkpoint(
        non_pivots.groupBy("bucket")
        .agg(unmatched_blocks.alias("loose_blocks"), total_blocks.alias("blocks"))
        .filter("loose_blocks > 0")
    )
    is_unmatched = F.col("loose")
    unmatched_blocks = F.col("loose_blocks")
    total_blocks = F.col("blocks")
    matched_block = unmatched_blocks + F.pmod(
        "text_key", total_blocks - unmatched_blocks
    )
    block = F.when(is_unmatched, F.pmod("text_key", unmatched_blocks)).otherwise(
        matched_block
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_unmatched, total_blocks).otherwise(unmatched_blocks) - 1
    )
    with_blocks = non_pivots.join(unresolved_buckets, "bucket").withColumn(
        "block", block
    )
    return with_blocks.withColumn("partner", F.explode(partner_blocks)).select(
        F.xxhash64("bucket", F.sort_array(F.array("block", "partner"))).alias("tile"),
        "text_key",
        (F.col("block") <= F.col("partner")).alias("probes"),
    )


def _get_bucket_members(banded: DataFrame) -> DataFrame:
    """Return the distinct texts of each bucket with more than one, plus its `size` and `pivot`."""
    distinct_texts = banded.select("text_key", "buckets").distinct()
    entries = distinct_texts.select("text_key", F.explode("buckets").alias("bucket"))
    candidate_buckets = checkpoint(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.min("text_key").alias("pivot"))
        .filter("size > 1")
    )
    return entries.join(hint_shuffle_hash(candidate_buckets), "bucket")


def _fetch_member_texts(
    texts: DataFrame, doc_keys: DataFrame, members: DataFrame
) -> DataFrame:
    """Fetch each member's text by a single `doc_id`, so exact duplicates do not skew the join."""
    representatives = doc_keys.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    join_key = F.xxhash64(*KEY).alias("route")
    member_keys = representatives.join(
        members.select("text_key").distinct(), "text_key"
    ).select(join_key)
    fetched = texts.select(join_key, "text_key", "text").join(
        hint_shuffle_hash(member_keys), "route", "left_semi"
    )
    return fetched.dropDuplicates(["route", "text_key"]).drop("route")


def find_near_duplicate_clusters(
    docs: DataFrame,
    hasher: MinHash = MinHash(),
    threshold: float = 0.8,
    block_size: int = 128,
) -> DataFrame:
    """Return each row's `KEY` and `class_id`, the minimum id reachable via verified candidate pairs.

    Identical texts count as one candidate. Each bucket is first compared with a single pivot,
    which resolves a group of near-duplicates in linear time. Texts still not connected to their
    pivot are then compared blockwise with their whole bucket, so no candidate edge is missed.
    `class_id` is null only if the cluster has no non-null id.
    """
    texts = select_keyed_texts(docs)
    banded = checkpoint(
        texts.select(*KEY, hasher.buckets(F.col("text")).alias("buckets"))
    )
    members = checkpoint(_get_bucket_members(banded))
    doc_keys = checkpoint(banded.select(*KEY))
    release_materialized(banded)
    candidates = checkpoint(_fetch_member_texts(texts, doc_keys, members))

    def find_verified_edges(
        tiles: DataFrame, chunk_fn: Callable[[Batches], Batches]
    ) -> DataFrame:
        def verify_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            return _verify_tiles(hasher, threshold, chunk_fn(batches))

        tile_texts = candidates.join(hint_shuffle_hash(tiles), "text_key")
        partitioned = tile_texts.repartition("tile").sortWithinPartitions(
            "tile", F.desc("probes")
        )
        return checkpoint(partitioned.mapInArrow(verify_partition, EDGE_SCHEMA))

    pivot_edges = find_verified_edges(
        _build_pivot_tiles(members, block_size), _chunk_with_pivots
    )
    remaining_edges = find_verified_edges(
        _build_remaining_tiles(members, pivot_edges, block_size), _chunk_by_tile
    )
    clusters = with_component_min_key(
        doc_keys, "text_key", pivot_edges.unionByName(remaining_edges)
    )
    for df in (members, candidates, pivot_edges, remaining_edges, doc_keys):
        release_materialized(df)
    return clusters.select(*KEY, F.col("first.doc_id").alias("class_id"))
