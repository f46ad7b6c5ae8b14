"""SimHash near-duplicate detection using the pigeonring principle.

Split the bits into a ring of m segments. If two fingerprints differ in at most d bits, the ring has
a start from which every chain of l segments differs in at most l * d / m bits (Qin and Xiao, 2018).
With m = d + 1 the first segment matches exactly, so it serves as the bucket key, and longer chains
prune candidate pairs before the full Hamming distance is computed.

Members of a bucket can differ only in the bits outside its key. An oversized bucket is therefore
split recursively with a new ring over those bits, without losing any edges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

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
    merge_roots,
    spanning_edges,
    with_component_min_key,
)
from shelfwise.llm.frames import KEY, join_results, checkpoint, text_key, text_or_empty

_SEED = 42
_ALL_BITS = -1
# Bucket key: the ring's bitmask, the segment where chains start, and the bits all members share.
_BUCKET_KEY = ("ring", "start", "shared")
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of each text as a ragged array."""
    words, word_offsets = arrays.split_words(pc.ascii_lower(texts))
    all_words = arrays.to_lists(words, np.array([0, len(words)]))
    joined = (
        pc.binary_join(all_words, pa.scalar(" ", words.type))[0]
        .as_buffer()
        .to_pybytes()
    )
    word_starts = arrays.lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)

    n_words = np.diff(word_offsets)
    widths = np.minimum(n_words, shingle_words)
    counts = np.where(n_words > 0, n_words - widths + 1, 0)
    first_word = arrays.concat_ranges(word_offsets[:-1], counts)
    starts = word_starts[first_word]
    ends = word_starts[first_word + np.repeat(widths, counts)] - 1
    shingles = map(joined.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(first_word)
    )
    return hashes, arrays.lengths_to_offsets(counts)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    hashes, offsets = _shingle_hashes(texts, shingle_words)
    bin_offsets = 256 * arrays.offsets_to_row_indices(offsets)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its XXH64 word shingle hashes.

    ASCII letters are lowercased first. A text with fewer than `shingle_words` words is a single
    shingle, and a text with no words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return arrays.map_chunks(
            partial(_compute_fingerprints, shingle_words), texts, arrays.MEGABYTE
        )

    return simhash(F.coalesce(text, F.lit("")))


def _segment_masks(ring: int, n_segments: int) -> list[int]:
    """Split the set bits of `ring` into `n_segments` signed 64-bit masks of nearly equal size."""
    bits = np.left_shift(1, np.arange(64, dtype=np.int64))
    return [
        int(segment.sum())
        for segment in np.array_split(bits[bits & ring != 0], n_segments)
    ]


def _assign_buckets(
    fingerprints: DataFrame, rings: list[int], max_distance: int
) -> DataFrame:
    """Assign each fingerprint to one bucket per segment of its `ring`."""
    masks = F.lit([_segment_masks(ring, max_distance + 1) for ring in rings]).cast(
        "array<array<long>>"
    )
    segments = F.map_from_arrays(F.lit(rings).cast("array<long>"), masks)
    exploded = fingerprints.select(
        "*", F.posexplode(segments[F.col("ring")]).alias("start", "segment")
    )
    free_mask = F.col("ring").bitwiseXOR(F.col("segment"))
    shared_bits = F.col("fingerprint").bitwiseAND(F.bitwise_not(free_mask))
    return exploded.select(
        "ring",
        "start",
        shared_bits.alias("shared"),
        free_mask.alias("free"),
        "fingerprint",
    )


def _chain_masks(ring: np.ndarray, start: np.ndarray, n_segments: int) -> np.ndarray:
    """Return cumulative segment masks from each row's start, indexed by [chain length - 1, row]."""
    runs = arrays.run_offsets(ring, start)
    masks = [
        np.roll(_segment_masks(ring[row], n_segments), -start[row]).cumsum()
        for row in runs[:-1]
    ]
    return np.repeat(np.array(masks, np.int64), np.diff(runs), axis=0).T


def _find_bucket_edges(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges that preserve the connectivity of each bucket's near-duplicate pairs."""
    n_segments = max_distance + 1
    for chunk in arrays.chunk_by_group(batches, _BUCKET_KEY, 8_192):
        ring, start, shared_bits = (chunk[name].to_numpy() for name in _BUCKET_KEY)
        fingerprints = chunk["fingerprint"].to_numpy()
        chains = _chain_masks(ring, start, n_segments)
        bucket_offsets = arrays.run_offsets(ring, start, shared_bits)
        bucket_end = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
        rows = np.arange(len(fingerprints))
        roots = np.arange(len(fingerprints))
        # Each iteration compares row i with row i + gap, vectorised across all buckets.
        for gap in range(1, np.diff(bucket_offsets).max()):
            candidates = rows = rows[rows + gap < bucket_end[rows]]
            diff_bits = fingerprints[candidates] ^ fingerprints[candidates + gap]
            for length in range(2, n_segments):
                distance = np.bitwise_count(
                    (diff_bits & chains[length - 1][candidates]).view(np.uint64)
                )
                within_threshold = distance <= length * max_distance // n_segments
                candidates = candidates[within_threshold]
                diff_bits = diff_bits[within_threshold]
            matches = candidates[
                np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
            ]
            merge_roots(roots, matches, matches + gap)
        yield spanning_edges(fingerprints, roots)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket: int = 1_024
) -> DataFrame:
    """Return checkpointed edges connecting all distinct fingerprints within `max_distance` bits."""
    if not 0 <= max_distance < max_bucket.bit_length():
        raise ValueError(
            "max_distance must be 0 or more, and max_bucket 2^max_distance or more"
        )
    full_ring = F.lit(_ALL_BITS).cast("long").alias("ring")
    pending = checkpoint(fingerprints.select("fingerprint", full_ring).distinct())
    rings = [_ALL_BITS]
    checkpoints = [pending]
    searchable = None
    while rings:
        members = _assign_buckets(pending, rings, max_distance)
        bucket_sizes = members.groupBy(*_BUCKET_KEY, "free").count()
        oversized_buckets = checkpoint(bucket_sizes.filter(F.col("count") > max_bucket))
        # Safe to collect: one row per segment combination, regardless of the document count.
        rings = [
            row.free for row in oversized_buckets.select("free").distinct().collect()
        ]
        small_bucket_rows = members.join(
            oversized_buckets, list(_BUCKET_KEY), "left_anti"
        )
        searchable = (
            small_bucket_rows
            if searchable is None
            else searchable.unionByName(small_bucket_rows)
        )
        large_bucket_rows = members.join(
            oversized_buckets, list(_BUCKET_KEY), "left_semi"
        )
        if rings:
            pending = checkpoint(
                large_bucket_rows.select(
                    "fingerprint", F.col("free").alias("ring")
                ).distinct()
            )
        checkpoints += [oversized_buckets, pending]

    partitioned = searchable.repartition(*_BUCKET_KEY).sortWithinPartitions(
        *_BUCKET_KEY, "fingerprint"
    )
    edges = checkpoint(
        partitioned.mapInArrow(partial(_find_bucket_edges, max_distance), EDGE_SCHEMA)
    )
    for df in checkpoints:
        release_materialized(df)
    return edges


def _group_by_simhash(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    simhash = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = checkpoint(docs.select("doc_id", text_key(), simhash))
    grouped = with_component_min_key(
        fingerprints,
        "fingerprint",
        find_near_duplicate_edges(fingerprints, max_distance),
    )
    release_materialized(fingerprints)
    return grouped


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the connected component's minimum id.

    There is one output row per input row. Texts with no words have fingerprint 0 and are matched
    like any other. `component_id` is null only if every id in the component is null.
    """
    grouped = _group_by_simhash(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, preserving all columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    grouped = _group_by_simhash(docs, shingle_words, max_distance)
    is_canonical = F.struct(*KEY) == F.struct("first.doc_id", "first.text_key")
    canonical_counts = checkpoint(grouped.filter(is_canonical).groupBy(*KEY).count())
    unique_docs = join_results(
        docs, canonical_counts.filter("count = 1").select(*KEY), "left_semi"
    )
    duplicate_keys = canonical_counts.filter("count > 1").select(*KEY)
    if duplicate_keys.isEmpty():
        return unique_docs
    # Only rows with the same id and text need the extra dropDuplicates shuffle.
    deduped_docs = join_results(docs, duplicate_keys, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return unique_docs.unionByName(deduped_docs)
