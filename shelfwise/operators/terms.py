"""Term counting for preprocessed text.

Terms are unigrams (words of two or more characters) and the bigrams formed from those words.
They are dictionary-encoded and counted on Arrow batches. Spark's higher-order functions could do
the same, but they are interpreted and build every bigram as a string, taking three times as long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.vectors import SparseRows, to_numpy
from shelfwise.ordering import with_bounded_row_number, top_n_rows

# Bytes of text a task counts at a time, since counting needs about 40x the input size in memory.
SLICE_BYTES = 1 << 20
# Lossy counting needs chunks of this size to identify rare terms.
CHUNK_BYTES = 8 << 20
_STATISTICS_SCHEMA = "term string, doc_count bigint, total_count bigint"


def count_terms(
    texts: pa.Array, word_pairs: bool = True
) -> tuple[pa.Array, SparseRows]:
    """Return the vocabulary and sparse document-term count matrix for a batch of texts."""
    token_lists = pc.split_pattern(texts.fill_null(""), " ")
    length_mask = pc.greater_equal(pc.utf8_length(token_lists.flatten()), 2)
    tokens = token_lists.flatten().filter(length_mask).dictionary_encode()
    doc_ids = to_numpy(pc.list_parent_indices(token_lists).filter(length_mask))
    terms = tokens.dictionary
    term_ids = to_numpy(tokens.indices).astype(np.int64)
    if word_pairs:
        starts = np.flatnonzero(doc_ids[1:] == doc_ids[:-1])
        bigrams = pa.array(
            term_ids[starts] * len(terms) + term_ids[starts + 1]
        ).dictionary_encode()
        bigram_tokens = map(
            terms.take, np.divmod(to_numpy(bigrams.dictionary), len(terms))
        )
        doc_ids = np.concatenate([doc_ids, doc_ids[starts]])
        term_ids = np.concatenate([term_ids, to_numpy(bigrams.indices) + len(terms)])
        terms = pa.concat_arrays(
            [terms, pc.binary_join_element_wise(*bigram_tokens, " ")]
        )
    flat_indices, counts = np.unique(
        doc_ids * len(terms) + term_ids, return_counts=True
    )
    return terms, SparseRows(len(texts), *np.divmod(flat_indices, len(terms)), counts)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about `slice_bytes` regardless of batch size, never splitting a text.

    Unused Arrow memory is released after the last slice, as idle workers would otherwise retain it.
    """
    lengths = to_numpy(pc.binary_length(texts).fill_null(0))
    offsets = lengths.cumsum(dtype=np.int64) - lengths
    boundaries = np.flatnonzero(np.diff(offsets // slice_bytes)) + 1
    yield from map(slice, [0, *boundaries], [*boundaries, len(texts)])
    pa.default_memory_pool().release_unused()


def document_terms(documents: DataFrame, text_col: str, key_col: str) -> DataFrame:
    """Return one row per document and distinct term with its term_count, without a shuffle."""

    def explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in text_slices(batch[text_col])
        ):
            terms, counts = count_terms(chunk[text_col])
            columns = [
                chunk[key_col].take(counts.rows),
                terms.take(counts.columns),
                counts.values,
            ]
            yield pa.record_batch(columns, [key_col, "term", "term_count"])

    schema = f"{key_col} {documents.schema[key_col].dataType.simpleString()}, term string, term_count long"
    return documents.select(key_col, text_col).mapInArrow(explode_terms, schema)


def _chunk_texts(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.Array]:
    buffer: list[pa.Array] = []
    for batch in batches:
        buffer.append(batch.column(0))
        if sum(texts.nbytes for texts in buffer) >= chunk_bytes:
            yield pa.concat_arrays(buffer)
            buffer = []
    if buffer:
        yield pa.concat_arrays(buffer)


def _chunk_statistics(texts: pa.Array, word_pairs: bool) -> pa.RecordBatch:
    terms, counts = count_terms(texts, word_pairs)
    doc_count = np.bincount(counts.columns)
    total_count = np.bincount(counts.columns, counts.values).astype(np.int64)
    return pa.record_batch(
        {"term": terms, "doc_count": doc_count, "total_count": total_count}
    )


def term_statistics(
    documents: DataFrame, text_col: str, word_pairs: bool = True
) -> DataFrame:
    """Compute the exact document frequency and total occurrence count of every term."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _chunk_texts(batches, SLICE_BYTES):
            for rows in text_slices(texts):
                yield _chunk_statistics(texts[rows], word_pairs)

    sums = [F.sum(name).alias(name) for name in ("doc_count", "total_count")]
    return (
        documents.select(text_col)
        .mapInArrow(count_chunks, _STATISTICS_SCHEMA)
        .groupBy("term")
        .agg(*sums)
    )


def approx_top_terms(
    documents: DataFrame,
    text_col: str,
    limit: int,
    relative_error: float = 1e-6,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the top `limit` terms with estimated_count and term_rank, using lossy counting.

    Each chunk prunes terms whose relative frequency is at most `relative_error`, so the long tail
    of rare bigrams is never shuffled. Counts are never too high, and are low by at most that
    fraction of all occurrences. Each chunk keeps at least `limit` terms to avoid a short result.
    """

    def count_frequent_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in _chunk_texts(batches, chunk_bytes):
            statistics = _chunk_statistics(texts, word_pairs=True)
            counts = to_numpy(statistics["total_count"])
            num_frequent = np.count_nonzero(counts > counts.sum() * relative_error)
            yield statistics.take(
                np.argsort(-counts, kind="stable")[: max(num_frequent, limit)]
            )

    estimates = (
        documents.select(text_col)
        .mapInArrow(count_frequent_terms, _STATISTICS_SCHEMA)
        .groupBy("term")
        .agg(F.sum("total_count").alias("estimated_count"))
    )
    order_by = [-F.col("estimated_count"), "term"]
    return with_bounded_row_number(
        top_n_rows(estimates, order_by, limit), order_by, "term_rank"
    )
