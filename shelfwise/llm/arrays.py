"""Arrow and numpy building blocks for the work inside a task.

A ragged array is a flat array of values with `offsets`: row i holds offsets[i] to offsets[i + 1].
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 2**20
SPACE = ord(" ")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value of a ragged array, the row that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row of a ragged array, 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of neighbouring rows that are equal in every column."""
    edges = np.ones(len(columns[0]) + 1, bool)
    edges[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(edges)


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Numbers below the count of distinct values, equal where the values are equal."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def mix64(numbers: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers, with the constants of SplitMix64."""
    mixed = numbers.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Strings or binary values without nulls as a ragged array of bytes."""
    wide = texts.cast(pa.large_binary())
    _, positions, data = wide.buffers()
    offsets = np.frombuffer(positions, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A ragged array of bytes as binary values."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_ragged(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lists as a ragged array. A null list is an empty row."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """A ragged array as lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of each text as a ragged array."""
    parts, offsets = to_ragged(pc.ascii_split_whitespace(texts))
    filled = pc.binary_length(parts).to_numpy() > 0
    if filled.all():
        return parts, offsets
    return parts.filter(filled), offsets - np.searchsorted(
        np.flatnonzero(~filled), offsets
    )


def normalize_words(texts: pa.Array) -> pa.Array:
    """Each text as its words with A-Z in lower case, joined by single spaces."""
    words, offsets = split_words(pc.ascii_lower(texts))
    return pc.binary_join(to_lists(words, offsets), pa.scalar(" ", words.type))


def slice_by_bytes(texts: pa.Array, size: int) -> Iterator[slice]:
    """Consecutive rows that hold at most `size` bytes plus one text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return (slice(*ends) for ends in pairwise(run_offsets(starts // size)))


def map_chunks(
    work: Callable[[pa.Array], pa.Array], texts: pa.Array, size: int
) -> pa.Array:
    """`work(texts)`, done on at most `size` bytes plus one text at a time to bound its memory."""
    return pa.concat_arrays([work(texts[rows]) for rows in slice_by_bytes(texts, size)])


def chunk_by_text_bytes(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces whose `text` holds at most `size` bytes plus one text."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], size):
            yield batch[rows]


def chunk_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], rows: int
) -> Iterator[pa.RecordBatch]:
    """Batches sorted by numeric `keys`, recut between groups to at most `rows` plus one group."""
    unfinished = None
    for batch in batches:
        if unfinished is not None:
            batch = pa.concat_batches([unfinished, batch])
        starts = run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
        cuts = starts[run_offsets(starts // rows)[:-1]]
        yield from (batch[start:end] for start, end in pairwise(cuts))
        unfinished = batch[cuts[-1] :]
    if unfinished is not None:
        yield unfinished
