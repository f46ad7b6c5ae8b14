"""A sparse matrix cached on the executors for reuse across training iterations."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.cluster import cached
from shelfwise.functions.vectors import SparseRows, to_numpy

# A subset of matrix rows, with one label per row for supervised training.
Block = tuple[SparseRows, np.ndarray]

_BLOCK_DTYPES = {
    "lengths": np.int32,
    "columns": np.int32,
    "values": np.float64,
    "labels": np.int32,
}
PACKED_BLOCK_SCHEMA = ", ".join(f"{name} binary" for name in _BLOCK_DTYPES)
_PACKED_ROW_SCHEMA = "columns binary, values binary, label int"
# Partial sums are merged on executors until those that remain fit in this many bytes.
MAX_COLLECT_BYTES = 256 << 20


def pack_block(block: Block) -> pa.RecordBatch:
    """Serialize a block to a single row with schema `PACKED_BLOCK_SCHEMA`."""
    matrix, labels = block
    lengths = np.bincount(matrix.rows, minlength=matrix.height)
    arrays = (lengths, matrix.columns, matrix.values, labels)
    fields = zip(_BLOCK_DTYPES.items(), arrays)
    return pa.record_batch(
        {name: [array.astype(dtype).tobytes()] for (name, dtype), array in fields}
    )


def unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize the rows produced by `pack_block` into blocks."""
    for batch in batches:
        for index in range(batch.num_rows):
            lengths, columns, values, labels = (
                np.frombuffer(batch[name][index].as_buffer(), dtype)
                for name, dtype in _BLOCK_DTYPES.items()
            )
            rows = np.repeat(np.arange(len(lengths)), lengths)
            yield SparseRows(
                len(lengths), rows, columns.astype(np.intp), values
            ), labels


def _pack_rows(block: Block) -> pa.RecordBatch:
    """Serialize a block to `_PACKED_ROW_SCHEMA` rows, whose arrays Spark treats as opaque bytes."""
    matrix, labels = block
    offsets = np.searchsorted(matrix.rows, np.arange(matrix.height + 1))

    def encode_column(name: str) -> pa.Array:
        array = getattr(matrix, name).astype(_BLOCK_DTYPES[name])
        buffers = [None, pa.py_buffer(offsets * array.itemsize), pa.py_buffer(array)]
        return pa.Array.from_buffers(pa.large_binary(), matrix.height, buffers).cast(
            pa.binary()
        )

    fields = {name: encode_column(name) for name in ("columns", "values")}
    return pa.record_batch(fields | {"label": labels.astype(_BLOCK_DTYPES["labels"])})


def _unpack_rows(batch: pa.RecordBatch) -> Block:
    """Deserialize a batch of packed rows into a block without copying its values."""

    def decode_column(name: str) -> np.ndarray:
        column = batch[name].cast(pa.large_binary())
        _, offsets, data = column.buffers()
        start, end = np.frombuffer(offsets, np.int64)[
            [column.offset, column.offset + len(column)]
        ]
        return np.frombuffer(data[start:end], _BLOCK_DTYPES[name])

    lengths = (
        to_numpy(pc.binary_length(batch["columns"]))
        // np.dtype(_BLOCK_DTYPES["columns"]).itemsize
    )
    rows = np.repeat(np.arange(batch.num_rows), lengths)
    matrix = SparseRows(
        batch.num_rows,
        rows,
        decode_column("columns").astype(np.intp),
        decode_column("values"),
    )
    return matrix, to_numpy(batch["label"])


def _sum_partition(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = sum(arrays)
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"total": [total.tobytes()]})


def unpack_partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Deserialize the binary `total` column into flat arrays."""
    return (
        np.frombuffer(total.as_buffer())
        for batch in batches
        for total in batch["total"]
    )


def sum_arrays(
    rows: DataFrame,
    tasks: int,
    to_arrays: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: tuple[int, ...],
    max_gathered_bytes: int = MAX_COLLECT_BYTES,
) -> np.ndarray:
    """Sum the arrays that `to_arrays` yields for each partition, using tree aggregation.

    Every array must have the given `shape`, and `rows` must have at most `tasks` partitions.
    """
    partial_sums_df = rows.mapInArrow(
        lambda batches: _sum_partition(to_arrays(batches)), "total binary"
    )
    fan_in = max(2, max_gathered_bytes // (8 * math.prod(shape)))
    while tasks > fan_in:
        tasks = math.ceil(tasks / fan_in)
        keyed_df = partial_sums_df.withColumn("source", F.spark_partition_id())
        partial_sums_df = keyed_df.repartitionById(tasks, "source").mapInArrow(
            lambda batches: _sum_partition(unpack_partial_sums(batches)), "total binary"
        )
    collected_sums = unpack_partial_sums(partial_sums_df.toArrow().to_batches())
    return sum(collected_sums, np.zeros(math.prod(shape))).reshape(shape)


@dataclass(frozen=True)
class RowBlocks:
    """Matrix rows packed as binary to avoid converting their values on every pass.

    Each matrix row is one DataFrame row, so Spark's Arrow batch row limit also bounds block size.
    """

    packed: DataFrame
    tasks: int

    def sum(
        self,
        block_func: Callable[[SparseRows, np.ndarray, np.ndarray], np.ndarray],
        broadcast_value: np.ndarray,
        shape: tuple[int, ...],
        max_gathered_bytes: int = MAX_COLLECT_BYTES,
    ) -> np.ndarray:
        """Sum `block_func(rows, labels, broadcast_value)` over all blocks in one pass.

        The result has the given `shape`. The caller must check that `broadcast_value` is small
        enough to broadcast.
        """
        broadcast_var = self.packed.sparkSession.sparkContext.broadcast(broadcast_value)

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            return (
                block_func(*_unpack_rows(batch), broadcast_var.value)
                for batch in batches
            )

        try:
            return sum_arrays(
                self.packed, self.tasks, map_blocks, shape, max_gathered_bytes
            )
        finally:
            broadcast_var.destroy()


@contextmanager
def row_blocks(
    rows: DataFrame,
    tasks: int,
    to_blocks: Callable[[Iterator[pa.RecordBatch]], Iterator[Block]],
) -> Iterator[RowBlocks]:
    """Convert `rows`, which has at most `tasks` partitions, with `to_blocks` and cache the result.

    After executor loss, blocks are recomputed from `rows`, which should read a materialized table.
    """
    packed_df = rows.mapInArrow(
        lambda batches: map(_pack_rows, to_blocks(batches)), _PACKED_ROW_SCHEMA
    )
    with cached(packed_df):
        yield RowBlocks(packed_df, tasks)
