"""Operations and NumPy conversions for dense (array) and sparse (indices, values) vectors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPARSE_VECTOR = "struct<indices: array<int>, values: array<double>>"
ArrowColumn = pa.Array | pa.ChunkedArray


def dot(left_col: str, right_col: str, dim: int) -> Column:
    """Compute the dot product of two array columns, unrolled so Spark can use codegen."""
    return F.expr(
        " + ".join(
            f"{left_col}[{index}] * {right_col}[{index}]" for index in range(dim)
        )
    )


def weighted_sum(weight_col: str, vector_col: str, dim: int) -> Column:
    """Aggregate an array column into its element-wise sum, weighted by `weight_col`."""
    sums = ", ".join(
        f"sum({weight_col} * {vector_col}[{index}])" for index in range(dim)
    )
    return F.expr(f"array({sums})")


def to_numpy(column: ArrowColumn) -> np.ndarray:
    """Convert a flat Arrow column to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(arrays: ArrowColumn, width: int) -> np.ndarray:
    """Stack a column's non-null arrays, each of length `width`, as the rows of a matrix."""
    return to_numpy(pc.list_flatten(arrays)).reshape(-1, width)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(np.arange(num_rows + 1) * width, matrix.ravel())


def flatten(arrays: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an array column into (row indices, values). Null arrays are treated as empty."""
    lengths = to_numpy(pc.list_value_length(arrays).fill_null(0))
    return np.repeat(np.arange(len(arrays)), lengths), to_numpy(pc.list_flatten(arrays))


class SparseRows(NamedTuple):
    """A batch of sparse vectors in coordinate (COO) format, sorted by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, vectors: ArrowColumn) -> SparseRows:
        """Build from a column of (indices, values) structs. Null structs become zero vectors."""
        rows, columns = flatten(pc.struct_field(vectors, "indices"))
        values = to_numpy(pc.list_flatten(pc.struct_field(vectors, "values")))
        return cls(len(vectors), rows, columns, values)

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow array of (indices, values) structs."""
        fields = (self.columns.astype(np.int32), self.values)
        arrays = [
            pa.ListArray.from_arrays(self._row_bounds(), field) for field in fields
        ]
        return pa.StructArray.from_arrays(arrays, ["indices", "values"])

    def _row_bounds(self) -> np.ndarray:
        return np.searchsorted(self.rows, np.arange(self.height + 1))

    def take(
        self, src_rows: np.ndarray, dst_rows: np.ndarray, height: int
    ) -> SparseRows:
        """Gather `src_rows` into ascending `dst_rows`. May produce duplicate coordinates."""
        starts, ends = (
            np.searchsorted(self.rows, src_rows, side) for side in ("left", "right")
        )
        lengths = ends - starts
        indices = np.repeat(ends - lengths.cumsum(), lengths) + np.arange(lengths.sum())
        return SparseRows(
            height,
            dst_rows.repeat(lengths),
            self.columns[indices],
            self.values[indices],
        )

    def keys(self) -> np.ndarray:
        """Pack each coordinate into an int64 key that sorts by row, then column."""
        return self.rows.astype(np.int64) << 32 | self.columns

    def plus(self, *others: SparseRows) -> SparseRows:
        """Add matrices of the same height. The result has unique, sorted coordinates."""
        keys = np.concatenate([matrix.keys() for matrix in (self, *others)])
        values = np.concatenate([matrix.values for matrix in (self, *others)])
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        sums = np.bincount(inverse, values, len(unique_keys))
        return SparseRows(
            self.height, unique_keys >> 32, unique_keys & 0xFFFFFFFF, sums
        )

    def values_at(self, keys: np.ndarray) -> np.ndarray:
        """Look up `keys`, defaulting to 0. Requires unique, sorted coordinates, as from `plus`."""
        stored_keys = np.append(self.keys(), np.iinfo(np.int64).max)
        indices = np.searchsorted(stored_keys, keys)
        return np.append(self.values, 0.0)[indices] * (stored_keys[indices] == keys)

    def squared_lengths(self) -> np.ndarray:
        """Return the squared L2 norm of each row."""
        return np.bincount(self.rows, self.values**2, self.height)

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Return the given ascending `columns` as a dense matrix. Coordinates must be unique."""
        matrix = np.zeros((self.height, len(columns)))
        mask = np.isin(self.columns, columns)
        col_indices = np.searchsorted(columns, self.columns[mask])
        matrix[self.rows[mask], col_indices] = self.values[mask]
        return matrix

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply this matrix by each row of `vectors`, returning one row per vector."""
        return _scatter_add(self.rows, self.columns, self.values, vectors, self.height)

    def transposed_times(self, vectors: np.ndarray, width: int) -> np.ndarray:
        """Multiply the transpose of this `width`-column matrix by each row of `vectors`."""
        return _scatter_add(self.columns, self.rows, self.values, vectors, width)


def _scatter_add(
    targets: np.ndarray,
    sources: np.ndarray,
    values: np.ndarray,
    vectors: np.ndarray,
    size: int,
) -> np.ndarray:
    targets = targets.astype(np.intp, copy=False)
    sources = sources.astype(np.intp, copy=False)
    result = np.empty((len(vectors), size))
    for index, vector in enumerate(np.ascontiguousarray(vectors)):
        result[index] = np.bincount(targets, values * vector.take(sources), size)
    return result
