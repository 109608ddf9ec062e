"""Randomised SVD (Halko, Martinsson and Tropp, 2011) of a tall, distributed sparse matrix."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civicflow.llm.words import group_offsets

_OVERSAMPLING = 16
_PARTITIONS_PER_TASK = 4
_SLICE_CELLS = 1 << 14
_SLICE_SCHEMA = "start long, values binary"
_NUM_BLOCKS = 16
_NOISE_TOLERANCE = 1e-5


class SparseRows(NamedTuple):
    """A sparse matrix with ``height`` rows in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def unit(self) -> "SparseRows":
        """Return the matrix with L2-normalised rows."""
        norms = np.sqrt(np.bincount(self.rows, self.values**2), dtype=np.float32)
        return self._replace(values=self.values / norms[self.rows])

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by ``dense``, accumulating the k-th entry of every row in step k."""
        counts = np.bincount(self.rows, minlength=self.height)
        row_order = np.argsort(-counts)
        starts = group_offsets(counts)[row_order]
        sums = np.zeros((self.height, dense.shape[1]), np.float32)
        for offset, num_rows in enumerate(
            self.height - np.cumsum(np.bincount(counts))[:-1]
        ):
            entry_idx = starts[:num_rows] + offset
            products = dense.take(self.columns[entry_idx], axis=0)
            products *= self.values[entry_idx, None]
            sums[:num_rows] += products
        return sums.take(np.argsort(row_order), axis=0)

    def gram_times(self, dense: np.ndarray) -> np.ndarray:
        """Return ``A.T @ A @ dense``, where ``A`` is this matrix."""
        order = np.argsort(self.columns)
        transpose = SparseRows(
            self.columns[order], self.rows[order], self.values[order], len(dense)
        )
        return transpose.times(self.times(dense))


def sum_arrays(
    df: DataFrame,
    shape: tuple[int, ...],
    dtype: type,
    map_batches: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
) -> np.ndarray:
    """Return the element-wise sum of the arrays that ``map_batches`` yields for ``df``.

    Each task emits a full-size partial sum, so partitions are coalesced without leaving cores idle.
    The partial sums are shuffled and reduced in slices, and only the final sum is collected.
    """
    num_cells = math.prod(shape)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(num_cells, dtype)
        for array in map_batches(batches):
            total += array.ravel()
        for start in range(0, num_cells, _SLICE_CELLS):
            yield _slice_to_batch(start, total[start : start + _SLICE_CELLS])

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["values"]):
                totals[start] += np.frombuffer(values.as_buffer(), dtype)
        yield from starmap(_slice_to_batch, totals.items())

    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(num_cores, df.rdd.getNumPartitions() // _PARTITIONS_PER_TASK)
    slices_df = df.coalesce(num_tasks).mapInArrow(sum_partition, _SLICE_SCHEMA)
    result = np.zeros(num_cells, dtype)
    for start, values in (
        slices_df.repartition("start").mapInArrow(sum_slices, _SLICE_SCHEMA).collect()
    ):
        result[start : start + _SLICE_CELLS] = np.frombuffer(values, dtype)
    return result.reshape(shape)


def right_singular_vectors(
    multiply_gram: Callable[[np.ndarray], np.ndarray],
    num_columns: int,
    rank: int,
    power_iterations: int,
    seed: int,
) -> np.ndarray:
    """Return the top ``rank`` right singular vectors as columns, using Gram matrix products.

    Each product takes one pass over the matrix. A random sketch is refined ``power_iterations``
    times, then the SVD of a final product orders the vectors.
    """
    shape = (num_columns, min(rank + _OVERSAMPLING, num_columns))
    basis = np.random.default_rng(seed).standard_normal(shape, np.float32)
    for _ in range(power_iterations + 1):
        basis = _left_singular_vectors(multiply_gram(basis))
    return np.ascontiguousarray(basis[:, :rank])


def _slice_to_batch(start: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"start": [start], "values": [values.tobytes()]})


def _left_singular_vectors(matrix: np.ndarray) -> np.ndarray:
    """Compute a tall matrix's left singular vectors from its small Gram matrix.

    Vectors are sorted by descending singular value, and those within rounding noise are dropped.
    """
    blocks = (block.astype(float) for block in np.array_split(matrix, _NUM_BLOCKS))
    eigenvalues, eigenvectors = np.linalg.eigh(sum(block.T @ block for block in blocks))
    top_idx = np.flatnonzero(eigenvalues > _NOISE_TOLERANCE**2 * eigenvalues[-1])[::-1]
    return matrix @ (eigenvectors[:, top_idx] / np.sqrt(eigenvalues[top_idx])).astype(
        np.float32
    )
