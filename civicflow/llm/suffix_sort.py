"""Multikey quicksort for the byte strings of one bucket."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from civicflow.llm.words import group_offsets, group_positions

_KEY_BYTES = 8
_PADDING = b"\xff"


class SortedStrings(NamedTuple):
    """The sort ``order`` of strings and their longest common prefix (LCP) array, ``common``."""

    order: np.ndarray
    common: np.ndarray

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return a class ID per string, shared by those whose first ``prefix_length`` bytes match."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.common < prefix_length)
        return class_ids


def sort_strings(strings: Sequence[bytes]) -> SortedStrings:
    """Sort one or more UTF-8 byte strings. A prefix sorts after the strings that extend it."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    width = (int(lengths.max()) // _KEY_BYTES + 1) * _KEY_BYTES
    padded = b"".join([string.ljust(width, _PADDING) for string in strings])
    byte_matrix = np.frombuffer(padded, np.uint8).reshape(-1, width)
    order = multikey_quicksort(byte_matrix.view(">u8"))
    byte_matrix = byte_matrix[order]
    lengths = lengths[order]
    mismatches = byte_matrix[1:] != byte_matrix[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return SortedStrings(order, np.concatenate([[0], lcp]))


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows, using the Bentley-Sedgewick algorithm.

    Each unsorted range is partitioned three ways around a pivot key at the range's depth, and only
    the equal partition advances to the next key. Each iteration processes all ranges at once.
    """
    order = np.arange(len(keys))
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    rng = np.random.default_rng(0)
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        range_ids, positions = group_positions(sizes)
        positions += starts[range_ids]
        rows = order[positions]
        values = keys[rows, depths[range_ids]]
        pivots = values[group_offsets(sizes)[:-1] + rng.integers(sizes)][range_ids]
        partition_ids = 3 * range_ids + (values >= pivots) + (values > pivots)
        order[positions] = rows[np.argsort(partition_ids, kind="stable")]
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order
