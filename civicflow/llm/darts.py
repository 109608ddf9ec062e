"""DartMinHash (Christiani, 2020): fast MinHash signatures for weighted sets.

Each element is hashed to random points ("darts") in a weight-rank plane, averaging one per unit
area. A set contains the darts that fall below its weight for that element. Each dart maps to one
signature position, which stores the minimum rank. The probability that two sets agree at a
position equals their weighted Jaccard similarity.

Only low ranks can be the minimum, so a signature of length ``k`` for a set of ``n`` elements needs
about ``n + k log k`` darts instead of ``n k`` hashes.
"""

import math

import numpy as np

from civicflow.llm.words import HASH_MULTIPLIER, group_positions, mix64

_POISSON_BITS = 16

# Lookup table from a hash's upper bits to the Poisson(1) number of darts in a unit region.
_DART_COUNT_TABLE = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)]),
    (np.arange(1 << _POISSON_BITS) + 0.5) / (1 << _POISSON_BITS),
).astype(np.uint8)


def compute_dart_signatures(
    set_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return each set's signature: the minimum rank per position, which also identifies the dart.

    ``set_ids`` are zero-based, and each set must have distinct elements with positive weights.
    Regions are unit squares, which suits count-like weights.
    """
    total_weights = np.bincount(set_ids, weights)
    signatures = np.full((len(total_weights), num_hashes), np.inf)
    entry_idx, weight_floors = group_positions(np.ceil(weights).astype(np.int64))
    bin_hashes = mix64(mix64(elements[entry_idx]) + weight_floors.view(np.uint64))
    bin_set_ids = set_ids[entry_idx]
    residual_weights = weights[entry_idx] - weight_floors
    rank_offsets = np.zeros(len(total_weights), np.int64)
    num_darts = num_hashes * math.log(num_hashes + 1)
    while (is_incomplete := np.isinf(signatures).any(axis=1)).any():
        rank_steps = np.where(
            is_incomplete, np.ceil(num_darts / total_weights), 0
        ).astype(np.int64)
        bin_idx, rank_floors = group_positions(rank_steps[bin_set_ids])
        rank_floors += rank_offsets[bin_set_ids][bin_idx]
        region_hashes = mix64(
            bin_hashes[bin_idx] + rank_floors.view(np.uint64) * HASH_MULTIPLIER
        )
        region_idx, dart_idx = group_positions(
            _DART_COUNT_TABLE[region_hashes >> np.uint64(64 - _POISSON_BITS)]
        )
        dart_hashes = mix64(region_hashes[region_idx] + dart_idx.view(np.uint64))
        bin_idx = bin_idx[region_idx]
        random_bits = mix64(dart_hashes).view(np.uint32)
        ranks = (
            rank_floors[region_idx]
            + (dart_hashes >> np.uint64(11)).view(np.int64) * 2.0**-53
        )
        ranks[random_bits[::2] * 2.0**-32 >= residual_weights[bin_idx]] = np.inf
        flat_idx = bin_set_ids[bin_idx] * num_hashes + random_bits[1::2] % num_hashes
        np.minimum.at(signatures.reshape(-1), flat_idx, ranks)
        rank_offsets += rank_steps
        num_darts = 2 * num_hashes
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a key, so identical bands share a key."""
    bands = signatures.view(np.uint64).reshape(len(signatures), num_bands, -1)
    keys = np.tile(
        np.arange(num_bands, dtype=np.uint64) * HASH_MULTIPLIER, (len(signatures), 1)
    )
    for row in range(bands.shape[2]):
        keys = mix64(keys ^ bands[:, :, row])
    return keys.view(np.int64)
