"""Executor-side search for `proximity`: find the earlier positions close to each position.

A position is a candidate neighbour for a contiguous range of later arrivals. Each batch is
recursively bisected by location with a stable partition, so that range stays contiguous in every
cell. Cells entirely inside the search radius are counted in bulk, cells outside it are pruned,
and only short ranges are compared pairwise. This avoids enumerating all pairs in a dense cluster.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from civicflow.functions.geo import EARTH_RADIUS_M

# Up to this many arrivals in a cell, pairwise comparison is cheaper than another split.
SHORT_RANGE = 16

_BATCH_ROWS = 16_384
_NO_MATCH = np.iinfo(np.int64).max

# Use chord distance unless it is within this tolerance of the threshold; then use haversine.
_ROUNDING_TOLERANCE_M = 0.001


def count_close(
    batches: Iterator[pa.RecordBatch], metres: float, short_range: int = SHORT_RANGE
) -> Iterator[pa.RecordBatch]:
    """Add ``close_buses`` and the id and coordinates of the close bus with the lowest ``bus_no``.

    Rows must be in arrival order. Each is a candidate for the next ``_fresh_for`` rows, or until
    its ``bus_no`` recurs. Only unexpired candidates are carried over to the next batch.
    ``_after_lone`` is true if the previous row in the same batch had no close bus.
    """
    carryover = []
    carryover_ends = np.empty(0, np.int64)
    for batch in (
        b.slice(i, _BATCH_ROWS) for b in batches for i in range(0, len(b), _BATCH_ROWS)
    ):
        size = len(batch)
        new_candidates = batch.select(["bus_no", "bus_id", "lat", "lon"])
        candidates = pa.concat_batches([*carryover, new_candidates])
        starts = np.append(np.zeros_like(carryover_ends), np.arange(1, size + 1))
        ends = starts + np.append(carryover_ends, batch["_fresh_for"].to_numpy())
        bus_order = np.argsort(candidates["bus_no"].to_numpy(), kind="stable")
        candidates = candidates.take(bus_order)
        starts = starts[bus_order]
        ends = ends[bus_order]
        superseded = np.flatnonzero(np.diff(candidates["bus_no"].to_numpy()) == 0)
        ends[superseded] = np.minimum(ends[superseded], starts[superseded + 1] - 1)

        search = _ProximitySearch(batch, candidates, metres, short_range)
        search.count(starts, np.minimum(ends, size))
        first_match = candidates.take(pa.array(search.first, mask=search.counts == 0))
        prev_unmatched = pa.array(np.append(False, search.counts[:-1] == 0))
        yield pa.record_batch(
            [
                *batch.columns,
                pa.array(search.counts),
                first_match["bus_id"],
                first_match["lat"],
                first_match["lon"],
            ],
            names=[*batch.schema.names, "close_buses", "other_bus_id", "_lat", "_lon"],
        ).append_column("_after_lone", prev_unmatched)
        carryover = [candidates.filter(ends > size)]
        carryover_ends = ends[ends > size] - size


class _ProximitySearch:
    """Radius search that matches query points (reports) against candidates (sightings).

    For each query, ``counts`` holds the number of matches so far and ``first`` the lowest
    matching candidate index.
    """

    def __init__(
        self,
        queries: pa.RecordBatch,
        candidates: pa.RecordBatch,
        metres: float,
        short_range: int,
    ) -> None:
        self.counts = np.zeros(len(queries), np.int64)
        self.first = np.full(len(queries), _NO_MATCH)
        self._report_degrees, self._reports = _get_coordinates(queries)
        self._sighting_degrees, self._sightings = _get_coordinates(candidates)
        # Move queries with NaN coordinates far outside the earth so that they never match.
        np.nan_to_num(self._reports, copy=False, nan=4 * EARTH_RADIUS_M)
        chord = 2 * EARTH_RADIUS_M * np.sin(min(metres / EARTH_RADIUS_M, np.pi) / 2)
        self._metres = metres
        self._short_range = short_range
        self._inner = max(chord - _ROUNDING_TOLERANCE_M, 0) ** 2
        self._outer = (chord + _ROUNDING_TOLERANCE_M) ** 2

    def count(self, starts: np.ndarray, ends: np.ndarray) -> None:
        """Match each candidate against the queries in its ``[start, end)`` index range."""
        active_idx = np.flatnonzero(starts < ends)
        pairs_per_candidate = max(
            min((ends - starts).max(), self._short_range), SHORT_RANGE
        )
        chunk_size = _BATCH_ROWS * SHORT_RANGE // pairs_per_candidate
        for candidate_idx in np.split(
            active_idx, range(chunk_size, len(active_idx), chunk_size)
        ):
            self._descend(candidate_idx, starts[candidate_idx], ends[candidate_idx])

    def _descend(
        self, candidate_idx: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> None:
        order, cell_bounds = np.arange(len(self.counts)), np.array(
            [0, len(self.counts)]
        )
        while True:
            is_short = end - start <= self._short_range
            self._compare(
                order, candidate_idx[is_short], start[is_short], end[is_short]
            )
            if is_short.all():
                return
            candidate_idx, start, end = (
                candidate_idx[~is_short],
                start[~is_short],
                end[~is_short],
            )

            points = self._reports.take(order, axis=1)
            low, high = (
                ufunc.reduceat(points, cell_bounds[:-1], axis=1)
                for ufunc in (np.fmin, np.fmax)
            )
            cells = np.repeat(np.arange(len(cell_bounds) - 1), np.diff(cell_bounds))
            cell = cells[start]
            candidate_xyz = self._sightings.take(candidate_idx, axis=1)
            below = low.take(cell, axis=1) - candidate_xyz
            above = candidate_xyz - high.take(cell, axis=1)
            contained = _squared_norms(np.minimum(below, above)) < self._inner
            on_boundary = ~contained & (
                _squared_norms(np.maximum(below, above).clip(0)) <= self._outer
            )
            # A cell of identical points cannot be split, so test one query on behalf of all.
            degenerate = np.flatnonzero(on_boundary & (low == high).all(axis=0)[cell])
            contained[degenerate], on_boundary[degenerate] = (
                self._is_close(order[start[degenerate]], candidate_idx[degenerate]),
                False,
            )
            self._credit(
                order, candidate_idx[contained], start[contained], end[contained]
            )

            split_axis = (high - low).argmax(axis=0)[cells]
            coords = points[split_axis, np.arange(len(order))]
            is_upper = (
                coords - low[split_axis, cells] > high[split_axis, cells] - coords
            )
            # Map each range boundary to its new offset in the lower and upper halves.
            upper_counts = np.append(0, np.cumsum(is_upper))
            new_offsets = np.stack(
                [
                    np.arange(len(upper_counts)) - upper_counts,
                    len(order) - upper_counts[-1] + upper_counts,
                ]
            )
            order, cell_bounds = np.append(
                order[~is_upper], order[is_upper]
            ), np.unique(new_offsets[:, cell_bounds])
            candidate_idx = np.tile(candidate_idx[on_boundary], 2)
            start, end = (
                new_offsets.take(bound[on_boundary], axis=1).ravel()
                for bound in (start, end)
            )

    def _compare(
        self,
        order: np.ndarray,
        candidate_idx: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> None:
        lengths = end - start
        query_idx = order[
            np.repeat(end - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
        ]
        candidate_idx = np.repeat(candidate_idx, lengths)
        is_close = self._is_close(query_idx, candidate_idx)
        np.add.at(self.counts, query_idx[is_close], 1)
        np.minimum.at(self.first, query_idx[is_close], candidate_idx[is_close])

    def _credit(
        self,
        order: np.ndarray,
        candidate_idx: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> None:
        """Record each candidate as a match for its whole range, without iterating over it."""
        size = len(order)
        deltas = np.bincount(start, minlength=size + 1) - np.bincount(
            end, minlength=size + 1
        )
        self.counts[order] += np.cumsum(deltas[:-1])
        # Reverse sparse table: cover each range with two power-of-two blocks, then push each
        # block's minimum down to its halves.
        first_match = np.full(size, _NO_MATCH)
        lengths = end - start
        for level in reversed(range(int(lengths.max(initial=0)).bit_length())):
            width = 1 << level
            at_level = lengths >> level == 1
            first_match[width:] = np.minimum(first_match[width:], first_match[:-width])
            np.minimum.at(first_match, start[at_level], candidate_idx[at_level])
            np.minimum.at(first_match, end[at_level] - width, candidate_idx[at_level])
        self.first[order] = np.minimum(self.first[order], first_match)

    def _is_close(self, query_idx: np.ndarray, candidate_idx: np.ndarray) -> np.ndarray:
        squared_dist = _squared_norms(
            self._reports.take(query_idx, axis=1)
            - self._sightings.take(candidate_idx, axis=1)
        )
        is_close = squared_dist < self._inner
        borderline = np.flatnonzero(~is_close & (squared_dist <= self._outer))
        pairs = (
            self._report_degrees[:, query_idx[borderline]],
            self._sighting_degrees[:, candidate_idx[borderline]],
        )
        is_close[borderline] = _haversine_m(*pairs) <= self._metres
        return is_close


def _get_coordinates(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return lat/lon in degrees and earth-centred Cartesian coordinates in metres."""
    degrees = np.stack([batch["lat"].to_numpy(), batch["lon"].to_numpy()])
    lat, lon = np.radians(degrees)
    unit_vectors = np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    return degrees, EARTH_RADIUS_M * unit_vectors


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", vectors, vectors)


def _haversine_m(coords_a: np.ndarray, coords_b: np.ndarray) -> np.ndarray:
    hav_lat, hav_lon = np.sin(np.radians(coords_b - coords_a) / 2) ** 2
    cos_product = np.cos(np.radians(coords_a[0])) * np.cos(np.radians(coords_b[0]))
    return (
        2
        * EARTH_RADIUS_M
        * np.arcsin(np.sqrt(np.abs(hav_lat + cos_product * hav_lon)).clip(max=1))
    )
