"""Per-key throttling: keep the first arrival, then the first one at least a gap later, and so on.

Each selection depends on the previous one, so a window function cannot express this, and a loop
would send all of a key's rows through one task. However, a time slice has only a few possible
entry points: the arrivals within its first gap, and the next one after them. Each slice therefore
first computes the last arrival it would keep for every entry point. These results are merged into
progressively longer slices, then propagated back down to resolve each slice's actual entry point.

The unit of work is a segment (a row of ``stretches``): if the arrival at ``entry`` is kept, the
last one kept in its slice is at ``exit``. A single arrival is a segment with both set to its time.

Each task merges as many slices as it can hold. While even two slices exceed that limit, they are
merged pairwise with an as-of join that distributes each slice across many tasks.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    inline,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from civicflow.functions.columns import floor_div
from civicflow.functions.times import MICROS_PER_SECOND
from civicflow.sources.scratch import materialize, short_lived_tables

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEGMENTS_PER_TASK = 500_000
_MAX_MERGE_FACTOR = 64


def throttle_arrivals(
    df: DataFrame, keys: Sequence[str], gap_sec: int, per_task: int = SEGMENTS_PER_TASK
) -> DataFrame:
    """Throttle records per key so that those kept are at least ``gap_sec`` seconds apart.

    Returns the keys, ``rec_id``, ``arrived_at`` and ``kept_before``, the arrival time of the
    previously kept record. Ties on arrival time are broken by the smallest ``rec_id``.
    Each group holds at most about ``per_task`` arrival times, regardless of their density.
    """
    if gap_sec <= 0:
        raise ValueError("the gap must be positive")
    per_task = max(per_task, 2)
    arrivals_df = df.select(*keys, unix_micros("arrived_at").alias("entry"), "rec_id")
    segments_df = (
        arrivals_df.groupBy(*keys, "entry")
        .agg(F.min("rec_id").alias("rec_id"))
        .withColumn("exit", col("entry"))
    )
    slices = _Slices(tuple(keys), gap_sec * MICROS_PER_SECOND).measured(arrivals_df)
    select_segments = (
        _select_segments_pairwise
        if slices.is_crowded(per_task)
        else _select_segments_in_tasks
    )
    return select_segments(segments_df, slices, per_task).select(
        *keys,
        "rec_id",
        timestamp_micros("entry").alias("arrived_at"),
        timestamp_micros("kept_before").alias("kept_before"),
    )


@dataclass(frozen=True)
class _Slices:
    """A per-key time partitioning into slices of ``periods`` gaps, starting at period ``origin``.

    Slices are numbered from 0 to ``last``, and the largest has about ``busiest`` distinct entries.
    """

    keys: tuple[str, ...]
    gap: int
    periods: int = 1
    origin: int = 0
    last: int = 0
    busiest: int = 1

    @property
    def columns(self) -> list[str]:
        """The columns that identify a slice in the output of `numbered`."""
        return [*self.keys, "slice"]

    @property
    def period(self) -> Column:
        """The number of whole gaps between the origin and a row's entry time."""
        return floor_div(col("entry"), self.gap) - self.origin

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add ``slice``, the index of the slice containing each row's entry time."""
        return df.withColumn("slice", floor_div(self.period, self.periods))

    def grouped(self, df: DataFrame) -> GroupedData:
        """Group the rows by key and slice."""
        return self.numbered(df).groupBy(*self.columns)

    def measured(self, df: DataFrame) -> "_Slices":
        """Return a copy with ``origin``, ``last`` and ``busiest`` computed from ``df``."""
        slice_sizes_df = self.grouped(df).agg(
            approx_count_distinct("entry", rsd=0.2).alias("entries")
        )
        max_entries, first_slice, last_slice = slice_sizes_df.agg(
            F.max("entries"), F.min("slice"), F.max("slice")
        ).first()
        if first_slice is None:
            return self
        origin = self.origin + first_slice * self.periods
        return replace(
            self, origin=origin, last=last_slice - first_slice, busiest=max_entries
        )

    def longer(self, factor: int) -> "_Slices":
        """Return a coarser partitioning that merges every ``factor`` slices into one."""
        return replace(self, periods=self.periods * factor, last=self.last // factor)

    def is_crowded(self, per_task: int) -> bool:
        """Return whether two slices together could exceed the ``per_task`` limit."""
        return 2 * self.busiest > per_task


def _select_segments_in_tasks(
    stretches: DataFrame, slices: _Slices, per_task: int
) -> DataFrame:
    """Select the segments to keep by merging slices in levels. Denser data lowers the merge factor.

    Regardless of its length, a slice emits no more segments than there are entries in one gap.
    """
    gap_micros = slices.gap
    schema = ", ".join(f"{name} {dtype}" for name, dtype in stretches.dtypes)
    selected_schema = f"{schema}, kept_before bigint"

    def merge_segments(table: pa.Table) -> pa.Table:
        return _merge_slice_segments(table.drop_columns("slice"), gap_micros)

    def select_from_start(table: pa.Table) -> pa.Table:
        return _trace_selected_segments(table.drop_columns("slice"), gap_micros, None)

    def select_from_entry_point(table: pa.Table, entry_point: pa.Table) -> pa.Table:
        if entry_point.num_rows == 0:
            return select_from_start(table.slice(0, 0))
        return _trace_selected_segments(
            table.drop_columns("slice"),
            gap_micros,
            entry_point["kept_before"][0].as_py(),
        )

    merge_factor = min(per_task // slices.busiest, _MAX_MERGE_FACTOR)
    levels = []
    while slices.last >= merge_factor:
        slices = slices.longer(merge_factor)
        levels.append((level := slices.grouped(stretches), slices))
        stretches = level.applyInArrow(merge_segments, schema)

    selected_df = (
        slices.longer(merge_factor)
        .grouped(stretches)
        .applyInArrow(select_from_start, selected_schema)
    )
    for level, slices in reversed(levels):
        selected_df = level.cogroup(slices.grouped(selected_df)).applyInArrow(
            select_from_entry_point, selected_schema
        )
    return selected_df


def _select_segments_pairwise(
    stretches: DataFrame, slices: _Slices, per_task: int
) -> DataFrame:
    """Select segments by merging oversized slices in pairs until `_select_segments_in_tasks` applies."""
    stretches = stretches.withColumn("kept", lit(1).cast("long"))
    levels = []
    with short_lived_tables(stretches.sparkSession) as materialize_temp:
        while slices.is_crowded(per_task):
            slices = slices.longer(2)
            linked_df = materialize_temp(
                _with_next_segment(
                    stretches, col("exit"), stretches, slices, per_task // 2
                )
            )
            levels.append((linked_df, slices))
            stretches = materialize_temp(_merge_segment_pairs(linked_df, slices))
            slices = slices.measured(stretches)
        selected_df = _select_segments_in_tasks(
            stretches.drop("kept"), slices, per_task
        )
        for linked_df, slices in reversed(levels):
            last_kept_at = coalesce(
                "kept_before", lit((slices.origin - 1) * slices.gap)
            )
            entry_points_df = _with_next_segment(
                materialize_temp(selected_df),
                last_kept_at,
                linked_df,
                slices,
                per_task // 2,
            )
            child_segments = array(
                _build_selected_segment("next", "kept_before"),
                _build_selected_segment("next.next", "next.exit"),
            )
            selected_df = entry_points_df.select(
                *slices.keys, inline(child_segments)
            ).dropna(subset="entry")
        return materialize(selected_df)


def _build_selected_segment(segment_col: str, kept_before_col: str) -> Column:
    fields = (f"{segment_col}.{name}" for name in ("entry", "rec_id"))
    return struct(*fields, col(kept_before_col).alias("kept_before"))


def _with_next_segment(
    df: DataFrame,
    last_kept_at: Column,
    stretches: DataFrame,
    slices: _Slices,
    block_micros: int,
) -> DataFrame:
    """Add ``next``, the first segment in the row's slice at least a gap after ``last_kept_at``.

    This as-of join buckets both sides into time blocks, each with at most ``block_micros`` distinct
    entry times. Every block also receives the first segment after its end.
    """

    def pack_as_struct(
        source_df: DataFrame, join_time: Column, struct_name: str
    ) -> DataFrame:
        fields = struct(
            *(column for column in source_df.columns if column not in slices.keys)
        )
        return slices.numbered(source_df).select(
            *slices.columns, join_time.alias("at"), fields.alias(struct_name)
        )

    combined_df = (
        pack_as_struct(df, last_kept_at + slices.gap, "row")
        .unionByName(
            pack_as_struct(stretches, col("entry"), "next"), allowMissingColumns=True
        )
        .withColumn("block", floor_div(col("at"), block_micros))
    )
    nearest_segment = F.last("next", ignorenulls=True)
    is_left_row = col("row").isNotNull()
    slice_window = Window.partitionBy(*slices.columns).orderBy(desc("block"))
    lookahead_df = (
        combined_df.groupBy(*slices.columns, "block")
        .agg(F.min("next").alias("next"))
        .withColumn(
            "next",
            nearest_segment.over(
                slice_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    block_window = Window.partitionBy(*slices.columns, "block").orderBy(
        desc_nulls_first("at"), is_left_row
    )
    return (
        combined_df.unionByName(lookahead_df, allowMissingColumns=True)
        .withColumn(
            "next",
            nearest_segment.over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(is_left_row)
        .select(*slices.keys, "row.*", "next")
    )


def _merge_segment_pairs(linked_df: DataFrame, slices: _Slices) -> DataFrame:
    """Merge the segment at each of a slice's entry points with its ``next`` segment.

    Entry points with the same exit and ``kept`` count are adjacent, so only the latest is retained.
    After a slice's first gap, and in the first slice, only the earliest entry is an entry point.
    """
    merged_df = slices.numbered(linked_df).withColumns(
        {
            "exit": coalesce("next.exit", "exit"),
            "kept": col("kept") + coalesce("next.kept", lit(0)),
        }
    )
    is_in_first_gap = (slices.period % slices.periods == 0) & (col("slice") > 0)
    segment = struct("entry", "rec_id", "exit", "kept")
    priority = when(is_in_first_gap, col("entry")).otherwise(-col("entry"))
    return (
        merged_df.groupBy(
            *slices.columns, when(is_in_first_gap, struct("exit", "kept"))
        )
        .agg(max_by(segment, priority).alias("way"))
        .select(*slices.keys, "way.*")
    )


def _merge_slice_segments(stretches: pa.Table, gap_micros: int) -> pa.Table:
    """Merge a slice's segments into one per distinct exit reachable from its entry points."""
    stretches = stretches.sort_by("entry")
    entries = stretches["entry"].to_numpy()
    exits = stretches["exit"].to_numpy()
    successors = np.searchsorted(entries, exits + gap_micros)
    successors = np.where(
        successors == len(entries), np.arange(len(entries)), successors
    )
    while not np.array_equal(next_successors := successors[successors], successors):
        successors = next_successors
    last_exits = exits[
        successors[: np.searchsorted(entries, entries[0] + gap_micros) + 1]
    ]
    # Deduplicate entry points by exit; the latest one represents all earlier ones.
    entry_indices = np.flatnonzero(np.append(last_exits[1:] != last_exits[:-1], True))
    return (
        stretches.take(entry_indices)
        .drop_columns("exit")
        .append_column("exit", [last_exits[entry_indices]])
    )


def _trace_selected_segments(
    stretches: pa.Table, gap_micros: int, last_kept_at: int | None
) -> pa.Table:
    """Return the segments to keep, given that the last kept arrival was at ``last_kept_at``."""
    stretches = stretches.sort_by("entry")
    entries = stretches["entry"].to_numpy()
    exits = stretches["exit"].to_numpy()
    selected_indices, previous_times = [], []
    index = (
        0
        if last_kept_at is None
        else np.searchsorted(entries, last_kept_at + gap_micros)
    )
    while index < len(entries):
        selected_indices.append(index)
        previous_times.append(last_kept_at)
        last_kept_at = int(exits[index])
        index = np.searchsorted(entries, last_kept_at + gap_micros)
    selected_segments = stretches.take(pa.array(selected_indices, pa.int64()))
    return selected_segments.append_column(
        "kept_before", pa.array(previous_times, pa.int64())
    )
