"""Skew-tolerant window functions over each key's ordered rows.

A window partitioned by key sorts all of a key's rows in one task, which does not scale to hot keys
such as a trunk route or a sender stuck in a loop. Like a distributed sort, `Timelines` samples the
data and splits skewed keys into evenly sized slices, within a single timestamp if necessary.
Windows run per slice, and a table with one row per slice carries state over from earlier slices.

The sample only determines the split points; results are exact and do not depend on them.
When no key is skewed, the query plans use plain windows.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    from_json,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    try_element_at,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from civicflow.functions.columns import floor_div, null_as_false, named, all_not_null
from civicflow.functions.times import add_seconds, seconds_between
from civicflow.operators.rows import get_last_per_key
from civicflow.session import get_shuffle_partitions

# Minimum number of rows per slice when a key is split.
MIN_SLICE_ROWS_CONF = "spark.civicflow.minSliceRows"
MIN_SLICE_ROWS = 20_000

# Target number of rows per task, used to derive the task count for bounded timelines.
TASK_ROWS_CONF = "spark.civicflow.taskRows"
TASK_ROWS = 250_000

# Caps the size of the sample and of the broadcast tables that hold one row per slice.
MAX_SLICES = 10_000

_MIN_TASKS = 8
_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 16

RunPredicate = Callable[[Column, Column], Column]
SplitPoints = list[list[int]]


class Timelines:
    """Per-key window operations sorted by ``order``, with split points sampled from ``rows``.

    Null is treated as a regular key value. ``order`` lists timestamp and integer columns, and its
    last column must be unique within a key. The methods accept any DataFrame with the key and
    order columns, so sample from one that is cheap to scan.
    If ``bounded``, the task count scales with the row count, which bounds memory per task.
    If given, ``summary`` is sampled instead of ``rows``. It is a stored aggregate of the rows,
    grouped by key and `get_sampled_order_columns`.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        bounded: bool = False,
        summary: DataFrame | None = None,
    ) -> None:
        self.keys, self.order = list(keys), list(order)
        self._point = array(xxhash64(*keys), *(_to_long(rows, name) for name in order))
        self._cuts, self._task_bounds, self._tasks = _compute_split_points(
            rows, self.keys, order[-1], self._point, bounded, summary
        )
        self._cut_keys = {split_point[0] for split_point in self._cuts}

    @property
    def is_cut(self) -> bool:
        """Whether any key is too large for one task and was split."""
        return bool(self._cuts)

    @property
    def partition(self) -> list[str]:
        """The columns that identify a slice in the output of `sliced`."""
        return ["_slice", *self.keys] if self.is_cut else self.keys

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add the `partition` columns if missing. Steps that preserve them share one shuffle."""
        if not self.is_cut or "_slice" in rows.columns:
            return rows
        return self._with_slice_no(rows, "_slice", self._cuts)

    def spread(self, rows: DataFrame) -> DataFrame:
        """Apply `sliced` and repartition to the task count estimated for a ``bounded`` timeline.

        By default Spark sizes tasks by compressed bytes, but sorting needs many times that memory.
        """
        rows = self.sliced(rows)
        return rows.repartition(self._tasks, *self.partition) if self._tasks else rows

    def in_ranges(self, rows: DataFrame) -> DataFrame:
        """Slice and repartition the rows evenly, with a key's slices in consecutive partitions.

        Unsplit keys are range-partitioned by hash, followed by one partition per skewed-key slice.
        The ranges reuse the existing sample; ``repartitionByRange`` would need another scan.
        """
        if not self.is_cut:
            return rows.repartition(*self.keys)
        skewed_key_bounds = [
            bound for bound in self._task_bounds if bound[0] in self._cut_keys
        ]
        hash_bounds = sorted({float(bound[0]) for bound in self._task_bounds})
        bucketizer = Bucketizer(
            splits=[-math.inf, *hash_bounds, math.inf],
            inputCol="_hash",
            outputCol="_range",
        )
        num_ranges = len(hash_bounds) + 1
        num_slices = len(skewed_key_bounds) + 1
        partition_id = when(self._is_cut_key(), num_ranges + col("_slice")).otherwise(
            col("_range")
        )
        return (
            self._with_slice_no(rows, "_slice", skewed_key_bounds)
            .withColumn("_hash", xxhash64(*self.keys))
            .transform(bucketizer.transform)
            .withColumn("_slice", partition_id.cast("int"))
            .drop("_hash", "_range")
            .repartitionById(num_ranges + num_slices, "_slice")
        )

    def with_previous(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous``, the prior row's ``columns``, and ``gap_sec``, the seconds since it."""
        row_struct = struct(*self.order, *columns)
        time_col = self.order[0]
        result_df = self.sliced(rows).withColumn(
            "previous", lag(row_struct).over(self._in_slice())
        )
        if self.is_cut:
            last_rows_df = self._per_slice(rows, {"last": F.max(row_struct)})
            result_df = self._with_past(
                result_df, last_rows_df, lag("last").over(self._across_slices())
            )
            result_df = result_df.withColumn("previous", coalesce("previous", "_past"))
        gap = seconds_between(col("previous")[time_col], time_col)
        return result_df.select(*rows.columns, "previous", gap.alias("gap_sec"))

    def first_per_instant(self, rows: DataFrame) -> DataFrame:
        """Deduplicate by key and timestamp, keeping the first row. The result stays `sliced`."""
        lagged_df = self.with_previous(self.sliced(rows))
        return lagged_df.filter(~null_as_false(col("gap_sec") == 0)).drop(
            "previous", "gap_sec"
        )

    def with_running(
        self, rows: DataFrame, sums: Sequence[str] = (), maxima: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the given columns with their running sum or running maximum per key."""
        aggregations = {name: F.sum(name) for name in sums} | {
            name: F.max(name) for name in maxima
        }
        running_window = _cumulative_window(self._in_slice(), Window.currentRow)
        result_df = self.sliced(rows).withColumns(
            {name: agg.over(running_window) for name, agg in aggregations.items()}
        )
        if self.is_cut:
            preceding_window = _cumulative_window(self._across_slices(), -1)
            carryover = struct(
                *(
                    agg.over(preceding_window).alias(name)
                    for name, agg in aggregations.items()
                )
            )
            result_df = self._with_past(
                result_df, self._per_slice(rows, aggregations), carryover
            ).withColumns(
                {name: _null_safe_add(col(name), col("_past")[name]) for name in sums}
                | {name: greatest(name, col("_past")[name]) for name in maxima}
            )
        return result_df.select(rows.columns)

    def with_sequence_no(self, rows: DataFrame) -> DataFrame:
        """Add ``seq_no``, the 1-based row number within each key."""
        return self.with_running(rows.withColumn("seq_no", lit(1)), sums=["seq_no"])

    def with_neighbours(
        self, rows: DataFrame, neighbours: Mapping[str, tuple[str, int]]
    ) -> DataFrame:
        """Add lead or lag values at fixed row offsets within each key.

        ``neighbours`` maps each output column to a source column and an offset, negative for lag.
        """

        def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
            return {
                name: lead(*source).over(window) for name, source in neighbours.items()
            }

        if not self.is_cut:
            return rows.withColumns(build_lead_columns(self._in_slice()))
        # Bucket rows into blocks by row number, replicating them to adjacent blocks that need them.
        offsets = [0, *(offset for _, offset in neighbours.values())]
        reader_seq_nos = (
            col("seq_no") - offset for offset in (max(offsets), 0, min(offsets))
        )
        first_block, own_block, last_block = (
            floor_div(seq_no, _get_min_slice_rows(rows)) for seq_no in reader_seq_nos
        )
        return (
            self.with_sequence_no(rows)
            .withColumn("_block", explode(sequence(first_block, last_block)))
            .withColumns(
                build_lead_columns(
                    Window.partitionBy(*self.keys, "_block").orderBy("seq_no")
                )
            )
            .filter(col("_block") == own_block)
            .select(*rows.columns, *neighbours)
        )

    def with_runs(
        self, rows: DataFrame, columns: Sequence[str], is_same_run: RunPredicate
    ) -> DataFrame:
        """Group each key's rows into runs and add ``run_first``, ``run_place`` and ``is_latest``.

        ``is_same_run(previous, current)`` tests whether two consecutive rows belong to one run. Its
        arguments and ``run_first``, the run's first row, are structs of the order columns and
        ``columns``. ``run_place`` is the 1-based position in the run, and ``is_latest`` flags each
        key's last row, whose run is still open.
        """
        row_struct = struct(*self.order, *columns)
        position = col("_place")
        slice_window = self._in_slice()
        is_run_start = (position == 1) | ~null_as_false(
            is_same_run(col("_previous"), row_struct)
        )
        flagged_df = (
            self.spread(rows)
            .withColumns(
                {
                    "_place": row_number().over(slice_window).cast("long"),
                    "_previous": lag(row_struct).over(slice_window),
                    "is_latest": lead(lit(False), 1, True).over(slice_window),
                }
            )
            .withColumn(
                "_start",
                when(
                    is_run_start,
                    struct(position.alias("place"), row_struct.alias("row")),
                ),
            )
        )
        result_df = flagged_df.withColumn(
            "_start",
            last("_start", ignorenulls=True).over(
                _cumulative_window(slice_window, Window.currentRow)
            ),
        )
        if self.is_cut:
            boundary_aggs = {
                "head": F.min(row_struct),
                "tail": F.max(row_struct),
                "start": F.max("_start"),
            }
            slice_stats_df = self._per_slice(
                flagged_df, {"size": count("*"), **boundary_aggs}
            )
            inherited_start = when(col("_start.place") == 1, col("_past.start"))
            result_df = self._with_past(
                result_df, *self._open_runs(slice_stats_df, is_same_run)
            ).withColumns(
                {
                    "_start": coalesce(inherited_start, "_start"),
                    "is_latest": col("is_latest")
                    & ~null_as_false(col("_past.is_followed")),
                }
            )
        return result_df.select(
            *rows.columns,
            col("_start.row").alias("run_first"),
            (position - col("_start.place") + 1).alias("run_place"),
            "is_latest",
        )

    def with_context(
        self, rows: DataFrame, sender_col: str, ttl_seconds: int
    ) -> DataFrame:
        """Apply `sliced` and copy into each slice the earlier rows still active at its start.

        A row is active for ``ttl_seconds``, or until the next row with the same ``sender_col``.
        ``is_context`` flags the copies.
        """
        sliced_df = self.sliced(rows).withColumn("is_context", lit(False))
        if not self.is_cut:
            return sliced_df
        time_col = self.order[0]
        first_slice = col("_slice") + 1
        last_slice = col("_last")
        sender_window = Window.partitionBy(*self.keys, sender_col).orderBy("_slice")
        latest_df = get_last_per_key(
            sliced_df.filter(self._is_cut_key()),
            [*self.partition, sender_col],
            self.order,
        )
        expiry_df = latest_df.withColumns(
            {"_sent": col(time_col), time_col: add_seconds(time_col, ttl_seconds)}
        )
        context_df = (
            self._with_slice_no(expiry_df, "_last", self._cuts)
            .withColumn("_last", least(last_slice, lead("_slice").over(sender_window)))
            .filter(first_slice <= last_slice)
            .withColumn("_slice", explode(sequence(first_slice, last_slice)))
            .withColumns({time_col: col("_sent"), "is_context": lit(True)})
        )
        return sliced_df.union(context_df.select(sliced_df.columns))

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")

    def _is_cut_key(self) -> Column:
        return xxhash64(*self.keys).isin(sorted(self._cut_keys))

    def _with_slice_no(
        self, rows: DataFrame, output_col: str, split_points: SplitPoints
    ) -> DataFrame:
        """Add the count of split points at or before each row (binary search); 0 for unsplit keys."""
        split_array = from_json(lit(json.dumps(split_points)), "array<array<bigint>>")
        strides = [
            2**power for power in reversed(range(len(split_points).bit_length() or 1))
        ]

        def advance_index(index: Column, stride: Column) -> Column:
            can_advance = try_element_at(split_array, index + stride) <= col("_point")
            return when(can_advance, index + stride).otherwise(index)

        slice_no = aggregate(lit(strides), lit(0), advance_index)
        return (
            rows.withColumn("_point", when(self._is_cut_key(), self._point))
            .withColumn(output_col, when(col("_point").isNull(), 0).otherwise(slice_no))
            .drop("_point")
        )

    def _per_slice(
        self, rows: DataFrame, aggregations: Mapping[str, Column]
    ) -> DataFrame:
        skewed_df = self.sliced(rows).filter(self._is_cut_key())
        return skewed_df.groupBy(*self.partition).agg(*named(aggregations))

    def _with_past(
        self, rows: DataFrame, slice_stats_df: DataFrame, carryover: Column
    ) -> DataFrame:
        """Evaluate ``carryover`` on the `_per_slice` output and broadcast-join it as ``_past``."""
        join_key = struct(*self.partition)
        carryover_df = slice_stats_df.select(
            join_key.alias("_name"), carryover.alias("_past")
        )
        return rows.join(broadcast(carryover_df), join_key == col("_name"), "left")

    def _open_runs(
        self, slice_stats_df: DataFrame, is_same_run: RunPredicate
    ) -> tuple[DataFrame, Column]:
        """Build the `_with_past` inputs: each slice's inherited run start and ``is_followed`` flag.

        The start's position is relative to the slice, so it is 0 or less. The start is null if the
        slice begins a new run.
        """
        key_window = self._across_slices()
        preceding_window = _cumulative_window(key_window, -1)
        offset = col("offset")
        previous_tail = lag("tail").over(key_window)
        linked_df = slice_stats_df.withColumns(
            {
                "linked": previous_tail.isNotNull()
                & null_as_false(is_same_run(previous_tail, col("head"))),
                "offset": zeroifnull(F.sum("size").over(preceding_window)),
                "is_followed": lead("size").over(key_window).isNotNull(),
            }
        )
        has_run_start = ~col("linked") | (col("start.place") > 1)
        own_start = when(has_run_start, _shift_position(col("start"), offset))
        inherited_start = when(col("linked"), _shift_position(col("open"), -offset))
        return (
            linked_df.withColumn(
                "open", last(own_start, ignorenulls=True).over(preceding_window)
            ),
            struct(inherited_start.alias("start"), "is_followed"),
        )


def get_sampled_order_columns(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[Column]:
    """Return the ``order`` columns, set to null except in the rows that `Timelines` samples.

    Adding these to an aggregation's grouping columns collects the sample in the same scan.
    """
    is_sampled = _hash_to_unit_interval(keys, order[-1]) <= _get_sample_rate(
        _get_min_slice_rows(rows)
    )
    return [when(is_sampled, col(name)).alias(name) for name in order]


def _compute_split_points(
    rows: DataFrame,
    keys: list[str],
    row_id_col: str,
    sort_key: Column,
    bounded: bool,
    summary: DataFrame | None,
) -> tuple[SplitPoints, SplitPoints, int | None]:
    """Compute evenly spaced ``sort_key`` values for keys that exceed one task's share of the rows.

    Returns these split points, the boundaries that divide the rows of all keys among tasks, and
    the task count. The count is None unless ``bounded`` is set and more than one task is needed.
    """
    sample_hash = _hash_to_unit_interval(keys, row_id_col)
    num_tasks = max(get_shuffle_partitions(rows.sparkSession), _MIN_TASKS)
    min_slice_rows = _get_min_slice_rows(rows)
    if (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= 2 * min_slice_rows
    ):
        # Skip the scan for small batches: a row takes at least a byte, so no key can be too large.
        return [], [], None

    if summary is not None:
        rows = summary.filter(all_not_null(row_id_col))
    sample_rate = _get_sample_rate(min_slice_rows)
    key_sizes_df = (
        rows.filter(sample_hash <= sample_rate)
        .groupBy(*keys)
        .agg((count("*") / sample_rate).alias("size"))
    )
    total_rows, max_key_rows = key_sizes_df.agg(
        zeroifnull(F.sum("size")), zeroifnull(F.max("size"))
    ).first()
    required_tasks = math.ceil(total_rows / _get_task_rows(rows)) if bounded else 0
    num_tasks = max(num_tasks, required_tasks)
    fixed_num_tasks = num_tasks if required_tasks > 1 else None
    skew_threshold = max(total_rows / num_tasks, 2 * min_slice_rows)
    if max_key_rows <= skew_threshold:
        return [], [], fixed_num_tasks

    num_slices = min(num_tasks * _SLICES_PER_TASK, MAX_SLICES)
    slice_rows = max(total_rows / num_slices, min_slice_rows)
    sample_rate = _get_sample_rate(slice_rows)
    step = round(slice_rows * sample_rate)
    sample_df = (
        rows.filter(sample_hash <= sample_rate)
        .select(sort_key.alias("point"))
        .orderBy("point")
    )
    sample_points = [row.point for row in sample_df.take(2 * num_slices * step)]
    split_points, samples_per_task = sample_points[step::step], max(
        math.ceil(len(sample_points) / num_tasks), step
    )
    splits_per_key = Counter(point[0] for point in split_points)
    split_points = [
        point
        for point in split_points
        if splits_per_key[point[0]] >= max(skew_threshold / slice_rows, 2)
    ]
    return (
        split_points,
        sample_points[samples_per_task::samples_per_task],
        fixed_num_tasks,
    )


def _hash_to_unit_interval(keys: Sequence[str], row_id_col: str) -> Column:
    # Unlike ``sample``, a hash-based filter is pushed down to the scan, ahead of any parsing.
    return F.abs(xxhash64(*keys, row_id_col) / 2.0**63)


def _get_sample_rate(slice_rows: float) -> float:
    return min(_SAMPLES_PER_SLICE / slice_rows, 1)


def _get_min_slice_rows(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(MIN_SLICE_ROWS_CONF, str(MIN_SLICE_ROWS)))


def _get_task_rows(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(TASK_ROWS_CONF, str(TASK_ROWS)))


def _to_long(rows: DataFrame, col_name: str) -> Column:
    is_timestamp = dict(rows.dtypes)[col_name] == "timestamp"
    return unix_micros(col_name) if is_timestamp else col(col_name).cast("long")


def _cumulative_window(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def _shift_position(run_start: Column, offset: Column) -> Column:
    return run_start.withField("place", run_start["place"] + offset)
