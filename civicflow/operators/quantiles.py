"""Exact quantiles that never hold a group's values in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, when

from civicflow.functions.columns import floor_div
from civicflow.sources.scratch import materialize

# Bins per factor of e, which makes each about 0.4 % wide.
_BIN_RESOLUTION = 256


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each key's ``median`` of a low-cardinality column, shuffling only value counts."""
    counts = _with_ranks(df.groupBy(*keys, value_col).count(), keys, value_col)
    middle_ranks = (floor_div(col("_total") + offset, 2) for offset in (1, 2))
    lower, upper = (
        F.max(when(_contains_rank(rank), col(value_col))) for rank in middle_ranks
    )
    return counts.groupBy(*keys).agg((lower / 2 + upper / 2).alias("median"))


def compute_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percent: int
) -> DataFrame:
    """Compute each key's nearest-rank ``percentile`` at ``percent`` %.

    Intended for non-negative, high-cardinality values. The first pass builds a logarithmic
    histogram to find the bin containing the target rank; the second ranks only that bin's values.
    """
    binned = df.withColumn("_bin", floor(log1p(value_col) * _BIN_RESOLUTION))
    rank = floor_div(col("_total") * percent + 99, 100)
    target_bins = materialize(
        _with_ranks(binned.groupBy(*keys, "_bin").count(), keys, "_bin")
        .filter(_contains_rank(rank))
        .select(*keys, "_bin", (rank - col("_before")).alias("_rank"))
    )
    candidates = (
        binned.join(target_bins, [*keys, "_bin"])
        .groupBy(*keys, "_rank", value_col)
        .count()
    )
    return (
        _with_ranks(candidates, keys, value_col)
        .filter(_contains_rank(col("_rank")))
        .select(*keys, col(value_col).alias("percentile"))
    )


def _with_ranks(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_count = F.sum("count").over(running_window) - col("count")
    return counts.withColumns(
        {"_before": preceding_count, "_total": F.sum("count").over(full_window)}
    )


def _contains_rank(rank: Column) -> Column:
    return (rank - col("_before")).between(1, col("count"))
