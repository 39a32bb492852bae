"""Exact summary statistics for numeric columns: precision of the mean and box plot statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    greatest,
    inline,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from forgepulse.functions.columns import ColumnOrName, null_to_zero
from forgepulse.functions.precision import achieved_tolerance, moments, required_size
from forgepulse.operators.joins import broadcast_if_small, null_safe_join
from forgepulse.operators.ordering import with_running_total
from forgepulse.sources.scratch import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Tukey's fences lie this many interquartile ranges below Q1 and above Q3.
FENCE_DISTANCE = 1.5


def mean_precision(df: DataFrame, metrics: Mapping[str, ColumnOrName]) -> DataFrame:
    """Compute ``mean``, ``std``, ``size`` and achieved ``tol`` for each metric in a single scan."""
    summaries = [
        struct(lit(name).alias("metric"), *moments(column))
        for name, column in metrics.items()
    ]
    metric_stats = df.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )
    return metric_stats.select(
        "metric", "mean", "std", "size", achieved_tolerance().alias("tol")
    )


def required_sample_sizes(
    df: DataFrame,
    value_col: ColumnOrName,
    tolerance: float,
    group_cols: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Compute the sample size needed to estimate each group's mean within ``tolerance``.

    Each group is treated as a pilot sample.
    """
    if not tolerance > 0:
        raise ValueError(f"The tolerance must be above 0, not {tolerance}")
    pilot_stats = df.groupBy(*group_cols).agg(*moments(value_col))
    return pilot_stats.withColumn("required_size", required_size(tolerance))


def pool_moments(partial_stats: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Combine the ``size``, ``mean`` and ``std`` of disjoint subsets into per-group statistics."""
    size, mean = col("size"), col("mean")
    total_size = F.sum(size)
    pooled_mean = try_divide(F.sum(size * mean), total_size)
    ss_within = null_to_zero(F.sum((size - 1) * F.pow("std", 2)))
    ss_between = F.sum(size * mean * mean) - total_size * pooled_mean * pooled_mean
    # Discard the floating-point error left by the subtraction when all subset means are equal.
    ss_between = when(F.min(mean) < F.max(mean), greatest(ss_between, lit(0.0)))
    sum_of_squares = ss_within + null_to_zero(ss_between)
    variance = when(total_size > 1, try_divide(sum_of_squares, total_size - 1))
    return partial_stats.groupBy(*group_cols).agg(
        total_size.alias("size"), pooled_mean.alias("mean"), sqrt(variance).alias("std")
    )


def outlier_fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return the inclusive lower and upper bounds for non-outlier values (Tukey's fences)."""
    margin = FENCE_DISTANCE * (q3 - q1)
    return q1 - margin, q3 + margin


def box_stats(df: DataFrame, value_col: str, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact, linearly interpolated quartiles, whiskers and the outlier count per group.

    Spark's ``percentile`` collects all distinct values of a group in one task. To avoid that, this
    counts each value first and locates the quartiles with a range-partitioned cumulative count.
    """
    values = _select_non_null_values(df, value_col, group_cols)
    counts = values.groupBy(*group_cols, "_value").agg(count("*").alias("_count"))
    counts = checkpoint(
        with_running_total(counts, "_through", "_count", group_cols, ["_value"])
    )
    group_sizes = checkpoint(
        counts.groupBy(*group_cols).agg(F.sum("_count").alias("size"))
    )

    def value_at(index: Column) -> Column:
        return F.min(when(col("_through") > index, col("_value"))).cast("double")

    def quantile(probability: float) -> Column:
        rank = probability * (col("size") - 1)
        lower = value_at(floor(rank))
        upper = value_at(ceil(rank))
        return lower + (upper - lower) * (rank - floor(rank))

    counts_with_size = null_safe_join(
        counts, broadcast_if_small(group_sizes), group_cols
    )
    quartiles = [
        quantile(probability).alias(name) for name, probability in QUARTILES.items()
    ]
    quartile_stats = counts_with_size.groupBy(*group_cols, "size").agg(*quartiles)
    return _with_whiskers(quartile_stats, counts, group_cols, weight=col("_count"))


def approx_box_stats(
    df: DataFrame, value_col: str, group_cols: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Approximate ``box_stats`` without sorting, for very large groups of mostly distinct values.

    Each quartile is an observed value whose rank is off by at most ``rank_error`` times the group
    size. Whiskers and outliers are exact for those quartiles. The input is scanned twice.
    """
    values = _select_non_null_values(df, value_col, group_cols)
    estimates = percentile_approx(
        "_value", list(QUARTILES.values()), round(1 / rank_error)
    )
    quartiles = [
        estimates[index].cast("double").alias(name)
        for index, name in enumerate(QUARTILES)
    ]
    quartile_stats = values.groupBy(*group_cols).agg(
        count("*").alias("size"), *quartiles
    )
    return _with_whiskers(quartile_stats, values, group_cols, weight=lit(1))


def _select_non_null_values(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    return df.where(col(value_col).isNotNull()).select(
        *group_cols, col(value_col).alias("_value")
    )


def _with_whiskers(
    quartile_stats: DataFrame,
    values: DataFrame,
    group_cols: Sequence[str],
    weight: Column,
) -> DataFrame:
    value = col("_value")
    is_inlier = value.between(*outlier_fences(col("q1"), col("q3")))
    joined = null_safe_join(
        values, broadcast_if_small(checkpoint(quartile_stats)), group_cols
    )
    return joined.groupBy(*quartile_stats.columns).agg(
        F.min(when(is_inlier, value)).alias("lower_whisker"),
        F.max(when(is_inlier, value)).alias("upper_whisker"),
        null_to_zero(F.sum(when(~is_inlier, weight))).alias("outliers"),
    )
