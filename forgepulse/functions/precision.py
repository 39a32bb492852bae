"""Margin of error and sample size calculations for estimating a mean."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, sqrt, stddev_samp, try_divide

from forgepulse.functions.columns import ColumnOrName, as_column

# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def moments(value_col: ColumnOrName) -> list[Column]:
    """Return aggregates for the ``size``, ``mean`` and sample ``std`` of the non-null values."""
    return [
        count(value_col).alias("size"),
        avg(value_col).alias("mean"),
        stddev_samp(value_col).alias("std"),
    ]


def achieved_tolerance(
    size: ColumnOrName = "size", mean: ColumnOrName = "mean", std: ColumnOrName = "std"
) -> Column:
    """Return the relative 95% margin of error; null for fewer than two values or a mean of 0."""
    return try_divide(Z_95 * as_column(std), sqrt(size) * F.abs(mean))


def required_size(
    tolerance: Column | float, mean: ColumnOrName = "mean", std: ColumnOrName = "std"
) -> Column:
    """Return the unrounded sample size needed to meet the tolerance, given ``mean`` and ``std``."""
    return F.pow(try_divide(Z_95 * as_column(std), as_column(mean) * tolerance), 2)
