"""Mergeable quantile sketches for non-negative values, stored as DataFrame rows.

A sketch is a histogram with logarithmically spaced buckets (Masson, Rim and Lee, "DDSketch", 2019).
Sketches are merged by summing their counts, so the result is independent of partitioning and row
order. Each bucket is a separate row, so even merging one very large group is distributed across
many tasks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    lit,
    log,
    sort_array,
    struct,
    when,
)

from forgepulse.functions.columns import null_to_zero

# Maximum relative error of a quantile estimate.
RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` of non-null values per group and ``bucket``. Zeros get a null bucket."""
    bucket = ceil(log(value_col) / math.log(_BUCKET_GROWTH_FACTOR)).alias("bucket")
    return df.dropna(subset=value_col).groupBy(*keys, bucket).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up sketches to the coarser grouping given by ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return each group's value ``count`` and estimated ``quantiles`` at ``probabilities``."""
    sorted_buckets = sort_array(collect_list(struct("bucket", "count"))).alias(
        "buckets"
    )
    groups = sketches.groupBy(*keys).agg(F.sum("count").alias("count"), sorted_buckets)

    def estimate_quantile(probability: float) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            updated = entry.withField("count", acc["count"] + entry["count"])
            return when(acc["count"] < probability * col("count"), updated).otherwise(
                acc
            )

        initial = struct(lit(None), lit(0)).cast("struct<bucket: long, count: long>")
        bucket = aggregate("buckets", initial, accumulate)["bucket"]
        return null_to_zero(
            2 * F.pow(_BUCKET_GROWTH_FACTOR, bucket) / (_BUCKET_GROWTH_FACTOR + 1)
        )

    return groups.select(
        *keys, "count", array(*map(estimate_quantile, probabilities)).alias("quantiles")
    )
