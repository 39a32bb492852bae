"""Bootstrap confidence intervals for means, where heavy tails make normal intervals unreliable."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    explode,
    lit,
    percentile,
    posexplode,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from forgepulse.functions.draws import (
    DEFAULT_SEED,
    large_poisson,
    seeded_row_hash,
    uniform,
    unit_poisson,
)

# Values with at least this many occurrences get one combined weight instead of one per row.
FREQUENT_VALUE_THRESHOLD = 32


def bootstrap_means(
    df: DataFrame,
    value_col: str,
    groups: Sequence[str] = (),
    num_resamples: int = 200,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each group's exact mean, bootstrap standard error and percentile interval.

    Uses the Poisson bootstrap: each row gets a Poisson(1) weight per resample, so no task needs an
    entire group. The weights of k equal values sum to a Poisson(k) variate, so the input is first
    aggregated to value counts, and only those are replicated ``num_resamples`` times.
    """
    if num_resamples < 2 or not 0 < confidence < 1:
        raise ValueError(
            "A bootstrap needs two or more resamples and a confidence between 0 and 1"
        )
    value = col("_value")
    count = col("_count")
    weight = col("_weight")
    weighted = _with_poisson_weights(
        _build_resampling_units(df, value_col, groups, seed), num_resamples
    )
    means = weighted.groupBy(*groups, "_resample").agg(
        F.sum(count).alias("size"),
        (F.sum(count * value) / F.sum(count)).alias("mean"),
        try_divide(F.sum(weight * value), F.sum(weight)).alias("_resampled_mean"),
    )
    tail_probability = (1 - confidence) / 2
    bounds = percentile("_resampled_mean", [tail_probability, 1 - tail_probability])
    return means.groupBy(*groups).agg(
        F.max("size").alias("size"),
        F.max("mean").alias("mean"),
        stddev_samp("_resampled_mean").alias("standard_error"),
        bounds[0].alias("lower_bound"),
        bounds[1].alias("upper_bound"),
    )


def _build_resampling_units(
    df: DataFrame, value_col: str, groups: Sequence[str], seed: int
) -> DataFrame:
    """Build one resampling unit per frequent value and one per row for infrequent values."""
    counts = (
        df.where(col(value_col).isNotNull())
        .groupBy(*groups, col(value_col).cast("double").alias("_value"))
        .agg(F.count("*").alias("_count"))
    )
    count = col("_count")
    singleton_sizes = array_repeat(lit(1), count.try_cast("int"))
    unit_sizes = when(count < FREQUENT_VALUE_THRESHOLD, singleton_sizes).otherwise(
        array(count)
    )
    units = counts.select(
        *groups, "_value", posexplode(unit_sizes).alias("_unit", "_count")
    )
    return units.withColumn(
        "_ticket", seeded_row_hash(seed, *groups, "_value", "_unit")
    )


def _with_poisson_weights(units: DataFrame, num_resamples: int) -> DataFrame:
    """Explode each unit into one row per resample and assign each row a Poisson weight."""
    count = col("_count")
    resample = col("_resample")
    draw = col("_draw")
    combined_weight = large_poisson(count, draw, uniform("_ticket", -resample))
    return (
        units.withColumn("_resample", explode(sequence(lit(1), lit(num_resamples))))
        .withColumn("_draw", uniform("_ticket", resample))
        .withColumn(
            "_weight", when(count == 1, unit_poisson(draw)).otherwise(combined_weight)
        )
    )
