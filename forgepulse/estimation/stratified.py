"""Mean estimation using stratified sampling, which covers even the smallest strata."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, sqrt

from forgepulse.estimation.sampling import (
    PROBABILITY_COL,
    GROUP_SIZE_COL,
    sampling_fraction,
    draw_by_group,
)
from forgepulse.functions.columns import ColumnOrName, null_to_zero
from forgepulse.functions.draws import DEFAULT_SEED, seeded_row_hash, uniform
from forgepulse.functions.precision import moments
from forgepulse.operators.joins import null_safe_join
from forgepulse.sources.scratch import checkpoint


def stratified_mean(
    df: DataFrame,
    value_col: str,
    stratum_col: str,
    row_key: Sequence[ColumnOrName],
    fraction: float = 0.02,
    min_rows: int = 100,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row with the estimated mean, its standard error and the exact mean.

    Samples ``fraction`` of each stratum's non-null values, with a minimum expected sample size of
    ``min_rows``, and weights each stratum by its share of all values. Scans the input twice.
    """
    values = df.where(col(value_col).isNotNull()).select(
        col(stratum_col).alias("stratum"),
        col(value_col).alias("value"),
        uniform(seeded_row_hash(seed, *row_key)).alias("draw"),
    )
    probability = greatest(lit(fraction), sampling_fraction(min_rows, GROUP_SIZE_COL))
    strata = values.groupBy("stratum").agg(
        count("*").alias(GROUP_SIZE_COL), F.sum("value").alias("total")
    )
    strata = checkpoint(strata.withColumn(PROBABILITY_COL, probability))
    sampled = draw_by_group(values, strata, ["stratum"], col("draw"))
    sample_stats = sampled.groupBy("stratum").agg(*moments("value"))

    stratum_size = col(GROUP_SIZE_COL)
    population_size = F.sum(GROUP_SIZE_COL)
    variance_of_total = F.sum(
        F.pow(null_to_zero("std") * stratum_size, 2) / col("size")
    )
    return null_safe_join(strata, sample_stats, ["stratum"], "left").agg(
        count("*").cast("int").alias("strata"),
        null_to_zero(population_size).alias("population_size"),
        (F.sum("total") / population_size).alias("population_mean"),
        null_to_zero(F.sum("size")).alias("sample_size"),
        (F.sum(col("mean") * stratum_size) / population_size).alias("estimated_mean"),
        (sqrt(variance_of_total) / population_size).alias("standard_error"),
    )
