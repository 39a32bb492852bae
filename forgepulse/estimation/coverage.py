"""Empirical coverage of the estimator's 95% confidence interval for a column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, pmod

from forgepulse.estimation.population import Population
from forgepulse.estimation.tolerance import (
    AUDIT_PILOT_SIZE,
    DEFAULT_TOLERANCE,
    audit_mean,
)
from forgepulse.functions.columns import ColumnOrName
from forgepulse.functions.draws import DEFAULT_SEED, seeded_row_hash


def estimate_coverage(
    df: DataFrame,
    value_col: ColumnOrName,
    row_key: Sequence[ColumnOrName],
    tolerance: float = DEFAULT_TOLERANCE,
    pilot_size: int = AUDIT_PILOT_SIZE,
    trials: int = 100,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the trial count and empirical coverage for each estimation outcome.

    Rows are randomly split into ``trials`` subsets, and each subset's mean is estimated and audited
    independently, sharing the same two scans. ``within_claim`` should be about 0.95. It is lower
    for heavy-tailed data, where a sample that misses the tail underestimates the variance and is
    accepted; a larger pilot sample helps in that case.
    """
    trial = pmod(seeded_row_hash(seed, *row_key), lit(trials))
    population = Population(df, value_col, {"trial": trial}, row_key, seed)
    error = col("error")
    return (
        audit_mean(population, tolerance, pilot_size)
        .groupBy("outcome")
        .agg(
            count("*").alias("trials"),
            avg("sample_size").alias("mean_sample_size"),
            avg(error).alias("mean_error"),
            avg((error <= col("theoretical_tol")).cast("int")).alias("within_claim"),
            avg((error <= tolerance).cast("int")).alias("within_target"),
        )
    )
