"""Nested samples stored as table partitions, so that estimates benefit from partition pruning.

Sampling at query time still requires a full scan. Here each row is stored once, in the partition of
the smallest sample that contains it. A sample consists of its own tier and all smaller tiers.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from forgepulse.functions.columns import ColumnOrName
from forgepulse.functions.draws import DEFAULT_SEED, seeded_row_hash, uniform
from forgepulse.functions.precision import achieved_tolerance, moments
from forgepulse.operators.joins import null_safe_join
from forgepulse.sources.scratch import checkpoint
from forgepulse.sources.tables import Table

# Each tier samples 1 in N rows, smallest sample first. The last tier is the full table.
TIERS = (1000, 100, 10, 1)


def write_tiers(
    table: Table,
    df: DataFrame,
    row_key: Sequence[ColumnOrName],
    seed: int = DEFAULT_SEED,
) -> bool:
    """Write ``df`` partitioned by tier unless the table is complete. Return True if written."""
    draw = uniform(seeded_row_hash(seed, *row_key))
    tier = coalesce(*(when(draw < 1 / one_in, one_in) for one_in in TIERS))
    return table.materialize(lambda: df.withColumn("tier", tier), partition_by="tier")


def read_tier(table: Table, one_in: int) -> DataFrame:
    """Read the sample with inclusion probability 1 / ``one_in``, pruning all other partitions."""
    if one_in not in TIERS:
        raise ValueError(f"The tiers are {TIERS}, not {one_in}")
    return table.read().where(col("tier") >= one_in).drop("tier")


def summarise_tier(table: Table, value_col: str, one_in: int) -> DataFrame:
    """Return one row with the sample size, mean and achieved tolerance of a tier."""
    return (
        read_tier(table, one_in)
        .agg(*moments(value_col))
        .select(
            lit(one_in).alias("one_in"),
            col("size").alias("sample_size"),
            col("mean").alias("sample_mean"),
            achieved_tolerance().alias("theoretical_tol"),
        )
    )


def summarise_tiers(table: Table, value_col: str) -> DataFrame:
    """Return summary statistics for each tier, along with the population size."""
    tiers = reduce(
        DataFrame.union, [summarise_tier(table, value_col, one_in) for one_in in TIERS]
    )
    totals = table.read().agg(count(value_col).alias("population_size"))
    return null_safe_join(tiers, totals, [], "left").select(
        "one_in", "population_size", *tiers.columns[1:]
    )


def estimate_from_tiers(
    table: Table, value_col: str, tolerance: float, min_rows: int = 30
) -> DataFrame:
    """Summarise the smallest tier that meets the tolerance, falling back to the full table.

    Each tier is ten times the size of the previous one, so rejected tiers add a ninth to the data
    read. Tiers with fewer than ``min_rows`` values are rejected because their variance estimate is
    unreliable.
    """
    if not tolerance >= 0:
        raise ValueError(f"The tolerance must be 0 or more, not {tolerance}")
    is_acceptable = (col("theoretical_tol") <= tolerance) & (
        col("sample_size") >= min_rows
    )
    for one_in in TIERS[:-1] if tolerance > 0 else ():
        summary = checkpoint(summarise_tier(table, value_col, one_in))
        if not summary.where(is_acceptable).isEmpty():
            return summary
    return summarise_tier(table, value_col, TIERS[-1])
