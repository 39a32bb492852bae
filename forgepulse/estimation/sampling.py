"""Deterministic Bernoulli sampling.

A row's random draw depends only on the seed and its ``row_key``. Rows with the same key are
included or excluded together, so the measured value should not be used as the key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from forgepulse import schema
from forgepulse.functions.columns import ColumnOrName, null_to_zero
from forgepulse.functions.draws import DEFAULT_SEED, seeded_row_hash, uniform
from forgepulse.functions.precision import Z_95
from forgepulse.operators.joins import fits_broadcast, get_hot_keys, null_safe_join
from forgepulse.sources.scratch import checkpoint

# Internal per-group columns. The underscore prefix avoids collisions with the caller's columns.
PROBABILITY_COL = "_chance"
GROUP_SIZE_COL = "_group_size"

COUNTED_TYPES = (schema.PUSH, schema.FORK, schema.ISSUE, *schema.PULL_REQUEST_FAMILY)


def sampling_fraction(
    expected_size: Column | float, population_size: ColumnOrName
) -> Column:
    """Return the per-row inclusion probability for the expected sample size, capped at 1."""
    return least(try_divide(lit(expected_size), population_size), lit(1.0))


def sample_to_size(
    rows: DataFrame,
    expected_size: float,
    row_key: Sequence[ColumnOrName] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample about ``expected_size`` rows without replacement. No rows are shuffled.

    Without a key, the sample is reproducible only if partitioning and row order are unchanged.
    """
    if not expected_size >= 0:
        raise ValueError(f"The expected size cannot be {expected_size}")
    fraction = min(1.0, expected_size / max(rows.count(), 1))
    if not row_key:
        return rows.sample(fraction, seed)
    return rows.where(uniform(seeded_row_hash(seed, *row_key)) < fraction)


def draw_by_group(
    rows: DataFrame, fractions: DataFrame, groups: Sequence[str], draw: Column
) -> DataFrame:
    """Return rows whose ``draw`` is below their group's fraction, joined with the group's columns.

    ``fractions`` has one materialized row per group, with ``GROUP_SIZE_COL`` and
    ``PROBABILITY_COL``; groups with a null probability are skipped. If the remaining groups are
    small enough to broadcast, no rows are shuffled. Otherwise, hot keys are pre-filtered map-side
    with a bounded broadcast, so only their sampled rows and the other groups are shuffled.
    """
    active_groups = fractions.where(col(PROBABILITY_COL).isNotNull())
    if groups and fits_broadcast(active_groups):
        active_groups = broadcast(active_groups)
    elif groups:
        thresholds = fractions.select(
            *groups,
            GROUP_SIZE_COL,
            null_to_zero(PROBABILITY_COL).alias(PROBABILITY_COL),
        )
        joined = null_safe_join(
            rows, get_hot_keys(thresholds, GROUP_SIZE_COL), groups, "left"
        )
        rows = joined.where(draw < coalesce(PROBABILITY_COL, lit(1.0))).drop(
            GROUP_SIZE_COL, PROBABILITY_COL
        )
    return null_safe_join(rows, active_groups, groups).where(
        draw < col(PROBABILITY_COL)
    )


def stratified_sample(
    rows: DataFrame,
    groups: Sequence[str],
    rows_per_group: int,
    row_key: Sequence[ColumnOrName],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample about ``rows_per_group`` rows from each group, keeping all rows of smaller groups.

    Adds ``group_size`` and a sampling ``weight`` that scales sums back to the full table.
    """
    if not rows_per_group > 0:
        raise ValueError(f"The rows per group must be above 0, not {rows_per_group}")
    size = col(GROUP_SIZE_COL)
    sizes = rows.groupBy(*groups).agg(count("*").alias(GROUP_SIZE_COL))
    fractions = checkpoint(
        sizes.withColumn(PROBABILITY_COL, sampling_fraction(rows_per_group, size))
    )
    sampled = draw_by_group(
        rows, fractions, groups, uniform(seeded_row_hash(seed, *row_key))
    )
    weight = size / least(size, lit(rows_per_group))
    return sampled.withColumns({"group_size": size, "weight": weight}).drop(
        GROUP_SIZE_COL, PROBABILITY_COL
    )


def sampled_type_counts(
    events: DataFrame, one_in: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate counts of the main event types and 'other' by sampling, with 95% margins of error."""
    event_type = when(col("type").isin(*COUNTED_TYPES), col("type")).otherwise("other")
    sampled = events.where(uniform(seeded_row_hash(seed, "id")) < 1 / one_in).select(
        event_type.alias("kind")
    )

    # Aggregate into columns and unpivot so that types missing from the sample still get a row.
    event_types = [*COUNTED_TYPES, "other"]
    counts = sampled.agg(
        *(count_if(col("kind") == name).alias(name) for name in event_types)
    )
    sampled_count = col("sampled_events")
    return counts.unpivot([], event_types, "event_type", "sampled_events").withColumns(
        {
            "estimated_events": sampled_count * one_in,
            "margin": Z_95 * sqrt(sampled_count * one_in * (one_in - 1)),
        }
    )
