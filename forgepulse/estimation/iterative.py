"""Iterative mean estimation that resamples until the relative tolerance is met or all data is used."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_size,
    coalesce,
    col,
    lit,
    try_element_at,
    when,
)

from forgepulse.estimation.population import (
    DRAW_NUMBER_COL,
    SAMPLE_TYPE,
    Population,
    Sampler,
)
from forgepulse.estimation.sampling import PROBABILITY_COL, GROUP_SIZE_COL
from forgepulse.estimation.tolerance import (
    DEFAULT_PILOT_SIZE,
    validate_pilot_size,
    required_size_from_sample,
)

MAX_DRAWS = 10


def estimate_mean_iteratively(
    population: Population,
    tolerance: float,
    first_size: int = DEFAULT_PILOT_SIZE,
    max_draws: int = MAX_DRAWS,
) -> DataFrame:
    """Estimate each group's mean from the first sample that meets the tolerance or uses all values.

    Each iteration draws a new sample, sized from the previous sample's statistics; iteration
    ``max_draws`` uses the full population. All groups and draws share one scan, and converged
    groups keep their result. ``sample_sizes`` lists the size of each draw.
    """
    last = _get_sample_at(-1)
    previous = _get_sample_at(-2)
    return _sample_until_converged(population, tolerance, first_size, max_draws).select(
        *population.groups,
        col("population.size").alias("population_size"),
        array_size("samples").alias("rounds"),
        last["size"].alias("sample_size"),
        last["mean"].alias("sample_mean"),
        last["tol"].alias("theoretical_tol"),
        previous["size"].alias("previous_size"),
        previous["tol"].alias("previous_tol"),
        _is_full_population(last).alias("used_all_data"),
        col("samples.size").alias("sample_sizes"),
    )


def get_iterative_sample_rows(
    population: Population,
    tolerance: float,
    first_size: int = DEFAULT_PILOT_SIZE,
    max_draws: int = MAX_DRAWS,
) -> DataFrame:
    """Return the rows in the final sample of ``estimate_mean_iteratively``, with all columns."""
    samples = _sample_until_converged(
        population, tolerance, first_size, max_draws
    ).select(
        *population.groups,
        col("population.size").alias(GROUP_SIZE_COL),
        _get_sample_at(-1)["chance"].alias(PROBABILITY_COL),
        array_size("samples").alias(DRAW_NUMBER_COL),
    )
    return population.rows_of(samples)


def _sample_until_converged(
    population: Population, tolerance: float, first_size: int, max_draws: int
) -> DataFrame:
    """Resample until all groups converge and return the totals with a ``samples`` history array."""
    if not 0 < tolerance < 1:
        raise ValueError(
            f"The tolerance must lie strictly between 0 and 1, not {tolerance}"
        )
    if max_draws < 1:
        raise ValueError(f"At least one draw is needed, not {max_draws}")
    validate_pilot_size(first_size)

    last = _get_sample_at(-1)
    population_size = col("population.size")
    needs_sample = ~coalesce(
        _is_full_population(last) | (last["tol"] <= tolerance), lit(False)
    )
    updated_samples = array_compact(array_append("samples", col("newest")))

    group_stats = population.totals.withColumn(
        "samples", array().cast(f"array<{SAMPLE_TYPE}>")
    )
    next_size = lit(first_size)
    with Sampler(population, max_draws) as sampler:
        for draw_number in range(1, max_draws + 1):
            expected_size = when(
                needs_sample, next_size if draw_number < max_draws else population_size
            )
            group_stats = sampler.with_sample(
                group_stats, "newest", expected_size, draw_number
            )
            group_stats = group_stats.withColumn("samples", updated_samples).drop(
                "newest"
            )
            if group_stats.where(needs_sample).isEmpty():
                break
            next_size = coalesce(
                required_size_from_sample(tolerance, last), population_size
            )
    return group_stats


def _get_sample_at(index: int) -> Column:
    return try_element_at("samples", lit(index))


def _is_full_population(sample: Column) -> Column:
    return sample["size"] == col("population.size")
