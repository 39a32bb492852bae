"""Mean estimation within a relative tolerance, using a pilot sample and at most one resample.

A sample's *achieved tolerance* is the half-width of its 95% confidence interval, relative to its
mean. The ``outcome`` column records how each estimate was produced:

================  ==========================================================================
``pilot``         The pilot sample met the tolerance.
``resample``      A new sample, sized from the pilot's variance, met the tolerance.
``exact_size``    The required size is at least the population size, or cannot be estimated.
``exact_miss``    The resample missed the tolerance. It has no margin, so about half do.
``exact_forced``  The tolerance is 0, or the caller requested all the data.
================  ==========================================================================

Exact outcomes report the true mean, the population size and a tolerance of 0. All groups and
settings are evaluated together, usually in two scans and never more than three.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from forgepulse.estimation.population import (
    DRAW_NUMBER_COL,
    Population,
    Sampler,
    empty_sample,
)
from forgepulse.estimation.sampling import PROBABILITY_COL, GROUP_SIZE_COL
from forgepulse.operators.joins import null_safe_join
from forgepulse.sources.scratch import checkpoint

DEFAULT_TOLERANCE = 0.2
DEFAULT_PILOT_SIZE = 60
AUDIT_PILOT_SIZE = 30
AUDIT_DECIMALS = 5

SETTINGS = ["target_tolerance", "expected_pilot_size"]

_PILOT_DRAW = 1
_RESAMPLE_DRAW = 2


def estimate_mean(
    population: Population,
    tolerance: float = DEFAULT_TOLERANCE,
    pilot_size: int = DEFAULT_PILOT_SIZE,
    use_all_data: bool = False,
) -> DataFrame:
    """Return the estimated mean of each group, with its sample statistics and outcome."""
    return _estimate_with_shared_settings(
        population, tolerance, pilot_size, use_all_data
    ).select(
        *population.groups,
        "sample_mean",
        "sample_size",
        "population_size",
        "theoretical_tol",
        "used_all_data",
        "outcome",
        "pilot_size",
        "pilot_tol",
        "resample_tol",
    )


def rows_used(
    population: Population,
    tolerance: float = DEFAULT_TOLERANCE,
    pilot_size: int = DEFAULT_PILOT_SIZE,
    use_all_data: bool = False,
) -> DataFrame:
    """Return the rows ``estimate_mean`` uses, with all their columns and the sample statistics."""
    samples = _estimate_with_shared_settings(
        population, tolerance, pilot_size, use_all_data
    ).select(
        *population.groups,
        col("population_size").alias(GROUP_SIZE_COL),
        PROBABILITY_COL,
        DRAW_NUMBER_COL,
        "outcome",
        "sample_size",
        "sample_mean",
        "theoretical_tol",
    )
    return population.rows_of(samples)


def audit_mean(
    population: Population,
    tolerance: float = DEFAULT_TOLERANCE,
    pilot_size: int = AUDIT_PILOT_SIZE,
) -> DataFrame:
    """Compare each group's estimate with its exact mean, rounding the results for display only.

    The tolerance holds at 95% confidence, so ``error`` occasionally exceeds it.
    """

    def round_column(name: str, expr: Column | None = None) -> Column:
        return F.round(name if expr is None else expr, AUDIT_DECIMALS).alias(name)

    return _estimate_with_shared_settings(
        population, tolerance, pilot_size, use_all_data=False
    ).select(
        *population.groups,
        round_column("population_mean"),
        round_column("sample_mean"),
        round_column("error"),
        "population_size",
        "sample_size",
        round_column("sample_fraction", try_divide("sample_size", "population_size")),
        "target_tolerance",
        round_column("theoretical_tol"),
        "used_all_data",
        "outcome",
        "pilot_size",
        "pilot_tol",
    )


def sweep_tolerances(
    population: Population, steps: int = 200, pilot_size: int = AUDIT_PILOT_SIZE
) -> DataFrame:
    """Estimate the mean at evenly spaced tolerances from 0 to 1, reusing the same random draws."""
    if steps < 1:
        raise ValueError(f"A sweep needs at least one step, not {steps}")
    validate_pilot_size(pilot_size)
    cases = population.totals.withColumn("step", explode(sequence(lit(0), lit(steps))))
    cases = cases.withColumns(
        {
            "target_tolerance": col("step") / steps,
            "expected_pilot_size": lit(pilot_size),
        }
    )
    return estimate_cases(population, cases, settings=["step"]).select(
        *population.groups,
        "step",
        "target_tolerance",
        "population_mean",
        "population_size",
        "outcome",
        "pilot_size",
        "pilot_tol",
        "sample_mean",
        "sample_size",
        "theoretical_tol",
        "used_all_data",
        "error",
    )


def estimate_for_settings(population: Population, settings: DataFrame) -> DataFrame:
    """Return one ``estimate_cases`` row per distinct combination of group and ``SETTINGS``."""
    distinct_settings = settings.select(*population.groups, *SETTINGS).distinct()
    cases = null_safe_join(
        distinct_settings, population.totals, population.groups, "left"
    )
    cases = cases.withColumn(
        "population", coalesce("population", empty_sample(lit(1.0)))
    )
    return estimate_cases(population, checkpoint(cases), SETTINGS)


def estimate_cases(
    population: Population, cases: DataFrame, settings: Sequence[str] = ()
) -> DataFrame:
    """Estimate the mean for each case: a row of population totals with its own ``SETTINGS``."""
    target_tol = col("target_tolerance")
    pilot = col("pilot")
    resample = col("resample")
    totals = col("population")

    pilot_size = when(target_tol > 0, col("expected_pilot_size"))
    required_size = required_size_from_sample(target_tol, pilot)
    resample_size = when(
        (pilot["tol"] > target_tol) & (required_size < totals["size"]), required_size
    )
    with Sampler(population, draws=_RESAMPLE_DRAW) as sampler:
        cases = sampler.with_sample(cases, "pilot", pilot_size, _PILOT_DRAW, settings)
        cases = sampler.with_sample(
            cases, "resample", resample_size, _RESAMPLE_DRAW, settings
        )

    outcome = (
        when(pilot.isNull(), "exact_forced")
        .when(pilot["tol"] <= target_tol, "pilot")
        .when(resample.isNull(), "exact_size")
        .when(resample["tol"] <= target_tol, "resample")
        .otherwise("exact_miss")
    )
    from_pilot = col("outcome") == "pilot"
    from_resample = col("outcome") == "resample"
    exact = totals.withField("tol", lit(0.0))
    accepted = when(from_pilot, pilot).when(from_resample, resample).otherwise(exact)
    estimates = cases.withColumn("outcome", outcome).withColumn("accepted", accepted)
    mean = col("accepted.mean")
    output_cols = {
        "population_size": totals["size"],
        "population_mean": totals["mean"],
        "pilot_size": pilot["size"],
        "pilot_tol": pilot["tol"],
        "resample_tol": resample["tol"],
        "sample_size": col("accepted.size"),
        "sample_mean": mean,
        "theoretical_tol": col("accepted.tol"),
        "error": try_divide(F.abs(totals["mean"] - mean), F.abs(totals["mean"])),
        "used_all_data": ~(from_pilot | from_resample),
        PROBABILITY_COL: col("accepted.chance"),
        DRAW_NUMBER_COL: when(from_resample, _RESAMPLE_DRAW).otherwise(_PILOT_DRAW),
    }
    return estimates.withColumns(output_cols).drop(
        "population", "pilot", "resample", "accepted"
    )


def required_size_from_sample(tolerance: Column | float, sample: Column) -> Column:
    """Estimate the sample size needed to meet the tolerance; null if ``sample`` has no ``tol``."""
    return sample["size"] * F.pow(try_divide(sample["tol"], lit(tolerance)), 2)


def validate_pilot_size(pilot_size: int) -> None:
    """Raise ``ValueError`` unless the expected pilot sample size is at least 1."""
    if not pilot_size >= 1:
        raise ValueError(
            f"The expected pilot size must be at least 1, not {pilot_size}"
        )


def _estimate_with_shared_settings(
    population: Population, tolerance: float, pilot_size: int, use_all_data: bool
) -> DataFrame:
    if not tolerance >= 0:
        raise ValueError(f"The tolerance must be 0 or more, not {tolerance}")
    validate_pilot_size(pilot_size)
    target_tol = 0.0 if use_all_data else float(tolerance)
    settings = {
        "target_tolerance": lit(target_tol),
        "expected_pilot_size": lit(pilot_size),
    }
    return estimate_cases(population, population.totals.withColumns(settings))
