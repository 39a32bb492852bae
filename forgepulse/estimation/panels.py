"""Dashboard accuracy panels that compare estimated and exact means for the derived tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    monotonically_increasing_id,
    xxhash64,
)

from forgepulse.estimation.population import Population
from forgepulse.estimation.requests import Source
from forgepulse.estimation.stratified import stratified_mean
from forgepulse.estimation.tolerance import DEFAULT_TOLERANCE, audit_mean
from forgepulse.functions.draws import DEFAULT_SEED, row_position_columns
from forgepulse.functions.times import hour_of_day
from forgepulse.operators.commits import HOURLY_KEY, WORDCOUNT
from forgepulse.sources.scratch import checkpoint, stage, temporary_stages
from forgepulse.sources.tables import Table

PANEL_METRICS = [
    "population_mean",
    "sample_mean",
    "abs_error",
    "target_tolerance",
    "theoretical_tol",
    "population_size",
    "sample_size",
    "sample_fraction",
]


def wordcount_source(table: Table) -> Source:
    """Build a ``Source`` from the word-count table. Duplicate pushes are sampled independently."""
    df = table.read()
    if table.format == "parquet" and "id" in df.columns:
        return Source(df, WORDCOUNT, ["id", *row_position_columns()])
    indexed_df = stage(df.withColumn("row_no", monotonically_increasing_id()))
    return Source(indexed_df, WORDCOUNT, ["row_no"])


def hourly_source(table: Table) -> Source:
    """Build a ``Source`` from the hourly commit table."""
    return Source(table.read(), "commit_count", HOURLY_KEY)


def wordcount_population(table: Table, seed: int = DEFAULT_SEED) -> Population:
    """Build the population of words per commit message for all pushes in the word-count table."""
    df, value_col, row_key = wordcount_source(table)
    return Population(df, value_col, row_key=row_key, seed=seed)


def hourly_population(table: Table, seed: int = DEFAULT_SEED) -> Population:
    """Build the population of commits per repository-hour, grouped by UTC ``hour`` of day."""
    df, value_col, row_key = hourly_source(table)
    return Population(df, value_col, {"hour": hour_of_day("date_hour")}, row_key, seed)


def accuracy_panel(
    population: Population, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Audit each group's estimate and add its absolute error."""
    if not 0 <= tolerance <= 1:
        raise ValueError(f"The tolerance must lie from 0 to 1, not {tolerance}")
    abs_error = col("error") * F.abs("population_mean")
    return audit_mean(population, tolerance).withColumn("abs_error", abs_error)


def unpivot_metrics(panel: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Unpivot a panel's metrics into ``metric`` and ``value`` rows for tiles and bar charts."""
    metrics = panel.select(
        *groups, *(col(name).cast("double") for name in PANEL_METRICS)
    )
    return metrics.unpivot(list(groups), PANEL_METRICS, "metric", "value")


def hourly_mean_by_activity(
    hourly_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate mean commits per repository-hour, stratified by log2 of repository active hours."""
    # A repository has at most one row per hour, so the date range bounds the window partition size.
    active_hours = count("*").over(Window.partitionBy("name"))
    log2_bucket = length(F.bin(active_hours)) - 1
    values = hourly_df.where(col("commit_count").isNotNull()).select(
        "commit_count",
        log2_bucket.alias("stratum"),
        xxhash64(*HOURLY_KEY).alias("row_key"),
    )
    with temporary_stages(hourly_df.sparkSession) as materialize:
        estimate = stratified_mean(
            materialize(values), "commit_count", "stratum", ["row_key"], seed=seed
        )
        return checkpoint(estimate)
