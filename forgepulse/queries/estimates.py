"""Sampling queries and approximate mean estimation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from forgepulse.estimation import panels, sampling, tiers, tolerance
from forgepulse.estimation.bootstrap import bootstrap_means
from forgepulse.estimation.coverage import estimate_coverage
from forgepulse.estimation.iterative import estimate_mean_iteratively
from forgepulse.estimation.population import Population
from forgepulse.estimation.requests import process_requests
from forgepulse.functions.draws import row_position_columns
from forgepulse.functions.events import is_push, repository
from forgepulse.functions.times import hour_of_day
from forgepulse.operators import statistics
from forgepulse.operators.commits import (
    WORDCOUNT,
    commit_wordcounts,
    hourly_commit_counts,
)
from forgepulse.queries.commits import build_hourly_table, build_wordcount_table
from forgepulse.queries.sql_parts import ACTIVITY_CTE
from forgepulse.schema import FORKS_COUNT, OPEN_ISSUES_COUNT, PUSH_SIZE, REPOSITORY
from forgepulse.sources import dataset
from forgepulse.sources.tables import Table

METRICS = {
    "size": PUSH_SIZE,
    "forks_count": FORKS_COUNT,
    "open_issues_count": OPEN_ISSUES_COUNT,
}


def _push_size_population(spark: SparkSession, data_dir: str, **by: str) -> Population:
    pushes = dataset.events(spark, data_dir).where(is_push())
    return Population(pushes, PUSH_SIZE, by, row_key=["id", *row_position_columns()])


def _wordcount_population(spark: SparkSession, data_dir: str) -> Population:
    return panels.wordcount_population(build_wordcount_table(spark, data_dir))


def _hourly_commit_population(spark: SparkSession, data_dir: str) -> Population:
    return panels.hourly_population(build_hourly_table(spark, data_dir))


def _build_sample_tier_table(spark: SparkSession, data_dir: str) -> Table:
    table = Table.in_scratch(spark, "wordcount-tiers")
    tiers.write_tiers(
        table, commit_wordcounts(dataset.events(spark, data_dir)), row_key=["id"]
    )
    return table


def mean_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation, count and relative 95% CI half-width per metric."""
    return statistics.mean_precision(dataset.events(spark, data_dir), METRICS)


MEAN_PRECISION_SQL = f"WITH {ACTIVITY_CTE}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{metric}' AS metric, avg(x) AS mean, stddev_samp(x) AS std, count(x) AS size,
        1.96 * std / (sqrt(count(x)) * nullif(abs(mean), 0)) AS tol
    FROM (SELECT {metric} AS x FROM activity)"""
    for metric in METRICS
)


def required_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample size needed per repository to estimate mean push size within 20%."""
    pushes = dataset.events(spark, data_dir).where(is_push())
    return statistics.required_sample_sizes(pushes, PUSH_SIZE, 0.2, [repository()])


REQUIRED_SAMPLE_SIZE_SQL = """
SELECT repo.name AS repository, count(payload.size) AS size, avg(payload.size) AS mean,
    stddev_samp(payload.size) AS std, pow(1.96 * std / (nullif(mean, 0) * 0.2), 2) AS required_size
FROM repo_events WHERE type = 'PushEvent' GROUP BY 1"""


def sample_to_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of about 400 events."""
    sample = sampling.sample_to_size(
        dataset.events(spark, data_dir), 400, row_key=["id"]
    )
    return sample.select("id", "type", "created_at", repository())


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of about 30 events per repository, so active ones don't dominate."""
    events = dataset.events(spark, data_dir).select("id", repository(), "type")
    return sampling.stratified_sample(
        events, ["repository"], rows_per_group=30, row_key=["id"]
    )


def sampled_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts per event type from a 10% sample, with 95% margins of error."""
    return sampling.sampled_type_counts(dataset.events(spark, data_dir), one_in=10)


def approx_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean push size at 20% tolerance.

    Uses a pilot sample and at most one resample before falling back to the exact mean.
    """
    return tolerance.estimate_mean(_push_size_population(spark, data_dir), 0.2)


def approx_mean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pushes used to estimate mean push size at 30% tolerance."""
    return tolerance.rows_used(_push_size_population(spark, data_dir), 0.3).select(
        "id",
        repository(),
        PUSH_SIZE,
        "outcome",
        "sample_size",
        "sample_mean",
        "theoretical_tol",
    )


def approx_mean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each metric's estimated mean (20% tolerance) with its exact mean."""
    metrics = dataset.events(spark, data_dir).select(
        xxhash64("id", *row_position_columns()).alias("row_key"),
        *(col(path).alias(metric) for metric, path in METRICS.items()),
    )
    values = metrics.unpivot("row_key", list(METRICS), "metric", "value")
    population = Population(
        values, "value", by={"metric": "metric"}, row_key=["row_key", "metric"]
    )
    return tolerance.audit_mean(population, 0.2)


def approx_mean_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare estimated (20% tolerance) and exact mean push size per repository."""
    return tolerance.audit_mean(
        _push_size_population(spark, data_dir, repository=REPOSITORY), 0.2
    )


def approx_mean_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure empirical coverage over 100 separate estimates of mean push size."""
    pushes = dataset.events(spark, data_dir).where(is_push())
    return estimate_coverage(pushes, PUSH_SIZE, row_key=["id", *row_position_columns()])


def approx_mean_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean words per commit message, resampling until a 10% tolerance is met."""
    population = _wordcount_population(spark, data_dir)
    return estimate_mean_iteratively(population, 0.1).drop("sample_sizes")


def approx_mean_iterative_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean commits per repository-hour, resampling each hour of day to 20% tolerance."""
    population = _hourly_commit_population(spark, data_dir)
    return estimate_mean_iteratively(population, 0.2).drop("sample_sizes")


def wordcount_accuracy(
    spark: SparkSession, data_dir: str, target: float = 0.2
) -> DataFrame:
    """Compare estimated (``target`` tolerance) and exact mean words per commit message."""
    return panels.accuracy_panel(_wordcount_population(spark, data_dir), target)


def wordcount_accuracy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot ``wordcount_accuracy`` into metric/value rows for dashboard tiles and bar charts."""
    return panels.unpivot_metrics(wordcount_accuracy(spark, data_dir))


def hourly_commit_accuracy(
    spark: SparkSession, data_dir: str, target: float = 0.2
) -> DataFrame:
    """Compare estimated and exact mean commits per active repository-hour, by hour of day."""
    return panels.accuracy_panel(_hourly_commit_population(spark, data_dir), target)


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean word count for each of the 201 tolerance slider values."""
    return tolerance.sweep_tolerances(_wordcount_population(spark, data_dir))


def estimate_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and process a batch of estimate requests, each at its requested tolerance."""
    sources = {
        "commit_wordcount": panels.wordcount_source(
            build_wordcount_table(spark, data_dir)
        ),
        "hourly_commit_count": panels.hourly_source(
            build_hourly_table(spark, data_dir)
        ),
    }
    return process_requests(dataset.estimate_requests(spark, data_dir), sources)


def stratified_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean commits per repository-hour from a sample stratified by repository activity."""
    return panels.hourly_mean_by_activity(
        hourly_commit_counts(dataset.events(spark, data_dir))
    )


def bootstrap_mean_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap intervals for mean commits per repository-hour, by hour of day."""
    hourly = hourly_commit_counts(dataset.events(spark, data_dir))
    by_hour = hourly.withColumn("hour", hour_of_day("date_hour"))
    return bootstrap_means(by_hour, "commit_count", ["hour"])


def stored_sample_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write four nested sample tiers of the word-count table, then read and summarise each."""
    return tiers.summarise_tiers(_build_sample_tier_table(spark, data_dir), WORDCOUNT)


def approx_mean_from_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean words per commit message from the smallest tier that meets 10% tolerance."""
    return tiers.estimate_from_tiers(
        _build_sample_tier_table(spark, data_dir), WORDCOUNT, 0.1
    )
