"""ML queries over the event log: forecasting, clustering, classification and topic modelling."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from forgepulse.models import classifiers, clusters, forecast, topics
from forgepulse.operators.commits import hourly_commit_counts
from forgepulse.sources import dataset

FORECAST_DAY = date(2024, 3, 17)
TRAIN_TEST_SPLIT_AT = datetime(2024, 3, 14, tzinfo=UTC)


def repo_commit_forecast(
    spark: SparkSession, data_dir: str, day: date = FORECAST_DAY
) -> DataFrame:
    """Forecast each repository's commit count for ``day`` from the preceding days."""
    return forecast.forecast_commits(
        hourly_commit_counts(dataset.events(spark, data_dir)), day
    )


def repo_activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all repositories into at most eight clusters by activity volume and mix."""
    return clusters.cluster_repositories(dataset.events(spark, data_dir))


def automated_push_classifier(
    spark: SparkSession, data_dir: str, split_at: datetime = TRAIN_TEST_SPLIT_AT
) -> DataFrame:
    """Score how likely each test-set push is to be automated, using only content features."""
    return classifiers.score_automated_pushes(dataset.events(spark, data_dir), split_at)


def pull_request_merge_model(
    spark: SparkSession, data_dir: str, split_at: datetime = TRAIN_TEST_SPLIT_AT
) -> DataFrame:
    """Predict the merge probability for each pull request close event in the test set."""
    return classifiers.score_pull_request_merges(
        dataset.events(spark, data_dir), split_at
    )


def commit_message_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commit message topics and each repository's topic distribution."""
    return topics.repository_topics(dataset.events(spark, data_dir))
