"""The two tables derived from pushes: words per commit message, and commits per hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    least,
    lit,
    struct,
    try_divide,
)

from forgepulse.functions.columns import ColumnOrName, prevent_filter_pushdown
from forgepulse.functions.events import (
    in_pull_request_family,
    is_push,
    language,
    repository,
)
from forgepulse.functions.precision import achieved_tolerance, moments
from forgepulse.functions.times import truncate_to_hour, parse_event_time
from forgepulse.functions.words import mean_word_count
from forgepulse.operators.statistics import pool_moments
from forgepulse.schema import MESSAGES, PUSH_SIZE, REPOSITORY

WORDCOUNT = "avg_commit_wordcount"
HOURLY_KEY = ["name", "date_hour"]

# Pushes that average this many words per message or more are excluded as outliers.
WORDY_THRESHOLD = 15


def push_word_averages(
    events: DataFrame, carry: Sequence[ColumnOrName] = ("id",)
) -> DataFrame:
    """Return each push's mean words per commit message, passing through the ``carry`` columns.

    The mean is over the listed commits, which may be fewer than ``payload.size``. It is 0.0 for a
    push without commits, and null if the list or any message in it is missing.
    """
    return events.where(is_push()).select(
        *carry, mean_word_count(MESSAGES).alias(WORDCOUNT)
    )


def pushes_with_word_average(
    events: DataFrame, carry: Sequence[ColumnOrName] = ("id",)
) -> DataFrame:
    """Return the rows of ``push_word_averages`` with a non-null mean."""
    averages = prevent_filter_pushdown(push_word_averages(events, carry), WORDCOUNT)
    return averages.where(col(WORDCOUNT).isNotNull())


def commit_wordcounts(
    events: DataFrame,
    carry: Sequence[ColumnOrName] = ("id",),
    threshold: float = WORDY_THRESHOLD,
) -> DataFrame:
    """Build the word-count table from pushes with mean words per message below ``threshold``."""
    return pushes_with_word_average(events, carry).where(col(WORDCOUNT) < threshold)


def push_commit_counts(
    events: DataFrame, carry: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Project events onto the hourly commit table schema, assuming that all are pushes."""
    return events.select(
        *carry,
        col(REPOSITORY).alias("name"),
        truncate_to_hour(parse_event_time()).alias("date_hour"),
        col(PUSH_SIZE).alias("commit_count"),
    )


def merge_commit_counts(counts: DataFrame) -> DataFrame:
    """Sum commit counts by repository and hour. The sum is null if all counts are null."""
    return counts.groupBy(HOURLY_KEY).agg(F.sum("commit_count").alias("commit_count"))


def hourly_commit_counts(events: DataFrame) -> DataFrame:
    """Build the hourly commit table by summing push sizes per repository and UTC hour.

    Hours without pushes have no row. A missing name or unparseable timestamp is a null in the key.
    """
    return merge_commit_counts(push_commit_counts(events.where(is_push())))


def wordcount_histogram(
    events: DataFrame, last_bucket: int = WORDY_THRESHOLD
) -> DataFrame:
    """Count pushes by mean words per message, rounded down and capped at ``last_bucket``."""
    bucket = least(floor(WORDCOUNT), lit(last_bucket)).alias("bucket")
    counts = (
        pushes_with_word_average(events, carry=())
        .groupBy(bucket)
        .agg(count("*").alias("pushes"))
    )
    buckets = events.sparkSession.range(last_bucket + 1, numPartitions=1).toDF("bucket")
    histogram = buckets.join(broadcast(counts), "bucket", "left").fillna(0)

    total = F.sum("pushes").over(Window.partitionBy())
    running_total = F.sum("pushes").over(Window.orderBy("bucket"))
    return histogram.select(
        col("bucket").cast("int"),
        "pushes",
        try_divide("pushes", total).alias("share"),
        try_divide(running_total, total).alias("cumulative_share"),
    )


def repository_languages(events: DataFrame) -> DataFrame:
    """Return each repository's latest known ``language``. Unparseable timestamps sort as oldest."""
    has_required_fields = repository().isNotNull() & language().isNotNull()
    record = struct(parse_event_time().alias("at"), "id", language()).alias("reading")
    records = events.where(in_pull_request_family() & has_required_fields).select(
        repository(), record
    )
    return records.groupBy("repository").agg(
        F.max("reading")["language"].alias("language")
    )


def wordcount_by_language(events: DataFrame) -> DataFrame:
    """Compute the word-count mean, standard deviation and tolerance by repository language.

    Pushes are pre-aggregated by repository, so a busy repository does not skew the join.
    """
    pushes = commit_wordcounts(events, carry=[repository()])
    by_repository = pushes.groupBy("repository").agg(*moments(WORDCOUNT))
    with_language = by_repository.join(
        repository_languages(events), "repository", "left"
    )
    return pool_moments(with_language, ["language"]).select(
        "language",
        col("size").alias("pushes"),
        "mean",
        "std",
        achieved_tolerance().alias("tol"),
    )
