"""Queries that build and analyze the word-count and hourly commit tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from forgepulse.functions.times import parse_event_time, hour_of_day
from forgepulse.operators import commits, hourly_series, sessions, statistics
from forgepulse.plans.preparation import (
    store_commit_wordcounts,
    store_hourly_commit_counts,
)
from forgepulse.queries.sql_parts import (
    ACTIVITY_CTE,
    HOURLY_CTE,
    IN_PULL_REQUEST_FAMILY,
    PUSH_WORDS_CTE,
)
from forgepulse.schema import MESSAGES
from forgepulse.sources import dataset
from forgepulse.sources.scratch import checkpoint, temporary_stages
from forgepulse.sources.tables import Table


def build_wordcount_table(spark: SparkSession, data_dir: str) -> Table:
    """Build and store the dataset's word-count table."""
    table = Table.in_scratch(spark, "commit-wordcount")
    store_commit_wordcounts(dataset.events(spark, data_dir), table)
    return table


def build_hourly_table(spark: SparkSession, data_dir: str) -> Table:
    """Build and store the dataset's hourly commit table."""
    table = Table.in_scratch(spark, "hourly-commit-count")
    store_hourly_commit_counts(dataset.events(spark, data_dir), table)
    return table


def _hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return commits.hourly_commit_counts(dataset.events(spark, data_dir))


def push_word_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each push's listed commit count and mean words per message, with no threshold."""
    listed_commits = array_size(MESSAGES).alias("listed_commits")
    return commits.push_word_averages(
        dataset.events(spark, data_dir), carry=["id", listed_commits]
    )


PUSH_WORD_AVERAGE_SQL = f"""WITH {ACTIVITY_CTE}, {PUSH_WORDS_CTE}
SELECT id, len(words)::INT AS listed_commits, avg_commit_wordcount FROM push_words"""


def commit_wordcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the word-count table: pushes averaging fewer than 15 words per message."""
    return build_wordcount_table(spark, data_dir).read()


COMMIT_WORDCOUNT_SQL = f"""WITH {ACTIVITY_CTE}, {PUSH_WORDS_CTE}
SELECT id, avg_commit_wordcount FROM push_words WHERE avg_commit_wordcount < 15"""


def hourly_commit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the hourly commit table: commit counts by repository and UTC hour."""
    return build_hourly_table(spark, data_dir).read()


HOURLY_COMMIT_COUNT_SQL = f"WITH {ACTIVITY_CTE}, {HOURLY_CTE} SELECT * FROM hourly"


def wordcount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of words per message, including pushes at or above the 15-word cutoff."""
    return commits.wordcount_histogram(dataset.events(spark, data_dir))


WORDCOUNT_HISTOGRAM_SQL = f"""WITH {ACTIVITY_CTE}, {PUSH_WORDS_CTE},
counts AS (
    SELECT bucket::INT AS bucket, count(avg_commit_wordcount) AS pushes
    FROM range(16) AS buckets(bucket) LEFT JOIN push_words
        ON avg_commit_wordcount >= bucket AND (avg_commit_wordcount < bucket + 1 OR bucket = 15)
    GROUP BY 1)
SELECT *, pushes / nullif(sum(pushes) OVER (), 0) AS share,
    sum(pushes) OVER (ORDER BY bucket) / nullif(sum(pushes) OVER (), 0) AS cumulative_share
FROM counts"""


def wordcount_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize commit message length by repository language, as last reported in pull requests."""
    return commits.wordcount_by_language(dataset.events(spark, data_dir))


WORDCOUNT_BY_LANGUAGE_SQL = f"""WITH {ACTIVITY_CTE}, {PUSH_WORDS_CTE},
languages AS (
    SELECT repository, language FROM activity
    WHERE {IN_PULL_REQUEST_FAMILY} AND language IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY repository ORDER BY event_time DESC NULLS LAST, id DESC) = 1)
SELECT language, count(*) AS pushes, avg(avg_commit_wordcount) AS mean,
    stddev_samp(avg_commit_wordcount) AS std, 1.96 * std / (sqrt(pushes) * nullif(mean, 0)) AS tol
FROM push_words LEFT JOIN languages USING (repository) WHERE avg_commit_wordcount < 15 GROUP BY 1"""


def commits_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate commits by day of week and hour of day."""
    return hourly_series.commits_by_weekday_hour(_hourly_counts(spark, data_dir))


COMMITS_BY_WEEKDAY_HOUR_SQL = f"""WITH {ACTIVITY_CTE}, {HOURLY_CTE},
cells AS (
    SELECT (cell // 24 + 1)::INT AS weekday, (cell % 24)::INT AS hour,
        count(commit_count) AS repo_hours, coalesce(sum(commit_count), 0)::BIGINT AS commits
    FROM range(168) AS week(cell) LEFT JOIN hourly
        ON isodow(date_hour) = cell // 24 + 1 AND hour(date_hour) = cell % 24
    GROUP BY cell)
SELECT *, commits / nullif(repo_hours, 0) AS mean_commits,
    commits / nullif(sum(commits) OVER (), 0) AS share
FROM cells"""


def hourly_commit_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's hourly series with trailing 24-hour totals and inactivity gaps."""
    return hourly_series.with_trailing_24h_totals(_hourly_counts(spark, data_dir))


HOURLY_COMMIT_TRAILING_SQL = f"""WITH {ACTIVITY_CTE}, {HOURLY_CTE}
SELECT *, coalesce(sum(commit_count) OVER last_day, 0)::BIGINT AS commits_24h,
    count(*) OVER last_day AS active_hours_24h,
    date_diff('hour', lag(date_hour) OVER (PARTITION BY name ORDER BY date_hour), date_hour)
        AS hours_since_previous
FROM hourly WHERE name IS NOT NULL AND date_hour IS NOT NULL
WINDOW last_day AS (PARTITION BY name ORDER BY date_hour RANGE INTERVAL 23 HOURS PRECEDING)"""


def hourly_commit_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a repository's commit count exceeds its own upper IQR fence."""
    return hourly_series.outlier_hours(_hourly_counts(spark, data_dir))


HOURLY_COMMIT_OUTLIERS_SQL = f"""WITH {ACTIVITY_CTE}, {HOURLY_CTE},
series AS (SELECT * FROM hourly WHERE date_hour IS NOT NULL AND commit_count IS NOT NULL),
boxes AS (
    SELECT name, quantile_cont(commit_count, 0.25) AS q1, quantile_cont(commit_count, 0.75) AS q3,
        count(*) AS active_hours
    FROM series GROUP BY 1)
SELECT name, date_hour, commit_count, q3 + 1.5 * (q3 - q1) AS upper_fence, active_hours
FROM series JOIN boxes USING (name) WHERE commit_count > upper_fence"""


def group_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of commits per repository-hour, by hour of day."""
    hourly = _hourly_counts(spark, data_dir).withColumn(
        "hour", hour_of_day("date_hour")
    )
    return statistics.box_stats(hourly, "commit_count", ["hour"])


GROUP_BOX_STATS_SQL = f"""WITH {ACTIVITY_CTE}, {HOURLY_CTE},
boxed AS (
    SELECT hour(date_hour)::INT AS hour, commit_count,
        quantile_cont(commit_count, 0.25) OVER same_hour AS q1,
        quantile_cont(commit_count, 0.5) OVER same_hour AS median,
        quantile_cont(commit_count, 0.75) OVER same_hour AS q3,
        commit_count BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM hourly WHERE commit_count IS NOT NULL WINDOW same_hour AS (PARTITION BY hour(date_hour)))
SELECT hour, count(*) AS size, q1, median, q3, min(commit_count) FILTER (inside) AS lower_whisker,
    max(commit_count) FILTER (inside) AS upper_whisker, count(*) FILTER (NOT inside) AS outliers
FROM boxed GROUP BY ALL"""


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate box plot statistics of words per message, by hour of day."""
    hour = hour_of_day(parse_event_time()).alias("hour")
    pushes = commits.pushes_with_word_average(
        dataset.events(spark, data_dir), carry=[hour]
    )
    with temporary_stages(spark) as stage:
        return checkpoint(
            statistics.approx_box_stats(stage(pushes), commits.WORDCOUNT, ["hour"])
        )


def push_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize pushes, starting a new session after more than 30 minutes of inactivity."""
    return sessions.push_sessions(dataset.events(spark, data_dir))


PUSH_SESSIONS_SQL = f"""WITH {ACTIVITY_CTE},
pushes AS (
    SELECT repository, login AS actor_login, event_time, size,
        event_time - lag(event_time) OVER (PARTITION BY repository, login ORDER BY event_time)
            AS pause
    FROM activity
    WHERE type = 'PushEvent' AND repository IS NOT NULL AND login IS NOT NULL
        AND event_time IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
        OVER (PARTITION BY repository, actor_login ORDER BY event_time) AS session_no
    FROM pushes)
SELECT repository, actor_login, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS number_of_pushes, sum(size)::BIGINT AS number_of_commits
FROM numbered GROUP BY repository, actor_login, session_no"""
