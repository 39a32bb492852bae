"""Analyses of the hourly commit table.

The table has at most one row per repository and hour. A window partitioned by repository therefore
holds under 9,000 rows per year, regardless of how many pushes the repository receives.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    lag,
    percentile,
    try_divide,
    weekday,
)

from forgepulse.functions.columns import prevent_filter_pushdown, null_to_zero
from forgepulse.functions.times import hour_number, hour_of_day, utc_date
from forgepulse.operators.statistics import QUARTILES, outlier_fences

HOURS_PER_WEEK = 7 * 24


def drop_null_hours(hourly: DataFrame) -> DataFrame:
    """Drop rows with a null ``date_hour``."""
    return prevent_filter_pushdown(hourly, "date_hour").where(
        col("date_hour").isNotNull()
    )


def commits_by_weekday_hour(hourly: DataFrame) -> DataFrame:
    """Aggregate commits by UTC weekday (Monday = 1) and hour, keeping empty hours of the week."""
    hour_of_week = weekday(utc_date("date_hour")) * 24 + hour_of_day("date_hour")
    totals = (
        drop_null_hours(hourly)
        .groupBy(hour_of_week.alias("cell"))
        .agg(
            count("commit_count").alias("repo_hours"),
            F.sum("commit_count").alias("commits"),
        )
    )
    all_hours = hourly.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).toDF("cell")
    commits = null_to_zero("commits")
    return all_hours.join(broadcast(totals), "cell", "left").select(
        (floor(col("cell") / 24) + 1).cast("int").alias("weekday"),
        (col("cell") % 24).cast("int").alias("hour"),
        null_to_zero("repo_hours").alias("repo_hours"),
        commits.alias("commits"),
        try_divide("commits", "repo_hours").alias("mean_commits"),
        try_divide(commits, F.sum("commits").over(Window.partitionBy())).alias("share"),
    )


def with_trailing_24h_totals(hourly: DataFrame) -> DataFrame:
    """Add each repository's rolling 24-hour totals and the hours since its previous active hour."""
    series = drop_null_hours(hourly.dropna(subset="name")).withColumn(
        "_hour", hour_number("date_hour")
    )
    hour = col("_hour")
    repo_window = Window.partitionBy("name").orderBy(hour)
    trailing_window = repo_window.rangeBetween(-23, 0)
    return series.select(
        *hourly.columns,
        null_to_zero(F.sum("commit_count").over(trailing_window)).alias("commits_24h"),
        count("*").over(trailing_window).alias("active_hours_24h"),
        (hour - lag(hour).over(repo_window)).alias("hours_since_previous"),
    )


def outlier_hours(hourly: DataFrame) -> DataFrame:
    """Return the hours in which a repository's commit count exceeds its own upper IQR fence."""
    series = drop_null_hours(hourly.dropna(subset=["name", "commit_count"]))
    repo_window = Window.partitionBy("name")
    quartiles = percentile("commit_count", [QUARTILES["q1"], QUARTILES["q3"]]).over(
        repo_window
    )
    with_quartiles = series.withColumns(
        {"box": quartiles, "active_hours": count("*").over(repo_window)}
    )
    _, upper_fence = outlier_fences(col("box")[0], col("box")[1])
    return with_quartiles.where(col("commit_count") > upper_fence).select(
        *hourly.columns, upper_fence.alias("upper_fence"), "active_hours"
    )
