"""Approximate counts from mergeable sketches, for keys whose cardinality is too high to shuffle."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    date_add,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from forgepulse.functions.events import repository
from forgepulse.functions.times import utc_date
from forgepulse.operators.ordering import ranking_order
from forgepulse.operators.rankings import DEFAULT_REPORT_LIMIT
from forgepulse.operators.timing import select_timed_events
from forgepulse.schema import LOGIN, REPOSITORY
from forgepulse.sources.scratch import checkpoint

# At this precision, theta sketches are exact up to 2^15 distinct values (0.55% standard error above).
THETA_PRECISION = 15

# Partial sketches are spread over this many groups so that no single task has to merge them all.
MERGE_GROUPS = 256

# A frequent-items sketch with M slots has a maximum error of 3.5 N / M and a load factor of 3/4.
_ERROR_PER_SLOT = 3.5
_LOAD_FACTOR = 0.75

_PADDING_ITEMS_PER_RANK = 64


def approx_active_counts(
    events: DataFrame, precision: int = THETA_PRECISION
) -> DataFrame:
    """Estimate distinct repositories and actors per day and over a trailing seven-day window.

    Events are scanned once: weekly counts come from the union of the daily sketches. A theta sketch
    retains the smallest hashes, so estimates are unaffected by duplicates or row order.
    """
    fields = {"repositories": REPOSITORY, "actors": LOGIN}

    def hash_field(path: str) -> Column:
        """Hash non-null values so that the sketch does not skip empty strings."""
        return when(col(path).isNotNull(), xxhash64(path))

    hashes = select_timed_events(
        events, *(hash_field(path).alias(name) for name, path in fields.items())
    )
    hashes = hashes.select("*", utc_date("event_time").alias("day"), _merge_group())
    partial_sketches = hashes.groupBy("day", "merge_group").agg(
        count("*").alias("events"),
        *(theta_sketch_agg(name, precision).alias(name) for name in fields),
    )
    daily_sketches = partial_sketches.groupBy("day").agg(
        F.sum("events").alias("events"),
        *(theta_union_agg(name, precision).alias(name) for name in fields),
    )

    def estimate_distinct(sketch: Column) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketch, precision))

    def same_day_value(name: str) -> Column:
        return when(col("age") == 0, col(name))

    exploded = daily_sketches.withColumn("age", explode(lit(list(range(7)))))
    rolling_counts = exploded.groupBy(
        date_add("day", col("age")).alias("event_date")
    ).agg(
        F.sum(same_day_value("events")).alias("number_of_events"),
        *(estimate_distinct(same_day_value(name)).alias(name) for name in fields),
        *(estimate_distinct(col(name)).alias(f"{name}_7d") for name in fields),
    )
    return rolling_counts.where(col("number_of_events").isNotNull())


def approx_heavy_repos(
    events: DataFrame, limit: int = DEFAULT_REPORT_LIMIT, error: float = 0.0002
) -> DataFrame:
    """Estimate the top repositories by event count (heavy hitters).

    Counts are accurate to within ``error`` times the number of events that have a repository.
    Only fixed-size frequent-items sketches are shuffled, never a count per repository. If the
    sketches return fewer than ``limit`` repositories, the rest are all within the error bound of
    each other, so a bounded subset of them is counted to pad the result.
    """
    repos = events.where(repository().isNotNull()).select(repository())
    # A sketch omits estimates within its error bound of zero, so it can miss counts up to twice that.
    max_items = max(limit, math.ceil(_LOAD_FACTOR * 2 * _ERROR_PER_SLOT / error))
    top_k = call_function(
        "approx_top_k", col("repository"), lit(max_items), lit(max_items)
    )
    frequent_items = (
        repos.select("*", _merge_group())
        .groupBy("merge_group")
        .agg(top_k.alias("items"))
    )
    candidates = frequent_items.select(inline("items")).withColumnRenamed(
        "item", "repository"
    )

    top_repos = checkpoint(_rank_top_repos(candidates, limit))
    if top_repos.count() == limit:
        return top_repos
    bucket = pmod(xxhash64("repository"), lit(limit * _PADDING_ITEMS_PER_RANK))
    padding = repos.groupBy(bucket).agg(F.min("repository").alias("repository"))
    selected_repos = broadcast(
        top_repos.select("repository").union(padding.select("repository"))
    )
    counts = repos.join(selected_repos, "repository", "left_semi").withColumn(
        "count", lit(1)
    )
    return _rank_top_repos(counts, limit)


def _rank_top_repos(counts: DataFrame, limit: int) -> DataFrame:
    order = ranking_order("estimated_events", "repository")
    totals = counts.groupBy("repository").agg(F.sum("count").alias("estimated_events"))
    position = row_number().over(Window.orderBy(*order)).cast("long")
    return totals.orderBy(*order).limit(limit).select(position.alias("position"), "*")


def _merge_group() -> Column:
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
