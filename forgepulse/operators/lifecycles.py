"""Aggregate events into pull request, issue backlog and repository histories.

First and last events are selected with min and max over a struct that starts with time and id.
Unlike a window function, this allows map-side aggregation, so hot keys stay cheap.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from forgepulse.functions.events import (
    in_pull_request_family,
    is_issue,
    is_pull_request,
    repository,
)
from forgepulse.functions.times import parse_event_time, utc_date
from forgepulse.operators.joins import skew_safe_lookup
from forgepulse.operators.ordering import ranking_order, with_running_total
from forgepulse.operators.timing import select_timed_repo_events
from forgepulse.schema import ACTION, FORKS_COUNT, OPEN_ISSUES_COUNT
from forgepulse.sources.scratch import checkpoint

STATE_CHANGES = ("opened", "reopened", "closed")


def pull_request_lifecycles(events: DataFrame) -> DataFrame:
    """Return one row per pull request with its state, open and close times, and review count.

    Events can be missing, so a closed pull request may have no 'opened' event. A pull request
    that appears only in review events has the state 'unknown'.
    """
    pr_number = col("payload.pull_request.number")
    pr_events = select_timed_repo_events(
        events.where(in_pull_request_family() & pr_number.isNotNull()),
        "id",
        "type",
        pr_number.alias("pr_number"),
        col(ACTION).alias("action"),
        col("payload.pull_request.merged").alias("merged"),
    )
    action = when(is_pull_request(), col("action"))
    state_change = when(
        action.isin(*STATE_CHANGES), struct("event_time", "id", "action", "merged")
    )
    pr_summary = pr_events.groupBy("repository", "pr_number").agg(
        F.max(state_change).alias("last"),
        F.min(when(action == "opened", col("event_time"))).alias("opened_at"),
        count_distinct(when(~is_pull_request(), col("id"))).alias("reviews"),
    )

    is_closed = col("last.action") == "closed"
    state = (
        when(col("last").isNull(), "unknown")
        .when(is_closed & col("last.merged"), "merged")
        .when(is_closed, "closed")
        .otherwise("open")
    )
    closed_at = when(is_closed, col("last.event_time"))
    seconds_to_close = (unix_micros(closed_at) - unix_micros("opened_at")) / 1_000_000
    return pr_summary.select(
        "repository",
        "pr_number",
        state.alias("state"),
        "opened_at",
        closed_at.alias("closed_at"),
        seconds_to_close.cast("long").alias("seconds_to_close"),
        "reviews",
    )


def issue_backlog(events: DataFrame) -> DataFrame:
    """Count issue state changes per repository and day, with the cumulative net backlog change."""
    changes = events.where(is_issue() & col(ACTION).isin(*STATE_CHANGES))
    changes = select_timed_repo_events(
        changes, "id", col(ACTION).alias("action")
    ).distinct()
    daily_counts = changes.groupBy(
        "repository", utc_date("event_time").alias("event_date")
    ).agg(
        *(count_if(col("action") == action).alias(action) for action in STATE_CHANGES)
    )
    net_change = col("opened") + col("reopened") - col("closed")
    cumulative_window = Window.partitionBy("repository").orderBy("event_date")
    return daily_counts.withColumn(
        "backlog_change", F.sum(net_change).over(cumulative_window)
    )


def counter_growth(events: DataFrame) -> DataFrame:
    """Return the first, latest and peak fork and open-issue counts for each repository."""
    counters = {"forks_count": FORKS_COUNT, "open_issues_count": OPEN_ISSUES_COUNT}
    snapshots = select_timed_repo_events(
        events.where(in_pull_request_family()),
        "id",
        *(col(path).alias(name) for name, path in counters.items()),
    ).distinct()
    id_cols = ["repository", "event_time", "id"]
    readings = snapshots.unpivot(id_cols, list(counters), "counter", "value").dropna(
        subset="value"
    )
    sort_key = struct("event_time", "id", "value")
    counter_stats = readings.groupBy("repository", "counter").agg(
        count("*").alias("readings"),
        F.min(sort_key)["value"].alias("first_count"),
        F.max(sort_key)["value"].alias("latest_count"),
        F.max("value").alias("peak_count"),
    )
    return counter_stats.withColumn("growth", col("latest_count") - col("first_count"))


def renamed_repositories(events: DataFrame) -> DataFrame:
    """Return one row per name of each renamed repository, along with its most recent name.

    The rankings count each name separately; ``repository_events`` is the total across all names.
    Events with unparseable timestamps are counted but do not affect ``first_seen``/``last_seen``.
    """
    name_stats = checkpoint(
        events.where(col("repo.id").isNotNull() & repository().isNotNull())
        .select(
            col("repo.id").alias("repo_id"),
            repository(),
            parse_event_time().alias("event_time"),
        )
        .groupBy("repo_id", "repository")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            count("*").alias("number_of_events"),
        )
    )
    repo_stats = name_stats.groupBy("repo_id").agg(
        count("*").alias("names"),
        F.max(struct("last_seen", "repository"))["repository"].alias("current_name"),
        F.sum("number_of_events").alias("repository_events"),
    )
    renamed_repos = checkpoint(repo_stats.where(col("names") > 1))
    return skew_safe_lookup(name_stats, renamed_repos, "repo_id", "names")


def rank_across_renames(events: DataFrame) -> DataFrame:
    """Rank all repositories by event count, listing each ``repo.id`` under its most recent name.

    A missing id is inferred from the repository name if that name maps to exactly one id.
    The remaining events are grouped by name and keep a null id.
    """
    repo_id = col("repo_id")
    name = col("repository")
    name_stats = checkpoint(
        events.groupBy(col("repo.id").alias("repo_id"), repository()).agg(
            count("*").alias("events"),
            F.max(struct(parse_event_time(), "id")).alias("latest"),
        )
    )
    id_lookup = (
        name_stats.where(repo_id.isNotNull() & name.isNotNull())
        .groupBy("repository")
        .agg(when(count("*") == 1, F.min(repo_id)).alias("repo_id"))
    )
    imputed = (
        name_stats.where(repo_id.isNull())
        .drop("repo_id")
        .join(id_lookup, "repository", "left")
    )
    repo_stats = (
        name_stats.where(repo_id.isNotNull())
        .unionByName(imputed.withColumn("latest", lit(None)))
        .groupBy("repo_id", when(repo_id.isNull(), name).alias("own_name"))
        .agg(
            max_by(name, when(name.isNotNull(), col("latest"))).alias("current_name"),
            F.sum("events").alias("total_number_of_events"),
            count_distinct(name).alias("name_count"),
        )
    )
    columns = ["repo_id", "repository", "total_number_of_events", "name_count"]
    repos = repo_stats.withColumn(
        "repository", coalesce("own_name", "current_name")
    ).select(columns)
    order = [
        *ranking_order("total_number_of_events", "repository"),
        repo_id.asc_nulls_last(),
    ]
    return with_running_total(repos, "position", lit(1), [], order).select(
        "position", *columns
    )
