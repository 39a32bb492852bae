"""Rankings broken down by day, language and owner."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    date_add,
    struct,
    substring_index,
)

from forgepulse.functions.columns import null_to_zero
from forgepulse.functions.events import is_pull_request, language, repository
from forgepulse.functions.times import utc_date
from forgepulse.operators.joins import broadcast_if_small
from forgepulse.operators.ordering import ranking_order, top_n_per_group
from forgepulse.operators.rankings import DEFAULT_REPORT_LIMIT
from forgepulse.operators.timing import select_timed_events, select_timed_repo_events
from forgepulse.schema import LOGIN
from forgepulse.sources.scratch import checkpoint


def daily_top_repos(events: DataFrame, limit: int = DEFAULT_REPORT_LIMIT) -> DataFrame:
    """Return each day's top repositories by event count, with their previous-day rank and count."""
    counts = checkpoint(
        select_timed_repo_events(events)
        .groupBy(utc_date("event_time").alias("event_date"), "repository")
        .agg(F.count("*").alias("number_of_events"))
    )
    order = ranking_order("number_of_events", "repository")
    top_repos = checkpoint(top_n_per_group(counts, "event_date", order, limit))
    previous_ranks = _previous_day_ranks(top_repos, counts)
    return top_repos.join(previous_ranks, ["event_date", "repository"], "left").select(
        "event_date",
        "position",
        "repository",
        "number_of_events",
        "previous_position",
        null_to_zero("previous_events").alias("previous_events"),
    )


def _previous_day_ranks(top_repos: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the previous-day rank of each top repository that had events on that day.

    The rank may be far outside the top N. It is computed by counting the repositories ranked at or
    above it, which avoids sorting or shuffling a full day of data.
    """

    def previous_day_counts(repo_alias: str, count_alias: str) -> DataFrame:
        return counts.select(
            date_add("event_date", 1).alias("event_date"),
            col("repository").alias(repo_alias),
            col("number_of_events").alias(count_alias),
        )

    join_keys = ["event_date", "repository"]
    top_keys = broadcast_if_small(top_repos.select(join_keys))
    previous = checkpoint(
        previous_day_counts("repository", "previous_events").join(top_keys, join_keys)
    )

    diff = col("rival_events") - col("previous_events")
    ranks_at_or_above = (diff > 0) | ((diff == 0) & (col("rival") <= col("repository")))
    return (
        previous_day_counts("rival", "rival_events")
        .join(broadcast_if_small(previous), "event_date")
        .where(ranks_at_or_above)
        .groupBy(*join_keys, "previous_events")
        .agg(F.count("*").alias("previous_position"))
    )


def top_repos_per_language(
    events: DataFrame, limit: int = DEFAULT_REPORT_LIMIT
) -> DataFrame:
    """Return each language's top repositories by PR events, with their share of its total."""
    counts = (
        events.where(
            is_pull_request() & language().isNotNull() & repository().isNotNull()
        )
        .groupBy(language(), repository())
        .agg(F.count("*").alias("number_of_PRs"))
    )
    totals = counts.groupBy("language").agg(F.sum("number_of_PRs").alias("total"))
    top_repos = top_n_per_group(
        counts, "language", ranking_order("number_of_PRs", "repository"), limit
    )
    return top_repos.join(totals, "language").select(
        "language",
        "position",
        "repository",
        "number_of_PRs",
        (col("number_of_PRs") / col("total")).alias("share"),
    )


def language_daily_share(events: DataFrame) -> DataFrame:
    """Compute each language's daily share of pull request events and its previous-day share.

    ``previous_share`` is 0 if the previous day had only other languages, and null if it had none.
    """
    counts = checkpoint(
        select_timed_events(
            events.where(is_pull_request() & language().isNotNull()), language()
        )
        .groupBy(utc_date("event_time").alias("event_date"), "language")
        .agg(F.count("*").alias("number_of_PR_events"))
    )
    count = col("number_of_PR_events")
    totals = counts.groupBy("event_date").agg(F.sum(count).alias("total"))

    next_day = date_add("event_date", 1).alias("event_date")
    previous_counts = counts.select(next_day, "language", count.alias("previous"))
    previous_totals = totals.select(next_day, col("total").alias("previous_total"))
    return (
        counts.join(previous_counts, ["event_date", "language"], "left")
        .join(totals.join(previous_totals, "event_date", "left"), "event_date")
        .select(
            *counts.columns,
            (count / col("total")).alias("share"),
            (null_to_zero("previous") / col("previous_total")).alias("previous_share"),
        )
    )


def top_owners(events: DataFrame, limit: int = DEFAULT_REPORT_LIMIT) -> DataFrame:
    """Return the top owners by total event count, each with its most active repository.

    The distinct actor count is expensive, so it is computed only for the top ``limit`` owners.
    """
    repo_events = events.where(repository().isNotNull()).select(repository(), LOGIN)
    owner = substring_index("repository", "/", 1).alias("owner")
    order = ranking_order("total_number_of_events", "owner")

    repo_counts = repo_events.groupBy("repository").count()
    owner_stats = repo_counts.groupBy(owner).agg(
        F.sum("count").alias("total_number_of_events"),
        F.count("*").alias("repositories"),
        F.min(struct(-col("count"), "repository"))["repository"].alias(
            "top_repository"
        ),
    )
    top_owner_stats = broadcast(checkpoint(owner_stats.orderBy(*order).limit(limit)))
    return (
        repo_events.select(owner, "login")
        .join(top_owner_stats, "owner", "left_semi")
        .groupBy("owner")
        .agg(count_distinct("login").alias("actors"))
        .join(top_owner_stats, "owner")
        .select(
            "owner",
            "total_number_of_events",
            "repositories",
            "actors",
            "top_repository",
        )
        .orderBy(*order)
        .limit(limit)
    )
