"""Sessionization of push events per repository and actor, based on an inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros

from forgepulse.functions.events import is_push
from forgepulse.functions.times import periods_since_epoch
from forgepulse.operators.timing import select_timed_repo_events
from forgepulse.schema import LOGIN, PUSH_SIZE

SESSION_KEY = ["repository", "actor_login"]

# Inactivity longer than this ends a session.
SESSION_GAP = timedelta(minutes=30)


def single_push_sessions(events: DataFrame) -> DataFrame:
    """Create one session per push that has a repository, an actor and a valid timestamp."""
    login = col(LOGIN)
    pushes = events.where(is_push() & login.isNotNull())
    columns = [login.alias("actor_login"), col(PUSH_SIZE).alias("size")]
    return select_timed_repo_events(pushes, *columns).select(
        *SESSION_KEY,
        col("event_time").alias("session_start"),
        col("event_time").alias("session_end"),
        lit(1).cast("long").alias("number_of_pushes"),
        col("size").alias("number_of_commits"),
    )


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge sessions of the same repository and actor that overlap or are at most ``gap`` apart.

    Sessions that start in the same ``gap``-sized time bucket always merge, so they are
    pre-aggregated map-side. The window then processes at most one row per time bucket,
    no matter how many pushes a bot account makes.
    """
    if gap < timedelta(seconds=1):
        raise ValueError(f"The gap must be at least a second, not {gap}")
    buckets = _aggregate_sessions(
        sessions, periods_since_epoch("session_start", int(gap.total_seconds()))
    )
    window = Window.partitionBy(SESSION_KEY).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("session_start") - unix_micros(max_previous_end)
    flagged = buckets.withColumn(
        "opens", idle_micros > gap // timedelta(microseconds=1)
    )
    return _aggregate_sessions(flagged, count_if("opens").over(window))


def push_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize pushes, returning each session's start, end, push count and commit count."""
    return merge_sessions(single_push_sessions(events), gap)


def _aggregate_sessions(sessions: DataFrame, group_id: Column) -> DataFrame:
    aggregated = (
        sessions.withColumn("part", group_id)
        .groupBy(*SESSION_KEY, "part")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("number_of_pushes").alias("number_of_pushes"),
            F.sum("number_of_commits").alias("number_of_commits"),
        )
    )
    return aggregated.drop("part")
