"""Incremental sessionization of a stream of push events.

Spark's session windows need a watermark to run incrementally, and a watermark drops late pushes.
This module uses the table as its state, so an arbitrarily late push can extend or merge sessions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from forgepulse.functions.times import hour_number, shift_timestamp
from forgepulse.operators.joins import broadcast_if_small
from forgepulse.operators.sessions import (
    SESSION_GAP,
    SESSION_KEY,
    merge_sessions,
    single_push_sessions,
)
from forgepulse.plans.upsert import upsert
from forgepulse.sources.scratch import temporary_stages
from forgepulse.sources.tables import TableMetadata, Table
from forgepulse.streaming.runner import RunOptions, apply_batches


def maintain_push_sessions(
    events: DataFrame,
    table: Table,
    options: RunOptions = RunOptions(),
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain a table of all sessions, including open ones, partitioned by end hour.

    Each micro-batch is merged only with stored sessions that have the same repository and actor
    and fall within ``gap`` of the batch's time range for that key.
    """
    pushes = single_push_sessions(events)
    table.create(_with_end_hour(pushes).schema, partition_by="end_hour")

    def upsert_batch(batch_df: DataFrame, metadata: TableMetadata) -> None:
        with temporary_stages(batch_df.sparkSession) as materialize:
            new_sessions = materialize(merge_sessions(batch_df, gap))
            candidates = materialize(
                _filter_mergeable_sessions(table.read(), new_sessions, gap)
            )
            merged = merge_sessions(
                candidates.drop("end_hour").unionByName(new_sessions), gap
            )
            upsert(
                table,
                materialize(_with_end_hour(merged)),
                [*SESSION_KEY, "session_start"],
                candidates,
                metadata,
            )

    return apply_batches(pushes, table, upsert_batch, options)


def _with_end_hour(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("end_hour", hour_number("session_end"))


def _filter_mergeable_sessions(
    sessions: DataFrame, new_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the sessions that could merge with ``new_sessions``, pruning earlier partitions."""
    time_bounds = new_sessions.groupBy(SESSION_KEY).agg(
        F.min(shift_timestamp("session_start", -gap)).alias("earliest"),
        F.max(shift_timestamp("session_end", gap)).alias("latest"),
    )
    min_hour = time_bounds.agg(F.min(hour_number("earliest"))).first()[0]
    recent_sessions = sessions.where(col("end_hour") >= lit(min_hour))
    overlaps = (col("session_end") >= col("earliest")) & (
        col("session_start") <= col("latest")
    )
    return (
        recent_sessions.join(broadcast_if_small(time_bounds), SESSION_KEY)
        .where(overlaps)
        .select(sessions.columns)
    )
