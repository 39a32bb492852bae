"""Streaming jobs that update aggregates incrementally, reusing the batch transformations.

Without a watermark, a streaming aggregation would keep every key in Spark's state store
indefinitely, duplicating the table. Instead, the table itself serves as the state: each micro-batch
is aggregated independently and merged only with the stored rows that have matching keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from forgepulse.estimation.tolerance import DEFAULT_TOLERANCE
from forgepulse.functions.events import is_push
from forgepulse.functions.precision import achieved_tolerance, moments
from forgepulse.functions.times import parse_event_time, hour_number, hour_of_day
from forgepulse.operators.commits import (
    HOURLY_KEY,
    WORDCOUNT,
    commit_wordcounts,
    merge_commit_counts,
    push_commit_counts,
)
from forgepulse.operators.rankings import merge_scorecards, single_event_scorecards
from forgepulse.operators.statistics import pool_moments
from forgepulse.plans.upsert import upsert_aggregates
from forgepulse.sources.scratch import cached
from forgepulse.sources.tables import TableMetadata, Table
from forgepulse.streaming.runner import RunOptions, apply_batches, has_batch

# Limits the number of directories that a scorecard read has to open.
COMPACTION_INTERVAL_BATCHES = 500

_HOURLY_STATS_SCHEMA = "hour int, size bigint, mean double, std double, tol double, meets_tolerance boolean"


def maintain_hourly_commits(
    events: DataFrame, table: Table, options: RunOptions = RunOptions()
) -> StreamingQuery:
    """Upsert hourly commit counts. Each micro-batch rewrites only the affected hour partitions."""
    pushes = push_commit_counts(events.where(is_push()))
    partition_col = hour_number("date_hour").alias("hour_number")
    table.create(pushes.select("*", partition_col).schema, partition_by="hour_number")

    def merge_counts(counts_df: DataFrame) -> DataFrame:
        return merge_commit_counts(counts_df).select("*", partition_col)

    def upsert_batch(batch_df: DataFrame, metadata: TableMetadata) -> None:
        with cached(merge_counts(batch_df)) as updates_df:
            upsert_aggregates(table, updates_df, HOURLY_KEY, merge_counts, metadata)

    return apply_batches(pushes, table, upsert_batch, options)


def maintain_scorecard(
    events: DataFrame, table: Table, options: RunOptions = RunOptions()
) -> StreamingQuery:
    """Update per-repository metrics incrementally. Query them with ``read_scorecard``.

    A micro-batch can affect repositories across the whole table, so upserts are merge-on-read: each
    batch appends one row per changed repository without reading existing data. The table is
    compacted once appended rows outnumber compacted rows, or the number of pending batches exceeds
    ``COMPACTION_INTERVAL_BATCHES``.
    """
    scorecards = single_event_scorecards(events)
    table.create(scorecards.schema)

    def upsert_batch(batch_df: DataFrame, metadata: TableMetadata) -> None:
        compacted_count = table.notes().get("folded", 0)
        pending_counts = table.notes().get("unfolded", [])
        with cached(merge_scorecards(batch_df)) as updates_df:
            pending_counts = [*pending_counts, updates_df.count()]
            if (
                sum(pending_counts) <= compacted_count
                and len(pending_counts) <= COMPACTION_INTERVAL_BATCHES
            ):
                table.append(
                    updates_df.hint("rebalance"),
                    {**metadata, "unfolded": pending_counts},
                )
                return
            with cached(
                merge_scorecards(table.read().unionByName(updates_df))
            ) as merged_df:
                table.write(merged_df, notes={**metadata, "folded": merged_df.count()})

    return apply_batches(scorecards, table, upsert_batch, options)


def read_scorecard(table: Table) -> DataFrame:
    """Read a table written by ``maintain_scorecard``, merged into one row per repository."""
    return merge_scorecards(table.read())


def maintain_wordcount_precision(
    events: DataFrame,
    wordcount_table: Table,
    stats_table: Table,
    options: RunOptions = RunOptions(),
    tolerance: float = DEFAULT_TOLERANCE,
) -> StreamingQuery:
    """Append word counts and update their mean and precision for each UTC hour of the day.

    Each micro-batch's moments are pooled with the stored moments to avoid rescanning old pushes.
    """
    pushes = commit_wordcounts(
        events, carry=["id", hour_of_day(parse_event_time()).alias("hour")]
    )
    wordcount_table.create(pushes.schema)
    stats_table.create(StructType.fromDDL(_HOURLY_STATS_SCHEMA))
    precision_cols = {
        "tol": achieved_tolerance(),
        "meets_tolerance": coalesce(achieved_tolerance() <= tolerance, lit(False)),
    }

    def process_batch(batch_df: DataFrame, metadata: TableMetadata) -> None:
        with cached(batch_df):
            if not has_batch(wordcount_table, metadata):
                wordcount_table.append(batch_df, metadata)
            moments_df = batch_df.groupBy("hour").agg(*moments(WORDCOUNT))
            pooled_df = pool_moments(
                stats_table.read().select(moments_df.columns).union(moments_df),
                ["hour"],
            )
            stats_table.write(pooled_df.withColumns(precision_cols), notes=metadata)

    return apply_batches(pushes, stats_table, process_batch, options)
