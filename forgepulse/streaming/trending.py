"""Sliding-window ranking of the most active repositories.

Events are counted once, in tumbling slots the length of the slide. A window is the sum of its
slots, so an arbitrarily late event updates only one slot. Counts never decrease, so a window's new
top N comes from its previous top N and the repositories in the batch. No other repository needs to
be re-aggregated.
"""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from forgepulse.functions.times import periods_since_epoch
from forgepulse.operators.ordering import ranking_order, top_n_per_group
from forgepulse.operators.rankings import DEFAULT_REPORT_LIMIT
from forgepulse.operators.timing import select_timed_repo_events
from forgepulse.plans.upsert import (
    upsert_aggregates,
    get_partition_values,
    split_by_keys,
)
from forgepulse.sources.scratch import cached
from forgepulse.sources.tables import TableMetadata, Table
from forgepulse.streaming.runner import RunOptions, apply_batches, has_batch

_RANKING_SCHEMA = "window_start timestamp, position bigint, repository string, number_of_events bigint"


def maintain_trending(
    events: DataFrame,
    slots: Table,
    ranking: Table,
    options: RunOptions = RunOptions(),
    length: timedelta = timedelta(hours=24),
    slide: timedelta = timedelta(hours=6),
    limit: int = DEFAULT_REPORT_LIMIT,
) -> StreamingQuery:
    """Maintain per-repository event counts in ``slots`` and each window's top N in ``ranking``."""
    if slide < timedelta(seconds=1) or length < slide or length % slide:
        raise ValueError(
            f"The length, {length}, must be a whole number of slides of {slide}"
        )
    slide_seconds = int(slide.total_seconds())
    slots_per_window = length // slide
    unit_counts = select_timed_repo_events(events).select(
        "repository",
        periods_since_epoch("event_time", slide_seconds).alias("slot"),
        lit(1).cast("long").alias("number_of_events"),
    )
    slots.create(unit_counts.schema, partition_by="slot")
    ranking.create(StructType.fromDDL(_RANKING_SCHEMA))

    def process_batch(batch_df: DataFrame, metadata: TableMetadata) -> None:
        with cached(_sum_event_counts(batch_df)) as batch_counts:
            if not has_batch(slots, metadata):
                upsert_aggregates(
                    slots,
                    batch_counts,
                    ["repository", "slot"],
                    _sum_event_counts,
                    metadata,
                )
            updated_slots = map(int, get_partition_values(batch_counts, "slot"))
            start_slots = _expand_by_offsets(
                updated_slots, range(1 - slots_per_window, 1)
            )
            slot_counts = slots.read_partitions(
                _expand_by_offsets(start_slots, range(slots_per_window))
            )
            counts, _ = split_by_keys(slot_counts, batch_counts, ["repository"])

            start_slot = explode(sequence(col("slot") - (slots_per_window - 1), "slot"))
            windowed_counts = counts.withColumn("slot", start_slot)
            windowed_counts = windowed_counts.where(col("slot").isin(start_slots))
            window_start = timestamp_seconds(col("slot") * slide_seconds)
            candidates = (
                _sum_event_counts(windowed_counts)
                .withColumn("window_start", window_start)
                .drop("slot")
            )
            ranking.write(
                _update_rankings(ranking.read(), candidates, limit), notes=metadata
            )

    return apply_batches(unit_counts, ranking, process_batch, options)


def _update_rankings(
    previous_ranking: DataFrame, candidates: DataFrame, limit: int
) -> DataFrame:
    grouped = (
        previous_ranking.drop("position")
        .unionByName(candidates)
        .groupBy("window_start", "repository")
    )
    latest_counts = grouped.agg(F.max("number_of_events").alias("number_of_events"))
    order = ranking_order("number_of_events", "repository")
    return top_n_per_group(latest_counts, "window_start", order, limit).select(
        previous_ranking.columns
    )


def _expand_by_offsets(values: Iterable[int], offsets: range) -> list[int]:
    return sorted({value + offset for value in values for offset in offsets})


def _sum_event_counts(counts: DataFrame) -> DataFrame:
    group_columns = counts.drop("number_of_events").columns
    return counts.groupBy(group_columns).agg(
        F.sum("number_of_events").alias("number_of_events")
    )
