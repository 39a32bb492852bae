"""Route streamed deliveries into on-time events and events that need a backfill.

A watermark would apply the same cutoff but drop late rows. This module stores every row.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    map_from_arrays,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from forgepulse.functions.times import parse_event_time
from forgepulse.sources.scratch import cached
from forgepulse.sources.tables import TableMetadata, Table
from forgepulse.streaming.runner import RunOptions, apply_batches, has_batch

ROUTES = ("on_time", "late", "undated")

# Maximum event time per delivery, if any. All timestamps are microseconds since the epoch.
MaxEventTimes = Mapping[int, int | None]


def route_late_events(
    deliveries: DataFrame,
    main: Table,
    side: Table,
    options: RunOptions = RunOptions(),
    allowed_lateness: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Append each row to the main or side table, adding ``cutoff`` and ``route`` columns.

    A delivery's cutoff is the maximum event time of all earlier deliveries minus
    ``allowed_lateness``. Rows before the cutoff are 'late' and rows without a parseable timestamp
    are 'undated'; both go to the side table. Deliveries must arrive in time order, but a
    micro-batch may contain several deliveries or only part of one.
    """
    events = deliveries.withColumn("event_time", parse_event_time())
    for table in (main, side):
        table.create(_assign_routes(events, {}).schema)

    def route_batch(batch_df: DataFrame, metadata: TableMetadata) -> None:
        with cached(batch_df):
            batch_max_times = _get_max_event_times(batch_df)
            max_times = dict(main.notes().get("marks", ()))
            max_times |= {
                delivery: _max_timestamp(ts, max_times.get(delivery))
                for delivery, ts in batch_max_times.items()
            }
            routed_df = _assign_routes(
                batch_df,
                {
                    delivery: _compute_cutoff(max_times, delivery, allowed_lateness)
                    for delivery in batch_max_times
                },
            )
            is_on_time = col("route") == "on_time"
            if not has_batch(side, metadata):
                side.append(routed_df.where(~is_on_time), metadata)
            main.append(
                routed_df.where(is_on_time),
                {**metadata, "marks": list(max_times.items())},
            )

    return apply_batches(events, main, route_batch, options)


def routing_summary(main: Table, side: Table) -> DataFrame:
    """Return each delivery's cutoff and its stored row count per route."""
    route_counts = [
        count_if(col("route") == route).alias(f"{route}_rows") for route in ROUTES
    ]
    routed_df = main.read().unionByName(side.read())
    return routed_df.groupBy("delivered_at").agg(
        F.max("cutoff").alias("cutoff"), *route_counts
    )


def _get_max_event_times(df: DataFrame) -> MaxEventTimes:
    by_delivery = df.groupBy(unix_micros("delivered_at"))
    return dict(by_delivery.agg(unix_micros(F.max("event_time"))).collect())


def _max_timestamp(*timestamps: int | None) -> int | None:
    return max((ts for ts in timestamps if ts is not None), default=None)


def _compute_cutoff(
    max_times: MaxEventTimes, delivered_at: int, allowed_lateness: timedelta
) -> int | None:
    previous_max = _max_timestamp(
        *(ts for delivery, ts in max_times.items() if delivery < delivered_at)
    )
    return (
        None
        if previous_max is None
        else previous_max - allowed_lateness // timedelta(microseconds=1)
    )


def _assign_routes(df: DataFrame, cutoffs: MaxEventTimes) -> DataFrame:
    def to_bigint_array(values: list[int | None]) -> Column:
        return lit(values).cast("array<bigint>")

    cutoff_by_delivery = map_from_arrays(
        to_bigint_array(list(cutoffs)), to_bigint_array(list(cutoffs.values()))
    )
    cutoff = timestamp_micros(
        try_element_at(cutoff_by_delivery, unix_micros("delivered_at"))
    )
    event_time = col("event_time")
    route = (
        when(event_time.isNull(), "undated")
        .when(event_time < cutoff, "late")
        .otherwise("on_time")
    )
    return df.withColumns({"cutoff": cutoff, "route": route})
