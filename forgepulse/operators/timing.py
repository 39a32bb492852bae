"""Helpers for selecting events with a valid timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forgepulse.functions.columns import ColumnOrName, prevent_filter_pushdown
from forgepulse.functions.events import repository
from forgepulse.functions.times import parse_event_time


def select_timed_events(events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``columns`` and ``event_time``, dropping events whose timestamp cannot be parsed."""
    df = prevent_filter_pushdown(
        events.select(*columns, parse_event_time().alias("event_time")), "event_time"
    )
    return df.where(col("event_time").isNotNull())


def select_timed_repo_events(events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Like ``select_timed_events``, but also select ``repository`` and require it to be non-null."""
    return select_timed_events(
        events.where(repository().isNotNull()), repository(), *columns
    )
