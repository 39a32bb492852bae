"""Data quality checks on raw archive lines, given as ``file_name`` and ``line`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exists, timestamp_seconds, when
from pyspark.sql.types import StructType

from forgepulse.functions.columns import null_to_zero
from forgepulse.functions.json_lines import is_blank
from forgepulse.functions.times import (
    SECONDS_PER_HOUR,
    parse_event_time,
    parse_file_hour,
    hour_number,
)
from forgepulse.schema import EVENT_SCHEMA, MESSAGES, PUSH, PUSH_SIZE, REPOSITORY
from forgepulse.sources.archive import with_parsed_event
from forgepulse.sources.scratch import checkpoint, temporary_stages


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return non-blank lines with the parsed ``event`` and a rejection ``reason``, null if valid."""
    return with_parsed_event(lines.where(~is_blank("line")), EVENT_SCHEMA).withColumn(
        "reason", _rejection_reason()
    )


def _rejection_reason() -> Column:
    def is_missing(path: str) -> Column:
        return col(f"event.{path}").isNull()

    has_null_message = exists(f"event.{MESSAGES}", lambda message: message.isNull())
    is_incomplete = is_missing(PUSH_SIZE) | is_missing(MESSAGES) | has_null_message
    return (
        when(col("event").isNull(), "malformed")
        .when(is_missing("id"), "no_id")
        .when(is_missing("type"), "no_type")
        .when(is_missing(REPOSITORY), "no_repository")
        .when(parse_event_time("event.created_at").isNull(), "bad_time")
        .when((col("event.type") == PUSH) & is_incomplete, "bad_push")
    )


def audit_hours(lines: DataFrame) -> DataFrame:
    """Count blank, malformed, late and first-seen lines for every hour that the archive spans.

    Hours without a file are zero-filled. Files whose names do not parse as an hour are ignored.
    """
    hourly_lines = lines.select(
        hour_number(parse_file_hour("file_name")).alias("hour"), "line"
    ).dropna()
    parsed = with_parsed_event(
        hourly_lines, StructType([EVENT_SCHEMA["id"], EVENT_SCHEMA["created_at"]])
    )
    line_flags = parsed.select(
        "hour",
        "event.id",
        is_blank("line").alias("blank"),
        col("event").isNotNull().alias("readable"),
        (hour_number(parse_event_time("event.created_at")) < col("hour")).alias("late"),
    )
    # The flags feed two aggregations, so materialize them to parse each line only once.
    with temporary_stages(lines.sparkSession) as materialize:
        return checkpoint(_aggregate_by_hour(materialize(line_flags)))


def _aggregate_by_hour(line_flags: DataFrame) -> DataFrame:
    counts = checkpoint(
        line_flags.groupBy("hour").agg(
            count("*").alias("total_lines"),
            count_if("blank").alias("blank_lines"),
            count_if(~col("blank") & ~col("readable")).alias("malformed_lines"),
            count_if("readable").alias("event_lines"),
            count_if("late").alias("late_events"),
        )
    )
    first_seen = (
        line_flags.where(col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("hour").alias("hour"))
    )
    new_ids = first_seen.groupBy("hour").agg(count("*").alias("new_ids"))

    start, end = counts.agg(
        null_to_zero(F.min("hour")), null_to_zero(F.max("hour") + 1)
    ).first()
    hours = line_flags.sparkSession.range(start, end).toDF("hour")
    audit = hours.join(counts, "hour", "left").join(new_ids, "hour", "left").fillna(0)
    hour_start = timestamp_seconds(col("hour") * SECONDS_PER_HOUR)
    return audit.select(hour_start.alias("file_hour"), "*").drop("hour")
