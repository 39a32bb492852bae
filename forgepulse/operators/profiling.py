"""Event log profiling: field completeness and counts by type and action."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    getbit,
    inline,
    lit,
    struct,
    when,
)

from forgepulse.functions.columns import null_to_zero
from forgepulse.functions.events import repository
from forgepulse.functions.times import truncate_to_hour, parse_event_time
from forgepulse.schema import (
    ACTION,
    FORKS_COUNT,
    LANGUAGE,
    MESSAGES,
    OPEN_ISSUES_COUNT,
    PUSH_SIZE,
    REPOSITORY,
)

# Grouping columns for each rollup level.
ROLLUP_LEVELS = {
    "type_action": ("event_type", "action"),
    "type": ("event_type",),
    "action": ("action",),
    "all": (),
}


def field_profile(events: DataFrame) -> DataFrame:
    """Count the non-null values of each field used by the reports, per event type."""
    fields = {
        "with_time": parse_event_time(),
        "with_repository": col(REPOSITORY),
        "with_action": col(ACTION),
        "with_size": col(PUSH_SIZE),
        "with_commits": col(MESSAGES),
        "with_language": col(LANGUAGE),
        "with_forks_count": col(FORKS_COUNT),
        "with_open_issues_count": col(OPEN_ISSUES_COUNT),
    }
    # Grouping by id shuffles the whole table, so pack the flags into a bitmask to keep rows narrow.
    bitmask = sum(
        field.isNotNull().cast("int") * 2**bit
        for bit, field in enumerate(fields.values())
    )
    event_masks = events.select(
        "id", col("type").alias("event_type"), bitmask.alias("filled")
    )
    id_counts = event_masks.groupBy("id", "event_type", "filled").agg(
        count("*").alias("copies")
    )
    return id_counts.groupBy("event_type").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("distinct_ids"),
        *(
            F.sum(col("copies") * getbit("filled", lit(bit))).alias(name)
            for bit, name in enumerate(fields)
        ),
    )


def hourly_volume(events: DataFrame) -> DataFrame:
    """Count rows and distinct ids by type and UTC hour to reveal ingestion gaps and duplicates."""
    keys = [
        col("type").alias("event_type"),
        truncate_to_hour(parse_event_time()).alias("date_hour"),
    ]
    return events.groupBy(keys).agg(
        count("*").alias("number_of_events"), count_distinct("id").alias("distinct_ids")
    )


def type_action_rollup(events: DataFrame) -> DataFrame:
    """Count events and distinct repositories by type and action, with subtotals and a grand total.

    A cube would shuffle each repository once per level. Repartitioning the pre-aggregated counts
    by repository first lets them be expanded to all levels without another shuffle.
    """
    keys = ["level", "event_type", "action"]

    def build_rollup_key(level: str) -> Column:
        dimensions = [
            when(lit(name in ROLLUP_LEVELS[level]), col(name)) for name in keys[1:]
        ]
        return struct(lit(level), *dimensions)

    repo_counts = (
        events.groupBy(repository(), col("type").alias("event_type"), ACTION)
        .count()
        .repartition("repository")
        .select(
            "repository",
            "count",
            inline(array(*map(build_rollup_key, ROLLUP_LEVELS))).alias(*keys),
        )
        .groupBy("repository", *keys)
        .agg(F.sum("count").alias("count"))
    )
    # A placeholder row guarantees a grand total even when the input is empty.
    placeholder = events.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("level")
    )
    return (
        repo_counts.unionByName(placeholder, allowMissingColumns=True)
        .groupBy(keys)
        .agg(
            null_to_zero(F.sum("count")).alias("number_of_events"),
            count("repository").alias("repositories"),
        )
    )
