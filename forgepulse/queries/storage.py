"""Jobs that write, validate and maintain tables. Each reads back and returns its output."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_distinct, lit

from forgepulse.functions.columns import isin_null_safe
from forgepulse.functions.events import in_pull_request_family
from forgepulse.functions.times import event_date
from forgepulse.operators.commits import WORDCOUNT
from forgepulse.operators.line_checks import audit_hours
from forgepulse.operators.rankings import TOP_EVENT_TYPES
from forgepulse.plans import deliveries, ingest
from forgepulse.queries.sql_parts import (
    ACTIVITY_CTE,
    HOURLY_CTE,
    IN_PULL_REQUEST_FAMILY,
    LINES_CTE,
    PUSH_WORDS_CTE,
    activity_sql,
    event_time_sql,
    json_integer_sql,
)
from forgepulse.schema import (
    FORKS_COUNT,
    LANGUAGE,
    OPEN_ISSUES_COUNT,
    PUSH_SIZE,
    REPOSITORY,
)
from forgepulse.sources import dataset, files
from forgepulse.sources.tables import Table

# Deduplicate by id, keeping the latest delivery and falling back to the event log row.
_MERGED_CTE = """merged AS (
    SELECT * FROM (SELECT * FROM incoming_events UNION ALL BY NAME SELECT * FROM repo_events)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_at DESC NULLS LAST) = 1)"""


def event_overview(events: DataFrame, *cols: Column | str) -> DataFrame:
    """Select each event's id, type, creation time and repository, plus any extra ``cols``."""
    return events.select(
        "id", "type", "created_at", col(REPOSITORY).alias("repository"), *cols
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events partitioned by type, then read only the pull request and review partitions."""
    table = Table.in_scratch(spark, "events-by-type")
    table.write(dataset.events(spark, data_dir), partition_by="type")
    pull_request_events = table.read().where(in_pull_request_family())
    return event_overview(pull_request_events, LANGUAGE, FORKS_COUNT, OPEN_ISSUES_COUNT)


PULL_REQUEST_FAMILY_FIELDS_SQL = f"""WITH {ACTIVITY_CTE}
SELECT id, type, created_at, repository, language, forks_count, open_issues_count
FROM activity WHERE {IN_PULL_REQUEST_FAMILY}"""


def materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot a derived table after its build, a no-op despite changed input, and a refresh."""
    table = Table.in_scratch(spark, "type-counts")
    events = dataset.events(spark, data_dir)
    incoming = dataset.deliveries(spark, data_dir)
    calls = {1: (events, False), 2: (incoming, False), 3: (incoming, True)}
    snapshots = []
    for call_no, (source, refresh) in calls.items():
        written = table.materialize(
            partial(TOP_EVENT_TYPES.groups, source), refresh=refresh
        )
        snapshot = table.read().select(lit(call_no).alias("call_no"), "*")
        snapshots.append(snapshot.withColumn("written", lit(written)))
    return reduce(DataFrame.union, snapshots)


TYPE_COUNT_VERSIONS_SQL = """
SELECT 1 AS call_no, type AS event_type, count(*) AS number_of_events, true AS written
FROM repo_events GROUP BY type
UNION ALL SELECT 2, type, count(*), false FROM repo_events GROUP BY type
UNION ALL SELECT 3, type, count(*), true FROM incoming_events GROUP BY type"""


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated event log, recording how many times each event was received."""
    table = Table.in_scratch(spark, "distinct-events")
    deliveries.store_distinct_events(dataset.events(spark, data_dir), table)
    return event_overview(table.read(), PUSH_SIZE, "copies")


DISTINCT_EVENTS_SQL = f"""WITH {ACTIVITY_CTE}
SELECT id, type, created_at, repository, size, count(*) AS copies FROM activity GROUP BY ALL"""


def merge_incoming_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log to a table, then upsert incoming deliveries into it."""
    table = Table.in_scratch(spark, "merged-events")
    deliveries.init_event_table(dataset.events(spark, data_dir), table)
    deliveries.merge_deliveries(table, dataset.deliveries(spark, data_dir))
    return event_overview(table.read(), PUSH_SIZE, "delivered_at", "status")


MERGED_EVENTS_SQL = f"""WITH {_MERGED_CTE}
SELECT id, type, created_at, repo.name AS repository, payload.size,
    make_timestamp(epoch_us(delivered_at)) AS delivered_at,
    CASE WHEN delivered_at IS NULL THEN 'kept'
        WHEN id IN (SELECT id FROM repo_events) THEN 'replaced' ELSE 'inserted' END AS status
FROM merged"""


def publish_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise an event table via a plain Parquet reader after a write, a refresh and a merge."""
    table = Table.in_scratch(spark, "published-events")

    def summarise_parquet(stage: int) -> DataFrame:
        locations = [files.escape_glob(location) for location in table.data_locations()]
        events = spark.read.parquet(*locations) if locations else table.read()
        group_cols = lit(stage).alias("stage"), col("type").alias("event_type")
        return events.groupBy(*group_cols, event_date().alias("event_date")).agg(
            count("*").alias("number_of_events"),
            count_distinct("id").alias("distinct_ids"),
            count_distinct(REPOSITORY).alias("repositories"),
            F.sum(PUSH_SIZE).alias("total_size"),
            F.max(FORKS_COUNT).alias("peak_forks"),
        )

    table.write(dataset.events(spark, data_dir))
    initial_summary = summarise_parquet(1)
    deliveries.init_event_table(table.read(), table, refresh=True)
    refreshed_summary = summarise_parquet(2)
    deliveries.merge_deliveries(table, dataset.deliveries(spark, data_dir))
    return initial_summary.union(refreshed_summary).union(summarise_parquet(3))


PUBLISHED_STAGES_SQL = f"""WITH {_MERGED_CTE},
stages AS (
    SELECT 1 AS stage, * FROM repo_events
    UNION ALL BY NAME SELECT DISTINCT ON (id) 2 AS stage, * FROM repo_events
    UNION ALL BY NAME SELECT 3 AS stage, * FROM merged),
{activity_sql("stages")}
SELECT stage, type AS event_type, event_time::DATE AS event_date, count(*) AS number_of_events,
    count(DISTINCT id) AS distinct_ids, count(DISTINCT repository) AS repositories,
    sum(size)::BIGINT AS total_size, max(forks_count) AS peak_forks
FROM activity GROUP BY 1, 2, 3"""


def hourly_commit_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly commit table, then upsert the repository-hours affected by deliveries."""
    table = Table.in_scratch(spark, "hourly-commit-count")
    deliveries.init_hourly_table(dataset.events(spark, data_dir), table)
    deliveries.update_hourly_table(table, dataset.deliveries(spark, data_dir))
    return table.read().drop(deliveries.DATE_COLUMN)


MERGED_HOURLY_COMMITS_SQL = f"""WITH {_MERGED_CTE}, {activity_sql("merged")}, {HOURLY_CTE}
SELECT * FROM hourly"""


def commit_wordcount_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word-count table partitioned by date, backfill it, and summarise each date."""
    table = Table.in_scratch(spark, "commit-wordcount")
    events = dataset.events(spark, data_dir)
    incoming = dataset.deliveries(spark, data_dir)
    deliveries.init_wordcount_table(events, table)
    affected_dates = deliveries.backfill_wordcount_table(table, events, incoming)
    return (
        table.read()
        .groupBy(deliveries.DATE_COLUMN)
        .agg(count("*").alias("pushes"), avg(WORDCOUNT).alias("mean_wordcount"))
        .withColumn(
            "rewritten",
            coalesce(
                isin_null_safe(deliveries.DATE_COLUMN, affected_dates), lit(False)
            ),
        )
    )


BACKFILLED_DAYS_SQL = f"""WITH {_MERGED_CTE}, {activity_sql("merged")}, {PUSH_WORDS_CTE},
touched AS (
    SELECT ({event_time_sql("created_at")})::DATE AS day FROM (
        SELECT type, created_at FROM merged WHERE delivered_at IS NOT NULL
        UNION ALL SELECT type, created_at FROM repo_events
        WHERE id IN (SELECT id FROM incoming_events))
    WHERE type = 'PushEvent'),
days AS (
    SELECT event_time::DATE AS event_date, count(*) AS pushes,
        avg(avg_commit_wordcount) AS mean_wordcount
    FROM push_words WHERE avg_commit_wordcount < 15 GROUP BY 1)
SELECT *, EXISTS (FROM touched WHERE day IS NOT DISTINCT FROM event_date) AS rewritten FROM days"""


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid archive events and return the quarantined lines with rejection reasons."""
    table = Table.in_scratch(spark, "checked-lines")
    ingest.ingest_with_quarantine(dataset.archive_lines(spark, data_dir), table)
    return ingest.read_quarantined_lines(table).drop("line")


QUARANTINED_LINES_SQL = f"""WITH {LINES_CTE}
SELECT line_id, file_name, CASE
    WHEN doc IS NULL THEN 'malformed'
    WHEN {json_integer_sql("$.id")} IS NULL THEN 'no_id'
    WHEN (doc ->> '$.type') IS NULL THEN 'no_type'
    WHEN (doc ->> '$.repo.name') IS NULL THEN 'no_repository'
    WHEN {event_time_sql("(doc ->> '$.created_at')")} IS NULL THEN 'bad_time'
    WHEN (doc ->> '$.type') = 'PushEvent' AND (
        {json_integer_sql("$.payload.size")} IS NULL
        OR json_type(doc, '$.payload.commits') IS DISTINCT FROM 'ARRAY'
        OR list_count(doc ->> '$.payload.commits[*].message')
            < json_array_length(doc, '$.payload.commits')
    ) THEN 'bad_push' END AS reason
FROM lines WHERE NOT blank AND reason IS NOT NULL"""


def archive_hour_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each archive hour for missing files, malformed lines, late events and duplicates."""
    return audit_hours(dataset.archive_lines(spark, data_dir))


ARCHIVE_HOUR_AUDIT_SQL = rf"""WITH {LINES_CTE},
facts AS (
    SELECT blank, doc, {json_integer_sql("$.id")} AS id,
        {event_time_sql("(doc ->> '$.created_at')")} AS event_time,
        try_strptime(regexp_extract(file_name, '^(\d\d\d\d-\d\d-\d\d-\d\d?)\.json(\.gz)?$', 1),
            '%Y-%m-%d-%H')
            AS file_hour
    FROM lines WHERE file_hour IS NOT NULL),
hours AS (
    SELECT unnest(generate_series(min(file_hour), max(file_hour), INTERVAL 1 HOUR)) AS file_hour
    FROM facts)
SELECT file_hour, count(blank) AS total_lines, count(*) FILTER (blank) AS blank_lines,
    count(*) FILTER (NOT blank AND doc IS NULL) AS malformed_lines, count(doc) AS event_lines,
    count(*) FILTER (event_time < file_hour) AS late_events,
    count(DISTINCT id) FILTER (file_hour = first_hour) AS new_ids
FROM hours LEFT JOIN (SELECT *, min(file_hour) OVER (PARTITION BY id) AS first_hour FROM facts)
    USING (file_hour)
GROUP BY 1"""
