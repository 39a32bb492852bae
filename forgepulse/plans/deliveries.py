"""Apply incremental deliveries of new, late-arriving and corrected events to stored tables.

Events are deduplicated by id, keeping the version with the latest ``delivered_at``. Tables are
partitioned by ``event_date`` and only the affected partitions are rewritten. Applying deliveries is
idempotent and order-independent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from forgepulse.functions.events import is_push
from forgepulse.functions.times import event_date, utc_date
from forgepulse.functions.words import mean_word_count
from forgepulse.operators.commits import (
    HOURLY_KEY,
    WORDCOUNT,
    WORDY_THRESHOLD,
    commit_wordcounts,
    merge_commit_counts,
    push_commit_counts,
)
from forgepulse.operators.joins import broadcast_if_small
from forgepulse.operators.versions import deduplicate_with_counts, get_latest_versions
from forgepulse.plans.upsert import (
    rebalance_by_partition,
    get_partition_values,
    split_by_keys,
    upsert,
)
from forgepulse.schema import MESSAGES
from forgepulse.sources import files
from forgepulse.sources.scratch import checkpoint, temporary_stages
from forgepulse.sources.tables import Table

DATE_COLUMN = "event_date"


def store_distinct_events(
    events: DataFrame, table: Table, refresh: bool = False
) -> bool:
    """Write deduplicated events with a ``copies`` count; return whether the table was written."""
    return table.materialize(lambda: deduplicate_with_counts(events), refresh=refresh)


def init_event_table(events: DataFrame, table: Table, refresh: bool = False) -> bool:
    """Create the deduplicated event table that deliveries are merged into, if it does not exist.

    Full rows are shuffled only once, for deduplication, and are written without repartitioning.
    Compacting the table later merges each partition's small files.
    """
    default_columns = {
        "delivered_at": lit(None).cast("timestamp"),
        "status": lit("kept"),
    }
    deduplicated = events.distinct().withColumns(
        {**default_columns, DATE_COLUMN: event_date()}
    )
    return table.materialize(lambda: deduplicated, DATE_COLUMN, refresh)


def merge_deliveries(table: Table, deliveries: DataFrame) -> list[str | None]:
    """Upsert deliveries into the event table by id and return the rewritten partitions.

    The latest version replaces the entire event. ``status`` is 'kept' for an event that appears in
    no delivery, 'inserted' for one that appears only in deliveries, and 'replaced' otherwise.
    Fields present on only one side are preserved and are null in rows from the other side.
    """
    existing = table.read().select(
        "id", struct("delivered_at", "status", DATE_COLUMN).alias("stored")
    )
    existing = existing.join(_ids(deliveries), "id", "left_semi")
    is_new = col("stored").isNull()
    is_newer = coalesce(col("delivered_at") > col("stored.delivered_at"), lit(True))
    status = when(col("stored.status") != "inserted", "replaced").otherwise("inserted")

    updates = (
        get_latest_versions(deliveries).join(existing, "id", "left").where(is_newer)
    )
    with temporary_stages(table.spark) as stage:
        updates = stage(
            updates.withColumns({"status": status, DATE_COLUMN: event_date()})
        )
        delete_keys = updates.where(~is_new).select("id", f"stored.{DATE_COLUMN}")
        return upsert(table, updates.drop("stored"), ["id"], remove=delete_keys)


def init_hourly_table(events: DataFrame, table: Table) -> bool:
    """Create the hourly commit table from deduplicated events, if it does not exist.

    Also writes a narrow ledger of per-push commit counts, so updates need not reread the events.
    """
    pushes = events.where(is_push()).withColumn(
        "delivered_at", lit(None).cast("timestamp")
    )
    ledger = _get_ledger_table(table)
    _init_table(ledger, _build_ledger_entries(pushes).distinct())
    return _init_table(table, _sum_by_hour(ledger.read()))


def update_hourly_table(table: Table, deliveries: DataFrame) -> list[str | None]:
    """Apply deliveries to the hourly table and return the rewritten partitions.

    Each repository-hour that contains or previously contained a delivered id is recomputed from its
    ledger partition rather than adjusted by a delta, so reruns cannot double-count. Those with no
    remaining pushes are deleted. The ledger is updated last, so a retry after a failure can still
    find each id's previous repository-hour.
    """
    ledger = _get_ledger_table(table)
    with temporary_stages(table.spark) as stage:
        incoming = stage(_build_ledger_entries(deliveries).distinct())
        ids = _ids(incoming)
        versions = stage(ledger.read().join(ids, "id", "left_semi")).unionByName(
            incoming
        )
        latest = stage(get_latest_versions(versions))
        affected_hours = stage(
            versions.where("is_push").select(*HOURLY_KEY, DATE_COLUMN).distinct()
        )

        unchanged = ledger.read_partitions(
            get_partition_values(affected_hours, DATE_COLUMN)
        ).join(ids, "id", "left_anti")
        affected_entries, _ = split_by_keys(
            unchanged.unionByName(latest), affected_hours, HOURLY_KEY
        )
        rewritten_partitions = upsert(
            table,
            stage(_sum_by_hour(affected_entries)),
            HOURLY_KEY,
            remove=affected_hours,
        )
        upsert(ledger, latest, ["id"], remove=versions)
    return rewritten_partitions


def init_wordcount_table(events: DataFrame, table: Table) -> bool:
    """Create the deduplicated word-count table from the events, if it does not exist."""
    pushes = commit_wordcounts(events, carry=["id", event_date().alias(DATE_COLUMN)])
    return _init_table(table, pushes.distinct())


def backfill_wordcount_table(
    table: Table, events: DataFrame, deliveries: DataFrame
) -> list[str | None]:
    """Apply deliveries to the word-count table built from ``events``; return rewritten partitions.

    For each delivered id, these are the dates of its original push, stored row and latest version
    (if that is a push).
    """
    wordcount = when(is_push(), mean_word_count(MESSAGES)).alias(WORDCOUNT)
    incoming = deliveries.select(
        "id", "delivered_at", "type", wordcount, event_date().alias(DATE_COLUMN)
    )
    ids = _ids(deliveries)
    versions = _update_delivery_log(table, incoming).join(ids, "id", "left_semi")
    pushes = checkpoint(get_latest_versions(versions).where(is_push()))

    original_keys = events.where(is_push()).select(
        "id", event_date().alias(DATE_COLUMN)
    )
    previous_keys = original_keys.union(table.read().select("id", DATE_COLUMN)).join(
        ids, "id", "left_semi"
    )
    delete_keys = checkpoint(
        previous_keys.union(pushes.select("id", DATE_COLUMN)).distinct()
    )
    updates = pushes.where(col(WORDCOUNT) < WORDY_THRESHOLD).select(
        "id", WORDCOUNT, DATE_COLUMN
    )
    return upsert(table, updates, ["id"], remove=delete_keys)


def _init_table(table: Table, df: DataFrame) -> bool:
    return table.materialize(
        lambda: rebalance_by_partition(df, DATE_COLUMN), partition_by=DATE_COLUMN
    )


def _ids(deliveries: DataFrame) -> DataFrame:
    return broadcast_if_small(checkpoint(deliveries.select("id").distinct()))


def _get_ledger_table(table: Table) -> Table:
    return Table(table.spark, files.join_path(table.location, "ledger"), table.format)


def _build_ledger_entries(versions: DataFrame) -> DataFrame:
    """Build a ledger entry per version, including non-push versions, which may supersede a push."""
    extra_columns = ["id", "delivered_at", is_push().alias("is_push")]
    return push_commit_counts(versions, extra_columns).withColumn(
        DATE_COLUMN, utc_date("date_hour")
    )


def _sum_by_hour(entries: DataFrame) -> DataFrame:
    return merge_commit_counts(entries.where("is_push")).withColumn(
        DATE_COLUMN, utc_date("date_hour")
    )


def _update_delivery_log(table: Table, versions: DataFrame) -> DataFrame:
    """Append new versions to a derived table's delivery log and return the full log.

    Derived rows do not track their source version. Without the log, an older delivery applied out
    of order would overwrite a newer one.
    """
    delivery_log = Table(
        table.spark, files.join_path(table.location, "deliveries"), table.format
    )
    delivery_log.create(versions.schema)
    new_versions = versions.distinct().join(
        delivery_log.read(), ["id", "delivered_at"], "left_anti"
    )
    delivery_log.append(new_versions)
    return delivery_log.read()
