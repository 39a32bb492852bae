"""Preparation job: build the event table and its two derived tables from the hourly archive.

Each derived table records its source event table revision in its metadata. If a job fails at any
point, the next run can use this metadata to detect stale tables.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from forgepulse.errors import StaleTableError
from forgepulse.operators.commits import (
    HOURLY_KEY,
    WORDCOUNT,
    commit_wordcounts,
    hourly_commit_counts,
    merge_commit_counts,
)
from forgepulse.plans.ingest import ingest_archive, ingest_new_files
from forgepulse.plans.upsert import split_by_keys
from forgepulse.sources import files
from forgepulse.sources.scratch import cached
from forgepulse.sources.tables import TableMetadata, Table


class Warehouse(NamedTuple):
    """The three tables that the dashboard reads."""

    events: Table
    commit_wordcount: Table
    hourly_commit_count: Table

    @classmethod
    def under(
        cls, spark: SparkSession, base_dir: str, table_format: str = "parquet"
    ) -> "Warehouse":
        """Return a warehouse with each table in a subdirectory of ``base_dir`` named after it."""
        return cls(
            *(
                Table(spark, files.join_path(base_dir, name), table_format)
                for name in cls._fields
            )
        )

    def is_up_to_date(self, table: Table) -> bool:
        """Return whether the table is complete and reflects the current event table revision."""
        return table.is_finished() and (
            table == self.events or not _is_stale(table, self.events)
        )


def require_up_to_date(derived: Table) -> Table:
    """Return the derived table, or raise ``StaleTableError`` if its source events have changed."""
    if location := derived.notes().get("events"):
        events = Table(derived.spark, location, derived.format)
        if events.is_finished() and _is_stale(derived, events):
            raise StaleTableError(
                f"{derived.location} lags {location}; prepare it again"
            )
    return derived


def store_commit_wordcounts(
    events: DataFrame, table: Table, refresh: bool = False
) -> bool:
    """Write the word-count table unless it is complete; return whether it was written."""
    return table.materialize(lambda: commit_wordcounts(events), refresh=refresh)


def store_hourly_commit_counts(
    events: DataFrame, table: Table, refresh: bool = False
) -> bool:
    """Write the hourly commit table unless it is complete; return whether it was written."""
    return table.materialize(lambda: hourly_commit_counts(events), refresh=refresh)


def prepare_tables(
    source: str,
    warehouse: Warehouse,
    schema: StructType | None = None,
    partition_by: str | None = None,
    refresh: bool = False,
) -> dict[str, bool]:
    """Build missing, incomplete or stale tables and return whether each was written.

    Derived tables are built from the event table, so they never reparse the archive. Passing a
    ``schema`` skips schema inference. Partitioning the events by "type" enables partition pruning
    for most reports and both derived tables.
    """
    ingested = ingest_archive(source, warehouse.events, schema, partition_by, refresh)
    return {"events": ingested, **update_derived_tables(warehouse, rebuild=ingested)}


def extend_tables(source: str, warehouse: Warehouse) -> list[str]:
    """Incrementally load new archive files into all three tables and return the file names."""
    new_files = ingest_new_files(source, warehouse.events)
    update_derived_tables(warehouse)
    return new_files


def update_derived_tables(
    warehouse: Warehouse, rebuild: bool = False
) -> dict[str, bool]:
    """Refresh both derived tables from the event table and return whether each was written.

    If events have only been appended since a table was written, only the new events are read.
    """
    events, written = warehouse.events, {}
    for name, transform, apply_increment in (
        ("commit_wordcount", commit_wordcounts, Table.append),
        ("hourly_commit_count", hourly_commit_counts, _merge_hourly_counts),
    ):
        table = getattr(warehouse, name)
        written[name] = rebuild or not warehouse.is_up_to_date(table)
        if not written[name]:
            continue
        metadata = {"events": events.location, "events_revision": events.revision()}
        processed_revision = None if rebuild else table.notes().get("events_revision")
        new_events = (
            events.read_appended(processed_revision) if processed_revision else None
        )
        if new_events is None:
            table.write(
                transform(events.read()), notes=metadata if table.keeps_notes else None
            )
        else:
            apply_increment(table, transform(new_events), metadata)
    return written


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each table's ``row_count`` and control ``total`` for reconciliation between runs.

    The totals are the count of events with a non-null type, the sum of word counts and the sum of
    commits. Both values are null for a table that is not up to date.
    """
    total_exprs = (count("type"), F.sum(WORDCOUNT), F.sum("commit_count"))
    summaries = []
    for name, table, total_expr in zip(warehouse._fields, warehouse, total_exprs):
        if warehouse.is_up_to_date(table):
            summaries.append(
                table.read().agg(lit(name), count("*"), total_expr.cast("double"))
            )
        else:
            null_columns = lit(None).cast("long"), lit(None).cast("double")
            summaries.append(table.spark.range(1).select(lit(name), *null_columns))
    events, wordcounts, hourly = summaries
    return (
        events.union(wordcounts).union(hourly).toDF("table_name", "row_count", "total")
    )


def _is_stale(derived: Table, events: Table) -> bool:
    """Check for a revision mismatch or, if no revision is recorded, any change to the events."""
    processed_revision = derived.notes().get("events_revision")
    return (
        events.version() > 1
        if processed_revision is None
        else processed_revision != events.revision()
    )


def _merge_hourly_counts(table: Table, counts: DataFrame, notes: TableMetadata) -> None:
    with cached(counts):
        matched, unchanged = split_by_keys(table.read(), counts, HOURLY_KEY)
        merged = merge_commit_counts(matched.unionByName(counts))
        table.write(unchanged.unionByName(merged), notes=notes)
