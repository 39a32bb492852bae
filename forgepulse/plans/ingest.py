"""Ingest the raw archive into an event table: in full, incrementally, or with a quarantine."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from forgepulse.operators.line_checks import validate_lines
from forgepulse.sources import archive
from forgepulse.sources.scratch import temporary_stages
from forgepulse.sources.tables import Table


def ingest_archive(
    source: str,
    table: Table,
    schema: StructType | None = None,
    partition_by: str | None = None,
    refresh: bool = False,
) -> bool:
    """Load the full archive unless the table is complete; return whether the table was written.

    The source must exist even when the load is skipped, so an invalid path always fails. Without a
    schema, all inferred fields are kept. A malformed line yields a row with only ``corrupt_line``.
    """
    source_files = archive.list_files(table.spark, source)
    if table.is_finished() and not refresh:
        return False
    with temporary_stages(table.spark) as stage:
        lines = archive.read_lines(
            table.spark, source, source_files, None if schema else stage
        )
        events, metadata = _parse_lines(
            lines, schema or archive.discover_schema(lines), bool(schema)
        )
        metadata["files"] = [entry.name for entry in source_files]
        table.write(events, partition_by, metadata if table.keeps_notes else None)
    return True


def ingest_once(
    source: str,
    table: Table,
    schema: StructType | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Read the event table, ingesting the archive first if the table is missing or incomplete."""
    ingest_archive(source, table, schema, partition_by)
    return table.read()


def ingest_new_files(source: str, table: Table) -> list[str]:
    """Incrementally ingest unprocessed files and return their names.

    File names are committed atomically with their rows, so a failure cannot skip or duplicate a
    file. Appends to a table built by ``ingest_archive`` and raises ``ValueError`` for one without
    file metadata. Unless it was declared explicitly, the schema evolves: new fields are added as
    null in existing rows, and an all-null field takes the type of its first non-null values.
    """
    source_files = archive.list_files(table.spark, source)
    metadata = table.notes()
    if "files" not in metadata and (table.is_finished() or not table.keeps_notes):
        raise ValueError(
            f"{table.location} has no record of the files that it was built from"
        )
    if not metadata:
        ingest_archive(source, table)
        return table.notes()["files"]

    ingested_names = set(metadata["files"])
    new_files = [entry for entry in source_files if entry.name not in ingested_names]
    new_names = [entry.name for entry in new_files]
    if new_files:
        schema = StructType.fromJson(metadata["line_schema"])
        is_declared = metadata["is_declared"]
        with temporary_stages(table.spark) as stage:
            stage_lines = None if is_declared else stage
            lines = archive.read_lines(table.spark, source, new_files, stage_lines)
            if not is_declared:
                schema = archive.discover_schema(lines, schema, table.read())
            events, schema_metadata = _parse_lines(lines, schema, is_declared)
            table.append(
                events,
                {**schema_metadata, "files": sorted(ingested_names.union(new_names))},
            )
    return new_names


def _parse_lines(
    lines: DataFrame, schema: StructType, is_declared: bool
) -> tuple[DataFrame, dict]:
    """Return the parsed events and the schema metadata later runs need to parse consistently."""
    parse = archive.parse_events if is_declared else archive.parse_discovered
    return parse(lines, schema), {
        "line_schema": schema.jsonValue(),
        "is_declared": is_declared,
    }


def ingest_with_quarantine(
    lines: DataFrame, table: Table, refresh: bool = False
) -> bool:
    """Write valid events and quarantine invalid lines; return whether the table was written.

    Both are partitions of one table, so each line is parsed once and they are committed together.
    """
    is_rejected = col("reason").isNotNull()
    classified_lines = validate_lines(lines).select(
        "line_id",
        "file_name",
        "reason",
        when(is_rejected, col("line")).alias("line"),
        when(~is_rejected, col("event")).alias("event"),
        when(is_rejected, "quarantined").otherwise("accepted").alias("verdict"),
    )
    return table.materialize(lambda: classified_lines, "verdict", refresh)


def read_accepted_events(table: Table) -> DataFrame:
    """Read the events accepted by ``ingest_with_quarantine``."""
    return table.read_partitions(["accepted"]).select("event.*")


def read_quarantined_lines(table: Table) -> DataFrame:
    """Read the lines rejected by ``ingest_with_quarantine``, with raw text and rejection reason."""
    return table.read_partitions(["quarantined"]).select(
        "line_id", "file_name", "reason", "line"
    )
