"""Streaming ingestion jobs that append full event records to a table."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from forgepulse.schema import EVENT_SCHEMA
from forgepulse.sources.tables import Table
from forgepulse.streaming.runner import RunOptions, append_to_files, read_archive_stream


def start_streaming_ingest(
    source_dir: str,
    table: Table,
    files_per_batch: int | None = None,
    options: RunOptions = RunOptions(),
    schema: StructType = EVENT_SCHEMA,
) -> StreamingQuery:
    """Append events from archive files as they arrive. Malformed lines become rows of nulls."""
    events = read_archive_stream(table.spark, source_dir, schema, files_per_batch)
    return append_to_files(events, table, options)


def append_first_copies(
    events: DataFrame, table: Table, options: RunOptions = RunOptions()
) -> StreamingQuery:
    """Deduplicate events by id and append the first occurrence of each.

    Duplicates can arrive arbitrarily late, so the state, which holds only ids, never expires.
    Every event must have an id: rows with a null id would all be treated as duplicates.
    """
    return append_to_files(
        _deduplicate_within_batches(events).dropDuplicates(["id"]), table, options
    )


def _deduplicate_within_batches(events: DataFrame) -> DataFrame:
    """Deduplicate by id within each Arrow batch, before the shuffle.

    Unlike the batch version, streaming ``dropDuplicates`` has no map-side combine, so a heavily
    duplicated event would otherwise cause skew by sending all of its copies to one task.
    """

    def deduplicate_by_id(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id")
            yield batch.take(pc.index_in(pc.unique(ids), ids))

    return events.mapInArrow(deduplicate_by_id, events.schema)
