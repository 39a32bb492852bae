"""Read file streams and write them to tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from forgepulse.errors import WriteConflictError
from forgepulse.schema import EVENT_SCHEMA
from forgepulse.session import temporary_settings
from forgepulse.sources import archive, files
from forgepulse.sources.tables import TableMetadata, Table

# Approximate input size of each micro-batch when processing a backlog.
BYTES_PER_BATCH = 64 * 1024**3

# RocksDB keeps state on disk, so it can exceed memory, and checkpoints only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class RunOptions:
    """Trigger and state store options for a streaming job.

    Attributes:
        interval: Processing-time trigger interval, such as "5 minutes". If unset, the job
            processes all available files and stops.
        state_partitions: Number of state store partitions, fixed when the job first starts.
            Defaults to the session's number of shuffle partitions.
    """

    interval: str | None = None
    state_partitions: int | None = None


def read_event_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType = EVENT_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory tree, oldest file first."""
    return _file_reader(spark, files_per_batch).schema(schema).parquet(input_dir)


def read_archive_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType = EVENT_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream events from the plain and gzipped JSON Lines files in a directory tree."""
    raw_df = _file_reader(spark, files_per_batch).text(input_dir, lineSep="\n")
    # Use the largest existing files to estimate the worst-case skew of future batches.
    files_by_size = sorted(
        archive.list_files(spark, input_dir), key=lambda entry: entry.size, reverse=True
    )
    lines = archive.repartition_if_skewed(
        archive.non_blank_lines(raw_df), files_by_size[:files_per_batch]
    )
    return archive.parse_events(lines, schema)


def append_to_files(df: DataFrame, table: Table, options: RunOptions) -> StreamingQuery:
    """Append using Spark's file sink, whose metadata log hides files from uncommitted batches."""
    spark, location = table.spark, table.location
    has_data = files.exists(spark, location) and files.list_entries(spark, location)
    if has_data and not files.exists(spark, _checkpoint_path(table)):
        raise WriteConflictError(
            f"{location} holds data, but no checkpoint to resume from"
        )
    writer = df.writeStream.format(table.format).option("path", table.location)
    return _start(writer, table, options)


def apply_batches(
    df: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, TableMetadata], None],
    options: RunOptions,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch of a stateless stream not yet in the table.

    The callback's last step must write to ``table`` with the metadata it receives. The metadata is
    committed with the rows, so a batch that Spark replays after a restart is detected and skipped.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        metadata = {"stream": query_id, "batch": batch_id}
        if not has_batch(table, metadata):
            process_batch(batch_df, metadata)

    return _start(df.writeStream.foreachBatch(process_if_uncommitted), table, options)


def has_batch(table: Table, metadata: TableMetadata) -> bool:
    """Return whether the batch identified by ``metadata`` is already committed to the table.

    A stream that has lost its checkpoint restarts its batch IDs at 0. Continuing would skip new
    rows or duplicate old ones, so this raises ``WriteConflictError`` instead.
    """
    committed = table.notes()
    if committed.get("stream", metadata["stream"]) != metadata["stream"]:
        raise WriteConflictError(
            f"{table.location} was fed by a stream with another checkpoint"
        )
    return committed.get("batch", -1) >= metadata["batch"]


def _file_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    # Without recursive lookup, a file with a wildcard character in its name makes Spark 4.1 read
    # the other files in its batch twice.
    reader = spark.readStream.option("recursiveFileLookup", True)
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    return reader.option("maxFilesPerTrigger", files_per_batch)


def _checkpoint_path(table: Table) -> str:
    return files.join_path(table.location, "_checkpoint")


def _start(
    writer: DataStreamWriter, table: Table, options: RunOptions
) -> StreamingQuery:
    settings = dict(_STATE_SETTINGS)
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    # A query copies the session's settings when it starts, so they can be restored immediately.
    with temporary_settings(table.spark, settings):
        return writer.trigger(**trigger).start(
            checkpointLocation=_checkpoint_path(table)
        )
