"""Readers for the input tables of a dataset, each stored as a Parquet file or directory.

Schemas are explicit, so loading a table triggers no Spark job and missing fields are read as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forgepulse import schema
from forgepulse.sources import files


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log, one row per event received. Rows sharing an id are exact duplicates."""
    return _read_parquet(spark, data_dir, "repo_events", schema.EVENT_SCHEMA)


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the new, late and corrected events that have yet to be merged into the log."""
    return _read_parquet(spark, data_dir, "incoming_events", schema.DELIVERY_SCHEMA)


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw text lines of the hourly archive files."""
    return _read_parquet(spark, data_dir, "archive_lines", schema.ARCHIVE_LINE_SCHEMA)


def estimate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw user requests for estimated means."""
    return _read_parquet(
        spark, data_dir, "estimate_requests", schema.ESTIMATE_REQUEST_SCHEMA
    )


def location(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the dataset."""
    return files.join_path(str(data_dir), f"{table_name}.parquet")


def _read_parquet(
    spark: SparkSession, data_dir: str, table_name: str, table_schema: StructType
) -> DataFrame:
    return spark.read.schema(table_schema).parquet(location(data_dir, table_name))
