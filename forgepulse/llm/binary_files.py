"""Binary file I/O from Spark tasks, on any filesystem accessible to all executors."""

import io
from collections.abc import Iterable, Iterator
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forgepulse.errors import WriteConflictError
from forgepulse.llm.arrays import Batches
from forgepulse.sources import files

# Spark loads files up to this size in full. Larger files are opened and streamed by the task.
WHOLE_FILE_BYTES = 32 * 1024 * 1024


def ensure_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if needed and return its qualified URI for tasks. Raise if it is not empty."""
    fs, path = files.resolve(spark, folder)
    if fs.exists(path) and len(fs.listStatus(path)):
        raise WriteConflictError(f"{folder} is not empty")
    fs.mkdirs(path)
    return fs.makeQualified(path).toUri().toASCIIString()


def write_file(address: str, name: str, parts: Iterable[bytes]) -> None:
    """Write a file atomically from a task. A retry overwrites the existing file."""
    fs, folder = FileSystem.from_uri(address)
    temp_path = files.join_path(folder, f".{name}.{uuid4().hex}")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1024 * 1024
    ) as stream:
        for part in parts:
            stream.write(part)
    fs.move(temp_path, files.join_path(folder, name))


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return one row per file in ``folder`` matching the glob, as input for ``open_files``."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    files_df = reader.load(files.escape_glob(folder))
    uri = col("_metadata.file_path")
    is_small = col("length") <= WHOLE_FILE_BYTES
    small_files_df = files_df.where(is_small).select(uri.alias("address"), "content")
    return small_files_df.union(
        files_df.where(~is_small).select(uri, lit(None).cast("binary"))
    )


def open_files(batches: Batches) -> Iterator[tuple[str, BinaryIO]]:
    """Yield the URI and an open stream for each row of ``list_files``. Runs inside a task."""
    for batch in batches:
        for uri, content in zip(batch["address"].to_pylist(), batch["content"]):
            if content.is_valid:
                yield uri, io.BytesIO(content.as_py())
                continue
            fs, path = FileSystem.from_uri(quote(uri, safe=punctuation))
            with fs.open_input_stream(
                path, compression=None, buffer_size=1 << 20
            ) as stream:
                yield uri, stream
