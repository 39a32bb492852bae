"""File operations on local paths and object store URIs, using the Hadoop FileSystem API."""

import re
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from forgepulse.errors import WriteConflictError


class Entry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool
    size: int


def join_path(directory: str, *parts: str) -> str:
    """Join path components onto a directory path."""
    return "/".join([directory.rstrip("/"), *parts])


def escape_glob(location: str) -> str:
    """Escape the characters that Spark readers interpret as glob syntax."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    fs, path = resolve(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a file."""
    fs, path = resolve(spark, location)
    return fs.isFile(path)


def list_entries(spark: SparkSession, directory: str) -> list[Entry]:
    """List directory entries sorted by name, excluding those that Spark treats as hidden."""
    fs, path = resolve(spark, directory)
    entries = (
        Entry(status.getPath().getName(), status.isDirectory(), status.getLen())
        for status in fs.listStatus(path)
    )
    return sorted(entry for entry in entries if not _is_hidden(entry.name))


def _is_hidden(name: str) -> bool:
    is_marker = name.startswith("_") and "=" not in name
    return is_marker or name.startswith(".") or name.endswith("._COPYING_")


def find_last_match(spark: SparkSession, directory: str, pattern: str) -> str | None:
    """Return the path of the last glob match in sort order, or None if nothing matches."""
    fs, path = resolve(spark, join_path(escape_glob(directory), pattern))
    matches = fs.globStatus(path)
    if not matches:
        return None
    return join_path(directory, matches[len(matches) - 1].getPath().getName())


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = resolve(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, directory: str, name: str, text: str) -> None:
    """Write a small file atomically by renaming a temporary file. The target must not exist."""
    temp_location = join_path(directory, f".{name}.{uuid4().hex}")
    fs, path = resolve(spark, temp_location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    rename(spark, temp_location, join_path(directory, name))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not exist."""
    fs, source_path = resolve(spark, source)
    _, target_path = resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise WriteConflictError(
            f"Could not create {target}: it exists or cannot be written"
        )
