"""Versioned tables with atomic, manifest-based commits.

Every write is an ordinary Spark write to a new directory under the table location. Once it
succeeds, it is committed by publishing a small manifest that lists the table's live directories::

    hourly/_manifests/00000002.json
    hourly/v1-5f0c22aa/by_event_date=2024-03-04/...
    hourly/v2-9b1e07d3/by_event_date=2024-03-05/...

Readers use the latest manifest, so they never see partial output from an interrupted write. Data
files contain every column, including the partition column, so external readers need only the list
of directories. Files are never overwritten or deleted. Concurrent writers are not supported.
"""

import hashlib
import json
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substr, url_decode, url_encode, when
from pyspark.sql.types import StringType, StructType

from forgepulse.errors import (
    MissingTableError,
    SchemaConflictError,
    UnfinishedTableError,
    WriteConflictError,
)
from forgepulse.functions.columns import top_level
from forgepulse.sources import evolution, files, scratch

logger = logging.getLogger(__name__)

TableMetadata = Mapping[str, Any]

# A date or integer, or its string form. Null is also a valid partition value.
PartitionValue = date | int | str | None

_MANIFEST_DIR = "_manifests"
_VERSION_DIR_PATTERN = re.compile(r"v\d+-[0-9a-f]{8}")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Commit markers written by a Spark batch write, a streaming file sink and Delta Lake, respectively.
_EXTERNAL_COMMIT_MARKERS = ("_SUCCESS", "_spark_metadata", "_delta_log/[0-9]*.json")


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version. ``retyped`` lists directories that predate a type change."""

    version: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    retyped: list[dict] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    def all_folders(self) -> set[str]:
        return set(self.folders).union(*(group["folders"] for group in self.retyped))

    def revision(self) -> str:
        digest = hashlib.sha256(
            " ".join(sorted(self.all_folders())).encode()
        ).hexdigest()
        return f"{self.version}-{digest[:16]}"

    def only(self, predicate: Callable[[str], bool]) -> "_Manifest":
        """Return a copy containing only the directories that match ``predicate``."""
        retyped = [
            {**group, "folders": [*filter(predicate, group["folders"])]}
            for group in self.retyped
        ]
        return replace(
            self, folders=[*filter(predicate, self.folders)], retyped=retyped
        )


@dataclass(frozen=True)
class Table:
    """A table at a local path or object store URI, in one of Spark's file formats.

    Tables committed by external tools are read-only. Delta tables use their own transaction log
    instead of a manifest, and support only full reads and overwrites here.
    """

    spark: SparkSession
    location: str
    format: str = "parquet"

    @classmethod
    def in_scratch(cls, spark: SparkSession, prefix: str) -> "Table":
        """Return a table at a unique path in the shared scratch directory."""
        return cls(spark, scratch.new_scratch_path(spark, prefix))

    @property
    def keeps_notes(self) -> bool:
        """Whether writes to this table can include custom metadata (``notes``)."""
        return self.format != "delta"

    def is_finished(self) -> bool:
        """Return whether a committed table exists at this location."""
        return self._manifest().version > 0 or self._is_foreign()

    def notes(self) -> TableMetadata:
        """Return the metadata committed with the data, such as the last applied batch."""
        return self._manifest().notes

    def partition_column(self) -> str:
        """Return the partition column name, or raise if the table is not partitioned."""
        column = self._manifest().partition_by
        if column is None:
            raise ValueError(f"{self.location} holds no partitioned table")
        return column

    def read(self) -> DataFrame:
        """Read a snapshot of the current version, unaffected by later writes."""
        manifest = self._manifest()
        if manifest.version > 0:
            return self._read_version(manifest)
        if self._is_foreign():
            return self.spark.read.format(self.format).load(self.location)
        raise self._not_readable()

    def read_partitions(self, values: Sequence[PartitionValue]) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        return self._read_version(self._manifest().only(self._holds_one_of(values)))

    def version(self) -> int:
        """Return the number of commits, or 0 for a table written by an external tool."""
        return self._manifest().version

    def revision(self) -> str:
        """Return an identifier for the current version, unique across versions and tables."""
        return self._manifest().revision()

    def read_appended(self, revision: str) -> DataFrame | None:
        """Return the rows appended since ``revision``, or None if changes were not append-only."""
        previous = self._manifest(int(revision.partition("-")[0]))
        current = self._manifest()
        seen_dirs = previous.all_folders()
        if (
            not previous.version
            or previous.revision() != revision
            or seen_dirs - current.all_folders()
        ):
            return None
        return self._read_version(current.only(lambda folder: folder not in seen_dirs))

    def data_locations(self) -> list[str]:
        """Return the directories an external reader must load to get each current row once.

        If fields have been added over time, the reader must enable schema merging.
        """
        manifest = self._manifest()
        if manifest.version == 0:
            if not self._is_foreign():
                raise self._not_readable()
            return [self.location]
        if manifest.all_folders() != set(manifest.folders):
            raise SchemaConflictError(
                f"A field of {self.location} changed its type; compact it first"
            )
        return [files.join_path(self.location, folder) for folder in manifest.folders]

    def create(self, schema: StructType, partition_by: str | None = None) -> None:
        """Create an empty table if no committed table exists."""
        if self._manifest_to_change().version == 0:
            self._publish(_Manifest(1, schema.toNullable().jsonValue(), partition_by))

    def write(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        notes: TableMetadata | None = None,
    ) -> None:
        """Overwrite the table with ``df``, discarding any previous ``notes`` metadata."""
        if not self.keeps_notes and not notes:
            df.write.save(
                self.location, "delta", "overwrite", partition_by, overwriteSchema=True
            )
            return
        base = self._manifest_to_change()
        empty_manifest = replace(
            base, partition_by=partition_by, folders=[], retyped=[], notes={}
        )
        self._add(empty_manifest, df, df.schema, notes)

    def materialize(
        self,
        build_df: Callable[[], DataFrame],
        partition_by: str | None = None,
        refresh: bool = False,
    ) -> bool:
        """Write the result of ``build_df`` if no committed table exists or ``refresh`` is set.

        Return whether the table was written.
        """
        if self.is_finished() and not refresh:
            logger.info("%s is finished, so it is left as it is", self.location)
            return False
        self.write(build_df(), partition_by)
        return True

    def append(self, df: DataFrame, notes: TableMetadata | None = None) -> None:
        """Append ``df``, creating the table or evolving its schema as needed."""
        self._extend(self._manifest_to_change(), df, notes)

    def replace_partitions(
        self,
        values: Sequence[PartitionValue],
        df: DataFrame,
        notes: TableMetadata | None = None,
    ) -> None:
        """Atomically overwrite the given partitions with ``df``, dropping any that get no rows."""
        base = self._manifest_to_change()
        is_replaced = self._holds_one_of(values)
        self._extend(base.only(lambda folder: not is_replaced(folder)), df, notes)

    def compact(self) -> None:
        """Compact small files from appends into larger ones, preserving ``notes`` metadata."""
        base = self._manifest_to_change()
        df = self.read().hint("rebalance", *filter(None, [base.partition_by]))
        self.write(df, base.partition_by, base.notes)

    def unused_folders(self) -> list[str]:
        """List unreferenced directories from old versions and failed writes, for retention cleanup.

        In-progress writes are listed too, so call this only while the table's writer is idle.
        """
        live_dirs = self._manifest().all_folders()
        live_version_dirs = {folder.partition("/")[0] for folder in live_dirs}
        unused_dirs = []
        for entry in files.list_entries(self.spark, self.location):
            if entry.name in live_version_dirs - live_dirs:
                unused_dirs += [
                    path
                    for path in self._partitions_of(entry.name)
                    if path not in live_dirs
                ]
            elif entry.name not in live_dirs and _VERSION_DIR_PATTERN.fullmatch(
                entry.name
            ):
                unused_dirs.append(entry.name)
        return [files.join_path(self.location, folder) for folder in unused_dirs]

    def _manifest(self, version: int | None = None) -> _Manifest:
        pattern = "*.json" if version is None else f"{version:08}.json"
        path = files.find_last_match(
            self.spark, files.join_path(self.location, _MANIFEST_DIR), pattern
        )
        if path is None:
            return _Manifest()
        return _Manifest(**json.loads(files.read_text(self.spark, path)))

    def _manifest_to_change(self) -> _Manifest:
        if not self.keeps_notes:
            raise ValueError(
                "Jobs that change a table in part need a file format such as Parquet"
            )
        manifest = self._manifest()
        if manifest.version == 0 and self._is_foreign():
            raise WriteConflictError(
                f"{self.location} holds a table that another tool wrote"
            )
        return manifest

    def _is_foreign(self) -> bool:
        if not files.exists(self.spark, self.location):
            return False
        return files.is_file(self.spark, self.location) or any(
            files.find_last_match(self.spark, self.location, marker)
            for marker in _EXTERNAL_COMMIT_MARKERS
        )

    def _not_readable(self) -> OSError:
        if files.exists(self.spark, self.location):
            return UnfinishedTableError(f"{self.location} holds no finished write")
        return MissingTableError(f"There is no table at {self.location}")

    def _holds_one_of(self, values: Sequence[PartitionValue]) -> Callable[[str], bool]:
        column = _partition_column_name(self.partition_column())
        dir_names = {
            f"{column}={_NULL_PARTITION if value is None else value}"
            for value in values
        }
        return lambda folder: folder.rpartition("/")[2] in dir_names

    def _partitions_of(self, version_dir: str) -> list[str]:
        entries = files.list_entries(
            self.spark, files.join_path(self.location, version_dir)
        )
        return [
            files.join_path(version_dir, entry.name)
            for entry in entries
            if entry.is_folder
        ]

    def _extend(
        self, base: _Manifest, df: DataFrame, notes: TableMetadata | None
    ) -> None:
        stored_schema = StructType.fromJson(base.schema) if base.schema else df.schema
        retyped_schema = evolution.retype_null_string_fields(
            stored_schema, df.schema, lambda: self._read_version(base)
        )
        merged_schema = evolution.merge_types(
            retyped_schema, df.schema, evolution.widest
        )
        if not evolution.is_additive_change(stored_schema, merged_schema):
            previous_group = {"schema": base.schema, "folders": base.folders}
            base = replace(base, folders=[], retyped=[*base.retyped, previous_group])
        if not evolution.is_additive_change(df.schema, merged_schema):
            df = evolution.conform_to_schema(df, merged_schema)
        self._add(base, df, merged_schema, notes)

    def _add(
        self,
        base: _Manifest,
        df: DataFrame,
        schema: StructType,
        notes: TableMetadata | None,
    ) -> None:
        """Write ``df`` to a new version directory and commit a manifest that adds it to ``base``."""
        version = base.version + 1
        version_dir = f"v{version}-{uuid4().hex[:8]}"
        partition_col = base.partition_by and _partition_column_name(base.partition_by)
        if partition_col:
            df = df.withColumn(
                partition_col, _transform_if_string(df, base.partition_by, _escape)
            )
        df.write.save(
            files.join_path(self.location, version_dir),
            self.format,
            partitionBy=partition_col,
        )
        new_dirs = (
            self._partitions_of(version_dir) if base.partition_by else [version_dir]
        )
        manifest = replace(
            base,
            version=version,
            schema=schema.toNullable().jsonValue(),
            folders=base.folders + new_dirs,
            notes={**base.notes, **(notes or {})},
        )
        self._publish(manifest)

    def _publish(self, manifest: _Manifest) -> None:
        manifest_dir = files.join_path(self.location, _MANIFEST_DIR)
        name = f"{manifest.version:08}.json"
        files.publish_text(self.spark, manifest_dir, name, json.dumps(asdict(manifest)))
        logger.info("Published version %d of %s", manifest.version, self.location)

    def _read_version(self, manifest: _Manifest) -> DataFrame:
        current_df = self._read_folders(
            manifest.partition_by, manifest.schema, manifest.folders
        )
        retyped_dfs = [
            evolution.conform_to_schema(
                self._read_folders(manifest.partition_by, **group), current_df.schema
            )
            for group in manifest.retyped
        ]
        return reduce(DataFrame.union, retyped_dfs, current_df)

    def _read_folders(
        self, partition_by: str | None, schema: dict, folders: list[str]
    ) -> DataFrame:
        read_schema = StructType.fromJson(schema)
        columns = [*map(top_level, read_schema.names)]
        if partition_by:
            read_schema.add(
                _partition_column_name(partition_by), read_schema[partition_by].dataType
            )
        reader = self.spark.read.format(self.format).schema(read_schema)
        # ignoreInvalidPartitionPaths lets one scan read partitions across version directories.
        reader = reader.options(
            basePath=self.location, ignoreInvalidPartitionPaths=True
        )
        df = reader.load(
            [
                files.escape_glob(files.join_path(self.location, name))
                for name in folders
            ]
        )
        if partition_by:
            # Derive the column from directory names so that filters on it get partition pruning.
            partition_value = _transform_if_string(
                df, _partition_column_name(partition_by), _unescape
            )
            df = df.withColumn(partition_by, partition_value)
        return df.select(columns)


def _partition_column_name(partition_by: str) -> str:
    return f"by_{partition_by}"


def _transform_if_string(
    df: DataFrame, name: str, transform: Callable[[Column], Column]
) -> Column:
    return (
        transform(col(name)) if df.schema[name].dataType == StringType() else col(name)
    )


def _escape(text: Column) -> Column:
    """Encode values that are unsafe in partition paths; an empty string would read back as null."""
    is_path_safe = text.rlike(r"\A[A-Za-z0-9][\w-]*\z")
    return when(is_path_safe, text).otherwise(concat(lit("~"), url_encode(text)))


def _unescape(text: Column) -> Column:
    return when(text.startswith("~"), url_decode(substr(text, lit(2)))).otherwise(text)
