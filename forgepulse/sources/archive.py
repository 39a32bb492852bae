"""Read the raw archive: a directory of plain or gzipped JSON Lines files, one event per line."""

from collections.abc import Callable, Sequence
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, concat, lit, regexp_replace, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructType,
)

from forgepulse.errors import MissingSourceError
from forgepulse.functions.columns import prevent_filter_pushdown, top_level
from forgepulse.functions.json_lines import (
    STRICT_SYNTAX,
    unwrap_json_envelope,
    is_json_object,
    is_blank,
    starts_with_json_object,
    parse_json_envelope,
)
from forgepulse.schema import EVENT_SCHEMA
from forgepulse.session import temporary_settings
from forgepulse.sources import evolution, files
from forgepulse.sources.scratch import stage

CORRUPT_LINE = "corrupt_line"

# Approximate gzip compression ratio for JSON Lines.
GZIP_RATIO = 8

# Uncompressed bytes that one task can parse in a few seconds.
TEXT_BYTES_PER_TASK = 64 * 1024 * 1024

OnMalformed = Literal["keep", "drop", "fail"]

_PARALLEL_LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def require_source(spark: SparkSession, source_dir: str) -> None:
    """Raise ``MissingSourceError`` if the source directory does not exist."""
    if not files.exists(spark, source_dir):
        raise MissingSourceError(f"The source folder {source_dir} does not exist")


def list_files(spark: SparkSession, source_dir: str) -> list[files.Entry]:
    """List the archive files, sorted by name."""
    require_source(spark, source_dir)
    return [
        entry for entry in files.list_entries(spark, source_dir) if not entry.is_folder
    ]


def read_lines(
    spark: SparkSession,
    source_dir: str,
    subset: Sequence[files.Entry] | None = None,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read non-blank lines into a ``line`` column, from all files or only those in ``subset``.

    If the lines are repartitioned to fix skew, the optional ``keep`` callback materializes them so
    that later passes do not repeat the decompression and shuffle.
    """
    entries = list_files(spark, source_dir) if subset is None else subset
    paths = (
        [source_dir]
        if subset is None
        else [files.join_path(source_dir, entry.name) for entry in subset]
    )
    # List on the driver: a parallel listing job is no faster for individual file paths.
    with temporary_settings(spark, {_PARALLEL_LISTING_CONF: str(len(paths) + 32)}):
        text = spark.read.text(
            [files.escape_glob(path) for path in paths], lineSep="\n"
        )
    lines = non_blank_lines(text)
    balanced_df = repartition_if_skewed(lines, entries)
    return keep(balanced_df) if keep and balanced_df is not lines else balanced_df


def repartition_if_skewed(
    lines: DataFrame, input_files: Sequence[files.Entry]
) -> DataFrame:
    """Repartition lines before parsing if a large gzip file would cause a straggler task.

    Gzip files are not splittable, but decompression is only a small part of the work. Many files
    of similar size already use all cores, so they are not shuffled, however large they are.
    """
    gzip_text_sizes = [
        entry.size * GZIP_RATIO for entry in input_files if entry.name.endswith(".gz")
    ]
    plain_sizes = [
        entry.size for entry in input_files if not entry.name.endswith(".gz")
    ]
    total_bytes = sum(gzip_text_sizes + plain_sizes)
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if max(gzip_text_sizes, default=0) <= max(
        TEXT_BYTES_PER_TASK, 2 * total_bytes / cores
    ):
        return lines
    return lines.repartition(max(cores, total_bytes // TEXT_BYTES_PER_TASK))


def non_blank_lines(text: DataFrame) -> DataFrame:
    """Select the non-blank values of a batch or streaming text source as a ``line`` column."""
    return text.select(col("value").alias("line")).where(~is_blank("line"))


def with_parsed_event(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add an ``event`` struct column, which is null unless ``line`` is a single JSON object."""
    envelope = col("_envelope")
    event = when(is_json_object("line", envelope), unwrap_json_envelope(envelope))
    parsed_df = lines.withColumn("_envelope", parse_json_envelope("line", schema))
    return prevent_filter_pushdown(
        parsed_df.withColumn("event", event).drop("_envelope"), "event"
    )


def infer_schema(lines: DataFrame) -> StructType:
    """Infer the merged schema of all lines that are JSON objects, ignoring other lines."""
    envelope_schema = _infer_wrapped_schema(lines)
    if envelope_schema.names not in ([], ["line"]):
        # Trailing content after an object was parsed as envelope fields; retry on valid lines only.
        parsed_df = with_parsed_event(lines, StructType([EVENT_SCHEMA["type"]]))
        envelope_schema = _infer_wrapped_schema(
            parsed_df.where(col("event").isNotNull())
        )
    inferred_schema = (
        envelope_schema["line"].dataType if envelope_schema.names else StructType()
    )
    # Duplicate keys in an object are inferred as duplicate fields; merging deduplicates them.
    return evolution.merge_types(StructType(), inferred_schema, evolution.widest)


def discover_schema(
    lines: DataFrame,
    known_schema: StructType = EVENT_SCHEMA,
    stored_df: DataFrame | None = None,
) -> StructType:
    """Merge ``known_schema`` with the inferred schema, widening types so that every line parses.

    Standard event fields keep their structure, so one line with a string for ``repo`` cannot
    remove ``repo.name`` from all other lines. If ``stored_df`` provides the events stored under
    the known schema, field types are based only on non-null values, whether stored or incoming.
    """

    def prefer_standard_unless_quoted(
        standard: DataType, inferred: DataType
    ) -> DataType:
        return (
            inferred if (standard, inferred) == (LongType(), StringType()) else standard
        )

    inferred_schema = infer_schema(lines)
    if stored_df is not None:
        names = evolution.resolve_case_collisions(
            known_schema, reserved=[CORRUPT_LINE]
        ).names
        existing_df = stored_df.select(*map(top_level, names))
        incoming_df = parse_events(lines, inferred_schema)
        known_schema = evolution.retype_null_string_fields(
            known_schema, inferred_schema, lambda: existing_df
        )
        inferred_schema = evolution.retype_null_string_fields(
            inferred_schema, known_schema, lambda: incoming_df
        )
    merged_schema = evolution.merge_types(
        known_schema, inferred_schema, evolution.widest
    )
    return evolution.merge_types(
        EVENT_SCHEMA, merged_schema, prefer_standard_unless_quoted
    )


def parse_events(
    lines: DataFrame, schema: StructType, on_malformed: OnMalformed = "keep"
) -> DataFrame:
    """Parse each line into a row with the fields of ``schema``, followed by ``corrupt_line``.

    A line that is not a JSON object has its raw text in ``corrupt_line`` and nulls elsewhere,
    unless ``on_malformed`` is ``"drop"`` or ``"fail"``.
    """
    return _flatten_events(with_parsed_event(lines, schema), schema, on_malformed)


def parse_discovered(
    lines: DataFrame, discovered_schema: StructType, on_malformed: OnMalformed = "keep"
) -> DataFrame:
    """Parse events with a discovered schema, casting quoted standard fields back to numbers."""
    target_schema = evolution.merge_types(
        EVENT_SCHEMA, discovered_schema, evolution.keep_first
    )
    return _flatten_events(
        with_parsed_event(lines, discovered_schema), target_schema, on_malformed
    )


def read_archive(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | None = None,
    on_malformed: OnMalformed = "keep",
) -> DataFrame:
    """Read events from a directory. Without a schema, infer one in an extra pass over all lines."""
    if schema is not None:
        return parse_events(read_lines(spark, source_dir), schema, on_malformed)
    lines = read_lines(spark, source_dir, keep=stage)
    return parse_discovered(lines, discover_schema(lines), on_malformed)


def describe_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ``path`` and ``data_type`` of every leaf field in the archive."""
    paths, types = [], []
    for path, data_type in evolution.leaves(
        infer_schema(read_lines(spark, source_dir))
    ):
        paths.append(path)
        # Only integers that overflow 64 bits are inferred as decimals.
        types.append(
            "bigint" if isinstance(data_type, DecimalType) else data_type.simpleString()
        )
    arrow_table = pa.table({"path": paths, "data_type": types})
    return spark.createDataFrame(arrow_table, "path string, data_type string")


def _infer_wrapped_schema(lines: DataFrame) -> StructType:
    """Infer the schema of ``{"line": ...}``, nested in arrays so trailing content fails to parse."""
    spark, line = lines.sparkSession, col("line")
    # Pad empty strings: Spark infers them as null, which would hide that the field is a string.
    padded = when(
        line.contains('""'), regexp_replace(line, r'(?<!\\)""(?!\s*:)', '" "')
    )
    wrapped = concat(
        lit('{"lists":[[[[{"line":'), padded.otherwise(line), lit("}]]]]}")
    )
    wrapped_df = lines.where(starts_with_json_object(line)).select(wrapped)
    # The JVM reader accepts a Dataset[String], whereas the Python reader would need an RDD.
    json_dataset = getattr(wrapped_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    reader = spark.read.options(**STRICT_SYNTAX)._jreader
    with temporary_settings(spark, {"spark.sql.caseSensitive": "true"}):
        outer_schema = DataFrame(reader.json(json_dataset), spark).schema
    inner_type = (
        outer_schema["lists"].dataType
        if "lists" in outer_schema.names
        else StructType()
    )
    while isinstance(inner_type, ArrayType):
        inner_type = inner_type.elementType
    return inner_type


def _flatten_events(
    parsed_df: DataFrame, schema: StructType, on_malformed: OnMalformed
) -> DataFrame:
    event = col("event")
    if on_malformed == "drop":
        parsed_df = parsed_df.where(event.isNotNull())
    elif on_malformed == "fail":
        error_message = concat(lit("Not a JSON object: "), "line")
        parsed_df = parsed_df.where(
            assert_true(event.isNotNull(), error_message).isNull()
        )
    elif on_malformed != "keep":
        raise ValueError(
            f"on_malformed must be keep, drop or fail, not {on_malformed!r}"
        )
    typed_event = event.try_cast(
        evolution.resolve_case_collisions(schema, reserved=[CORRUPT_LINE])
    )
    corrupt_line = when(event.isNull(), col("line")).alias(CORRUPT_LINE)
    return parsed_df.select(typed_event.alias("event"), corrupt_line).select(
        "event.*", CORRUPT_LINE
    )
