"""Read and write Zstandard-compressed WARC archives, deduplicating payloads on write."""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, regexp_extract, sha2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgepulse.functions.columns import null_to_zero
from forgepulse.llm import binary_files, warc_format
from forgepulse.llm.arrays import Batches
from forgepulse.llm.corpus import deduplicate_by_id, text_or_empty
from forgepulse.llm.runtime import estimate_partition_count, steps
from forgepulse.llm.warc_format import MAX_RECORD_BYTES, WarcRecord, WarcError
from forgepulse.operators.joins import skew_safe_lookup
from forgepulse.sources import files
from forgepulse.tasks import map_batches

RECORD_SCHEMA = """file string, offset long, length long, record_id string, record_type string,
    date string, url string, refers_to string, payload_digest string, payload_bytes long,
    payload binary, error string"""

# Below this payload size, a revisit record saves no space.
MIN_REVISIT_BYTES = 100

_SUFFIX = ".warc.zst"
_RECORD_ID_TEMPLATE = "<urn:x-page:{}>"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 4 * 1024 * 1024


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> int:
    """Write a record per page (``page_id``, ``url``, ``html``) to a new folder; return the count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes
    a response record and its duplicates become revisit records that refer to it. Each task writes
    one file whose name and content depend only on its pages, so retries are idempotent.
    ``_SUCCESS`` is written last.

    Null ``html`` is written as an empty payload, and a null or empty URL as ``about:blank``. Spaces
    and control characters in a URL are percent-encoded. Page ids are handled by
    ``deduplicate_by_id`` and other columns are ignored. Empty input produces a folder with no
    archives.
    """
    spark = pages.sparkSession
    address = binary_files.ensure_empty_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = deduplicate_by_id(pages, "page_id", "html").select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    digest = sha2("payload", 256).alias("digest")
    with steps(spark) as materialize:
        payloads = materialize(
            pages.select("page_id", digest, length("payload").alias("size"))
        )
        n_bytes = payloads.agg(null_to_zero(F.sum("size"))).first()[0]
        candidates = payloads.where(col("size") >= min_revisit_bytes)
        originals = candidates.groupBy("digest").agg(
            F.min("page_id").alias("original"), count("*").alias("copies")
        )
        revisits = skew_safe_lookup(
            candidates, materialize(originals.where("copies > 1")), "digest", "copies"
        )
        revisits = revisits.where("page_id != original").select("page_id", "original")

        # An explicit partition count stops adaptive execution from changing each file's contents.
        n_files = estimate_partition_count(spark, n_bytes)
        records = pages.repartition(n_files, "page_id").join(
            revisits.repartition(n_files, "page_id"), "page_id", "left"
        )
        records = records.sortWithinPartitions("page_id").select("*", digest)
        file_stats = map_batches(
            records, _write_archive, "records long", address=address, date=date
        )
        n_records = file_stats.agg(null_to_zero(F.sum("records"))).first()[0]
    files.publish_text(spark, folder, "_SUCCESS", "")
    return n_records


def read_warc(
    spark: SparkSession,
    folder: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read a folder's ``.warc.zst`` files into one ``RECORD_SCHEMA`` row per record.

    Frame checksums, versions, mandatory fields, lengths and digests are all validated. A corrupt
    record fails the job or, if ``strict`` is false, becomes a row with only its location and
    ``error``. The payload of an HTTP record is the HTTP body. A revisit record has a null payload,
    and its ``payload_bytes`` is the length declared in the HTTP header.
    """
    return map_batches(
        binary_files.list_files(spark, folder, f"*{_SUFFIX}"),
        _read_archives,
        RECORD_SCHEMA,
        layout=to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA)),
        strict=strict,
        max_bytes=max_record_bytes,
    )


def extract_page_id(record_id_col: str) -> Column:
    """Extract the page id from a record id written by ``write_warc``; null for any other id."""
    digits = regexp_extract(record_id_col, _RECORD_ID_TEMPLATE.format(r"(-?\d+)"), 1)
    return digits.try_cast("long")


def _write_archive(
    batches: Batches, address: str, date: str
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    if (first_page := next(pages, None)) is None:
        return
    n_records = 0

    def generate_records() -> Iterator[bytes]:
        nonlocal n_records
        for page in chain([first_page], pages):
            n_records += 1
            yield _build_page_record(date, **page)

    filename = f"pages-{first_page['page_id']}{_SUFFIX}"
    binary_files.write_file(
        address, filename, warc_format.compress_records(generate_records())
    )
    yield pa.record_batch({"records": [n_records]})


def _build_page_record(
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _RECORD_ID_TEMPLATE.format(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_FIELD_CHARS.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    if original is not None:
        payload = b""
        fields["WARC-Type"] = "revisit"
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _RECORD_ID_TEMPLATE.format(original)
    block = warc_format.serialize_message("HTTP/1.1 200 OK", http_fields, payload)
    return warc_format.serialize_record(fields, block)


def _read_archives(
    batches: Batches, layout: pa.Schema, strict: bool, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for address, stream in binary_files.open_files(batches):
        for record in warc_format.read_records(stream, max_bytes):
            if strict and record.error:
                raise WarcError(f"{address} at byte {record.offset}: {record.error}")
            rows.append(_record_to_row(address, record))
            n_bytes += record.length + len(record.payload or b"")
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, layout)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, layout)


def _record_to_row(address: str, record: WarcRecord) -> dict[str, object]:
    payload = record.payload
    get_field = record.fields.get
    declared_length = warc_format.get_content_length(record.http_fields)
    return {
        "file": address,
        "offset": record.offset,
        "length": record.length,
        "record_id": get_field("warc-record-id"),
        "record_type": get_field("warc-type"),
        "date": get_field("warc-date"),
        "url": get_field("warc-target-uri"),
        "refers_to": get_field("warc-refers-to"),
        "payload_digest": get_field("warc-payload-digest"),
        "payload_bytes": declared_length if payload is None else len(payload),
        "payload": payload,
        "error": record.error,
    }
