"""Test WARC reading and writing. All pages and corrupt archives are synthetic test data."""

import base64
import hashlib
import io
import random

import pytest
import zstandard
from pyspark.errors import PythonException

from forgepulse.errors import WriteConflictError
from forgepulse.llm import binary_files, warc
from forgepulse.llm.corpus import PAGE_SCHEMA
from forgepulse.llm.warc_format import compress_records, read_records, serialize_record
from tests.compare import records, collect_tuples
from tests.llm.corpora import generate_text, table, with_conflicting_columns

DICTIONARY_MAGIC = bytes.fromhex("5d2a4d18")


def make_resource_record(number: int, content: bytes, **extra_fields: str) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:n:{number}>",
        "WARC-Date": "2024",
    }
    return serialize_record(fields | extra_fields, content)


@pytest.fixture(scope="module")
def contents():
    rng = random.Random(6)
    text_payloads = [generate_text(rng, 200).encode() for _ in range(200)]
    return [*text_payloads, b"", bytes(10**6), rng.randbytes(10**6)]


@pytest.fixture(scope="module")
def frames(contents):
    return list(
        compress_records(
            make_resource_record(*indexed_content)
            for indexed_content in enumerate(contents)
        )
    )


def read(*parts: bytes, **options):
    return list(read_records(io.BytesIO(b"".join(parts)), **options))


def test_each_record_is_one_dictionary_compressed_frame(contents, frames):
    assert frames[0].startswith(DICTIONARY_MAGIC)
    parsed, archive = read(*frames), b"".join(frames)
    assert [record.payload for record in parsed] == contents
    assert [archive[record.offset :][: record.length] for record in parsed] == frames[
        1:
    ]
    assert "cannot be decoded" in read(frames[1])[0].error


def test_reads_uncompressed_dictionaries_skippable_frames_and_base32_digests(
    contents, frames
):
    dictionary = zstandard.decompress(frames[0][8:])
    dictionary_frame = (
        DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary
    )
    skippable_frame = bytes.fromhex("502a4d18 03000000 010203")
    assert [
        record.payload for record in read(dictionary_frame, skippable_frame, frames[1])
    ] == contents[:1]

    digest = "sha1:" + base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    record = make_resource_record(
        1, b"body", **{"WARC-Payload-Digest": digest, "Note": "two\r\n lines"}
    )
    (parsed,) = read(
        zstandard.ZstdCompressor(write_content_size=False).compress(record)
    )
    assert (parsed.error, parsed.fields["note"]) == (None, "two lines")


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.1", b"WARC/9", "version"),
        (b"WARC-Date", b"WARC-Day", "lacks warc-date"),
        (b"Content-Length: 4", b"Content-Length: 3", "Content-Length"),
        (b"Content-Length: 4", b"Content-Length: four", "Content-Length"),
        (b"body\r\n\r\n", b"body", "blank line"),
        (b"body", b"bodY", "warc-block-digest"),
        (
            b"WARC-Date",
            b"WARC-Payload-Digest: sha1:00\r\nWARC-Date",
            "warc-payload-digest",
        ),
    ],
)
def test_reports_corrupt_record_and_continues_reading(old, new, complaint):
    valid_record = make_resource_record(1, b"body")
    corrupt_record, next_record = read(
        *map(zstandard.compress, (valid_record.replace(old, new), valid_record))
    )
    assert complaint in corrupt_record.error and next_record.payload == b"body"


def test_reports_corrupt_and_oversized_frames(frames):
    corrupt_frame = frames[1][:-1] + bytes([frames[1][-1] ^ 1])
    assert [
        bool(record.error) for record in read(frames[0], corrupt_frame, frames[2])
    ] == [True, False]
    assert "ends inside" in read(*frames[:2], frames[2][:-5])[-1].error
    assert "No Zstandard frame" in read(*frames[:2], b"junk")[-1].error
    assert "longer than" in read(frames[0], frames[-2], max_bytes=10**5)[-1].error


@pytest.mark.parametrize("whole_file_bytes", [binary_files.WHOLE_FILE_BYTES, 0])
def test_warc_round_trip_preserves_pages(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(binary_files, "WHOLE_FILE_BYTES", whole_file_bytes)
    rng = random.Random(7)
    output_dir = str(tmp_path / "crawl [1] é")
    html_by_id = {id: generate_text(rng, 150) for id in range(10, 300)}
    html_by_id |= {-1: "é" * 50, 1: "é" * 50, 2: "x" * 99, 3: "x" * 99, 4: None, 5: ""}
    html_by_id |= {6: "\r\n\r\nWARC/1.1\r\n\r\n", 7: generate_text(rng, 200_000)}
    html_by_id |= dict.fromkeys(range(300, 450), html_by_id[20])
    urls = {4: None, 5: "http://a.example/b c\r\nWARC-Type: x"}
    rows = [
        (id, urls.get(id, f"http://a.example/{id}"), html)
        for id, html in html_by_id.items()
    ]
    pages = table(spark, PAGE_SCHEMA, [*rows, rows[0], (None, None, "no id")])
    pages = with_conflicting_columns(pages, "digest", "payload", "original")
    assert warc.write_warc(pages, output_dir) == len(rows)

    id_columns = {
        name: warc.extract_page_id(name) for name in ("record_id", "refers_to")
    }
    warc_df = warc.read_warc(spark, output_dir).withColumns(id_columns)
    rows_by_id = {row["record_id"]: row for row in records(warc_df)}
    revisits = {1: -1} | dict.fromkeys(range(300, 450), 20)
    assert rows_by_id.keys() == html_by_id.keys()
    for id, row in rows_by_id.items():
        payload = (html_by_id[id] or "").encode()
        assert row["record_type"] == ("revisit" if id in revisits else "response")
        assert row["refers_to"] == revisits.get(id)
        assert row["payload"] == (None if id in revisits else payload)
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == f"sha256:{hashlib.sha256(payload).hexdigest()}"
    assert rows_by_id[4]["url"] == "about:blank"
    assert rows_by_id[5]["url"] == "http://a.example/b%20c%0D%0AWARC-Type:%20x"


def test_strict_read_rejects_truncated_file_and_write_rejects_nonempty_dir(
    spark, tmp_path, frames
):
    (tmp_path / "cut.warc.zst").write_bytes(b"".join(frames[:3])[:-1])
    errors = warc.read_warc(spark, str(tmp_path), strict=False).select("error")
    assert collect_tuples(errors) == [(None,), ("The file ends inside a frame",)]
    with pytest.raises(PythonException, match="ends inside"):
        warc.read_warc(spark, str(tmp_path)).collect()
    with pytest.raises(WriteConflictError):
        warc.write_warc(table(spark, PAGE_SCHEMA, []), str(tmp_path))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert warc.write_warc(table(spark, PAGE_SCHEMA, []), str(tmp_path)) == 0
    assert warc.read_warc(spark, str(tmp_path)).isEmpty()
