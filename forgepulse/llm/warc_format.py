"""Serialize and parse the ``.warc.zst`` file format.

A file may start with a skippable frame containing an optionally compressed Zstandard dictionary.
Each WARC record is then a separate Zstandard frame, which allows random access by offset while the
dictionary captures content shared across records. See IIPC, "Zstandard Compression for WARC
Files 1.0", and RFC 8878 for the frame format.
"""

import base64
import hashlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

from forgepulse.errors import ForgepulseError

MAX_RECORD_BYTES = 1024**3

# Magic numbers for a Zstandard frame, the sixteen skippable frame types and the dictionary frame.
_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_RUN_LENGTH_BLOCK = 1

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_BLANK_LINE = b"\r\n\r\n"

_DICTIONARY_BYTES = 32 * 1024
_TRAINING_BYTES = 1024 * 1024


class WarcError(ForgepulseError, ValueError):
    """An archive or one of its records is corrupt."""


class WarcRecord(NamedTuple):
    """The record at ``offset``: header fields keyed by lowercase name and a payload, or an error."""

    offset: int
    length: int
    fields: Mapping[str, str]
    http_fields: Mapping[str, str]
    payload: bytes | None
    error: str | None = None


def serialize_message(
    start_line: str, fields: Mapping[str, object], body: bytes
) -> bytes:
    """Serialize a WARC or HTTP message: start line, header fields, blank line and body."""
    lines = [start_line, *[f"{name}: {value}" for name, value in fields.items()]]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block's digest and length to the header fields."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    return serialize_message(_VERSIONS[-1], all_fields, block) + _BLANK_LINE


def compress_records(records: Iterable[bytes]) -> Iterator[bytes]:
    """Yield one frame per record, after a dictionary frame if the first records can train one."""
    records = iter(records)
    training_records = []
    n_bytes = 0
    while n_bytes < _TRAINING_BYTES and (record := next(records, None)) is not None:
        training_records.append(record)
        n_bytes += len(record)
    try:
        samples = [record[:_TRAINING_BYTES] for record in training_records]
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=1024, d=8)
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        yield _DICTIONARY_MAGIC.to_bytes(4, "little") + len(compressed).to_bytes(
            4, "little"
        ) + compressed
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    yield from map(compressor.compress, chain(training_records, records))


def read_records(
    stream: BinaryIO, max_bytes: int = MAX_RECORD_BYTES
) -> Iterator[WarcRecord]:
    """Stream the records of an archive, holding one in memory at a time.

    A corrupt record is yielded with its error, and reading continues at the next frame. If frame
    boundaries can no longer be determined, one final error record covers the rest of the file.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while frame := _read_frame(stream, max_bytes):
            magic = _decode_uint_le(frame[:4])
            if magic == _FRAME_MAGIC:
                try:
                    parsed = _parse_record(_decompress(decompressor, frame, max_bytes))
                except WarcError as error:
                    parsed = {}, {}, None, str(error)
                yield WarcRecord(offset, len(frame), *parsed)
            elif magic == _DICTIONARY_MAGIC:
                decompressor = _create_dict_decompressor(frame[8:], max_bytes)
            offset += len(frame)
    except (WarcError, zstandard.ZstdError) as error:
        yield WarcRecord(offset, 0, {}, {}, None, str(error))


def _read_frame(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read one frame using its block headers, without decompressing; return empty bytes at EOF."""
    frame = bytearray(stream.read(1))

    def consume(n_bytes: int) -> int:
        """Read ``n_bytes`` into the frame and return up to the first four as a little-endian int."""
        if len(frame) + n_bytes > max_bytes:
            raise WarcError(f"A frame is longer than {max_bytes} bytes")
        data = stream.read(n_bytes)
        if len(data) < n_bytes:
            raise WarcError("The file ends inside a frame")
        frame.extend(data)
        return _decode_uint_le(data[:4])

    if not frame:
        return b""
    consume(3)
    if _decode_uint_le(frame) in _SKIPPABLE_MAGICS:
        consume(consume(4))
        return bytes(frame)
    if _decode_uint_le(frame) != _FRAME_MAGIC:
        raise WarcError("No Zstandard frame starts here")

    descriptor = consume(1)
    single_segment = descriptor >> 5 & 1
    has_checksum = descriptor >> 2 & 1
    size_field_bytes = (single_segment, 2, 4, 8)[descriptor >> 6]
    consume(1 - single_segment + (0, 1, 2, 4)[descriptor & 3] + size_field_bytes)
    is_last = False
    while not is_last:
        header = consume(3)
        is_last = header & 1
        consume(1 if header >> 1 & 3 == _RUN_LENGTH_BLOCK else header >> 3)
    consume(4 * has_checksum)
    return bytes(frame)


def _create_dict_decompressor(
    content: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if _decode_uint_le(content[:4]) == _FRAME_MAGIC:
        content = _decompress(zstandard.ZstdDecompressor(), content, max_bytes)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    content = bytearray()
    try:
        for chunk in decompressor.read_to_iter(frame):
            content += chunk
            if len(content) > max_bytes:
                raise WarcError(f"The record is longer than {max_bytes} bytes")
    except zstandard.ZstdError as error:
        raise WarcError(f"The frame cannot be decoded: {error}") from error
    return bytes(content)


def _parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes | None]:
    """Validate a record and return its WARC fields, HTTP fields and payload."""
    version, fields, body = _split_message(record)
    if version not in _VERSIONS:
        raise WarcError("The record does not start with a known WARC version")
    if missing := [name for name in _MANDATORY_FIELDS if name not in fields]:
        raise WarcError(f"The record lacks {', '.join(missing)}")
    if not body.endswith(_BLANK_LINE):
        raise WarcError("The record does not end with a blank line")
    block = body.removesuffix(_BLANK_LINE)
    if get_content_length(fields) != len(block):
        raise WarcError(
            f"Content-Length is {fields['content-length']}, not {len(block)}"
        )
    _check_digest(fields, "warc-block-digest", block)

    http_fields, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        _, http_fields, payload = _split_message(block)
    if fields["warc-type"] == "revisit":
        return fields, http_fields, None
    # The digest of a truncated, segmented or transfer-encoded payload may not match the stored bytes.
    if not ({"warc-truncated", "warc-segment-number"} & {*fields}):
        if "transfer-encoding" not in http_fields:
            _check_digest(fields, "warc-payload-digest", payload)
    return fields, http_fields, payload


def get_content_length(fields: Mapping[str, str]) -> int | None:
    """The Content-Length among some fields, if it is a number."""
    value = fields.get("content-length", "")
    return (
        int(value) if value.isascii() and value.isdigit() and len(value) < 19 else None
    )


def _split_message(content: bytes) -> tuple[str, dict[str, str], bytes]:
    header, _, body = content.partition(_BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    start_line, *lines = unfolded.split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return (
        start_line,
        {name.lower(): value.strip(" \t") for name, _, value in pairs},
        body,
    )


def _check_digest(fields: Mapping[str, str], field_name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(field_name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
        if expected.rstrip("=") not in (digest.hex(), base32_digest):
            raise WarcError(f"The content does not match {field_name}")


def _decode_uint_le(data: bytes) -> int:
    return int.from_bytes(data, "little")
