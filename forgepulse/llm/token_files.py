"""Read and write a tokenized corpus as Huffman-coded binary files.

The folder contains ``_codebook.json``, which stores the code length of every token id, and token
files whose names sort in document order. Each file has this layout (integers are little-endian):

- header: the 8-byte magic ``TOKHUFF1``, then the total token count of all earlier files, the
  document count and the number of tokens per block, as 64-bit integers;
- index: the document ids, their token counts and each block's bit offset, as 64-bit integers;
- data: the Huffman codes of all tokens, most significant bit first, padded to a byte boundary;
- checksum: the CRC-32 of all preceding bytes.
"""

import json
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length
from pyspark.taskcontext import TaskContext

from forgepulse.errors import ForgepulseError, UnfinishedTableError
from forgepulse.functions.columns import null_to_zero
from forgepulse.llm import binary_files
from forgepulse.llm.arrays import (
    Batches,
    build_binary_column,
    sizes_to_offsets,
    flatten_bytes,
    chunk_runs,
    find_run_offsets,
)
from forgepulse.llm.corpus import doc_id, deduplicate_by_id, text_or_empty
from forgepulse.llm.huffman import HuffmanCode, code_lengths
from forgepulse.llm.runtime import estimate_partition_count, steps
from forgepulse.llm.tokenizing import ID_TYPE, Vocabulary
from forgepulse.sources import files
from forgepulse.tasks import map_batches

CODEBOOK_FILE = "_codebook.json"

_SUFFIX = ".tokens"
_MAGIC = b"TOKHUFF1"
_HEADER = struct.Struct("<8sqqq")
_IDS_PER_BATCH = 1_000_000


class TokenFileError(ForgepulseError, ValueError):
    """A token file is corrupt or missing."""


@dataclass(frozen=True)
class TokenFileLayout:
    """File settings: maximum code length, tokens per block and target tokens per file."""

    max_code_bits: int = 20
    block_ids: int = 1_024
    file_ids: int = 8_000_000


class TokenFile:
    """A parsed token file: ``doc_ids``, their token ``bounds`` and its global ``start`` offset."""

    def __init__(self, content: bytes, code: HuffmanCode) -> None:
        body = memoryview(content)[:-4]
        checksum = content[-4:]
        if not content.startswith(_MAGIC) or _checksum([body]) != checksum:
            raise TokenFileError("Not a token file, or a damaged one")
        _, self.start, n_docs, self._block_ids = _HEADER.unpack_from(body)
        self.doc_ids, sizes = np.frombuffer(
            body, "<i8", 2 * n_docs, _HEADER.size
        ).reshape(2, -1)
        self.bounds = sizes_to_offsets(sizes)
        rest = body[_HEADER.size + 16 * n_docs :]
        n_blocks = -(-self.bounds[-1] // self._block_ids)
        self._checkpoints = np.frombuffer(rest, "<i8", n_blocks)
        self._bits = rest[8 * n_blocks :]
        self._code = code

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, decoding only the blocks that contain them."""
        start_block = start // self._block_ids
        end_block = -(-end // self._block_ids)
        checkpoints = self._checkpoints[start_block:end_block]
        base = start_block * self._block_ids
        start_byte = checkpoints[0] // 8
        end_byte = (
            self._checkpoints[end_block] // 8 + 1
            if end_block < len(self._checkpoints)
            else None
        )
        bits = self._bits[start_byte:end_byte]
        ids = self._code.decode(
            bits, checkpoints - 8 * start_byte, self._block_ids, end - base
        )
        return ids[start - base :]


def write_tokens(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    layout: TokenFileLayout = TokenFileLayout(),
) -> int:
    """Tokenize documents, write them to a new folder in ``doc_id`` order and return the token count.

    The Huffman code is built from corpus-wide token frequencies. File names and contents depend
    only on the materialized token ids, so retries are idempotent. The codebook is written last.

    A null or empty text produces only the end-of-document token. Document ids are handled by
    ``deduplicate_by_id`` and other columns are ignored. Empty input produces a folder with only a
    codebook. A document is never split across files.
    """
    spark = docs.sparkSession
    address = binary_files.ensure_empty_folder(spark, folder)
    texts = deduplicate_by_id(docs).select(doc_id(), text_or_empty())
    n_shards = estimate_partition_count(
        spark, texts.agg(null_to_zero(F.sum(octet_length("text")))).first()[0]
    )
    sorted_texts = texts.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    with steps(spark) as materialize:
        schema = "shard int, start long, doc_id long, ids binary"
        tokenized = materialize(
            map_batches(sorted_texts, _tokenize_batches, schema, vocabulary=vocabulary)
        )
        counts, shard_starts = _compute_counts_and_offsets(tokenized, vocabulary)
        lengths = code_lengths(counts, layout.max_code_bits)
        file_stats = map_batches(
            tokenized,
            _write_files,
            "n_ids long",
            address=address,
            code=HuffmanCode(lengths),
            shard_starts=shard_starts,
            id_type=vocabulary.id_type,
            layout=layout,
        )
        n_files, n_tokens = file_stats.agg(
            count("*"), null_to_zero(F.sum("n_ids"))
        ).first()
    codebook = {
        "n_files": n_files,
        "end_id": vocabulary.end_id,
        "code_lengths": lengths.tolist(),
    }
    files.publish_text(spark, folder, CODEBOOK_FILE, json.dumps(codebook))
    return n_tokens


def read_codebook(spark: SparkSession, folder: str) -> HuffmanCode:
    """Load a folder's Huffman code, checking that the write finished and the file count matches."""
    codebook_path = files.join_path(folder, CODEBOOK_FILE)
    if not files.exists(spark, codebook_path):
        raise UnfinishedTableError(f"{folder} has no {CODEBOOK_FILE}")
    codebook = json.loads(files.read_text(spark, codebook_path))
    fs, pattern = files.resolve(
        spark, files.join_path(files.escape_glob(folder), f"*{_SUFFIX}")
    )
    if len(fs.globStatus(pattern)) != codebook["n_files"]:
        raise TokenFileError(f"{folder} should hold {codebook['n_files']} token files")
    return HuffmanCode(np.array(codebook["code_lengths"], np.uint8))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``doc_id`` with its global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is packed as little-endian unsigned 32-bit integers. A corrupt file fails the job.
    """
    code = read_codebook(spark, folder)
    file_listing = binary_files.list_files(spark, folder, f"*{_SUFFIX}")
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(file_listing, _read_files, schema, code=code)


def _tokenize_batches(
    batches: Batches, vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token ids and its ``start`` offset within this task's shard."""
    shard, start = TaskContext.get().partitionId(), 0
    for batch, ids, offsets in vocabulary.encode(batches):
        yield pa.record_batch(
            {
                "shard": np.full(len(batch), shard, np.int32),
                "start": start + offsets[:-1],
                "doc_id": batch["doc_id"],
                "ids": build_binary_column(ids, offsets),
            }
        )
        start += len(ids)


def _compute_counts_and_offsets(
    tokenized: DataFrame, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return token frequencies and shard offsets, collecting one count per token id and shard."""
    partial_counts = map_batches(
        tokenized.select("shard", "ids"),
        _count_tokens,
        "key long, count long",
        size=vocabulary.size,
        id_type=vocabulary.id_type,
    )
    counts_by_key = dict(partial_counts.groupBy("key").sum("count").collect())
    totals = np.zeros(max([vocabulary.size, *counts_by_key]) + 1, np.int64)
    totals[list(counts_by_key)] = list(counts_by_key.values())
    return totals[: vocabulary.size], sizes_to_offsets(totals[vocabulary.size :])


def _count_tokens(
    batches: Batches, size: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per token (keyed by id) and per shard (keyed by ``size + shard``)."""
    counts = np.zeros(size, np.int64)
    for batch in batches:
        data, offsets = flatten_bytes(batch["ids"])
        counts += np.bincount(data.view(id_type), minlength=size)
        shards = batch["shard"].to_numpy().astype(np.int64)
        run_offsets = find_run_offsets(shards)
        shard_counts = np.diff(offsets[run_offsets]) // id_type.itemsize
        yield pa.record_batch(
            {"key": size + shards[run_offsets[:-1]], "count": shard_counts}
        )
    yield pa.record_batch({"key": np.flatnonzero(counts), "count": counts[counts > 0]})


def _write_files(
    batches: Batches,
    address: str,
    code: HuffmanCode,
    shard_starts: np.ndarray,
    id_type: np.dtype,
    layout: TokenFileLayout,
) -> Iterator[pa.RecordBatch]:
    runs = _split_contiguous_runs(batches, shard_starts, id_type, layout.file_ids)
    for _, file_runs in groupby(runs, itemgetter(0)):
        _, starts, slices = zip(*file_runs)
        rows = pa.concat_batches(slices)
        data, offsets = flatten_bytes(rows["ids"])
        sizes = np.diff(offsets) // id_type.itemsize
        bits, checkpoints = code.encode(data.view(id_type), layout.block_ids)
        index = np.concatenate([rows["doc_id"].to_numpy(), sizes, checkpoints]).astype(
            "<i8"
        )
        header = _HEADER.pack(_MAGIC, starts[0], len(rows), layout.block_ids)
        parts = [header, index.tobytes(), bits]
        binary_files.write_file(
            address, f"{starts[0]:018d}{_SUFFIX}", [*parts, _checksum(parts)]
        )
        yield pa.record_batch({"n_ids": [int(sizes.sum())]})


def _split_contiguous_runs(
    batches: Batches, shard_starts: np.ndarray, id_type: np.dtype, tokens_per_file: int
) -> Iterator[tuple[tuple[int, int], int, pa.RecordBatch]]:
    """Yield ``(file key, global token offset, rows)`` for each run of consecutive documents.

    A task may read non-contiguous splits of the materialized data. The file key includes the
    number of tokens skipped so far, which changes at every gap, so each gap starts a new file.
    """
    tokens_read = 0
    for batch in batches:
        offsets = flatten_bytes(batch["ids"])[1] // id_type.itemsize
        starts = shard_starts[batch["shard"].to_numpy()] + batch["start"].to_numpy()
        n_skipped = starts - (tokens_read + offsets[:-1])
        buckets = starts // tokens_per_file
        tokens_read += offsets[-1]
        for first, end in pairwise(find_run_offsets(n_skipped, buckets)):
            yield (n_skipped[first], buckets[first]), starts[first], batch.slice(
                first, end - first
            )


def _read_files(batches: Batches, code: HuffmanCode) -> Iterator[pa.RecordBatch]:
    for address, stream in binary_files.open_files(batches):
        try:
            token_file = TokenFile(stream.read(), code)
        except TokenFileError as error:
            raise TokenFileError(f"{address}: {error}") from None
        for first, end in chunk_runs(token_file.bounds, _IDS_PER_BATCH):
            offsets = token_file.bounds[first : end + 1]
            ids = token_file.ids(offsets[0], offsets[-1]).astype(ID_TYPE)
            yield pa.record_batch(
                {
                    "doc_id": token_file.doc_ids[first:end],
                    "start": token_file.start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": build_binary_column(ids, offsets - offsets[0]),
                }
            )


def _checksum(parts: list[bytes]) -> bytes:
    crc = 0
    for part in parts:
        crc = zlib.crc32(part, crc)
    return crc.to_bytes(4, "little")
