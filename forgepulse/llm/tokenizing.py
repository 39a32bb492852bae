"""Tokenize text with ``tokenizers``, caching so that each distinct word is encoded about once.

Most tokenizers never merge across the whitespace before a word, so a text's token ids are the
concatenated ids of its words, each with its leading space. Every worker caches token ids by word
and calls the tokenizer only on cache misses, which is several times faster than encoding whole
texts. Tokenizers without this property are detected and fall back to whole-text encoding.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from forgepulse.llm.arrays import (
    Batches,
    build_binary_column,
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
    split_batches,
)
from forgepulse.llm.symbols import is_space, span_hashes
from forgepulse.llm.word_runs import RunEncoder

# Output dtype for token ids: little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_CACHE_SLOTS = 2**22
_CACHED_IDS_PER_SLOT = 3
_BATCH_BYTES = 512 * 1024

# Possible lead bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"

# Every sequence of three parts forms a probe text for checking word-by-word encoding.
_PROBE_PARTS = [
    "",
    " ",
    "  ",
    "\n",
    "\r\n\t",
    "\xa0",
    "The",
    "it's",
    "12",
    ".",
    "́",
    "語",
]


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast
    size: int
    end_id: int
    by_word: bool
    job: str

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that can hold every token id."""
        return np.min_scalar_type(self.size - 1)

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize ``text`` inside a task, yielding ``(batch slice, token ids, row offsets)``."""
        if self.job not in _worker_encoder_cache:
            # Spark gives a task one core, so the library should not start threads of its own.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            _worker_encoder_cache.clear()
            _worker_encoder_cache[self.job] = CachedWordEncoder(
                _parse_tokenizer(self.definition.value), self.by_word
            )
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            ids, offsets = _worker_encoder_cache[self.job].encode(batch["text"])
            ids_with_eos = np.insert(
                ids.astype(self.id_type, copy=False), offsets[1:], self.end_id
            )
            yield batch, ids_with_eos, offsets + np.arange(len(offsets))


def load_vocabulary(spark: SparkSession, path: str, end_id: int = 0) -> Vocabulary:
    """Read a tokenizer's JSON file on the driver and broadcast it, so executors need no copy."""
    definition = Path(path).read_text(encoding="utf-8")
    tokenizer = _parse_tokenizer(definition)
    size = max(*tokenizer.get_vocab().values(), end_id) + 1
    broadcast = spark.sparkContext.broadcast(definition)
    return Vocabulary(
        broadcast, size, end_id, supports_wordwise_encoding(tokenizer), uuid4().hex
    )


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    """Check whether word-by-word encoding matches whole-text encoding on a set of edge cases."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        token.lstrip or token.rstrip or token.content.split() != [token.content]
        for token in added_tokens
    ):
        return False
    texts = pa.array(
        [f"a{''.join(parts)}" for parts in product(_PROBE_PARTS, repeat=3)]
    )
    ids, offsets = CachedWordEncoder(tokenizer, slots=1024).encode(texts)
    expected_ids, expected_counts = RunEncoder(tokenizer, by_word=False).one_by_one(
        texts
    )
    return np.array_equal(ids, expected_ids) and np.array_equal(
        np.diff(offsets), expected_counts
    )


class CachedWordEncoder:
    """A tokenizer with a fixed-size, direct-mapped cache keyed by each word's 64-bit hash."""

    def __init__(
        self, tokenizer: Tokenizer, by_word: bool = True, slots: int = _CACHE_SLOTS
    ):
        self._library = RunEncoder(tokenizer, by_word)
        # Never split a text inside a run of whitespace or before a special token.
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._starts_word = np.full(256, by_word)
        self._starts_word[
            [*_WHITESPACE_LEAD_BYTES, *[token.encode()[0] for token in special_tokens]]
        ] = False

        self._hashes = np.zeros(slots, np.uint64)
        self._places = np.zeros(slots, np.int32)
        self._counts = np.zeros(slots, np.uint8)
        self._ids = np.empty(slots * _CACHED_IDS_PER_SLOT, self._library.id_type)
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(is_space(data[:-1]))
        is_boundary[spaces] = self._starts_word[data[spaces + 1]]
        # Don't split at a text's last byte: the byte after it belongs to the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        cache_offsets, counts = self._look_up(data, word_offsets[:-1], word_offsets[1:])
        token_offsets = sizes_to_offsets(counts)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return self._ids[concat_ranges(cache_offsets, counts)], token_offsets

    def _look_up(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cache offset and token count, encoding and caching any misses."""
        if self._used > len(self._hashes) * _CACHED_IDS_PER_SLOT:
            self._hashes[:], self._used = 0, 0
        hashes = span_hashes(data, starts, ends)
        slots = (hashes % np.uint64(len(self._hashes))).view(np.int64)
        offsets = self._places[slots]
        counts = self._counts[slots].astype(np.int64)

        misses = np.flatnonzero(self._hashes[slots] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        lengths = ends[unique_misses] - starts[unique_misses]
        new_words = build_binary_column(
            data[concat_ranges(starts[unique_misses], lengths)],
            sizes_to_offsets(lengths),
        )
        new_offsets, new_counts = self._add(new_words.cast(pa.string()))
        offsets[misses], counts[misses] = new_offsets[inverse], new_counts[inverse]

        cacheable = unique_misses[new_counts <= np.iinfo(self._counts.dtype).max]
        target_slots, first_per_slot = np.unique(slots[cacheable], return_index=True)
        for table, values in (
            (self._hashes, hashes),
            (self._places, offsets),
            (self._counts, counts),
        ):
            table[target_slots] = values[cacheable[first_per_slot]]
        return offsets, counts

    def _add(self, new_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = self._library.encode(new_words)
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = ids
        return start + sizes_to_offsets(counts)[:-1], counts


# The encoder for this worker's most recent job, reused by later tasks of the same job.
_worker_encoder_cache: dict[str, CachedWordEncoder] = {}


def _parse_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
