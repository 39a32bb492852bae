"""Byte-level substring deduplication using suffix arrays.

No word splitting is needed, so this works for source code and any writing system (based on Lee et
al., "Deduplicating Training Data Makes Language Models Better", 2022). The suffixes of each shard
from ``repeats`` are ordered by deep-shallow sorting, which makes identical windows adjacent. All
but the first occurrence are removed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forgepulse.llm.deep_shallow import sort_suffixes
from forgepulse.llm.repeats import CHUNK_WINDOWS, DedupStrategy, remove_repeats
from forgepulse.llm.symbols import ByteSequences

WINDOW_BYTES = 100

_SHARD_BYTES = 256 * 1024


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    whole_characters: bool = False,
    chunk_windows: int = CHUNK_WINDOWS,
) -> DataFrame:
    """Remove every sequence of ``window`` UTF-8 bytes that has an earlier occurrence in the corpus.

    Occurrences may overlap and are ordered by document id, then by position in the original input.
    The binary column ``kept`` replaces ``text``. ``n_bytes`` is the original byte count,
    ``n_removed`` is the number of duplicate bytes, and ``removed`` lists their maximal spans by
    ``start`` and exclusive ``end``. A span may split a multi-byte character; ``whole_characters``
    drops such partial characters from ``kept`` so that it can be cast to a string.

    Null text is treated as empty, and nothing is removed from text shorter than the window. Ids are
    handled as in ``deduplicate_by_id``. Other columns are preserved unless their names collide with
    an output column or ``repeats.RESULT_COLUMNS``. Empty input produces empty output.
    """
    rebuild_text = _remaining_characters if whole_characters else _remaining_bytes
    flag_duplicates = partial(_find_later, window=window)
    strategy = DedupStrategy(
        ByteSequences,
        window,
        flag_duplicates,
        rebuild_text,
        _SHARD_BYTES,
        chunk_windows,
    )
    return (
        remove_repeats(docs, strategy)
        .withColumn("n_bytes", col("n_symbols"))
        .drop("n_symbols")
    )


def _find_later(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, window: int
) -> np.ndarray:
    suffix_array, matches_previous = sort_suffixes(data, starts, window, groups)
    run_starts = np.flatnonzero(~matches_previous)
    is_duplicate = np.ones(len(data), bool)
    is_duplicate[np.minimum.reduceat(suffix_array, run_starts)] = False
    return is_duplicate[starts]


def _remaining_bytes(text: bytes, retained_ranges: Iterator[tuple[int, int]]) -> bytes:
    return b"".join(text[start:end] for start, end in retained_ranges)


def _remaining_characters(
    text: bytes, retained_ranges: Iterator[tuple[int, int]]
) -> bytes:
    return "".join(
        text[start:end].decode(errors="ignore") for start, end in retained_ranges
    ).encode()
