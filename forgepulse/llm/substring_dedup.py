"""Word-level substring deduplication using prefix-partitioned suffix trees.

Licences, boilerplate and quotations recur in otherwise distinct documents. A suffix tree is built
over the words of each shard from ``repeats``. A node whose depth equals the window length is a
passage with one occurrence per leaf, and all but the first occurrence are removed. Overlapping
occurrences are merged into maximal duplicate passages.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forgepulse.llm.repeats import CHUNK_WINDOWS, DedupStrategy, remove_repeats
from forgepulse.llm.suffix_tree import build_subtrees, group_suffixes_by_prefix
from forgepulse.llm.symbols import WordSequences

WINDOW_WORDS = 20
GROUP_SUFFIXES = 8_192

_SHARD_BYTES = 4 * 1024 * 1024


def remove_repeated_words(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    group_suffixes: int = GROUP_SUFFIXES,
    chunk_windows: int = CHUNK_WINDOWS,
) -> DataFrame:
    """Remove every sequence of ``window`` words that has an earlier occurrence in the corpus.

    Occurrences are ordered by document id, then by position in the original input. ``text`` is
    replaced by the remaining words joined with spaces. ``n_words`` is the original word count,
    ``n_removed`` is the number of words removed, and ``removed`` lists their maximal spans by
    ``start`` and exclusive ``end``. Words are compared by 64-bit hashes of their exact bytes.

    Null text is treated as empty, and nothing is removed from text shorter than the window. Ids are
    handled as in ``deduplicate_by_id``. Other columns are preserved unless their names collide with
    an output column or ``repeats.RESULT_COLUMNS``. Empty input produces empty output.
    """
    flag_duplicates = partial(
        _flag_duplicate_windows, window=window, capacity=group_suffixes
    )
    strategy = DedupStrategy(
        WordSequences,
        window,
        flag_duplicates,
        _remaining_words,
        _SHARD_BYTES,
        chunk_windows,
    )
    deduplicated = remove_repeats(docs, strategy)
    output_cols = {"text": col("kept").cast("string"), "n_words": col("n_symbols")}
    return deduplicated.withColumns(output_cols).drop("kept", "n_symbols")


def _flag_duplicate_windows(
    hashes: np.ndarray,
    starts: np.ndarray,
    _groups: np.ndarray,
    window: int,
    capacity: int,
) -> np.ndarray:
    word_ids, _ = pd.factorize(hashes)
    is_duplicate = np.zeros(len(word_ids), bool)
    for group in group_suffixes_by_prefix(word_ids, starts, capacity, window):
        is_duplicate[
            build_subtrees(word_ids, group, window).later_occurrences(window)
        ] = True
    return is_duplicate[starts]


def _remaining_words(text: bytes, retained_ranges: Iterator[tuple[int, int]]) -> bytes:
    words = text.split()
    return b" ".join(
        chain.from_iterable(words[start:end] for start, end in retained_ranges)
    )
