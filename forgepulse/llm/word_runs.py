"""Batch-encode many individual words with ``tokenizers``.

The library's per-text overhead is about the same as the cost of encoding one word. To amortize it,
plain words are concatenated into runs, and each run's token ids are mapped back to its words using
the tokens' byte lengths.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from forgepulse.llm.arrays import (
    build_binary_column,
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
)

# The concatenated token ids of a batch of texts, and the token count of each text.
Encoded = tuple[np.ndarray, np.ndarray]

# One space, then characters whose length is unchanged by Unicode composition or lowercasing.
_PLAIN_WORD_PATTERN = "^ [0-9A-Za-zÀ-ÿ][!-~À-ÿ]*$"

# The character that represents a space in a byte-level vocabulary.
_SPACE = "Ġ"

_WORDS_PER_RUN = 32
_TEXTS_PER_CALL = 64


class RunEncoder:
    """Batch text encoder. ``by_word`` means that no token spans the space before a word."""

    def __init__(self, tokenizer: Tokenizer, by_word: bool) -> None:
        self._tokenizer = tokenizer
        self.joins_words = by_word
        vocabulary = tokenizer.get_vocab()
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        self._spelled = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._spelled[list(vocabulary.values())] = [
            len(token.removeprefix(_SPACE).removesuffix(word_suffix))
            for token in vocabulary
        ]
        self.id_type = np.min_scalar_type(len(self._spelled) - 1)

    def encode(self, words: pa.Array) -> Encoded:
        """Return the same result as ``one_by_one``, about twice as fast if most words are plain."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        parts = self._in_runs(words.filter(is_plain)), self.one_by_one(
            words.filter(~is_plain)
        )
        ids, counts = map(np.concatenate, zip(*parts))
        order = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return (
            ids[concat_ranges(sizes_to_offsets(counts)[order], counts[order])],
            counts[order],
        )

    def one_by_one(self, texts: pa.Array) -> Encoded:
        """Encode each text separately with the underlying tokenizer."""
        id_lists = [
            encoding.ids
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts.slice(start, _TEXTS_PER_CALL).to_pylist(),
                add_special_tokens=False,
            )
        ]
        ids = np.fromiter(chain.from_iterable(id_lists), self.id_type)
        return ids, np.fromiter(map(len, id_lists), np.int64)

    def _in_runs(self, words: pa.Array) -> Encoded:
        """Encode words in runs, permanently falling back if token and word boundaries misalign."""
        if self.joins_words:
            data, offsets = flatten_bytes(words)
            runs = build_binary_column(
                data, np.append(offsets[:-1:_WORDS_PER_RUN], offsets[-1])
            )
            ids, _ = self.one_by_one(runs.cast(pa.string()))
            token_offsets = sizes_to_offsets(self._spelled[ids])
            word_offsets = offsets - np.arange(len(offsets))
            token_indices = np.searchsorted(token_offsets, word_offsets)
            if token_indices[-1] == len(ids) and np.array_equal(
                token_offsets[token_indices], word_offsets
            ):
                return ids, np.diff(token_indices)
            self.joins_words = False
        return self.one_by_one(words)
