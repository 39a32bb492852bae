"""Represent a batch of texts as a flat array of symbols (bytes or word hashes) and hash it."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa

from forgepulse.llm.arrays import sizes_to_offsets, flatten_bytes, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class ByteSequences:
    """Texts as their UTF-8 bytes: text ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.bounds = flatten_bytes(texts)
        self.values = self.data

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the text of each byte range."""
        return _slice_spans(self.data, starts, ends)


class WordSequences:
    """Texts as 64-bit hashes of their words: text ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, text_offsets = flatten_bytes(texts)
        in_word = ~is_space(self.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, text_offsets)

    @cached_property
    def values(self) -> np.ndarray:
        """The hash of every word."""
        return span_hashes(self.data, self.starts, self.ends)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the text of each word range, from its first word through its last."""
        return _slice_spans(self.data, self.starts[starts], self.ends[ends - 1])


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes, which separate words."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` to 64 bits by summing the hashes of its 8-byte chunks."""
    windows = sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        content = windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(content + remaining.view(np.uint64) * np.uint64(_GOLDEN_RATIO_64))

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    positions = np.repeat(starts[long_spans], n_extra_chunks) + 8 * concat_ranges(
        1, n_extra_chunks
    )
    chunk_hashes = hash_chunks(
        positions, np.repeat(ends[long_spans], n_extra_chunks) - positions
    )
    hashes[long_spans] += np.add.reduceat(
        chunk_hashes, sizes_to_offsets(n_extra_chunks)[:-1]
    )
    return hashes


def gram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of every n-gram of ``width`` symbols."""

    def combine(left: np.ndarray, right: np.ndarray, current_width: int) -> np.ndarray:
        return left * np.uint64(pow(_GOLDEN_RATIO_64, current_width, 2**64)) + right

    return mix64(_reduce_windows(values.astype(np.uint64, copy=False), width, combine))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _reduce_windows(
        values, width, lambda left, right, _: np.minimum(left, right)
    )


def _reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce sliding windows by doubling their width; the halves may overlap in the last step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], current_width)
        current_width += step
    return values


def _slice_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    raw = data.tobytes()
    spans = zip(starts.tolist(), ends.tolist())
    return pa.array([raw[start:end] for start, end in spans], pa.binary())
