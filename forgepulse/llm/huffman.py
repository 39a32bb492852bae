"""Length-limited canonical Huffman coding for token ids.

The code is fully defined by its code lengths. Because lengths are bounded, decoding an id takes a
single table lookup on the next few bits. The bit offset of each block of ids is recorded, so blocks
can be decoded independently or together with vectorized array operations.
"""

from functools import cached_property

import numpy as np

from forgepulse.llm.arrays import sizes_to_offsets, find_run_offsets

# A code plus its offset of up to 7 bits in its first byte must fit the decoder's 32-bit window.
MAX_CODE_LENGTH = 25

_IDS_PER_STEP = 65_536


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Return optimal prefix code lengths of at most ``limit`` bits, with 0 for unused ids.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). Each level merges the ids with
    packages of two items from the level below. The 2n - 2 lowest-weight items of the top level are
    selected and expanded, and an id's code length is the number of levels at which it is selected.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= limit <= MAX_CODE_LENGTH or len(used_ids) > 2**limit:
        raise ValueError(
            f"{len(used_ids)} ids cannot be given codes of at most {limit} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights = counts[used_ids].astype(np.int64)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths

    levels, items = [], weights[:0]
    for _ in range(limit):
        merged = np.concatenate([weights, items[:-1:2] + items[1::2]])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        items = merged[order]
    n_selected = 2 * len(used_ids) - 2
    for is_id in reversed(levels):
        n_ids = int(is_id[:n_selected].sum())
        lengths[used_ids[:n_ids]] += 1
        n_selected = 2 * (n_selected - n_ids)
    return lengths


class HuffmanCode:
    """A canonical Huffman code with the given lengths, ordered by code length and then by id."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self._longest = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._in_code_order = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        padding_bits = self._longest - lengths[self._in_code_order].astype(np.int64)
        self._table_rows = 1 << padding_bits
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[self._in_code_order] = (
            sizes_to_offsets(self._table_rows)[:-1] >> padding_bits
        )

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode ids MSB-first and return the bytes and the starting bit offset of each block."""
        lengths = self.lengths[ids]
        if not lengths.all():
            raise ValueError("An id has no code")
        n_bits = int(lengths.sum(dtype=np.int64))
        words = np.zeros(n_bits // 32 + 2, np.uint32)
        block_offsets = [np.zeros(0, np.int64)]
        bit_offset = 0
        for batch_start in range(0, len(ids), _IDS_PER_STEP):
            batch = slice(batch_start, batch_start + _IDS_PER_STEP)
            bounds = bit_offset + sizes_to_offsets(lengths[batch])
            starts, bit_offset = bounds[:-1], bounds[-1]
            block_offsets.append(starts[-batch_start % block_size :: block_size].copy())
            # A code spans at most two consecutive 32-bit words.
            shifted = self.codes[ids[batch]] << (
                64 - (starts & 31) - lengths[batch]
            ).view(np.uint64)
            run_starts = find_run_offsets(starts >> 5)[:-1]
            word_pairs = np.bitwise_or.reduceat(shifted, run_starts)
            word_indices = starts[run_starts] >> 5
            words[word_indices] |= (word_pairs >> 32).astype(np.uint32)
            words[word_indices + 1] |= word_pairs.astype(np.uint32)
        return words.astype(">u4").tobytes()[: -(-n_bits // 8)], np.concatenate(
            block_offsets
        )

    def decode(
        self, encoded: bytes, block_offsets: np.ndarray, block_size: int, n_ids: int
    ) -> np.ndarray:
        """Decode the first ``n_ids`` ids from consecutive blocks at the given bit offsets."""
        # A partial last block reads into this zero padding. The extra decoded ids are discarded.
        padded = bytes(encoded) + bytes(block_size * self._longest // 8 + 8)
        windows = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
        positions = block_offsets.astype(np.int64)
        ids = np.empty((min(block_size, n_ids), len(positions)), self._table.dtype)
        for row in ids:
            lookahead = windows[positions >> 3].byteswap() << (positions & 7).astype(
                np.uint32
            )
            row[:] = self._table.take(lookahead >> (32 - self._longest))
            positions += self.lengths.take(row)
        return ids.T.ravel()[:n_ids]

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each maximum-length bit pattern to the id whose code is its prefix."""
        ids = self._in_code_order.astype(np.min_scalar_type(len(self.lengths)))
        return np.resize(np.repeat(ids, self._table_rows), 2**self._longest)
