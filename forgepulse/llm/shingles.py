"""Word shingle sets for documents, and the count vectors that summarise them."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forgepulse.llm.arrays import sizes_to_offsets
from forgepulse.llm.symbols import WordSequences, gram_hashes


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: shingle size in ``words`` and Jaccard threshold in ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and percent must lie between 1 and 100"
            )

    def suffices(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets meet the threshold, given their overlap and summed sizes."""
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def prefix_length(self, size: int) -> int:
        """Return the prefix filter length: similar sets' prefixes overlap in any global order."""
        return size * (100 - self.percent) // 100 + 1


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct, ASCII-lowercased shingles as sorted 64-bit fingerprints.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    A fingerprint's top byte decreases with shingle length and the remaining bits are a hash, so
    long shingles, which unrelated texts rarely share, sort first.
    """
    words = WordSequences(pc.ascii_lower(texts))
    byte_offsets = sizes_to_offsets(words.ends - words.starts)

    def hash_shingles(start: int, end: int, n_words: int) -> np.ndarray:
        lengths = (
            byte_offsets[start + n_words : end + 1]
            - byte_offsets[start : max(start, end + 1 - n_words)]
        )
        inverted_lengths = (255 - np.minimum(lengths, 255)).view(np.uint64)
        return (
            inverted_lengths << 56 | gram_hashes(words.values[start:end], n_words) >> 8
        )

    all_shingles = hash_shingles(0, len(words.starts), shingle_size)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_size:
            shingles = np.sort(all_shingles[start : end - shingle_size + 1])
            shingle_sets.append(
                shingles[np.append(True, shingles[1:] != shingles[:-1])]
            )
        else:
            shingle_sets.append(hash_shingles(start, end, max(1, end - start)))
    return shingle_sets


def assign_hash_groups(shingles: np.ndarray, n_groups: int) -> np.ndarray:
    """Return the hash group of each shingle."""
    return (shingles % np.uint64(n_groups)).view(np.int64)


def count_vector(shingles: np.ndarray, n_groups: int) -> np.ndarray:
    """Count the shingles in each hash group, using the smallest dtype that fits."""
    counts = np.bincount(assign_hash_groups(shingles, n_groups), minlength=n_groups)
    return counts.astype(np.min_scalar_type(counts.max()))


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the number of shingles that two sets share."""
    merged = np.concatenate([left, right])
    merged.sort(kind="stable")
    return int(np.count_nonzero(merged[1:] == merged[:-1]))
