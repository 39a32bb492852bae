"""Exact set membership as a column expression, using a cascade of Bloom filters.

The first filter holds the member keys. The second holds the non-members that pass the first, the
third holds the members that pass the second, and so on until a filter has no false positives. A
key is a member if it passes an odd number of filters before being rejected. The result is exact
for every key in the universe the cascade was built over (Larisch et al., "CRLite", 2017).
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    explode,
    forall,
    from_json,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from forgepulse.llm.runtime import steps

# The cascade is embedded in the query plan, so cascades larger than this are rejected.
MAX_FILTER_BYTES = 32 * 1024 * 1024

# Every key in the universe probes the first filter, so its false positive rate matters most.
FIRST_LEVEL_HASHES = 10
_LATER_LEVEL_HASHES = 4
_WORD_BITS = 64


@dataclass(frozen=True)
class BloomFilter:
    """A bit array stored as 64-bit words, with hash functions seeded by ``level``."""

    level: int
    n_hashes: int
    words: tuple[int, ...]

    def might_contain(self, key: Column) -> Column:
        """Return true for inserted keys, with a false positive rate of about 2 ** -n_hashes."""
        # Spark constant-folds this into one array literal, which avoids a JVM call per word.
        words = from_json(lit(json.dumps(self.words)), "array<long>")
        return forall(
            _bits(key, self.level, self.n_hashes, len(self.words)),
            lambda bit: getbit(words[_word_index(bit)], _bit_offset(bit)) == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    """A filter of member keys, followed by filters of each previous level's false positives."""

    filters: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Return whether ``key`` is a member. Exact only for keys in the universe."""
        is_member = lit(False)
        for bloom in reversed(self.filters):
            is_member = bloom.might_contain(key) & ~is_member
        return is_member


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    first_hashes: int = FIRST_LEVEL_HASHES,
    max_bytes: int = MAX_FILTER_BYTES,
) -> BloomCascade:
    """Build a cascade from two DataFrames with a string ``key``, ignoring nulls and duplicates.

    The universe is scanned once, and only the keys that pass the first filter are shuffled.
    """
    filters: list[BloomFilter] = []
    with steps(members.sparkSession) as checkpoint:
        included, excluded = checkpoint(
            members.select("key").dropna().distinct()
        ), universe.select("key")
        while n_keys := included.count():
            n_hashes = _LATER_LEVEL_HASHES if filters else first_hashes
            n_words = math.ceil(n_keys * n_hashes / math.log(2) / _WORD_BITS)
            if 8 * (n_words + sum(len(bloom.words) for bloom in filters)) > max_bytes:
                raise ValueError(f"The cascade needs more than max_bytes={max_bytes}")
            bloom = _build_bloom_filter(included, len(filters), n_hashes, n_words)
            false_positives = excluded.where(bloom.might_contain(col("key")))
            if not filters:
                false_positives = (
                    false_positives.dropna()
                    .distinct()
                    .join(included, "key", "left_anti")
                )
            filters.append(bloom)
            included, excluded = checkpoint(false_positives), included
    return BloomCascade(tuple(filters))


def _build_bloom_filter(
    keys: DataFrame, level: int, n_hashes: int, n_words: int
) -> BloomFilter:
    bit = col("bit")
    bits = keys.select(
        explode(_bits(col("key"), level, n_hashes, n_words)).alias("bit")
    )
    mask = call_function("shiftleft", lit(1).cast("long"), _bit_offset(bit))
    words = [0] * n_words
    for index, word in bits.groupBy(_word_index(bit)).agg(bit_or(mask)).collect():
        words[index] = word
    return BloomFilter(level, n_hashes, tuple(words))


def _bits(key: Column, level: int, n_hashes: int, n_words: int) -> Column:
    hashes = [xxhash64(lit(level), lit(seed), key) for seed in range(n_hashes)]
    return array(*[pmod(value, lit(n_words * _WORD_BITS)) for value in hashes])


def _word_index(bit: Column) -> Column:
    return shiftright(bit, 6).cast("int")


def _bit_offset(bit: Column) -> Column:
    return (bit % _WORD_BITS).cast("int")
