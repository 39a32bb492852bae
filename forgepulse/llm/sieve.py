"""Bloom filter helpers that avoid shuffling rows with no matching join key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from forgepulse.operators.joins import null_safe_join

# The Bloom filter is broadcast, so cap its size in 64-bit words regardless of the key count.
MAX_WORDS = 2**21

_KEYS_PER_WORD = 4


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against ``keys`` on ``key``.

    ``keys`` should already be materialised. The Bloom filter uses a single hash function, and
    exceeding its capacity only increases the false positive rate.
    """
    n_words = min(MAX_WORDS, keys.count() // _KEYS_PER_WORD + 1)
    word_index = pmod(shiftright(xxhash64(key), 6), lit(n_words))
    bit_index = pmod(xxhash64(key), lit(64)).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bloom_filter = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (col("_word") == word_index) & (getbit("_bits", bit_index) == 1)
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def bloom_anti_join(rows: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Null-safe anti join ``rows`` against the materialised ``excluded_keys`` on all its columns.

    A Bloom filter on the first join key limits the shuffle to rows that might match.
    """
    candidates, unmatched = split_by_bloom_filter(
        rows, excluded_keys, excluded_keys.columns[0]
    )
    return unmatched.union(
        null_safe_join(
            candidates, excluded_keys.hint("merge"), excluded_keys.columns, "left_anti"
        )
    )
