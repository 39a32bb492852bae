"""Deterministic pseudorandom numbers.

Each number is a hash of a seed and the row key. Unlike ``rand``, it is stable across task retries
and repartitioning, so samples are reproducible.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    cos,
    floor,
    greatest,
    lit,
    log1p,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from forgepulse.functions.columns import ColumnOrName

DEFAULT_SEED = 42

_MANTISSA_BITS = 53
_MAX_UNIT_POISSON = 17


def seeded_row_hash(seed: int, *key_cols: ColumnOrName) -> Column:
    """Return the 64-bit hash that seeds a row's random numbers. Equal keys get the same hash."""
    return xxhash64(lit(seed).cast("long"), *key_cols)


def row_position_columns() -> list[Column]:
    """Return key columns that distinguish duplicate rows by their position in a Parquet table.

    Combined with an id, they give each duplicate independent draws without a shuffle. File size is
    used as the file identifier because file names change whenever the same rows are rewritten.
    """
    return [col("_metadata.file_size"), col("_metadata.row_index")]


def uniform(row_hash: ColumnOrName, draw_number: Column | int = 0) -> Column:
    """Return a uniform draw in [0, 1). Each ``draw_number`` gives an independent draw."""
    bits = xxhash64(row_hash, lit(draw_number).cast("long"))
    return shiftrightunsigned(bits, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)


def unit_poisson(draw: Column) -> Column:
    """Convert a uniform draw to a Poisson count with mean 1, using inverse transform sampling."""
    cdf = math.exp(-1)
    count = when(draw < cdf, 0)
    for k in range(1, _MAX_UNIT_POISSON):
        cdf += math.exp(-1) / math.factorial(k)
        count = count.when(draw < cdf, k)
    return count.otherwise(_MAX_UNIT_POISSON)


def large_poisson(mean: Column, first_draw: Column, second_draw: Column) -> Column:
    """Convert two uniform draws to a Poisson count, for means of a few dozen or more.

    Uses the normal approximation (Box-Muller) with a Cornish-Fisher skewness correction.
    """
    normal = sqrt(-2 * log1p(-first_draw)) * cos(2 * math.pi * second_draw)
    count = mean + sqrt(mean) * normal + (normal * normal - 1) / 6
    return greatest(floor(count + 0.5), lit(0))
