"""Null-safe and skew-resistant join helpers."""

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct

from forgepulse.functions.columns import null_to_zero, top_level
from forgepulse.session import get_conf_bytes

# A key is hot if it has at least 1 / HOT_KEYS of all rows, so this also caps the number of hot keys.
HOT_KEYS = 10_000

# Keys with at most this many rows are too small to cause straggler tasks.
SKEW_THRESHOLD_ROWS = 10_000

# Tables up to this size (e.g. one row per hour of the day) are broadcast regardless of the session
# threshold, because shuffling on so few keys would leave most tasks idle.
ALWAYS_BROADCAST_BYTES = 1024 * 1024

_BYTES_PER_FIELD = 8


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other.

    If ``keys`` is empty, ``right`` must have at most one row and is joined as a scalar subquery.
    """
    if not keys:
        return _join_scalar_summary(left, right, how)
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def get_hot_keys(key_counts: DataFrame, size: str) -> DataFrame:
    """Return the hot keys' rows with a broadcast hint. ``size`` names the row count column."""
    total = key_counts.agg(F.sum(size)).scalar()
    return broadcast(key_counts.where(col(size) >= total / HOT_KEYS).limit(HOT_KEYS))


def skew_safe_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    size: str,
    harmless_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Join ``rows`` to a per-key lookup table on a non-null key, avoiding skew.

    ``size`` names the column of ``lookup`` that holds each key's row count. Hot keys use a
    broadcast join of bounded size; only the remaining rows are shuffled. Both inputs are read
    more than once, so they should be materialized or cheap to recompute.
    """
    if lookup.where(col(size) > harmless_rows).isEmpty():
        return rows.join(lookup, key)
    hot_keys = get_hot_keys(lookup, size)
    non_skewed_rows = rows.join(hot_keys, key, "left_anti")
    return rows.join(hot_keys, key).unionByName(non_skewed_rows.join(lookup, key))


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure stored or cached rows against ``spark.sql.autoBroadcastJoinThreshold``.

    Spark itself goes by an estimate, and learns the true size only after shuffling both sides.
    """
    threshold = get_conf_bytes(
        rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    widths = [
        null_to_zero(octet_length(top_level(name).cast("string")))
        for name in rows.columns
    ]
    row_bytes = reduce(add, widths) + _BYTES_PER_FIELD * len(widths)
    return rows.agg(null_to_zero(F.sum(row_bytes))).first()[0] <= max(
        threshold, ALWAYS_BROADCAST_BYTES
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to stored or cached rows if their measured size fits the threshold.

    Larger inputs fall back to a shuffle join, where AQE splits skewed partitions.
    """
    return broadcast(rows) if fits_broadcast(rows) else rows


def _join_scalar_summary(rows: DataFrame, summary: DataFrame, how: str) -> DataFrame:
    if how not in ("inner", "left"):
        raise ValueError(f"A {how} join needs keys")
    joined = rows.withColumn("_summary", summary.select(struct("*")).scalar())
    if how == "inner":
        joined = joined.where(col("_summary").isNotNull())
    return joined.select("*", "_summary.*").drop("_summary")
