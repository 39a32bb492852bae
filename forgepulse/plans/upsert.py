"""Upsert into a partitioned table by rewriting only the affected partitions.

When the changed keys are small enough to broadcast, unchanged rows in those partitions are copied
without a shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forgepulse.functions.columns import ColumnOrName, as_column
from forgepulse.operators.joins import broadcast_if_small, null_safe_join
from forgepulse.sources.evolution import union_with_merged_schema
from forgepulse.sources.tables import TableMetadata, Table


def rebalance_by_partition(df: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance by the partition column to avoid small files. Skewed partitions are split."""
    return df.hint("rebalance", partition_by)


def get_partition_values(
    df: DataFrame, partition_column: ColumnOrName
) -> list[str | None]:
    """Collect the distinct values of a partition column, such as event dates, as strings."""
    values = df.select(as_column(partition_column).alias("value")).distinct()
    return [value for (value,) in values.select(col("value").cast("string")).collect()]


def upsert(
    table: Table,
    updates: DataFrame,
    key_columns: Sequence[str],
    remove: DataFrame | None = None,
    metadata: TableMetadata | None = None,
) -> list[str | None]:
    """Upsert ``updates`` by ``key_columns`` and return the rewritten partitions.

    ``remove`` lists additional keys to delete, including the previous partition of any key that
    changes partition. Both DataFrames need the partition column and are read more than once, so
    they should be materialized or cached. Key matching is null-safe and the commit is atomic.
    """
    partition_by = table.partition_column()
    delete_keys = updates.select(*key_columns, partition_by)
    if remove is not None:
        delete_keys = delete_keys.union(remove.select(delete_keys.columns))
    affected_partitions = get_partition_values(delete_keys, partition_by)
    if affected_partitions:
        existing = table.read_partitions(affected_partitions)
        unchanged = null_safe_join(
            existing,
            broadcast_if_small(delete_keys.select(*key_columns)),
            key_columns,
            "left_anti",
        )
        table.replace_partitions(
            affected_partitions,
            union_with_merged_schema(
                unchanged, rebalance_by_partition(updates, partition_by)
            ),
            metadata,
        )
    return affected_partitions


def split_by_keys(
    existing: DataFrame, changes: DataFrame, key_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (matched, unmatched) by key. ``changes`` should be materialized or cached."""
    keys = broadcast_if_small(changes.select(*key_columns))
    return null_safe_join(existing, keys, key_columns, "left_semi"), null_safe_join(
        existing, keys, key_columns, "left_anti"
    )


def upsert_aggregates(
    table: Table,
    partial_aggregates: DataFrame,
    key_columns: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    metadata: TableMetadata | None = None,
) -> None:
    """Upsert cached partial aggregates, combining them with only matching rows via ``merge_fn``."""
    partition_by = table.partition_column()
    if affected_partitions := get_partition_values(partial_aggregates, partition_by):
        matched, unchanged = split_by_keys(
            table.read_partitions(affected_partitions), partial_aggregates, key_columns
        )
        merged = rebalance_by_partition(
            merge_fn(matched.unionByName(partial_aggregates)), partition_by
        )
        table.replace_partitions(
            affected_partitions, unchanged.unionByName(merged), metadata
        )
