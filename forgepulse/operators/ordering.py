"""Ranking and running totals that avoid single-partition sorts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    row_number,
    spark_partition_id,
)

from forgepulse.functions.columns import ColumnOrName, as_column
from forgepulse.operators.joins import null_safe_join
from forgepulse.sources.scratch import checkpoint


def ranking_order(measure: str, label: str) -> list[Column]:
    """Return the sort order: measure descending, then label by code point, both with nulls last."""
    return [desc_nulls_last(measure), asc_nulls_last(label)]


def top_n_per_group(
    df: DataFrame, group_col: ColumnOrName, order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position`` column.

    For limits up to 1,000, Spark also applies the limit map-side, so at most ``limit`` rows per
    group and task are shuffled, regardless of group size.
    """
    position = row_number().over(Window.partitionBy(group_col).orderBy(*order))
    top_rows = df.withColumn("position", position).where(col("position") <= limit)
    return top_rows.withColumn("position", col("position").cast("long"))


def with_running_total(
    df: DataFrame,
    output_col: str,
    weight: ColumnOrName,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group, including the current row.

    Rows are range-partitioned evenly. Each partition is summed independently and then offset by
    the totals of the preceding partitions. A weight of 1 yields row numbers.
    """
    partitioned = df.withColumn("_weight", as_column(weight)).repartitionByRange(
        *group_cols, *order
    )
    # Range boundaries are sampled, so checkpoint to give both reads the same partitioning.
    partitioned = checkpoint(partitioned.withColumn("_range", spark_partition_id()))
    keys = ["_range", *group_cols]

    partition_totals = partitioned.groupBy(*keys).agg(F.sum("_weight").alias("_total"))
    running_total = F.sum("_total").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offsets = partition_totals.select(
        *keys, (running_total - col("_total")).alias("_offset")
    )

    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = null_safe_join(
        partitioned.withColumn(output_col, F.sum("_weight").over(window)), offsets, keys
    )
    return joined.withColumn(output_col, col(output_col) + col("_offset")).select(
        *df.columns, output_col
    )
