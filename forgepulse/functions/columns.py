"""Small helpers for handling columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a (possibly nested) column name to a Column, passing Columns through unchanged."""
    return col(column) if isinstance(column, str) else column


def top_level(name: str) -> Column:
    """Return the top-level column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def null_to_zero(column: ColumnOrName) -> Column:
    """Replace nulls with 0."""
    return coalesce(column, lit(0))


def isin_null_safe(column: ColumnOrName, values: Sequence[object]) -> Column:
    """Check membership like ``isin``, but also match nulls if ``values`` contains None."""
    column = as_column(column)
    matches = column.isin([value for value in values if value is not None])
    return (matches | column.isNull()) if None in values else matches


def prevent_filter_pushdown(df: DataFrame, name: str) -> DataFrame:
    """Prevent a downstream filter on column ``name`` from re-evaluating its expression.

    Spark pushes a filter below a projection by inlining the projected expression, which doubles
    the cost of parsing or word counting. A filter cannot be pushed below the generator that
    produces its column, and exploding a single-element array leaves the rows unchanged.
    """
    return df.withColumn(name, explode(array(name)))
