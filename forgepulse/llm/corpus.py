"""Corpus table readers and column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    lit,
    max_by,
    regexp_extract_all,
    struct,
    transform,
)

from forgepulse.functions.columns import ColumnOrName, as_column
from forgepulse.sources import dataset

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGE_SCHEMA = "page_id long, url string, html string"

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plain-text documents with their language and source."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(
        dataset.location(data_dir, "documents")
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read crawled web pages."""
    return spark.read.schema(PAGE_SCHEMA).parquet(dataset.location(data_dir, "pages"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read embeddings, with a ``vec_id`` and a float or double ``embedding`` array per row."""
    return spark.read.parquet(dataset.location(data_dir, "embeddings"))


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Deduplicate rows by ``id_col``, for operators whose results reference rows by id.

    Rows with a null id are dropped. Among duplicates, the row with the greatest ``content_col``
    value is kept. If there are no duplicates, only the ids are shuffled.
    """
    df = df.where(col(id_col).isNotNull())
    if df.groupBy(id_col).count().where(col("count") > 1).isEmpty():
        return df
    selected_row = max_by(struct("*"), struct(content_col, struct("*").cast("string")))
    return df.groupBy(id_col).agg(selected_row.alias("row")).select("row.*")


def doc_id() -> Column:
    """Return ``doc_id`` cast to long, regardless of the source integer type."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(text_col: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(text_col), lit("")).alias(text_col)


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, preserving order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide non-negative integers and round down, without casting to double."""
    return call_function("div", as_column(dividend), lit(divisor))


def ceil_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide non-negative integers and round up."""
    return floor_div(as_column(dividend) + (divisor - 1), divisor)
