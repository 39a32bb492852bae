"""Build small test corpora. All words, texts and pages are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgepulse.llm.corpus import DOCUMENT_SCHEMA, WORD_PATTERN

SYLLABLES = "an er in on th re es ti ou ing ble sh é ün ño".split()

# Null, empty and blank texts, unusual whitespace, non-Latin scripts, and a NUL byte.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "no\xa0break here",
    "語彙 😀 İI ß",
    "a\x00b \x1c c\x0bd",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def generate_text(
    rng: random.Random, n_words: int, syllable_range: tuple[int, int] = (1, 4)
) -> str:
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(*syllable_range)))
        for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1, (5, 5))
    return " ".join(words)


def table(
    spark: SparkSession, schema: str, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, schema).repartition(
        n_partitions, arrow_schema.names[0]
    )


def documents(
    spark: SparkSession, texts: dict[int, str | None] | list[tuple]
) -> DataFrame:
    """Create a document DataFrame from texts keyed by ID, or rows that may omit trailing columns."""
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return table(spark, DOCUMENT_SCHEMA, rows)


def assign_random_ids(
    rng: random.Random, texts: list[str | None]
) -> dict[int, str | None]:
    """Key the texts by unique random IDs. Some IDs are negative, and most need 64 bits."""
    return dict(zip(rng.sample(range(-(2**40), 2**41), len(texts)), texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's output and intermediate columns."""
    return df.withColumns(
        {name: lit("mine") for name in (*names, "count", "row", "a.b")}
    )
