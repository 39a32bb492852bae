"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the output of the previous stage. All stages except the last return documents,
so they can be run independently and their output can be persisted or inspected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from forgepulse.functions.columns import top_level
from forgepulse.llm import corpus, quality
from forgepulse.llm.jaccard import drop_near_duplicates
from forgepulse.llm.mixing import mix_sources
from forgepulse.llm.queries import MIX_CONFIG, build_packing_plan
from forgepulse.llm.runtime import steps
from forgepulse.llm.shingles import SimilarityConfig
from forgepulse.llm.suffix_array_dedup import remove_repeated_bytes


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, similarity >= 80%)."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of 100-byte substrings and drop documents emptied as a result.

    Null text becomes an empty string.
    """
    cleaned = remove_repeated_bytes(_pack_metadata(docs), whole_characters=True)
    cleaned = cleaned.where((col("n_removed") == 0) | (length("kept") > 0))
    row = col("row").withField("text", col("kept").cast("string"))
    return _refresh_char_counts(cleaned.select(row.alias("row")).select("row.*"), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to match the source weights. Repeats keep their ID."""
    return _refresh_char_counts(mix_sources(docs, MIX_CONFIG).documents(), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row, including repeated rows, to a 2,048-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_strings),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each intermediate result."""
    *intermediate_stages, final_stage = [stage_fn for _, stage_fn in STAGES]
    docs = corpus.documents(spark, sf_dir)
    with steps(spark) as materialize:
        for stage_fn in intermediate_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        # Packing materializes its own result, so the intermediate files can be deleted on exit.
        return final_stage(spark, docs, sf_dir)


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Select the ID and text, nesting all non-text columns in a struct to avoid name collisions."""
    metadata_cols = map(top_level, docs.drop("text").columns)
    return docs.select("doc_id", "text", struct(*metadata_cols).alias("row"))


def _refresh_char_counts(updated_docs: DataFrame, docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the updated text and select the columns of ``docs``."""
    return updated_docs.withColumn("n_chars", length("text").cast("long")).select(
        *map(top_level, docs.columns)
    )
