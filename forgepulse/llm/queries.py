"""Predefined jobs that run the corpus operators on a dataset directory and return compact results.

Each job that can be expressed in SQL is followed by an equivalent DuckDB query.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size, substring_index

from forgepulse.llm import corpus, packing, quality, token_files, warc
from forgepulse.llm.jaccard import find_near_duplicates
from forgepulse.llm.mixing import MixConfig, mix_sources
from forgepulse.llm.neighbours import find_nearest_neighbours
from forgepulse.llm.shingles import SimilarityConfig
from forgepulse.llm.substring_dedup import remove_repeated_words
from forgepulse.llm.suffix_array_dedup import remove_repeated_bytes
from forgepulse.llm.tokenizing import load_vocabulary, get_tokenizer_path
from forgepulse.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    create_rules_df,
)
from forgepulse.sources.scratch import new_scratch_path

STORAGE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"

MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# Vectors whose id is a multiple of this are used as nearest-neighbour queries.
QUERY_STRIDE = 20


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and an 85% Jaccard threshold."""
    return find_near_duplicates(
        corpus.documents(spark, data_dir), SimilarityConfig(words=4, percent=85)
    )


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM split WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other, shared = x.n AND shared = y.n AS same
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (s) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
), reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON node = one
)
SELECT doc_id, n AS n_shingles,
    (SELECT min(node) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    coalesce((SELECT min(other) FROM links WHERE one = doc_id AND same), doc_id) AS representative
FROM sizes
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, quality check results and outlier signals."""
    results = quality.evaluate_quality(corpus.documents(spark, data_dir))
    outliers = concat_ws(",", "outliers").alias("outliers")
    return results.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", outliers
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and read back each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    vocabulary = load_vocabulary(spark, get_tokenizer_path(STORAGE_TOKENIZER))
    token_files.write_tokens(corpus.documents(spark, data_dir), output_dir, vocabulary)
    stored_tokens = token_files.read_tokens(spark, output_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    usage = mix_sources(corpus.documents(spark, data_dir), MIX_CONFIG).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's word counts and output digest."""
    deduplicated = remove_repeated_words(
        corpus.documents(spark, data_dir).select("doc_id", "text")
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 18)) AS start,
        unnest([array_to_string(w[i:i + 19], ' ') FOR i IN range(1, len(w) - 18)]) AS passage
    FROM split
), later AS (
    FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, start) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM split)
    ANTI JOIN (SELECT doc_id, unnest(range(start, start + 20)) AS place FROM later)
        USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and read back each page's record metadata."""
    output_dir = new_scratch_path(spark, "warc")
    warc.write_warc(corpus.read_pages(spark, data_dir), output_dir)
    return warc.read_warc(spark, output_dir).select(
        warc.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
        strlen(payload) >= 100 AND page_id > original AS is_revisit
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, original, NULL) AS refers_to
FROM payloads
"""


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth vector."""
    vectors = corpus.read_embeddings(spark, data_dir)
    return find_nearest_neighbours(
        vectors, vectors.where(col("vec_id") % QUERY_STRIDE == 0)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return build_packing_plan(corpus.documents(spark, data_dir))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences, replacing each piece's token ids with a checksum."""
    vocabulary = load_vocabulary(
        docs.sparkSession, get_tokenizer_path(PACKING_TOKENIZER)
    )
    pieces = packing.split_into_pieces(docs, vocabulary)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's counts and output digest."""
    deduplicated = remove_repeated_bytes(
        corpus.documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule."""
    classified = classify_urls(
        corpus.read_pages(spark, data_dir), create_rules_df(spark, URL_RULES)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = """
WITH rules(verdict, domain, start) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || start AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
