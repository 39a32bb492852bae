"""Test the predefined queries on the sample dataset."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest

from forgepulse.llm import corpus, queries
from tests.compare import assert_rows, collect_tuples
from tests.llm.test_repeats import reference_remove_repeats


@pytest.fixture(scope="module")
def texts(spark, sample_dir):
    return dict(
        sorted(
            collect_tuples(corpus.documents(spark, sample_dir).select("doc_id", "text"))
        )
    )


def tokenize_documents(texts, tokenizer):
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return {
        id: np.array([*encoding.ids, 0], "<u4")
        for id, encoding in zip(texts, encodings)
    }


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_classes, queries.NEAR_DUPLICATE_CLASSES_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "statement"),
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(statement).to_arrow_table()
    result = query(spark, sample_dir)
    assert result.columns == expected.column_names
    assert_rows(result, collect_tuples(expected))


def test_byte_deduplication_digests_match_reference(spark, sample_dir, texts):
    reference = reference_remove_repeats(
        {id: text.encode() for id, text in texts.items()}, 100
    )
    expected = [
        (
            id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(bytes(retained)).hexdigest(),
        )
        for id, (n_bytes, n_removed, spans, retained) in reference.items()
    ]
    assert_rows(queries.repeated_byte_strings(spark, sample_dir), expected)


def test_stored_token_checksums_match_tokenizer_output(
    spark, sample_dir, texts, tokenizers
):
    expected, start = [], 0
    for id, ids in tokenize_documents(
        texts, tokenizers[queries.STORAGE_TOKENIZER]
    ).items():
        expected.append((id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(queries.stored_token_ids(spark, sample_dir), expected)


def test_packing_wastes_less_than_two_sequences(spark, sample_dir, texts, tokenizers):
    expected = [
        (id, piece, 2_048 * piece, len(piece_tokens), zlib.crc32(piece_tokens))
        for id, ids in tokenize_documents(
            texts, tokenizers[queries.PACKING_TOKENIZER]
        ).items()
        for piece, piece_tokens in enumerate(
            np.split(ids, range(2_048, len(ids), 2_048))
        )
    ]
    packed = queries.packed_pieces(spark, sample_dir)
    assert_rows(packed.drop("sequence_id", "offset"), expected)
    lower_bound = sum(row[3] for row in expected) / 2_048
    assert packed.select("sequence_id").distinct().count() < lower_bound + 2
