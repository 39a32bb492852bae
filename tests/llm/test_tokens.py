import heapq
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from forgepulse.errors import UnfinishedTableError
from forgepulse.llm import token_files
from forgepulse.llm.huffman import HuffmanCode, code_lengths
from forgepulse.llm.queries import PACKING_TOKENIZER, STORAGE_TOKENIZER
from forgepulse.llm.tokenizing import (
    CachedWordEncoder,
    load_vocabulary,
    get_tokenizer_path,
    supports_wordwise_encoding,
)
from forgepulse.llm.word_runs import RunEncoder
from tests.compare import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_random_ids,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_vocabulary(spark, get_tokenizer_path(STORAGE_TOKENIZER))


@pytest.mark.parametrize("name", [STORAGE_TOKENIZER, PACKING_TOKENIZER])
@pytest.mark.parametrize("slots", [16, 65_536])
def test_cached_word_encoding_matches_full_text_encoding(tokenizers, name, slots):
    rng = random.Random(8)
    tokenizer = tokenizers[name]
    parts = [
        *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u0301\u0338'.,;#=<1Σİ語😀s",
        "  ",
        "\n\n",
        " the",
    ]
    parts += ["'s", "'ll", "An", "<|endoftext|>", "é"]
    encoder = CachedWordEncoder(tokenizer, slots=slots)
    assert supports_wordwise_encoding(tokenizer)
    for _ in range(10):
        texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(300)]
        texts.append("zq" * 900)
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("name", [STORAGE_TOKENIZER, PACKING_TOKENIZER])
@pytest.mark.parametrize("n_words", [0, 1, 32, 33, 20_000])
def test_run_encoder_matches_per_word_encoding(tokenizers, name, n_words):
    rng = random.Random(n_words)
    encoder = RunEncoder(tokenizers[name], by_word=True)
    parts = [
        *map(chr, range(0x20, 0x100)),
        *"İ\u212a\u0301\n",
        "'s",
        "</w>",
        "<|endoftext|>",
    ]
    words = [
        " " + "".join(rng.choices(parts, k=rng.randrange(6))) for _ in range(n_words)
    ]
    ids, counts = encoder.encode(pa.array(words, pa.string()))
    expected = [
        encoding.ids
        for encoding in tokenizers[name].encode_batch(words, add_special_tokens=False)
    ]
    assert counts.tolist() == list(map(len, expected)) and encoder.joins_words
    assert ids.tolist() == [id for word_tokens in expected for id in word_tokens]


def test_falls_back_to_per_word_encoding_when_normalizer_changes_text():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(STORAGE_TOKENIZER))
    tokenizer.normalizer = normalizers.NFD()
    encoder = RunEncoder(tokenizer, by_word=True)
    words = [" été", " in", " Köln"]
    ids, counts = encoder.encode(pa.array(words))
    assert (
        ids.tolist() == tokenizer.encode("".join(words)).ids and not encoder.joins_words
    )
    assert counts.tolist() == [len(tokenizer.encode(word)) for word in words]


def test_detects_tokenizer_requiring_full_text_encoding():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(STORAGE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert not supports_wordwise_encoding(tokenizer)
    ids, _ = CachedWordEncoder(tokenizer, by_word=False, slots=16).encode(
        pa.array(["a\nb, c."])
    )
    assert ids.tolist() == tokenizer.encode("a\nb, c.").ids


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 500), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, limit):
    candidates = product(range(1, limit + 1), repeat=len(counts))
    costs = {
        lengths: np.dot(lengths, counts)
        for lengths in candidates
        if sum(0.5**bits for bits in lengths) <= 1
    }
    assert costs[tuple(code_lengths(np.array(counts), limit))] == min(costs.values())


def test_large_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(9).integers(1, 1_000, 500)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert counts @ code_lengths(counts, 25) == cost
    with pytest.raises(ValueError):
        code_lengths(counts, 8)


@pytest.mark.parametrize(("n_kinds", "limit"), [(1, 5), (2, 1), (40, 6), (40, 25)])
@pytest.mark.parametrize(("n_ids", "block_ids"), [(1, 8), (64, 8), (150_001, 1_000)])
def test_decodes_full_stream_and_single_block(n_kinds, limit, n_ids, block_ids):
    code = HuffmanCode(code_lengths(2 ** np.arange(n_kinds), limit))
    ids = np.random.default_rng(10).integers(n_kinds, size=n_ids)
    encoded, checkpoints = code.encode(ids, block_ids)
    assert code.lengths.max() <= limit and len(encoded) == -(
        -int(code.lengths[ids].sum()) // 8
    )
    assert np.array_equal(code.decode(encoded, checkpoints, block_ids, n_ids), ids)
    last_block = ids[(len(checkpoints) - 1) * block_ids :]
    assert np.array_equal(
        code.decode(encoded, checkpoints[-1:], block_ids, len(last_block)), last_block
    )


def test_huffman_code_is_canonical():
    code = HuffmanCode(np.array([3, 0, 1, 3, 2], np.uint8))
    assert code.encode(np.array([2, 4, 0, 3]), 2)[0] == bytes(
        [0b0_10_110_11, 0b1_0000000]
    )


def test_token_file_round_trip_preserves_documents_and_order(
    spark, tmp_path, tokenizers, vocabulary
):
    rng, output_dir = random.Random(11), str(tmp_path)
    texts = [generate_text(rng, rng.randrange(200)) for _ in range(200)]
    texts = assign_random_ids(
        rng, [*texts, *texts[:5], *EDGE_CASE_TEXTS, generate_text(rng, 120_000)]
    )
    rows = [*texts.items(), *list(texts.items())[:3], (None, "no id")]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "start", "shard")
    layout = token_files.TokenFileLayout(max_code_bits=11, block_ids=64, file_ids=5_000)
    n_ids = token_files.write_tokens(docs, output_dir, vocabulary, layout)

    expected, start = [], 0
    for id, text in sorted(texts.items()):
        ids = [
            *tokenizers[STORAGE_TOKENIZER]
            .encode(text or "", add_special_tokens=False)
            .ids,
            0,
        ]
        expected.append((id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert (
        n_ids == start
        and sorted(collect_tuples(token_files.read_tokens(spark, output_dir)))
        == expected
    )

    paths = sorted(tmp_path.glob("*.tokens"))
    codebook = token_files.read_codebook(spark, output_dir)
    doc_ids_per_file = [
        token_files.TokenFile(path.read_bytes(), codebook).doc_ids for path in paths
    ]
    assert len(paths) > 5 and np.concatenate(doc_ids_per_file).tolist() == sorted(texts)
    assert sum(path.stat().st_size for path in paths) < 1.3 * n_ids

    # Truncate a file to simulate corruption.
    paths[0].write_bytes(paths[0].read_bytes()[:-9])
    with pytest.raises(PythonException, match="damaged"):
        token_files.read_tokens(spark, output_dir).collect()
    paths[0].unlink()
    with pytest.raises(token_files.TokenFileError, match="should hold"):
        token_files.read_tokens(spark, output_dir)


def test_distinguishes_empty_corpus_from_incomplete_write(spark, tmp_path, vocabulary):
    with pytest.raises(UnfinishedTableError):
        token_files.read_tokens(spark, str(tmp_path))
    assert (
        token_files.write_tokens(documents(spark, []), str(tmp_path), vocabulary) == 0
    )
    assert token_files.read_tokens(spark, str(tmp_path)).isEmpty()
