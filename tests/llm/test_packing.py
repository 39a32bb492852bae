import random
from collections import Counter, defaultdict
from functools import cache
from itertools import chain

import numpy as np
import pytest

from forgepulse.llm import packing
from forgepulse.llm.bin_completion import best_fit_decreasing, pack_by_bin_completion
from forgepulse.llm.queries import PACKING_TOKENIZER
from forgepulse.llm.tokenizing import load_vocabulary, get_tokenizer_path
from tests.compare import records, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_vocabulary(spark, get_tokenizer_path(PACKING_TOKENIZER))


def optimal_bin_count(lengths, capacity):
    @cache
    def min_bins(remaining, free):
        options = [
            min_bins(
                remaining[:i] + remaining[i + 1 :],
                (free if length <= free else capacity) - length,
            )
            + (length > free)
            for i, length in enumerate(remaining)
        ]
        return min(options, default=0)

    return min_bins(tuple(sorted(lengths)), 0)


def assert_valid_packing(bins, lengths, capacity):
    assert sorted(chain.from_iterable(bins)) == sorted(lengths)
    assert all(0 < sum(contents) <= capacity for contents in bins)


def test_bin_completion_finds_optimal_bin_count():
    rng, improved_count = random.Random(12), 0
    for _ in range(600):
        capacity = rng.randint(10, 41)
        min_length, max_length = rng.choice(
            [(1, capacity), (capacity // 5, capacity * 3 // 5)]
        )
        lengths = [
            rng.randint(min_length, max_length) for _ in range(rng.randint(0, 10))
        ]
        bins, is_optimal = pack_by_bin_completion(lengths, capacity, 10**6)
        assert_valid_packing(bins, lengths, capacity)
        assert is_optimal and len(bins) == optimal_bin_count(lengths, capacity)
        improved_count += len(bins) < len(best_fit_decreasing(lengths, capacity))
    assert improved_count > 5


@pytest.mark.parametrize("max_steps", [0, 1, 50, 5_000])
def test_step_limited_search_is_no_worse_than_best_fit(max_steps):
    rng = random.Random(13)
    lengths = [rng.randint(250, 500) for _ in range(1_500)] + [1] * 3_000
    bins, _ = pack_by_bin_completion(lengths, 1_000, max_steps)
    assert_valid_packing(bins, lengths, 1_000)
    assert len(bins) <= len(best_fit_decreasing(lengths, 1_000))


def test_rejects_item_exceeding_bin_capacity():
    with pytest.raises(ValueError):
        pack_by_bin_completion([11], 10, 100)


def test_packs_each_piece_once_at_contiguous_offsets(spark, tokenizers, vocabulary):
    rng, capacity = random.Random(14), 128
    texts = [generate_text(rng, rng.randrange(70)) for _ in range(900)]
    texts += [*EDGE_CASE_TEXTS, "a " * 127, "a " * 128, generate_text(rng, 30_000)]
    rows = [*enumerate(texts), *[(0, texts[0])] * 400, (None, "no id")]
    expected = Counter()
    for id, text in rows:
        ids = [
            *tokenizers[PACKING_TOKENIZER]
            .encode(text or "", add_special_tokens=False)
            .ids,
            0,
        ]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = np.array(ids[start : start + capacity], "<u4")
            expected[id, piece, start, len(piece_tokens), piece_tokens.tobytes()] += 1

    docs = with_conflicting_columns(documents(spark, rows), "length", "ids")
    pieces = with_conflicting_columns(
        packing.split_into_pieces(docs, vocabulary, capacity), "offset", "sequence_id"
    )
    packed = packing.pack_pieces(pieces, capacity, group_pieces=700)
    assert (
        Counter(
            collect_tuples(packed.select("doc_id", "piece", "start", "length", "ids"))
        )
        == expected
    )

    sequences = defaultdict(bytes)
    for row in records(packed.orderBy("offset")):
        assert 4 * row["offset"] == len(sequences[row["sequence_id"]])
        sequences[row["sequence_id"]] += row["ids"]
    assert max(map(len, sequences.values())) <= 4 * capacity
    assert sequences == dict(
        collect_tuples(packing.build_sequences(packed).select("sequence_id", "ids"))
    )
    lengths = [piece[3] for piece in expected.elements()]
    assert len(sequences) <= 1.01 * len(best_fit_decreasing(lengths, capacity))


def test_empty_input_produces_no_pieces(spark, vocabulary):
    assert packing.pack_pieces(
        packing.split_into_pieces(documents(spark, []), vocabulary)
    ).isEmpty()
