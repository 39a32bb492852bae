import random
from itertools import combinations

import numpy as np
import pytest

from forgepulse.llm import jaccard
from forgepulse.llm.count_rtree import CountRTree
from forgepulse.llm.jaccard import (
    TilingConfig,
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from forgepulse.llm.shingles import SimilarityConfig
from tests.compare import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    assign_random_ids,
    generate_text,
    with_conflicting_columns,
    split_words,
)

SMALL_CHUNKS = TilingConfig(chunk_shingles=3_000, sketch_slices=1)


def reference_shingle_sets(texts, shingle_size):
    shingle_sets = {}
    for doc_id, text in sorted(texts.items()):
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] = frozenset(
            tuple(words[start : start + shingle_size]) for start in starts
        )
    return shingle_sets


def reference_similar_pairs(shingle_sets, threshold_percent):
    for left, right in combinations(shingle_sets, 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        union_size = (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        )
        if (
            intersection_size
            and 100 * intersection_size >= threshold_percent * union_size
        ):
            yield left, right, intersection_size, union_size


def reference_clusters(texts, similarity):
    shingle_sets = reference_shingle_sets(texts, similarity.words)
    roots, canonical_ids = {doc_id: doc_id for doc_id in shingle_sets}, {}
    for left, right, *_ in reference_similar_pairs(shingle_sets, similarity.percent):
        min_root, max_root = sorted((roots[left], roots[right]))
        if min_root != max_root:
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [
        (
            doc_id,
            len(shingles),
            roots[doc_id],
            canonical_ids.setdefault(shingles, doc_id) if shingles else doc_id,
        )
        for doc_id, shingles in shingle_sets.items()
    ]


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(19)
    base_texts = [generate_text(rng, rng.randrange(20, 250)) for _ in range(50)]
    frequent_text = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 70)
    long_text = generate_text(rng, 80_000)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *base_texts,
        *edit_chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 500),
    ]
    texts += [
        apply_random_edits(rng, rng.choice(base_texts), rng.randrange(6))
        for _ in range(80)
    ]
    texts += [
        apply_random_edits(rng, frequent_text, rng.randrange(6)) for _ in range(150)
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randrange(40))}" for _ in range(60)
    ]
    return assign_random_ids(
        rng, [*texts, "ONE", "a b", "A\tB", "b a", "É", "é", "x " * 50, "x " * 9]
    )


@pytest.mark.parametrize(
    ("similarity", "tiling"),
    [
        (SimilarityConfig(4, 85), TilingConfig()),
        (SimilarityConfig(), SMALL_CHUNKS),
        (SimilarityConfig(2, 50), SMALL_CHUNKS),
    ],
)
def test_clusters_match_brute_force_reference(spark, planted, similarity, tiling):
    result = find_near_duplicates(documents(spark, planted), similarity, tiling)
    assert sorted(collect_tuples(result)) == reference_clusters(planted, similarity)


def test_clusters_near_duplicates_across_chunks_without_chunk_pairs(spark, monkeypatch):
    base_text = generate_text(random.Random(21), 200)
    pair_counts = []
    original_chunk_pairs = jaccard._SimilarityJoin.chunk_pairs

    def recording_chunk_pairs(join, labelled):
        tiles = original_chunk_pairs(join, labelled)
        pair_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(jaccard._SimilarityJoin, "chunk_pairs", recording_chunk_pairs)
    docs = documents(
        spark, {doc_id: f"{base_text} {doc_id}" for doc_id in range(3_000)}
    )
    result = find_near_duplicates(docs, tiling=TilingConfig(chunk_shingles=60_000))
    assert collect_tuples(result.groupBy("component_id").count()) == [
        (0, 3_000)
    ] and pair_counts == [0]


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, planted):
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in reversed(reference_shingle_sets(planted, 5).items())
    }
    distinct_sets = dict(
        sorted((doc_id, shingles) for shingles, doc_id in canonical_ids.items())
    )
    result = find_similar_pairs(
        documents(spark, planted), SimilarityConfig(), SMALL_CHUNKS
    )
    assert sorted(collect_tuples(result)) == list(
        reference_similar_pairs(distinct_sets, 80)
    )


def test_deduplicates_at_exact_threshold_despite_invalid_ids_and_conflicting_columns(
    spark,
):
    words = [f"w{number}" for number in range(104)]
    full_text, at_threshold, below_threshold = (
        " ".join(part) for part in (words, words[:84], words[21:])
    )
    rows = [
        (1, full_text),
        (1, full_text),
        (2, at_threshold),
        (3, below_threshold),
        (4, None),
        (5, None),
        (None, full_text),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "component_id", "label", "tile", "weight"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(collect_tuples(deduplicated.select("doc_id", "label"))) == [
        (doc_id, "mine") for doc_id in (1, 3, 4, 5)
    ]


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("n_points", [1, 8, 9, 300])
def test_rtree_yields_exactly_the_pairs_satisfying_the_overlap_bound(n_points):
    rng = np.random.default_rng(20)
    similarity = SimilarityConfig(percent=60)
    counts = rng.integers(1, 6, (n_points, 6), np.uint8)
    tiles = rng.integers(3, size=n_points)
    expected = [
        [left, right]
        for left, right in combinations(range(n_points), 2)
        if tiles[left] == tiles[right]
        and similarity.suffices(
            counts[[left, right]].min(axis=0).sum(), counts[[left, right]].sum()
        )
    ]
    pair_batches = CountRTree(counts, tiles).candidate_pairs(
        similarity, lambda left_indices, _: left_indices >= 0
    )
    assert (
        sorted(sorted(pair) for batch in pair_batches for pair in zip(*batch))
        == expected
    )
