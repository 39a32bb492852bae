import math
from collections import defaultdict

import numpy as np
import pytest

from forgepulse.llm.multi_index import MultiIndex
from forgepulse.llm.neighbours import SearchConfig, find_nearest_neighbours
from forgepulse.llm.queries import embedding_neighbours
from tests.compare import collect_tuples
from tests.llm.corpora import table, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(result, vectors, k=20):
    """Validate ranks and scores, then return recall@k against a brute-force search."""
    matches_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(collect_tuples(result)):
        matches_by_query[query_id].append((-score, vec_id))
        assert rank == len(matches_by_query[query_id]) and vec_id != query_id
        assert score == pytest.approx(
            vectors[query_id] @ vectors[vec_id], rel=1e-12, abs=1e-12
        )
    assert list(matches_by_query) == list(range(0, len(vectors), 20))
    hits = 0
    for query_id, matches in matches_by_query.items():
        assert matches == sorted(set(matches)) and len(matches) == k
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -math.inf
        hits += len(
            {vec_id for _, vec_id in matches}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(matches_by_query))


def test_traverse_visits_every_cell_in_descending_score_order():
    rng = np.random.default_rng(15)
    index = MultiIndex.fit(rng.normal(size=(300, 7)), 6, seed=1)
    query = rng.normal(size=7)
    centroids = [
        np.concatenate([first, second])
        for first in index.first
        for second in index.second
    ]
    assert list(index.traverse(query)) == np.argsort(-(centroids @ query)).tolist()
    assert index.cells(np.array(centroids)).tolist() == list(range(36))


def test_recall_on_the_sample_table(spark, larger_dir):
    rows = collect_tuples(
        spark.read.parquet(f"{larger_dir}/embeddings.parquet").orderBy("vec_id")
    )
    vectors = np.array([row[1] for row in rows])
    assert compute_recall(embedding_neighbours(spark, larger_dir), vectors) >= 0.95


def test_recall_with_clusters_varying_norms_and_duplicate_vectors(spark, caplog):
    rng = np.random.default_rng(16)
    vectors = rng.normal(size=(30, 16))[rng.integers(30, size=6_000)]
    vectors = (vectors + 0.2 * rng.normal(size=vectors.shape)) * rng.uniform(
        0.7, 1.3, (6_000, 1)
    )
    vectors[::3] = 1.2 * vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    df = table(spark, SCHEMA, list(enumerate(vectors.tolist())))
    config = SearchConfig(calibration_queries=80, block_entries=500, lane_queries=120)
    with caplog.at_level("INFO", "forgepulse.llm.neighbours"):
        result = find_nearest_neighbours(df, df.where("vec_id % 20 = 0"), config)
    assert compute_recall(result, vectors) >= 0.9
    n_visited, n_indexed = caplog.records[-1].args
    assert n_visited < n_indexed / 2
    duplicate_matches = collect_tuples(
        result.where("query_id = 0 AND vec_id % 3 = 0").orderBy("rank")
    )
    assert duplicate_matches and [row[2] for row in duplicate_matches] == [
        *range(3, 3 * len(duplicate_matches) + 1, 3)
    ]


def test_invalid_vectors_are_excluded(spark):
    valid_rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (3, [2.0, 1.0]), (2, [2.0, -1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [9.0],
    ]
    df = table(
        spark,
        SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [5.0, 5.0])],
    )
    df = with_conflicting_columns(df, "cell", "score", "rank")
    assert sorted(collect_tuples(find_nearest_neighbours(df, df))) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 3, 3.0),
        (2, 2, 1, 2.0),
        (3, 1, 2, 3.0),
        (3, 2, 1, 2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_fewer_than_two_vectors_returns_empty_result(spark, rows):
    vectors = table(spark, SCHEMA, rows)
    result = find_nearest_neighbours(vectors, vectors)
    assert (
        result.columns == ["query_id", "rank", "vec_id", "score"] and result.isEmpty()
    )
