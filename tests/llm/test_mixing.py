import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, explode, expr, lit

from forgepulse.llm.mixing import MixConfig, mix_sources, permute_index
from tests.compare import records, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)

RECIPE = MixConfig((3, 1, 2), budget=1.5, block_words=16, shard_blocks=32)


@pytest.fixture(scope="module")
def rows():
    """Build rows whose words encode their document ID and position, for tracing through a mix."""
    rng = random.Random(5)
    sources = ["B"] * 10 + ["a"] * 150 + ["b"] * 60 + ["é"] * 70 + [None] * 30
    doc_sizes = [rng.randrange(120) for _ in sources[:-1]] + [6_000]
    texts = [
        "\n".join(f"{doc_id}:{position}" for position in range(size))
        for doc_id, size in enumerate(doc_sizes)
    ]
    empty_docs = [
        (1_000 + i, text, "en", "empty") for i, text in enumerate(EDGE_CASE_TEXTS[:3])
    ]
    return [
        (doc_id, texts[doc_id], "en", source) for doc_id, source in enumerate(sources)
    ] + empty_docs


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(
        with_conflicting_columns(documents(spark, rows), "size", "spans", "epoch"),
        RECIPE,
    )


def reference_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sources)}
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def test_every_source_meets_its_target_within_the_epoch_limit(mix, rows):
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = reference_targets(source_sizes)
    usage = records(mix.usage())
    assert (
        1
        < sum(targets[name] == 2 * source_sizes[name] for name in source_sizes)
        < len(source_sizes)
    )
    doc_sizes = {doc_id: len(split_words(text)) for doc_id, text, *_ in rows}
    assert {row["doc_id"]: row["size"] for row in usage} == doc_sizes
    for row in usage:
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    assert sampled_sizes == pytest.approx(targets, abs=0.5)


def test_block_and_document_word_counts_match_usage(mix, rows):
    blocks = records(mix.blocks())
    mixed_docs = mix.documents()
    word_counts = Counter(word for block in blocks for word in block["words"])
    assert max(word_counts.values()) == 2
    assert word_counts == Counter(
        word for row in records(mixed_docs) for word in split_words(row["text"])
    )
    words_per_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert words_per_doc == +Counter(
        dict(collect_tuples(mix.usage().select("doc_id", "taken")))
    )

    assert sorted(32 * block["shard"] + block["slot"] for block in blocks) == [
        *range(len(blocks))
    ]
    assert sum(len(block["words"]) != 16 for block in blocks) <= 2 * 5
    assert mixed_docs.columns == mix.docs.columns
    assert Counter(row["text"] for row in records(mixed_docs))[rows[1][1]] == 2


def test_shard_counts_have_multinomial_variance(mix):
    slots = (
        mix.spans.join(mix.sizes, "doc_id").select("shard", "slot", "source").distinct()
    )
    per_shard = slots.groupBy("shard").agg(count_if(col("source") == "a"), F.count("*"))
    counts = [count for _, count, size in collect_tuples(per_shard) if size == 32]
    proportion = statistics.mean(counts) / 32
    assert (
        0.6 < statistics.variance(counts) / (32 * proportion * (1 - proportion)) < 1.5
    )


def test_mix_is_independent_of_partitioning_row_order_and_duplicates(spark, mix, rows):
    repartitioned_mix = mix_sources(
        documents(spark, rows[::-1] + rows[:9]).repartition(7), RECIPE
    )
    assert sorted(collect_tuples(repartitioned_mix.spans)) == sorted(
        collect_tuples(mix.spans)
    )


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [
        (1, "a b c d", "en", "x"),
        (2, "e f g h", "en", None),
        (3, "i j", "en", "y"),
    ]
    mix = mix_sources(
        documents(spark, [*rows, (None, "k", "en", "x")]), MixConfig({"x": 7, None: 3})
    )
    assert dict(collect_tuples(mix.usage().select("doc_id", "taken"))) == {
        1: 7,
        2: 3,
        3: 0,
    }


def test_permutations_are_bijective_and_differ_by_key(spark):
    indexes = spark.range(1, 200).withColumn(
        "index", explode(expr("sequence(0, id - 1)"))
    )
    permutations = [
        collect_list(permute_index(col("index"), col("id"), lit(key))) for key in (1, 2)
    ]
    for length, first, second in collect_tuples(
        indexes.groupBy("id").agg(*permutations).toDF("n", "one", "other")
    ):
        assert sorted(first) == sorted(second) == list(range(length))
        assert length < 10 or first not in (second, sorted(first))


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(documents(spark, []), RECIPE)
    assert mix.usage().isEmpty() and mix.documents().isEmpty()
