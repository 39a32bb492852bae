import random
import re
from collections import Counter

import numpy as np
import pytest

from forgepulse.llm import quality, quantile_sketch
from tests.compare import records, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_quality_metrics_match_python_reference(spark):
    rng = random.Random(1)
    parts = ["a", "b", "1", "10", "#", "é😀", " ", " ", " ", "\n", "\r\n", "\t", "\x01"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(300))) for _ in range(150)]
    passage = generate_text(rng, 25, (6, 6))
    at_threshold = f"{passage} {generate_text(rng, 50, (7, 7))} {passage}"
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        at_threshold,
        "x y " * 60_000,
        generate_text(rng, 100_000),
    ]
    evaluated = quality.evaluate_quality(documents(spark, dict(enumerate(texts))))
    actual = collect_tuples(
        evaluated.select("doc_id", *quality.COUNT_COLUMNS, "base_failed")
    )
    assert sorted(actual) == [
        (id, *reference_quality_metrics(text)) for id, text in enumerate(texts)
    ]


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.append(np.zeros(900), np.random.default_rng(2).lognormal(0, 4, 4_101))
    df = table(
        spark, "part long, value double", [(n % 7, x) for n, x in enumerate(values)]
    )
    merged = quantile_sketch.merge_sketches(
        quantile_sketch.build_sketches(df, ["part"], "value"), []
    )
    probabilities = [0.1, 0.25, 0.5, 0.99, 1]
    ((count, estimates),) = collect_tuples(
        quantile_sketch.estimate_quantiles(merged, [], probabilities)
    )
    exact = np.quantile(values, probabilities, method="inverted_cdf")
    assert count == len(values) and estimates == pytest.approx(
        exact, quantile_sketch.RELATIVE_ERROR
    )


def test_uses_per_group_thresholds_with_fallback_for_small_groups(spark):
    rng = random.Random(2)

    def make_prose():
        return generate_text(rng, 80)

    def make_long_words():
        return generate_text(rng, 80, (5, 8))

    def make_code():
        return generate_text(rng, 80).replace(" ", "% ", 40)

    baselines = [
        (make_prose, "en", "news"),
        (make_prose, "en", None),
        (make_prose, None, "news"),
    ]
    baselines += [(make_code, "en", "forum")]
    baselines += [
        (make_long_words, "de", "news"),
        (make_prose, "en", "books"),
        (make_prose, "en", "blogs"),
    ]
    outlier_candidates = [
        (make_code, "en", "news", ["symbols"]),
        (make_code, None, "news", ["symbols"]),
        (make_long_words, "en", None, ["word_length"]),
        (make_prose, "de", "news", ["word_length"]),
        (make_long_words, "de", "rare source", []),
        (make_long_words, "rare language", "news", ["word_length"]),
    ]
    cases = [
        (*baseline, []) for baseline in baselines for _ in range(30)
    ] + outlier_candidates
    rows = [
        (id, make_text(), lang, source)
        for id, (make_text, lang, source, _) in enumerate(cases)
    ]
    evaluated = quality.evaluate_quality(
        documents(spark, rows), quality.QualityRules(min_group=20)
    )
    actual = sorted(collect_tuples(evaluated.select("doc_id", "outliers", "kept")))
    assert actual == [(id, case[-1], not case[-1]) for id, case in enumerate(cases)]


def test_kept_flag_matches_quality_labels(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labelled_rows = records(
        quality.evaluate_quality(docs).join(labels, "doc_id").where("n_words >= 50")
    )
    assert {row["quality"] for row in labelled_rows} == {0, 1}
    assert all(row["kept"] == row["quality"] for row in labelled_rows)


def test_filter_preserves_passing_rows_and_input_columns(spark):
    valid_text = generate_text(random.Random(3), 60)
    rows = [
        (1, valid_text),
        (1, valid_text),
        (1, "too short"),
        (None, valid_text),
        (None, None),
        (2, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "n_words", "_content", "symbols"
    )
    filtered = quality.filter_by_quality(docs)
    assert filtered.columns == docs.columns
    actual = Counter(collect_tuples(filtered.select("doc_id", "text", "kept")))
    assert actual == {(1, valid_text, "mine"): 2, (None, valid_text, "mine"): 1}


def test_handles_empty_input_and_all_rows_failing(spark):
    assert quality.evaluate_quality(documents(spark, [])).isEmpty()
    assert collect_tuples(
        quality.evaluate_quality(documents(spark, {1: "short"})).select("kept")
    ) == [(False,)]
