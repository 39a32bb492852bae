import random
from collections import Counter

import corpus_pipeline
from forgepulse.sources.scratch import stage
from tests.compare import records, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def test_each_stage_applies_and_preserves_clean_documents(spark):
    rng = random.Random(21)
    clean = {id: generate_text(rng, 200) for id in range(30)}
    passage = generate_text(rng, 60)
    dirty = {
        40: clean[0],
        41: apply_random_edits(rng, clean[1], 2),
        42: generate_text(rng, 100).replace(" ", "### "),
        43: f"{generate_text(rng, 80)} A{passage}",
        44: f"{generate_text(rng, 80)} B{passage}",
        45: passage,
    }
    texts = clean | dirty | dict(enumerate(EDGE_CASE_TEXTS, 50))
    sources = ["a", "b", None]
    rows = [
        (id, text, "en", sources[id % 3], len(text or "")) for id, text in texts.items()
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[5]]), "kept", "removed", "size", "n_bytes"
    )

    stage_outputs, input_dtypes = [], docs.dtypes
    for _, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, "unused"))
        stage_outputs.append(records(docs))
    filtered, deduplicated, trimmed, mixed, packed = stage_outputs

    assert {row["doc_id"] for row in filtered} == {*clean, 40, 41, 43, 44, 45}
    assert sorted(row["doc_id"] for row in deduplicated) == [*clean, 43, 44, 45]
    expected_texts = clean | {43: dirty[43], 44: dirty[44].removesuffix(passage)}
    assert {row["doc_id"]: row["text"] for row in trimmed} == expected_texts
    assert all(
        row["n_chars"] == len(row["text"]) and row["kept"] == "mine"
        for row in trimmed + mixed
    )
    words_before, words_after = (
        sum(len(split_words(row["text"])) for row in output)
        for output in (trimmed, mixed)
    )
    assert abs(words_after - 1.5 * words_before) < 2
    first_piece_counts = Counter(row["doc_id"] for row in packed if row["piece"] == 0)
    assert first_piece_counts == Counter(row["doc_id"] for row in mixed)


def test_pipeline_runs_end_to_end_on_sample_and_empty_datasets(
    spark, sample_dir, tmp_path
):
    packed = corpus_pipeline.run(spark, sample_dir)
    lengths = [
        length
        for _, length in collect_tuples(packed.groupBy("sequence_id").sum("length"))
    ]
    assert max(lengths) <= 2_048 and sum(lengths) > 0.99 * 2_048 * len(lengths)

    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
