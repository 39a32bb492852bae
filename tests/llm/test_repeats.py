"""Test word- and byte-level substring deduplication and suffix indexes against brute force."""

import random
from collections import defaultdict
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgepulse.llm.deep_shallow import sort_suffixes
from forgepulse.llm.substring_dedup import remove_repeated_words
from forgepulse.llm.suffix_array_dedup import remove_repeated_bytes
from forgepulse.llm.suffix_tree import build_subtrees, group_suffixes_by_prefix
from tests.compare import records, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    assign_random_ids,
    generate_text,
    with_conflicting_columns,
    split_words,
)

PARTS = st.sampled_from([b"\x00", b"\x01", b"\xff", b"\x01\x00" * 9, b"\xff" * 25])
REPETITIVE_BYTES = st.lists(PARTS, min_size=45, max_size=90).map(b"".join)


def reference_remove_repeats(sequences, window):
    """Map each ID to (original length, removed count, removed spans, retained symbols)."""
    seen, results = set(), {}
    for id, sequence in sorted(sequences.items()):
        removal_mask = [False] * len(sequence)
        for start in range(len(sequence) - window + 1):
            if sequence[start : start + window] in seen:
                removal_mask[start : start + window] = [True] * window
            seen.add(sequence[start : start + window])
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(removal_mask)), removal_mask.__getitem__
            )
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        retained = [
            symbol
            for symbol, is_removed in zip(sequence, removal_mask)
            if not is_removed
        ]
        results[id] = len(sequence), sum(removal_mask), spans, retained
    return results


def assert_words_removed(spark, texts, window, **options):
    cleaned = remove_repeated_words(documents(spark, texts), window, **options)
    expected = reference_remove_repeats(
        {id: tuple(split_words(text)) for id, text in texts.items()}, window
    )
    actual = sorted(
        collect_tuples(
            cleaned.select("doc_id", "n_words", "n_removed", "removed", "text")
        )
    )
    assert actual == [
        (id, *rest, " ".join(retained)) for id, (*rest, retained) in expected.items()
    ]


def assert_bytes_removed(spark, texts, window, **options):
    cleaned = remove_repeated_bytes(documents(spark, texts), window, **options)
    expected = reference_remove_repeats(
        {id: (text or "").encode() for id, text in texts.items()}, window
    )
    actual = sorted(
        collect_tuples(
            cleaned.select("doc_id", "n_bytes", "n_removed", "removed", "kept")
        )
    )
    assert actual == [
        (id, *rest, bytes(retained)) for id, (*rest, retained) in expected.items()
    ]


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(17)
    passage = generate_text(rng, 60)
    base = [generate_text(rng, rng.randrange(10, 200)) for _ in range(60)]
    texts = [
        *base,
        *[base[0]] * 80,
        *[apply_random_edits(rng, base[1], 2) for _ in range(30)],
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"{generate_text(rng, rng.randrange(30))} {passage}\n{generate_text(rng, 9)}"
        for _ in range(80)
    ]
    texts += [
        passage.replace(" ", " \t\n"),
        passage.upper(),
        passage[:99],
        passage[99:],
    ]
    texts += [" ".join(passage.split()[:count]) for count in (19, 20, 21)]
    texts += ["x" * 100, "y" * 101, "ab" * 75, "w " * 20, "v " * 21, "ha ho " * 20_000]
    return assign_random_ids(
        rng,
        [
            *texts,
            f"{generate_text(rng, 40_000)} {base[2]} {generate_text(rng, 50_000)} {base[3]}",
        ],
    )


@pytest.mark.parametrize("chunk_windows", [2_048, 8])
def test_removes_injected_repeats(spark, planted, chunk_windows):
    assert_words_removed(
        spark, planted, 20, chunk_windows=chunk_windows, group_suffixes=500
    )
    assert_bytes_removed(spark, planted, 100, chunk_windows=chunk_windows)


@pytest.mark.parametrize("window", [1, 13])
def test_removes_random_repeats_over_binary_alphabet(spark, window):
    rng = random.Random(window)
    letters_by_id = assign_random_ids(
        rng, [rng.choices("ab", k=rng.randrange(60)) for _ in range(150)]
    )
    for separator, assert_removed in (" ", assert_words_removed), (
        "",
        assert_bytes_removed,
    ):
        texts = {id: separator.join(letters) for id, letters in letters_by_id.items()}
        assert_removed(spark, texts, window, chunk_windows=40)


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_handles_duplicate_and_null_ids_column_conflicts_and_empty_input(spark, remove):
    text = generate_text(random.Random(18), 40)
    rows = [(2, text, "en"), (2, text, "en"), (None, text), (3, text, "de")]
    cleaned = remove(
        with_conflicting_columns(
            documents(spark, rows), "n_removed", "notes", "others", "start"
        )
    )
    first, second = records(cleaned.orderBy("doc_id"))
    assert (first["n_removed"], first["lang"]) == (0, "en")
    assert first["notes"] == first["a.b"] == "mine"
    assert second["n_removed"] in (40, len(text.encode()))
    assert remove(documents(spark, [])).isEmpty()


def test_whole_characters_extends_removal_to_utf8_boundary(spark):
    docs = documents(spark, {1: "abcdé", 2: "xabcdè!"})
    for whole_characters, expected in (False, b"x\xa8!"), (True, b"x!"):
        cleaned = remove_repeated_bytes(
            docs, window=5, whole_characters=whole_characters
        )
        assert collect_tuples(cleaned.where("doc_id = 2").select("kept")) == [
            (expected,)
        ]


@settings(deadline=None, database=None)
@given(REPETITIVE_BYTES, st.integers(1, 45), st.integers(1, 30))
def test_deep_shallow_sort_matches_builtin_sort(data, depth, shallow_depth):
    starts = np.arange(len(data) - depth + 1)
    sorted_starts, is_tied = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, depth, 0, shallow_depth
    )
    suffixes = [data[start : start + depth] for start in sorted_starts]
    assert sorted(sorted_starts) == starts.tolist() and suffixes == sorted(suffixes)
    assert is_tied.tolist() == [
        previous == current for previous, current in pairwise([None, *suffixes])
    ]


@settings(deadline=None, database=None, max_examples=40)
@given(REPETITIVE_BYTES, st.integers(1, 12), st.integers(1, 60))
def test_subtrees_respect_capacity_and_have_one_node_per_branching_prefix(
    data, depth, capacity
):
    text = np.minimum(np.frombuffer(data, np.uint8), 2)
    all_leaves = []
    for group in group_suffixes_by_prefix(
        text, np.arange(len(data) - depth + 1), capacity, depth
    ):
        assert len(group.suffixes) <= capacity or group.length == depth
        branches_by_prefix = defaultdict(set)
        for start in group.suffixes:
            for length in range(group.length, depth):
                branches_by_prefix[data[start : start + length]].add(
                    data[start + length]
                )
            branches_by_prefix[data[start : start + depth]].add(start)

        tree = build_subtrees(text, group, depth)
        labels = {}
        for start, node in zip(tree.leaves, tree.leaf_parents):
            while node:
                label = data[start : start + tree.depths[node]]
                assert labels.setdefault(node, label) == label
                node = tree.parents[node]
        branching_prefixes = [
            prefix
            for prefix, branches in branches_by_prefix.items()
            if len(branches) > 1
        ]
        assert sorted(labels.values()) == sorted(branching_prefixes)
        all_leaves += tree.leaves.tolist()
    assert sorted(all_leaves) == list(range(len(data) - depth + 1))
