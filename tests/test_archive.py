"""Tests for reading raw archive files. All malformed and wrongly typed lines are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from forgepulse.errors import MissingSourceError
from forgepulse.operators.line_checks import validate_lines
from forgepulse.schema import EVENT_SCHEMA
from forgepulse.sources import archive
from tests.builders import make_dataframe, pull_request, make_push_event, write_archive
from tests.compare import assert_rows, records, collect_tuples

NON_OBJECT_LINES = [
    '{"id": 7, "cut": {"name": "x"',
    '[{"id": 2}, {"id": 3, "listed": 1}]',
    "[]",
    "null",
    "\t",
    '{"id": 4, "trailed": 1} and more',
    '{"id": 5, "glued": 1}{"id": 6}',
    '{"id": 5, "paired": 1},{"id": 6}',
    '{"id": 5, "continued": 1},"more": 2',
    '{"id": 5, "tail": 1},"public": true}',
    '{"id":1,"type":"X"}],"x":[{"a":1}',
    '{"id":2,"type":"X"}],"closed":true} junk',
    '{"id":1,"type":"X"}]],"x":[[{"a":1}',
    '{"id":2,"type":"X"}]\t],"closed":true} junk',
    '{"id":3}],[{"id":4}',
    "{'id': 8, 'quoted': 1}",
    '{"id": 9, "nan": NaN}',
]


def test_missing_source_dir_raises(spark, tmp_path):
    with pytest.raises(MissingSourceError):
        archive.read_archive(spark, str(tmp_path / "absent"), EVENT_SCHEMA)


@pytest.mark.parametrize("schema", [EVENT_SCHEMA, None])
def test_returns_one_row_per_non_blank_line(spark, tmp_path, schema):
    bracket_line = ' {"id": 2, "type": "[[a]] ]", "type": "[b] "}\r'
    files = {
        "a.json": [make_push_event(1), "", "   ", make_push_event(1)],
        "b.json.gz": [*NON_OBJECT_LINES, bracket_line],
    }
    events = archive.read_archive(spark, write_archive(tmp_path, files), schema)
    assert events.columns == [*EVENT_SCHEMA.names, "corrupt_line"]
    expected = [
        (1, None),
        (1, None),
        (2, None),
        *((None, line) for line in NON_OBJECT_LINES),
    ]
    assert_rows(events.select("id", "corrupt_line"), expected)


def test_malformed_lines_are_dropped_or_raise_depending_on_mode(spark, tmp_path):
    source_dir = write_archive(tmp_path, {"a.json": [make_push_event(1), "oops"]})
    assert_rows(
        archive.read_archive(spark, source_dir, EVENT_SCHEMA, "drop").select("id"),
        [(1,)],
    )
    with pytest.raises(Exception, match="Not a JSON object: oops"):
        archive.read_archive(spark, source_dir, EVENT_SCHEMA, "fail").collect()
    with pytest.raises(ValueError):
        archive.read_archive(spark, source_dir, EVENT_SCHEMA, "ignore")


def test_malformed_line_detection_matches_python_json_parser(spark):
    def is_json_object(line):
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    def corrupt(text):
        start, end = sorted(rng.sample(range(len(text)), 2))
        extra_char = rng.choice('{}[]",:\\ 0e.-\t')
        mutations = [
            text[:start],
            text[start:],
            text[start:end],
            text[:start] + text[end:],
        ]
        return rng.choice(
            [
                *mutations,
                text[:start] + extra_char + text[start:],
                text[:start] + text[start + 1 :],
            ]
        )

    rng = random.Random(5)
    valid_lines = [
        json.dumps(make_push_event(10, messages=['a "b"', "é\n"])),
        json.dumps(pull_request(20, base=("C", 10))),
    ]
    lines = list({corrupt(rng.choice(valid_lines)) for _ in range(8000)})
    parsed = archive.with_parsed_event(
        make_dataframe(spark, [(line,) for line in lines], "line string"), EVENT_SCHEMA
    )
    is_parsed_by_line = dict(
        collect_tuples(parsed.select("line", col("event").isNotNull()))
    )
    assert is_parsed_by_line == {line: is_json_object(line) for line in lines}


def test_describe_archive_merges_types_from_valid_objects_only(spark, tmp_path):
    first = {
        "n": 1,
        "x": 1,
        "mixed": 1,
        "shape": {"a": 1},
        "blank": "",
        "null": None,
        "none": [],
    }
    second = {
        "n": 10**25,
        "x": 1e3,
        "mixed": True,
        "shape": 2,
        "blank": 3,
        "N": False,
        "bare": {},
    }
    nested = (
        '{"deep": [[{"a": null}], [{"a": 1.0, "b": [true]}]], "twice": 1, "twice": 2}'
    )
    source_dir = write_archive(
        tmp_path, {"a.json": [first, *NON_OBJECT_LINES], "b.json.gz": [second, nested]}
    )
    expected = [
        ("n", "bigint"),
        ("N", "boolean"),
        ("x", "double"),
        ("mixed", "string"),
        ("shape", "string"),
        ("blank", "string"),
        ("null", "string"),
        ("none[]", "string"),
        ("deep[][].a", "double"),
        ("deep[][].b[]", "boolean"),
        ("twice", "bigint"),
    ]
    assert_rows(archive.describe_archive(spark, source_dir), expected)


@pytest.mark.parametrize("content", [{}, {"a.json": ["", "{oops", "{}"]}])
def test_describe_archive_is_empty_without_fields(spark, tmp_path, content):
    assert archive.describe_archive(spark, write_archive(tmp_path, content)).isEmpty()


def test_schema_conflicts_in_one_line_do_not_affect_other_rows(spark, tmp_path, table):
    conflicting = {
        "id": "2",
        "repo": "text",
        "Type": "other",
        "a.b": 1,
        "corrupt_line": "mine",
    }
    source_dir = write_archive(
        tmp_path / "source", {"a.json": [make_push_event(1), conflicting]}
    )
    table.write(archive.read_archive(spark, source_dir))
    stored = table.read().select(
        "id", "repo.name", "Type_", "`a.b`", "corrupt_line_", "corrupt_line"
    )
    assert_rows(
        stored,
        [(1, "a/x", None, None, None, None), (2, None, "other", 1, "mine", None)],
    )


def test_text_is_unescaped_and_otherwise_unchanged(spark, tmp_path):
    message = ' "é"\\ \t\n\u2028\U0001f600\x00 '
    event = make_push_event(1, messages=[message])
    source_dir = write_archive(
        tmp_path, {"a.json": [event, json.dumps(event, ensure_ascii=False)]}
    )
    messages = archive.read_archive(spark, source_dir, EVENT_SCHEMA).select(
        "payload.commits.message"
    )
    assert collect_tuples(messages) == [([message],)] * 2


@pytest.mark.parametrize(("file_count", "is_spread"), [(1, True), (8, False)])
def test_repartitions_only_skewed_gzip_input(
    spark, tmp_path, monkeypatch, file_count, is_spread
):
    monkeypatch.setattr(archive, "TEXT_BYTES_PER_TASK", 100)
    files = {f"{index}.json.gz": [f"file {index}"] * 200 for index in range(file_count)}
    lines = archive.read_lines(spark, write_archive(tmp_path, files))
    partition_counts = lines.groupBy("line", spark_partition_id()).count().collect()
    assert (len(partition_counts) > file_count) == is_spread
    assert sum(row["count"] for row in partition_counts) == 200 * file_count


def test_validate_lines_reports_first_matching_rejection_reason(spark):
    cases = [
        ("{", "malformed"),
        ({"error": "made-up notice"}, "no_id"),
        (make_push_event("1"), "no_id"),
        (make_push_event(1.5), "no_id"),
        ({"id": 1}, "no_type"),
        (make_push_event(1, repo=None, time=None), "no_repository"),
        (make_push_event(1, time="2024-02-30T00:00:00Z", size=None), "bad_time"),
        (make_push_event(1, size="2"), "bad_push"),
        (make_push_event(1, messages=None), "bad_push"),
        (make_push_event(1, messages=["a", None]), "bad_push"),
        (make_push_event(1, messages=[]), None),
        (make_push_event(1, messages=[""]) | {"actor": 3, "extra": 1}, None),
        (make_push_event(1, size=None) | {"type": "pushevent"}, None),
    ]
    lines = [
        (line if isinstance(line, str) else json.dumps(line),) for line, _ in cases
    ]
    validated = validate_lines(make_dataframe(spark, [*lines, ("  ",)], "line string"))
    assert [row["reason"] for row in records(validated)] == [
        reason for _, reason in cases
    ]
