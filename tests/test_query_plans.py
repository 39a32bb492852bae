"""Tests for the physical plan properties that determine job scalability."""

import re

import pytest

from forgepulse.queries import activity, commits, estimates, reports, storage
from forgepulse.schema import EVENT_SCHEMA
from forgepulse.sources import archive
from tests.builders import make_push_event, write_archive


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query):
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_report_reads_two_leaf_columns_and_shuffles_once(plan_of):
    plan = plan_of(reports.top_languages)
    language_schema = "pull_request:struct<base:struct<repo:struct<language:string>>>"
    assert f"ReadSchema: struct<type:string,payload:struct<{language_schema}>>" in plan
    assert "EqualTo(type,PullRequestEvent)" in plan
    assert (
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "TakeOrderedAndProject"),
    ) == (1, 1)


def test_catalogue_shares_scans_between_reports(plan_of):
    assert count_plan_nodes(plan_of(reports.report_catalogue), "Scan parquet") == 4


def test_word_count_reads_only_messages_and_is_computed_once(plan_of):
    plan = plan_of(commits.wordcount_histogram)
    assert "payload:struct<commits:array<struct<message:string>>>" in plan
    assert plan.count("aggregate(transform(") == 1


def test_timestamps_are_parsed_once_when_used_in_filter(plan_of):
    assert plan_of(activity.issue_backlog_daily).count("as timestamp_ntz") == 1


def test_json_lines_are_parsed_once_when_used_in_filter(plan_of, tmp_path):
    archive_dir = write_archive(tmp_path, {"a.json": [make_push_event(1)]})
    plan = plan_of(
        lambda spark, _: archive.read_archive(spark, archive_dir, EVENT_SCHEMA, "drop")
    )
    assert plan.count("from_json(") == 1


def test_top_n_per_group_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 15, Partial", plan_of(activity.top_repos_per_language)
    )


def test_event_type_filter_prunes_partitions(plan_of):
    assert re.search(
        r"PartitionFilters: \[.*PullRequestReviewEvent", plan_of(storage.table_scan)
    )


@pytest.mark.parametrize(
    "query", [estimates.sample_to_size, estimates.approx_mean_rows]
)
def test_sampling_avoids_joins_hash_shuffles_and_python_udfs(plan_of, query):
    assert not re.search("hashpartitioning|Join|Cartesian|Python", plan_of(query))
