"""Tests for reports and derived tables, using a dataset small enough to verify by hand."""

import pytest

from forgepulse.errors import UnknownReportError
from forgepulse.operators import catalogue, commits, rankings
from tests.builders import (
    iso_timestamp,
    make_event,
    make_fork_event,
    make_dataframe,
    make_datetime,
    pull_request,
    make_push_event,
)
from tests.compare import assert_rows, collect_tuples

EVENTS = [
    make_push_event(1, "a/x", iso_timestamp("00:05"), 2, ["fix bug", "add a new test"]),
    make_push_event(2, "a/x", iso_timestamp("00:59:59"), 0, []),
    make_push_event(3, "a/x", iso_timestamp("01:00"), 5, ["one\ntwo"]),
    make_push_event(4, "b/y", iso_timestamp("00:10"), 1, [" ".join(["word"] * 15)]),
    make_push_event(5, "b/y", iso_timestamp("00:20"), 0, []),
    pull_request(6, "a/x", action="opened", base=("Go", 9, 4)),
    pull_request(7, "a/x", action="closed", base=("Go", 7, 6)),
    pull_request(8, "b/y", action="opened", base=(None, 1, 0)),
    pull_request(
        9, "b/y", action="created", base=("Rust", 3, 2), type="PullRequestReviewEvent"
    ),
    make_event(10, "PullRequestReviewCommentEvent", "c/z", action="created"),
    make_event(11, "IssuesEvent", "a/x", action="opened"),
    make_event(12, "IssuesEvent", "b/y", action="closed"),
    make_fork_event(13, "c/z", "d/z"),
]

EXPECTED = {
    "Language popularity - PR counts": [("Go", 2)],
    "Event type counts": [
        ("PushEvent", 5),
        ("PullRequestEvent", 3),
        ("IssuesEvent", 2),
        ("ForkEvent", 1),
        ("PullRequestReviewCommentEvent", 1),
        ("PullRequestReviewEvent", 1),
    ],
    "Event action counts": [("opened", 3), ("closed", 2), ("created", 2)],
    "Repo popularity - num new issues": [("a/x", 1)],
    "Repo popularity - fork counts": [("c/z", 1)],
    "Repo popularity - num PRs": [("a/x", 2), ("b/y", 1)],
    "Repo popularity - push counts": [("a/x", 3, 7)],
    "Repo popularity - num all open issues": [("a/x", 6), ("b/y", 2), ("c/z", None)],
    "Repo popularity - total fork counts": [("a/x", 9), ("b/y", 3), ("c/z", None)],
    "Repo popularity - num events": [("a/x", 6), ("b/y", 5), ("c/z", 2)],
}


@pytest.fixture(scope="module")
def events(spark):
    return make_dataframe(spark, EVENTS)


@pytest.mark.parametrize("title", EXPECTED)
def test_report_by_title(events, title):
    assert collect_tuples(catalogue.run_report(events, title)) == EXPECTED[title]


def test_titles_are_in_catalogue_order():
    assert catalogue.list_report_titles() == list(EXPECTED)


def test_unknown_title_is_rejected(events):
    with pytest.raises(UnknownReportError):
        catalogue.run_report(events, "event type counts")


@pytest.mark.parametrize("first", [None, 2])
def test_catalogue_contains_rows_from_every_report(events, first):
    expected = [
        (report_number, title, position, row[0], row[1])
        for report_number, (title, rows) in enumerate(EXPECTED.items(), start=1)
        for position, row in enumerate(rows[:first], start=1)
    ]
    assert_rows(catalogue.run_catalogue(events, first), expected)


def test_ties_sort_by_name_nulls_last_and_only_fork_ranking_is_unlimited(spark):
    repo_names = [f"r/{index:02}" for index in range(16)] + [None]
    forks_df = make_dataframe(
        spark,
        [
            make_fork_event(event_id, name, None)
            for event_id, name in enumerate(reversed(repo_names))
        ],
    )
    assert collect_tuples(rankings.REPOS_BY_NEW_FORKS.run(forks_df)) == [
        (name, 1) for name in repo_names
    ]
    assert collect_tuples(rankings.REPOS_BY_EVENTS.run(forks_df)) == [
        (name, 1) for name in repo_names[:15]
    ]
    assert rankings.REPOS_BY_NEW_FORKS.run(forks_df, first=10).count() == 10


def test_repository_with_only_null_push_sizes_is_dropped(spark):
    pushes = [
        make_push_event(1, "a/x", size=None),
        make_push_event(2, "b/y", size=None),
        make_push_event(3, "b/y", size=2),
    ]
    assert collect_tuples(
        rankings.REPOS_BY_PUSHES.run(make_dataframe(spark, pushes))
    ) == [("b/y", 2, 2)]


def test_sql_queries_nested_fields_with_custom_view_name(events):
    sql = "SELECT max(payload.pull_request.base.repo.forks_count) FROM my_log"
    assert collect_tuples(catalogue.run_sql(events, sql, "my_log")) == [(9,)]


def test_word_count_averages_and_exclusive_cutoff_at_fifteen(events):
    rows_below_cutoff = [(1, 3.0), (2, 0.0), (3, 1.0), (5, 0.0)]
    assert_rows(commits.push_word_averages(events), [*rows_below_cutoff, (4, 15.0)])
    assert_rows(commits.commit_wordcounts(events), rows_below_cutoff)


def test_hourly_counts_sum_push_sizes_not_listed_commits(events):
    midnight = make_datetime("00:00")
    one_am = make_datetime("01:00")
    expected = [("a/x", midnight, 2), ("a/x", one_am, 5), ("b/y", midnight, 1)]
    assert_rows(commits.hourly_commit_counts(events), expected)


def test_hourly_counts_keep_null_keys_and_sums(spark):
    pushes = [
        make_push_event(1, None, "junk", 2),
        make_push_event(2, None, None, 3),
        make_push_event(3, "a/x", iso_timestamp("07:45"), None),
    ]
    expected = [(None, None, 5), ("a/x", make_datetime("07:00"), None)]
    assert_rows(commits.hourly_commit_counts(make_dataframe(spark, pushes)), expected)
