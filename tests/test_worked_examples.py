"""Check jobs against hand-computed rows on small synthetic data with nulls, ties and duplicates."""

import json
import math
from datetime import date

import pytest

from forgepulse.queries import (
    activity,
    commits,
    estimates,
    networks,
    people,
    reports,
    storage,
)
from tests import datasets
from tests.builders import (
    iso_timestamp,
    make_event,
    make_datetime,
    pull_request,
    make_push_event,
)
from tests.compare import assert_rows, records, collect_tuples

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
THURSDAY = date(2024, 3, 7)
REVIEW_EVENT_TYPE = "PullRequestReviewEvent"


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, *events: query(
        spark, datasets.write(tmp_path, repo_events=list(events))
    )


def by(login, event):
    return event | {"actor": {"login": login}}


def with_repo_id(repo_id, event):
    return event | {"repo": event["repo"] | {"id": repo_id}}


def test_mean_precision(run):
    pushes = [
        make_push_event(1, size=-1),
        make_push_event(1, size=-1),
        make_push_event(2, size=-4),
        make_push_event(3, size=None),
    ]
    result_df = run(
        estimates.mean_precision, *pushes, pull_request(4, base=("Go", 7, None))
    )
    expected = [
        ("size", -2.0, math.sqrt(3), 3, 0.98),
        ("forks_count", 7.0, None, 1, None),
        ("open_issues_count", None, None, 0, None),
    ]
    assert_rows(result_df, expected)


def test_wordcount_histogram(run):
    message_lists = [[], ["a", "a b"], ["a", "a b"], ["w " * 15], [None], None]
    result_df = run(
        commits.wordcount_histogram,
        *(make_push_event(1, messages=messages) for messages in message_lists),
    )
    empty_buckets = [(bucket, 0, 0.0, 0.75) for bucket in range(2, 15)]
    assert_rows(
        result_df,
        [(0, 1, 0.25, 0.25), (1, 2, 0.5, 0.75), *empty_buckets, (15, 1, 0.25, 1.0)],
    )


def test_wordcount_by_language(run):
    result_df = run(
        commits.wordcount_by_language,
        pull_request(1, base=("C",)),
        pull_request(2, base=("Go",), type=REVIEW_EVENT_TYPE),
        pull_request(3, time="junk", base=("Rust",)),
        pull_request(4, time=iso_timestamp("09:00"), base=(None,)),
        *[make_push_event(5, messages=["a"])] * 2,
        make_push_event(6, messages=["a b c d"]),
        make_push_event(7, messages=["w " * 15]),
        make_push_event(8, None, messages=["a b"]),
    )
    assert_rows(
        result_df, [("Go", 3, 2.0, math.sqrt(3), 0.98), (None, 1, 2.0, None, None)]
    )


def test_commits_by_weekday_hour(run):
    result_df = run(
        commits.commits_by_weekday_hour,
        *[make_push_event(1, time=iso_timestamp("09:10"), size=2)] * 2,
        make_push_event(2, None, iso_timestamp("09:59", 11), 2),
        make_push_event(3, time="2024-03-04T01:00:00+02:00", size=2),
        make_push_event(4, time="junk"),
        make_push_event(5, time=iso_timestamp("12:00"), size=None),
    )
    assert (
        result_df.count() == 168
        and result_df.where("mean_commits IS NULL AND share = 0").count() == 166
    )
    assert_rows(
        result_df.where("repo_hours > 0"),
        [(1, 9, 2, 6, 3.0, 0.75), (7, 23, 1, 2, 2.0, 0.25)],
    )


def test_hourly_commit_outliers(run):
    sizes_by_repo = {
        "above": [1, 2, 3, 4, 4],
        "on": [1, 2, 3, 4, 7],
        "flat": [5],
        None: [1, 1, 1, 1, 9],
    }
    pushes = [
        make_push_event(0, name, iso_timestamp(f"0{hour}:00"), size)
        for name in sizes_by_repo
        for hour, size in enumerate(sizes_by_repo[name])
    ]
    result_df = run(
        commits.hourly_commit_outliers,
        *pushes,
        pushes[4],
        make_push_event(1, "above", "junk", 99),
    )
    assert_rows(result_df, [("above", make_datetime("04:00"), 8, 7.0, 5)])


def test_top_repos_per_language(run):
    tied_events = [pull_request(n, f"r{n:02}", base=("Go",)) for n in range(16)]
    ignored_events = [
        pull_request(20, None, base=("Go",)),
        pull_request(21, base=("Go",), type=REVIEW_EVENT_TYPE),
    ]
    result_df = run(
        activity.top_repos_per_language,
        *tied_events,
        tied_events[15],
        *ignored_events,
        pull_request(22, base=("go",)),
    )
    tied_rows = [("Go", n + 2, f"r{n:02}", 1, 1 / 17) for n in range(14)]
    assert_rows(
        result_df, [("Go", 1, "r15", 2, 2 / 17), *tied_rows, ("go", 1, "a/x", 1, 1.0)]
    )


def test_language_daily_share(run):
    day_language_pairs = [
        (4, "C"),
        (4, "C"),
        (4, "C"),
        (4, "Go"),
        (4, None),
        (5, "Go"),
        (5, "Zig"),
        (7, "Go"),
    ]
    events = [
        pull_request(0, time=iso_timestamp("23:59", day), base=(language,))
        for day, language in day_language_pairs
    ]
    expected = [
        (MONDAY, "C", 3, 0.75, None),
        (MONDAY, "Go", 1, 0.25, None),
        (TUESDAY, "Go", 1, 0.5, 0.25),
        (TUESDAY, "Zig", 1, 0.5, 0.0),
        (THURSDAY, "Go", 1, 1.0, None),
    ]
    assert_rows(run(activity.language_daily_share, *events), expected)


def test_top_owners(run):
    repo_login_pairs = [
        ("a/y", "ann"),
        ("a/y", "ann"),
        ("a/x/1", "bo"),
        ("a/x/1", None),
    ]
    repo_login_pairs += [("b", "bo"), ("A/z", None)]
    events = [
        make_event(0, "X", name, login=login)
        for name, login in [*repo_login_pairs, (None, "cy")]
    ]
    expected = [("a", 4, 2, 2, "a/x/1"), ("A", 1, 1, 0, "A/z"), ("b", 1, 1, 1, "b")]
    assert collect_tuples(run(activity.top_owners, *events)) == expected


def test_type_action_rollup(run):
    events = [make_event(1, "T", "r", action="a")] * 2
    events += [make_event(2, "T", "s"), make_event(3, None, None, action="a")]
    expected = [
        ("type_action", "T", "a", 2, 1),
        ("type_action", "T", None, 1, 1),
        ("type_action", None, "a", 1, 0),
        ("type", "T", None, 3, 2),
        ("type", None, None, 1, 0),
        ("action", None, "a", 3, 1),
        ("action", None, None, 1, 1),
        ("all", None, None, 4, 2),
    ]
    assert_rows(run(activity.type_action_rollup, *events), expected)


def test_event_field_profile(run):
    result_df = run(
        activity.event_field_profile,
        *[make_push_event(1, "", messages=[])] * 2,
        make_push_event(2, None, "junk", None, None),
        pull_request(3, base=("Go", 0, None)),
        {"id": 4},
    )
    expected = [
        ("PushEvent", 3, 2, 2, 2, 0, 2, 2, 0, 0, 0),
        ("PullRequestEvent", 1, 1, 1, 1, 1, 0, 0, 1, 1, 0),
        (None, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert_rows(result_df, expected)


def test_issue_backlog_daily(run):
    def make_issue_event(event_id, day, action, repo="a/x"):
        return make_event(
            event_id, "IssuesEvent", repo, iso_timestamp("08:00", day), action=action
        )

    result_df = run(
        activity.issue_backlog_daily,
        *[make_issue_event(1, 4, "closed")] * 2,
        make_issue_event(2, 7, "opened"),
        make_issue_event(3, 7, "reopened"),
        make_issue_event(4, 5, "Opened"),
        make_issue_event(5, 4, "opened", None),
    )
    assert_rows(
        result_df, [("a/x", MONDAY, 0, 0, 1, -1), ("a/x", THURSDAY, 1, 1, 0, 1)]
    )


RENAMED_REPO_EVENTS = [
    *[with_repo_id(1, make_event(1, "X", "old", iso_timestamp("01:00")))] * 2,
    with_repo_id(1, make_event(2, "X", "new", iso_timestamp("02:00"))),
    with_repo_id(1, make_event(3, "X", "undated", "junk")),
    with_repo_id(1, make_event(4, "X", None, iso_timestamp("03:00"))),
    with_repo_id(2, make_event(5, "X", "new")),
    make_event(6, "X", "old", iso_timestamp("09:00")),
    make_event(7, "X", "new"),
    make_event(8, "X", None),
]


def test_repo_renames(run):
    expected = [
        (1, "old", make_datetime("01:00"), make_datetime("01:00"), 2, 3, "new", 4),
        (1, "new", make_datetime("02:00"), make_datetime("02:00"), 1, 3, "new", 4),
        (1, "undated", None, None, 1, 3, "new", 4),
    ]
    assert_rows(run(activity.repo_renames, *RENAMED_REPO_EVENTS), expected)


def test_ranking_across_renames(run):
    expected = [(1, 1, "new", 6, 3), (2, 2, "new", 1, 1)]
    expected += [(3, None, "new", 1, 1), (4, None, None, 1, 0)]
    assert_rows(
        run(activity.repos_by_events_across_renames, *RENAMED_REPO_EVENTS), expected
    )


def test_related_repos(run):
    logins_by_repo = {
        "a": ["ann", "ann", "bo", "ci[bot]"],
        "b": ["ann", None],
        "c": ["bo", "cy"],
    }
    logins_by_repo["d"] = ["ci[bot]"]
    events = [
        make_event(0, "X", name, login=login)
        for name in logins_by_repo
        for login in logins_by_repo[name]
    ]
    expected = [("a", 1, "b", 1, 0.5), ("a", 2, "c", 1, 1 / 3)]
    expected += [("b", 1, "a", 1, 0.5), ("c", 1, "a", 1, 1 / 3)]
    assert_rows(run(networks.related_repos, *events), expected)


def test_archive_hour_audit(spark, tmp_path):
    on_time_line, late_line = (
        json.dumps(make_push_event(event_id, time=iso_timestamp("08:00")))
        for event_id in (1, 2)
    )
    files = {
        "2024-03-04-8.json.gz": [on_time_line, on_time_line, " ", "[1]"],
        "2024-03-04-10.json": [on_time_line, late_line, "{}"],
        "notes.txt": [late_line],
    }
    lines = [
        {"file_name": name, "line": line} for name in files for line in files[name]
    ]
    expected = [
        (make_datetime("08:00"), 4, 1, 1, 2, 0, 1),
        (make_datetime("09:00"), 0, 0, 0, 0, 0, 0),
        (make_datetime("10:00"), 3, 0, 0, 3, 2, 1),
    ]
    result_df = storage.archive_hour_audit(
        spark, datasets.write(tmp_path, archive_lines=lines)
    )
    assert_rows(result_df, expected)


def test_dedupe_events(run):
    result_df = run(
        storage.dedupe_events,
        make_push_event(1),
        make_push_event(1),
        make_push_event(2),
        *[{"id": 3}] * 3,
    )
    common_fields = "PushEvent", iso_timestamp("00:00"), "a/x", 1
    assert_rows(
        result_df,
        [
            (1, *common_fields, 2),
            (2, *common_fields, 1),
            (3, None, None, None, None, 3),
        ],
    )


def test_actor_retention(run):
    days_by_login = {"ann": [4, 4, 7], "bo": [4], "cy": [5], "ci[bot]": [4], None: [4]}
    events = [
        make_event(0, None, None, iso_timestamp("12:00", day), login)
        for login in days_by_login
        for day in days_by_login[login]
    ]
    expected = [
        (MONDAY, 0, 2, 2, 1, 1.0),
        (MONDAY, 3, 2, 1, 1, 0.5),
        (TUESDAY, 0, 1, 1, 1, 1.0),
    ]
    assert_rows(run(people.actor_retention, *events), expected)


def test_contributor_concentration(run):
    login_size_pairs = [
        ("bo", 3),
        ("ann", 1),
        ("ann", 2),
        ("cy", 3),
        ("di", 3),
        ("ci[bot]", 50),
        ("ed", 0),
    ]
    pushes = [
        make_push_event(event_id, size=size, login=login)
        for event_id, (login, size) in enumerate(login_size_pairs)
    ]
    result_df = run(
        people.contributor_concentration, *pushes, pushes[0], make_push_event(9, "solo")
    )
    assert_rows(
        result_df, [("a/x", 4, 12, "ann", 0.25, 2), ("solo", 1, 1, "ann", 1.0, 1)]
    )


def test_first_response_times(run):
    def make_comment_event(event_id, time_of_day, login):
        return make_event(
            event_id,
            "IssueCommentEvent",
            time=iso_timestamp(time_of_day),
            login=login,
            issue={"number": 1},
        )

    result_df = run(
        people.first_response_times,
        make_event(
            1,
            "IssuesEvent",
            time=iso_timestamp("01:00"),
            action="opened",
            issue={"number": 1},
        ),
        make_comment_event(2, "00:59", "bo"),
        make_comment_event(3, "01:01", "ann"),
        make_comment_event(4, "01:01", "ci[bot]"),
        make_comment_event(6, "01:02", "bo"),
        make_comment_event(5, "01:02", "cy"),
        by(None, pull_request(7)),
        pull_request(8, type=REVIEW_EVENT_TYPE),
        pull_request(9, number=2),
        pull_request(10, number=3, type=REVIEW_EVENT_TYPE),
    )
    expected = [
        ("a/x", "issue", 1, make_datetime("01:00"), "ann", "cy", 120),
        ("a/x", "pull_request", 1, make_datetime("00:00"), None, "ann", 0),
        ("a/x", "pull_request", 2, make_datetime("00:00"), "ann", None, None),
    ]
    assert_rows(result_df, expected)


def test_fork_outcomes(run):
    def make_fork_event(event_id, fork_name, time_of_day, login="ann"):
        return make_event(
            event_id,
            "ForkEvent",
            time=iso_timestamp(time_of_day),
            login=login,
            forkee={"full_name": fork_name},
        )

    result_df = run(
        people.fork_outcomes,
        make_fork_event(1, "early", "01:00"),
        make_fork_event(2, "early", "01:00", "bo"),
        make_fork_event(3, "late", "04:00"),
        make_fork_event(4, "nobody's", "00:00", None),
        make_push_event(5, "early", iso_timestamp("00:59")),
        *[make_push_event(6, "early", iso_timestamp("01:00"))] * 2,
        pull_request(7, time=iso_timestamp("01:00")),
        by(
            "bo",
            pull_request(8, time=iso_timestamp("03:00"), action="closed", merged=True),
        ),
        pull_request(9, time=iso_timestamp("04:00")),
        pull_request(10, time=iso_timestamp("02:00"), number=2),
        by(None, pull_request(11, time=iso_timestamp("02:00"), number=3)),
    )
    expected = [
        ("early", "a/x", "ann", make_datetime("01:00"), 1, 2, 1),
        ("late", "a/x", "ann", make_datetime("04:00"), 0, 1, 0),
        ("nobody's", "a/x", None, make_datetime("00:00"), 0, 0, 0),
    ]
    assert_rows(result_df, expected)


def test_report_definitions(run):
    forks = [make_event(n, "ForkEvent", f"r{n:02}") for n in range(17)]
    result_df = run(
        reports.report_definitions,
        *forks,
        *[make_push_event(20, None)] * 2,
        make_push_event(21, "r16", size=0),
    )
    rows = records(result_df.orderBy("report_no"))
    assert [tuple(row.values())[-4:] for row in rows] == [
        (0, 0, 0, 0),
        (20, 2, 2, 20),
        (0, 0, 0, 0),
        (0, 0, 0, 0),
        (17, 17, 17, 17),
        (0, 0, 0, 0),
        (3, 2, 1, 2),
        (0, 0, 0, 0),
        (0, 0, 0, 0),
        (20, 18, 15, 17),
    ]
    assert [row["row_limit"] for row in rows] == [15] * 4 + [None] + [15] * 5
    assert rows[6]["definition"] == (
        "Take the events where type = 'PushEvent'. Group them by repo.name, shown as repository. "
        "In each group, number_of_pushes is the number of events and number_of_commits is the sum "
        "of payload.size. Keep the groups where number_of_pushes <= number_of_commits. Order by "
        "number_of_pushes, highest first, then by repository, with nulls last. Show the first 15."
    )


def test_accuracy_metrics_when_pilot_sample_covers_population(run):
    pushes = [
        make_push_event(event_id, messages=[message])
        for event_id, message in enumerate(["a", "a b c", "w " * 15])
    ]
    assert dict(collect_tuples(run(estimates.wordcount_accuracy_metrics, *pushes))) == {
        "population_mean": 2,
        "sample_mean": 2,
        "abs_error": 0,
        "target_tolerance": 0.2,
        "theoretical_tol": 0,
        "population_size": 2,
        "sample_size": 2,
        "sample_fraction": 1,
    }


def test_coverage_counts_all_trials_and_exact_outcomes_are_within_tolerance(
    spark, larger_dir
):
    rows = records(estimates.approx_mean_coverage(spark, larger_dir))
    outcomes = {row["outcome"]: row for row in rows}
    assert sum(row["trials"] for row in outcomes.values()) == 100
    assert (
        20 < outcomes["pilot"]["mean_sample_size"] < 40
        and outcomes["pilot"]["mean_error"] > 0
    )
    assert (
        outcomes["exact_size"]["mean_error"],
        outcomes["exact_size"]["within_claim"],
    ) == (0, 1)
