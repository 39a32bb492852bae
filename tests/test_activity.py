"""Test lifecycles, leaderboards and sessions on small event sets with hand-computed results."""

from datetime import date

from forgepulse.operators import (
    commits,
    hourly_series,
    leaderboards,
    lifecycles,
    sessions,
)
from tests.builders import (
    iso_timestamp,
    make_event,
    make_dataframe,
    make_datetime,
    pull_request,
    make_push_event,
)
from tests.compare import assert_rows


def test_pull_request_state_reflects_latest_transition(spark):
    review = pull_request(9, number=4, type="PullRequestReviewEvent")
    events = [
        pull_request(1, time=iso_timestamp("01:00"), number=1),
        pull_request(
            2, time=iso_timestamp("02:00"), number=1, action="closed", merged=True
        ),
        pull_request(4, time=iso_timestamp("03:00"), number=2, action="reopened"),
        pull_request(3, time=iso_timestamp("03:00"), number=2, action="closed"),
        pull_request(5, time=iso_timestamp("04:00"), number=3, action="closed"),
        review,
        review,
    ]
    expected = [
        ("a/x", 1, "merged", make_datetime("01:00"), make_datetime("02:00"), 3600, 0),
        ("a/x", 2, "open", None, None, None, 0),
        ("a/x", 3, "closed", None, make_datetime("04:00"), None, 0),
        ("a/x", 4, "unknown", None, None, None, 1),
    ]
    assert_rows(
        lifecycles.pull_request_lifecycles(make_dataframe(spark, events)), expected
    )


def test_counter_growth_orders_by_parsed_timestamp(spark):
    events = [
        pull_request(1, time="2024-03-04T10:00:00+05:30", base=("Go", 9, None)),
        pull_request(2, time=iso_timestamp("05:00"), base=("Go", 12, None)),
        pull_request(3, time=iso_timestamp("06:00"), base=("Go", 7, None)),
    ]
    expected = [("a/x", "forks_count", 3, 9, 7, 12, -2)]
    assert_rows(lifecycles.counter_growth(make_dataframe(spark, events)), expected)


def test_previous_rank_ignores_limit_and_is_null_after_missing_day(spark):
    names_by_day = {4: "aabbc", 5: "ccb", 7: "c"}
    events = [
        make_event(0, "X", name, iso_timestamp("12:00", day))
        for day, names in names_by_day.items()
        for name in names
    ]
    expected = [
        (date(2024, 3, 4), 1, "a", 2, None, 0),
        (date(2024, 3, 5), 1, "c", 2, 3, 1),
        (date(2024, 3, 7), 1, "c", 1, None, 0),
    ]
    assert_rows(
        leaderboards.daily_top_repos(make_dataframe(spark, events), limit=1), expected
    )


def test_trailing_window_covers_24_clock_hours(spark):
    pushes = [
        make_push_event(1, time=iso_timestamp("00:30"), size=1),
        make_push_event(2, time=iso_timestamp("23:30"), size=None),
        make_push_event(3, time=iso_timestamp("00:10", day=5), size=4),
    ]
    hourly = commits.hourly_commit_counts(make_dataframe(spark, pushes))
    trailing = hourly_series.with_trailing_24h_totals(hourly).drop("name", "date_hour")
    assert_rows(trailing, [(1, 1, 1, None), (None, 1, 2, 23), (4, 4, 2, 1)])


def test_session_continues_when_gap_equals_timeout(spark):
    push_times = ["10:00", "10:30", "11:00:01"]
    pushes = [
        make_push_event(id, time=iso_timestamp(push_time))
        for id, push_time in enumerate(push_times)
    ]
    expected = [
        ("a/x", "ann", make_datetime("10:00"), make_datetime("10:30"), 2, 2),
        ("a/x", "ann", make_datetime("11:00:01"), make_datetime("11:00:01"), 1, 1),
    ]
    assert_rows(sessions.push_sessions(make_dataframe(spark, pushes)), expected)
