"""Compare sampling and approximate queries against exact values computed by DuckDB."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import cache

import pytest

from forgepulse.queries import activity, commits, estimates
from forgepulse.queries.sql_parts import ACTIVITY_CTE, HOURLY_CTE, PUSH_WORDS_CTE
from tests.compare import records, run_duckdb, collect_tuples
from tests.plain_estimator import summarize_sample

PUSH_SIZES_SQL = "size AS x FROM activity WHERE type = 'PushEvent'"
WORD_COUNTS_SQL = (
    "avg_commit_wordcount AS x FROM push_words WHERE avg_commit_wordcount < 15"
)
BY_HOUR_SQL = "hour(date_hour) AS k, commit_count AS x FROM hourly"
BY_METRIC_SQL = """unnest(['size', 'forks_count', 'open_issues_count']) AS k,
    unnest([size, forks_count, open_issues_count]) AS x FROM activity"""

# Maps each query to (SQL for its population values, grouping column, target tolerance).
MEAN_CASES = {
    estimates.approx_mean: (f"NULL AS k, {PUSH_SIZES_SQL}", None, 0.2),
    estimates.approx_mean_audit: (BY_METRIC_SQL, "metric", 0.2),
    estimates.approx_mean_by_group: (
        f"repository AS k, {PUSH_SIZES_SQL}",
        "repository",
        0.2,
    ),
    estimates.approx_mean_iterative: (f"NULL AS k, {WORD_COUNTS_SQL}", None, 0.1),
    estimates.approx_mean_iterative_by_group: (BY_HOUR_SQL, "hour", 0.2),
    estimates.wordcount_accuracy: (f"NULL AS k, {WORD_COUNTS_SQL}", None, 0.2),
    estimates.hourly_commit_accuracy: (BY_HOUR_SQL, "hour", 0.2),
    estimates.tolerance_sweep: (f"NULL AS k, {WORD_COUNTS_SQL}", None, None),
}


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@cache
def true_rows(select_sql: str, data_dir: str) -> list[tuple]:
    return collect_tuples(
        run_duckdb(
            f"WITH {ACTIVITY_CTE}, {PUSH_WORDS_CTE}, {HOURLY_CTE} SELECT {select_sql}",
            data_dir,
        )
    )


def get_population_values(select_sql: str, data_dir: str) -> dict[object, list[float]]:
    grouped_sql = f"k, list(x ORDER BY x) FILTER (x IS NOT NULL) FROM (SELECT {select_sql}) GROUP BY k"
    return {group: values or [] for group, values in true_rows(grouped_sql, data_dir)}


def assert_near_true_mean(row: dict, values: list[float]) -> None:
    if len(values) > 1 and row["sample_size"]:
        max_error = 6 * statistics.stdev(values) / math.sqrt(row["sample_size"])
        assert row["sample_mean"] == pytest.approx(
            statistics.fmean(values), abs=max_error + 1e-5
        )


def assert_valid_estimate(row: dict, values: list[float], tolerance: float) -> None:
    assert row["population_size"] == len(values)
    if row["used_all_data"]:
        assert (row["sample_size"], row["sample_mean"]) == pytest.approx(
            summarize_sample(values)[:2], abs=1e-5
        )
    else:
        assert row["theoretical_tol"] <= tolerance
        assert_near_true_mean(row, values)


@pytest.mark.parametrize("query", MEAN_CASES, ids=lambda query: query.__name__)
def test_estimated_means_are_close_to_population_means(spark, data_dir, query):
    select_sql, group_col, tolerance = MEAN_CASES[query]
    values_by_group = get_population_values(select_sql, data_dir)
    actual = records(query(spark, data_dir))
    assert {row.get(group_col) for row in actual} == values_by_group.keys()
    for row in actual:
        assert_valid_estimate(
            row,
            values_by_group[row.get(group_col)],
            tolerance or row["target_tolerance"],
        )


def test_duplicate_events_are_sampled_independently(spark, awkward_dir):
    sampled_rows = records(estimates.approx_mean_rows(spark, awkward_dir))
    sample = summarize_sample([row["size"] for row in sampled_rows])
    assert sample == pytest.approx(
        [
            sampled_rows[0][name]
            for name in ("sample_size", "sample_mean", "theoretical_tol")
        ]
    )
    pilot_size = estimates.approx_mean(spark, awkward_dir).first()["pilot_size"]
    assert pilot_size == pytest.approx(60, abs=3 * math.sqrt(60))


def test_request_batch_returns_one_row_per_request(spark, sample_dir):
    values_by_table = {
        "commit_wordcount": get_population_values(
            f"0 AS k, {WORD_COUNTS_SQL}", sample_dir
        )[0],
        "hourly_commit_count": get_population_values(
            "0 AS k, commit_count AS x FROM hourly", sample_dir
        )[0],
    }
    requests = records(
        run_duckdb("FROM estimate_requests ORDER BY request_id", sample_dir)
    )
    results = records(
        estimates.estimate_request_batch(spark, sample_dir).orderBy("request_id")
    )
    assert {result["status"] for result in results} == {
        "ok",
        "bad_column",
        "bad_tolerance",
        "bad_pilot",
    }
    for request, result in zip(requests, results, strict=True):
        if result["status"] == "ok":
            assert_valid_estimate(
                result, values_by_table[request["source_table"]], request["tolerance"]
            )


def test_sample_is_subset_of_input_and_close_to_target_size(spark, sample_dir):
    sample_counts = Counter(collect_tuples(estimates.sample_to_size(spark, sample_dir)))
    assert sample_counts <= Counter(
        true_rows("id, type, created_at, repository FROM activity", sample_dir)
    )
    assert sample_counts.total() == pytest.approx(400, abs=80)


def test_stratified_sample_keeps_all_rows_of_small_repositories(spark, sample_dir):
    sizes = dict(true_rows("repository, count(*) FROM activity GROUP BY 1", sample_dir))
    sample = records(estimates.stratified_sample(spark, sample_dir))
    sample_counts = Counter(row["repository"] for row in sample)
    assert all(
        sample_counts[repo] == size if size <= 30 else 10 < sample_counts[repo] < 60
        for repo, size in sizes.items()
    )
    for row in sample:
        size = sizes[row["repository"]]
        assert (row["group_size"], row["weight"]) == (size, max(1, size / 30))


def test_sampled_counts_are_within_twice_the_margin_of_error(spark, larger_dir):
    counts = dict(true_rows("type, count(*) FROM activity GROUP BY 1", larger_dir))
    actual = collect_tuples(estimates.sampled_event_counts(spark, larger_dir))
    assert len(actual) == 7 and actual[-1][0] == "other"
    for event_type, sampled, estimated, margin in actual:
        true_count = (
            sum(counts.values()) if event_type == "other" else counts.pop(event_type)
        )
        assert (estimated, margin) == pytest.approx(
            (10 * sampled, 1.96 * math.sqrt(90 * sampled))
        )
        assert abs(estimated - true_count) < 2 * margin


def test_stratified_mean_is_within_four_standard_errors(spark, data_dir):
    select_sql = """floor(log2(count(*) OVER (PARTITION BY name))) AS k, commit_count AS x
        FROM hourly WHERE commit_count IS NOT NULL"""
    strata = list(get_population_values(select_sql, data_dir).values())
    sizes = [min(len(values), max(100, 0.02 * len(values))) for values in strata]
    total = sum(map(len, strata))
    variance = sum(
        statistics.pvariance(x) * (len(x) / total) ** 2 / n
        for x, n in zip(strata, sizes)
    )
    actual = estimates.stratified_mean(spark, data_dir).first()
    assert actual[:3] == pytest.approx(
        (len(strata), total, sum(map(sum, strata)) / total)
    )
    assert actual["sample_size"] == pytest.approx(
        sum(sizes), abs=4 * math.sqrt(sum(sizes))
    )
    assert actual["estimated_mean"] == pytest.approx(
        actual["population_mean"], abs=4 * math.sqrt(variance)
    )
    assert 0.4 < actual["standard_error"] / math.sqrt(variance) < 2.5


def test_bootstrap_standard_errors_match_analytical_formula(spark, larger_dir):
    values_by_hour = get_population_values(BY_HOUR_SQL, larger_dir)
    actual = collect_tuples(estimates.bootstrap_mean_interval(spark, larger_dir))
    assert len(actual) == len(values_by_hour)
    for hour, size, mean, std_error, lower, upper in actual:
        values = values_by_hour[hour]
        assert (size, mean) == pytest.approx(summarize_sample(values)[:2])
        assert std_error == pytest.approx(
            statistics.stdev(values) / math.sqrt(size), rel=0.25
        )
        assert values[0] <= lower < mean < upper <= values[-1]
        assert 2.5 < (upper - lower) / std_error < 5.5


def test_stored_tiers_have_expected_sizes_and_means(spark, sample_dir):
    values = get_population_values(f"0 AS k, {WORD_COUNTS_SQL}", sample_dir)[0]
    tiers = records(estimates.stored_sample_tiers(spark, sample_dir))
    assert [row["one_in"] for row in tiers] == [1000, 100, 10, 1]
    for row in tiers:
        expected_size = len(values) / row["one_in"]
        assert row["population_size"] == len(values)
        assert row["sample_size"] == pytest.approx(
            expected_size, abs=4 * math.sqrt(expected_size)
        )
        assert_near_true_mean(row, values)
    assert list(tiers[-1].values())[2:] == pytest.approx(summarize_sample(values))

    smallest_eligible_tier = next(
        row
        for row in tiers
        if row["sample_size"] >= 30 and row["theoretical_tol"] <= 0.1
    )
    del smallest_eligible_tier["population_size"]
    assert records(estimates.approx_mean_from_tiers(spark, sample_dir)) == [
        pytest.approx(smallest_eligible_tier)
    ]


def test_approx_box_stats_have_bounded_rank_error_and_exact_whiskers(spark, data_dir):
    select_sql = """hour(event_time) AS k, avg_commit_wordcount AS x
        FROM push_words WHERE x IS NOT NULL"""
    values_by_hour = get_population_values(select_sql, data_dir)
    actual = collect_tuples(commits.approx_box_stats(spark, data_dir))
    assert len(actual) == len(values_by_hour)
    for hour, size, q1, median, q3, *whiskers_and_outliers in actual:
        values = values_by_hour[hour]
        assert size == len(values)
        for probability, quartile in ((0.25, q1), (0.5, median), (0.75, q3)):
            assert quartile in values
            assert bisect_left(values, quartile) <= (probability + 0.001) * size + 1
            assert bisect_right(values, quartile) >= (probability - 0.001) * size - 1
        inliers = [
            x for x in values if q1 - 1.5 * (q3 - q1) <= x <= q3 + 1.5 * (q3 - q1)
        ]
        assert whiskers_and_outliers == [inliers[0], inliers[-1], size - len(inliers)]


def test_approx_active_repos_is_exact_within_sketch_capacity(spark, data_dir):
    select_sql = """day, count(*) FILTER (age = 0), count(DISTINCT repository) FILTER (age = 0),
            count(DISTINCT login) FILTER (age = 0), count(DISTINCT repository),
            count(DISTINCT login)
        FROM (SELECT *, unnest(range(7))::INT AS age FROM activity WHERE event_time IS NOT NULL),
            (SELECT event_time::DATE + age AS day)
        GROUP BY day HAVING min(age) = 0 ORDER BY day"""
    assert sorted(
        collect_tuples(activity.approx_active_repos(spark, data_dir))
    ) == true_rows(select_sql, data_dir)


def test_approx_heavy_repos_is_exact_within_sketch_capacity(spark, data_dir):
    select_sql = """row_number() OVER (ORDER BY count(*) DESC, repository), repository, count(*)
        FROM activity WHERE repository IS NOT NULL GROUP BY repository ORDER BY 1 LIMIT 15"""
    assert sorted(
        collect_tuples(activity.approx_heavy_repos(spark, data_dir))
    ) == true_rows(select_sql, data_dir)
