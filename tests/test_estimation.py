"""Compare the Spark estimators against a pure-Python reference using the same random numbers."""

import math
import random
import statistics
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, upper, when, xxhash64

from forgepulse.errors import MissingColumnError
from forgepulse.estimation import panels, tolerance
from forgepulse.estimation.coverage import estimate_coverage
from forgepulse.estimation.iterative import (
    estimate_mean_iteratively,
    get_iterative_sample_rows,
)
from forgepulse.estimation.population import Population, Sampler
from forgepulse.estimation.requests import Source, process_requests
from forgepulse.estimation.sampling import PROBABILITY_COL, draw_by_group
from forgepulse.schema import ESTIMATE_REQUEST_SCHEMA
from tests import plain_estimator as plain
from tests.builders import make_dataframe
from tests.compare import assert_rows, records, collect_tuples

EDGE_CASE_GROUPS = {
    "no values": [None, None],
    "single": [3.0, None],
    "constant": [2.0] * 100,
    "zeros": [0.0] * 50,
    "mean zero": [-1.0, 1.0],
    "negative": [-1.0, -19.0],
    None: [10.0, 10.0, 11.0, 11.0],
}


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    groups = {
        f"g{n}": [rng.expovariate(1) for _ in range(20 + 12 * n)] for n in range(25)
    }
    pairs = [
        (group, value)
        for group, values in (groups | EDGE_CASE_GROUPS).items()
        for value in values
    ]
    rows_with_ids = [(row_id, *pair) for row_id, pair in enumerate(pairs)]
    return make_dataframe(
        spark, rows_with_ids, "id long, kind string, value double"
    ).checkpoint()


@pytest.fixture(scope="module")
def groups(rows):
    return plain.group_rows(rows, "value", ["id"], by="kind")


@pytest.fixture(scope="module")
def everything(rows):
    return plain.group_rows(rows, "value", ["id"])[0]


@pytest.fixture
def by_kind(rows):
    return Population(rows, "value", {"kind": "kind"}, ["id"])


@pytest.fixture(scope="module")
def whole(rows):
    return Population(rows, "value", row_key=["id"])


def assert_shared_fields_match(actual: dict, expected: dict) -> None:
    shared_fields = actual.keys() & expected.keys()
    assert len(shared_fields) >= 8
    assert {name: actual[name] for name in shared_fields} == pytest.approx(
        {name: expected[name] for name in shared_fields}
    )


@pytest.mark.parametrize("many_groups", [False, True])
def test_grouped_estimates_match_reference(request, by_kind, groups, many_groups):
    if many_groups:
        request.getfixturevalue("nothing_fits_a_broadcast")
    estimates = {
        row["kind"]: row for row in records(tolerance.estimate_mean(by_kind, 0.25, 30))
    }
    assert estimates.keys() == groups.keys()
    for kind, group in groups.items():
        assert_shared_fields_match(estimates[kind], plain.estimate(group, 0.25, 30))
    outcomes = {row["outcome"] for row in estimates.values()}
    assert outcomes == {"pilot", "resample", "exact_size", "exact_miss"}


def test_audit_mean_handles_edge_case_groups(by_kind):
    audit = tolerance.audit_mean(by_kind, 0.1, pilot_size=100).where(
        "kind IS NULL OR kind NOT LIKE 'g%'"
    )
    columns = [
        "kind",
        "outcome",
        "sample_mean",
        "error",
        "sample_fraction",
        "theoretical_tol",
    ]
    expected = [
        ("no values", "exact_size", None, None, None, 0.0),
        ("single", "exact_size", 3.0, 0.0, 1.0, 0.0),
        ("constant", "pilot", 2.0, 0.0, 1.0, 0.0),
        ("zeros", "exact_size", 0.0, None, 1.0, 0.0),
        ("mean zero", "exact_size", 0.0, None, 1.0, 0.0),
        ("negative", "exact_size", -10.0, 0.0, 1.0, 0.0),
        (None, "pilot", 10.5, 0.0, 1.0, 0.05389),
    ]
    assert_rows(audit.select(columns), expected)


@pytest.mark.parametrize(
    ("target", "pilot_size"), [(0.9, 60), (0.1, 60), (0.001, 60), (0, 60), (0.2, 1)]
)
def test_ungrouped_estimate_matches_reference(whole, everything, target, pilot_size):
    (actual,) = records(tolerance.estimate_mean(whole, target, pilot_size))
    assert_shared_fields_match(actual, plain.estimate(everything, target, pilot_size))


def test_use_all_data_returns_exact_mean(whole, everything):
    (actual,) = records(tolerance.estimate_mean(whole, 0.5, use_all_data=True))
    assert_shared_fields_match(actual, plain.estimate(everything, 0, 60))


def test_empty_table_returns_one_exact_row_and_empty_sample(rows):
    empty_population = Population(rows.limit(0), "value", row_key=["id"])
    (actual,) = records(tolerance.estimate_mean(empty_population))
    assert_shared_fields_match(actual, plain.estimate([], 0.2, 60))
    assert tolerance.rows_used(empty_population).isEmpty()


def test_samples_depend_on_seed_but_not_on_partitioning(rows, whole):
    expected = collect_tuples(tolerance.estimate_mean(whole, 0.5))
    assert_rows(
        tolerance.estimate_mean(
            Population(rows.repartition(7), "value", row_key=["id"]), 0.5
        ),
        expected,
    )
    reseeded = tolerance.estimate_mean(
        Population(rows, "value", row_key=["id"], seed=1), 0.5
    )
    assert reseeded.first()["sample_mean"] != pytest.approx(expected[0][0])


def test_duplicate_rows_without_key_are_sampled_independently(spark):
    duplicates = spark.range(5000).select(lit(2).alias("value"))
    actual = tolerance.estimate_mean(
        Population(duplicates, "value"), pilot_size=100
    ).first()
    assert actual["outcome"] == "pilot"
    assert 50 < actual["sample_size"] < 150


@pytest.mark.parametrize(("reserve_size", "scans_again"), [(1_000, False), (100, True)])
def test_rescans_only_when_sample_exceeds_reserve_size(
    whole, everything, monkeypatch, reserve_size, scans_again
):
    baseline = collect_tuples(estimate_mean_iteratively(whole, 0.1))
    monkeypatch.setattr("forgepulse.estimation.population.RESERVE_SIZE", reserve_size)
    with patch.object(
        Population, "draw", autospec=True, side_effect=Population.draw
    ) as scan_spy:
        (actual,) = records(tolerance.estimate_mean(whole, 0.1))
    assert scan_spy.called == scans_again
    assert_shared_fields_match(actual, plain.estimate(everything, 0.1, 60))
    assert_rows(estimate_mean_iteratively(whole, 0.1), baseline)


def test_high_cardinality_groups_are_not_reshuffled_per_draw(
    by_kind, nothing_fits_a_broadcast
):
    probabilities = by_kind.totals.select("kind", lit(0.5).alias(PROBABILITY_COL))
    with Sampler(by_kind, draws=2) as sampler:
        for draw_no in (1, 2):
            plan = (
                sampler.draw(probabilities, draw_no)
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )
            plan_above_scan, cache_scan, _ = plan.partition("InMemoryTableScan")
            assert (
                cache_scan
                and "Join" in plan_above_scan
                and "Exchange" not in plan_above_scan
            )


def test_rows_used_reproduce_each_estimate(by_kind, groups):
    sampled_rows = records(tolerance.rows_used(by_kind, 0.25, 30))
    assert len({row["id"] for row in sampled_rows}) == len(sampled_rows)
    for kind, group in groups.items():
        expected = plain.estimate(group, 0.25, 30)
        group_sample_rows = [row for row in sampled_rows if row["kind"] == kind]
        sample = plain.summarize_sample([row["value"] for row in group_sample_rows])
        assert sample.size == expected["sample_size"]
        assert sample.mean == pytest.approx(expected["sample_mean"])
        for row in group_sample_rows:
            assert (row["outcome"], row["sample_size"]) == (
                expected["outcome"],
                sample.size,
            )


def test_each_sweep_step_matches_single_estimate(whole, everything):
    sweep = records(tolerance.sweep_tolerances(whole, steps=100))
    assert sorted(row["step"] for row in sweep) == list(range(101))
    for row in sweep:
        assert_shared_fields_match(
            row, plain.estimate(everything, row["step"] / 100, 30)
        )


def test_all_groups_and_tolerances_share_two_draws(by_kind, groups):
    with (
        patch.object(
            Sampler, "draw", autospec=True, side_effect=Sampler.draw
        ) as draw_spy,
        patch(
            "forgepulse.estimation.population.draw_by_group", wraps=draw_by_group
        ) as scan_spy,
    ):
        sweep = records(tolerance.sweep_tolerances(by_kind, steps=10))
    assert (draw_spy.call_count, scan_spy.call_count, len(sweep)) == (
        2,
        0,
        11 * len(groups),
    )
    for row in sweep:
        assert_shared_fields_match(
            row, plain.estimate(groups[row["kind"]], row["step"] / 10, 30)
        )


@pytest.mark.parametrize("max_draws", [2, 10])
def test_grouped_iterative_estimates_match_reference(by_kind, groups, max_draws):
    actual = records(
        estimate_mean_iteratively(by_kind, 0.25, first_size=10, max_draws=max_draws)
    )
    assert len(actual) == len(groups)
    for row in actual:
        samples = plain.estimate_iteratively(groups[row["kind"]], 0.25, 10, max_draws)
        previous_sample = (
            samples[-2] if len(samples) > 1 else plain.Sample(None, None, None)
        )
        assert row["sample_sizes"] == [sample.size for sample in samples]
        assert row["rounds"] == len(samples)
        final_sample = row["sample_size"], row["sample_mean"], row["theoretical_tol"]
        assert final_sample == pytest.approx(samples[-1])
        assert row["previous_size"] == previous_sample.size
        assert row["previous_tol"] == pytest.approx(previous_sample.tol)
        assert row["used_all_data"] == (row["sample_size"] == len(groups[row["kind"]]))
    assert max(row["rounds"] for row in actual) >= min(max_draws, 3)


def test_get_iterative_sample_rows_returns_final_sample(whole, everything):
    samples = plain.estimate_iteratively(everything, 0.2, 10, 10)
    sampled_rows = records(get_iterative_sample_rows(whole, 0.2, first_size=10))
    assert len(samples) > 1 and list(sampled_rows[0]) == ["id", "kind", "value"]
    assert plain.summarize_sample(
        [row["value"] for row in sampled_rows]
    ) == pytest.approx(samples[-1])


def test_process_requests_validates_and_applies_per_request_settings(spark, rows):
    cases = [
        (("t", "value", 0.1, None, None), (0.1, 60)),
        (("t", "value", 0.1, 60, False), (0.1, 60)),
        (("t", "value", 0.3, 200, False), (0.3, 200)),
        (("t", "value", 1.0, 1, False), (1.0, 1)),
        (("t", "value", 0.3, 5_000_000_000, False), (0.3, 5_000_000_000)),
        (("t", "value", 0.3, 30, True), (0, 30)),
        (("t", "value", -0.0, 30, False), (0, 30)),
        (("empty", "value", 0.2, 30, False), (0.2, 30)),
        (("t", "Value", 7.0, 0, False), "bad_column"),
        ((None, None, 0.1, 30, False), "bad_column"),
        (("t", "value", None, 0, False), "bad_tolerance"),
        (("t", "value", math.nan, 30, False), "bad_tolerance"),
        (("t", "value", 1.5, 30, True), "bad_tolerance"),
        (("t", "value", 0.1, 0, True), "bad_pilot"),
    ]
    requests = [(request_id, *request) for request_id, (request, _) in enumerate(cases)]
    sources = {
        "t": Source(rows, "value", ["id"]),
        "empty": Source(rows.limit(0), "value", ["id"]),
    }
    results = process_requests(
        spark.createDataFrame(requests, ESTIMATE_REQUEST_SCHEMA), sources
    )
    values = {"t": plain.group_rows(rows, "value", [xxhash64("id")])[0], "empty": []}
    sorted_results = records(results.orderBy("request_id"))
    for result, (request, expected) in zip(sorted_results, cases, strict=True):
        if isinstance(expected, str):
            assert list(result.values())[1:] == [expected] + [None] * 8
        else:
            assert result["status"] == "ok"
            assert_shared_fields_match(
                result, plain.estimate(values[request[0]], *expected)
            )


def test_about_95_percent_of_estimates_are_within_reported_tolerance(spark):
    values = spark.range(400_000).select(
        "id", (F.abs(F.hash("id") % 1000) + 1).alias("value")
    )
    population = Population(values, "value", {"trial": col("id") % 400}, ["id"])
    audits = records(tolerance.audit_mean(population, 0.5, pilot_size=60))
    coverage = statistics.fmean(
        row["error"] <= row["theoretical_tol"] for row in audits
    )
    assert {row["outcome"] for row in audits} == {"pilot"}
    assert 0.91 < coverage < 0.99


def test_coverage_detects_outliers_missed_by_pilot_samples(spark):
    skewed = spark.range(100_000).withColumn(
        "x", when(col("id") % 200 == 0, 500).otherwise(1)
    )
    by_outcome = {
        row["outcome"]: row
        for row in records(estimate_coverage(skewed, "x", ["id"], trials=50))
    }
    assert sum(row["trials"] for row in by_outcome.values()) == 50
    assert (
        by_outcome["pilot"]["trials"] > 35 and by_outcome["pilot"]["within_target"] == 0
    )
    assert by_outcome["exact_size"]["within_claim"] == 1


def test_accuracy_panel_unpivots_to_metric_rows(whole):
    panel = panels.accuracy_panel(whole, 0.5)
    metrics = panel.first()
    assert metrics["abs_error"] == metrics["error"] * metrics["population_mean"] > 0
    assert_rows(
        panels.unpivot_metrics(panel),
        [(name, metrics[name]) for name in panels.PANEL_METRICS],
    )


def test_estimates_external_wordcount_table_without_ids(spark, table):
    averages = spark.range(3000).select(
        (col("id") % 15 + 0.5).alias("avg_commit_wordcount")
    )
    averages.write.parquet(table.location)
    actual = panels.accuracy_panel(panels.wordcount_population(table), 0.5).first()
    assert (actual["population_mean"], actual["outcome"]) == (7.5, "pilot")


def test_invalid_arguments_are_rejected(rows, whole):
    for value_col, group_by in (("absent", None), ("value", {"kind": upper("absent")})):
        with pytest.raises(MissingColumnError):
            Population(rows, value_col, group_by)
    with pytest.raises(TypeError):
        Population(rows, "kind")
    cases = [
        (tolerance.estimate_mean, -0.1),
        (tolerance.estimate_mean, math.nan),
        (panels.accuracy_panel, 1.5),
        (estimate_mean_iteratively, 0),
        (estimate_mean_iteratively, 1),
    ]
    for estimator, target in cases:
        with pytest.raises(ValueError, match="tolerance"):
            estimator(whole, target)
    with pytest.raises(ValueError, match="pilot"):
        tolerance.estimate_mean(whole, pilot_size=0)
