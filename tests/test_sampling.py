"""Tests for sampling, sketches and order statistics on synthetic data."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    length,
    lit,
    nullif,
    sin,
    sqrt,
    struct,
    when,
)

from forgepulse.estimation import sampling, tiers
from forgepulse.estimation.bootstrap import bootstrap_means
from forgepulse.estimation.stratified import stratified_mean
from forgepulse.functions.precision import moments
from forgepulse.operators import sketches, statistics
from forgepulse.operators.ordering import with_running_total
from forgepulse.session import temporary_settings
from tests.builders import iso_timestamp, make_dataframe
from tests.compare import assert_rows, collect_tuples


@pytest.fixture
def several_ranges(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def make_named_events(df, name_col):
    name_string_col = name_col.cast("string")
    return df.select(
        struct(name_string_col.alias("name")).alias("repo"),
        struct(name_string_col.alias("login")).alias("actor"),
        lit(iso_timestamp("12:00")).alias("created_at"),
    )


def test_sample_is_deterministic_regardless_of_partitioning(spark):
    df = spark.range(10_000)
    sampled_rows = collect_tuples(sampling.sample_to_size(df, 200, ["id"]))
    assert 150 < len(sampled_rows) < 250
    assert_rows(sampling.sample_to_size(df.repartition(9), 200, ["id"]), sampled_rows)
    assert (
        len(
            set(collect_tuples(sampling.sample_to_size(df, 200, ["id"], seed=1)))
            & set(sampled_rows)
        )
        < 20
    )


def test_rows_without_a_key_can_be_sampled(spark):
    assert (
        150
        < sampling.sample_to_size(spark.range(10_000).select(lit(1)), 200).count()
        < 250
    )


@pytest.mark.parametrize("size", [0, 5])
def test_sample_returns_all_rows_when_input_is_within_target_size(spark, size):
    assert sampling.sample_to_size(spark.range(size), 5, ["id"]).count() == size


def test_stratified_sample_is_identical_with_and_without_broadcast(spark, request):
    df = spark.range(3000).withColumn("kind", nullif(length(F.bin("id")), lit(11)))
    expected = collect_tuples(sampling.stratified_sample(df, ["kind"], 20, ["id"]))
    assert len({kind for _, kind, _, _ in expected}) == 12
    request.getfixturevalue("nothing_fits_a_broadcast")
    assert_rows(sampling.stratified_sample(df, ["kind"], 20, ["id"]), expected)


def test_stratified_mean_of_small_strata_is_exact(spark):
    df = make_dataframe(
        spark,
        [(1, "a", 1), (2, "a", 3), (3, None, 8), (4, "b", None)],
        "id long, s string, x long",
    )
    assert_rows(stratified_mean(df, "x", "s", ["id"]), [(2, 3, 4.0, 3, 4.0, 2 / 3)])
    assert_rows(
        stratified_mean(df.limit(0), "x", "s", ["id"]), [(0, 0, None, 0, None, None)]
    )


def test_tiers_are_nested(spark, table):
    tiers.write_tiers(table, spark.range(20_000), ["id"])
    thousandth_tier, hundredth_tier, tenth_tier, full_tier = (
        set(collect_tuples(tiers.read_tier(table, tier))) for tier in tiers.TIERS
    )
    assert set() < thousandth_tier < hundredth_tier < tenth_tier < full_tier
    assert len(full_tier) == 20_000
    assert (
        tiers.estimate_from_tiers(table, "id", tolerance=0).first()["sample_mean"]
        == 9999.5
    )


def test_bootstrap_interval_has_zero_width_for_single_and_constant_values(spark):
    df = make_dataframe(
        spark,
        [(None, 7), ("none", None), *[("constant", 2)] * 50],
        "kind string, x long",
    )
    expected = [(None, 1, 7.0, 0.0, 7.0, 7.0), ("constant", 50, 2.0, 0.0, 2.0, 2.0)]
    assert_rows(bootstrap_means(df, "x", ["kind"]), expected)


@pytest.mark.usefixtures("several_ranges")
def test_running_total_spans_range_partitions_and_resets_per_group(spark):
    df = spark.range(1000).withColumn("kind", when(col("id") < 100, "few"))
    result_df = with_running_total(df, "position", lit(1), ["kind"], [desc("id")])
    expected = [
        (row_id, "few", 100 - row_id) if row_id < 100 else (row_id, None, 1000 - row_id)
        for row_id in range(1000)
    ]
    assert_rows(result_df, expected)


@pytest.mark.usefixtures("several_ranges")
@pytest.mark.parametrize("groups", [["kind"], []])
def test_box_stats_match_numpy(spark, groups):
    rng = random.Random(2)
    values_by_kind = {"wide": [rng.lognormvariate(0, 1) for _ in range(1002)]}
    if groups:
        values_by_kind |= {
            "single": [4.0],
            "pair": [-1.0, 2.0],
            None: [1.0] * 9 + [2.0, 30.0],
        }
    expected = []
    for kind, values in values_by_kind.items():
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
        inliers = [
            x for x in values if q1 - 1.5 * (q3 - q1) <= x <= q3 + 1.5 * (q3 - q1)
        ]
        stats = (
            len(values),
            q1,
            median,
            q3,
            min(inliers),
            max(inliers),
            len(values) - len(inliers),
        )
        expected.append((kind, *stats) if groups else stats)
    df = make_dataframe(
        spark,
        [(kind, x) for kind in values_by_kind for x in [*values_by_kind[kind], None]],
        "kind string, x double",
    )
    assert_rows(statistics.box_stats(df, "x", groups), expected)


def test_pooled_moments_match_direct_aggregation(spark):
    df = spark.range(200).select(
        (col("id") == 0).alias("alone"), sin("id").alias("x"), "id"
    )
    partial_moments_df = df.groupBy("alone", length(F.bin("id"))).agg(*moments("x"))
    assert_rows(
        statistics.pool_moments(partial_moments_df, ["alone"]),
        collect_tuples(df.groupBy("alone").agg(*moments("x"))),
    )


def test_active_counts_stay_accurate_above_sketch_capacity_and_ignore_duplicates(spark):
    events_df = make_named_events(spark.range(200_000), col("id"))
    ((day, event_count, *estimates),) = collect_tuples(
        sketches.approx_active_counts(events_df)
    )
    assert (day, event_count) == (date(2024, 3, 4), 200_000)
    assert estimates == pytest.approx([200_000] * 4, rel=0.02)
    counts_with_duplicates_df = sketches.approx_active_counts(
        events_df.union(events_df).repartition(3)
    )
    assert collect_tuples(counts_with_duplicates_df) == [(day, 400_000, *estimates)]


def test_heavy_hitters_stay_within_error_bound_above_sketch_capacity(spark):
    name_col = when(col("id") % 3 == 0, -floor(sqrt(col("id") % 400))).otherwise(
        col("id")
    )
    events_df = make_named_events(spark.range(300_000), name_col)
    exact_counts = Counter(
        name for (name,) in collect_tuples(events_df.select("repo.name"))
    )
    tolerance = 0.001 * exact_counts.total()
    estimated_counts = {
        name: count
        for _, name, count in collect_tuples(
            sketches.approx_heavy_repos(events_df, error=0.001)
        )
    }
    assert estimated_counts == pytest.approx(
        dict(exact_counts.most_common(15)), abs=tolerance
    )


def test_heavy_hitters_return_full_top_n_for_uniform_counts(spark):
    result_df = sketches.approx_heavy_repos(
        make_named_events(spark.range(50_000), col("id")), error=0.1
    )
    assert [(position, count) for position, _, count in collect_tuples(result_df)] == [
        (n, 1) for n in range(1, 16)
    ]
