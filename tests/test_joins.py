import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from forgepulse.operators import joins
from forgepulse.session import get_conf_bytes, temporary_settings
from tests.builders import make_dataframe
from tests.compare import assert_rows, collect_tuples

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and all other keys are unique."""
    join_key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    return spark.range(6000, numPartitions=4).withColumn("key", join_key)


def test_null_keys_match_each_other_but_not_empty_strings(spark):
    left_df = make_dataframe(spark, [(None, 1), ("", 2)], "key string, a long")
    right_df = make_dataframe(spark, [(None, 3)], "key string, b long")
    assert_rows(
        joins.null_safe_join(left_df, right_df, ["key"], "left"),
        [(None, 1, 3), ("", 2, None)],
    )
    assert_rows(
        joins.null_safe_join(left_df, right_df, ["key"], "left_anti"), [("", 2)]
    )


def test_join_without_keys_adds_summary_to_every_row(spark):
    df = spark.range(2)
    summary_df = make_dataframe(spark, [(7,)], "total long")
    assert_rows(joins.null_safe_join(df, summary_df, []), [(0, 7), (1, 7)])
    assert_rows(
        joins.null_safe_join(df, summary_df.limit(0), [], "left"),
        [(0, None), (1, None)],
    )
    assert_rows(joins.null_safe_join(df, summary_df.limit(0), []), [])


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_skew_safe_lookup_matches_join_and_keeps_hot_key_distributed(skewed):
    key_counts_df = skewed.groupBy("key").count().checkpoint()
    assert_rows(joins.get_hot_keys(key_counts_df, "count"), [(-1, 2000)])

    result_df = joins.skew_safe_lookup(
        skewed, key_counts_df, "key", "count", harmless_rows=100
    )
    rows_with_partition_id = collect_tuples(
        result_df.withColumn("task", spark_partition_id())
    )
    assert_rows(
        skewed.join(key_counts_df, "key"), [row[:-1] for row in rows_with_partition_id]
    )
    assert (
        len(
            {
                partition_id
                for key, _, _, partition_id in rows_with_partition_id
                if key == -1
            }
        )
        == 4
    )


@pytest.mark.parametrize(
    ("setting", "size", "fits"),
    [("10MB", 10 * 2**20, True), ("2m", 2**21, False), ("-1", -1, False)],
)
def test_fits_broadcast_respects_session_threshold(spark, setting, size, fits):
    with temporary_settings(spark, {BROADCAST_THRESHOLD_KEY: setting}):
        assert get_conf_bytes(spark, BROADCAST_THRESHOLD_KEY) == size
        assert joins.fits_broadcast(spark.range(200_000)) == fits
        assert joins.fits_broadcast(spark.range(24))
