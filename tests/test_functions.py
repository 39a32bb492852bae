import statistics
import sys
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, avg, lit, variance

from forgepulse.functions import draws, times, words
from forgepulse.functions.precision import achieved_tolerance, required_size
from tests.builders import make_dataframe
from tests.compare import collect_tuples


def evaluate(spark, expression, values, data_type="string"):
    df = make_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [
        result for (result,) in collect_tuples(df.select(expression.alias("result")))
    ]


def word_count(message):
    return words.mean_word_count(array(message))


def test_parse_event_time_accepts_only_iso_8601(spark):
    expected = {
        "2024-03-04T03:13:18Z": datetime(2024, 3, 4, 3, 13, 18),
        "2024-03-04T03:13:18": datetime(2024, 3, 4, 3, 13, 18),
        "  2024-03-04T03:13:18Z ": datetime(2024, 3, 4, 3, 13, 18),
        "2024-03-04T03:13:18+05:30": datetime(2024, 3, 3, 21, 43, 18),
        "2024-03-04T23:13:18-0700": datetime(2024, 3, 5, 6, 13, 18),
        "2024-03-04T03:13Z": datetime(2024, 3, 4, 3, 13),
        "2024-02-29T03:13:18.25Z": datetime(2024, 2, 29, 3, 13, 18, 250_000),
        "1969-12-31T23:59:59Z": datetime(1969, 12, 31, 23, 59, 59),
        "2024-02-30T10:00:00Z": None,
        "2024-13-45T25:61:00Z": None,
        "2024-03-04 03:13:18": None,
        "2024-03-04t03:13:18Z": None,
        "2024-03-04T03:13:18Z\n": None,
        "2024-03-04T03:13:18 CET": None,
        "2024-03-04": None,
        "2024": None,
        "now": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, times.parse_event_time("x"), expected) == list(
        expected.values()
    )


def test_time_functions_use_utc_before_and_after_epoch(spark):
    timestamp = times.parse_event_time("x")
    inputs = ["2024-03-04T23:59:59Z", "1969-12-31T23:59:59.5Z"]
    expected_hours = [datetime(2024, 3, 4, 23), datetime(1969, 12, 31, 23)]
    assert evaluate(spark, times.truncate_to_hour(timestamp), inputs) == expected_hours
    assert evaluate(spark, times.hour_of_day(timestamp), inputs) == [23, 23]
    assert evaluate(spark, times.utc_date(timestamp), inputs) == [
        date(2024, 3, 4),
        date(1969, 12, 31),
    ]


def test_parse_file_hour_accepts_only_hourly_file_names(spark):
    expected = {
        "2024-03-02-7.json.gz": datetime(2024, 3, 2, 7),
        "2024-03-02-23.json": datetime(2024, 3, 2, 23),
        "2024-03-02-24.json": None,
        "2024-02-30-1.json": None,
        "2024-03-02-7.json.gz.tmp": None,
        "notes.txt": None,
    }
    assert evaluate(spark, times.parse_file_hour("x"), expected) == list(
        expected.values()
    )


def test_word_count_edge_cases(spark):
    expected = {
        "": 1,
        " ": 1,
        "a b": 2,
        "a  b": 3,
        "a\nb": 1,
        "a\tb": 1,
        "a b\n\nc d": 3,
        " a b \n": 2,
        "\xa0 a \x85": 1,
        "\x1f a": 1,
        "\ufeff a \u200b": 3,
        "a" + " " * 60_000 + "b ": 60_001,
        None: None,
    }
    assert evaluate(spark, word_count("x"), expected) == list(expected.values())


def test_whitespace_characters_match_python_isspace():
    assert set(words.WHITE_SPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text(words.WHITE_SPACE + "      aé\u200b\U0001f600"),
        min_size=40,
        max_size=60,
    )
)
def test_word_count_matches_python_reference(spark, messages):
    expected = [message.strip().count(" ") + 1 for message in messages]
    assert evaluate(spark, word_count("x"), messages) == expected


def test_mean_word_count_handles_empty_arrays_and_nulls(spark):
    inputs = [["a b", "c"], [], None, ["a", None]]
    means = evaluate(spark, words.mean_word_count("x"), inputs, "array<string>")
    assert means == [1.5, 0.0, None, None]


def test_extract_terms_returns_unicode_letter_sequences(spark):
    inputs = [["Fix größe-1.2", None, "修正"], None]
    assert evaluate(spark, words.extract_terms("x"), inputs, "array<string>") == [
        ["fix", "größe", "修正"],
        [],
    ]


def test_precision_ignores_sign_and_is_undefined_for_zero_mean(spark):
    samples = [(2, 10.0, 2**0.5), (2, -10.0, 2**0.5), (2, 0.0, 1.0), (1, 5.0, None)]
    df = make_dataframe(spark, samples, "size long, mean double, std double")
    actual = collect_tuples(df.select(achieved_tolerance(), required_size(0.1)))
    assert actual == [pytest.approx((0.196, 7.6832))] * 2 + [(None, None)] * 2


def test_draws_are_uniform_and_independent(spark):
    row_hash = draws.seeded_row_hash(1, "id")
    columns = [
        draws.uniform(row_hash, 1),
        draws.uniform(row_hash, 2),
        draws.uniform(draws.seeded_row_hash(2, "id"), 1),
    ]
    first_draw, second_draw, reseeded_draw = zip(
        *collect_tuples(spark.range(20_000).select(columns))
    )
    assert 0 <= min(first_draw) and max(first_draw) < 1
    assert statistics.quantiles(first_draw, n=4) == pytest.approx(
        [0.25, 0.5, 0.75], abs=0.015
    )
    assert abs(statistics.correlation(first_draw, second_draw)) < 0.03
    assert abs(statistics.correlation(first_draw, reseeded_draw)) < 0.03


@pytest.mark.parametrize("mean", [1, 32, 5000])
def test_poisson_counts_have_equal_mean_and_variance(spark, mean):
    u1, u2 = (
        draws.uniform(draws.seeded_row_hash(1, "id"), draw_no) for draw_no in (1, 2)
    )
    count = (
        draws.unit_poisson(u1) if mean == 1 else draws.large_poisson(lit(mean), u1, u2)
    )
    counts = spark.range(100_000).select(count.alias("n"))
    sample_mean, sample_variance = counts.agg(avg("n"), variance("n")).first()
    assert sample_mean == pytest.approx(mean, abs=5 * (mean / 100_000) ** 0.5)
    assert sample_variance == pytest.approx(mean, rel=0.03)
