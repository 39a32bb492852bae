import pytest

from forgepulse.llm import sieve
from tests.compare import assert_rows
from tests.llm.corpora import table


@pytest.mark.parametrize(
    ("max_words", "most_doubtful"), [(sieve.MAX_WORDS, 400), (1, 2_001)]
)
def test_bloom_anti_join_is_exact_even_when_filter_is_saturated(
    spark, monkeypatch, max_words, most_doubtful
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    df = table(spark, "id long", [(None,), *[(id,) for id in range(2_000)]])
    excluded_keys = df.where("id IS NULL OR id % 10 = 0")
    assert (
        201
        <= sieve.split_by_bloom_filter(df, excluded_keys, "id")[0].count()
        <= most_doubtful
    )
    assert_rows(
        sieve.bloom_anti_join(df, excluded_keys),
        [(id,) for id in range(2_000) if id % 10],
    )
