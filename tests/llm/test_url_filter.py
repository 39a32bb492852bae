import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from forgepulse.llm.bloom_cascade import build_cascade
from forgepulse.llm.queries import URL_RULES
from forgepulse.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    create_rules_df,
)
from tests.compare import collect_tuples
from tests.llm.corpora import table, with_conflicting_columns

# All URLs in this file are synthetic test data.
URL_CASES = {
    "http://a.net/": ("a.net", "/", "net/", BLOCK),
    "http://net/x?y": ("net", "/x", "net/", BLOCK),
    "http://a.net": ("a.net", "", None, ALLOW),
    "http://a.net?to=/en/": ("a.net", "", None, ALLOW),
    "http://internet/": ("internet", "/", None, ALLOW),
    "HTTP://WWW.Example.NET/en/1#top": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/EN/1": ("example.net", "/EN/1", "net/", BLOCK),
    "http://anexample.net/en/": ("anexample.net", "/en/", "net/", BLOCK),
    "http://example.com/de": ("example.com", "/de", None, ALLOW),
    "http://É.example.com/de/\n": ("É.example.com", "/de/\n", "example.com/de/", BLOCK),
    "x://a.org/fr/http://b.net/": ("a.org", "/fr/http://b.net/", "org/fr/", ALLOW),
    "http://a.net:80/": ("a.net:80", "/", None, ALLOW),
    "http://" + "a." * 50_000 + "net/": ("a." * 50_000 + "net", "/", "net/", BLOCK),
    "a.net/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def make_pages_df(spark, urls):
    return table(spark, "url string", [(url,) for url in urls])


def test_classifies_urls_with_duplicate_rows_and_conflicting_columns(spark):
    pages = with_conflicting_columns(
        make_pages_df(spark, [*URL_CASES, *URL_CASES]), "host", "rule", "verdict", "key"
    )
    classified = classify_urls(pages, create_rules_df(spark, URL_RULES))
    actual = Counter(
        collect_tuples(
            classified.select("url", "host", "path", "rule", "verdict", "key")
        )
    )
    assert actual == {
        (url, *expected, "mine"): 2 for url, expected in URL_CASES.items()
    }
    assert "Join" not in classified._jdf.queryExecution().executedPlan().toString()


def test_classification_matches_brute_force_despite_bloom_false_positives(spark):
    rng = random.Random(4)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))

    def generate_path():
        return "".join(rng.choices(["/a", "/b", "/"], k=rng.randint(0, 3)))

    rules = [
        UrlRule(rng.choice([ALLOW, BLOCK]), generate_host(), generate_path())
        for _ in range(120)
    ]
    expected = {}
    for host, path in ((generate_host(), generate_path()) for _ in range(1_500)):
        matching_rules = [
            (
                len(rule.host + rule.path),
                len(rule.host),
                rule.verdict,
                rule.host + rule.path,
            )
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        expected[f"http://{host}{path}"] = max(
            matching_rules, default=(0, 0, BLOCK, None)
        )[2:]
    rules_df = table(spark, "verdict string, host string, path string", rules)
    classified = classify_urls(
        make_pages_df(spark, expected), rules_df, default=BLOCK, first_hashes=1
    )
    actual = collect_tuples(classified.select("url", "verdict", "rule"))
    assert {url: (verdict, rule) for url, verdict, rule in actual} == expected


def test_cascade_eliminates_first_filter_false_positives(spark):
    universe = spark.range(20_000).select("id", col("id").cast("string").alias("key"))
    cascade = build_cascade(universe.where("id % 10 = 0"), universe, first_hashes=2)
    assert len(cascade.filters) > 2
    assert universe.where(cascade.filters[0].might_contain(col("key"))).count() > 4_000
    members = collect_tuples(universe.where(cascade.contains(col("key"))).select("id"))
    assert sorted(members) == [(id,) for id in range(0, 20_000, 10)]
    with pytest.raises(ValueError, match="max_bytes"):
        build_cascade(universe, universe, max_bytes=100)


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    assert classify_urls(
        make_pages_df(spark, []), create_rules_df(spark, URL_RULES)
    ).isEmpty()
    pages = make_pages_df(spark, ["http://a.net/"])
    classified = classify_urls(pages, create_rules_df(spark, []))
    assert collect_tuples(classified.select("rule", "verdict")) == [(None, ALLOW)]
    with pytest.raises(ValueError, match="Not a URL rule"):
        classify_urls(pages, create_rules_df(spark, [UrlRule("maybe", "net")]))
