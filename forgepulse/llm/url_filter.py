"""Apply URL blocklists and allowlists to pages without a join.

A rule consists of a host and a path prefix. It matches URLs on that host or its subdomains whose
path starts with the prefix. Each URL therefore has only a few candidate keys, each made of a host
suffix and a path prefix. A Bloom filter cascade is built with the candidate keys of all pages as
its universe, so it can test during the scan which keys are rules, with no false positives.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substring,
    substring_index,
    translate,
)

from forgepulse.llm.bloom_cascade import (
    FIRST_LEVEL_HASHES,
    MAX_FILTER_BYTES,
    build_cascade,
)

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a host and an optional path prefix starting with ``/``."""

    verdict: str
    host: str
    path: str = ""


def create_rules_df(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Convert a small list of rules to the DataFrame that ``classify_urls`` expects."""
    rows = array(*[struct(*map(lit, rule)) for rule in rules])
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    first_hashes: int = FIRST_LEVEL_HASHES,
    max_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and the ``verdict``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path runs from there to a ``?`` or ``#``. The longest matching rule takes precedence; ties
    go to the longer host, then to ``block``. If no rule matches, ``rule`` is null and the verdict
    is ``default``. ``pages`` is scanned twice and must return the same rows both times.

    A URL that is null or lacks ``://`` has an empty host and path. Every row is classified,
    including duplicates. Input columns are preserved, unless one of the four new columns has the
    same name. Rules without a host are ignored, and a rule without a path matches every path.
    """
    rules = _validate_rules(rules)
    # Collects one row per distinct (host label count, path length), regardless of the rule count.
    rule_shapes = (
        rules.select(size(split("host", r"\.")), length("path")).distinct().collect()
    )

    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _ascii_lower(host), "path": path})
    candidates = _candidate_rules(rule_shapes)

    cascade = build_cascade(
        rules.select(_rule_key(col("verdict"), concat("host", "path")).alias("key")),
        parsed.select(inline(candidates)).select(
            _rule_key(col("verdict"), col("rule")).alias("key")
        ),
        first_hashes,
        max_bytes,
    )
    matching_rules = F.filter(
        candidates, lambda x: cascade.contains(_rule_key(x["verdict"], x["rule"]))
    )
    return parsed.withColumn("rule", array_max(matching_rules)).withColumns(
        {"rule": col("rule.rule"), "verdict": coalesce("rule.verdict", lit(default))}
    )


def _validate_rules(rules: DataFrame) -> DataFrame:
    rules = rules.where(col("host") != "").select(
        "verdict",
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK)
        & ~col("host").contains("/")
        & substring("path", 1, 1).isin("", "/")
    )
    if invalid_rule := rules.where(~coalesce(is_valid, lit(False))).first():
        raise ValueError(f"Not a URL rule: {invalid_rule.asDict()}")
    return rules


def _candidate_rules(rule_shapes: Iterable[tuple[int, int]]) -> Column:
    """Build the candidate rules for the row's host and path, as structs that sort by precedence."""
    candidates = []
    for n_labels, path_length in rule_shapes:
        domain = substring_index("host", ".", -n_labels)
        rule = concat(domain, substring("path", 1, path_length))
        candidates += [
            struct(length(rule), length(domain), lit(verdict), rule)
            for verdict in (ALLOW, BLOCK)
        ]
    fields = "length: int, host_length: int, verdict: string, rule: string"
    return array(*candidates).cast(f"array<struct<{fields}>>")


def _rule_key(verdict: Column, rule: Column) -> Column:
    return concat_ws(" ", verdict, rule)


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())
