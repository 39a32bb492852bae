"""Document quality filters with adaptive thresholds per language and source.

Compound-heavy languages have longer words and code forums have more symbols, so global thresholds
are too strict for some texts and too lax for others. Each signal is summarised by a mergeable
quantile sketch per language and source, and a document is rejected when it falls far outside its
group's interquartile range (IQR). Unlike a percentile cutoff, this leaves a clean group intact.

Everything runs in the JVM, and only the per-task sketches are shuffled by group.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    map_from_entries,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from forgepulse.llm import quantile_sketch
from forgepulse.llm.corpus import WORD_PATTERN, let, text_or_empty, words
from forgepulse.llm.runtime import CheckpointFn, steps
from forgepulse.llm.sieve import bloom_anti_join
from forgepulse.operators.joins import broadcast_if_small, null_safe_join
from forgepulse.sources.scratch import stage

GROUP_COLUMNS = ["lang", "source"]
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WIDTH = 3


class QualitySignal(NamedTuple):
    """A quality metric defined as the ratio of two count columns.

    ``least_spread`` is a lower bound on the IQR. Most documents have no symbols or repeats at all,
    so without it a single occurrence would be flagged as an outlier.
    """

    name: str
    count: str
    per: str
    least_spread: float
    may_be_too_low: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a document with no words."""
        return try_divide(self.count, self.per)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.75, may_be_too_low=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.03),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.17),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.15),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the quality filter.

    The base rule rejects documents with fewer than ``min_words`` words or more than
    ``max_repeat_percent`` percent repeated words. The remaining documents determine the outlier
    thresholds: ``reach`` times the IQR beyond each signal's quartiles. A group with fewer than
    ``min_group`` such documents falls back to its language's thresholds, or to the corpus-wide
    thresholds if the language is also too small.
    """

    signals: tuple[QualitySignal, ...] = SIGNALS
    min_words: int = 50
    max_repeat_percent: int = 50
    reach: float = 3.0
    min_group: int = 100


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the counts and quality check results for each row of ``docs``.

    ``base_failed`` flags base rule failures, ``outliers`` lists the signals outside the group's
    thresholds, and ``kept`` is true if both checks pass. Thresholds are inclusive.

    Null text is treated as empty and fails the base rule. A null language or source is a regular
    grouping value. Duplicate rows are each counted and evaluated, ids are passed through, and other
    columns are ignored. Empty input produces empty output.
    """
    with steps(docs.sparkSession) as checkpoint:
        return stage(_apply_quality_rules(docs, rules, checkpoint).drop("_content"))


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged."""
    with steps(docs.sparkSession) as checkpoint:
        failed = _apply_quality_rules(docs, rules, checkpoint).where(~col("kept"))
        rejected_keys = stage(failed.select("_content", "doc_id").distinct())
    keyed_docs = docs.select("doc_id", _content(), struct("*").alias("row"))
    return bloom_anti_join(keyed_docs, rejected_keys).select("row.*")


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, checkpoint: CheckpointFn
) -> DataFrame:
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    doc_stats = checkpoint(
        docs.select("doc_id", _content(), *GROUP_COLUMNS, _counts(text_or_empty()))
    )
    doc_stats = doc_stats.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | too_repetitive
    )
    thresholds = broadcast_if_small(
        checkpoint(_compute_thresholds(doc_stats, rules, checkpoint))
    )
    outlier_exprs = [
        when(
            ~signal.value().between(col(signal.name)["low"], col(signal.name)["high"]),
            signal.name,
        )
        for signal in rules.signals
    ]
    outliers = array_compact(array(*outlier_exprs)).cast("array<string>")
    return null_safe_join(doc_stats, thresholds, GROUP_COLUMNS, "left").select(
        *doc_stats.columns,
        outliers.alias("outliers"),
        (~col("base_failed") & (size(outliers) == 0)).alias("kept"),
    )


def _content() -> Column:
    """Hash the content to distinguish rows that share an id but may get different results."""
    column_hashes = [xxhash64(name) for name in ("text", *GROUP_COLUMNS)]
    return xxhash64(*column_hashes).alias("_content")


def _counts(text: Column) -> Column:
    """Compute all counts in a single-row generator so that the text is split only once."""

    def build_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return inline(zip_with(array(words(text)), array(lines_with_words), build_counts))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by duplicate n-grams, sorting to make duplicates adjacent."""

    def encode_ngram(_: Column, start: Column) -> Column:
        return concat_ws(
            " ", *[tokens[start + offset] for offset in range(_REPEAT_WIDTH)], start
        )

    def parse_start(entry: Column) -> Column:
        return substring_index(entry, " ", -1).cast("int")

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def compare_with_next(entry: Column, index: Column) -> Column:
            next_entry = get(sorted_entries, index + 1)
            ngram = substring_index(entry, " ", _REPEAT_WIDTH)
            next_ngram = substring_index(next_entry, " ", _REPEAT_WIDTH)
            return when(
                ngram == next_ngram, array(parse_start(entry), parse_start(next_entry))
            )

        return flatten(array_compact(transform(sorted_entries, compare_with_next)))

    n_ngrams = greatest(size(tokens) - (_REPEAT_WIDTH - 1), lit(0))
    starts = let(
        sort_array(transform(F.slice(tokens, 1, n_ngrams), encode_ngram)),
        find_duplicate_starts,
    )
    covered_positions = transform(
        starts, lambda start: sequence(start, start + (_REPEAT_WIDTH - 1))
    )
    return size(array_distinct(flatten(covered_positions)))


def _compute_thresholds(
    doc_stats: DataFrame, rules: QualityRules, checkpoint: CheckpointFn
) -> DataFrame:
    """Compute each group's ``low`` and ``high`` thresholds, as one struct column per signal."""
    values = doc_stats.where(~col("base_failed")).select(
        *GROUP_COLUMNS, *[signal.value().alias(signal.name) for signal in rules.signals]
    )
    values = values.unpivot(GROUP_COLUMNS, None, "signal", "value")
    sketches = checkpoint(
        quantile_sketch.build_sketches(values, [*GROUP_COLUMNS, "signal"], "value")
    )

    def compute_quartiles(keys: list[str]) -> DataFrame:
        """Return a signal-to-quartiles map per group, or null if the group is too small."""
        signal_keys = [*keys, "signal"]
        merged = quantile_sketch.merge_sketches(sketches, signal_keys)
        estimates = quantile_sketch.estimate_quantiles(
            merged, signal_keys, [0.25, 0.75]
        )
        quartiles = map_from_entries(collect_list(struct("signal", "quantiles")))
        has_enough_docs = F.max("count") >= (rules.min_group if keys else 0)
        return estimates.groupBy(*keys).agg(
            when(has_enough_docs, quartiles).alias("quartiles")
        )

    group_quartiles = compute_quartiles(GROUP_COLUMNS)
    for keys in GROUP_COLUMNS[:1], []:
        fallback = compute_quartiles(keys).withColumnRenamed("quartiles", "wider")
        group_quartiles = null_safe_join(
            group_quartiles, fallback, keys, "left"
        ).select(*GROUP_COLUMNS, coalesce("quartiles", "wider").alias("quartiles"))

    def compute_bounds(signal: QualitySignal) -> Column:
        quartiles = col("quartiles")[signal.name]
        margin = rules.reach * greatest(
            quartiles[1] - quartiles[0], lit(signal.least_spread)
        )
        low = quartiles[0] - margin if signal.may_be_too_low else lit(0.0)
        return struct(low.alias("low"), (quartiles[1] + margin).alias("high")).alias(
            signal.name
        )

    return group_quartiles.select(*GROUP_COLUMNS, *map(compute_bounds, rules.signals))
