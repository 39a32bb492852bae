"""Mix sources to target weights in fixed-length blocks of words.

Each source's documents are concatenated and split into blocks. The output is a series of shards
with a fixed number of slots. Each shard samples how many slots each source fills, and a source's
blocks are drawn in a pseudorandom order that is reshuffled every epoch. Joining slots to blocks
on the block index then maps each document's word ranges to output positions.

Per-shard counts are multinomial, conditioned on the source totals: slots sample without
replacement from a pool with one ticket per block allocated to a source. Independent draws would
miss the targets and could exceed a source's epoch limit.

Everything runs in the JVM using only ids and sizes, and all randomness comes from seeded hashes.
Only the budget allocation, which has one row per source, runs in a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from forgepulse.functions.columns import null_to_zero
from forgepulse.functions.draws import DEFAULT_SEED, seeded_row_hash
from forgepulse.llm.corpus import (
    WORD_PATTERN,
    ceil_div,
    floor_div,
    let,
    deduplicate_by_id,
    text_or_empty,
    words,
)
from forgepulse.llm.runtime import steps
from forgepulse.operators.joins import broadcast_if_small, null_safe_join
from forgepulse.operators.ordering import with_running_total
from forgepulse.sources.scratch import stage

_SHUFFLE_ROUNDS = 24
_TICKETS_PER_ROW = 4_096
_SLOTS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class MixConfig:
    """Settings that control how much is sampled from each source.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a list that is
    cycled over the sources in code point order, nulls last. A total of ``budget`` times the corpus
    word count is allocated by weight. Each source is capped at ``max_epochs`` times its own word
    count, and any excess is redistributed among the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 2
    block_words: int = 1_024
    shard_blocks: int = 256
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget) < 0:
            raise ValueError(
                "A recipe needs weights, and no weight or budget may be negative"
            )
        if min(self.max_epochs, self.block_words, self.shard_blocks) < 1:
            raise ValueError(
                "max_epochs, block_words and shard_blocks must be at least 1"
            )

    def weight(self, source: Column, rank: Column) -> Column:
        """Return a source's weight, given its zero-based rank among all sources."""
        if not isinstance(self.weights, Mapping):
            return lit([float(weight) for weight in self.weights])[
                rank % len(self.weights)
            ]
        weight_cases = [
            when(source.eqNullSafe(name), float(weight))
            for name, weight in self.weights.items()
        ]
        return coalesce(*weight_cases, lit(0.0))


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing ``docs``.

    ``sizes`` has each document's ``size`` in words, and its source's ``source_size`` and
    ``target``. ``spans`` has one row per document span assigned to a slot: ``shard``, ``slot``,
    ``offset`` within the slot, ``doc_id``, ``epoch``, ``first_word`` and ``n_words``.
    """

    docs: DataFrame
    sizes: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``sizes`` with ``taken``, each document's sampled word count including repeats."""
        sampled_counts = self.spans.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        return self.sizes.join(sampled_counts, "doc_id", "left").withColumn(
            "taken", null_to_zero("taken")
        )

    def documents(self) -> DataFrame:
        """Return each document's row once per epoch in which it is sampled.

        If an epoch samples only part of a document, the text is the sampled words joined by spaces.
        """
        epoch_spans = self.spans.groupBy("doc_id", "epoch").agg(
            sort_array(collect_list(struct("first_word", "n_words"))).alias("spans"),
            (F.sum("n_words") == F.max("size")).alias("whole"),
        )
        sampled_docs = self.docs.select("doc_id", struct("*").alias("row")).join(
            epoch_spans, "doc_id"
        )
        sampled_words = let(
            words(col("row.text")),
            lambda doc_words: flatten(
                transform("spans", lambda span: _slice_words(doc_words, span))
            ),
        )
        text = when(col("whole"), col("row.text")).otherwise(
            concat_ws(" ", sampled_words)
        )
        return sampled_docs.select(
            col("row").withField("text", text).alias("row")
        ).select("row.*")

    def blocks(self) -> DataFrame:
        """Return ``words`` per ``shard`` and ``slot``. Only an epoch's last block may be short."""
        span = struct("shard", "slot", "offset", "first_word", "n_words")
        doc_spans = self.spans.groupBy("doc_id").agg(collect_list(span).alias("spans"))
        spans_with_words = let(
            words(col("text")),
            lambda doc_words: transform(
                "spans",
                lambda span: span.withField("words", _slice_words(doc_words, span)),
            ),
        )
        exploded_spans = (
            self.docs.select("doc_id", "text")
            .join(doc_spans, "doc_id")
            .select(inline(spans_with_words))
        )
        sorted_spans = sort_array(collect_list(struct("offset", "words")))
        return exploded_spans.groupBy("shard", "slot").agg(
            flatten(sorted_spans["words"]).alias("words")
        )


def mix_sources(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan a mix of documents by ``source`` that meets each source's target word count exactly.

    Null text has no words and is never sampled; a null source is treated as its own source. Ids
    are handled by ``deduplicate_by_id``, other columns are ignored, and empty input produces an
    empty mix. The plan is independent of input partitioning.
    """
    docs = deduplicate_by_id(docs)
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    with steps(docs.sparkSession) as checkpoint:
        sizes = checkpoint(docs.select("doc_id", "source", word_count.alias("size")))
        sources = checkpoint(
            _with_quotas(_compute_source_targets(sizes, config), config)
        )
        doc_offsets = with_running_total(sizes, "end", "size", ["source"], ["doc_id"])
        source_stats = sources.select("source", "rank", "source_size", "target")
        doc_offsets = stage(
            null_safe_join(doc_offsets, broadcast_if_small(source_stats), ["source"])
        )
        n_slots = sources.agg(null_to_zero(F.max("end_ticket"))).first()[0]
        slots = _assign_slots(
            checkpoint(_count_slots_per_shard(sources, n_slots, config)),
            sources,
            n_slots,
            config,
        )
        return MixPlan(
            docs,
            doc_offsets.drop("end", "rank"),
            stage(_build_spans(doc_offsets, slots, config)),
        )


def permute_index(index: Column, length: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``[0, length)`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, "An Enciphering Scheme Based on a Card
    Shuffle", 2012). Each round pairs an index with its reflection about a random pivot, and a hash
    shared by the pair decides whether they swap. This works for any length without a lookup table.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), length) - position, length)
        pair_hash = xxhash64(key, round_number, greatest(position, partner))
        return when(pair_hash < 0, partner).otherwise(position)

    rounds = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
    return aggregate(rounds, index.cast("long"), swap_or_not)


def _compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with its ``rank``, ``source_size`` and ``target``.

    Sources reach their limits in order of limit / weight. Assuming that only the sources before a
    given one are capped, the remaining budget gives a candidate rate in words per unit of weight.
    No candidate exceeds the true rate and one equals it, so the true rate is the maximum.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    sources = sources.withColumn("rank", rank)
    weight = config.weight(col("source"), col("rank"))
    limit = col("source_size") * config.max_epochs

    global_window = Window.partitionBy()
    limit_window = Window.orderBy(try_divide(limit, weight).asc_nulls_last(), "rank")
    capped_words = null_to_zero(
        F.sum(limit).over(limit_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    capped_weight = null_to_zero(
        F.sum(weight).over(limit_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_budget = (
        config.budget * F.sum("source_size").over(global_window) - capped_words
    )
    candidate_rate = when(
        weight > 0,
        try_divide(remaining_budget, F.sum(weight).over(global_window) - capped_weight),
    )
    allocation = weight * null_to_zero(F.max("guess").over(global_window))
    return sources.withColumn("guess", candidate_rate).select(
        "source",
        "rank",
        "source_size",
        least(limit.cast("double"), allocation).alias("target"),
    )


def _with_quotas(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's word ``quota`` and ticket range, with one ticket per allocated block."""
    quota = F.round("target").cast("long")
    size = greatest("source_size", lit(1))
    n_blocks = ceil_div("source_size", config.block_words)
    n_tickets = floor_div(quota, size) * n_blocks + ceil_div(
        quota % size, config.block_words
    )
    end = F.sum(n_tickets).over(Window.orderBy("rank"))
    return sources.withColumns(
        {
            "quota": quota,
            "n_blocks": n_blocks,
            "first_ticket": end - n_tickets,
            "end_ticket": end,
        }
    )


def _count_slots_per_shard(
    sources: DataFrame, n_slots: int, config: MixConfig
) -> DataFrame:
    """Randomly assign tickets to slots and count each source's slots per ``shard``."""
    first = col("first_ticket")
    last = col("end_ticket") - 1
    # Explode in two steps with a shuffle in between to spread a large source across all tasks.
    ticket_chunks = sources.where(first <= last).select(
        "rank",
        "end_ticket",
        explode(sequence(first, last, lit(_TICKETS_PER_ROW))).alias("first_ticket"),
    )
    ticket_chunks = _repartition_by_slot_count(ticket_chunks, "first_ticket", n_slots)
    chunk_range = sequence(first, least(first + (_TICKETS_PER_ROW - 1), last))
    tickets = ticket_chunks.select("rank", explode(chunk_range).alias("ticket"))
    slot_index = permute_index(
        col("ticket"), lit(max(n_slots, 1)), seeded_row_hash(config.seed)
    )
    return tickets.groupBy(
        "rank", floor_div(slot_index, config.shard_blocks).alias("shard")
    ).count()


def _assign_slots(
    counts: DataFrame, sources: DataFrame, n_slots: int, config: MixConfig
) -> DataFrame:
    """Assign a source, ``epoch``, ``block`` and ``length`` to each ``shard`` and ``slot``."""
    counts = with_running_total(counts, "drawn", "count", ["rank"], ["shard"])
    draws = sequence(col("drawn") - col("count"), col("drawn") - 1)
    counts = _repartition_by_slot_count(
        counts.join(broadcast_if_small(sources), "rank"), "shard", n_slots
    )
    slots = counts.withColumn("draw", explode(draws))

    shard_window = Window.partitionBy("shard").orderBy(
        seeded_row_hash(config.seed, "rank", "draw"), "rank"
    )
    epoch = floor_div("draw", col("n_blocks"))
    draw_in_epoch = col("draw") % col("n_blocks")
    # A source's partial block comes last in every epoch, so the word count before a draw is known.
    n_full_blocks = floor_div("source_size", config.block_words)
    permuted_block = permute_index(
        draw_in_epoch, n_full_blocks, seeded_row_hash(config.seed, "rank", epoch)
    )
    remaining_quota = (
        col("quota") - epoch * col("source_size") - draw_in_epoch * config.block_words
    )
    return slots.select(
        "shard",
        (row_number().over(shard_window) - 1).alias("slot"),
        "rank",
        epoch.alias("epoch"),
        when(draw_in_epoch < n_full_blocks, permuted_block)
        .otherwise(draw_in_epoch)
        .alias("block"),
        least(remaining_quota, lit(config.block_words)).alias("length"),
    )


def _build_spans(
    doc_offsets: DataFrame, slots: DataFrame, config: MixConfig
) -> DataFrame:
    start = col("end") - col("size")
    end = col("end")
    overlapping_blocks = sequence(
        *[floor_div(offset, config.block_words) for offset in (start, end - 1)]
    )
    doc_blocks = doc_offsets.where(col("size") > 0).withColumn(
        "block", explode(overlapping_blocks)
    )

    block_start = col("block") * config.block_words
    span_start = greatest(start, block_start)
    spans = doc_blocks.join(slots, ["rank", "block"]).select(
        "shard",
        "slot",
        (span_start - block_start).alias("offset"),
        "doc_id",
        "size",
        "epoch",
        (span_start - start).alias("first_word"),
        (least(end, block_start + col("length")) - span_start).alias("n_words"),
    )
    return spans.where(col("n_words") > 0)


def _repartition_by_slot_count(df: DataFrame, key: str, n_slots: int) -> DataFrame:
    """Size partitions by the number of slots after exploding, which Spark cannot estimate."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, n_slots // _SLOTS_PER_TASK), key)


def _slice_words(doc_words: Column, span: Column) -> Column:
    return F.slice(
        doc_words, (span["first_word"] + 1).cast("int"), span["n_words"].cast("int")
    )
