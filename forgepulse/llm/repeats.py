"""Shared sharding pipeline for word-level and byte-level substring deduplication.

A suffix index over the whole corpus would be many times its size, even though most text is unique.
Suffixes are therefore partitioned by the *anchor* of their leading window: the minimum hash of its
n-grams (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Identical windows have the same anchor.
Consecutive windows usually share an anchor too, and such a run is called a *segment*.

1. Count the anchors of all segments. A unique anchor cannot belong to a duplicate window.
2. Shuffle the text of the remaining segments by anchor and group it into small shards.
3. Build a suffix index over each shard to find the windows that have an earlier occurrence.
4. Join those windows back to their documents and merge them into maximal spans.

To handle skew, the segments of a frequent anchor are salted into chunks. Each chunk is deduplicated
locally, and only the first occurrence of each window is compared across chunks by 128-bit digest.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from forgepulse.functions.columns import null_to_zero, top_level
from forgepulse.llm.arrays import (
    Batches,
    concat_ranges,
    find_run_offsets,
    split_batches,
    split_batches_by_key,
)
from forgepulse.llm.corpus import ceil_div, doc_id, deduplicate_by_id, text_or_empty
from forgepulse.llm.runtime import CheckpointFn, estimate_partition_count, steps
from forgepulse.llm.symbols import (
    ByteSequences,
    WordSequences,
    gram_hashes,
    sliding_minimum,
)
from forgepulse.operators.joins import skew_safe_lookup
from forgepulse.sources.scratch import stage
from forgepulse.tasks import map_batches

# Approximate amount of text per chunk of a frequent anchor, in multiples of the window length.
CHUNK_WINDOWS = 2_048

RESULT_COLUMNS = ["n_symbols", "n_removed", "removed", "kept"]

_BATCH_BYTES = 512 * 1024
_WINDOWS_PER_STEP = 32_768
_BYTES_PER_SEGMENT = 200


@dataclass(frozen=True)
class DedupStrategy:
    """Settings and callbacks that define how duplicate substrings are detected and removed.

    ``find_later(values, starts, groups)`` flags each start offset whose window also occurs at a
    smaller offset; it only needs to compare offsets within a group. ``remainder(text, ranges)``
    builds the output from the retained symbol ranges. A shard holds about ``shard_bytes`` of text.
    """

    symbols: type[ByteSequences] | type[WordSequences]
    window: int
    find_later: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    remainder: Callable[[bytes, Iterator[tuple[int, int]]], bytes]
    shard_bytes: int
    chunk_windows: int = CHUNK_WINDOWS

    def __post_init__(self) -> None:
        if min(self.window, self.chunk_windows) < 1:
            raise ValueError("The window and the chunk size must be at least 1")

    @property
    def gram(self) -> int:
        """N-gram size: long enough to rarely match by chance, short enough to fit many windows."""
        return max(1, self.window // 3 - 1)


def remove_repeats(docs: DataFrame, scheme: DedupStrategy) -> DataFrame:
    """Remove duplicate substrings. ``RESULT_COLUMNS`` replace ``text`` and same-named columns."""
    docs = deduplicate_by_id(docs)
    texts = docs.select(doc_id(), text_or_empty())
    n_bytes = texts.agg(null_to_zero(F.sum(octet_length("text")))).first()[0]
    n_partitions = estimate_partition_count(docs.sparkSession, n_bytes)

    def join_annotations(df: DataFrame, annotations: DataFrame, how: str) -> DataFrame:
        """Join each document to its list of annotations, which is bounded by its length."""
        annotation = struct(*annotations.drop("doc_id").columns)
        annotations = annotations.repartition(n_partitions, "doc_id").groupBy("doc_id")
        annotations = annotations.agg(collect_list(annotation).alias("notes"))
        return df.repartition(n_partitions, "doc_id").join(annotations, "doc_id", how)

    with steps(docs.sparkSession) as checkpoint:
        candidates = _find_candidate_segments(texts, scheme, checkpoint)
        schema = "key long, is_split boolean, doc_id long, start int, text binary"
        segments = map_batches(
            join_annotations(texts, candidates, "inner"),
            _extract_segments,
            schema,
            scheme=scheme,
        )
        n_shard_partitions = estimate_partition_count(
            docs.sparkSession, candidates.count() * _BYTES_PER_SEGMENT
        )
        shards = segments.repartition(n_shard_partitions, "key").sortWithinPartitions(
            "key"
        )
        schema = "doc_id long, start int, windows int, digest binary"
        duplicates = stage(
            _merge_chunk_duplicates(
                checkpoint(
                    map_batches(shards, _find_duplicate_windows, schema, scheme=scheme)
                )
            )
        )

    passthrough_cols = [
        top_level(name) for name in docs.drop("text", *RESULT_COLUMNS).columns
    ]
    nested_docs = docs.select(
        doc_id(), text_or_empty(), struct(*passthrough_cols).alias("others")
    )
    schema = f"""others struct<{nested_docs.select("others.*").schema.toNullable().toDDL()}>,
        n_symbols long, n_removed long, removed array<struct<start long, end long>>, kept binary"""
    deduplicated = map_batches(
        join_annotations(nested_docs, duplicates, "left"),
        _remove_duplicate_spans,
        schema,
        scheme=scheme,
    )
    return deduplicated.select("others.*", *RESULT_COLUMNS)


def _find_candidate_segments(
    texts: DataFrame, scheme: DedupStrategy, checkpoint: CheckpointFn
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with their salted chunk ``key``."""
    with steps(texts.sparkSession) as temp_checkpoint:
        schema = "doc_id long, start int, windows int, anchor long, occurrences byte"
        segments = temp_checkpoint(
            map_batches(texts, _find_anchor_segments, schema, scheme=scheme)
        )
        total_symbols = F.sum(col("windows") + (scheme.window - 1))
        anchors = segments.groupBy("anchor").agg(
            F.sum("occurrences").alias("count"),
            ceil_div(total_symbols, scheme.chunk_windows * scheme.window).alias(
                "chunks"
            ),
        )
        anchors = temp_checkpoint(anchors.where(col("count") > 1))
        salt = pmod(xxhash64("doc_id", "start"), col("chunks"))
        return checkpoint(
            skew_safe_lookup(segments, anchors, "anchor", "count").select(
                "doc_id",
                "start",
                "windows",
                xxhash64("anchor", salt).alias("key"),
                (col("chunks") > 1).alias("is_split"),
            )
        )


def _merge_chunk_duplicates(shard_results: DataFrame) -> DataFrame:
    """Union the duplicate runs found within shards with the duplicates found across chunks."""
    position = struct("doc_id", "start")
    unresolved = shard_results.where(col("digest").isNotNull())
    first_occurrences = unresolved.groupBy("digest").agg(
        F.min(position).alias("first"), count("*").alias("n")
    )
    duplicates = unresolved.join(first_occurrences.where("n > 1"), "digest").where(
        position > col("first")
    )
    columns = ["doc_id", "start", "windows"]
    return (
        shard_results.where(col("digest").isNull())
        .select(columns)
        .union(duplicates.select(columns))
    )


def _find_anchor_segments(
    batches: Batches, scheme: DedupStrategy
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that share an anchor. A run in which the anchor recurs counts twice."""
    grams_per_window = scheme.window - scheme.gram + 1
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        symbols = scheme.symbols(batch["text"])
        segment_batches = []
        doc_offsets = symbols.bounds
        doc_ids = batch["doc_id"].to_numpy()
        # A window starting at or after this limit would extend past the end of its document.
        start_limits = np.maximum(
            doc_offsets[1:] - (scheme.window - 1), doc_offsets[:-1]
        )
        boundaries = np.union1d(doc_offsets, start_limits)
        for offset in range(0, doc_offsets[-1] - scheme.window + 1, _WINDOWS_PER_STEP):
            values = symbols.values[
                offset : offset + _WINDOWS_PER_STEP + scheme.window - 1
            ]
            hashes = gram_hashes(values, scheme.gram).view(np.int64)
            anchors = sliding_minimum(hashes, grams_per_window)
            inner_boundaries = boundaries[
                (boundaries > offset) & (boundaries < offset + len(anchors))
            ]
            segment_offsets = np.union1d(
                find_run_offsets(anchors), inner_boundaries - offset
            )
            starts = segment_offsets[:-1]
            anchor_recurs = hashes[grams_per_window - 1 :] == anchors
            anchor_recurs[starts] = False
            row_indices = np.searchsorted(doc_offsets, offset + starts, "right") - 1
            columns = {
                "doc_id": doc_ids[row_indices],
                "start": (offset + starts - doc_offsets[row_indices]).astype(np.int32),
                "windows": np.diff(segment_offsets).astype(np.int32),
                "anchor": anchors[starts],
                "occurrences": np.logical_or.reduceat(anchor_recurs, starts).astype(
                    np.int8
                )
                + 1,
            }
            segment_batches.append(
                pa.record_batch(columns).filter(
                    offset + starts < start_limits[row_indices]
                )
            )
        if segment_batches:
            yield pa.concat_batches(segment_batches)


def _extract_segments(
    batches: Batches, scheme: DedupStrategy
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        symbols = scheme.symbols(batch["text"])
        row_indices, segments = _flatten_annotations(batch)
        starts = symbols.bounds[row_indices] + segments.field("start").to_numpy()
        ends = starts + segments.field("windows").to_numpy() + (scheme.window - 1)
        yield pa.record_batch(
            {
                "key": segments.field("key"),
                "is_split": segments.field("is_split"),
                "doc_id": batch["doc_id"].take(row_indices),
                "start": segments.field("start"),
                "text": symbols.excerpts(starts, ends),
            }
        )


def _find_duplicate_windows(
    batches: Batches, scheme: DedupStrategy
) -> Iterator[pa.RecordBatch]:
    """Yield runs of duplicate windows, plus digests of windows that need a cross-chunk check."""
    for shard in split_batches_by_key(batches, "key", "text", scheme.shard_bytes):
        # Sort so that window order within the shard matches corpus order.
        shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        symbols = scheme.symbols(shard["text"])
        n_windows = np.diff(symbols.bounds) - (scheme.window - 1)
        starts = concat_ranges(symbols.bounds[:-1], n_windows)
        _, groups = np.unique(shard["key"].to_numpy(), return_inverse=True)
        is_duplicate = scheme.find_later(
            symbols.values, starts, np.repeat(groups, n_windows)
        )

        row_indices = np.repeat(np.arange(len(shard)), n_windows)
        duplicates = np.flatnonzero(is_duplicate)
        run_offsets = find_run_offsets(
            duplicates - np.arange(len(duplicates)), row_indices[duplicates]
        )
        unresolved = np.flatnonzero(
            shard["is_split"].to_numpy(False)[row_indices] & ~is_duplicate
        )
        digests = [
            xxhash.xxh3_128_digest(symbols.values[start : start + scheme.window])
            for start in starts[unresolved].tolist()
        ]
        output_indices = np.concatenate([duplicates[run_offsets[:-1]], unresolved])
        shard_to_doc_shift = shard["start"].to_numpy() - symbols.bounds[:-1]
        yield pa.record_batch(
            {
                "doc_id": shard["doc_id"].take(row_indices[output_indices]),
                "start": (
                    starts[output_indices]
                    + shard_to_doc_shift[row_indices[output_indices]]
                ).astype(np.int32),
                "windows": np.append(
                    np.diff(run_offsets), np.ones_like(unresolved)
                ).astype(np.int32),
                "digest": pa.array(
                    [None] * (len(run_offsets) - 1) + digests, pa.binary()
                ),
            }
        )


def _remove_duplicate_spans(
    batches: Batches, scheme: DedupStrategy
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        doc_lengths = np.diff(scheme.symbols(batch["text"]).bounds)
        row_indices, starts, ends = _merge_overlapping_spans(
            *_flatten_annotations(batch), scheme.window
        )
        span_offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
        retained_texts = []
        for row, text in enumerate(batch["text"].cast(pa.large_binary()).to_pylist()):
            doc_spans = slice(span_offsets[row], span_offsets[row + 1])
            retained_ranges = zip(
                [0, *ends[doc_spans]], [*starts[doc_spans], doc_lengths[row]]
            )
            retained_texts.append(scheme.remainder(text, retained_ranges))
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "others": batch["others"],
                "n_symbols": doc_lengths,
                "n_removed": np.bincount(row_indices, ends - starts, len(batch)).astype(
                    np.int64
                ),
                "removed": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": pa.array(retained_texts, pa.binary()),
            }
        )


def _merge_overlapping_spans(
    row_indices: np.ndarray, runs: pa.StructArray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent window runs and return each span's row index, start and end."""
    starts = runs.field("start").to_numpy().astype(np.int64)
    ends = starts + runs.field("windows").to_numpy() + (window - 1)
    order = np.lexsort((starts, row_indices))
    starts, ends = starts[order], ends[order]
    cumulative_gaps = np.cumsum(starts > np.roll(ends, 1))
    offsets = find_run_offsets(row_indices, cumulative_gaps)
    return row_indices[offsets[:-1]], starts[offsets[:-1]], ends[offsets[1:] - 1]


def _flatten_annotations(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.StructArray]:
    """Flatten the ``notes`` column and return the parent row indices and the annotations."""
    counts = batch["notes"].value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(batch)), counts), batch["notes"].flatten()
