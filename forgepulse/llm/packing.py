"""Pack documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split. The pieces are hash-partitioned into groups of a
few thousand, each a representative sample of lengths, and every group is packed by bin completion.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from forgepulse.functions.draws import row_position_columns
from forgepulse.llm.arrays import (
    Batches,
    build_binary_column,
    sizes_to_offsets,
    concat_ranges,
)
from forgepulse.llm.bin_completion import pack_by_bin_completion
from forgepulse.llm.corpus import doc_id, text_or_empty
from forgepulse.llm.runtime import steps
from forgepulse.llm.tokenizing import ID_TYPE, Vocabulary
from forgepulse.sources.scratch import stage
from forgepulse.tasks import map_batches, ship_library

SEQUENCE_TOKENS = 2_048
GROUP_PIECES = 4_096
STEPS_PER_PIECE = 30

_PLACEMENT_COLUMNS = ["sequence_id", "offset"]
_SEQUENCES_PER_GROUP = 2**32
_GROUPS_PER_TASK = 64


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append the end token and split into pieces of ``capacity`` tokens.

    The last piece may be shorter. The output has ``doc_id``, ``piece`` (zero-based), ``start``
    (token offset in the document), ``length`` and ``ids`` (little-endian uint32 bytes). Null or
    empty text yields only the end token. Rows with null or duplicate ids are kept, so a document
    repeated by a mix is packed once per occurrence. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    schema = "doc_id long, piece int, start long, length long, ids binary"
    texts = docs.select(doc_id(), text_or_empty())
    return map_batches(
        texts, _tokenize_and_split, schema, vocabulary=vocabulary, capacity=capacity
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = GROUP_PIECES,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Assign each row from ``split_into_pieces`` a ``sequence_id`` and a contiguous ``offset``.

    The search in each group stops when the packing is proven optimal or after ``steps_per_piece``
    steps per piece. Either way, every piece is placed, using no more sequences than best fit.
    Pieces of equal length are placed in id order. Existing ``sequence_id`` and ``offset`` columns
    are replaced, other columns are preserved, and empty input produces empty output.
    """
    spark = pieces.sparkSession
    ship_library(spark)

    def pack_group(rows: pa.Table) -> pa.Table:
        return _pack_group(rows, capacity, steps_per_piece)

    with steps(spark) as checkpoint:
        pieces = checkpoint(pieces.drop(*_PLACEMENT_COLUMNS))
        n_groups = max(1, -(-pieces.count() // group_pieces))
        # Hashing the stored row position spreads out exact duplicates and is stable across retries.
        group = pmod(
            xxhash64("doc_id", "piece", *row_position_columns()), lit(n_groups)
        )
        pieces_with_group = pieces.select(
            struct("*").alias("row"), group.alias("group")
        )
        # Spark would size these partitions by bytes, but the packing search dominates the cost.
        n_partitions = max(
            4 * spark.sparkContext.defaultParallelism, n_groups // _GROUPS_PER_TASK
        )
        groups = pieces_with_group.repartition(
            min(n_partitions, n_groups), "group"
        ).groupBy("group")
        schema = StructType(
            [
                pieces_with_group.schema["row"],
                *[StructField(name, LongType()) for name in _PLACEMENT_COLUMNS],
            ]
        )
        return stage(
            groups.applyInArrow(pack_group, schema).select("row.*", *_PLACEMENT_COLUMNS)
        )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _tokenize_and_split(
    batches: Batches, vocabulary: Vocabulary, capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch, token_ids, offsets in vocabulary.encode(batches):
        doc_lengths = np.diff(offsets)
        n_pieces = -(-doc_lengths // capacity)
        rows = np.repeat(np.arange(len(batch)), n_pieces)
        piece = concat_ranges(0, n_pieces)
        lengths = np.minimum(doc_lengths[rows] - piece * capacity, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "piece": piece.astype(np.int32),
                "start": piece * capacity,
                "length": lengths,
                "ids": build_binary_column(
                    token_ids.astype(ID_TYPE), sizes_to_offsets(lengths)
                ),
            }
        )


def _pack_group(group: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    rows = group["row"].combine_chunks()
    rows = rows.take(
        pc.sort_indices(rows, [("doc_id", "descending"), ("piece", "descending")])
    )
    lengths = rows.field("length").to_pylist()
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)

    placements = np.empty((2, len(rows)), np.int64)
    bins = pack_by_bin_completion(
        lengths, capacity, steps_per_piece * len(lengths)
    ).bins
    for sequence_id, piece_lengths in enumerate(
        bins, group["group"][0].as_py() * _SEQUENCES_PER_GROUP
    ):
        offset = 0
        for length in piece_lengths:
            placements[:, rows_by_length[length].pop()] = sequence_id, offset
            offset += length
    return pa.table([rows, *placements], ["row", *_PLACEMENT_COLUMNS])
