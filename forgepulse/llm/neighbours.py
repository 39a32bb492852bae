"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Every vector is indexed. Each query probes cells nearest first until it has enough candidates,
which are then reranked using the original vectors. The search depth is calibrated by running a
brute-force search for a sample of the queries and choosing a depth that reaches the target recall.

Index entries are stored in blocks of consecutive cells, and a large cell spans several blocks.
The queries that probe a block are hashed into salt buckets (lanes), and each block is cogrouped
with one lane at a time.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from forgepulse.functions.draws import DEFAULT_SEED, seeded_row_hash, uniform
from forgepulse.llm.arrays import Batches, sizes_to_offsets, concat_ranges
from forgepulse.llm.corpus import ceil_div, deduplicate_by_id
from forgepulse.llm.multi_index import MultiIndex
from forgepulse.llm.runtime import CheckpointFn, steps
from forgepulse.llm.symbols import mix64
from forgepulse.operators.joins import broadcast_if_small
from forgepulse.operators.ordering import ranking_order, top_n_per_group
from forgepulse.sources.scratch import stage
from forgepulse.tasks import map_batches

_log = logging.getLogger(__name__)

_MATCH_SCHEMA = "query_id long, vec_id long, score double, cell long"
_BUCKETS_PER_TASK = 16


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the ``k``-nearest-neighbour search.

    Each codebook has at most ``max_centroids`` centroids, fitted on at most ``training_vectors``
    vectors. The search depth is calibrated to reach ``recall`` on at most ``calibration_queries``
    queries. A task holds about ``block_entries`` entries and ``lane_queries`` queries.
    """

    k: int = 20
    recall: float = 0.97
    max_centroids: int = 256
    entries_per_cell: int = 16
    training_vectors: int = 16_384
    calibration_queries: int = 256
    block_entries: int = 4_096
    lane_queries: int = 4_096
    seed: int = DEFAULT_SEED


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find the approximate nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. The output has ``query_id``, ``rank``,
    ``vec_id`` and ``score``. The score is the double-precision inner product of the original
    vectors, ties go to the smaller id, and a query never matches its own id. Each query gets ``k``
    rows, or all other vectors if there are fewer.

    Vectors are dropped if they are null, empty or zero, contain a null or non-finite value, or do
    not have the most common dimension. Ids are handled by ``deduplicate_by_id``, other columns are
    ignored, and the result is empty if there are no vectors or no queries.
    """
    spark = vectors.sparkSession
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    dimension_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    dimension, n_vectors = dimension_counts.orderBy(
        *ranking_order("count", "length")
    ).first() or (0, 0)
    vectors, queries = (
        df.where(F.size("embedding") == dimension) for df in (vectors, queries)
    )
    n_queries = queries.count()
    if not n_queries:
        return _rank_matches(spark.createDataFrame([], _MATCH_SCHEMA), config.k).drop(
            "cell"
        )

    n_centroids = math.ceil(math.sqrt(n_vectors / config.entries_per_cell))
    training_sample = _collect_sample(
        vectors, n_vectors, config.training_vectors, config.seed
    )
    index = MultiIndex.fit(
        _to_embedding_matrix(training_sample),
        min(n_centroids, config.max_centroids),
        config.seed,
    )
    with steps(spark) as checkpoint:
        schema = "vec_id long, embedding array<double>, cell long"
        entries = checkpoint(map_batches(vectors, _with_cells, schema, index=index))
        cell_sizes = np.zeros(index.n_cells, np.int64)
        for cell, size in entries.groupBy("cell").count().collect():
            cell_sizes[cell] = size
        query_sample = _collect_sample(
            queries, n_queries, config.calibration_queries, config.seed
        )
        depth = max(
            _calibrate_search_depth(entries, query_sample, index, cell_sizes, config),
            config.k,
        )
        _log.info(
            "Each query visits cells until it has seen %d of %d entries",
            depth,
            n_vectors,
        )

        blocks = _BlockIndex(index, cell_sizes, config)
        n_partitions = max(
            spark.sparkContext.defaultParallelism, n_queries // config.lane_queries
        )
        schema = "vec_id long, embedding array<double>, block long, cells array<int>"
        partitioned_queries = queries.repartition(n_partitions, "vec_id")
        probes = checkpoint(
            map_batches(
                partitioned_queries,
                _route_queries_to_blocks,
                schema,
                blocks=blocks,
                depth=depth,
            )
        )
        matches = _probe_blocks(entries, probes, blocks, config, checkpoint)
        return stage(_rank_matches(matches, config.k).drop("cell"))


class _BlockIndex:
    """Partitions index entries, ordered by cell, into equal-sized blocks."""

    def __init__(
        self, index: MultiIndex, cell_sizes: np.ndarray, config: SearchConfig
    ) -> None:
        self.index = index
        self.sizes = cell_sizes
        self._starts = sizes_to_offsets(cell_sizes)
        self.count = -(-int(cell_sizes.sum()) // config.block_entries)
        self._entries = -(-int(cell_sizes.sum()) // self.count)

    def of_entries(self, ids: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return each entry's block, hashing its id to an offset within its cell."""
        offset_in_cell = (mix64(ids.view(np.uint64)) >> 1).view(np.int64) % self.sizes[
            cells
        ]
        return (self._starts[cells] + offset_in_cell) // self._entries

    def of_cells(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel block and cell arrays, with one pair for each block a cell spans."""
        first_block = self._starts[cells] // self._entries
        n_blocks = (self._starts[cells + 1] - 1) // self._entries - first_block + 1
        return concat_ranges(first_block, n_blocks), np.repeat(cells, n_blocks)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = deduplicate_by_id(df, "vec_id", "embedding").select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return df.where(is_finite & exists("embedding", lambda value: value != 0))


def _collect_sample(df: DataFrame, n_rows: int, limit: int, seed: int) -> pa.Table:
    """Collect a deterministic sample of at most ``limit`` rows, independent of partitioning."""
    sample_key = uniform(seeded_row_hash(seed, "vec_id"))
    return (
        df.where(sample_key * n_rows < 2 * limit + 64)
        .orderBy(sample_key)
        .limit(limit)
        .toArrow()
    )


def _calibrate_search_depth(
    entries: DataFrame,
    query_sample: pa.Table,
    index: MultiIndex,
    cell_sizes: np.ndarray,
    config: SearchConfig,
) -> int:
    """Estimate how many entries a query must scan to reach the target recall."""
    ids = query_sample["vec_id"].to_numpy()
    queries = _to_embedding_matrix(query_sample)
    ground_truth = map_batches(
        entries,
        _brute_force_search,
        _MATCH_SCHEMA,
        ids=ids,
        queries=queries,
        k=config.k,
    )
    ground_truth = (
        _rank_matches(ground_truth, config.k).select("query_id", "cell").toArrow()
    )
    match_query_ids = ground_truth["query_id"].to_numpy()
    true_cells = ground_truth["cell"].to_numpy()

    required_depths = []
    entries_before_cell = np.empty_like(cell_sizes)
    for query_id, query in zip(ids, queries):
        probe_order = np.fromiter(index.traverse(query), np.int64)
        entries_before_cell[probe_order] = sizes_to_offsets(cell_sizes[probe_order])[
            :-1
        ]
        required_depths += entries_before_cell[
            true_cells[match_query_ids == query_id]
        ].tolist()
    return int(np.quantile(required_depths or [0], config.recall, method="higher"))


def _probe_blocks(
    entries: DataFrame,
    probes: DataFrame,
    blocks: _BlockIndex,
    config: SearchConfig,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return the top matches per probe, replicating each block only as its query count requires."""
    n_lanes = ceil_div(count("*"), config.lane_queries).alias("lanes")
    lane_counts = broadcast_if_small(checkpoint(probes.groupBy("block").agg(n_lanes)))
    schema = "vec_id long, embedding array<double>, cell long, block long"
    candidates = map_batches(entries, _with_blocks, schema, blocks=blocks).join(
        lane_counts, "block"
    )
    candidates = candidates.withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    probes = probes.join(lane_counts, "block").withColumn(
        "lane", pmod(xxhash64("vec_id"), "lanes")
    )

    def rerank(block_entries: pa.Table, lane_probes: pa.Table) -> pa.Table:
        return pa.table(_rerank(block_entries, lane_probes, config.k))

    # Spark would size these partitions by bytes, but the inner products dominate the cost.
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        2 * parallelism, lane_counts.agg(F.sum("lanes")).first()[0] // _BUCKETS_PER_TASK
    )
    candidates, probes = (
        df.drop("lanes")
        .repartition(n_partitions, "block", "lane")
        .groupBy("block", "lane")
        for df in (candidates, probes)
    )
    return candidates.cogroup(probes).applyInArrow(rerank, _MATCH_SCHEMA)


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    top_k = top_n_per_group(matches, "query_id", ranking_order("score", "vec_id"), k)
    rank = col("position").cast("int").alias("rank")
    return top_k.select("query_id", rank, "vec_id", "score", "cell")


def _with_cells(batches: Batches, index: MultiIndex) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "cell", pa.array(index.cells(_to_embedding_matrix(batch)))
        )


def _with_blocks(batches: Batches, blocks: _BlockIndex) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block = blocks.of_entries(batch["vec_id"].to_numpy(), batch["cell"].to_numpy())
        yield batch.append_column("block", pa.array(block))


def _route_queries_to_blocks(
    batches: Batches, blocks: _BlockIndex, depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and probed block, with the ``cells`` to probe in that block."""
    cell_sizes = blocks.sizes.tolist()
    for batch in batches:
        for row, query in enumerate(_to_embedding_matrix(batch)):
            probed_cells, n_candidates = [], 0
            for cell in blocks.index.traverse(query):
                if n_candidates > depth:
                    break
                if cell_sizes[cell]:
                    probed_cells.append(cell)
                    n_candidates += cell_sizes[cell]
            block, cells = blocks.of_cells(np.sort(probed_cells))
            block, n_cells = np.unique(block, return_counts=True)
            cells_by_block = pa.ListArray.from_arrays(
                sizes_to_offsets(n_cells), cells.astype(np.int32)
            )
            query_rows = batch.take(np.full(len(block), row))
            yield query_rows.append_column("block", pa.array(block)).append_column(
                "cells", cells_by_block
            )


def _rerank(entries: pa.Table, probes: pa.Table, k: int) -> pa.RecordBatch:
    entries = entries.sort_by("cell")
    cells = entries["cell"].to_numpy()

    def find_candidate_rows(probed_cells: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(cells, probed_cells)
        return concat_ranges(
            starts, np.searchsorted(cells, probed_cells, "right") - starts
        )

    candidates = (
        find_candidate_rows(probed_cells.values.to_numpy())
        for probed_cells in probes["cells"]
    )
    return _find_top_k_matches(
        entries,
        probes["vec_id"].to_numpy(),
        _to_embedding_matrix(probes),
        candidates,
        k,
    )


def _brute_force_search(
    batches: Batches, ids: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _find_top_k_matches(
            batch, ids, queries, iter([np.arange(len(batch))] * len(ids)), k
        )


def _find_top_k_matches(
    entries: pa.Table | pa.RecordBatch,
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidates: Iterator[np.ndarray],
    k: int,
) -> pa.RecordBatch:
    """Return the ``k`` highest-scoring candidates for each query."""
    ids = entries["vec_id"].to_numpy()
    vectors = _to_embedding_matrix(entries)
    matches = [(ids[:0], ids[:0], np.zeros(0))]
    for query_id, query, rows in zip(
        query_ids, queries, candidates if len(ids) else ()
    ):
        rows = rows[ids[rows] != query_id]
        # Unlike matmul, einsum sums every row the same way, so identical vectors tie exactly.
        scores = np.einsum("ij,j->i", vectors.take(rows, axis=0), query)
        if len(rows) > k:
            shortlist = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            rows, scores = rows[shortlist], scores[shortlist]
        top_k = np.lexsort((ids[rows], -scores))[:k]
        matches.append((np.full(len(top_k), query_id), rows[top_k], scores[top_k]))
    match_query_ids, rows, scores = map(np.concatenate, zip(*matches))
    cells = entries["cell"].to_numpy()[rows]
    columns = {
        "query_id": match_query_ids,
        "vec_id": ids[rows],
        "score": scores,
        "cell": cells,
    }
    return pa.record_batch(columns)


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pa.table(rows)["embedding"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(rows), -1) if len(rows) else np.zeros((0, 0))
