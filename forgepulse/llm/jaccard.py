"""An exact Jaccard self-join on word shingles, using R-trees over count vectors.

Each document's shingles are hashed into buckets, and the bucket counts form its count vector. An
R-tree over these vectors prunes pairs by the sum of their element-wise minima, and the remaining
candidates are verified against the shingles themselves.

A tree over the whole corpus would not fit in one task, so the vectors are partitioned into tiles
without losing any matches:

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Prefix filtering: similar sets share one of their rarest shingles. The sets with a given prefix
   shingle go to a block keyed by their smallest id, so near duplicates are compared in a few blocks
   rather than once per shingle.
3. Large blocks are split into chunks, and each tile consists of one or two chunks.

Tiles are filtered on count vectors alone, and text is fetched only for candidates. Most documents
have no near duplicate, and bounded-size Bloom filters exclude them from later shuffles. Block
membership tables grow with the corpus, so they always use shuffle joins.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from forgepulse.functions.columns import null_to_zero
from forgepulse.graphs.components import label_components_by_min_node
from forgepulse.llm import jaccard_tasks as tasks
from forgepulse.llm.corpus import ceil_div, doc_id, deduplicate_by_id, text_or_empty
from forgepulse.llm.runtime import CheckpointFn, estimate_partition_count, steps
from forgepulse.llm.shingles import SimilarityConfig
from forgepulse.llm.sieve import split_by_bloom_filter, bloom_anti_join
from forgepulse.operators.joins import skew_safe_lookup
from forgepulse.sources.scratch import stage
from forgepulse.tasks import map_batches

# A member's weight is its shingle count plus this overhead, which limits short texts per chunk.
_MEMBER_WEIGHT = 256
_BYTES_PER_WEIGHT = 8

# Smaller chunks produce more chunk pairs, so the chunk size shrinks by at most this factor.
_CHUNK_RANGE = 10

_MEMBERS_PER_REPRESENTATIVE = 10


@dataclass(frozen=True)
class TilingConfig:
    """Tuning parameters that affect the join's performance but never its result.

    ``chunk_shingles`` limits the weight of a chunk. Frequent shingles are detected with a sketch of
    ``sketch_slices`` times 4,096 counters, which is broadcast at one byte per counter.
    """

    chunk_shingles: int = 500_000
    sketch_slices: int = 256


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` and ``representative``.

    ``component_id`` is the smallest id in the connected component, and ``representative`` is the
    smallest id with an identical shingle set. Each chunk is self-joined first, which connects near
    duplicates at linear cost. Only sets still in different components are compared across chunks.

    The similarity threshold is inclusive. Text that is null or has no words has no shingles and
    matches nothing. Ids are handled as in ``deduplicate_by_id``, other columns are ignored, and
    empty input gives empty output. Shingles are compared by their length and a 56-bit hash.
    """
    with steps(docs.sparkSession) as checkpoint:
        join = _SimilarityJoin(docs, similarity, tiling, checkpoint)
        intra_chunk = join.screened(join.single_chunks(), join.members)
        large_block_members = join.members.where(col("chunks") > 1)
        texts = join.texts_of(
            intra_chunk.select("doc_id").union(large_block_members.select("doc_id"))
        )
        roots = label_components_by_min_node(
            join.links(intra_chunk, texts), "doc_id", "other_id", checkpoint
        )

        if not large_block_members.isEmpty():
            labelled = large_block_members.join(
                roots, col("doc_id") == col("node"), "left"
            )
            labelled = checkpoint(
                labelled.withColumn("label", coalesce("root", "doc_id"))
            )
            cross_chunk = join.screened(join.chunk_pairs(labelled), labelled)
            texts, _ = split_by_bloom_filter(texts, cross_chunk, "doc_id")
            new_edges = checkpoint(join.links(cross_chunk, texts))
            if not new_edges.isEmpty():
                edges = roots.union(new_edges.select("doc_id", "other_id"))
                roots = label_components_by_min_node(edges, "node", "root", checkpoint)
        return stage(join.classes(roots))


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return all similar pairs of distinct shingle sets, with ``n_shared`` and ``n_union``.

    Each pair has ``doc_id`` < ``other_id``. The ids are the representatives from
    ``find_near_duplicates``, and edge cases are handled the same way. Prefer that function if you
    only need clusters, since near duplicates produce quadratically many pairs.
    """
    with steps(docs.sparkSession) as checkpoint:
        join = _SimilarityJoin(docs, similarity, tiling, checkpoint)
        labelled = join.members.withColumn("label", col("doc_id"))
        tiles = join.screened(join.chunk_pairs(labelled), labelled)
        return stage(join.links(tiles, join.texts_of(tiles), spanning=False).distinct())


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns."""
    clusters = find_near_duplicates(docs, similarity, tiling)
    duplicate_ids = clusters.where(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    keyed_docs = deduplicate_by_id(docs).select(doc_id(), struct("*").alias("row"))
    return bloom_anti_join(keyed_docs, duplicate_ids).select("row.*")


class _SimilarityJoin:
    """Checkpointed steps shared by the joins. ``members`` has one row per set per block."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        tiling: TilingConfig,
        keep: CheckpointFn,
    ) -> None:
        self._spark = docs.sparkSession
        self._similarity = similarity
        self._keep = keep
        self._texts = deduplicate_by_id(docs).select(doc_id(), text_or_empty())

        sketch = self._spark.sparkContext.broadcast(self._heat(tiling.sketch_slices))
        schema = tasks.PROFILE_SCHEMA
        profiles = map_batches(
            self._texts, tasks.profile, schema, similarity=similarity, heat=sketch
        )
        self._profiles = keep(profiles)
        sketch.destroy()
        self._sets = keep(
            self._profiles.groupBy("fingerprint").agg(
                F.min("doc_id").alias("representative"), count("*").alias("copies")
            )
        )
        self.members, self._chunk_weight = self._blocks(tiling.chunk_shingles)

    def single_chunks(self) -> DataFrame:
        """Build tiles that compare all members within each chunk.

        A block's chunks form a binary tree, and a sample of each chunk is replicated to its parent.
        This connects a large near-duplicate cluster across chunks without pairing the chunks.
        """
        member_id = col("doc_id")
        chunk = _assign_chunk(col("chunks"))
        is_replicated = (chunk > 0) & (
            pmod(xxhash64(member_id), lit(_MEMBERS_PER_REPRESENTATIVE)) == 0
        )
        chunk_ids = when(is_replicated, array(chunk, shiftright(chunk, 1))).otherwise(
            array(chunk)
        )
        return self.members.withColumn("chunk", explode(chunk_ids)).withColumns(
            {"tile": xxhash64("block", "chunk"), "side": member_id, "label": member_id}
        )

    def chunk_pairs(self, labelled: DataFrame) -> DataFrame:
        """Build tiles that cover every pair of members of a block with a different ``label``.

        Members with the block's highest-weight label get dedicated chunks, which need not be paired
        with each other. Members are compared if they are on a different ``side`` of their tile.
        """
        label_stats = labelled.groupBy("block", "label").agg(
            F.sum("weight").alias("weight"), count("*").alias("size")
        )
        layouts = label_stats.groupBy("block").agg(
            F.max(struct("weight", "label"))["label"].alias("main_label"),
            ceil_div(F.max("weight"), self._chunk_weight).alias("main_chunks"),
            ceil_div(F.sum("weight") - F.max("weight"), self._chunk_weight).alias(
                "mixed_chunks"
            ),
            F.sum("size").alias("size"),
        )
        n_main = col("main_chunks")
        n_mixed = col("mixed_chunks")
        members = skew_safe_lookup(
            labelled, self._keep(layouts.where(n_mixed > 0)), "block", "size"
        )

        is_main = col("label") == col("main_label")
        chunk = when(is_main, n_mixed + _assign_chunk(n_main)).otherwise(
            _assign_chunk(n_mixed)
        )
        partners = sequence(
            lit(0), when(is_main, n_mixed).otherwise(n_mixed + n_main) - 1
        )
        partner = col("partner")
        return members.withColumn("partner", explode(partners)).withColumns(
            {
                "tile": xxhash64(
                    "block", least(chunk, partner), greatest(chunk, partner)
                ),
                "side": when(chunk == partner, col("doc_id")).otherwise(chunk),
            }
        )

    def screened(self, tiles: DataFrame, members: DataFrame) -> DataFrame:
        """Filter the tile rows of ``members`` to candidates, based on their count vectors."""
        tiles = tiles.select("tile", "side", "label", "weight", "doc_id")
        vectors, _ = split_by_bloom_filter(
            self._profiles.select("doc_id", "counts"), members, "doc_id"
        )
        points = tiles.join(vectors.hint("merge"), "doc_id")
        points = points.repartition("tile").sortWithinPartitions("tile")
        schema = "doc_id long, tile long, side long, label long, weight long"
        return self._keep(
            map_batches(points, tasks.screen, schema, similarity=self._similarity)
        )

    def texts_of(self, docs: DataFrame) -> DataFrame:
        """Fetch and checkpoint the text of the given documents to avoid rescanning the corpus."""
        texts, _ = split_by_bloom_filter(self._texts, docs, "doc_id")
        return self._keep(
            texts.join(docs.select("doc_id").hint("merge"), "doc_id", "left_semi")
        )

    def links(
        self, tiles: DataFrame, texts: DataFrame, spanning: bool = True
    ) -> DataFrame:
        """Return verified pairs from filtered tiles; with ``spanning``, only enough to connect them."""
        n_bytes = (
            _BYTES_PER_WEIGHT * tiles.agg(null_to_zero(F.sum("weight"))).first()[0]
        )
        candidates = tiles.join(texts.hint("merge"), "doc_id")
        candidates = candidates.repartition(
            estimate_partition_count(self._spark, n_bytes), "tile"
        )
        return map_batches(
            candidates.sortWithinPartitions("tile"),
            tasks.verify,
            "doc_id long, other_id long, n_shared long, n_union long",
            similarity=self._similarity,
            spanning=spanning,
        )

    def classes(self, roots: DataFrame) -> DataFrame:
        """Assign each document to the connected component of its shingle set's representative."""
        sets = self._keep(
            self._sets.join(roots, col("representative") == col("node"), "left")
        )
        docs = self._profiles.select("doc_id", "n_shingles", "fingerprint")
        id_if_empty = when(col("n_shingles") == 0, col("doc_id"))
        return skew_safe_lookup(docs, sets, "fingerprint", "copies").select(
            "doc_id",
            "n_shingles",
            coalesce(id_if_empty, "root", "representative").alias("component_id"),
            coalesce(id_if_empty, "representative").alias("representative"),
        )

    def _heat(self, n_slices: int) -> np.ndarray:
        """Build a shingle frequency sketch, scoring each counter by its log2 excess over noise."""
        schema = "slice long, counters binary"
        width = self._similarity.words
        texts = self._texts.select("text")
        partial_counts = map_batches(
            texts, tasks.count_shingles, schema, width=width, n_slices=n_slices
        )
        counters = np.zeros((n_slices, tasks.SKETCH_SLICE), np.int64)
        total_counts = map_batches(
            partial_counts.repartition("slice"), tasks.add_slices, schema
        )
        for slice_index, counter_bytes in total_counts.collect():
            counters[slice_index] = np.frombuffer(counter_bytes, np.int64)
        median = np.median(counters)
        excess = (counters.ravel() - median) / (4 * np.sqrt(median) + 4)
        return np.ceil(np.log2(np.maximum(excess, 1))).astype(np.uint8)

    def _blocks(self, max_chunk_weight: int) -> tuple[DataFrame, int]:
        """Assign sets to blocks and return the membership table and the target chunk weight.

        Each row has the member's ``block`` and ``weight``, and the block's number of ``chunks``.
        """
        with steps(self._spark) as temp_checkpoint:
            weight = (col("n_shingles") + _MEMBER_WEIGHT).alias("weight")
            postings = self._distinct_profiles().select(
                "doc_id", weight, explode("prefix").alias("shingle")
            )
            shingles = postings.groupBy("shingle").agg(
                F.min("doc_id").alias("block"), count("*").alias("size")
            )
            shared_shingles = temp_checkpoint(shingles.where("size > 1"))
            postings, _ = split_by_bloom_filter(postings, shared_shingles, "shingle")
            members = skew_safe_lookup(
                postings.hint("merge"), shared_shingles, "shingle", "size"
            )
            members = temp_checkpoint(
                members.select("block", "doc_id", "weight").distinct()
            )

            # Also try to keep each chunk within the average weight of a shuffle partition.
            n_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
            partition_weight = (
                members.agg(null_to_zero(F.sum("weight"))).first()[0] // n_partitions
            )
            chunk_weight = min(
                max_chunk_weight,
                max(partition_weight, max_chunk_weight // _CHUNK_RANGE, 1),
            )
            blocks = members.groupBy("block").agg(
                ceil_div(F.sum("weight"), chunk_weight).alias("chunks"),
                count("*").alias("size"),
            )
            members = skew_safe_lookup(
                members, temp_checkpoint(blocks), "block", "size"
            )
            return self._keep(members.drop("size")), chunk_weight

    def _distinct_profiles(self) -> DataFrame:
        duplicate_sets = self._sets.where("copies > 1")
        candidates, unique = split_by_bloom_filter(
            self._profiles, duplicate_sets, "fingerprint"
        )
        representatives = self._sets.select(col("representative").alias("doc_id"))
        return unique.unionByName(
            candidates.join(representatives.hint("merge"), "doc_id", "left_semi")
        )


def _assign_chunk(n_chunks: Column) -> Column:
    return pmod(xxhash64("block", "doc_id"), n_chunks)
