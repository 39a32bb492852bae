"""Arrow batch functions for the Jaccard join. See ``jaccard`` for the overall pipeline."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast

from forgepulse.llm.arrays import (
    Batches,
    build_binary_column,
    sizes_to_offsets,
    split_batches,
    split_batches_by_key,
)
from forgepulse.llm.count_rtree import CountRTree
from forgepulse.llm.shingles import (
    SimilarityConfig,
    count_vector,
    assign_hash_groups,
    intersection_size,
    build_shingle_sets,
)

SKETCH_SLICE = 4_096

PROFILE_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, counts binary, prefix array<long>"

# Number of hash groups in shuffled count vectors and in those built locally from the text.
_SHUFFLED_GROUPS = 256
_LOCAL_GROUPS = 1_024

_BATCH_BYTES = 512 * 1024


def count_shingles(
    batches: Batches, width: int, n_slices: int
) -> Iterator[pa.RecordBatch]:
    """Build one sketch of shingle document frequencies per task and yield it in slices."""
    counters = np.zeros(n_slices * SKETCH_SLICE, np.uint32)
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        shingles = np.concatenate(build_shingle_sets(batch["text"], width))
        np.add.at(counters, assign_hash_groups(shingles, len(counters)), np.uint32(1))
    if counters.any():
        slices = build_binary_column(counters, SKETCH_SLICE * np.arange(n_slices + 1))
        yield pa.record_batch({"slice": np.arange(n_slices), "counters": slices})


def add_slices(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Sum the per-task counters for each sketch slice as 64-bit integers."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for slice_id, counters in zip(
            batch["slice"].to_pylist(), batch["counters"].to_pylist()
        ):
            total = totals.setdefault(slice_id, np.zeros(SKETCH_SLICE, np.int64))
            total += np.frombuffer(counters, np.uint32)
    for slice_id, total in totals.items():
        yield pa.record_batch({"slice": [slice_id], "counters": [total.tobytes()]})


def profile(
    batches: Batches, similarity: SimilarityConfig, heat: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Compute each shingle set's size, 128-bit fingerprint, count vector and prefix.

    The prefix holds the rarest shingles according to ``heat``, the broadcast frequency sketch.
    """
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        shingle_sets, prefixes = build_shingle_sets(batch["text"], similarity.words), []
        for shingles in shingle_sets:
            order = np.argsort(
                heat.value[assign_hash_groups(shingles, len(heat.value))], kind="stable"
            )
            prefixes.append(shingles[order[: similarity.prefix_length(len(shingles))]])
        offsets = sizes_to_offsets(list(map(len, prefixes)))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": list(map(len, shingle_sets)),
                "fingerprint": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                "counts": [
                    count_vector(s, _SHUFFLED_GROUPS).tobytes() for s in shingle_sets
                ],
                "prefix": pa.ListArray.from_arrays(
                    offsets, np.concatenate(prefixes).view(np.int64)
                ),
            }
        )


def screen(batches: Batches, similarity: SimilarityConfig) -> Iterator[pa.RecordBatch]:
    """Filter each tile to the members with at least one candidate match in the R-tree."""
    for batch in split_batches_by_key(batches, "tile", "counts", _BATCH_BYTES):
        yield batch.drop_columns("counts").filter(
            _find_members_with_candidates(batch, similarity)
        )


def verify(
    batches: Batches, similarity: SimilarityConfig, spanning: bool
) -> Iterator[pa.RecordBatch]:
    """Verify the R-tree's candidate pairs and yield the matches as edges between member labels.

    With ``spanning``, pairs that are already connected are skipped, so a tile of near-duplicates
    costs one comparison per member.
    """
    for batch in split_batches_by_key(batches, "tile", "text", _BATCH_BYTES):
        edges = np.array(
            list(_find_similarity_edges(batch, similarity, spanning)), np.int64
        ).reshape(-1, 4)
        yield pa.record_batch(
            list(edges.T.copy()), ["doc_id", "other_id", "n_shared", "n_union"]
        )


def _find_members_with_candidates(
    members: pa.RecordBatch, similarity: SimilarityConfig
) -> np.ndarray:
    vectors = members["counts"].to_pylist()
    counts = [
        np.frombuffer(vector, f"u{len(vector) // _SHUFFLED_GROUPS}")
        for vector in vectors
    ]
    tiles, sides, labels = (
        members[name].to_numpy() for name in ("tile", "side", "label")
    )
    has_candidate = np.zeros(len(members), bool)

    def pair_filter(left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        is_eligible = (sides[left_rows] != sides[right_rows]) & (
            labels[left_rows] != labels[right_rows]
        )
        return is_eligible & ~(has_candidate[left_rows] & has_candidate[right_rows])

    for left_rows, right_rows in CountRTree(np.stack(counts), tiles).candidate_pairs(
        similarity, pair_filter
    ):
        has_candidate[left_rows] = has_candidate[right_rows] = True
    return has_candidate


def _find_similarity_edges(
    members: pa.RecordBatch, similarity: SimilarityConfig, spanning: bool
) -> Iterator[tuple[int, int, int, int]]:
    shingle_sets = build_shingle_sets(members["text"], similarity.words)
    counts = np.stack(
        [count_vector(shingles, _LOCAL_GROUPS) for shingles in shingle_sets]
    )
    tiles, sides, labels = (
        members[name].to_numpy() for name in ("tile", "side", "label")
    )
    roots = labels.copy()

    def pair_filter(left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        return (sides[left_rows] != sides[right_rows]) & (
            roots[left_rows] != roots[right_rows]
        )

    for left_rows, right_rows in CountRTree(counts, tiles).candidate_pairs(
        similarity, pair_filter
    ):
        for left, right in zip(left_rows.tolist(), right_rows.tolist()):
            min_root, max_root = sorted((roots[left], roots[right]))
            if min_root == max_root:
                continue
            n_shared = intersection_size(shingle_sets[left], shingle_sets[right])
            total_size = len(shingle_sets[left]) + len(shingle_sets[right])
            if not similarity.suffices(n_shared, total_size):
                continue
            if spanning:
                roots[roots == max_root] = min_root
            else:
                yield min_root, max_root, n_shared, total_size - n_shared
    # Link each label to the smallest in its component to speed up the connected components step.
    is_merged = roots != labels
    for root, label in set(zip(roots[is_merged].tolist(), labels[is_merged].tolist())):
        yield root, label, 0, 0
