"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

Batches = Iterable[pa.RecordBatch]

_BYTES_PER_ROW = 32


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def chunk_runs(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges of consecutive runs totalling at most ``max_size``, or one larger run."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, which must have no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose rows are the bytes of ``values`` between consecutive offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_rows(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Split ``values`` into views between consecutive offsets."""
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def split_batches(
    batches: Batches, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``target_bytes`` in ``column``, to bound the size of derived arrays."""
    for batch in batches:
        _, offsets = flatten_bytes(batch[column])
        for start, end in chunk_runs(
            offsets + _BYTES_PER_ROW * np.arange(len(offsets)), target_bytes
        ):
            yield batch.slice(start, end - start)


def split_batches_by_key(
    batches: Batches, key_col: str, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split like ``split_batches``, keeping rows with the same key together.

    The input must be sorted by ``key_col``.
    """
    pending, pending_key = [], None
    for batch in split_batches(batches, column, target_bytes):
        keys = batch[key_col].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending_key != keys[-1]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
        pending_key = keys[-1]
    if pending:
        yield pa.concat_batches(pending)
