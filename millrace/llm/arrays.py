"""NumPy helpers for hashes, runs and spans, used to process batches of text within a task."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def hash64(values: np.ndarray) -> np.ndarray:
    """Compute a collision-free 64-bit hash of each integer."""
    hashes = values.astype(np.uint64)
    hashes += _GOLDEN
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def hash_combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each hash in ``left`` with the corresponding integer in ``right`` into an order-dependent hash."""
    return hash64(left * _GOLDEN + right.astype(np.uint64, copy=False))


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset of ``data``, zero-padding the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run in which all ``keys`` are constant."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment ID and index within that segment, given consecutive segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def find_duplicate_indices(keys: np.ndarray) -> np.ndarray:
    """Return the indices of all keys that occur more than once, grouped by key."""
    order = keys.argsort()
    sorted_keys = keys[order]
    equals_previous = sorted_keys[1:] == sorted_keys[:-1]
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[1:] = equals_previous
    is_duplicate[:-1] |= equals_previous
    return order.compress(is_duplicate)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum integer ``values`` for each of ``num_groups`` groups."""
    return np.bincount(group_ids, values, num_groups).astype(np.int64)


def collect_by_group(
    group_ids: np.ndarray, values: pa.Array, num_groups: int
) -> pa.ListArray:
    """Collect ``values`` into one list per group. The values must already be sorted by group ID."""
    return pa.ListArray.from_arrays(
        pa.array(
            sizes_to_offsets(np.bincount(group_ids, minlength=num_groups)), pa.int32()
        ),
        values,
    )
