"""Vectorized helpers for ragged arrays: variable-length lists stored in one flat array."""

import numpy as np
import pyarrow as pa

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list, returning zero for empty lists."""
    non_empty = offsets[1:] > offsets[:-1]
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty])
    totals = np.zeros(len(non_empty), dtype=non_empty_sums.dtype)
    totals[non_empty] = non_empty_sums
    return totals


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions inside any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)


def group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return stable sort indices for integer keys, and the group offsets in that order.

    Packing each key's index into the low bits and sorting is several times faster than argsort.
    Wide keys lose their high bits, so a few distinct hashes may collide in the same group.
    """
    index_bits = len(keys).bit_length()
    packed = keys.astype(np.uint64) << index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    offsets = run_offsets(packed >> index_bits)
    packed &= np.uint64((1 << index_bits) - 1)
    return packed.view(np.int64), offsets


def estimate_hash_counts(hashes: np.ndarray) -> np.ndarray:
    """Estimate each hash's frequency. Equal hashes get the same count, never an underestimate."""
    order, offsets = group_by_key(hashes)
    group_sizes = np.diff(offsets).astype(np.int32)
    counts = np.empty(len(hashes), dtype=np.int32)
    counts[order] = np.repeat(group_sizes, group_sizes)
    return counts


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of an Arrow string array, which must not contain nulls."""
    _, offsets, data = (binary := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and offset buffers."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def make_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from list lengths and flat values."""
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list in an Arrow array, treating nulls as empty lists."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is deterministic across processes."""
    data, offsets = strings_to_buffers(strings)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lengths = np.diff(offsets)
    block_counts = (lengths + 7) // 8
    block_offsets = 8 * concat_ranges(0, block_counts)
    remaining_bytes = np.repeat(lengths, block_counts) - block_offsets
    blocks = (
        uint64_windows[np.repeat(offsets[:-1], block_counts) + block_offsets]
        & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
    )
    return segment_sums(
        mix64(blocks ^ mix64(remaining_bytes)), lengths_to_offsets(block_counts)
    )
