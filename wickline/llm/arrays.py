"""NumPy helpers for hash keys and ragged arrays, which are stored as flat values plus row ``offsets``."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

# The multipliers of the SplitMix64 finalizer.
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MIX_A
    mixed ^= mixed >> 27
    mixed *= _MIX_B
    mixed ^= mixed >> 31
    return mixed


def hash_windows(keys: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash the sliding window of ``width`` keys starting at each position. Windows near the end are truncated."""
    base = mix64(np.array([seed + 1]))[0] | np.uint64(1)
    hashes = keys.copy()
    for shift in range(1, width):
        hashes *= base
        hashes[:-shift] += keys[shift:]
    return mix64(hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row independently, so neighboring rows cannot affect the result."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def mark_windows(start_mask: np.ndarray, width: int) -> np.ndarray:
    """Return a mask covering ``width`` positions from each true entry in ``start_mask``."""
    window_mask = start_mask.copy()
    for shift in range(1, width):
        window_mask[shift:] |= start_mask[:-shift]
    return window_mask


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct key, and the factorized code of every key."""
    codes, unique_keys = pd.factorize(keys)
    indices = np.empty(len(unique_keys), np.int64)
    indices[codes] = np.arange(len(keys))
    return indices, codes


def find(keys: np.ndarray, unique_keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``unique_keys``, or -1 if it is missing."""
    return pd.Index(unique_keys).get_indexer(keys)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes sum to at most ``max_size``. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode a ragged array as an Arrow binary array holding each row's raw bytes."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(
    rows: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary or string ``rows`` into flat values and row offsets. Rows must not be null."""
    rows = rows.cast(pa.large_binary())
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    if not len(rows):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = rows.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(rows) + 1, 8 * rows.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
