"""NumPy and Arrow helpers shared by the task functions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in slices of about this size to bound the memory used by temporary arrays.
SLICE_BYTES = 2**19

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to well-distributed uint64s with the bijective SplitMix64 finalizer."""
    values = values.view(np.uint64)
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows equal in all columns."""
    num_rows = len(columns[0])
    is_run_start = np.zeros(num_rows, bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=num_rows)


def find_true_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values."""
    padded = np.concatenate(([False], mask, [False]))
    boundaries = np.flatnonzero(padded[1:] != padded[:-1])
    return boundaries[0::2].copy(), boundaries[1::2].copy()


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `keys` found in `sorted_keys`, and each one's first index there."""
    if not len(sorted_keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    positions = np.searchsorted(sorted_keys, keys)
    matched_indices = np.flatnonzero(sorted_keys.take(positions, mode="clip") == keys)
    return matched_indices, positions[matched_indices]


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), pa.array(values)
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split `values` into consecutive byte strings, with `lengths` measured in elements."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_binary_array(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Concatenate the byte strings in `column` into a flat array of `dtype`."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def slice_by_size(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices whose total size exceeds `target_size` by at most one row."""
    for start, length in zip(*find_runs(lengths_to_offsets(sizes)[:-1] // target_size)):
        yield slice(int(start), int(start + length))


def get_text_sizes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return each text's byte length plus one, so null and empty texts have a nonzero size."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into slices bounded by the size of their `text` column."""
    for batch in batches:
        for row_slice in slice_by_size(get_text_sizes(batch["text"]), target_bytes):
            yield batch[row_slice]


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert each text to bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def to_strings(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode each text, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def to_code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of `text`."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def to_bitset(positions: np.ndarray | list[int], size: int) -> int:
    """Return an integer with the bits at `positions` set. All positions must be below `size`."""
    flags = np.zeros(size, bool)
    flags[positions] = True
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def release_freed_memory() -> None:
    """Release unused Arrow memory pool allocations, since Python workers outlive their tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_dict_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[dict]:
    """Yield the rows of `batches` as dicts, converting `chunk_size` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch[start : start + chunk_size].to_pylist()


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Group `rows` into record batches of up to `batch_size` rows."""
    rows = iter(rows)
    while chunk := list(islice(rows, batch_size)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
