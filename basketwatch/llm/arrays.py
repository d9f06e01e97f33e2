"""Vectorized NumPy and Arrow helpers for processing text in size-bounded batches within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketwatch.operators.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

PORTION_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, FIRST_MIXER, SECOND_MIXER = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * FIRST_MIXER
    values = (values ^ (values >> 27)) * SECOND_MIXER
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def iter_chunk_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` bounds of consecutive chunks that exceed ``target_size`` by at most their last item."""
    return pairwise(
        [
            *np.flatnonzero(
                run_start_mask(sizes_to_offsets(sizes)[:-1] // target_size)
            ).tolist(),
            len(sizes),
        ]
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str,
    target_bytes: int = PORTION_BYTES,
    min_row_bytes: int = 1,
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices holding about ``target_bytes`` of ``column`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in iter_chunk_bounds(
            np.maximum(sizes, min_row_bytes), target_bytes
        ):
            yield batch.slice(start, stop - start)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between consecutive offsets into one binary each, avoiding a Spark row per value."""
    values = np.ascontiguousarray(values)
    width = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * width),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per lowercased word, split on ASCII whitespace, and each text's offset into the hashes."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(texts), " " * 8, "")
    )
    in_word = (data != 32) & ((data < 9) | (data > 13))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    lengths = ends - starts

    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    hashes = (
        mix64(uint64_windows[starts] << excess_bits)
        + lengths.astype(np.uint64) * GOLDEN
    )

    long_idx = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_idx] - 1) // 8
    block_idx = concat_ranges(1, n_extra)
    block_pos = np.minimum(
        np.repeat(starts[long_idx], n_extra) + 8 * block_idx,
        np.repeat(ends[long_idx] - 8, n_extra),
    )
    block_hashes = mix64(
        uint64_windows[block_pos] + block_idx.astype(np.uint64) * GOLDEN
    )
    hashes[long_idx] = mix64(
        hashes[long_idx] + np.add.reduceat(block_hashes, sizes_to_offsets(n_extra)[:-1])
    )
    return hashes, np.searchsorted(starts, offsets)


def sorted_unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values, their counts and the new row offsets. Sorts ``values`` in place."""
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_run_start = np.append(run_start_mask(values), True)
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )
