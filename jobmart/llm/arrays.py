"""Convert between Arrow columns and flat NumPy arrays in slices of bounded size."""

import gc
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 * 2**20


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def bounded_slices(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices totalling at most ``max_bytes`` each. A longer string gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(values).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def release_memory() -> None:
    """Release unused memory to the operating system.

    Python workers are reused across tasks, and Arrow and NumPy would otherwise each retain their
    peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_slices(
    batches: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield ``batches`` split by :func:`bounded_slices`, replacing nulls with empty strings."""
    # Reference cycles keep the caches from the worker's previous task alive.
    gc.collect()
    for batch in batches:
        release_memory()
        texts = batch.fill_null("") if batch.null_count else batch
        for row_slice in bounded_slices(texts, max_bytes):
            yield texts[row_slice]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and row offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Split ``data`` at the element ``offsets`` into an Arrow array of raw bytes."""
    offset_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        arrow_type, len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
