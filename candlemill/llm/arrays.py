"""Conversions between variable-length Arrow arrays and flat NumPy arrays."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# Odd hash multiplier with good bit mixing: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per slice between consecutive item offsets."""
    byte_offsets = np.asarray(offsets, np.int64) * items.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(items.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


def gather_byte_windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a matrix with ``width`` bytes per start offset, zero-padded past the end of data."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.lib.stride_tricks.sliding_window_view(padded, width)[starts]


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view with a little-endian uint64 at every byte offset of the last axis."""
    shape = (*data.shape[:-1], max(data.shape[-1] - 7, 0))
    return np.ndarray(shape, "<u8", data, strides=data.strides)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values, returning their codes and one input position per distinct value."""
    encoded = pc.dictionary_encode(pa.array(values))
    codes = encoded.indices.to_numpy()
    positions = np.empty(len(encoded.dictionary), np.int64)
    positions[codes] = np.arange(len(values))
    return codes, positions


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning all words in order and each word's row index."""
    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.greater(pc.binary_length(tokens.flatten()), 0)
    return (
        tokens.flatten().filter(non_empty),
        pc.list_parent_indices(tokens).filter(non_empty).to_numpy(),
    )


def xxh64(values: pa.Array, seed: int = 42) -> np.ndarray:
    """Compute the unsigned XXH64 hash of each value's bytes."""
    items = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, items, repeat(seed)), np.uint64, len(items))
