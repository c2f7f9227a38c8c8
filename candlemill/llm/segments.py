"""Split texts into overlapping segments so that duplicate windows can be found within each shard.

A window is a substring of ``length`` bytes. Its anchor is its minimizer (Roberts et al., 2004): the
shorter substring within it that has the minimum hash. Adjacent windows usually share an anchor, and
the text covered by such a run of windows is a segment. Every window belongs to exactly one segment,
and identical windows have identical anchors wherever they occur.
"""

from typing import NamedTuple

import numpy as np

from candlemill.llm.arrays import GOLDEN_RATIO_64, sliding_uint64_view

MAX_WINDOWS = 27

# Number of windows per block during anchor selection, sized to keep the hashes in the CPU cache.
_BLOCK_SIZE = 2**15
_POSITION_MASK = np.uint64(2 * _BLOCK_SIZE - 1)


class Segments(NamedTuple):
    """Segments of a batch of texts. Positions are relative to the start of the first text."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor_at: np.ndarray


def anchor_length(length: int) -> int:
    """Return the anchor length that limits a segment to at most ``MAX_WINDOWS`` windows."""
    if length < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    return max(length - MAX_WINDOWS + 1, 8)


def find_segments(data: np.ndarray, offsets: np.ndarray, length: int) -> Segments:
    """Split the texts in ``data``, delimited by ``offsets``, into segments."""
    anchor_pos = _find_anchor_positions(data, length)
    is_start = np.ones(len(anchor_pos), bool)
    is_start[1:] = anchor_pos[1:] != anchor_pos[:-1]
    is_start[offsets[offsets < len(is_start)]] = True
    start = np.flatnonzero(is_start)
    text_idx = np.searchsorted(offsets, start, side="right") - 1
    last_window = np.append(start[1:], len(is_start))[: len(start)] - 1
    size = np.minimum(last_window + length, offsets[text_idx + 1]) - start
    is_valid = size >= length
    return Segments(
        text_idx[is_valid], start[is_valid], size[is_valid], anchor_pos[start[is_valid]]
    )


def hash_anchors(
    data: np.ndarray, positions: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash the anchor-length substrings that start at ``positions``."""
    last_offset = anchor_length(length) - 8
    words = sliding_uint64_view(data)
    hashes = GOLDEN_RATIO_64
    for offset in [*range(0, last_offset, 8), last_offset]:
        hashes = (hashes ^ words[offset:][positions]) * GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(29)
    return hashes


def _find_anchor_positions(data: np.ndarray, length: int) -> np.ndarray:
    """Return the start position of each window's anchor, choosing the leftmost on ties."""
    n_candidates = length - anchor_length(length) + 1
    positions = np.empty(max(len(data) - length + 1, 0), np.int32)
    for start in range(0, len(positions), _BLOCK_SIZE):
        n_hashes = min(_BLOCK_SIZE, len(positions) - start) + n_candidates - 1
        minimizers = (
            hash_anchors(data, slice(start, start + n_hashes), length) & ~_POSITION_MASK
        )
        minimizers |= np.arange(n_hashes, dtype=np.uint64)
        n_covered = 1
        while step := min(n_covered, n_candidates - n_covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered += step
        positions[start : start + _BLOCK_SIZE] = (
            minimizers & _POSITION_MASK
        ) + np.uint64(start)
    return positions
