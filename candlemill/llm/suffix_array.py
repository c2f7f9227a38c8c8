"""Find maximal repeats in short strings using an enhanced suffix array.

Follows Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays"
(2004). Suffixes with a common prefix form an interval of the array, and a single stack-based scan
traverses the tree of these longest common prefix (LCP) intervals. Each interval is a right-maximal
repeat. It is also left-maximal if the bytes preceding its suffixes are not all the same.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from candlemill.llm.arrays import sizes_to_offsets, gather_byte_windows, enumerate_runs


class Repeats(NamedTuple):
    """Maximal repeats and their occurrences.

    ``length`` and ``members`` (the occurrence count) have one entry per repeat. ``string`` and
    ``offset`` have one entry per occurrence, grouped by repeat.
    """

    length: np.ndarray
    members: np.ndarray
    string: np.ndarray
    offset: np.ndarray


def find_maximal_repeats(
    data: np.ndarray,
    string_offsets: np.ndarray,
    copy_counts: np.ndarray,
    is_isolated: np.ndarray,
    min_length: int,
) -> Repeats:
    """Return all maximal repeats of at least ``min_length`` bytes, with all their occurrences.

    The strings in ``data`` are delimited by ``string_offsets`` and must be distinct and at least
    ``min_length`` bytes long. ``copy_counts`` gives the number of copies each string represents.
    ``is_isolated`` flags strings known to share no substring of that length with any other
    position. These can only repeat in full, so their proper suffixes are excluded from the sort.
    """
    string_idx, offset = enumerate_runs(
        np.where(is_isolated, 1, np.diff(string_offsets) - min_length + 1)
    )
    starts = string_offsets[string_idx] + offset
    sizes = string_offsets[string_idx + 1] - starts
    order, lcp = _build_suffix_array(data, starts, sizes)
    string_idx = string_idx[order]
    offset = offset[order]
    starts = starts[order]
    sizes = sizes[order]
    lcp[lcp < min_length] = 0

    intervals = np.array(list(_lcp_intervals(lcp)), np.int64).reshape(-1, 3)
    # A suffix with multiple copies is also an interval, unless it is a prefix of an adjacent one.
    leaves = np.flatnonzero(
        (copy_counts[string_idx] > 1) & (sizes > np.maximum(lcp[:-1], lcp[1:]))
    )
    length, first, end = np.concatenate(
        [intervals, np.column_stack([sizes[leaves], leaves, leaves + 1])]
    ).T

    prev_bytes = data[starts - 1]
    cum_changes = sizes_to_offsets(prev_bytes[1:] != prev_bytes[:-1])
    cum_starts = sizes_to_offsets(offset == 0)
    left_maximal = (cum_changes[end - 1] > cum_changes[first]) | (
        cum_starts[end] > cum_starts[first]
    )
    length, first, n_members = (
        length[left_maximal],
        first[left_maximal],
        (end - first)[left_maximal],
    )
    repeat_idx, member_idx = enumerate_runs(n_members)
    return Repeats(
        length,
        n_members,
        string_idx[first[repeat_idx] + member_idx],
        offset[first[repeat_idx] + member_idx],
    )


def _build_suffix_array(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its LCP array, which is padded with 0 at both ends."""
    width = int(sizes.max())
    sort_keys = gather_byte_windows(data, starts, width + 4)
    sort_keys *= np.arange(width + 4, dtype=np.int32) < sizes.astype(np.int32)[:, None]
    # Append the size as a tiebreaker so a suffix sorts before one that extends it with zero bytes.
    sort_keys[:, width:] = sizes.astype(">u4").view(np.uint8).reshape(-1, 4)
    order = np.argsort(sort_keys.view(f"V{width + 4}").ravel(), kind="stable")
    sort_keys, sizes = sort_keys[order], sizes[order]
    mismatches = sort_keys[1:] != sort_keys[:-1]
    mismatches[:, width] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(sizes[1:], sizes[:-1]))
    return order, np.concatenate([[0], lcp, [0]])


def _lcp_intervals(lcp: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Yield (prefix length, first index, exclusive end) for each LCP interval in post-order."""
    change_points = np.flatnonzero(np.diff(lcp)) + 1
    stack = [(0, 0)]
    for boundary, length in zip(change_points.tolist(), lcp[change_points].tolist()):
        first = boundary - 1
        while length < stack[-1][0]:
            interval_lcp, first = stack.pop()
            yield interval_lcp, first, boundary
        if length > stack[-1][0]:
            stack.append((length, first))
