"""Interpolated Kneser-Ney character language models, stored as sorted arrays of n-gram hashes."""

import unicodedata
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    distinct,
    flatten_bytes,
)

# Unseen characters back off to a uniform distribution over an alphabet of this size.
ALPHABET_SIZE = 2**16

_SPACE = ord(" ")


class CharNgrams(NamedTuple):
    """Dictionary-encoded character n-grams for a batch of texts.

    Each row of ``points`` holds the code points of one distinct n-gram. The row indices for text i
    are ``numbers[bounds[i]:bounds[i+1]]``.
    """

    points: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray


def extract_char_ngrams(texts: pa.Array, order: int) -> CharNgrams:
    """Extract the n-gram ending at each character of each text, including a trailing space.

    Letters are lowercased, and each run of characters other than letters and marks is collapsed
    into a single space.
    """
    prefix, suffix, separator = (
        pa.scalar(" " * count, texts.type) for count in (order - 1, 1, 0)
    )
    padded = pc.binary_join_element_wise(prefix, texts, suffix, separator)
    offsets = sizes_to_offsets(pc.utf8_length(padded).to_numpy())
    joined = str(flatten_bytes(padded)[0], "utf-8")
    code_points = _normalize_code_points(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    )

    is_prefix = np.zeros(len(code_points), bool)
    is_prefix[offsets[:-1, None] + np.arange(order - 1)] = True
    is_space = code_points == _SPACE
    keep_mask = is_prefix | ~(is_space & np.roll(is_space, 1))
    code_points = code_points[keep_mask]
    is_prefix = is_prefix[keep_mask]
    starts = np.flatnonzero(~is_prefix) - (order - 1)
    if not len(starts):
        return CharNgrams(
            np.empty((0, order), np.uint32), starts, np.zeros_like(offsets)
        )
    windows = np.lib.stride_tricks.sliding_window_view(code_points, order)
    ngram_ids, unique_idx = distinct(_hash_ngrams(windows)[starts])
    text_starts = np.append(np.flatnonzero(is_prefix)[:: order - 1], len(code_points))
    return CharNgrams(
        windows[starts[unique_idx]], ngram_ids, np.searchsorted(starts, text_starts)
    )


@dataclass(frozen=True)
class HashArray:
    """A lookup table keyed by sorted 64-bit hashes and queried by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array, length: int, values: np.ndarray) -> "HashArray":
        """Build a table mapping ``strings``, each ``length`` characters long, to ``values``."""
        code_points = np.frombuffer(
            str(flatten_bytes(strings)[0], "utf-8").encode("utf-32-le"), np.uint32
        )
        hashes = _hash_ngrams(code_points.reshape(len(strings), length))
        sort_idx = np.argsort(hashes)
        return cls(hashes[sort_idx], values[sort_idx])

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each hash, or ``default`` if the hash is missing."""
        if not len(self.hashes):
            return np.full(len(hashes), default)
        idx = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[idx] == hashes, self.values[idx], default)


class NgramLevel(NamedTuple):
    """Discounted probabilities (``shares``) and backoff weights (``leftovers``) for one order."""

    length: int
    shares: HashArray
    leftovers: HashArray


def compute_probabilities(
    levels: list[NgramLevel], code_points: np.ndarray
) -> np.ndarray:
    """Return the probability of each row's last character given the preceding characters.

    ``levels`` must be sorted by ascending n-gram order.
    """
    probs = np.full(len(code_points), 1 / ALPHABET_SIZE)
    for length, discounted, backoff in levels:
        ngrams = code_points[:, -length:]
        probs = (
            discounted.get(_hash_ngrams(ngrams), 0)
            + backoff.get(_hash_ngrams(ngrams[:, :-1]), 1) * probs
        )
    return probs


def _hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(code_points), np.uint64)
    for column in code_points.T:
        hashes ^= column
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letters, preserve marks, and replace all other characters with spaces."""
    lookup = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(lookup):
        is_letter_or_mark = unicodedata.category(chr(code_point))[0] in "LM"
        lookup[code_point] = (
            ord(chr(code_point).lower()[0]) if is_letter_or_mark else _SPACE
        )
    return lookup.take(code_points)
