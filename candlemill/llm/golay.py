"""Fuzzy hash keys from the binary Golay code: fingerprints within Hamming distance 4 share a key.

The (23, 12) Golay code is perfect, so every 23-bit word decodes to a unique codeword within
distance 3. Decoding a word and its 23 single-bit neighbors gives one or six codewords. Two words
within distance 2 share a neighbor, and therefore a codeword.

A fingerprint is split into three segments of two halves each. A key concatenates a codeword index
of one segment with two exact halves of the others, about 33 bits in total. With at most four bit
errors, either one segment is error-free and another has at most two errors, or two segments each
have one error, and so an error-free half, while the third has at most two. Both cases share a key.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_MAX_CODEWORDS = 6
# Bit offsets of the half segments in a fingerprint, and their maximum width.
_HALF_WORD_OFFSETS = (0, 11, 22, 33, 43, 54, 64)
_HALF_WORD_BITS = 11


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode each 23-bit word and its neighbors; return parallel word and codeword indices."""
    corrections = _build_correction_table()[_compute_syndromes(words)]
    word_idx, slot = np.nonzero(corrections >= 0)
    return word_idx, (words[word_idx] ^ corrections[word_idx, slot]) >> _CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices and keys, about 96 per signed 64-bit fingerprint."""

    def extract_halves(start: int, count: int) -> np.ndarray:
        width = _HALF_WORD_OFFSETS[start + count] - _HALF_WORD_OFFSETS[start]
        return fingerprints >> _HALF_WORD_OFFSETS[start] & (1 << width) - 1

    row_indices, keys = [], []
    for segment in range(3):
        row_idx, codeword_idx = nearby_codewords(extract_halves(2 * segment, 2))
        other_halves = [
            extract_halves(half, 1)[row_idx]
            for half in range(6)
            if half // 2 != segment
        ]
        for first, second in combinations(other_halves, 2):
            layout_id = len(keys)
            exact_bits = (
                layout_id << _HALF_WORD_BITS | first
            ) << _HALF_WORD_BITS | second
            row_indices.append(row_idx)
            keys.append(exact_bits << _INDEX_BITS | codeword_idx)
    return np.concatenate(row_indices), np.concatenate(keys)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks that give a word's nearby codewords, padded with -1."""
    bit_masks = [1 << bit for bit in range(_WORD_BITS)]
    errors = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    error_by_syndrome = errors[np.argsort(_compute_syndromes(errors))]
    flips = np.array([0, *bit_masks])
    corrections = (
        flips
        ^ error_by_syndrome[np.arange(len(errors))[:, None] ^ _compute_syndromes(flips)]
    )
    corrections.sort()
    corrections[np.diff(corrections, prepend=-1) == 0] = -1
    return np.sort(corrections)[:, -_MAX_CODEWORDS:]
