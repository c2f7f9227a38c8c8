"""Bit-level text prediction with online logistic context mixing (Mahoney, 2005).

Each predictor derives the log-odds of the next bit from byte counts for one type of context. A
mixer computes their weighted sum using gate-selected weights, and an adaptive probability map (APM)
calibrates the result. The weights and APM are updated within each text after every block of bytes.

A key is a 56-bit hash of the predictor and context, followed by the observed byte. Its cell packs
the log-odds of all bits of that byte, so one lookup serves eight predictions.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from candlemill.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    gather_byte_windows,
    sliding_uint64_view,
    enumerate_runs,
    flatten_bytes,
)

_BLOCK, _HISTORY = 256, 8
# Blocks per lookup batch and texts mixed in parallel (lanes), both sized to fit the CPU cache.
_AHEAD, _LANES = 512, 32
_KEY_BATCH_SIZE = 2**14
_PREDICTOR_SALT = 0xC2B2AE3D27D4EB4F
_BYTE_MASK = np.uint64(0xFF)
# Lookups are cached up to this order, where a few n-grams make up most of any text.
_SHORT_ORDER, _REMEMBERED = 3, 2**17
# Never a valid cell, because log-odds are clipped at -127.
_COLLISION_SENTINEL = np.iinfo(np.int64).min
# This byte never occurs in UTF-8, so it serves as left padding and as the end-of-text marker.
_BOUNDARY_BYTE = 0xFF
_LOGIT_STEP = 1 / 12
_PSEUDO_COUNT = 0.25
# For each bit position, the APM buckets log-odds in [-12, 12] in steps of 0.25.
_MAP_STEP, _MAP_REACH = 0.25, 48
_MAP_CELLS = 2 * _MAP_REACH + 1
_MAP_MEMORY = 1024
# At this magnitude, float32 spacing equals one APM step, so adding the bias rounds to a step.
_ROUNDING_BIAS = np.float32(2**23 * _MAP_STEP)
_LEARNING_RATE, _WARM_UP_RATE = 0.03, 0.2
_GRADIENT_DAMPING = 400.0
# Weights converge within this many blocks, so training text is not split into shorter lanes.
_WARM_UP_BLOCKS, _WARM_UP_LANES = 512, 128


class TextBlocks(NamedTuple):
    """Block ``rows`` with history and valid lengths ``filled``; text i starts at ``first[i]``."""

    rows: np.ndarray
    filled: np.ndarray
    first: np.ndarray


def split_into_blocks(texts: pa.Array) -> TextBlocks:
    """Split each text and its end marker into blocks, each prefixed with its preceding bytes."""
    data, offsets = flatten_bytes(texts)
    sizes = np.diff(offsets) + 1
    block_counts = -(-sizes // _BLOCK)
    text_idx, block_idx = enumerate_runs(block_counts)
    padded = np.insert(data, np.repeat(offsets, _HISTORY), _BOUNDARY_BYTE)
    rows = gather_byte_windows(
        padded,
        offsets[text_idx] + text_idx * _HISTORY + block_idx * _BLOCK,
        _HISTORY + _BLOCK,
    )
    return TextBlocks(
        rows,
        np.minimum(sizes[text_idx] - block_idx * _BLOCK, _BLOCK),
        sizes_to_offsets(block_counts),
    )


class Counts(NamedTuple):
    """Sorted ``keys`` and their occurrence counts, ``times``."""

    keys: np.ndarray
    times: np.ndarray

    @classmethod
    def merged(cls, parts: list["Counts"], in_runs: bool = False) -> "Counts":
        """Sum unsorted counts by key. ``in_runs`` speeds up input that consists of sorted runs."""
        keys, times = map(np.concatenate, zip(*parts))
        sort_idx = np.argsort(keys, stable=in_runs)
        return cls.summed(keys[sort_idx], times[sort_idx])

    @classmethod
    def summed(cls, keys: np.ndarray, times: np.ndarray) -> "Counts":
        """Sum counts by key. Keys must be sorted and may contain duplicates."""
        starts = np.flatnonzero(_run_starts(keys))
        return cls(
            keys[starts], np.diff(sizes_to_offsets(times)[np.append(starts, len(keys))])
        )

    def kept_apart(self, part_starts: np.ndarray) -> "Counts":
        """Renumber the contexts of concatenated counts so that no two parts share a context ID."""
        is_new_context = _run_starts(self.keys | _BYTE_MASK)
        is_new_context[part_starts] = True
        context_ids = np.cumsum(is_new_context, dtype=np.uint64) << np.uint64(8)
        return Counts(context_ids | self.keys & _BYTE_MASK, self.times)

    def matches(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        """Count how often each key's context precedes the first 0, 1, ... 8 bits of its byte."""
        if np.array_equal(keys, self.keys):
            return self.own_matches()
        combined = Counts.merged(
            [self, Counts(keys, np.zeros(len(keys), np.int64))], in_runs=True
        )
        indices = np.searchsorted(combined.keys, keys)
        return (total[indices] for total in combined.own_matches())

    def own_matches(self) -> Iterator[np.ndarray]:
        """Yield ``matches`` for ``self.keys``. Matching keys are adjacent, so need no search."""
        cumulative = sizes_to_offsets(self.times)
        adjacent_xor = np.full(len(cumulative), 0x100, np.int16)
        adjacent_xor[1:-1] = np.minimum(self.keys[1:] ^ self.keys[:-1], 0x100)
        for suffix_bits in range(8, -1, -1):
            offsets = np.flatnonzero(adjacent_xor >= 1 << suffix_bits)
            yield np.repeat(np.diff(cumulative[offsets]), np.diff(offsets))

    def slices(self, size: int) -> list[slice]:
        """Split all keys into slices of about ``size`` keys, aligned to context boundaries."""
        starts = np.unique(np.searchsorted(self.keys, self.keys[::size] & ~_BYTE_MASK))
        return [slice(*bounds) for bounds in pairwise([*starts, len(self.keys)])]


class PredictionTable:
    """Multi-level hash table from keys to cells. Colliding keys overflow to the next level."""

    def __init__(self, keys: np.ndarray, cells: np.ndarray):
        self._tables: list[np.ndarray] = []
        while len(keys):
            table = np.zeros(1 << (3 * len(keys)).bit_length(), np.int64)
            slots = _hash_slots(keys, len(table))
            table[slots] = cells
            table[slots[table[slots] != cells]] = _COLLISION_SENTINEL
            collisions = table[slots] == _COLLISION_SENTINEL
            keys = _rehash(keys[collisions])
            cells = cells[collisions]
            self._tables.append(table)

    def get(self, keys: np.ndarray, level: int = 0) -> np.ndarray:
        """Return the cell for each key. The result is undefined for keys not in the table."""
        table = self._tables[level]
        cells = table.take(_hash_slots(keys, len(table)), mode="clip")
        collisions = np.flatnonzero(cells == _COLLISION_SENTINEL)
        if len(collisions):
            cells[collisions] = self.get(_rehash(keys[collisions]), level + 1)
        return cells


@dataclass(frozen=True)
class Contexts:
    """Predictor contexts: the last n bytes for each n in ``orders``, plus the word prefix."""

    orders: tuple[int, ...]

    def __post_init__(self):
        if not self.orders or not all(1 <= order < _HISTORY for order in self.orders):
            raise ValueError(f"orders must be from 1 to {_HISTORY - 1}")

    def look_up(
        self,
        table: PredictionTable,
        rows: np.ndarray,
        short: "_ShortCells | None" = None,
    ) -> np.ndarray:
        """Return packed log-odds, indexed by predictor, nibble, row and byte position."""
        short = short or _ShortCells(self.orders, table)
        history = _byte_history(rows).ravel()
        next_bytes = rows[:, _HISTORY:].astype(np.uint64).ravel()
        cells = np.empty((len(self.orders) + 1, len(next_bytes)), np.int64)
        short.fill(cells, history, next_bytes)
        for predictor, order in enumerate(self.orders):
            if order > _SHORT_ORDER:
                cells[predictor] = table.get(
                    _context_keys(predictor, _order_context(history, order), next_bytes)
                )
        cells[-1] = table.get(
            _context_keys(len(self.orders), _word_prefix_context(history), next_bytes)
        )
        return (
            cells.view(np.int32)
            .reshape(len(cells), -1, _BLOCK, 2)
            .transpose(0, 3, 1, 2)
        )

    def count(self, texts: pa.Array, copies: int = 1) -> Counts:
        """Count the keys of all predictors at every byte, weighting each text by ``copies``."""
        blocks = split_into_blocks(texts)
        max_order = max(self.orders)

        def extract_ngrams(rows: np.ndarray, mask: np.ndarray) -> np.ndarray:
            return _order_context(
                sliding_uint64_view(rows)[:, 1:].copy()[mask], max_order + 1
            )

        def extract_long_word_keys(rows: np.ndarray, mask: np.ndarray) -> np.ndarray:
            in_word = rows > 0x20
            for lag in range(1, max_order + 1):
                mask &= in_word[:, _HISTORY - lag : -lag]
            indices = np.flatnonzero(mask)
            indices += indices // _BLOCK * _HISTORY
            history = sliding_uint64_view(rows.ravel())[indices]
            next_bytes = rows.ravel()[_HISTORY:].take(indices)
            return _context_keys(
                len(self.orders), _word_prefix_context(history), next_bytes
            )

        # The distinct n-grams give the counts for all orders and for words that start within them.
        ngrams = _count_values(blocks, extract_ngrams)
        parts = [_count_values(blocks, extract_long_word_keys)]
        for order in range(max_order, 0, -1):
            history = ngrams.keys << np.uint64(64 - 8 * order)
            next_bytes = ngrams.keys >> np.uint64(8 * order)
            for predictor in (
                i
                for i, predictor_order in enumerate(self.orders)
                if predictor_order == order
            ):
                parts.append(
                    Counts(
                        _context_keys(
                            predictor, _order_context(history, order), next_bytes
                        ),
                        ngrams.times,
                    )
                )
            # Count a word prefix at the order where only the first context byte is whitespace.
            indices = np.flatnonzero(
                _order_context(_whitespace_mask(history), order) == 1
            )
            word_keys = _context_keys(
                len(self.orders),
                _word_prefix_context(history[indices]),
                next_bytes[indices],
            )
            parts.append(Counts(word_keys, ngrams.times[indices]))
            ngrams = Counts.summed(ngrams.keys >> np.uint64(8), ngrams.times)
        keys, times = Counts.merged(parts)
        return Counts(keys, times * copies)


class _ShortCells:
    """Direct-mapped cache of all low-order predictors' cells for recently seen n-grams."""

    def __init__(self, orders: tuple[int, ...], table: PredictionTable):
        self._table = table
        self._orders = {
            i: order for i, order in enumerate(orders) if order <= _SHORT_ORDER
        }
        # Each row holds an n-gram, then its cells. N-grams are never negative, so -1 means empty.
        self._rows = np.full((_REMEMBERED, 1 + len(self._orders)), -1, np.int64)

    def fill(
        self, out: np.ndarray, history: np.ndarray, next_bytes: np.ndarray
    ) -> None:
        """Write the cells for every byte to the low-order predictors' rows of ``out``."""
        ngrams = _order_context(history, _SHORT_ORDER)
        ngrams |= next_bytes << np.uint64(8 * _SHORT_ORDER)
        slots = _hash_slots(ngrams, _REMEMBERED)
        cached_rows = self._rows.take(slots, axis=0, mode="clip")
        misses = np.flatnonzero(cached_rows[:, 0] != ngrams.view(np.int64))
        new_rows = np.empty((len(misses), cached_rows.shape[1]), np.int64)
        new_rows[:, 0], history, next_bytes = (
            ngrams[misses],
            history[misses],
            next_bytes[misses],
        )
        for column, (predictor, order) in enumerate(self._orders.items(), 1):
            new_rows[:, column] = self._table.get(
                _context_keys(predictor, _order_context(history, order), next_bytes)
            )
            out[predictor] = cached_rows[:, column]
            out[predictor][misses] = new_rows[:, column]
        # Write each row as a single value so that colliding n-grams cannot interleave their fields.
        row_dtype = f"V{cached_rows.strides[0]}"
        self._rows.view(row_dtype).put(slots[misses], new_rows.view(row_dtype))


def _count_values(
    blocks: TextBlocks, extract: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Counts:
    """Count the values from ``extract(rows, mask)``, which returns at most one per valid byte."""
    values = np.empty(blocks.filled.sum(), np.uint64)
    total = 0
    for start in range(0, len(blocks.rows), _AHEAD):
        batch = slice(start, start + _AHEAD)
        batch_values = extract(
            blocks.rows[batch], _valid_byte_mask(blocks.filled[batch])
        )
        values[total : total + len(batch_values)] = batch_values
        total += len(batch_values)
    values = values[:total]
    values.sort()
    starts = np.flatnonzero(_run_starts(values))
    return Counts(values[starts], np.diff(starts, append=len(values)))


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def _byte_history(rows: np.ndarray) -> np.ndarray:
    """Pack the eight bytes before each block position, with the latest as the most significant."""
    return sliding_uint64_view(rows)[:, :_BLOCK].copy()


def _order_context(history: np.ndarray, order: int) -> np.ndarray:
    return history >> np.uint64(64 - 8 * order)


def _whitespace_mask(history: np.ndarray) -> np.ndarray:
    """Map each byte to 1 if it counts as whitespace (<= 0x20), and to 0 otherwise."""
    return (history.view(np.uint8) <= 0x20).view(np.uint64)


def _word_prefix_context(history: np.ndarray) -> np.ndarray:
    """Return the bytes of ``history`` after its last whitespace byte."""
    latest_first = history.view(">u8").astype(np.uint64)
    whitespace = _whitespace_mask(latest_first)
    # Together, the two masks keep only the bits below the lowest set bit of ``whitespace``.
    latest_first &= whitespace - np.uint64(1)
    latest_first &= np.invert(whitespace, out=whitespace)
    return latest_first


def _context_keys(
    predictor: int, contexts: np.ndarray, next_bytes: np.ndarray
) -> np.ndarray:
    keys = contexts * GOLDEN_RATIO_64
    keys += np.uint64(predictor * _PREDICTOR_SALT % 2**64)
    keys &= ~_BYTE_MASK
    keys |= next_bytes
    return keys


def _hash_slots(keys: np.ndarray, size: int) -> np.ndarray:
    slots = keys * GOLDEN_RATIO_64
    slots >>= np.uint64(65 - size.bit_length())
    return slots.view(np.int64)


def _rehash(keys: np.ndarray) -> np.ndarray:
    return (keys ^ keys >> np.uint64(29)) * GOLDEN_RATIO_64


def compute_log_odds(
    counts: Counts, keys: np.ndarray, held_out: Counts | None = None
) -> np.ndarray:
    """Return one cell per key: the log-odds of each bit of its byte, as eight signed bytes.

    A nibble's log-odds are all zero if and only if its context was never seen. ``held_out`` has
    counts to exclude, with one entry per key in the same order.
    """
    # Many bundles request the same keys, so deduplicate them before the lookup.
    sorted_keys = np.sort(keys)
    distinct_keys = sorted_keys[_run_starts(sorted_keys)]
    prefix_counts = counts.matches(distinct_keys)
    indices = np.searchsorted(distinct_keys, keys)
    if held_out is None:
        return _build_cells(distinct_keys, prefix_counts)[indices]
    totals = list(prefix_counts)
    cells = np.empty(len(keys), np.int64)
    # Work in batches that stay in the CPU cache across the many per-bit passes.
    for batch in held_out.slices(_KEY_BATCH_SIZE):
        excluded = Counts(held_out.keys[batch], held_out.times[batch]).own_matches()
        remaining = (
            total[indices[batch]] - count for total, count in zip(totals, excluded)
        )
        cells[batch] = _build_cells(keys[batch], remaining)
    return cells


def _build_cells(keys: np.ndarray, prefix_counts: Iterator[np.ndarray]) -> np.ndarray:
    cells = np.empty((len(keys), 8), np.int8)
    for bit, (total, matching) in enumerate(pairwise(prefix_counts)):
        odds = (matching + _PSEUDO_COUNT) / (total - matching + _PSEUDO_COUNT)
        logits = np.rint(np.log(odds) / _LOGIT_STEP).clip(-127, 127)
        if bit % 4 == 0:
            ties = np.flatnonzero((logits == 0) & (total > 0))
            logits[ties] = np.where(keys[ties] & np.uint64(0x80 >> bit), 1, -1)
        cells[:, bit] = logits
    return cells.view(np.int64).ravel()


@dataclass(frozen=True)
class BitMixer:
    """Predictor ``contexts``, with the initial ``weights`` and APM counts (``tallies``)."""

    contexts: Contexts
    weights: np.ndarray
    tallies: np.ndarray

    @classmethod
    def untrained(cls, contexts: Contexts) -> "BitMixer":
        """Create a mixer with uniform weights and an identity APM."""
        n_predictors = len(contexts.orders) + 1
        weights = np.full(
            (n_predictors, 4 * (n_predictors + 1)), 1 / n_predictors, np.float32
        )
        logits = np.arange(-_MAP_REACH, _MAP_REACH + 1) * _MAP_STEP
        return cls(
            contexts, weights, np.tile(_MAP_MEMORY / (1 + np.exp(-logits)), (8, 1))
        )

    def learn(
        self, texts: pa.Array, table: PredictionTable
    ) -> tuple[int, np.ndarray, np.ndarray]:
        """Train on the concatenated texts; return the block count, weights and APM outcomes."""
        blocks = split_into_blocks(texts)
        n_blocks = len(blocks.rows)
        lanes = np.arange(np.clip(n_blocks // _WARM_UP_BLOCKS, 1, _WARM_UP_LANES))
        lengths = n_blocks // len(lanes) + (lanes < n_blocks % len(lanes))
        blocks = blocks._replace(first=sizes_to_offsets(lengths))
        _, weights, outcomes = self._code(
            table, blocks, lanes, _WARM_UP_RATE, scoring=False
        )
        return n_blocks, weights.mean(axis=0, dtype=float), outcomes

    def starting_from(self, weights: np.ndarray, outcomes: np.ndarray) -> "BitMixer":
        """Return a copy with the given weights and an APM calibrated on ``outcomes``."""
        tallies = _MAP_MEMORY * _calibrated_probabilities(
            self.tallies + outcomes.reshape(self.tallies.shape)
        )
        weights = weights.reshape(self.weights.shape).astype(np.float32)
        return replace(self, weights=weights, tallies=tallies)

    def bits(self, texts: pa.Array, table: PredictionTable) -> np.ndarray:
        """Compute each text's code length in bits independently, including its end marker."""
        blocks = split_into_blocks(texts)
        longest_first = np.argsort(-np.diff(blocks.first), kind="stable")
        bits = np.empty(len(texts))
        bits[longest_first] = self._code(table, blocks, longest_first, _LEARNING_RATE)[
            0
        ]
        return bits

    def _code(
        self,
        table: PredictionTable,
        blocks: TextBlocks,
        texts: np.ndarray,
        learning_rate: float,
        scoring: bool = True,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Process texts, longest first; return per-text bits and weights, and total APM outcomes.

        Only the bits are collected when ``scoring`` is true, and only the other two otherwise.
        """
        cache = _ShortCells(self.contexts.orders, table)
        bits = np.zeros(len(texts))
        total_outcomes = np.zeros(self.tallies.shape)
        trained_weights = np.empty(
            (0 if scoring else len(texts), *self.weights.shape), np.float32
        )
        centers = _map_center_offsets(
            np.arange(_LANES) if scoring else np.zeros(_LANES)
        )
        for start in range(0, len(texts), _LANES):
            batch = slice(start, start + _LANES)
            weights = np.repeat(self.weights[:, None], len(texts[batch]), axis=1)
            tallies = np.repeat(self.tallies[None], len(texts[batch]), axis=0)
            for logits, filled in self._mixed(
                table, cache, blocks, texts[batch], weights, learning_rate
            ):
                outcomes = _count_outcomes(logits, centers, filled, scoring)
                if scoring:
                    bits[start : start + len(filled)] += _score_and_update_counts(
                        tallies[: len(filled)], outcomes
                    )
                else:
                    total_outcomes += outcomes[0]
            if not scoring:
                trained_weights[batch] = weights.swapaxes(0, 1)
        return bits, trained_weights, total_outcomes

    def _mixed(
        self,
        table: PredictionTable,
        short: _ShortCells,
        blocks: TextBlocks,
        texts: np.ndarray,
        weights: np.ndarray,
        learning_rate: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Process texts in lockstep, yielding the mixed log-odds and byte counts of their blocks.

        ``weights`` is indexed by predictor, text and gate, and is updated in place.
        """
        lengths = blocks.first[texts + 1] - blocks.first[texts]
        lanes_per_step = len(texts) - np.searchsorted(
            lengths[::-1], np.arange(lengths[0]), side="right"
        )
        step, lane = enumerate_runs(lanes_per_step)
        schedule = blocks.first[texts][lane] + step
        offsets = sizes_to_offsets(lanes_per_step)
        grad_sq_sum = np.full_like(weights, _GRADIENT_DAMPING)
        filled = blocks.filled[schedule]
        start = end = 0
        for n_lanes, offset in zip(lanes_per_step.tolist(), offsets.tolist()):
            # Predictions do not depend on the online updates, so prefetch several steps at once.
            if offset + n_lanes > end:
                start = offset
                end = offsets[
                    np.searchsorted(offsets, offset + _AHEAD, side="right") - 1
                ]
                rows = blocks.rows[schedule[start:end]]
                predictions = self.contexts.look_up(table, rows, short).transpose(
                    0, 2, 3, 1
                )
                for row in np.flatnonzero(filled[start:end] < _BLOCK):
                    predictions[:, row, filled[start + row] :] = 0
                gates = (
                    _compute_gates(predictions, rows)
                    + lane[start:end, None] * weights.shape[2]
                )
            current = slice(offset - start, offset - start + n_lanes)
            logits, gradient = _mix(
                _mixer_inputs(predictions[:, current]),
                gates[current].ravel(),
                weights[:, :n_lanes],
            )
            grad_sq_sum[:, :n_lanes] += gradient**2
            weights[:, :n_lanes] += (
                learning_rate * gradient / np.sqrt(grad_sq_sum[:, :n_lanes])
            )
            yield logits, filled[offset : offset + n_lanes]


def _compute_gates(predictions: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute each nibble's gate from its seen-context count, word-start flag and nibble index."""
    n_seen = (predictions != 0).view(np.uint8).sum(axis=0, dtype=np.uint8)
    # Process both nibbles of a byte at once, as the two bytes of a uint16.
    gates = n_seen.view(np.uint16)[..., 0] * np.uint16(4)
    gates += (rows[:, _HISTORY - 1 : -1] <= 0x20) * np.uint16(0x0202)
    gates += 0x0100
    return gates.view(np.uint8)


def _mixer_inputs(predictions: np.ndarray) -> np.ndarray:
    """Unpack log-odds into an array indexed by bit within the nibble, predictor and nibble."""
    nibbles = predictions.reshape(len(predictions), -1)
    pairs = np.empty((2, *nibbles.shape), np.int16)
    logits = np.empty((2, 2, *nibbles.shape), np.int8)
    # Downcasting whole arrays is several times faster than gathering every fourth byte.
    pairs[0], pairs[1] = nibbles, nibbles >> 16
    logits[:, 0], logits[:, 1] = pairs, pairs >> 8
    return logits.reshape(4, *nibbles.shape).astype(np.float32)


def _mix(
    inputs: np.ndarray, gates: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed bits' mixed log-odds and the log-likelihood gradient for the weights."""
    scaled_weights = (weights * _LOGIT_STEP).reshape(len(weights), -1)
    logits = np.einsum(
        "bpn,pn->bn", inputs, scaled_weights.take(gates, axis=1, mode="clip")
    )
    logits.clip(-_MAP_REACH * _MAP_STEP, _MAP_REACH * _MAP_STEP, out=logits)
    errors = np.exp(logits)
    errors += 1
    contributions = np.einsum(
        "bpn,bn->pn", inputs, np.divide(_LOGIT_STEP, errors, out=errors)
    )
    gradient = np.zeros(scaled_weights.shape, np.float32)
    for gate_sums, contribution in zip(gradient, contributions):
        np.add.at(gate_sums, gates, contribution)
    return logits, gradient.reshape(weights.shape)


def _map_center_offsets(map_ids: np.ndarray) -> np.ndarray:
    """Return offsets that, added to log-odds, put the lane's APM bucket index in the low bits.

    One padding bucket per row keeps all centers even, so ties round the same way in every row.
    """
    bit, lane, _, nibble = np.indices((4, len(map_ids), _BLOCK, 2))
    centers = (8 * map_ids[lane] + 2 * bit + nibble) * (_MAP_CELLS + 1) + _MAP_REACH
    return (_ROUNDING_BIAS + centers * _MAP_STEP).astype(np.float32).reshape(4, -1)


def _count_outcomes(
    logits: np.ndarray, centers: np.ndarray, filled: np.ndarray, by_lane: bool
) -> np.ndarray:
    """Count the log-odds in each bucket, per APM and bit position."""
    padding = _BLOCK - filled if by_lane else (_BLOCK - filled).sum(keepdims=True)
    logits += centers[:, : logits.shape[1]]
    buckets = logits.view(np.int32).ravel()
    buckets -= _ROUNDING_BIAS.view(np.int32)
    counts = np.bincount(buckets, minlength=len(padding) * 8 * (_MAP_CELLS + 1))
    outcomes = counts.reshape(len(padding), 8, -1)[..., :_MAP_CELLS].astype(float)
    outcomes[:, :, _MAP_REACH] -= padding[:, None]
    return outcomes


def _score_and_update_counts(tallies: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
    """Compute each lane's cost in bits under ``tallies``, then add the outcomes to it in place."""
    costs = _calibrated_probabilities(tallies)
    np.log2(costs, out=costs)
    costs *= outcomes
    tallies += outcomes
    return -costs.reshape(len(costs), -1).sum(axis=1)


def _valid_byte_mask(filled: np.ndarray) -> np.ndarray:
    """Return a mask of the non-padding bytes in each block."""
    return np.arange(_BLOCK, dtype=np.int16) < filled.astype(np.int16)[:, None]


def _calibrated_probabilities(tallies: np.ndarray) -> np.ndarray:
    """Return the empirical probability of a bit for each bucket of predicted log-odds."""
    return tallies / (tallies + tallies[..., ::-1].copy())
