"""Lexicon and regex toxicity signals, and term mining from labeled documents."""

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    flatten_bytes,
    split_words,
    xxh64,
)
from candlemill.llm.batches import (
    Arrays,
    Kernel,
    map_texts,
    broadcast_model,
    with_kernel_columns,
)
from candlemill.llm.bundles import with_joined_kernel_columns
from candlemill.llm.frames import BROADCAST_BYTES, materialize

# Common abusive words, by category, in English, German, French and Spanish.
LEXICONS = {
    "insult": """
        clown cretin dumb dumbass fool idiot idiots imbecile jerk loser losers moron morons stupid
        dummkopf trottel vollidiot abruti crétin imbécile estúpido idiota imbécil
    """.split(),
    "contempt": """
        disgusting filth garbage pathetic scum subhuman trash vermin vile worthless
        abschaum erbärmlich widerlich minable ordure racaille asqueroso escoria patético
    """.split(),
    "profanity": """
        asshole bastard bitch bullshit fuck fucked fucking shit
        arschloch scheiße connard merde putain salope cabrón gilipollas mierda
    """.split(),
}
# Abusive phrasing, as RE2 patterns.
PATTERNS = {
    "threat": r"(?i)\b(kill yourself|go die|(kill|hurt|destroy) you|hope you die)\b",
    "put_down": r"(?i)\b(shut up|get lost|nobody likes you|you suck|go to hell)\b",
    "masked_swearing": r"(?i)\b(f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
    "yelling": r"[A-Z]{3}!!",
}

_STEM_LENGTHS = (4, 5, 6, 7)
_MAX_TERM_LENGTH = 40
_MIN_USES, _MIN_PRECISION = 4, 0.6
_SKETCH_BITS = 64
# Memory overhead per string in a Python list, excluding its characters.
_STRING_BYTES = 64
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)],
    np.uint8,
)


class Tokens(NamedTuple):
    """Dictionary-encoded tokens: ``numbers`` indexes ``vocabulary``; ``owner`` indexes the texts."""

    vocabulary: pa.Array
    numbers: np.ndarray
    owner: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into lowercase words without punctuation."""
    data, offsets = flatten_bytes(texts)
    cleaned = to_binary_array(_PUNCTUATION_TO_SPACE.take(data), offsets).view(
        pa.large_string()
    )
    words, text_indices = split_words(cleaned)
    encoded = pc.dictionary_encode(words)
    normalized = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), "¡¿«»‘’“”„…–—")
    normalized = pc.dictionary_encode(normalized.cast(pa.string()))
    return Tokens(
        normalized.dictionary,
        normalized.indices.take(encoded.indices).to_numpy(),
        text_indices,
    )


@dataclass(frozen=True)
class Signals:
    """The signals counted per text: each lexicon, mined terms, their union, and regex patterns.

    Mined terms that exceed the broadcast limit stay in ``mined_table`` instead of being collected.
    """

    lexicons: Mapping[str, Collection[str]] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)
    mined_words: Collection[str] = ()
    mined_stems: Collection[str] = ()
    mined_table: DataFrame | None = None

    @property
    def names(self) -> list[str]:
        """Signal names, in the column order returned by ``count``."""
        return [*self.lexicons, "mined", "any_word", *self.patterns]

    def count(self, texts: pa.Array, tokens: Tokens) -> np.ndarray:
        """Return match counts with one row per text and one column per signal."""
        masks = [
            _in_lexicon(tokens.vocabulary, words) for words in self.lexicons.values()
        ]
        stem_masks = [
            _in_lexicon(stems, self.mined_stems)
            for stems in _extract_stems(tokens.vocabulary)
        ]
        masks.append(
            np.any(
                [_in_lexicon(tokens.vocabulary, self.mined_words), *stem_masks], axis=0
            )
        )
        masks.append(np.any(masks, axis=0))
        is_match = masks[-1][tokens.numbers]
        token_ids = tokens.numbers[is_match]
        text_indices = tokens.owner[is_match]
        hits = [
            np.bincount(text_indices[mask[token_ids]], minlength=len(texts))
            for mask in masks
        ]
        hits += [
            pc.count_substring_regex(texts, p).to_numpy()
            for p in self.patterns.values()
        ]
        return np.column_stack(hits)

    def with_mined(self, terms: DataFrame) -> "Signals":
        """Return a copy with all ``terms`` from ``mine_terms``, collected if small enough to broadcast."""
        size_bytes = (
            terms.agg(F.sum(F.octet_length("term") + _STRING_BYTES)).first()[0] or 0
        )
        if size_bytes <= BROADCAST_BYTES:
            return _with_mined_terms(self, terms.toArrow())
        return replace(self, mined_words=(), mined_stems=(), mined_table=terms)


def with_signal_columns(
    df: DataFrame, kernel: Kernel, schema: str, text: Column, signals: Signals
) -> DataFrame:
    """Add the columns from ``kernel(texts, signals)``, resolving the mined terms for each batch."""
    broadcast_signals = broadcast_model(
        df.sparkSession, replace(signals, mined_table=None)
    )
    if signals.mined_table is None:
        return with_kernel_columns(
            df, lambda texts: kernel(texts, broadcast_signals.value), schema, text
        )

    def run_kernel(texts: pa.Array, terms: pa.Table) -> Arrays:
        return kernel(texts, _with_mined_terms(broadcast_signals.value, terms))

    join_keys = ["term", "is_stem"]
    return with_joined_kernel_columns(
        df, run_kernel, schema, text, signals.mined_table, join_keys, _distinct_terms
    )


def mine_terms(labeled_docs: DataFrame) -> DataFrame:
    """Return the words and stems in ``text`` that predict ``label`` 1, as ``term`` and ``is_stem``.

    Most occurrences of a term must be in toxic rows, and the association must be significant after
    correcting for multiple testing. Occurrences with the same two neighboring words count once, so
    duplicated text adds no evidence.
    """
    schema = (
        "term string, is_stem boolean, label int, uses long, texts long, neighbors long"
    )
    label_aggs = [
        agg_fn(F.when(F.col("label") == label, F.col(name)).otherwise(0)).alias(
            f"{name}_{label}"
        )
        for label in (0, 1)
        for name, agg_fn in (("uses", F.sum), ("texts", F.sum), ("neighbors", F.bit_or))
    ]
    partial_counts = map_texts(
        labeled_docs.select("text", "label"), _count_terms, schema
    )
    terms = materialize(
        partial_counts.groupBy("term", "is_stem").agg(*label_aggs), "terms"
    )
    has_min_support = F.col("uses_0") + F.col("uses_1") >= _MIN_USES
    totals = terms.agg(
        F.count_if(has_min_support), F.sum("uses_0"), F.sum("uses_1")
    ).first()
    n_tested, total_clean, total_toxic = totals
    if not all(totals):
        return terms.select("term", "is_stem").limit(0)

    base_rate = total_toxic / (total_clean + total_toxic)
    clean_contexts = _estimate_distinct_contexts(0)
    toxic_contexts = _estimate_distinct_contexts(1)
    precision = F.try_divide(toxic_contexts, clean_contexts + toxic_contexts)
    log_likelihood_ratio = toxic_contexts * F.log(precision / base_rate) + F.coalesce(
        clean_contexts * F.log((1 - precision) / (1 - base_rate)), F.lit(0.0)
    )
    candidates = terms.where(
        (F.col("texts_1") > 1) & (precision >= max(_MIN_PRECISION, base_rate))
    )
    significant = candidates.where(
        has_min_support & (log_likelihood_ratio >= math.log(n_tested))
    )
    return materialize(_prune_terms(significant), "mined-terms")


def _prune_terms(terms: DataFrame) -> DataFrame:
    """Keep a stem over the longer terms it prefixes only if it improves gain (toxic minus clean).

    Otherwise "lose" would be selected just because of "loser". Each additional term a stem covers
    earns it a bonus, since it is then more likely to generalize to unseen words with that prefix.
    """
    gain = (F.col("uses_1") - F.col("uses_0")).alias("gain")
    prefix = F.left("term", F.lit(_STEM_LENGTHS[0])).alias("family")
    pruned = terms.select("term", "is_stem", gain, prefix).repartition("family")
    for length in reversed(_STEM_LENGTHS):
        prefix_window = Window.partitionBy("family", F.left("term", F.lit(length)))
        is_stem = F.col("is_stem") & (F.length("term") == length)
        n_covered = F.count_if(~is_stem).over(prefix_window)
        margin = F.sum(F.when(is_stem, F.col("gain")).otherwise(-F.col("gain"))).over(
            prefix_window
        )
        keep_stem = F.bool_or(is_stem).over(prefix_window) & (
            (n_covered == 0) | (margin + n_covered > 1)
        )
        pruned = pruned.withColumn("stays", is_stem == keep_stem).where("stays")
    return pruned.select("term", "is_stem")


def _with_mined_terms(signals: Signals, terms: pa.Table) -> Signals:
    words, stems = (
        terms.filter(pc.field("is_stem") == is_stem)["term"].to_pylist()
        for is_stem in (False, True)
    )
    return replace(
        signals, mined_words=sorted(words), mined_stems=sorted(stems), mined_table=None
    )


def _distinct_terms(texts: pa.Array) -> Arrays:
    words = tokenize(texts).vocabulary
    terms = pa.concat_arrays(
        [words, *(pc.unique(stems).drop_null() for stems in _extract_stems(words))]
    )
    return {"term": terms, "is_stem": np.arange(len(terms)) >= len(words)}


def _estimate_distinct_contexts(label: int) -> Column:
    """Estimate distinct contexts by linear counting, using the raw count if the sketch saturates."""
    zero_bit_fraction = 1 - F.bit_count(f"neighbors_{label}") / _SKETCH_BITS
    return F.least(F.col(f"uses_{label}"), -_SKETCH_BITS * F.log(zero_bit_fraction))


def _count_terms(batch: pa.RecordBatch) -> Arrays:
    """Compute occurrences, a context sketch and a document count (capped at 2) per term and label."""
    vocabulary, token_ids, text_indices = tokenize(batch["text"])
    hashes = xxh64(vocabulary)[token_ids]
    prev_hashes = np.roll(hashes, 1) * (np.roll(text_indices, 1) == text_indices)
    next_hashes = np.roll(hashes, -1) * (np.roll(text_indices, -1) == text_indices)
    sketches = np.uint64(1) << (
        prev_hashes * GOLDEN_RATIO_64 + next_hashes
    ) % np.uint64(_SKETCH_BITS)
    keys = 2 * token_ids + batch["label"].to_numpy()[text_indices]
    word_usage = _Usage.of(
        keys, np.ones(len(keys), np.int64), sketches, text_indices, text_indices
    )

    terms, usages = [], []
    for encoded in map(pc.dictionary_encode, [vocabulary, *_extract_stems(vocabulary)]):
        term_ids = encoded.indices.fill_null(-1).to_numpy()[word_usage.cell // 2]
        columns = (
            column[term_ids >= 0]
            for column in (2 * term_ids + word_usage.cell % 2, *word_usage[1:])
        )
        usages.append(_Usage.of(*columns))
        terms.append(encoded.dictionary.take(usages[-1].cell // 2))
    usage = _Usage(*map(np.concatenate, zip(*usages)))
    return {
        "term": pc.utf8_slice_codeunits(pa.concat_arrays(terms), 0, _MAX_TERM_LENGTH),
        "is_stem": np.arange(len(usage.cell)) >= len(terms[0]),
        "label": usage.cell % 2,
        "uses": usage.uses,
        "texts": 1 + (usage.first_text < usage.last_text),
        "neighbors": usage.neighbors.view(np.int64),
    }


class _Usage(NamedTuple):
    """Term statistics for one batch, keyed by ``cell``, which is ``2 * term_id + label``."""

    cell: np.ndarray
    uses: np.ndarray
    neighbors: np.ndarray
    first_text: np.ndarray
    last_text: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, *values: np.ndarray) -> "_Usage":
        """Aggregate ``values`` by key."""
        order = np.argsort(keys)
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        reducers = (np.add, np.bitwise_or, np.minimum, np.maximum)
        aggregates = (
            reducer.reduceat(value[order], group_starts)
            for reducer, value in zip(reducers, values)
        )
        return cls(keys[order[group_starts]], *aggregates)


def _extract_stems(words: pa.Array) -> list[pa.Array]:
    """Return one array of word prefixes per stem length, with nulls where a word is too short."""
    lengths = pc.utf8_length(words)
    return [
        pc.if_else(
            pc.less(lengths, length), None, pc.utf8_slice_codeunits(words, 0, length)
        )
        for length in _STEM_LENGTHS
    ]


def _in_lexicon(words: pa.Array, lexicon: Collection[str]) -> np.ndarray:
    return pc.is_in(words, pa.array(lexicon, pa.string())).to_numpy(
        zero_copy_only=False
    )
