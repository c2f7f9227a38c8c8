"""Exact word unigram scoring with additive smoothing, as a baseline for other language models.

The vocabulary grows with the corpus, so it stays in a DataFrame. A bounded set of the most frequent
words is broadcast and scored map-side, which removes all hot keys from the join that scores the
rest. Long words are replaced with hash digests, so a URL that appears on every page is broadcast
like any frequent word, and long text without whitespace is never shuffled.
"""

import math
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    sliding_uint64_view,
    flatten_bytes,
    split_words,
)
from candlemill.llm.batches import (
    Arrays,
    map_texts,
    broadcast_model,
    with_kernel_columns,
)
from candlemill.llm.frames import attach, alias_columns, materialize
from candlemill.llm.text import document_key, text_or_empty

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
_MAX_WORD_BYTES, _DIGEST_BYTES = 64, 16


@dataclass(frozen=True)
class Vocabulary:
    """Word counts (``word``, ``count``), their ``frequent`` subset, and corpus totals."""

    counts: DataFrame
    frequent: pa.Table
    n_tokens: int
    n_distinct: int


def build_vocabulary(docs: DataFrame, frequent_words: int = 400_000) -> Vocabulary:
    """Count tokens across all rows: ASCII-lowercased words plus one end-of-text token per row."""

    def count_tokens(batch: pa.RecordBatch) -> Arrays:
        value_counts = pc.value_counts(_tokenize(batch["text"])[0])
        return {
            "word": value_counts.field("values"),
            "count": value_counts.field("counts"),
        }

    partial_counts = map_texts(
        docs.select(text_or_empty().alias("text")),
        count_tokens,
        "word string, count long",
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
    )
    histogram = counts.groupBy(F.floor(4 * F.log2("count"))).agg(
        F.min("count").alias("least"),
        F.count("*").alias("words"),
        F.sum("count").alias("tokens"),
    )
    n_tokens, n_distinct, min_count = 0, 0, math.inf
    for bucket in sorted(histogram.collect(), key=lambda bucket: -bucket.least):
        n_tokens = n_tokens + bucket.tokens
        n_distinct = n_distinct + bucket.words
        min_count = bucket.least if n_distinct <= frequent_words else min_count
    return Vocabulary(
        counts,
        counts.where(F.col("count") >= min_count).toArrow(),
        n_tokens,
        n_distinct,
    )


def with_unigram_score(
    docs: DataFrame, vocabulary: Vocabulary, smoothing: float = 0.1
) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (the in-vocabulary token count) and ``unigram_score``.

    The score is the sum of log10((count + smoothing) / (all tokens + smoothing * (distinct + 1))).
    A null or empty text contains only the end-of-text token.
    """
    denominator = vocabulary.n_tokens + smoothing * (vocabulary.n_distinct + 1)
    frequent_lookup = broadcast_model(
        docs.sparkSession, _FrequentWordTable(vocabulary.frequent)
    )

    def score_frequent(texts: pa.Array) -> Arrays:
        tokens, text_indices = _tokenize(texts)
        counts = frequent_lookup.value.counts_of(tokens)
        is_frequent, n_texts = counts > 0, len(texts)
        rare_offsets = sizes_to_offsets(
            np.bincount(text_indices[~is_frequent], minlength=n_texts)
        )
        return {
            "n_tokens": np.bincount(text_indices),
            "n_known": np.bincount(text_indices[is_frequent], minlength=n_texts),
            "score": np.bincount(
                text_indices, is_frequent * np.log10((counts + smoothing) / denominator)
            ),
            "rare": pa.ListArray.from_arrays(
                rare_offsets, _select_tokens_by_text(tokens, text_indices, ~is_frequent)
            ),
        }

    key = document_key()
    schema = "n_tokens long, n_known long, score double, rare array<string>"
    texts = docs.select(*alias_columns(key), text_or_empty().alias("text"))
    scored = materialize(
        with_kernel_columns(texts, score_frequent, schema, F.col("text")).drop("text"),
        "words",
    )
    count = F.coalesce("count", F.lit(0))
    rare_scores = (
        scored.select(*key, F.explode("rare").alias("word"))
        .join(vocabulary.counts, "word", "left")
        .select(
            *key,
            F.lit(0),
            (count > 0).cast("long"),
            F.log10((count + smoothing) / denominator),
        )
    )
    # Duplicate rows each contribute their tokens, so divide the sums by the row count per key.
    n_rows = F.count_if(F.col("n_tokens") > 0)
    totals = (
        scored.drop("rare")
        .union(rare_scores)
        .groupBy(*key)
        .agg(
            F.max("n_tokens").alias("n_tokens"),
            (F.sum("n_known") / n_rows).cast("long").alias("n_known"),
            (F.sum("score") / n_rows).alias("unigram_score"),
        )
    )
    return attach(docs, key, totals)


class _FrequentWordTable:
    """A prebuilt hash table of word counts, since Arrow would rebuild one on every lookup.

    On a collision, the most frequent word keeps the slot. The few remaining words go to an
    overflow table that is searched with Arrow.
    """

    def __init__(self, word_counts: pa.Table):
        ranked = word_counts.sort_by([("count", "descending")])
        self._words = ranked["word"].combine_chunks()
        self._counts = ranked["count"].to_numpy()
        self._bits = (4 * len(ranked)).bit_length()
        slots, first_indices = np.unique(
            _hash_slots(self._words, self._bits), return_index=True
        )
        self._places = np.zeros(2**self._bits, np.int32)
        self._places[slots] = first_indices
        self._losers = ranked.take(np.delete(np.arange(len(ranked)), first_indices))

    def counts_of(self, tokens: pa.Array) -> np.ndarray:
        """Return the count of each token, or zero if it is not in the table."""
        if not len(self._words):
            return np.zeros(len(tokens), np.int64)
        indices = self._places[_hash_slots(tokens, self._bits)]
        counts = self._counts.take(indices)
        is_miss = pc.not_equal(self._words.take(indices), tokens)
        overflow_indices = pc.index_in(
            tokens.filter(is_miss), self._losers["word"].cast(tokens.type)
        )
        counts[np.asarray(is_miss)] = (
            self._losers["count"].take(overflow_indices).fill_null(0).to_numpy()
        )
        return counts


def _hash_slots(words: pa.Array, bits: int) -> np.ndarray:
    """Hash the first and last eight bytes of each word to a slot index below ``2**bits``."""
    data, offsets = flatten_bytes(words)
    windows = sliding_uint64_view(np.pad(data, (0, 8)))
    sizes = np.minimum(np.diff(offsets), 8)
    shift = (64 - 8 * sizes).astype(np.uint64)
    prefix, suffix = (
        windows[starts] << shift >> shift
        for starts in (offsets[:-1], offsets[1:] - sizes)
    )
    return (
        (prefix * GOLDEN_RATIO_64 ^ suffix) * GOLDEN_RATIO_64 >> np.uint64(64 - bits)
    ).view(np.int64)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words followed by the end-of-text tokens, and each token's source text index."""
    words, text_indices = split_words(pc.ascii_lower(texts))
    end_tokens = pa.repeat(pa.scalar(_END_TOKEN, words.type), len(texts))
    tokens = pa.concat_arrays([_hash_long_words(words), end_tokens])
    return tokens, np.concatenate([text_indices, np.arange(len(texts))])


def _hash_long_words(words: pa.Array) -> pa.Array:
    """Replace long words with digests, prefixed with a space to avoid colliding with real words."""
    is_long = pc.greater(pc.binary_length(words), _MAX_WORD_BYTES)
    long_words = words.filter(is_long).cast(pa.large_binary()).to_pylist()
    digests = [
        " " + blake2b(word, digest_size=_DIGEST_BYTES).hexdigest()
        for word in long_words
    ]
    return (
        pc.replace_with_mask(words, is_long, pa.array(digests, words.type))
        if digests
        else words
    )


def _select_tokens_by_text(
    tokens: pa.Array, text_indices: np.ndarray, mask: np.ndarray
) -> pa.Array:
    positions = np.flatnonzero(mask)
    return tokens.take(positions[np.argsort(text_indices[positions], kind="stable")])
