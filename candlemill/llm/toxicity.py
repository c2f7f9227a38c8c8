"""Toxicity scoring with weak supervision.

Each signal in ``toxic_signals`` yields three labeling functions: at least one match, at least two
matches, and a high match rate. Spark counts the vote patterns across all training documents, and
``label_model`` uses those counts to estimate each labeling function's reliability. Its posteriors
are the soft labels for a logistic regression that also uses bag-of-words features, so it can
generalize beyond the labeling functions.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    xxh64,
)
from candlemill.llm.batches import Arrays, broadcast_model
from candlemill.llm.frames import LookupTable, bounded_sample, temp_column_name
from candlemill.llm.label_model import LabelModel, fit_label_model, logistic
from candlemill.llm.text import uniform, valid_utf8_text
from candlemill.llm.toxic_signals import (
    Signals,
    mine_terms,
    tokenize,
    with_signal_columns,
)

_WORD_BUCKETS = 2**14
# A signal is frequent if it has at least one match per this many words.
_FREQUENT_WORDS = 200
# Prior log-odds: about 5% of texts are assumed to be toxic.
_BASE_LOGIT = -3.0
_SIGNAL_PENALTY, _WORD_PENALTY = 0.1, 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """The signals, fitted label model and classifier weights of a trained toxicity model."""

    signals: Signals
    voters: LabelModel
    weights: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    signals: Signals = Signals(),
    sample_size: int = 10_000,
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and optional ``labels`` (``doc_id``, ``toxic``).

    Labels anchor the label model and add a signal made of the predictive words and stems mined
    from all labeled texts. Labels other than 0 and 1 or with a null ID are ignored, and conflicts
    resolve to 1. Votes are counted over all rows, including duplicates. Only the classifier is
    fitted on a sample, of at most ``sample_size`` rows. A model trained on empty input scores every
    text at about 0.05.
    """
    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    with_label = _make_labeler(labels)
    if labels is not None:
        signals = signals.with_mined(
            mine_terms(with_label(texts).where("label IS NOT NULL"))
        )

    # Join labels to the votes so that a large label table does not force a shuffle of the texts.
    label_model, total_rows = _train_label_model(
        with_label(_apply_labeling_functions(texts, signals)), signals
    )
    features, known_labels = _sample_features(
        with_label(texts), signals, sample_size, total_rows
    )
    posteriors = label_model.posteriors(_compute_votes(features.hits, features.n_words))
    targets = np.where(np.isnan(known_labels), posteriors, known_labels)
    return ToxicityModel(
        signals, label_model, _fit_classifier(_DesignMatrix(features), targets)
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add each text's toxicity probability as ``output_col``, replacing that column if it exists.

    The score depends only on the full text, so duplicate rows score the same. Null text is treated
    as empty and scores like any text with no signal matches. Empty input yields empty output.
    """
    weights = broadcast_model(docs.sparkSession, model.weights)

    def score_batch(texts: pa.Array, signals: Signals) -> Arrays:
        design = _DesignMatrix(_Features.of(texts, signals))
        return {output_col: logistic(_BASE_LOGIT + design.times(weights.value))}

    return with_signal_columns(
        docs, score_batch, f"`{output_col}` double", valid_utf8_text(), model.signals
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows with a toxicity probability below ``threshold``, with columns unchanged."""
    score_col = temp_column_name()
    return (
        with_toxicity(docs, model, score_col)
        .where(F.col(score_col) < threshold)
        .drop(score_col)
    )


class _Features(NamedTuple):
    """Per-text signal ``hits`` and ``n_words``, plus distinct (text index, hash bucket) pairs."""

    hits: np.ndarray
    n_words: np.ndarray
    owner: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, signals: Signals) -> "_Features":
        tokens = tokenize(texts)
        buckets = (xxh64(tokens.vocabulary) % _WORD_BUCKETS).astype(np.int64)[
            tokens.numbers
        ]
        pairs = np.sort(tokens.owner * _WORD_BUCKETS + buckets)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        n_words = np.bincount(tokens.owner, minlength=len(texts))
        return cls(
            signals.count(texts, tokens), n_words, *np.divmod(pairs, _WORD_BUCKETS)
        )


def _compute_votes(hits: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    is_frequent = (hits > 0) & (hits * _FREQUENT_WORDS >= n_words[:, None])
    return np.hstack([hits > 0, hits > 1, is_frequent]).astype(np.uint8)


def _make_labeler(labels: DataFrame | None) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds ``label`` by ``doc_id``, with null for unlabeled rows."""
    if labels is None:
        return lambda df: df.withColumn("label", F.lit(None).cast("int"))
    known_labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
    known_labels = known_labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    lookup = LookupTable(
        known_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    return lambda df: lookup.attach(df, {"doc_id": F.col("doc_id")})


def _apply_labeling_functions(texts: DataFrame, signals: Signals) -> DataFrame:
    """Replace ``text`` with a binary ``votes`` column holding one byte per labeling function."""

    def compute_batch_votes(batch: pa.Array, signals: Signals) -> Arrays:
        tokens = tokenize(batch)
        votes = _compute_votes(
            signals.count(batch, tokens), np.bincount(tokens.owner, None, len(batch))
        )
        return {
            "votes": to_binary_array(
                votes.ravel(), np.arange(len(batch) + 1) * votes.shape[1]
            )
        }

    return with_signal_columns(
        texts, compute_batch_votes, "votes binary", F.col("text"), signals
    ).drop("text")


def _train_label_model(votes_df: DataFrame, signals: Signals) -> tuple[LabelModel, int]:
    """Fit the label model on all rows and return it with the row count.

    The number of labeling functions bounds how many vote patterns are collected to the driver.
    """
    n_functions = 3 * len(signals.names)
    patterns = votes_df.groupBy("votes", "label").count().toArrow()
    patterns = patterns.sort_by([("votes", "ascending"), ("label", "ascending")])
    votes = flatten_bytes(patterns["votes"].combine_chunks())[0].reshape(
        -1, n_functions
    )
    counts = patterns["count"].to_numpy()
    labels = patterns["label"].cast("double").to_numpy()
    return fit_label_model(votes, counts, labels), int(counts.sum())


def _sample_features(
    texts: DataFrame, signals: Signals, sample_size: int, total_rows: int
) -> tuple[_Features, np.ndarray]:
    """Collect the features and labels of a sample. The raw text stays on the executors."""

    def extract_features(batch: pa.Array, signals: Signals) -> Arrays:
        hits, n_words, text_indices, buckets = _Features.of(batch, signals)
        offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(batch)))
        bucket_lists = pa.ListArray.from_arrays(offsets, buckets)
        return {"hits": hits.tolist(), "n_words": n_words, "buckets": bucket_lists}

    sample_key = F.col("draw")
    keyed_df = texts.withColumn("draw", uniform(F.col("doc_id"), F.col("text")))
    schema = "hits array<long>, n_words long, buckets array<short>"
    sampled_df = keyed_df.where(sample_key * total_rows < sample_size)
    features_df = with_signal_columns(
        sampled_df, extract_features, schema, F.col("text"), signals
    )
    sample = bounded_sample(
        features_df.drop("text"), sample_key, sample_size, total_rows
    ).toArrow()
    features = _Features(
        pc.list_flatten(sample["hits"]).to_numpy().reshape(-1, len(signals.names)),
        sample["n_words"].to_numpy(),
        pc.list_parent_indices(sample["buckets"]).to_numpy(),
        pc.list_flatten(sample["buckets"]).to_numpy().astype(np.int64),
    )
    return features, sample["label"].cast("double").to_numpy()


class _DesignMatrix:
    """Classifier inputs: dense signal features followed by an L2-normalized hashed bag of words."""

    def __init__(self, features: _Features):
        hits, n_words, self._owner, self._buckets = features
        self._dense = np.column_stack(
            [np.ones(len(hits)), _compute_votes(hits, n_words), np.log1p(hits)]
        )
        self._scale = 1 / np.sqrt(np.bincount(self._owner, minlength=len(hits)).clip(1))
        block_widths = [self._dense.shape[1], _WORD_BUCKETS]
        self.penalties = np.repeat([_SIGNAL_PENALTY, _WORD_PENALTY], block_widths)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``X @ weights``, giving one value per text."""
        dense_weights = weights[:-_WORD_BUCKETS]
        word_weights = weights[-_WORD_BUCKETS:]
        word_sums = np.bincount(
            self._owner, word_weights[self._buckets], len(self._dense)
        )
        return self._dense @ dense_weights + self._scale * word_sums

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        """Compute ``X.T @ values``, giving one value per feature."""
        bucket_sums = np.bincount(
            self._buckets, (values * self._scale)[self._owner], _WORD_BUCKETS
        )
        return np.concatenate([values @ self._dense, bucket_sums])


def _fit_classifier(design: _DesignMatrix, targets: np.ndarray) -> np.ndarray:
    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = _BASE_LOGIT + design.times(weights)
        l2_gradient = design.penalties * weights
        loss = (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + l2_gradient @ weights / 2
        return loss, design.transposed_times(logistic(logits) - targets) + l2_gradient

    return _minimize_lbfgs(loss_and_gradient, np.zeros(len(design.penalties)))


def _minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int = 40,
) -> np.ndarray:
    """Minimize a strictly convex loss using L-BFGS with a backtracking line search."""
    loss, gradient = loss_fn(x)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    while len(history) < max_iter and np.linalg.norm(gradient) > 1e-3:
        step, alphas = -gradient, []
        for dx, dgrad in reversed(history):
            alphas.append(dx @ step / (dx @ dgrad))
            step = step - alphas[-1] * dgrad
        dx, dgrad = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        step = step * (dx @ dgrad) / (dgrad @ dgrad)
        for (dx, dgrad), alpha in zip(history, reversed(alphas)):
            step = step + (alpha - dgrad @ step / (dx @ dgrad)) * dx
        while (trial := loss_fn(x + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        history.append((step, trial[1] - gradient))
        x, (loss, gradient) = x + step, trial
    return x
