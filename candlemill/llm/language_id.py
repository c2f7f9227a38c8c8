"""Language identification using one character n-gram model per language.

Spark counts the n-grams of all labeled texts and derives the Kneser-Ney continuation counts. Each
text is assigned the language with the lowest per-character cross-entropy. The prediction is
rejected if that exceeds a threshold, calibrated by scoring a holdout set with a trial model.
"""

import math
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.arrays import distinct
from candlemill.llm.batches import (
    MEGABYTE,
    Arrays,
    map_texts,
    broadcast_model,
    with_kernel_columns,
)
from candlemill.llm.bundles import with_joined_kernel_columns
from candlemill.llm.frames import materialize
from candlemill.llm.kneser_ney import (
    HashArray,
    NgramLevel,
    extract_char_ngrams,
    compute_probabilities,
)
from candlemill.llm.text import uniform, valid_utf8_text, text_or_empty

UNDETERMINED = "und"

_RESULT_SCHEMA = "lang_pred string, score double, cross_entropy double, n_grams long, rejected boolean"
_HOLDOUT_FRACTION = 0.2
# Cross-entropy variance falls with text length until topic and style dominate sampling noise.
_STEADY_LENGTH = 256


@dataclass(frozen=True)
class LanguageModels:
    """Per-language n-gram models and their rejection threshold.

    ``usual`` holds each language's baseline cross-entropy, and ``max_excess`` is the largest
    length-normalized excess allowed over it. Models too large to broadcast are stored in ``table``,
    in which case each language's ``levels`` are empty.
    """

    order: int
    levels: dict[str, list[NgramLevel]]
    table: DataFrame | None = None
    usual: dict[str, float] = field(default_factory=dict)
    max_excess: float = math.inf


def train_language_models(
    docs: DataFrame,
    order: int = 4,
    max_broadcast_ngrams: int = 2_000_000,
    false_rejection_rate: float = 0.01,
) -> LanguageModels:
    """Train on all rows with a ``lang`` and at least one letter of text, including duplicates.

    All n-grams up to ``order`` are counted, without pruning. Above ``max_broadcast_ngrams``, they
    are joined to the texts instead of broadcast, with identical results. In-distribution texts are
    rejected at roughly ``false_rejection_rate``, or never if there are too few to calibrate on.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    labeled = docs.where(F.col("lang").isNotNull()).select(
        "lang",
        valid_utf8_text().alias("text"),
        (uniform(text_or_empty()) < _HOLDOUT_FRACTION).alias("held_back"),
    )
    entries = materialize(
        _compute_model_entries(
            materialize(_kneser_ney_counts(labeled, order), "grams")
        ),
        "entries",
    )
    final_models, trial_models = (
        _build_models(
            entries.where(F.col("model") == name).drop("model"),
            order,
            max_broadcast_ngrams,
        )
        for name in ("final", "trial")
    )
    return _calibrate_rejection_threshold(
        final_models,
        with_language(labeled.where("held_back"), trial_models),
        false_rejection_rate,
    )


def with_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add each text's predicted language ``lang_pred`` and a ``rejected`` flag.

    ``cross_entropy`` is in bits, averaged over the text's ``n_grams``. ``score`` is the predicted
    language's probability among the trained languages; ties are broken by name. Null texts, texts
    without letters, and all texts if no language was trained are rejected as ``und`` with score 0.
    Every row, including duplicates, is scored on its full text. Existing columns with these names
    are overwritten.
    """
    if models.table is not None:
        return _with_joined_language(docs, models.table, replace(models, table=None))
    models_broadcast = broadcast_model(docs.sparkSession, models)
    return with_kernel_columns(
        docs,
        lambda texts: _identify_languages(texts, models_broadcast.value),
        _RESULT_SCHEMA,
        valid_utf8_text(),
        slice_bytes=MEGABYTE,
    )


def _with_joined_language(
    docs: DataFrame, model_table: DataFrame, models: LanguageModels
) -> DataFrame:
    def identify_batch(texts: pa.Array, entries: pa.Table) -> Arrays:
        return _identify_languages(
            texts, replace(models, levels=models.levels | _build_levels(entries))
        )

    join_keys = ["gram", "is_context"]
    extract_keys = partial(_extract_lookup_keys, order=models.order)
    return with_joined_kernel_columns(
        docs,
        identify_batch,
        _RESULT_SCHEMA,
        valid_utf8_text(),
        model_table,
        join_keys,
        extract_keys,
    )


def _extract_lookup_keys(texts: pa.Array, order: int) -> Arrays:
    """Return the texts' distinct n-grams of every length up to ``order``, and their contexts."""
    highest_order = pa.array(
        extract_char_ngrams(texts, order).points.view(f"<U{order}").ravel(), pa.string()
    )
    suffixes = [
        pc.unique(pc.utf8_slice_codeunits(highest_order, start))
        for start in range(order)
    ]
    ngrams = pa.concat_arrays(suffixes)
    contexts = pc.unique(pc.utf8_slice_codeunits(ngrams, 0, -1))
    return {
        "gram": pa.concat_arrays([ngrams, contexts]),
        "is_context": np.repeat([False, True], [len(ngrams), len(contexts)]),
    }


def _identify_languages(texts: pa.Array, models: LanguageModels) -> Arrays:
    languages = sorted(models.levels) or [UNDETERMINED]
    ngrams = extract_char_ngrams(texts, models.order)
    sizes = np.diff(ngrams.bounds)
    total_bits = np.zeros((len(languages), len(texts)))
    for row, lang in zip(total_bits, languages):
        ngram_bits = -np.log2(
            compute_probabilities(models.levels.get(lang, []), ngrams.points)
        )
        row[sizes > 0] = np.add.reduceat(
            ngram_bits.take(ngrams.numbers), ngrams.bounds[:-1][sizes > 0]
        )

    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    is_scorable = has_letter & bool(models.levels)
    best_idx = total_bits.argmin(axis=0)
    min_bits = total_bits.min(axis=0)
    entropy = min_bits / np.maximum(sizes, 1)
    baseline = np.array([models.usual.get(lang, math.inf) for lang in languages])[
        best_idx
    ]
    return {
        "lang_pred": np.where(
            is_scorable, np.array(languages, object)[best_idx], UNDETERMINED
        ),
        "score": is_scorable / np.exp2(min_bits - total_bits).sum(axis=0),
        "cross_entropy": pa.array(entropy, mask=~is_scorable),
        "n_grams": sizes,
        "rejected": ~is_scorable
        | (
            _excess_entropy(entropy, baseline, np.maximum(sizes, 1)) > models.max_excess
        ),
    }


def _excess_entropy(entropy, baseline, ngram_count):
    """Return the length-normalized excess over the baseline. Accepts arrays or Spark columns."""
    return (entropy - baseline) / (1 / ngram_count + 1 / _STEADY_LENGTH) ** 0.5


def _count_ngrams(batch: pa.RecordBatch, order: int) -> Arrays:
    ngrams = extract_char_ngrams(batch["text"], order)
    languages = pc.dictionary_encode(batch["lang"])
    sizes = np.diff(ngrams.bounds)
    vocab_size = len(ngrams.points)
    pair_keys = (
        np.repeat(languages.indices.to_numpy().astype(np.int64) * vocab_size, sizes)
        + ngrams.numbers
    )
    in_trial = np.repeat(~batch["held_back"].to_numpy(zero_copy_only=False), sizes)
    pair_ids, unique_idx = distinct(pair_keys)
    lang_ids, ngram_ids = np.divmod(pair_keys[unique_idx], max(vocab_size, 1))
    return {
        "lang": languages.dictionary.take(lang_ids),
        "gram": pa.array(ngrams.points.view(f"<U{order}").ravel(), pa.string()).take(
            ngram_ids
        ),
        "final": np.bincount(pair_ids),
        "trial": np.bincount(pair_ids[in_trial], minlength=len(unique_idx)),
    }


def _kneser_ney_counts(labeled: DataFrame, order: int) -> DataFrame:
    """Compute the ``count`` and context ``total`` for each ``model``, ``lang`` and ``gram``.

    Highest-order n-grams use raw counts. Lower orders use continuation counts: the number of
    distinct characters that precede the n-gram.
    """
    schema = "lang string, gram string, final long, trial long"
    batch_counts = map_texts(
        labeled, partial(_count_ngrams, order=order), schema, MEGABYTE
    )
    raw_counts = batch_counts.groupBy("lang", "gram").agg(
        *(F.sum(m).alias(m) for m in ("final", "trial"))
    )
    highest_order = (
        materialize(raw_counts, "longest-grams")
        .unpivot(["lang", "gram"], ["final", "trial"], "model", "count")
        .where("count > 0")
    )
    suffixes = F.array(
        *(F.right("gram", F.lit(length)) for length in range(2, order + 1))
    )
    lower_orders = (
        highest_order.select("model", "lang", F.explode(suffixes).alias("ending"))
        .groupBy("model", "lang", F.substring("ending", 2, order).alias("gram"))
        .agg(F.count_distinct("ending").alias("count"))
    )
    context_window = Window.partitionBy(
        "model", "lang", F.left("gram", F.length("gram") - 1)
    )
    return highest_order.unionByName(lower_orders).withColumn(
        "total", F.sum("count").over(context_window)
    )


def _compute_model_entries(counts: DataFrame) -> DataFrame:
    """Compute ``value``: the discounted probability of an n-gram or backoff weight of a context."""
    counts = counts.withColumn("length", F.length("gram"))
    level_keys = ["model", "lang", "length"]
    count = F.col("count")
    n1 = F.count_if(count == 1)
    n2 = F.count_if(count == 2)
    discounts = counts.groupBy(*level_keys).agg(
        ((n1 + 1) / (n1 + 2 * n2 + 2)).alias("discount")
    )
    counts = counts.join(F.broadcast(discounts), level_keys)
    discount = F.col("discount")
    discounted_probs = counts.withColumn("value", (count - discount) / F.col("total"))
    context = F.left("gram", F.col("length") - 1).alias("gram")
    successor_counts = counts.groupBy(*level_keys, context, "total", "discount").count()
    backoff_weights = successor_counts.withColumn(
        "value", count * discount / F.col("total")
    )
    is_context = (F.length("gram") < F.col("length")).alias("is_context")
    return discounted_probs.unionByName(backoff_weights).select(
        *level_keys, "gram", is_context, "value"
    )


def _build_models(
    entries: DataFrame, order: int, max_broadcast_ngrams: int
) -> LanguageModels:
    model_sizes = dict(
        entries.where(~F.col("is_context")).groupBy("lang").count().collect()
    )
    if sum(model_sizes.values()) <= max_broadcast_ngrams:
        return LanguageModels(order, _build_levels(entries.toArrow()))
    return LanguageModels(order, {lang: [] for lang in model_sizes}, entries)


def _build_levels(entries: pa.Table) -> dict[str, list[NgramLevel]]:
    """Group each language's entries into levels of ascending n-gram order."""

    def to_hash_array(rows, length: int) -> HashArray:
        ngrams = pa.array(rows["gram"].tolist(), pa.large_string())
        return HashArray.of(ngrams, length, rows["value"].to_numpy())

    levels: dict[str, list[NgramLevel]] = {}
    for (lang, length), rows in entries.to_pandas().groupby(["lang", "length"]):
        ngrams, contexts = rows[~rows["is_context"]], rows[rows["is_context"]]
        level = NgramLevel(
            length, to_hash_array(ngrams, length), to_hash_array(contexts, length - 1)
        )
        levels.setdefault(lang, []).append(level)
    return levels


def _calibrate_rejection_threshold(
    models: LanguageModels, holdout_predictions: DataFrame, false_rejection_rate: float
) -> LanguageModels:
    """Set the threshold to the conformal quantile of excess entropy among correct predictions."""
    correct = holdout_predictions.where(
        (F.col("lang_pred") == F.col("lang")) & (F.col("score") > 0)
    )
    # Deduplicate so that copies of a single text cannot determine the threshold.
    correct = materialize(
        correct.select("lang", "cross_entropy", "n_grams").distinct(), "calibration"
    )
    lang_stats = (
        correct.groupBy("lang").agg(F.avg("cross_entropy"), F.count("*")).collect()
    )
    baselines = {lang: mean for lang, mean, _ in lang_stats}
    n_texts = sum(n for *_, n in lang_stats)
    rank = math.ceil((n_texts + 1) * (1 - false_rejection_rate))
    if rank > n_texts:
        return models
    baseline_map = F.create_map(
        *(F.lit(part) for pair in baselines.items() for part in pair)
    )
    ngram_count = F.greatest("n_grams", F.lit(1))
    excess = _excess_entropy(
        F.col("cross_entropy"), baseline_map[F.col("lang")], ngram_count
    )
    threshold = correct.agg(
        F.percentile_approx(excess, rank / n_texts, 100_000)
    ).first()[0]
    return replace(models, usual=baselines, max_excess=threshold)
