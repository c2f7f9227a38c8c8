"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source upsampled to 2.4 times its word count contributes two copies of every document, plus a
fixed-size sample for the remaining 0.4. Each document is assigned an inclusion probability and
ranked by the odds of a uniform draw divided by the odds of that probability; the lowest ranks are
selected. Cumulative sums in rank order are computed over ordered slices, so sources of any size
are supported.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.frames import attach, alias_columns, materialize, replicate_rows
from candlemill.llm.text import document_key, uniform, text_or_empty, words
from candlemill.operators.ranking import with_row_number, with_cumulative_weight

# Quantize priorities on a log scale to bound the number of distinct levels per source.
_LEVELS_PER_DOUBLING = 8
_MIN_PRIORITY, _MAX_PRIORITY = 1e-4, 1e4


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] | Mapping[str | None, float],
    total_ratio: float = 1.0,
    max_copies: int = 3,
    priority: Column | None = None,
    fixed_in: Literal["words", "documents"] = "words",
    seed: int = 0,
) -> DataFrame:
    """Compute each row's number of ``copies`` in the mix and the resulting word count ``taken``.

    A budget of ``total_ratio`` times the total word count is split across sources by ``weights``:
    either a mapping (missing sources get zero) or a sequence cycled over the sources in code point
    order, nulls last. Each ``target`` is capped at ``max_copies`` times the ``source_size``, and
    the excess is redistributed to the other sources.

    Within a source, ``inclusion`` probabilities are proportional to ``priority`` and capped at one.
    The default priority is the logarithm of the ``size`` in words, which slightly favors full
    documents over fragments. With ``fixed_in="words"``, a sample is within half a document of its
    target. With ``"documents"``, the sample size is the sum of the probabilities and the target is
    met in expectation.

    The result also has ``doc_id``, ``source`` and a ``content`` hash, but no text or extra columns.
    Sampling is deterministic given those three and ``seed``. Duplicate rows are separate documents
    with tied ranks. Null text counts as zero words, and a source with no words gets no copies.
    Documents are never truncated, and empty input produces an empty plan.
    """
    doc_key = document_key(F.col("source"))
    doc_sizes = materialize(_with_size_and_priority(docs, priority), "sizes")
    level_stats = doc_sizes.groupBy("source", "priority").agg(
        F.sum("size").alias("words"), F.count("*").alias("documents")
    )
    level_stats = materialize(level_stats, "levels")
    targets = _compute_source_targets(level_stats, weights, total_ratio, max_copies)
    inclusion_probs = _compute_inclusion_probabilities(
        attach(level_stats, {"source": F.col("source")}, targets), fixed_in
    )
    level_key = {"source": F.col("source"), "priority": F.col("priority")}
    draw = uniform(*map(F.col, doc_key), F.lit(seed))
    inclusion = F.col("inclusion")
    ranked = attach(
        doc_sizes, level_key, inclusion_probs, spread=F.struct(*doc_key)
    ).withColumn("rank", F.try_divide(draw * (1 - inclusion), (1 - draw) * inclusion))
    row_weight = {"words": F.col("size"), "documents": F.lit(1)}[fixed_in]
    cumulative = with_cumulative_weight(
        ranked, [F.col("rank"), *map(F.col, doc_key)], row_weight, ["position"]
    )
    is_sampled = F.col("weight_before") + row_weight / 2 < F.col("quota")
    copies = F.col("whole_copies") + is_sampled.cast("long")
    return cumulative.select(
        *doc_key,
        "source",
        "size",
        "source_size",
        "target",
        "inclusion",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by its copy count from ``plan_mix``."""
    doc_key = document_key(F.col("source"))
    copy_counts = plan.groupBy(*doc_key).agg(
        F.count("*").alias("n_rows"), F.sum("copies").alias("copies")
    )
    return replicate_rows(docs, doc_key, copy_counts)


def _with_size_and_priority(docs: DataFrame, priority: Column | None) -> DataFrame:
    doc_sizes = docs.select(
        *alias_columns(document_key(F.col("source"))),
        "source",
        F.size(words(text_or_empty())).cast("long").alias("size"),
        *([] if priority is None else [priority.alias("priority")]),
    )
    raw_priority = F.log2(F.col("size") + 2) if priority is None else F.col("priority")
    clamped_priority = F.least(
        F.greatest(raw_priority, F.lit(_MIN_PRIORITY)), F.lit(_MAX_PRIORITY)
    )
    level = F.rint(F.log2(clamped_priority) * _LEVELS_PER_DOUBLING)
    return doc_sizes.withColumn("priority", F.pow(2.0, level / _LEVELS_PER_DOUBLING))


def _compute_source_targets(
    level_stats: DataFrame,
    weights: Sequence[float] | Mapping[str | None, float],
    total_ratio: float,
    max_copies: int,
) -> DataFrame:
    """Return each ``source`` with its sort ``position``, ``source_size`` and word ``target``."""
    source_sizes = level_stats.groupBy("source").agg(
        F.sum("words").alias("source_size")
    )
    sources = materialize(
        with_row_number(source_sizes, [F.col("source").asc_nulls_last()]), "sources"
    )
    weight = _source_weight(weights)
    cap = F.col("source_size").cast("double") * max_copies
    words_per_weight = 0.0
    # Terminates because every iteration but the last permanently caps another source.
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget = F.sum("source_size") * total_ratio - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = next_words_per_weight


def _source_weight(weights: Sequence[float] | Mapping[str | None, float]) -> Column:
    if isinstance(weights, Mapping):
        source = F.col("source")
        cases = (
            F.when(source.eqNullSafe(name), float(w)) for name, w in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    weight_idx = (F.col("position") - 1) % len(weights)
    return F.lit([float(weight) for weight in weights])[weight_idx]


def _compute_inclusion_probabilities(
    level_stats: DataFrame, fixed_in: str
) -> DataFrame:
    """Compute ``whole_copies`` and sample size ``quota`` per source, and ``inclusion`` per level.

    Each probability is the priority times a scale factor, capped at one. Assigning probability one
    to any number of the top levels gives a lower bound on the scale needed to meet the target, and
    the largest of these bounds is the exact scale.
    """
    source_size = F.col("source_size")
    level_words = F.col("words")
    priority = F.col("priority")
    whole_copies = F.coalesce(
        F.floor(F.try_divide(F.col("target"), source_size)), F.lit(0)
    )
    source_window = Window.partitionBy("position")
    cumulative_window = source_window.orderBy(priority)
    higher_priority_words = source_size - F.sum(level_words).over(cumulative_window)
    lower_bound = F.try_divide(
        F.col("target") - whole_copies * source_size - higher_priority_words,
        F.sum(priority * level_words).over(cumulative_window),
    )
    scale = F.greatest(F.max("bound").over(source_window), F.lit(0.0))
    return (
        level_stats.withColumns({"whole_copies": whole_copies, "bound": lower_bound})
        .withColumn("inclusion", F.least(priority * scale, F.lit(1.0)))
        .withColumn(
            "quota", F.sum(F.col("inclusion") * F.col(fixed_in)).over(source_window)
        )
        .drop("words", "documents", "bound")
    )
