"""Rule-based quality filtering at the document and host level.

Each host's failure rate is shrunk towards the corpus-wide rate using a beta prior fitted to all
hosts. This prevents a small host from being rejected for two bad pages, while a large host's rate
is dominated by its own data. Only built-in functions are used, and words are never exploded into
separate rows.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.frames import attach, alias_columns, materialize, replicate_rows
from candlemill.llm.text import WORD_PATTERN, bind, document_key, text_or_empty, words

# Each rule is a SQL predicate on a document's metrics that is true when the document fails.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
RULES = BASE_RULES | {
    "symbol_heavy": "4 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words",
    "shouting": "2 * n_capital_runs > n_words",
}

# Bounds on the prior strength, expressed as a pseudo-count of documents.
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1000.0
_POSITION_BITS = 31


def evaluate_document_quality(
    docs: DataFrame,
    host: Column | str = "source",
    rules: Mapping[str, str] = RULES,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Return one quality result per row of ``docs``, dropping the text and any extra columns.

    The output contains ``doc_id``, a ``content`` hash, ``host``, the ``text_metrics`` fields, the
    names of the ``failed_rules``, the ``evaluate_host_quality`` columns, and ``kept``, which is
    true if the document passes every rule and its host is kept. Null text has zero words, and rows
    with a null host are grouped as a single host. Duplicate rows and rows with null ids are counted
    normally. Empty input produces empty output.
    """
    host = _as_column(host)
    failed_rules = F.array(
        *(F.when(F.expr(condition), name) for name, condition in rules.items())
    )
    metrics = docs.select(
        *alias_columns(document_key(host)),
        host.alias("host"),
        F.inline(F.array(text_metrics()))
    )
    metrics = materialize(metrics, "measures").withColumn(
        "failed_rules", F.array_compact(failed_rules)
    )
    host_results = evaluate_host_quality(metrics, max_host_rate)
    salt_key = F.struct("doc_id", "content")
    return attach(
        metrics, {"host": F.col("host")}, host_results, spread=salt_key
    ).withColumn("kept", F.col("host_kept") & (F.size("failed_rules") == 0))


def filter_documents(
    docs: DataFrame, quality_results: DataFrame, host: Column | str = "source"
) -> DataFrame:
    """Return the unmodified rows of ``docs`` marked ``kept`` by ``evaluate_document_quality``."""
    key = document_key(_as_column(host))
    row_counts = quality_results.groupBy(*key).agg(
        F.count("*").alias("n_rows"), F.count_if("kept").alias("copies")
    )
    return replicate_rows(docs, key, row_counts)


def evaluate_host_quality(metrics: DataFrame, max_host_rate: float) -> DataFrame:
    """Compute each host's smoothed ``host_failure_rate`` and set ``host_kept`` if within limit."""
    failures = F.count_if(F.size("failed_rules") > 0).cast("double")
    counts = metrics.groupBy("host").agg(
        F.count("*").cast("double").alias("pages"), failures.alias("failures")
    )
    counts = materialize(counts, "hosts")
    prior_mean, prior_strength = _estimate_beta_prior(counts)
    rate = (F.col("failures") + prior_mean * prior_strength) / (
        F.col("pages") + prior_strength
    )
    return counts.select(
        "host",
        rate.alias("host_failure_rate"),
        (rate <= max_host_rate).alias("host_kept"),
    )


def text_metrics() -> Column:
    """Return a struct of counts computed over a document's full text.

    The fields are ``n_words``, ``word_chars`` (total characters in words), ``n_symbols``
    (characters in ``#*$%&|<>``), ``n_capital_runs`` (runs of two or more uppercase letters),
    ``n_lines`` (non-blank lines), ``n_dup_lines`` (non-blank lines that duplicate an earlier line)
    and ``n_repeat_words`` (words covered by a trigram that occurs more than once).
    """
    text = text_or_empty()

    def build_metrics(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capital_runs": F.regexp_count(text, F.lit("[A-Z][A-Z]+")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(tokens) > 3, _count_repeated_words(tokens)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind(
        words(text),
        lambda tokens: bind(
            non_blank_lines, lambda lines: build_metrics(tokens, lines)
        ),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Candidates are found by sorting packed (hash, position) integers, then compared by text to rule
    out hash collisions.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [tokens[pos], tokens[pos + 1], tokens[pos + 2]]

    def encode_trigram(pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(pos)), _POSITION_BITS).bitwiseOR(pos)

    def decode_trigram(entry: Column) -> Column:
        pos = entry.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(pos)).alias("words"), pos.alias("place")
        )

    entries = F.transform(F.sequence(F.lit(0), F.size(tokens) - 3), encode_trigram)
    candidates = _filter_duplicate_keys(
        entries, lambda entry: F.shiftright(entry, _POSITION_BITS)
    )
    repeated = _filter_duplicate_keys(
        F.transform(candidates, decode_trigram), lambda entry: entry["words"]
    )
    positions = F.transform(
        repeated, lambda entry: F.sequence(entry["place"], entry["place"] + 2)
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries with a non-unique key. Entries with equal keys must sort adjacently."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return bind(F.sort_array(entries), keep_adjacent_duplicates)


def _estimate_beta_prior(counts: DataFrame) -> tuple[float, float]:
    """Estimate the mean and strength of a beta prior over the hosts' true failure rates.

    Uses Kleinman's (1973) method-of-moments estimator: the more overdispersed the observed rates
    are relative to sampling variance, the weaker the prior.
    """
    pages = F.col("pages")
    failures = F.col("failures")
    n_hosts, n_pages, n_failures, sum_sq_pages, weighted_sum_sq_rates = counts.agg(
        F.count("*"),
        F.sum(pages),
        F.sum(failures),
        F.sum(pages**2),
        F.sum(failures**2 / pages),
    ).first()
    if not n_hosts:
        return 0.0, _MIN_STRENGTH
    mean = n_failures / n_pages
    variance = mean * (1 - mean)
    excess = weighted_sum_sq_rates - n_pages * mean**2 - variance * (n_hosts - 1)
    max_excess = variance * (n_pages - sum_sq_pages / n_pages - (n_hosts - 1))
    strength = max_excess / excess - 1 if excess > 0 else _MAX_STRENGTH
    return mean, min(max(strength, _MIN_STRENGTH), _MAX_STRENGTH)


def _as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
