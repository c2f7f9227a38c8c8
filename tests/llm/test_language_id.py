"""Test Kneser-Ney probabilities against the textbook recursion, and language ID on unseen texts."""

from collections import Counter

import numpy as np
import pytest
from pandas.testing import assert_frame_equal

from candlemill.llm import queries
from candlemill.llm.kneser_ney import ALPHABET_SIZE, compute_probabilities
from candlemill.llm.language_id import train_language_models, with_language
from tests.compare import values
from tests.llm.corpus import (
    SYLLABLES,
    make_edge_case_documents,
    make_document,
    create_documents_df,
    make_numbered_documents,
    prose,
)


def compute_reference_probability(counts: dict[int, Counter], ngram: str) -> float:
    if not ngram:
        return 1 / ALPHABET_SIZE
    level = counts[len(ngram)]
    lower_order_prob = compute_reference_probability(counts, ngram[1:])
    context_counts = [
        count for other, count in level.items() if other[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    n1, n2 = (list(level.values()).count(count) for count in (1, 2))
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    return (
        max(level[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def points(ngrams):
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def test_probabilities_match_interpolated_kneser_ney_reference(spark):
    texts = [prose(seed, 12, "bb") for seed in range(5)]
    counts = {
        3: Counter(f"  {t} "[i : i + 3] for t in texts for i in range(len(t) + 1))
    }
    for length in (2, 1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    rows = make_numbered_documents(
        f"1. {text.upper().replace(' ', ', ')}!" for text in texts
    )
    levels = train_language_models(create_documents_df(spark, rows), order=3).levels[
        "aa"
    ]
    ngrams = [*counts[3], "qsc", "scq", "qqq", "ü ü"]
    expected = [compute_reference_probability(counts, ngram) for ngram in ngrams]
    assert compute_probabilities(levels, points(ngrams)) == pytest.approx(expected)


def test_model_retains_all_ngrams_and_probabilities_sum_to_one(spark):
    text = prose(0, 900)
    levels = train_language_models(
        create_documents_df(spark, make_numbered_documents([text]))
    ).levels["aa"]
    four_grams = {f"   {text} "[i : i + 4] for i in range(len(text) + 1)}
    expected = [
        len({ngram[-length:] for ngram in four_grams}) for length in (1, 2, 3, 4)
    ]
    assert [len(level.shares.hashes) for level in levels] == expected
    for context in (" ka", "qqq"):
        ngrams = points(
            context + chr(code_point) for code_point in range(ALPHABET_SIZE)
        )
        assert compute_probabilities(levels, ngrams).sum() == pytest.approx(1)


def test_models_too_large_to_broadcast_give_the_same_results(spark):
    rare_text = prose("rare", 15, "cc")
    train_rows = [
        *make_numbered_documents(prose(seed, 30) for seed in range(80)),
        make_document(-1, rare_text, lang="cc"),
    ]
    test_rows = make_numbered_documents(
        [rare_text, *(prose("unseen", 40, lang) for lang in SYLLABLES)]
    )
    docs = create_documents_df(spark, test_rows + make_edge_case_documents(500))
    predictions = []
    for max_broadcast_ngrams in (2_000_000, 150):
        models = train_language_models(
            create_documents_df(spark, train_rows), 4, max_broadcast_ngrams, 0.2
        )
        predictions.append(
            with_language(docs, models).orderBy("doc_id", "text").toPandas()
        )
    broadcast_pdf, joined_pdf = predictions
    assert joined_pdf.lang_pred[joined_pdf.doc_id == 0].item() == "cc"
    assert_frame_equal(joined_pdf, broadcast_pdf, rtol=1e-12)
    assert not any(models.levels.values()) and np.isfinite(models.max_excess)


def test_accepts_known_languages_and_rejects_unknown_language(spark):
    def make_sample(seed, n_words, lang):
        return make_document(0, prose(seed, n_words, lang), lang=lang)

    train_rows = [
        make_sample(n, 20 + n % 50, lang) for n in range(400) for lang in ("aa", "cc")
    ]
    models = train_language_models(
        create_documents_df(
            spark, [*train_rows, make_document(0, prose(0, 50, "bb"), lang=None)]
        )
    )
    test_rows = [
        make_sample(-n, 5 + n, lang) for n in range(1, 101) for lang in SYLLABLES
    ]
    result_pdf = with_language(create_documents_df(spark, test_rows), models).toPandas()
    known_pdf = result_pdf[result_pdf.lang != "bb"]
    assert (
        known_pdf.lang_pred == known_pdf.lang
    ).all() and known_pdf.rejected.mean() <= 0.05
    assert result_pdf[result_pdf.lang == "bb"].rejected.all()
    no_letters_df = with_language(
        create_documents_df(
            spark, make_numbered_documents([None, "", "12 + 3", "\u0301"])
        ),
        models,
    )
    assert set(values(no_letters_df, "lang_pred", "score", "rejected")) == {
        ("und", 0.0, True)
    }


def test_predicts_language_of_holdout_documents(spark, sample_dir):
    predictions_df = queries.kneser_ney_language_id(spark, sample_dir).where("held_out")
    result_pdf = predictions_df.join(
        queries.read_corpus(spark, sample_dir), "doc_id"
    ).toPandas()
    assert (
        result_pdf.lang_pred == result_pdf.lang
    ).mean() > 0.98 and result_pdf.rejected.mean() < 0.05
