"""Tests for the label model on simulated labeling functions and the classifier on unseen texts."""

import random
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest

from candlemill.llm import frames, queries, toxic_signals
from candlemill.llm.label_model import fit_label_model
from candlemill.llm.toxic_signals import mine_terms
from candlemill.llm.toxicity import train_toxicity, with_toxicity
from tests.compare import values
from tests.llm.corpus import (
    make_edge_case_documents,
    create_documents_df,
    make_numbered_documents,
    prose,
)

# Synthetic data: common insults, and made-up toxic words that appear in no lexicon.
INSULTS = ["idiot", "Moron!", "pathetic", "scum"]
UNKNOWN_TOXIC_WORDS = [f"zxqw{suffix}" for suffix in "abcdefghijklmnop"]


def make_toxic_text(seed, toxic_words):
    rng = random.Random(seed)
    words = prose(seed).split()
    for word in rng.choices(toxic_words, k=4):
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def score_texts(spark, model, texts):
    scored_df = with_toxicity(
        create_documents_df(spark, make_numbered_documents(texts)), model
    )
    return np.array([score for _, score in values(scored_df, "doc_id", "toxicity")])


def test_label_model_estimates_accuracies_and_correlations_from_few_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(20_000) < 0.2
    rates = np.array([[0.02, 0.05, 0.1, 0.3], [0.8, 0.7, 0.6, 0.4]])
    votes = (rng.random((len(y_true), 4)) < rates[y_true.astype(int)]).astype(np.uint8)
    votes = np.column_stack([votes, votes[:, 2]])
    labels = np.where(rng.random(len(y_true)) < 0.1, y_true, 2)
    patterns, counts = np.unique(
        np.column_stack([votes, labels]), axis=0, return_counts=True
    )
    known_labels = np.where(patterns[:, -1] == 2, np.nan, patterns[:, -1])
    model = fit_label_model(patterns[:, :-1], counts, known_labels)
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [y_true[v == 1].mean() for v in votes.T], abs=0.04
    )
    assert model.correlations[2, 4] > 0.99 and abs(model.correlations[0, 1]) < 0.1
    correlated_only_mask = (votes == [0, 0, 1, 0, 1]).all(axis=1)
    assert model.posteriors(votes[correlated_only_mask]) == pytest.approx(
        y_true[correlated_only_mask].mean(), abs=0.04
    )


def test_built_in_labeling_functions_train_classifier_without_labels(spark):
    texts = [
        make_toxic_text(number, INSULTS) if number % 8 == 0 else prose(number)
        for number in range(400)
    ]
    model = train_toxicity(
        create_documents_df(spark, make_numbered_documents(texts)), sample_size=300
    )
    assert (
        score_texts(
            spark, model, [make_toxic_text(-seed, INSULTS) for seed in range(1, 20)]
        )
        > 0.7
    ).all()
    assert (
        score_texts(spark, model, [None, "", *(prose(-seed) for seed in range(20))])
        < 0.1
    ).all()


def test_mines_unknown_toxic_terms_without_false_positives_from_duplicates(spark):
    toxic_texts = [
        make_toxic_text(number, UNKNOWN_TOXIC_WORDS[:12]) for number in range(30)
    ]
    toxic_texts += [f"{toxic_texts[0]} harmless bystander"] * 20
    rows = make_numbered_documents(
        toxic_texts + [prose(number) for number in range(100, 400)]
    )
    label_rows = [
        (row["doc_id"], int(row["doc_id"] < len(toxic_texts))) for row in rows[::2]
    ]
    labels_df = spark.createDataFrame(
        [*label_rows, (0, 0), (None, 1), (51, 7)], "doc_id long, toxic int"
    )
    model = train_toxicity(create_documents_df(spark, rows), labels_df)
    assert {
        term[:4] for term in model.signals.mined_words + model.signals.mined_stems
    } == {"zxqw"}
    toxic_suffix_text = f"{prose('long', 20_000)} {' '.join(UNKNOWN_TOXIC_WORDS * 9)}"
    scores = score_texts(
        spark,
        model,
        [
            make_toxic_text(-1, UNKNOWN_TOXIC_WORDS[12:]),
            toxic_suffix_text,
            "harmless bystander",
        ],
    )
    assert (scores >= 0.3).tolist() == [True, True, False]


def test_broadcast_and_shuffle_label_joins_produce_same_model(spark, monkeypatch):
    texts = [
        make_toxic_text(number, INSULTS) if number % 4 == 0 else prose(number)
        for number in range(60)
    ]
    docs_df = create_documents_df(spark, make_numbered_documents(texts))
    labels_df = spark.range(30).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")
    broadcast_model = train_toxicity(docs_df, labels_df)
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    shuffle_model = train_toxicity(docs_df, labels_df)
    assert shuffle_model.voters.joint == pytest.approx(broadcast_model.voters.joint)
    assert shuffle_model.weights == pytest.approx(broadcast_model.weights)


def test_stem_is_not_mined_from_a_single_longer_word(spark):
    rows = [(make_toxic_text(number, ["loser"]), 1) for number in range(30)]
    rows += [(prose(number) + " lose" * (number < 5), 0) for number in range(300)]
    labeled_df = spark.createDataFrame(rows, "text string, label int")
    assert values(mine_terms(labeled_df), "term", "is_stem") == [("loser", False)]


def test_every_term_with_enough_evidence_is_kept(spark):
    # Synthetic data: 10,500 three-letter strings serve as toxic words.
    toxic_words = ["".join(letters) for letters in product(ascii_lowercase, repeat=3)][
        :10_500
    ]
    toxic_texts = [
        " ".join(random.Random(seed).sample(toxic_words, len(toxic_words)))
        for seed in range(24)
    ]
    labels_df = spark.range(48).selectExpr("id AS doc_id", "int(id < 24) AS toxic")
    model = train_toxicity(
        create_documents_df(
            spark, make_numbered_documents(toxic_texts + ["a " * 60_000] * 24)
        ),
        labels_df,
    )
    assert sorted(model.signals.mined_words) == toxic_words


def test_broadcast_and_joined_terms_produce_same_scores(spark, monkeypatch):
    toxic_words = [*UNKNOWN_TOXIC_WORDS[:6], "qqz"]
    texts = [
        make_toxic_text(number, toxic_words) if number % 4 == 0 else prose(number)
        for number in range(160)
    ]
    docs_df = create_documents_df(
        spark, make_numbered_documents(texts) + make_edge_case_documents(500)
    )
    labels_df = spark.range(160).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")
    broadcast_model = train_toxicity(docs_df, labels_df)
    monkeypatch.setattr(toxic_signals, "BROADCAST_BYTES", 0)
    join_model = train_toxicity(docs_df, labels_df)
    assert values(join_model.signals.mined_table, "term", "is_stem") == [
        ("qqz", False),
        ("zxqw", True),
    ]
    actual, expected = (
        with_toxicity(docs_df, model)
        .orderBy("doc_id", "text")
        .toPandas()
        .toxicity.tolist()
        for model in (join_model, broadcast_model)
    )
    assert actual == pytest.approx(expected)


def test_holdout_precision_and_recall_meet_thresholds(spark, sample_dir):
    scored_df = queries.weak_toxicity_scores(spark, sample_dir).where("held_out")
    result_pdf = scored_df.join(
        queries.read_corpus(spark, sample_dir, "labels"), "doc_id"
    ).toPandas()
    true_positives = (result_pdf.predicted & result_pdf.toxic).sum()
    assert (
        true_positives >= 0.9 * result_pdf.predicted.sum()
        and true_positives >= 0.8 * result_pdf.toxic.sum() > 0
    )
