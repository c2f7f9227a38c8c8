"""Tests for document quality metrics and shrinkage of host failure rates."""

from candlemill.llm.quality import evaluate_document_quality, filter_documents
from tests.compare import values
from tests.llm.corpus import create_documents_df, make_numbered_documents, prose


def test_quality_metrics_match_hand_computed_values(spark):
    expected = {
        "a b c x a b c\n \n \n<é😀>": (8, 11, 2, 0, 6),
        "a a a a": (4, 4, 0, 0, 4),
        "a a a": (3, 3, 0, 0, 0),
        "x y\nx y\nx y \nX Y": (8, 8, 0, 1, 6),
        "ab c d a bc d": (6, 8, 0, 0, 0),
        None: (0, 0, 0, 0, 0),
    }
    quality_df = evaluate_document_quality(
        create_documents_df(spark, make_numbered_documents(expected))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert [row[1:] for row in values(quality_df, "doc_id", *metric_cols)] == list(
        expected.values()
    )


def test_high_failure_rate_drops_large_host_but_not_small_host(spark):
    hosts = {"farm": (40, 20), "tiny": (2, 1), None: (1, 29)} | {
        n: (3, 27) for n in "abcdefghijkl"
    }
    rows = []
    for host, (n_failing, n_passing) in hosts.items():
        texts = ["too short"] * n_failing + [
            prose((host, number)) for number in range(n_passing)
        ]
        rows += make_numbered_documents(texts, len(rows), source=host)
    docs_df = create_documents_df(spark, rows)
    quality_df = evaluate_document_quality(docs_df)
    rates = dict(values(quality_df.select("host", "host_failure_rate").distinct()))
    assert 1 / 30 < rates[None] < rates["tiny"] < 0.5 < rates["farm"] < 2 / 3
    expected = [
        row for row in rows if row["source"] != "farm" and row["text"] != "too short"
    ]
    assert values(filter_documents(docs_df, quality_df)) == [
        tuple(row.values()) for row in expected
    ]
