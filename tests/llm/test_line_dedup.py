"""Tests for per-host boilerplate line removal."""

from candlemill.llm.line_dedup import drop_boilerplate
from tests.compare import values
from tests.llm.corpus import create_documents_df, make_numbered_documents


def run_line_dedup(spark, rows, **options):
    result_df = drop_boilerplate(create_documents_df(spark, rows), **options)
    return [row[1:] for row in values(result_df, "doc_id", "text", "n_dropped_lines")]


def test_drops_line_only_on_hosts_where_it_exceeds_max_ratio(spark):
    above_ratio = ["Menu\nfirst\n\n Menu\r", "second\n\nMenu", "Menu", "\n", None]
    at_ratio = ["Menu\nx", "Menu\ny", "Menu\nz", "u\nu\nu\nu", "v", "w"]
    small_host = ["Menu", "Menu"]
    rows = (
        make_numbered_documents(above_ratio, source=None)
        + make_numbered_documents(at_ratio, 10)
        + make_numbered_documents(small_host, 20, source="tiny")
    )
    cleaned = [("first\n", 2), ("second\n", 1), ("", 1), ("\n", 0), (None, 0)]
    unchanged = [(text, 0) for text in at_ratio + small_host]
    assert run_line_dedup(spark, rows, max_ratio=0.5) == cleaned + unchanged


def test_duplicate_rows_count_as_pages_and_long_documents_are_fully_cleaned(spark):
    shared = "\n".join(map(str, range(40_000)))
    rows = make_numbered_documents([shared]) * 2 + make_numbered_documents(
        [f"{shared}\nown"], 1
    )
    assert run_line_dedup(spark, rows, host="lang") == [
        ("", 40_000),
        ("", 40_000),
        ("own", 40_000),
    ]
