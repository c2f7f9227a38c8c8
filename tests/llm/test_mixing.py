"""Tests for per-source mixing targets and Pareto sampling."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlemill.llm.mixing import apply_mix, plan_mix
from candlemill.llm.text import uniform
from candlemill.session import setting
from tests.compare import values
from tests.llm.corpus import make_document, create_documents_df, make_numbered_documents


def make_source_documents(**lengths_by_source):
    rows = []
    for source, lengths in lengths_by_source.items():
        texts = ["w " * length for length in lengths]
        rows += make_numbered_documents(
            texts, len(rows), source=None if source == "null" else source
        )
    return rows


def test_mix_redistributes_capped_excess_and_meets_targets(spark):
    # Sources sort by code point as Z, a, b, c, null, so their weights are 5, 2, 1, 5, 2.
    rows = make_source_documents(
        a=[10] * 8, Z=[5, 5], b=range(1, 41), c=[0], null=[9] * 8
    )
    docs_df = create_documents_df(spark, rows + [make_document(7, "w " * 9, None)] * 2)
    plan_df = plan_mix(docs_df, [5, 2, 1])
    by_source = plan_df.toPandas().fillna({"source": "null"}).groupby("source")
    targets = {"Z": 30, "a": 240, "b": 460, "c": 0, "null": 270}
    assert by_source["target"].first().to_dict() == pytest.approx(targets)
    assert (
        (by_source["taken"].sum() - by_source["target"].first()).abs()
        <= by_source["size"].max() / 2
    ).all()
    assert by_source["copies"].max().to_dict() == {
        "Z": 3,
        "a": 3,
        "b": 1,
        "c": 0,
        "null": 3,
    }

    planned_copies = Counter()
    for doc_id, source, copies in values(plan_df, "doc_id", "source", "copies"):
        planned_copies[doc_id, source] += copies
    assert (
        Counter(values(apply_mix(docs_df, plan_df), "doc_id", "source"))
        == planned_copies
    )
    assert values(plan_mix(docs_df.repartition(3), [5, 2, 1])) == values(plan_df)


def test_fixed_document_count_sample_selects_lowest_pareto_ranks(spark):
    docs_df = create_documents_df(
        spark, make_source_documents(used=[4] * 1200, unused=[4] * 10)
    )
    priority = F.element_at(F.lit([1, 2, 64]), (F.col("doc_id") % 3 + 1).cast("int"))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        plan_df = plan_mix(
            docs_df, {"used": 1}, 1900 / 1210, priority=priority, fixed_in="documents"
        )
        draw = uniform(F.col("doc_id"), F.col("content"), F.lit(0))
        plan_pdf = plan_df.withColumn("draw", draw).toPandas()
    assert plan_pdf[plan_pdf.source == "unused"].copies.sum() == 0
    used_pdf = plan_pdf[plan_pdf.source == "used"]
    by_priority = used_pdf.groupby(used_pdf.doc_id % 3)
    assert by_priority.inclusion.first().tolist() == pytest.approx([0.25, 0.5, 1])
    assert by_priority.copies.mean().tolist() == pytest.approx([1.25, 1.5, 2], abs=0.05)
    ranks = (
        used_pdf.draw
        / (1 - used_pdf.draw)
        * (1 - used_pdf.inclusion)
        / used_pdf.inclusion
    )
    assert used_pdf.copies.iloc[np.argsort(ranks)].tolist() == [2] * 700 + [1] * 500
