"""Test sketch estimates against exact counts and quantiles."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlemill.queries import analytics, monitoring
from candlemill.reports.sketches import PERCENTILES, approx_heavy_hitters
from candlemill.sources.tables import table_path
from tests.compare import run_reference_query_as_pandas, values


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    refined = run_reference_query_as_pandas("refine_all", data_dir)
    changes = refined.set_index("ano_mes").variacao_diaria_pct.dropna()
    groups = dict(list(changes.groupby(level=0)), all=changes)
    actual = values(analytics.approx_change_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (m, p) for m in sorted(groups) for p in PERCENTILES
    ]
    for month, percentile, size, value in actual:
        ranks = 1 + np.flatnonzero(np.sort(groups[month]) == value)
        assert size == len(groups[month])
        assert np.abs(ranks - size * percentile / 100).min() <= size / 1000 + 1


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    raw = pd.read_parquet(table_path(data_dir, "raw_bars"))
    groups = dict(list(raw.groupby(raw.data_extracao.str[:7])), all=raw)
    actual = values(monitoring.approx_distinct_counts(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (month, len(groups[month])) for month in sorted(groups)
    ]
    for month, _, ticker_count, file_count in actual:
        rows = groups[month]
        exact_counts = (
            rows.ticker.nunique(),
            rows.groupby(["data_particao", "ticker"]).ngroups,
        )
        assert (ticker_count, file_count) == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def assert_heavy_hitters(result, exact_counts):
    total = exact_counts.sum()
    estimates = dict(values(result, "ticker", "estimated_rows"))
    assert set(values(result, "total_rows")) == {total}
    assert set(exact_counts.index[exact_counts >= 0.002 * total]) <= set(estimates)
    for ticker, estimate in estimates.items():
        assert (
            abs(estimate - exact_counts[ticker])
            <= 0.001 * total
            <= exact_counts[ticker]
        )


def test_heavy_hitters_include_frequent_and_exclude_rare_tickers(spark, data_dir):
    exact_counts = pd.read_parquet(
        table_path(data_dir, "raw_bars")
    ).ticker.value_counts()
    assert_heavy_hitters(monitoring.approx_heavy_tickers(spark, data_dir), exact_counts)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    ticker = (
        F.when(row_id % 3 == 0, -1).when(row_id % 499 == 1, -2).when(row_id < 700, -3)
    )
    raw = spark.range(200_000).select(
        ticker.otherwise(row_id).cast("string").alias("ticker")
    )
    assert_heavy_hitters(
        approx_heavy_hitters(raw), raw.toPandas().ticker.value_counts()
    )
