"""Test similar pairs, co-movement groups and factors against a brute-force NumPy reference."""

import numpy as np
import pandas as pd
import pytest

from candlemill.models import factors, similarity
from candlemill.queries import inputs, modeling
from tests.compare import find_connected_components, values
from tests.rows import create_bars_df, make_series_from_returns


@pytest.fixture(scope="module")
def moves(sample_bars):
    returns = sample_bars.query("open > 0 and close > 0").eval(
        "move = close / open - 1"
    )
    return_matrix = returns.pivot(index="ticker", columns="data_pregao", values="move")
    eligible_returns = return_matrix[
        (return_matrix.count(axis=1) >= 60) & (return_matrix.nunique(axis=1) > 1)
    ]
    return eligible_returns.reindex(columns=sorted(set(sample_bars.data_pregao)))


@pytest.fixture(scope="module")
def vectors(moves):
    centered = moves.sub(moves.mean(axis=1), axis=0).fillna(0)
    return centered.div(np.linalg.norm(centered, axis=1), axis=0)


@pytest.fixture(scope="module")
def links(vectors):
    cosines = (vectors @ vectors.T).stack()
    return {
        (a, b): cosine for (a, b), cosine in cosines[cosines >= 0.8].items() if a < b
    }


def test_similar_pairs_match_reference_with_high_recall(
    spark, sample_dir, moves, links
):
    pairs = values(modeling.approx_similar_tickers(spark, sample_dir))
    assert len({row[:2] for row in pairs}) == len(pairs) >= 0.95 * len(links) > 0
    for a, b, cosine, shared_days in pairs:
        assert cosine == pytest.approx(links[a, b], abs=1e-9)
        assert shared_days == (moves.loc[a] * moves.loc[b]).count()


def test_groups_are_connected_with_high_edge_recall(spark, sample_dir, vectors, links):
    groups_pdf = (
        modeling.comovement_groups(spark, sample_dir).toPandas().set_index("ticker")
    )
    labels = groups_pdf.group_ticker
    assert sorted(groups_pdf.index) == list(vectors.index)
    intra_group_edges = [(a, b) for a, b in links if labels[a] == labels[b]]
    assert len(intra_group_edges) >= 0.95 * len(links)
    roots = find_connected_components(intra_group_edges)
    assert dict(labels) == {
        ticker: roots.get(ticker, ticker) for ticker in vectors.index
    }
    assert list(groups_pdf.group_size) == list(labels.map(labels.value_counts()))


def test_cliques_and_chains_each_form_one_group(spark):
    rng = np.random.default_rng(0)
    clique_returns, chain_start, chain_end, isolated_returns = rng.normal(
        0, 0.01, (4, 200)
    )
    rows = make_series_from_returns(
        "LONE3", isolated_returns
    ) + make_series_from_returns("FLAT3", [0.01] * 200)
    rows += make_series_from_returns(
        "SHORT3", clique_returns[:59]
    ) + make_series_from_returns("MIRROR3", -clique_returns)
    for i in range(30):
        rows += make_series_from_returns(
            f"CROWD{i:02}", clique_returns + rng.normal(0, 0.001, 200)
        )
    for i, angle in enumerate(np.linspace(0, np.pi / 2, 6)):
        rows += make_series_from_returns(
            f"CHAIN{i}", np.cos(angle) * chain_start + np.sin(angle) * chain_end
        )
    bars_df = create_bars_df(spark, rows)

    pairs = values(
        similarity.find_similar_pairs(bars_df, tile_tickers=4), "ticker_a", "ticker_b"
    )
    assert len([a for a, _ in pairs if a.startswith("CROWD")]) == 30 * 29 / 2
    assert ("CHAIN0", "CHAIN5") not in pairs
    groups_df = (
        similarity.find_comovement_groups(bars_df, tile_tickers=4)
        .drop("ticker")
        .distinct()
    )
    assert values(groups_df) == [
        ("CHAIN0", 6),
        ("CROWD00", 30),
        ("LONE3", 1),
        ("MIRROR3", 1),
    ]


@pytest.mark.parametrize("tickers", [10**3, 10**6, 10**9])
def test_lsh_band_count_grows_sublinearly_with_ticker_count(tickers):
    num_directions, hashes_per_band, num_bands = similarity.choose_lsh_params(
        tickers, 0.8
    )
    assert tickers / (2 * num_directions) ** hashes_per_band <= 8
    assert num_bands <= 4 * tickers**0.25


def test_recall_is_high_just_above_similarity_threshold(spark):
    rng = np.random.default_rng(0)
    rows = []
    for i in range(200):
        noise = rng.normal(size=(60, 2))
        (base, orthogonal), cosine = (
            np.linalg.qr(noise - noise.mean(axis=0))[0].T / 10,
            0.801,
        )
        rows += make_series_from_returns(f"A{i}", base)
        rows += make_series_from_returns(
            f"B{i}", cosine * base + np.sqrt(1 - cosine**2) * orthogonal
        )
    assert (
        194 <= similarity.find_similar_pairs(create_bars_df(spark, rows)).count() <= 200
    )


@pytest.mark.parametrize(
    "trials", [factors.NUM_TRIAL_VECTORS, 60], ids=["one pass", "iterated"]
)
def test_factors_are_the_leading_principal_components(
    spark, sample_dir, vectors, trials
):
    factors_pdf = factors.compute_market_factors(
        inputs.bars(spark, sample_dir), trials=trials
    ).toPandas()
    weights = factors_pdf.pivot(index="data_pregao", columns="factor", values="weight")
    explained_variance = factors_pdf.groupby("factor").explained.first()
    pd.testing.assert_index_equal(weights.index, vectors.columns)
    assert np.allclose(weights.T @ weights, np.eye(3))
    assert np.allclose(((vectors @ weights) ** 2).mean(), explained_variance)
    assert np.allclose(
        np.linalg.svd(vectors, compute_uv=False)[:3] ** 2 / len(vectors),
        explained_variance,
    )
