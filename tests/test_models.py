"""Test fitted models against NumPy reference implementations and forecasts on holdout data."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlemill.models import anomalies, segments, volatility
from candlemill.models.forecasts import (
    CloseForecast,
    DirectionForecast,
    VolumeForecast,
    forecast_next_bars,
)
from candlemill.queries import modeling
from candlemill.queries.modeling import HOLDOUT_FROM
from candlemill.schemas import BAR_KEY
from candlemill.session import materialize
from tests.compare import assert_same_rows, values
from tests.rows import (
    create_bars_df,
    parse_date,
    make_series_from_returns,
    make_raw_row,
    series,
)

KEY = list(BAR_KEY)


def to_sorted_pandas(df, *sort_columns):
    return df.toPandas().sort_values(list(sort_columns or KEY), ignore_index=True)


def held_out(bars, column):
    """Return holdout bars with ``column`` lagged by one bar per ticker, dropping null lags."""
    lag_column = f"previous_{column}"
    lagged = bars.assign(**{lag_column: bars.groupby("ticker")[column].shift()})
    holdout = lagged[lagged.data_pregao >= HOLDOUT_FROM].dropna(subset=lag_column)
    return holdout[[*KEY, column, lag_column]].reset_index(drop=True)


def assert_columns_match(actual, expected):
    pd.testing.assert_frame_equal(
        actual[expected.columns], expected, check_dtype=False, rtol=1e-9
    )


def mean_absolute_log_error(predicted, actual):
    return np.abs(np.log(predicted / actual)).mean(skipna=False)


def test_close_forecast_coverage_and_error_on_holdout(spark, sample_dir, sample_bars):
    result = to_sorted_pandas(modeling.forecast_next_close(spark, sample_dir))
    assert_columns_match(result, held_out(sample_bars.query("close > 0"), "close"))
    low = result.predicted_low
    high = result.predicted_high
    assert (low > 0).all() and result.predicted_close.between(low, high).all()
    assert 0.72 <= result.close.between(low, high).mean() <= 0.88
    baseline_error = mean_absolute_log_error(result.previous_close, result.close)
    assert (
        mean_absolute_log_error(result.predicted_close, result.close)
        <= 1.03 * baseline_error
    )


def test_volume_forecast_beats_naive_baseline(spark, sample_dir, sample_bars):
    result = to_sorted_pandas(modeling.forecast_volume(spark, sample_dir))
    assert_columns_match(result, held_out(sample_bars.query("volume > 0"), "volume"))
    baseline_error = mean_absolute_log_error(result.previous_volume, result.volume)
    assert (
        mean_absolute_log_error(result.predicted_volume, result.volume)
        <= 0.95 * baseline_error
    )


def test_direction_forecast_is_no_worse_than_the_base_rate(
    spark, sample_dir, sample_bars
):
    bars = sample_bars.query("open > 0 and close > 0").eval("went_up = close >= open")
    result = to_sorted_pandas(modeling.predict_move_direction(spark, sample_dir))
    assert_columns_match(
        result, held_out(bars, "went_up").drop(columns="previous_went_up")
    )
    assert np.allclose(
        result.base_rate, bars[bars.data_pregao < HOLDOUT_FROM].went_up.mean()
    )

    def log_loss(probability):
        return -np.log(np.where(result.went_up, probability, 1 - probability)).mean()

    assert result.probability_up.between(0, 1, inclusive="neither").all()
    assert result.probability_up.nunique() > len(result) / 2
    assert log_loss(result.probability_up) <= 1.01 * log_loss(result.base_rate)


@pytest.mark.parametrize("kind", [CloseForecast, VolumeForecast, DirectionForecast])
def test_forecast_has_no_lookahead_bias(spark, folder, kind):
    rng = np.random.default_rng(0)
    existing_ticker_rows = make_series_from_returns(
        "OLD3", rng.normal(0, 0.02, 60), "2024-11-04"
    )
    rows = existing_ticker_rows + make_series_from_returns(
        "NEW3", rng.normal(0, 0.02, 15), "2025-01-06"
    )
    rows = [row | {"volume": int(rng.integers(1, 10**6))} for row in rows]
    target_date = "2025-01-15"
    altered_rows = [
        row | {"close": 99.0, "volume": 7} if row["date"] >= target_date else row
        for row in rows
    ]

    def forecast(rows):
        features = materialize(kind.features(create_bars_df(spark, rows)))
        kind.fit(features, HOLDOUT_FROM).save(spark, folder)
        scored = kind.load(spark, folder).predict(
            features.where(F.col("data_pregao") == target_date)
        )
        return to_sorted_pandas(scored).filter(regex="^(predicted|probability)_")

    expected = forecast(rows)
    assert len(expected) == 2 and np.isfinite(expected.to_numpy()).all()
    pd.testing.assert_frame_equal(forecast(altered_rows), expected)


@pytest.mark.parametrize("kind", [CloseForecast, VolumeForecast, DirectionForecast])
def test_next_bar_outlook_matches_backtest_forecast(spark, kind):
    rng = np.random.default_rng(1)
    rows = make_series_from_returns("A3", rng.normal(0, 0.02, 40))
    rows = [row | {"volume": int(rng.integers(1, 10**6))} for row in rows]
    last_date = parse_date(rows[-1]["date"])
    invalid_row = make_raw_row("ZERO3", "2024-01-02", 0.0, volume=0)
    features = materialize(kind.features(create_bars_df(spark, rows)))
    model = kind.fit(features, last_date)
    expected = model.predict(features.where(F.col("data_pregao") == last_date))
    outlook = forecast_next_bars(kind, create_bars_df(spark, [*rows[:-1], invalid_row]))
    assert len(outlook.columns) > 1
    assert_same_rows(outlook, expected.select(*outlook.columns))


def test_next_bar_outlook_stays_near_last_close(spark, sample_dir, sample_bars):
    last_closes = sample_bars[sample_bars.close > 0].groupby("ticker").close.last()
    outlook = (
        modeling.next_bar_outlook(spark, sample_dir).toPandas().set_index("ticker")
    )
    outlook = outlook.loc[last_closes.index]
    assert (np.abs(np.log(outlook.predicted_close / last_closes)) < 0.05).mean() > 0.95
    assert outlook.predicted_close.between(
        outlook.predicted_low, outlook.predicted_high
    ).all()
    base_rate = (sample_bars.close >= sample_bars.open).mean()
    assert outlook.probability_up.mean() == pytest.approx(base_rate, abs=0.05)


def test_loading_missing_model_raises_file_not_found(spark, folder):
    with pytest.raises(FileNotFoundError, match="VolumeForecast"):
        VolumeForecast.load(spark, folder)


def test_clusters_are_compact_and_converged(spark, sample_dir, sample_bars):
    valid_bars = sample_bars.query("open > 0 and close > 0 and volume > 0")
    log_features = np.log(valid_bars[["close", "volume"]]).set_axis(
        ["log_price", "log_volume"], axis=1
    )
    log_features["mean_move"] = np.abs(np.log(valid_bars.close / valid_bars.open))
    ticker_groups = log_features.groupby(valid_bars.ticker)
    result = to_sorted_pandas(modeling.cluster_tickers(spark, sample_dir), "ticker")
    assert_columns_match(
        result, ticker_groups.mean()[ticker_groups.size() >= 20].reset_index()
    )

    features = result[list(segments.FEATURES)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(result.cluster).mean()
    distances = centroids.apply(
        lambda centroid: ((standardized - centroid) ** 2).sum(axis=1), axis=1
    )
    assert set(result.cluster) <= set(range(6))
    assert (distances.idxmin() == result.cluster).mean() >= 0.98
    residuals = standardized - standardized.groupby(result.cluster).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.55 * (standardized**2).to_numpy().sum()


def test_tickers_with_identical_features_form_one_cluster(spark):
    rows = series("A3", [2.0] * 20) + series("B3", [2.0] * 20)
    features = segments.compute_ticker_features(create_bars_df(spark, rows))
    assert values(
        segments.SegmentationModel.fit(features).assign(features), "cluster"
    ) == [0, 0]


def compute_reference_garch(returns, alpha, beta):
    long_run_variance = variance = np.mean(returns**2)
    log_likelihood = 0
    for daily_return in returns:
        log_likelihood = log_likelihood - 0.5 * (
            np.log(variance) + daily_return**2 / variance
        )
        variance = (
            (1 - alpha - beta) * long_run_variance
            + alpha * daily_return**2
            + beta * variance
        )
    return log_likelihood, np.sqrt(variance)


def test_garch_fit_is_no_worse_than_grid_search(spark, sample_dir, sample_bars):
    valid_bars = sample_bars.query("open > 0 and close > 0")
    returns_by_ticker = dict(
        list(
            ((valid_bars.close / valid_bars.open - 1) * 100).groupby(valid_bars.ticker)
        )
    )
    grid = (
        np.array([pair for pair in product(range(20), repeat=2) if sum(pair) < 20]).T
        / 20
    )
    fits = modeling.fit_volatility_models(spark, sample_dir).collect()
    expected = {
        ticker: len(returns)
        for ticker, returns in returns_by_ticker.items()
        if len(returns) >= 100 and returns.any()
    }
    assert sorted((fit.ticker, fit.observations) for fit in fits) == list(
        expected.items()
    )
    for fit in fits:
        returns = returns_by_ticker[fit.ticker].to_numpy()
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert fit.long_run_variance == pytest.approx(np.mean(returns**2))
        actual = fit.log_likelihood, fit.next_volatility
        assert actual == pytest.approx(
            compute_reference_garch(returns, fit.alpha, fit.beta)
        )
        assert (
            fit.log_likelihood
            >= compute_reference_garch(returns, *grid)[0].max() - 1e-6
        )


def test_garch_skips_constant_and_short_series(spark):
    rows = make_series_from_returns("FLAT3", [0.0] * 100) + make_series_from_returns(
        "SHORT3", [0.01] * 99
    )
    rows += make_series_from_returns("SPIKE3", [0.0] * 99 + [99.0])
    assert values(volatility.fit_garch(create_bars_df(spark, rows)), "ticker") == [
        "SPIKE3"
    ]


def test_injected_anomalies_score_highest_and_report_main_feature(spark):
    rng = np.random.default_rng(0)
    rows = []
    for ticker, stddev in (("CALM3", 0.002), ("WILD3", 0.05)):
        for row in make_series_from_returns(ticker, rng.normal(0, stddev, 400)):
            high_multiplier = 1 + stddev * rng.random()
            volume = int(rng.lognormal(10, 0.3))
            rows.append(row | {"high": row["high"] * high_multiplier, "volume": volume})
    # Each value would be normal for the high-volatility ticker or in another column.
    injected_anomalies = {
        50: {"volume": 10**7},
        150: {"high": 11.0},
        399: {"close": 10.5},
    }
    rows = [row | injected_anomalies.get(index, {}) for index, row in enumerate(rows)]
    rows.append(make_raw_row("ONCE3", "2025-01-06", 0.0, open=None, volume=-5))

    features = anomalies.compute_bar_features(create_bars_df(spark, rows))
    baselines = anomalies.compute_ticker_baselines(features)
    standardized = materialize(anomalies.standardize(features, baselines))
    scored = anomalies.AnomalyModel.fit(standardized).score(standardized).toPandas()
    assert len(scored) == len(rows) and np.isfinite(scored.score).all()
    top_anomalies = scored.nlargest(3, "score").sort_values("data_pregao")
    assert list(top_anomalies.data_pregao) == [
        parse_date(rows[index]["date"]) for index in injected_anomalies
    ]
    assert list(top_anomalies.main_feature) == ["volume", "range", "change"]
    assert top_anomalies.flagged.all() and scored.flagged.mean() < 0.01


def test_sample_bars_with_non_positive_closes_rank_as_anomalies(
    spark, sample_dir, sample_bars
):
    scored = to_sorted_pandas(modeling.score_bar_anomalies(spark, sample_dir))
    assert_columns_match(scored, sample_bars[KEY].reset_index(drop=True))
    has_invalid_close = ((sample_bars.close <= 0) & (sample_bars.open > 0)).to_numpy()
    assert has_invalid_close.any() and scored.score[
        has_invalid_close
    ].min() > scored.score.quantile(0.95)


def test_invalid_quote_does_not_affect_gap_of_next_bar(spark):
    features = anomalies.compute_bar_features(
        create_bars_df(spark, series("A3", [10.0, 10.0, 0.0, 10.0]))
    )
    assert [gap for _, gap in values(features, "data_pregao", "gap")] == [
        None,
        0,
        -2,
        0,
    ]
