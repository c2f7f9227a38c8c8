"""Queries that fit models. Models with shared parameters are saved and reloaded before scoring."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.models import anomalies, factors, segments, similarity, volatility
from candlemill.models.forecasts import (
    CloseForecast,
    DirectionForecast,
    Forecast,
    VolumeForecast,
    forecast_next_bars,
)
from candlemill.queries import inputs
from candlemill.schemas import BAR_KEY
from candlemill.session import materialize, scratch_folder

# Forecast models are trained on days before this date and evaluated from this date onward.
HOLDOUT_FROM = dt.date(2025, 1, 1)


def forecast_next_close(
    spark: SparkSession, data_dir: str, cutoff: dt.date = HOLDOUT_FROM
) -> DataFrame:
    """Return each holdout bar's actual close, forecast and 80% prediction interval."""
    return _forecast_holdout(CloseForecast, inputs.bars(spark, data_dir), cutoff)


def forecast_volume(
    spark: SparkSession, data_dir: str, cutoff: dt.date = HOLDOUT_FROM
) -> DataFrame:
    """Return each holdout bar's actual and forecast volume."""
    return _forecast_holdout(VolumeForecast, inputs.bars(spark, data_dir), cutoff)


def predict_move_direction(
    spark: SparkSession, data_dir: str, cutoff: dt.date = HOLDOUT_FROM
) -> DataFrame:
    """Return whether each holdout bar rose, with the predicted probability."""
    return _forecast_holdout(DirectionForecast, inputs.bars(spark, data_dir), cutoff)


def next_bar_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ticker's next bar: close, prediction interval, volume and rise probability."""
    bars = materialize(
        inputs.bars(spark, data_dir).select(*BAR_KEY, "open", "close", "volume")
    )
    close, volume, direction = (
        forecast_next_bars(kind, bars)
        for kind in (CloseForecast, VolumeForecast, DirectionForecast)
    )
    return close.join(volume, "ticker", "full").join(direction, "ticker", "full")


def cluster_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into six segments by price level, liquidity and daily volatility."""
    folder = scratch_folder(spark, "model")
    features = materialize(
        segments.compute_ticker_features(inputs.bars(spark, data_dir))
    )
    segments.SegmentationModel.fit(features).save(spark, folder)
    return segments.SegmentationModel.load(spark, folder).assign(features)


def score_bar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bar with its anomaly score and the reason for that score."""
    folder = scratch_folder(spark, "model")
    features = materialize(anomalies.compute_bar_features(inputs.bars(spark, data_dir)))
    anomalies.compute_ticker_baselines(features).write.parquet(f"{folder}/baselines")
    baselines = spark.read.parquet(f"{folder}/baselines")
    standardized = materialize(anomalies.standardize(features, baselines))
    anomalies.AnomalyModel.fit(standardized).save(spark, folder)
    return anomalies.AnomalyModel.load(spark, folder).score(standardized)


def fit_volatility_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one GARCH(1,1) model per ticker and forecast its next-bar volatility."""
    return volatility.fit_garch(inputs.bars(spark, data_dir))


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three factors that explain the most variance in all tickers' daily returns."""
    return factors.compute_market_factors(inputs.bars(spark, data_dir))


def approx_similar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of tickers with highly similar daily returns."""
    return similarity.find_similar_pairs(inputs.bars(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of tickers linked by comovement, directly or transitively."""
    return similarity.find_comovement_groups(inputs.bars(spark, data_dir))


def _forecast_holdout(
    kind: type[Forecast], bars: DataFrame, cutoff: dt.date
) -> DataFrame:
    spark = bars.sparkSession
    folder = scratch_folder(spark, "model")
    features = materialize(kind.features(bars))
    kind.fit(features, cutoff).save(spark, folder)
    return kind.load(spark, folder).predict(
        features.where(F.col("data_pregao") >= cutoff)
    )
