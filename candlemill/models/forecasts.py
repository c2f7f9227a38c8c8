"""One-bar-ahead forecasts of close, volume and direction, pooled over all tickers.

Each model has three steps. ``features`` computes each bar's features from its ticker's earlier
bars only. ``fit`` trains weights on the days before a cutoff with Spark ML. ``predict`` applies
them as column expressions. Features are relative, so the models also apply to unseen tickers.
"""

import datetime as dt
import math
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.models.saved import SavedModel
from candlemill.operators.series import ticker_window, preceding_window
from candlemill.schemas import BAR_KEY
from candlemill.session import materialize

# Log returns are clipped to this magnitude so that unit errors cannot dominate a fit.
MAX_RETURN = 0.1
# Prior for the absolute log return of a ticker with little or no history.
TYPICAL_RETURN = 0.015

_RIDGE = 1e-4
_INTERCEPT = "intercept"


@dataclass(frozen=True)
class CloseForecast(SavedModel):
    """Forecast of the next close with a prediction interval.

    Returns are scaled by the ticker's recent mean absolute return. The point forecast is linear
    in the last return; the interval comes from the quantiles of the training residuals.
    """

    weights: dict[str, float]
    lower: float
    upper: float

    @staticmethod
    def features(bars: DataFrame) -> DataFrame:
        """Build features for bars with a positive close, excluding each ticker's first such bar."""
        log_close = F.col("level")
        anchor = F.col("anchor")
        scale = F.col("scale")
        lags = [F.lag(log_close, offset).over(ticker_window()) for offset in (1, 2, 3)]
        previous = lags[0]
        median = sum(lags) - F.greatest(*lags) - F.least(*lags)
        # Fall back to the median if the previous close is an outlier, likely a one-off unit error.
        robust_previous = F.when(F.abs(previous - median) > 1, median).otherwise(
            previous
        )
        trailing_window = preceding_window(20)
        abs_return = F.abs("step")
        prior_weight = 3
        mean_abs_return = (
            F.coalesce(F.sum(abs_return).over(trailing_window), F.lit(0))
            + prior_weight * TYPICAL_RETURN
        ) / (F.count(abs_return).over(trailing_window) + prior_weight)
        return (
            bars.where(F.col("close") > 0)
            .withColumn("level", F.log("close"))
            .withColumns(
                {
                    "previous_close": F.lag("close").over(ticker_window()),
                    "anchor": robust_previous,
                }
            )
            .where(anchor.isNotNull())
            .withColumn("step", _clip(log_close - anchor, MAX_RETURN))
            .withColumn("scale", mean_abs_return)
            .select(
                *BAR_KEY,
                "close",
                "previous_close",
                "anchor",
                "scale",
                (F.lag("step", default=0.0).over(ticker_window()) / scale).alias(
                    "last_step"
                ),
                (F.col("step") / scale).alias("label"),
            )
        )

    @classmethod
    def fit(cls, features: DataFrame, cutoff: dt.date, coverage: float = 0.8) -> Self:
        """Train on the days before ``cutoff``; with no training data, predict no change."""
        train_df = _filter_before_cutoff(features, cutoff)
        weights = _fit_weights(
            LinearRegression(regParam=_RIDGE), train_df, ["last_step"]
        )
        residuals = train_df.select(
            (F.col("label") - _linear_predictor(weights)).alias("residual")
        )
        probabilities = [(1 - coverage) / 2, (1 + coverage) / 2]
        lower, upper = residuals.approxQuantile("residual", probabilities, 0.001) or (
            -1.5,
            1.5,
        )
        return cls(weights, min(lower, 0.0), max(upper, 0.0))

    def predict(self, features: DataFrame) -> DataFrame:
        """Return the predicted close and its prediction interval alongside the actual close."""

        def predict_price(offset: float) -> Column:
            return F.exp(
                F.col("anchor")
                + F.col("scale") * (_linear_predictor(self.weights) + offset)
            )

        return features.select(
            *BAR_KEY,
            "close",
            "previous_close",
            predict_price(self.lower).alias("predicted_low"),
            predict_price(0.0).alias("predicted_close"),
            predict_price(self.upper).alias("predicted_high"),
        )


@dataclass(frozen=True)
class VolumeForecast(SavedModel):
    """Forecast of the next volume, regressing log volume on its daily, weekly and monthly means."""

    weights: dict[str, float]

    @staticmethod
    def features(bars: DataFrame) -> DataFrame:
        """Build features for bars with positive volume, excluding each ticker's first such bar."""
        log_volume = F.col("level")
        anchor = F.col("anchor")
        return (
            bars.where(F.col("volume") > 0)
            .withColumn("level", F.log("volume"))
            .withColumns(
                {
                    "previous_volume": F.lag("volume").over(ticker_window()),
                    "week": F.avg(log_volume).over(preceding_window(5)),
                    "anchor": F.avg(log_volume).over(preceding_window(20)),
                }
            )
            .where(anchor.isNotNull())
            .select(
                *BAR_KEY,
                "volume",
                "previous_volume",
                "anchor",
                (F.log("previous_volume") - anchor).alias("last_day"),
                (F.col("week") - anchor).alias("last_week"),
                (log_volume - anchor).alias("label"),
            )
        )

    @classmethod
    def fit(cls, features: DataFrame, cutoff: dt.date) -> Self:
        """Train on the days before ``cutoff``; with no training data, predict the monthly mean."""
        regression = LinearRegression(regParam=_RIDGE)
        return cls(
            _fit_weights(
                regression,
                _filter_before_cutoff(features, cutoff),
                ["last_day", "last_week"],
            )
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Return the predicted volume alongside the actual volume."""
        predicted = F.exp(F.col("anchor") + _linear_predictor(self.weights)).alias(
            "predicted_volume"
        )
        return features.select(*BAR_KEY, "volume", "previous_volume", predicted)


@dataclass(frozen=True)
class DirectionForecast(SavedModel):
    """Logistic regression for the probability that the next bar closes at or above its open."""

    weights: dict[str, float]
    base_rate: float | None

    @staticmethod
    def features(bars: DataFrame) -> DataFrame:
        """Build features for bars with positive open and close; null for a ticker's first bar."""
        intraday_return = F.col("move")
        label = F.col("label")
        trailing_window = preceding_window(20)
        scale = (
            F.avg(F.abs(intraday_return)).over(trailing_window) + TYPICAL_RETURN / 10
        )
        return (
            bars.where((F.col("open") > 0) & (F.col("close") > 0))
            .withColumn("move", _clip(F.log("close") - F.log("open"), MAX_RETURN))
            .withColumn("label", (F.col("close") >= F.col("open")).cast("double"))
            .select(
                *BAR_KEY,
                label,
                (F.lag(intraday_return).over(ticker_window()) / scale).alias(
                    "last_move"
                ),
                F.lag((intraday_return == 0).cast("double"))
                .over(ticker_window())
                .alias("last_flat"),
                (F.sum(label - 0.5).over(trailing_window) / 20).alias("up_surplus"),
            )
        )

    @classmethod
    def fit(cls, features: DataFrame, cutoff: dt.date) -> Self:
        """Train on the days before ``cutoff``; make no predictions unless both classes occur."""
        train_df = _filter_before_cutoff(features, cutoff)
        base_rate = train_df.agg(F.avg("label")).first()[0]
        if base_rate in (None, 0, 1):
            return cls({}, None)
        complete_rows = train_df.dropna()
        if complete_rows.select("label").distinct().count() < 2:
            return cls({_INTERCEPT: math.log(base_rate / (1 - base_rate))}, base_rate)
        regression = LogisticRegression(regParam=10 * _RIDGE, tol=1e-5)
        feature_cols = ["last_move", "last_flat", "up_surplus"]
        return cls(_fit_weights(regression, complete_rows, feature_cols), base_rate)

    def predict(self, features: DataFrame) -> DataFrame:
        """Return the predicted probability alongside the actual outcome and training base rate."""
        log_odds = _clip(_linear_predictor(self.weights), 10)
        return features.where(
            F.col("last_move").isNotNull() & F.lit(bool(self.weights))
        ).select(
            *BAR_KEY,
            F.col("label").cast("boolean").alias("went_up"),
            F.lit(self.base_rate).cast("double").alias("base_rate"),
            (1 / (1 + F.exp(-log_odds))).alias("probability_up"),
        )


Forecast = CloseForecast | VolumeForecast | DirectionForecast


def forecast_next_bars(model_cls: type[Forecast], bars: DataFrame) -> DataFrame:
    """Fit a model on all bars and forecast each ticker's next bar, regardless of its date."""
    # Features use earlier bars only, so a placeholder with dummy values gets the next bar's features.
    dummy = F.lit(1)
    placeholder_values = {
        "data_pregao": F.lit(dt.date.max),
        "open": dummy,
        "close": dummy,
        "volume": dummy,
    }
    placeholder_bars = bars.select("ticker").distinct().withColumns(placeholder_values)
    features = materialize(
        model_cls.features(bars.unionByName(placeholder_bars, allowMissingColumns=True))
    )
    model = model_cls.fit(features, dt.date.max)
    forecasts = model.predict(features.where(F.col("data_pregao") == dt.date.max))
    return forecasts.select(
        "ticker", forecasts.colRegex("`(predicted|probability)_.*`")
    )


def _filter_before_cutoff(features: DataFrame, cutoff: dt.date) -> DataFrame:
    return features.where(F.col("data_pregao") < cutoff)


def _clip(value: Column, limit: float) -> Column:
    return F.least(F.greatest(value, F.lit(-limit)), F.lit(limit))


def _fit_weights(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    feature_cols: list[str],
) -> dict[str, float]:
    if train_df.isEmpty():
        return {}
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    model = estimator.fit(assembler.transform(train_df))
    return {
        _INTERCEPT: model.intercept,
        **dict(zip(feature_cols, model.coefficients.toArray().tolist())),
    }


def _linear_predictor(weights: dict[str, float]) -> Column:
    terms = [
        weight * F.col(name) for name, weight in weights.items() if name != _INTERCEPT
    ]
    return sum(terms, F.lit(weights.get(_INTERCEPT, 0.0)))
