"""Anomaly scoring for bars.

A bar's change, range, overnight gap and volume are first standardized with its ticker's median and
IQR. The score is the Mahalanobis distance over those four features, so a wide range on heavy volume
scores lower than the same range on no volume.
"""

from dataclasses import dataclass, replace
from itertools import product
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.models.saved import SavedModel
from candlemill.operators.series import ticker_window
from candlemill.schemas import BAR_KEY
from candlemill.session import materialize

FEATURES = ("change", "range", "gap", "volume")

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Prior weight, in bars, for shrinking a ticker's scale toward the market-wide scale.
_PRIOR_BARS = 20
# Bars with any absolute z-score above this are excluded from the mean and covariance estimates.
_INLIER_LIMIT = 6
# A gap above this fraction of the mean of its two prices is more likely a bad quote than a move.
_BAD_QUOTE_GAP = 0.5
_MIN_SPREAD = 1e-4
_RIDGE = 0.05


def compute_bar_features(bars: DataFrame) -> DataFrame:
    """Compute the four features of each bar. All are defined for zero and negative inputs."""

    def relative_change(start: Column, end: Column) -> Column:
        return F.when(start == end, 0.0).otherwise(
            2 * (end - start) / (F.abs(start) + F.abs(end))
        )

    volume = F.col("volume").cast("double")
    gap_lag1, gap_lag2 = (
        relative_change(F.col(name), F.coalesce("open", "close"))
        for name in ("last", "earlier")
    )
    # Don't penalize a bar whose gap only reverts a bad quote in the previous bar.
    is_reversion = (F.abs(gap_lag1) > _BAD_QUOTE_GAP) & (
        F.abs(gap_lag2) < _BAD_QUOTE_GAP
    )
    lagged_closes = {
        "last": F.lag("close").over(ticker_window()),
        "earlier": F.lag("close", 2).over(ticker_window()),
    }
    return bars.withColumns(lagged_closes).select(
        *BAR_KEY,
        relative_change(F.col("open"), F.col("close")).alias("change"),
        relative_change(F.col("low"), F.col("high")).alias("range"),
        F.when(is_reversion, gap_lag2).otherwise(gap_lag1).alias("gap"),
        (F.signum(volume) * F.log1p(F.abs(volume))).alias("volume"),
    )


def compute_ticker_baselines(features: DataFrame) -> DataFrame:
    """Compute each ticker's median and robust scale per feature.

    The scale is shrunk toward the market-wide scale, more strongly for short histories.
    """
    quartiles = materialize(
        features.groupBy("ticker").agg(
            F.count("*").alias("bars"),
            *[F.percentile(name, [0.25, 0.5, 0.75]).alias(name) for name in FEATURES],
        )
    )
    ticker_scales = {
        name: (F.col(name)[2] - F.col(name)[0]) / _NORMAL_IQR for name in FEATURES
    }
    market_scales = F.struct(
        *[
            F.percentile_approx(ticker_scales[name], 0.5).alias(name)
            for name in FEATURES
        ]
    )
    ticker_weight = F.col("bars") / (F.col("bars") + _PRIOR_BARS)

    def shrink_scale(name: str) -> Column:
        blended = (
            ticker_weight * ticker_scales[name]
            + (1 - ticker_weight) * F.col("market")[name]
        )
        return F.greatest(blended, F.lit(_MIN_SPREAD))

    return quartiles.withColumn("market", quartiles.agg(market_scales).scalar()).select(
        "ticker",
        *[F.col(name)[1].alias(f"{name}_center") for name in FEATURES],
        *[shrink_scale(name).alias(f"{name}_spread") for name in FEATURES],
    )


def standardize(features: DataFrame, baselines: DataFrame) -> DataFrame:
    """Convert features to robust z-scores using per-ticker baselines. Missing values become 0."""

    def z_score(name: str) -> Column:
        value = (F.col(name) - F.col(f"{name}_center")) / F.col(f"{name}_spread")
        return F.coalesce(value, F.lit(0.0)).alias(name)

    return features.join(baselines, "ticker", "left").select(
        *BAR_KEY, *map(z_score, FEATURES)
    )


@dataclass(frozen=True)
class AnomalyModel(SavedModel):
    """The mean and inverse covariance of inlier bars, and the anomaly score threshold."""

    mean: list[float]
    precision: list[list[float]]
    threshold: float

    @classmethod
    def fit(cls, standardized: DataFrame, contamination: float = 0.005) -> Self:
        """Fit on inliers and set the threshold to flag about a ``contamination`` fraction of all bars."""
        n_features = len(FEATURES)
        inliers = standardized.where(F.greatest(*map(F.abs, FEATURES)) <= _INLIER_LIMIT)
        moments = inliers.agg(
            F.array(*map(F.avg, FEATURES)),
            F.array(*[F.covar_pop(*pair) for pair in product(FEATURES, repeat=2)]),
        ).first()
        mean, covariance = (
            np.nan_to_num(np.array(values, dtype=float)) for values in moments
        )
        precision = np.linalg.inv(
            covariance.reshape(n_features, n_features) + _RIDGE * np.eye(n_features)
        )
        model = cls(mean.tolist(), precision.tolist(), 0.0)
        quantile = model.score(standardized).approxQuantile(
            "score", [1 - contamination], contamination / 20
        )
        return replace(model, threshold=quantile[0]) if quantile else model

    def score(self, standardized: DataFrame) -> DataFrame:
        """Return each bar's ``score``, whether it is ``flagged``, and its most extreme feature."""
        centered = [F.col(name) - mean for name, mean in zip(FEATURES, self.mean)]
        whitened = [
            sum(weight * feature for weight, feature in zip(weights, centered))
            for weights in np.linalg.cholesky(self.precision).T.tolist()
        ]
        score = F.sqrt(sum(value * value for value in whitened))
        main_feature = F.greatest(
            *[
                F.struct(F.abs(name).alias("size"), F.lit(name).alias("name"))
                for name in FEATURES
            ]
        )
        return standardized.withColumn("score", score).select(
            *BAR_KEY,
            "score",
            (F.col("score") > self.threshold).alias("flagged"),
            main_feature["name"].alias("main_feature"),
            *[F.col(name).alias(f"{name}_z") for name in FEATURES],
        )
