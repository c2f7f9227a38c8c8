"""Ticker segmentation by price level, liquidity and magnitude of daily returns."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.models.saved import SavedModel

FEATURES = ("log_price", "log_volume", "mean_move")
MIN_BARS = 20

# A standard deviation this small is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12


def compute_ticker_features(bars: DataFrame) -> DataFrame:
    """Average log close, log volume and absolute log return for tickers with enough traded bars."""
    return (
        bars.where((F.col("open") > 0) & (F.col("close") > 0) & (F.col("volume") > 0))
        .groupBy("ticker")
        .agg(
            F.avg(F.log("close")).alias("log_price"),
            F.avg(F.log("volume")).alias("log_volume"),
            F.avg(F.abs(F.log(F.col("close") / F.col("open")))).alias("mean_move"),
            F.count("*").alias("bars"),
        )
        .where(F.col("bars") >= MIN_BARS)
        .drop("bars")
    )


@dataclass(frozen=True)
class SegmentationModel(SavedModel):
    """K-means centers in standardized feature space, with the scaling parameters."""

    means: list[float]
    deviations: list[float]
    centers: list[list[float]]

    @classmethod
    def fit(cls, features: DataFrame, num_clusters: int = 6, seed: int = 0) -> Self:
        """Standardize the features and fit at most ``num_clusters`` cluster centers."""
        means, stddevs = features.agg(
            F.array(*map(F.avg, FEATURES)), F.array(*map(F.stddev_pop, FEATURES))
        ).first()
        # Spark's k-means needs at least two distinct points.
        if None in means or max(stddevs) <= _MIN_STDDEV:
            zeros = [0.0] * len(FEATURES)
            return cls(zeros, zeros, [zeros])
        feature_vector = array_to_vector(
            F.array(*_standardize_features(means, stddevs))
        ).alias("features")
        kmeans = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.005).fit(
            features.select(feature_vector)
        )
        return cls(
            means,
            stddevs,
            sorted(center.tolist() for center in kmeans.clusterCenters()),
        )

    def assign(self, features: DataFrame) -> DataFrame:
        """Assign each row to the nearest ``cluster``; cluster IDs are in ascending price order."""
        scaled_features = _standardize_features(self.means, self.deviations)
        distances = [
            F.struct(
                sum(
                    (value - coord) ** 2
                    for value, coord in zip(scaled_features, center)
                ).alias("distance"),
                F.lit(cluster_id).alias("cluster"),
            )
            for cluster_id, center in enumerate(self.centers)
        ]
        return features.withColumn(
            "cluster", F.array_min(F.array(*distances))["cluster"]
        )


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (F.col(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for name, mean, stddev in zip(FEATURES, means, stddevs)
    ]
