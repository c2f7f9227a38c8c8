"""Market factors extracted by PCA from the daily returns of all tickers."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.models.vectors import iter_dense_blocks, build_return_vectors
from candlemill.schemas import BAR_KEY
from candlemill.session import materialize

# Number of trial vectors for subspace iteration. Together they take 4 KB per trading day.
NUM_TRIAL_VECTORS = 512

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6
_SCHEMA = "factor int, data_pregao date, weight double, explained double"


def compute_market_factors(
    bars: DataFrame, n_factors: int = 3, trials: int = NUM_TRIAL_VECTORS
) -> DataFrame:
    """Compute the top uncentered principal components of the return vectors, as daily weights.

    ``explained`` is the factor's explained variance ratio, averaged over tickers. Each factor's
    sign is chosen so that its weights have a non-negative sum.
    """
    spark = bars.sparkSession
    bars = materialize(bars.select(*BAR_KEY, "open", "close"))
    trading_days = np.sort(
        bars.agg(F.collect_set(F.unix_date("data_pregao"))).first()[0]
    )
    vectors = materialize(build_return_vectors(bars))
    n_tickers = vectors.count()
    if not n_tickers:
        return spark.createDataFrame([], _SCHEMA)
    variances, weights = _leading_components(vectors, trading_days, n_factors, trials)
    weights = weights * np.where(weights.sum(axis=1, keepdims=True) < 0, -1, 1)
    factors = {
        "factor": np.repeat(np.arange(len(weights)) + 1, len(trading_days)),
        "data_pregao": np.tile(trading_days, len(weights)).astype("datetime64[D]"),
        "weight": weights.ravel(),
        "explained": np.repeat(np.maximum(variances, 0) / n_tickers, len(trading_days)),
    }
    return spark.createDataFrame(pa.table(factors), _SCHEMA)


def _leading_components(
    vectors: DataFrame, trading_days: np.ndarray, n_factors: int, trials: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the leading eigenvalues and eigenvectors by subspace iteration.

    Each iteration is one pass over ``vectors``. Tasks emit only trial vector updates, whose size is
    independent of the number of tickers. With as many trial vectors as days, one pass is exact.
    """
    trial_vectors = np.random.default_rng(0).standard_normal(
        (len(trading_days), min(trials, len(trading_days)))
    )
    prev_variances = np.inf
    for _ in range(_MAX_ITERATIONS):
        basis, _ = np.linalg.qr(trial_vectors)
        trial_vectors = _project(vectors, trading_days, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ trial_vectors)
        variances = eigenvalues[::-1][:n_factors]
        if trials >= len(trading_days) or np.allclose(
            prev_variances, variances, rtol=_TOLERANCE
        ):
            return variances, (basis @ eigenvectors[:, ::-1][:, :n_factors]).T
        prev_variances = variances
    raise RuntimeError(
        f"the factors did not settle in {_MAX_ITERATIONS} passes; use more trials"
    )


def _project(
    vectors: DataFrame, trading_days: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``X.T @ X @ basis``, where the rows of ``X`` are the distributed ``vectors``."""

    def project_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partial_sum = np.zeros(basis.shape)
        for _, returns in iter_dense_blocks(batches, trading_days):
            matrix = np.nan_to_num(returns)
            partial_sum += matrix.T @ (matrix @ basis)
        if partial_sum.any():
            yield pd.DataFrame(
                {"row": np.arange(len(trading_days)), "sums": list(partial_sum)}
            )

    def sum_partials(partials: pd.DataFrame) -> pd.DataFrame:
        return partials.head(1).assign(sums=[sum(partials["sums"])])

    schema = "row int, sums array<double>"
    n_partitions = vectors.sparkSession.sparkContext.defaultParallelism
    partials = vectors.coalesce(n_partitions).mapInPandas(project_partition, schema)
    rows = partials.groupBy("row").applyInPandas(sum_partials, schema).toArrow()
    return np.stack(rows.sort_by("row")["sums"].to_numpy())
