"""Per-ticker GARCH(1,1) with variance targeting: long-run variance is the mean squared return."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from candlemill.operators.series import daily_moves, map_series

MIN_OBSERVATIONS = 100
MAX_PERSISTENCE = 0.999

_COARSE_STEP = 0.05
_FINE_STEPS = (0.02, 0.008, 0.003, 0.001)

_SCHEMA = (
    "ticker string, observations long, long_run_variance double, alpha double, beta double, "
    "log_likelihood double, next_volatility double"
)


def fit_garch(bars: DataFrame) -> DataFrame:
    """Fit each ticker with enough returns by maximum likelihood and forecast its next volatility.

    The likelihood can have several local maxima, so a coarse grid search covers all feasible
    parameters first, followed by finer grids around the best point.
    """
    return map_series(daily_moves(bars), _fit_tickers, _SCHEMA)


def _fit_tickers(moves: pd.DataFrame) -> pd.DataFrame:
    ticker_codes, tickers = pd.factorize(moves["ticker"])
    counts = np.bincount(ticker_codes)
    squared_returns = np.zeros((counts.max(), len(tickers)))
    squared_returns[moves.groupby(ticker_codes).cumcount(), ticker_codes] = (
        moves["move"] ** 2
    )
    long_run_var = squared_returns.sum(axis=0) / counts
    eligible = (counts >= MIN_OBSERVATIONS) & (long_run_var > 0)
    squared_returns = squared_returns[:, eligible]
    counts = counts[eligible]
    long_run_var = long_run_var[eligible]

    ticker_indices = np.arange(len(counts))
    alpha = beta = np.zeros(len(counts))
    grids = [
        np.arange(0, 1, _COARSE_STEP),
        *(np.arange(-2, 3) * step for step in _FINE_STEPS),
    ]
    for offsets in grids:
        alpha_offsets, beta_offsets = (
            axis.ravel() for axis in np.meshgrid(offsets, offsets)
        )
        in_bounds = alpha_offsets + beta_offsets <= MAX_PERSISTENCE
        alphas = np.maximum(alpha[:, None] + alpha_offsets[in_bounds], 0)
        betas = np.maximum(beta[:, None] + beta_offsets[in_bounds], 0)
        feasible = alphas + betas <= MAX_PERSISTENCE
        alphas = alphas * feasible
        betas = betas * feasible
        log_likelihoods, variances = _evaluate_likelihood(
            squared_returns, counts, long_run_var, alphas, betas
        )
        best_indices = ticker_indices, log_likelihoods.argmax(axis=1)
        alpha = alphas[best_indices]
        beta = betas[best_indices]

    return pd.DataFrame(
        {
            "ticker": tickers[eligible],
            "observations": counts,
            "long_run_variance": long_run_var,
            "alpha": alpha,
            "beta": beta,
            "log_likelihood": log_likelihoods[best_indices],
            "next_volatility": np.sqrt(variances[best_indices]),
        }
    )


def _evaluate_likelihood(
    squared_returns: np.ndarray,
    counts: np.ndarray,
    long_run_var: np.ndarray,
    alphas: np.ndarray,
    betas: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log likelihood and final variance per ticker (row) and parameter pair (column)."""
    omega = (1 - alphas - betas) * long_run_var[:, None]
    variance = np.broadcast_to(long_run_var[:, None], alphas.shape)
    loss = np.zeros(alphas.shape)
    for step, squared_return in enumerate(squared_returns[:, :, None]):
        is_observed = (step < counts)[:, None]
        loss += is_observed * (np.log(variance) + squared_return / variance)
        variance = np.where(
            is_observed, omega + alphas * squared_return + betas * variance, variance
        )
    return -0.5 * loss, variance
