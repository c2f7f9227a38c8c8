"""Risk metrics per ticker."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.operators.series import expanding_window, daily_moves

MIN_OBSERVATIONS = 20
SESSIONS_PER_YEAR = 252


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown from closes, with peak, trough and recovery dates."""
    trade_date = F.col("data_pregao")
    close = F.col("close")
    drawdown = (1 - close / F.col("peak.close")) * 100
    # The minimum of this struct is the largest drawdown, with ties broken by earliest date.
    drawdown_struct = F.struct(
        (-drawdown).alias("depth"), trade_date.alias("trough_date"), "peak"
    )
    unbounded_window = expanding_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_drawdown = (
        bars.where(close > 0)
        .withColumn(
            "peak", F.max(F.struct("close", "data_pregao")).over(expanding_window())
        )
        .withColumn(
            "worst", F.min(F.when(drawdown > 0, drawdown_struct)).over(unbounded_window)
        )
    )
    has_recovered = (trade_date > F.col("worst.trough_date")) & (
        close >= F.col("worst.peak.close")
    )
    return with_drawdown.groupBy("ticker").agg(
        F.max(drawdown).alias("drawdown_pct"),
        F.min("worst.peak.data_pregao").alias("peak_date"),
        F.min("worst.trough_date").alias("trough_date"),
        F.min(F.when(has_recovered, trade_date)).alias("recovery_date"),
    )


def market_beta(bars: DataFrame) -> DataFrame:
    """Fit a least-squares regression of each ticker's daily returns on the mean market return."""
    returns = daily_moves(bars)
    market_returns = returns.groupBy("data_pregao").agg(F.avg("move").alias("market"))

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    return (
        returns.join(F.broadcast(market_returns), "data_pregao")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("observations"),
            F.when(has_variance("market"), F.regr_slope("move", "market")).alias(
                "beta"
            ),
            F.when(has_variance("market"), F.regr_intercept("move", "market")).alias(
                "alpha"
            ),
            F.when(
                has_variance("market") & has_variance("move"),
                F.regr_r2("move", "market"),
            ).alias("r_squared"),
        )
        .where(F.col("observations") >= MIN_OBSERVATIONS)
    )


def risk_profile(bars: DataFrame) -> DataFrame:
    """Compute volatility, median and 5th-percentile returns, and expected shortfall per ticker."""
    rank_window = Window.partitionBy("ticker").orderBy("move")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = daily_moves(bars).withColumns(
        {
            "rank": F.row_number().over(rank_window),
            "observations": F.count("*").over(unbounded_window),
        }
    )

    def select_lower_tail(num_quantiles: int) -> Column:
        return F.when(
            F.col("rank") <= F.ceil(F.col("observations") / num_quantiles),
            F.col("move"),
        )

    return (
        ranked.where(F.col("observations") >= MIN_OBSERVATIONS)
        .groupBy("ticker", "observations")
        .agg(
            F.stddev_samp("move").alias("volatility"),
            (F.stddev_samp("move") * math.sqrt(SESSIONS_PER_YEAR)).alias(
                "annual_volatility"
            ),
            F.max(select_lower_tail(2)).alias("median_move"),
            F.max(select_lower_tail(20)).alias("tail_move"),
            F.avg(select_lower_tail(20)).alias("expected_shortfall"),
        )
    )
