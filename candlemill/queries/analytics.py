"""Queries for price, indicator, risk and market-wide analytics."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.queries import inputs
from candlemill.reports import backtest, indicators, market, prices, risk, sketches


def filled_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a close for every ticker and calendar day, forward-filling days without a bar."""
    return prices.forward_fill_prices(inputs.bars(spark, data_dir))


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly, monthly, quarterly and yearly bars."""
    return prices.resample(inputs.bars(spark, data_dir))


def return_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute close-to-close returns, overnight gaps and closes rebased to 100."""
    return prices.compute_returns(inputs.bars(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a ticker's 5-bar and 20-bar moving averages cross."""
    return indicators.average_crossovers(inputs.bars(spark, data_dir))


def backtest_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades from holding each ticker above its moving average, versus buy-and-hold."""
    return backtest.moving_average_trades(inputs.bars(spark, data_dir))


def rolling_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands: two standard deviations around each ticker's 20-bar average."""
    return indicators.price_bands(inputs.bars(spark, data_dir))


def trailing_year_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bar with its ticker's 52-week closing high and low."""
    return indicators.trailing_extremes(inputs.series(spark, data_dir))


def volume_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a ticker traded at least three times its recent mean volume."""
    return indicators.volume_surges(inputs.bars(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of each ticker's close, MACD and its signal line."""
    return indicators.exponential_averages(inputs.bars(spark, data_dir))


def strength_and_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) and average true range (ATR)."""
    return indicators.strength_and_true_range(inputs.bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown from a peak close."""
    return risk.max_drawdown(inputs.bars(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta against daily market returns."""
    return risk.market_beta(inputs.bars(spark, data_dir))


def ticker_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's volatility, typical price change and tail loss."""
    return risk.risk_profile(inputs.bars(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers, losers and most traded tickers."""
    return market.top_movers(
        inputs.bars(spark, data_dir), inputs.read_symbols(spark, data_dir)
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining tickers per day and compute the advance-decline line."""
    return market.breadth(inputs.bars(spark, data_dir))


def equal_weight_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound all tickers' daily returns into an equal-weighted index."""
    return market.equal_weight_index(inputs.bars(spark, data_dir))


def monthly_performance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by performance within each month and include the previous month's rank."""
    return market.monthly_ranks(inputs.bars(spark, data_dir))


def company_turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traded volume and value by company and month, with subtotals."""
    return market.company_turnover(
        inputs.bars(spark, data_dir), inputs.read_symbols(spark, data_dir)
    )


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the daily change, per month and overall."""
    return sketches.change_quantiles(inputs.bars(spark, data_dir))
