"""Queries for the standard reports and the dashboard."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.refine import refine
from candlemill.plans import reporting
from candlemill.plans.refining import refine_all
from candlemill.queries import inputs
from candlemill.reports import dashboard, summaries
from candlemill.session import scratch_folder
from candlemill.sources.export import read_daily_view
from candlemill.sources.tables import table_path


def ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tickers by mean daily change, with their highest and lowest prices."""
    return summaries.ticker_summary(inputs.refined(spark, data_dir))


def monthly_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean close, high, low, volume and trading days per ticker and month."""
    return summaries.monthly_comparison(inputs.refined(spark, data_dir))


def latest_for_ticker(
    spark: SparkSession,
    data_dir: str,
    ticker: str = inputs.FEATURED_TICKERS[0],
    k: int = 10,
) -> DataFrame:
    """Return a ticker's latest ``k`` bars with their moving average."""
    return summaries.latest_for_ticker(inputs.refined(spark, data_dir), ticker, k)


def trailing_monitored_bars(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = dt.date(2025, 2, 20),
    days: int = 30,
) -> DataFrame:
    """Return monitored tickers' bars in the lookback window from ``as_of``, with company names."""
    raw = inputs.raw(spark, data_dir)
    symbols = inputs.read_symbols(spark, data_dir)
    return summaries.trailing_monitored_bars(raw, symbols, as_of, days)


def export_daily_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily view as sorted, quoted CSV and read it back."""
    return read_daily_view(spark, _write_daily_export(spark, data_dir))


def dashboard_from_export(
    spark: SparkSession, data_dir: str, ticker: str = dashboard.ALL_TICKERS
) -> DataFrame:
    """Compute the dashboard's cards and charts from the exported CSV."""
    return reporting.dashboard_from_export(
        spark, _write_daily_export(spark, data_dir), ticker
    )


def run_reporting_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the table, save the standard reports, and summarize them with the overview cards."""
    folder = scratch_folder(spark, "reporting")
    table = inputs.unique_table_name()
    refine_all(spark, table_path(data_dir, "raw_bars"), f"{folder}/refined", table)
    symbols = inputs.read_symbols(spark, data_dir)
    ticker = inputs.FEATURED_TICKERS[0]
    return reporting.run_reports(
        table, symbols, f"{folder}/results", ticker, compression="gzip"
    )


def period_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's company, last close and percent change over its full history."""
    daily = inputs.refined(spark, data_dir)
    symbols = inputs.read_symbols(spark, data_dir)
    return dashboard.period_performance(daily, symbols)


def ticker_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest values, period high and low, mean volume and mean change."""
    return dashboard.ticker_cards(inputs.refined(spark, data_dir))


def volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's total volume and share of market volume."""
    return dashboard.volume_share(inputs.refined(spark, data_dir))


def dashboard_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and the sorted ticker, day and month axis labels."""
    return dashboard.axes(inputs.refined(spark, data_dir))


def latest_rows_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 30 bars across all tickers, rounded for display."""
    raw = inputs.raw(spark, data_dir)
    # Compute metrics only for the few tickers that are displayed.
    displayed_tickers = dashboard.latest_tickers(inputs.bars(spark, data_dir))
    return dashboard.latest_rows(
        refine(raw.where(raw["ticker"].isin(displayed_tickers)))
    )


def latest_rows_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest 30 bars, rounded for display."""
    return dashboard.latest_rows_per_ticker(inputs.refined(spark, data_dir))


def price_series_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all closes and moving averages to a shared date axis, with nulls for gaps."""
    return dashboard.price_grid(inputs.refined(spark, data_dir))


def price_series_wide(
    spark: SparkSession, data_dir: str, tickers: Sequence[str] = inputs.FEATURED_TICKERS
) -> DataFrame:
    """Pivot the given tickers' closes into columns, with one row per trading day."""
    return dashboard.pivot_closes(inputs.refined(spark, data_dir), tickers)


def range_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's daily high-low range for the last 20 trading days."""
    return dashboard.range_grid(inputs.refined(spark, data_dir))


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each ticker's monthly mean close to a shared month axis, with nulls for gaps."""
    return dashboard.monthly_grid(inputs.refined(spark, data_dir))


def _write_daily_export(spark: SparkSession, data_dir: str) -> str:
    refined = inputs.refined(spark, data_dir)
    return reporting.export_daily_view(refined, scratch_folder(spark, "results"))
