"""Queries that monitor bar data quality and ingestion health."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlemill.queries import inputs
from candlemill.queries.refining import back_adjust_history
from candlemill.reports import audit, quality, sketches
from candlemill.schemas import BAR_KEY
from candlemill.session import materialize


def bar_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that violate basic price and volume rules."""
    return quality.find_rule_violations(inputs.bars(spark, data_dir))


def missing_session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of trading days missing from each ticker's history."""
    return quality.find_session_gaps(_materialize_bar_keys(spark, data_dir))


def ticker_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify tickers as current, stale, never quoted or unmonitored."""
    return quality.compute_freshness(
        _materialize_bar_keys(spark, data_dir), inputs.read_symbols(spark, data_dir)
    )


def price_spike_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that are outliers for their ticker and month."""
    return quality.find_price_spikes(inputs.bars(spark, data_dir))


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive bars in which a ticker's close is unchanged."""
    return quality.find_stale_quote_runs(inputs.series(spark, data_dir))


def unadjusted_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected splits left in the back-adjusted history because no download restated them."""
    return quality.find_suspected_splits(back_adjust_history(spark, data_dir))


def repair_download_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the symbols and date ranges to download again to fill gaps and replace invalid bars."""
    return quality.build_repair_requests(
        inputs.bars(spark, data_dir), inputs.read_symbols(spark, data_dir)
    )


def raw_refined_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count refined, superseded, duplicate and dropped rows per ingestion day."""
    return audit.reconcile_rows(inputs.raw(spark, data_dir))


def restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which downloads restated earlier closes, and by how much."""
    return audit.find_restatements(inputs.raw(spark, data_dir))


def landing_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay until bars were first ingested, per trading day."""
    return audit.landing_delays(inputs.raw(spark, data_dir))


def download_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the download status per run day and monitored ticker."""
    downloads = inputs.read_downloads(spark, data_dir)
    symbols = inputs.read_symbols(spark, data_dir)
    return audit.download_health(downloads, symbols)


def arrival_reconciliation(
    spark: SparkSession, data_dir: str, since: dt.date = inputs.NOTIFICATIONS_SINCE
) -> DataFrame:
    """Reconcile raw file writes with notifications, flagging missing and orphan notifications."""
    events = inputs.read_events(spark, data_dir)
    raw = inputs.raw(spark, data_dir)
    return audit.reconcile_arrivals(events, raw, since)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tickers and files ingested, per month and overall."""
    return sketches.distinct_counts(inputs.raw(spark, data_dir))


def approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: tickers that account for a large share of the raw rows."""
    return sketches.approx_heavy_hitters(inputs.raw(spark, data_dir))


def _materialize_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all bar keys so that building the market calendar does not rescan raw rows."""
    return materialize(inputs.bars(spark, data_dir).select(*BAR_KEY))
