"""Shared inputs for the queries."""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.refine import refine_bars
from candlemill.operators.versions import current_bars_by_ticker, current_bars
from candlemill.sources.tables import read_table

# Tickers featured on the dashboard.
FEATURED_TICKERS = ("ZUVAQ3", "KELMU4", "TIVOQ3", "DRUXE4", "OMBEK11")

# Object store event notifications are retained from this date on.
NOTIFICATIONS_SINCE = dt.date(2025, 2, 1)


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full history of ingested raw rows."""
    return read_table(spark, data_dir, "raw_bars")


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current bar for each ticker and day."""
    return current_bars(raw(spark, data_dir))


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current bars, repartitioned by ticker."""
    return current_bars_by_ticker(raw(spark, data_dir))


def refined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the refined table on the fly. Spark prunes the columns that a query doesn't use."""
    return refine_bars(bars(spark, data_dir))


def read_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monitored tickers and their companies."""
    return read_table(spark, data_dir, "symbols")


def read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vendor responses that have not been ingested yet."""
    return read_table(spark, data_dir, "downloads")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the object store event notifications."""
    return read_table(spark, data_dir, "arrival_events")


def unique_table_name() -> str:
    """Generate a unique catalog table name to avoid collisions between runs."""
    return f"candlemill_scratch.refined_{uuid.uuid4().hex}"
