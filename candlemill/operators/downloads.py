"""Transformations for vendor downloads, which hold one array of bars per requested symbol."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.cells import finite, ticker_of
from candlemill.functions.dates import bar_date_text, format_timestamp, format_date
from candlemill.operators.joins import filter_monitored
from candlemill.operators.ranking import first_per_group
from candlemill.schemas import PRICE_COLUMNS

# Lookback window of each request, in calendar days before the request date.
DOWNLOAD_DAYS = 30


def run_day() -> Column:
    """Return the date on which a download was fetched."""
    return F.col("fetched_at").cast("date")


def days_back(entry: Column) -> Column:
    """Return an entry's age in days at download time, or null if it has no date."""
    return F.datediff(run_day(), entry["date"].cast("date"))


def is_in_requested_range(entry: Column, lookback_days: int) -> Column:
    """Check if an entry is in the lookback window, which excludes the incomplete download day."""
    return days_back(entry).between(1, lookback_days)


def downloads_to_raw(
    downloads: DataFrame, symbols: DataFrame, lookback_days: int = DOWNLOAD_DAYS
) -> DataFrame:
    """Flatten downloads into raw rows, keeping the latest per monitored ticker and day."""
    entry = F.col("entry")
    entries = (
        downloads.select(
            "download_id",
            "fetched_at",
            ticker_of(F.col("symbol")).alias("ticker"),
            F.posexplode("bars").alias("entry_no", "entry"),
        )
        .where(is_in_requested_range(entry, lookback_days))
        .withColumn("day", entry["date"].cast("date"))
    )
    order_by = [F.desc("fetched_at"), F.desc("download_id"), F.desc("entry_no")]
    # Deduplicate before joining the symbol list so frequently fetched tickers don't skew the join.
    latest_entries = filter_monitored(
        first_per_group(entries, ["ticker", "day"], order_by), symbols
    )
    return latest_entries.select(
        bar_date_text(entry["date"]).alias("date"),
        *[finite(entry[name]).alias(name) for name in PRICE_COLUMNS],
        entry["volume"].alias("volume"),
        "ticker",
        format_timestamp(F.col("fetched_at")).alias("data_extracao"),
        format_date(F.col("day")).alias("data_particao"),
    )


def find_skipped_downloads(
    downloads: DataFrame, symbols: DataFrame, lookback_days: int = DOWNLOAD_DAYS
) -> DataFrame:
    """Return downloads of monitored tickers that have no usable bars, with the ``reason``."""
    has_bars_in_range = F.exists(
        "bars", lambda entry: is_in_requested_range(entry, lookback_days)
    )
    reason = (
        F.when(F.col("bars").isNull(), "failed")
        .when(F.size("bars") == 0, "empty")
        .otherwise("out_of_range")
    )
    skipped_downloads = downloads.where(~has_bars_in_range.eqNullSafe(True)).select(
        "download_id",
        ticker_of(F.col("symbol")).alias("ticker"),
        "fetched_at",
        reason.alias("reason"),
    )
    return filter_monitored(skipped_downloads.distinct(), symbols)
