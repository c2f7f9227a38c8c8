"""Build the refined table with a full refresh or a date-range backfill."""

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators.downloads import DOWNLOAD_DAYS
from candlemill.operators.joins import KeySet, diff_rows
from candlemill.operators.ranking import top_per_group
from candlemill.operators.refine import LOOKBACK_BARS, refine, refine_bars
from candlemill.operators.versions import current_bars
from candlemill.plans.landing import land_downloads
from candlemill.reports.summaries import month_end_report
from candlemill.schemas import BAR_KEY
from candlemill.session import materialize
from candlemill.sources.catalog import publish
from candlemill.sources.layers import raw_layer, refined_layer
from candlemill.sources.raw_files import RawFiles, read_raw_files


def refine_all(
    spark: SparkSession,
    raw_folder: str,
    refined_folder: str,
    table: str,
    by_ticker: bool = False,
) -> DataFrame:
    """Refine all raw files, overwrite the refined layer and publish it; return the table's rows."""
    refined = refined_layer(spark, refined_folder, by_ticker)
    refined.overwrite(refine(read_raw_files(spark, raw_folder)))
    return publish(refined, table)


def run_daily_cycle(
    downloads: DataFrame,
    symbols: DataFrame,
    raw_folder: str,
    refined_folder: str,
    table: str,
    by_ticker: bool = False,
    skipped_folder: str | None = None,
) -> DataFrame:
    """Ingest downloads, rebuild and publish the refined layer, and return the monthly report."""
    spark = downloads.sparkSession
    raw = raw_layer(spark, raw_folder, by_ticker)
    refined = refined_layer(spark, refined_folder, by_ticker)
    # An interrupted write must be completed even if this run has nothing to ingest.
    raw.recover()
    land_downloads(
        downloads, symbols, raw_folder, DOWNLOAD_DAYS, by_ticker, skipped_folder
    )
    refined.overwrite(refine(raw.read()))
    return month_end_report(publish(refined, table))


def backfill(
    raw: RawFiles,
    first_day: dt.date,
    last_day: dt.date,
    refined_folder: str,
    by_ticker: bool = False,
) -> DataFrame:
    """Rebuild the refined rows from ``first_day`` through ``last_day`` and return them as stored.

    Metrics also use bars outside the range, but only partitions within it are overwritten.
    """
    if first_day > last_day:
        raise ValueError(
            f"the range ends on {last_day}, before it starts on {first_day}"
        )
    days = [
        str(first_day + dt.timedelta(n)) for n in range((last_day - first_day).days + 1)
    ]
    rebuilt = refine_bars(_read_bars_for_range(raw, first_day, last_day))
    refined = refined_layer(raw.spark, refined_folder, by_ticker)
    refined.overwrite(
        rebuilt.where(F.col("data_pregao").between(first_day, last_day)), days
    )
    return refined.read(days)


def drift(raw: DataFrame, refined: DataFrame) -> DataFrame:
    """Count missing, outdated and surplus refined rows for each day that differs from a rebuild."""
    action = F.col("action")
    return (
        diff_rows(refined, refine(raw), BAR_KEY)
        .groupBy("data_particao")
        .agg(
            F.count_if(action == "insert").alias("missing"),
            F.count_if(action == "update").alias("outdated"),
            F.count_if(action == "delete").alias("surplus"),
        )
        .orderBy("data_particao")
    )


def _read_bars_for_range(
    raw: RawFiles, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Read the bars needed for a date range's metrics: its full months plus the lookback.

    Older days are read only for tickers that still lack history (halted, thinly traded or new).
    """
    scan_start = str(min(first_day.replace(day=1), first_day - dt.timedelta(days=14)))
    next_month = (last_day.replace(day=1) + dt.timedelta(days=31)).replace(day=1)
    bars = materialize(current_bars(_read_raw_range(raw, scan_start, str(next_month))))
    day = F.col("data_pregao")
    for start, end in _expanding_lookback_ranges(raw.days(), scan_start):
        incomplete_tickers = (
            bars.groupBy("ticker")
            .agg(F.count_if(day < first_day).alias("lead_in"), F.max(day).alias("last"))
            .where((F.col("lead_in") < LOOKBACK_BARS) & (F.col("last") >= first_day))
        )
        tickers = KeySet(incomplete_tickers.select("ticker"), ["ticker"])
        if tickers.keys.isEmpty():
            break
        older_bars = tickers.thinned(_read_raw_range(raw, start, end), current_bars)
        lookback_bars = top_per_group(
            older_bars, ["ticker"], [day.desc()], LOOKBACK_BARS
        )
        bars = bars.unionByName(materialize(lookback_bars.drop("position")))
    return bars


def _read_raw_range(raw: RawFiles, start: str, end: str) -> DataFrame:
    """Read raw rows dated in ``[start, end)``. Parquet pushdown prunes unpartitioned files."""
    rows = raw.read(lambda day: start <= day < end)
    return rows.where((F.col("date") >= start) & (F.col("date") < end))


def _expanding_lookback_ranges(days: list[str], end: str) -> Iterator[tuple[str, str]]:
    """Yield ranges of 16, 64, 256, ... date partitions before ``end``; the last is open-ended."""
    remaining_days = [day for day in days if day < end]
    step = 16
    while len(remaining_days) > step:
        yield remaining_days[-step], end
        remaining_days, end, step = (
            remaining_days[:-step],
            remaining_days[-step],
            4 * step,
        )
    yield "", end
