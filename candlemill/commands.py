"""CLI commands: job wrappers that take paths and table names instead of DataFrames.

Each function's parameters become the command's options, and its docstring becomes the help text.
A returned DataFrame is displayed or written to CSV.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.downloads import DOWNLOAD_DAYS
from candlemill.plans import landing, refining, reporting, triggering, upkeep
from candlemill.queries.registry import all_queries
from candlemill.reports.dashboard import ALL_TICKERS
from candlemill.schemas import INPUT_SCHEMAS, RAW_SCHEMA
from candlemill.sources import catalog
from candlemill.sources.files import stream_files
from candlemill.sources.filesystem import Folder
from candlemill.sources.layers import filter_partition_range, refined_layer
from candlemill.sources.lock import LOCK_LIFETIME_SECONDS
from candlemill.sources.raw_files import RawFiles, read_raw_files
from candlemill.sources.tables import read_input, read_vendor_csv
from candlemill.streaming.bars import RefinedRefresh
from candlemill.streaming.notices import OverwrittenFileRefresh

REFINED_TABLE_NAME = "market.refined_bars"


def import_history(
    spark: SparkSession, history: str, raw: str, by_ticker: bool = False
) -> None:
    """Overwrite the raw layer with the latest version of each historical row, from any layout."""
    landing.import_history(read_raw_files(spark, history), raw, by_ticker)


def land(
    spark: SparkSession,
    downloads: str,
    symbols: str,
    raw: str,
    run_day: dt.date | None = None,
    days: int = DOWNLOAD_DAYS,
    rejects: str | None = None,
    by_ticker: bool = False,
) -> None:
    """Merge downloads for the monitored symbols into the raw layer."""
    inputs = read_input(spark, downloads, "downloads"), read_input(
        spark, symbols, "symbols"
    )
    options = {"days": days, "by_ticker": by_ticker, "skipped_folder": rejects}
    if run_day:
        landing.land_run_day(*inputs, run_day, raw, **options)
    else:
        landing.land_downloads(*inputs, raw, **options)


def land_csv(
    spark: SparkSession, files: str, raw: str, rejects: str, by_ticker: bool = False
) -> None:
    """Merge CSV files named after their symbol into a string-typed raw layer."""
    landing.land_extract_files(read_vendor_csv(spark, files), raw, rejects, by_ticker)


def land_wide_csv(
    spark: SparkSession, files: str, raw: str, by_ticker: bool = False
) -> None:
    """Merge wide CSV files with field and symbol header rows into the raw layer."""
    extracts_df = read_vendor_csv(spark, files).withColumnRenamed(
        "file_id", "extract_id"
    )
    landing.land_wide_extracts(extracts_df, raw, by_ticker)


def compact(spark: SparkSession, raw: str, into: str) -> None:
    """Compact raw data into monthly files, keeping the latest version of each bar."""
    upkeep.compact_raw(read_raw_files(spark, raw), into)


def unite(spark: SparkSession, sources: list[str], into: str) -> None:
    """Merge raw directories with different schemas into a single typed layer."""
    upkeep.merge_schemas(
        {source: read_raw_files(spark, source) for source in sources}, into
    )


def refine(
    spark: SparkSession,
    raw: str,
    refined: str,
    table: str = REFINED_TABLE_NAME,
    by_ticker: bool = False,
) -> None:
    """Rebuild the refined layer from all raw files and publish it."""
    refining.refine_all(spark, raw, refined, table, by_ticker)


def backfill(
    spark: SparkSession,
    raw: str,
    refined: str,
    first_day: dt.date,
    last_day: dt.date,
    table: str = REFINED_TABLE_NAME,
    by_ticker: bool = False,
) -> None:
    """Rebuild the refined layer for a date range and publish it."""
    refining.backfill(RawFiles(spark, raw), first_day, last_day, refined, by_ticker)
    publish(spark, refined, table, by_ticker)


def publish(
    spark: SparkSession,
    refined: str,
    table: str = REFINED_TABLE_NAME,
    by_ticker: bool = False,
) -> None:
    """Register the refined layer and all its partitions in the catalog."""
    catalog.publish(refined_layer(spark, refined, by_ticker), table)


def cycle(
    spark: SparkSession,
    downloads: str,
    symbols: str,
    raw: str,
    refined: str,
    table: str = REFINED_TABLE_NAME,
    rejects: str | None = None,
    by_ticker: bool = False,
) -> DataFrame:
    """Ingest, refine and publish, then report by ticker and month."""
    inputs = read_input(spark, downloads, "downloads"), read_input(
        spark, symbols, "symbols"
    )
    return refining.run_daily_cycle(*inputs, raw, refined, table, by_ticker, rejects)


def trigger(
    spark: SparkSession,
    events: str,
    state: str,
    raw: str,
    refined: str,
    table: str = REFINED_TABLE_NAME,
    lock_seconds: int = LOCK_LIFETIME_SECONDS,
    by_ticker: bool = False,
) -> DataFrame:
    """Run the refine job once, under a lock, if storage events report new raw files."""
    return triggering.run_once_for_pending_triggers(
        read_input(spark, events, "arrival_events"),
        lambda: refine(spark, raw, refined, table, by_ticker),
        state,
        lock_seconds,
    )


def follow(
    spark: SparkSession,
    raw: str,
    refined: str,
    state: str,
    table: str = REFINED_TABLE_NAME,
    every: str | None = None,
    by_ticker: bool = False,
) -> None:
    """Incrementally merge new raw files into the refined layer."""
    job = RefinedRefresh(spark, state, refined, table, by_ticker, RawFiles(spark, raw))
    job.start(
        stream_files(spark, raw, RAW_SCHEMA, rewritten=True), every
    ).awaitTermination()


def follow_notices(
    spark: SparkSession,
    events: str,
    raw: str,
    refined: str,
    state: str,
    table: str = REFINED_TABLE_NAME,
    every: str | None = None,
    by_ticker: bool = False,
) -> None:
    """Refresh the refined layer from new or overwritten raw files reported by storage events."""
    job = OverwrittenFileRefresh(spark, state, raw, refined, table, by_ticker)
    job.start(
        stream_files(spark, events, INPUT_SCHEMAS["arrival_events"]), every
    ).awaitTermination()


def drift(spark: SparkSession, raw: str, refined: str) -> DataFrame:
    """List the dates on which the refined layer differs from a full rebuild."""
    return refining.drift(read_raw_files(spark, raw), _read_refined(spark, refined))


def sql(
    spark: SparkSession,
    statement: str,
    refined: str,
    table: str = REFINED_TABLE_NAME,
    by_ticker: bool = False,
) -> DataFrame:
    """Run SQL on the refined table, publishing it first if it is not in the catalog."""
    if not spark.catalog.tableExists(table):
        publish(spark, refined, table, by_ticker)
    return spark.sql(statement)


def report(
    spark: SparkSession,
    refined: str,
    symbols: str,
    ticker: str,
    into: str,
    table: str = REFINED_TABLE_NAME,
    by_ticker: bool = False,
    compression: str = "none",
) -> DataFrame:
    """Write the standard reports for the refined table as CSV and summarize them by ticker."""
    if not spark.catalog.tableExists(table):
        publish(spark, refined, table, by_ticker)
    companies_df = read_input(spark, symbols, "symbols")
    return reporting.run_reports(table, companies_df, into, ticker, compression)


def export(
    spark: SparkSession,
    refined: str,
    into: str,
    first_day: dt.date = dt.date.min,
    last_day: dt.date = dt.date.max,
) -> None:
    """Export the daily view as quoted CSV and print the output directory."""
    refined_df = filter_partition_range(
        _read_refined(spark, refined), first_day, last_day
    )
    print(reporting.export_daily_view(refined_df, into))


def dashboard(
    spark: SparkSession,
    files: str,
    ticker: str = ALL_TICKERS,
    view: str = "panels",
    symbols: str | None = None,
) -> DataFrame:
    """Compute the dashboard's cards, charts or table from an export."""
    companies_df = read_input(spark, symbols, "symbols") if symbols else None
    return reporting.dashboard_from_export(spark, files, ticker, view, companies_df)


def query(spark: SparkSession, name: str, tables: str) -> DataFrame:
    """Run a predefined query on a directory of input tables."""
    return all_queries()[name](spark, tables)


def _read_refined(spark: SparkSession, path: str) -> DataFrame:
    """Read the refined layer, failing if its directory does not exist.

    Jobs treat a missing layer as empty, but here that would hide a mistyped path.
    """
    return refined_layer(spark, Folder(spark, path).require().path).read()


COMMANDS = (
    import_history,
    land,
    land_csv,
    land_wide_csv,
    compact,
    unite,
    refine,
    backfill,
    publish,
    cycle,
    trigger,
    follow,
    follow_notices,
    drift,
    sql,
    report,
    export,
    dashboard,
    query,
)
