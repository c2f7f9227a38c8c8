"""Queries that run a streaming job over an input table's files and return its stored result."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.refine import refine
from candlemill.plans.landing import land_in_place
from candlemill.queries import inputs
from candlemill.session import scratch_folder
from candlemill.sources.layers import refined_layer
from candlemill.sources.tables import stream_table, table_path
from candlemill.streaming import bars, notices


def stream_ingest_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid raw rows into a typed, deduplicated log."""
    job = bars.TypedLog(spark, scratch_folder(spark, "typed-log"))
    return job.catch_up(stream_table(spark, data_dir, "raw_bars"))


def stream_refresh_refined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the refined table incrementally as raw files arrive."""
    folder = scratch_folder(spark, "refresh")
    job = bars.RefinedRefresh(
        spark, folder, f"{folder}/refined", inputs.unique_table_name()
    )
    return job.catch_up(stream_table(spark, data_dir, "raw_bars"))


def stream_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars that arrived late or were later corrected or withdrawn."""
    job = bars.LateCorrections(spark, scratch_folder(spark, "corrections"))
    return job.catch_up(stream_table(spark, data_dir, "raw_bars"))


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly metrics per ticker, retracting superseded versions."""
    job = bars.MonthlySummary(spark, scratch_folder(spark, "monthly-summary"))
    return job.catch_up(stream_table(spark, data_dir, "raw_bars"))


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest close, previous close and moving average."""
    job = bars.QuoteBoard(spark, scratch_folder(spark, "quote-board"))
    return job.catch_up(stream_table(spark, data_dir, "raw_bars"))


def stream_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triggering, ignored and malformed notifications per hour."""
    job = notices.ArrivalCounts(spark, scratch_folder(spark, "arrival-counts"))
    return job.catch_up(stream_table(spark, data_dir, "arrival_events"))


def stream_event_driven_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh metrics for the ticker-months referenced by notifications."""
    folder = scratch_folder(spark, "announced-months")
    job = notices.NotifiedMonthRefresh(spark, folder, table_path(data_dir, "raw_bars"))
    return job.catch_up(stream_table(spark, data_dir, "arrival_events"))


def stream_replaced_files(
    spark: SparkSession, data_dir: str, since: dt.date = inputs.NOTIFICATIONS_SINCE
) -> DataFrame:
    """Return bars added, refreshed or withdrawn on notification as downloads overwrite raw files."""
    folder = scratch_folder(spark, "replaced-files")
    table = inputs.unique_table_name()
    raw_folder = f"{folder}/raw"
    refined_folder = f"{folder}/refined"
    raw = inputs.raw(spark, data_dir)
    is_new = raw["data_extracao"] >= str(since)
    land_in_place(raw.where(~is_new), raw_folder)
    refined_layer(spark, refined_folder).overwrite(refine(raw.where(~is_new)))
    land_in_place(raw.where(is_new), raw_folder)
    job = notices.OverwrittenFileRefresh(
        spark, f"{folder}/state", raw_folder, refined_folder, table
    )
    return job.catch_up(stream_table(spark, data_dir, "arrival_events"))


def stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's upload sessions, with the date range each one wrote."""
    job = notices.UploadSessions(spark, scratch_folder(spark, "upload-sessions"))
    return job.catch_up(stream_table(spark, data_dir, "arrival_events"))


def stream_match_notices(
    spark: SparkSession, data_dir: str, since: dt.date = inputs.NOTIFICATIONS_SINCE
) -> DataFrame:
    """Match each raw file write to the notification that followed within an hour, if any."""
    job = notices.NotificationMatcher(
        spark, scratch_folder(spark, "notice-matches"), since
    )
    raw = stream_table(spark, data_dir, "raw_bars")
    events = stream_table(spark, data_dir, "arrival_events")
    return job.catch_up(job.inputs(raw, events))
