"""Pipeline audits from download to refined table: missing, late, duplicate and restated data."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.cells import prevent_inlining, ticker_of
from candlemill.functions.dates import (
    format_date,
    floor_timestamp,
    parse_timestamp_ntz,
    seconds_between,
)
from candlemill.operators.calendar import align_to_axis
from candlemill.operators.downloads import (
    DOWNLOAD_DAYS,
    days_back,
    is_in_requested_range,
    run_day,
)
from candlemill.operators.history import link_versions
from candlemill.operators.notices import get_raw_file_notifications
from candlemill.operators.ranking import with_cumulative_weight
from candlemill.operators.versions import (
    LATE_AFTER_DAYS,
    has_valid_key,
    get_keyed_rows,
    get_landings,
    get_latest_versions,
)

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def reconcile_rows(raw: DataFrame) -> DataFrame:
    """Break down raw row counts per ingestion day into refined rows and each exclusion reason."""
    landing_day = format_date(F.col("data_extracao")).alias("landing_day")
    raw_counts = (
        raw.groupBy("ticker", "date", "data_extracao")
        .agg(F.count("*").alias("copies"))
        .withColumn("keyed", has_valid_key())
        .groupBy(landing_day)
        .agg(
            F.sum("copies").alias("landed"),
            F.sum(F.when(F.col("keyed"), 0).otherwise(F.col("copies"))).alias("no_key"),
            F.count_if("keyed").alias("versions"),
        )
    )
    latest_version_counts = (
        get_latest_versions(raw)
        .groupBy(landing_day)
        .agg(
            F.count_if(F.isnull("close")).alias("no_close"),
            F.count("close").alias("refined"),
        )
    )
    return (
        raw_counts.join(latest_version_counts, "landing_day", "left")
        .fillna(0)
        .select(
            "landing_day",
            "landed",
            "no_key",
            (F.col("landed") - F.col("no_key") - F.col("versions")).alias("repeated"),
            (F.col("versions") - F.col("no_close") - F.col("refined")).alias(
                "superseded"
            ),
            "no_close",
            "refined",
        )
    )


def find_restatements(raw: DataFrame) -> DataFrame:
    """Find downloads that restated earlier closes, with counts and new-to-previous price ratios."""
    close = F.col("close")
    previous_close = F.col("previous.close")
    linked_versions = link_versions(raw, close > 0, "close")
    ratio = F.when(close != previous_close, close / previous_close)
    restated_day = F.when(close != previous_close, F.col("data_pregao"))
    return (
        linked_versions.where(previous_close.isNotNull())
        .groupBy("ticker", "data_extracao")
        .agg(
            F.count("*").alias("compared"),
            F.count(ratio).alias("restated"),
            F.min(restated_day).alias("first_day"),
            F.max(restated_day).alias("last_day"),
            F.min(ratio).alias("min_ratio"),
            F.max(ratio).alias("max_ratio"),
            F.median(ratio).alias("median_ratio"),
        )
        .where(F.col("restated") > 0)
    )


def landing_delays(raw: DataFrame) -> DataFrame:
    """Compute exact percentiles of the delay to first ingestion, in seconds, per trading day."""
    midnight = F.col("data_pregao").cast("timestamp_ntz")
    delay = F.col("delay")
    ticker_count = F.col("count")
    histogram = (
        get_keyed_rows(raw)
        .withColumn(
            "landed", prevent_inlining(parse_timestamp_ntz(F.col("data_extracao")))
        )
        .dropna(subset="landed")
        .groupBy("ticker", "data_pregao")
        .agg(seconds_between(midnight, F.min("landed")).cast("long").alias("delay"))
        .groupBy("data_pregao", "delay")
        .count()
    )

    def percentile(percent: int) -> Column:
        return F.max(
            F.when(
                100 * F.col("weight_before") < percent * F.col("weight_total"), delay
            )
        )

    is_late = delay >= LATE_AFTER_DAYS * _SECONDS_PER_DAY
    return (
        with_cumulative_weight(histogram, [delay], ticker_count, ["data_pregao"])
        .groupBy("data_pregao")
        .agg(
            F.sum(ticker_count).alias("tickers"),
            F.sum(F.when(is_late, ticker_count).otherwise(0)).alias("late"),
            percentile(50).alias("median_seconds"),
            percentile(99).alias("p99_seconds"),
            F.max(delay).alias("max_seconds"),
        )
    )


def download_health(
    downloads: DataFrame, symbols: DataFrame, days: int = DOWNLOAD_DAYS
) -> DataFrame:
    """Report ``ok``, ``empty``, ``failed`` or ``missing`` per run day and monitored ticker."""
    in_range_bars = F.filter("bars", lambda entry: is_in_requested_range(entry, days))
    # Project each download's entries down to their days so that prices are never shuffled.
    attempts = downloads.select(
        "download_id",
        run_day().alias("run_day"),
        ticker_of(F.col("symbol")).alias("ticker"),
        F.array_distinct(F.transform(in_range_bars, days_back)).alias("days"),
        (F.array_size("bars") - F.array_size(in_range_bars)).alias("strays"),
    ).distinct()
    is_first_row_of_attempt = F.coalesce("place", F.lit(0)) == 0
    outcomes = (
        attempts.select("*", F.posexplode_outer("days").alias("place", "day"))
        .groupBy("run_day", "ticker")
        .agg(
            F.count_if(is_first_row_of_attempt).alias("attempts"),
            F.count_if(F.isnull("strays")).alias("failed"),
            F.size(F.collect_set("day")).cast("long").alias("usable_days"),
            F.sum(F.when(is_first_row_of_attempt, F.col("strays"))).alias(
                "stray_entries"
            ),
        )
    )
    status = (
        F.when(F.col("attempts") == 0, "missing")
        .when(F.col("failed") == F.col("attempts"), "failed")
        .when(F.col("usable_days") == 0, "empty")
        .otherwise("ok")
    )
    run_days = downloads.select(run_day().alias("run_day")).distinct()
    return (
        align_to_axis(outcomes, run_days, symbols)
        .fillna(0)
        .withColumn("status", status)
    )


def hourly_outcomes(classified_events: DataFrame) -> DataFrame:
    """Count already deduplicated, classified events per clock hour and outcome."""
    hour = floor_timestamp(F.col("event_time"), _SECONDS_PER_HOUR)
    return classified_events.groupBy(hour.alias("hour_start"), "outcome").agg(
        F.count("*").alias("notices"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def reconcile_arrivals(events: DataFrame, raw: DataFrame, since: dt.date) -> DataFrame:
    """Compare writes and notifications per file from ``since``, when notification history starts."""
    file_key = ["data_particao", "ticker"]
    start = F.lit(str(since)).cast("timestamp_ntz")
    notifications = get_raw_file_notifications(
        events.where(F.col("event_time") >= start)
    )
    combined = get_landings(raw, since).select(*file_key, F.lit(True).alias("landed"))
    combined = combined.unionByName(
        notifications.select(*file_key, F.lit(False).alias("landed"))
    )
    diff = F.col("landings") - F.col("notices")
    status = (
        F.when(diff == 0, "matched").when(diff > 0, "unannounced").otherwise("orphan")
    )
    return (
        combined.groupBy(*file_key)
        .agg(
            F.count_if("landed").alias("landings"),
            F.count_if(~F.col("landed")).alias("notices"),
        )
        .withColumn("status", status)
    )
