"""Streaming jobs that process storage event notifications.

Each job logs the notifications it has seen, which makes it idempotent under redelivery, and uses
that log to recompute the part of its output that a batch may have affected.
"""

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.dates import (
    format_date,
    format_month,
    parse_timestamp_ntz,
    parse_day,
    seconds_interval,
)
from candlemill.operators.joins import KeySet
from candlemill.operators.matching import (
    FILE_KEY,
    LANDING_KEY,
    MATCH_WINDOW_SECONDS,
    match_notifications,
)
from candlemill.operators.notices import (
    classify_events,
    get_raw_file_notifications,
    with_event_day,
)
from candlemill.operators.refine import monthly_summary
from candlemill.operators.sessions import (
    SESSION_GAP_SECONDS,
    sessionize_uploads,
    aggregate_upload_slots,
)
from candlemill.operators.versions import get_keyed_rows, get_landings, last_bars_of
from candlemill.plans.merging import reload_bars
from candlemill.reports.audit import hourly_outcomes
from candlemill.schemas import (
    BAR_KEY,
    DATE,
    DOUBLE,
    LONG,
    MONTH_KEY,
    STRING,
    TIMESTAMP,
    schema_of,
)
from candlemill.session import materialize
from candlemill.sources.catalog import publish
from candlemill.sources.layers import refined_layer
from candlemill.sources.raw_files import RawFiles
from candlemill.streaming.job import StreamJob

_EVENT_FIELDS = {"event_id": LONG, "event_time": TIMESTAMP}

OUTCOME_LOG_SCHEMA = schema_of(**_EVENT_FIELDS, outcome=STRING, event_day=STRING)
FILE_LOG_SCHEMA = schema_of(
    **_EVENT_FIELDS, data_particao=STRING, ticker=STRING, event_day=STRING
)
MONTH_LOG_SCHEMA = schema_of(
    **_EVENT_FIELDS, ticker=STRING, ano_mes=STRING, month=STRING
)

HOURLY_COUNTS_SCHEMA = schema_of(
    hour_start=TIMESTAMP,
    outcome=STRING,
    notices=LONG,
    first_time=TIMESTAMP,
    last_time=TIMESTAMP,
    event_day=STRING,
)

NOTIFIED_MONTHS_SCHEMA = schema_of(
    ticker=STRING,
    ano_mes=STRING,
    notices=LONG,
    last_notice=TIMESTAMP,
    qtd_pregoes_mes=LONG,
    media_fechamento_mes=DOUBLE,
    volume_total_mes=LONG,
    month=STRING,
)

NOTIFIED_BARS_SCHEMA = schema_of(
    ticker=STRING, data_pregao=DATE, old_close=DOUBLE, ano_mes=STRING
)

SESSIONS_SCHEMA = schema_of(
    ticker=STRING,
    first_time=TIMESTAMP,
    last_time=TIMESTAMP,
    notices=LONG,
    first_partition=STRING,
    last_partition=STRING,
    last_day=STRING,
)

MATCHES_SCHEMA = schema_of(
    **dict.fromkeys(LANDING_KEY, STRING),
    event_id=LONG,
    lag_seconds=DOUBLE,
    landing_day=STRING
)


class ArrivalCounts(StreamJob):
    """Maintains hourly counts of triggering, ignored and malformed notifications."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.log = self.table("log", OUTCOME_LOG_SCHEMA, ("event_id",), "event_day")
        self.counts = self.table(
            "counts", HOURLY_COUNTS_SCHEMA, ("hour_start", "outcome"), "event_day"
        )

    def apply(self, batch_df: DataFrame) -> None:
        classified_df = with_event_day(classify_events(batch_df))
        events_df = materialize(
            classified_df.select(*OUTCOME_LOG_SCHEMA.names).distinct()
        )
        self.log.append_new(events_df)
        days = self.log.partitions_of(events_df)
        hourly_df = hourly_outcomes(self.log.read(days))
        self.counts.overwrite(
            hourly_df.withColumn("event_day", format_date(F.col("hour_start"))), days
        )

    def result(self) -> DataFrame:
        return self.counts.read().drop("event_day")


class NotifiedMonthRefresh(StreamJob):
    """Refreshes only the ticker-months referenced by notifications, reading from the raw layer."""

    def __init__(self, spark: SparkSession, base_dir: str, raw_dir: str):
        super().__init__(spark, base_dir)
        self.raw = RawFiles(spark, raw_dir)
        self.log = self.table("log", MONTH_LOG_SCHEMA, ("event_id",), "month")
        self.summary = self.table("summary", NOTIFIED_MONTHS_SCHEMA, MONTH_KEY, "month")

    def apply(self, batch_df: DataFrame) -> None:
        notified_month = format_month(F.col("data_particao"))
        # The date in an object key can be arbitrary text, so all invalid months share one partition.
        month = F.when(
            notified_month.rlike(r"\A\d{4}-\d\d\z"), notified_month
        ).otherwise("other")
        notifications_df = materialize(
            get_raw_file_notifications(batch_df).withColumns(
                {"ano_mes": notified_month, "month": month}
            )
        )
        months = self.log.partitions_of(notifications_df)
        if not months:
            return
        self.log.append_new(notifications_df)
        affected_keys = KeySet(
            notifications_df.select(*MONTH_KEY, "month").distinct(), MONTH_KEY
        )
        counts_df = affected_keys.of(
            self.log.read(months)
            .groupBy(*MONTH_KEY)
            .agg(
                F.count("*").alias("notices"), F.max("event_time").alias("last_notice")
            )
        )
        bars_df = affected_keys.thinned(
            get_keyed_rows(self._raw_of(months)), last_bars_of
        )
        summary_df = counts_df.join(monthly_summary(bars_df), list(MONTH_KEY), "left")
        self.summary.upsert(
            summary_df.fillna({"qtd_pregoes_mes": 0}), replacing=affected_keys.keys
        )

    def result(self) -> DataFrame:
        return self.summary.read().drop("month")

    def _raw_of(self, months: list[str]) -> DataFrame:
        """Read raw rows for the given months, refreshing the file listing to include notified files."""
        raw_df = self.raw.read(lambda day: day[:7] in months)
        return raw_df.where(
            reduce(or_, [F.col("date").startswith(month) for month in months])
        )


class OverwrittenFileRefresh(StreamJob):
    """Keeps the refined table in sync with raw files that are overwritten in place.

    A file stream source reads each path only once. This job rereads a file on every notification.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        raw_dir: str,
        refined_dir: str,
        table_name: str,
        by_ticker: bool = False,
    ):
        super().__init__(spark, base_dir)
        self.table_name = table_name
        self.raw = RawFiles(spark, raw_dir)
        self.refined = refined_layer(spark, refined_dir, by_ticker)
        self.log = self.table(
            "log", NOTIFIED_BARS_SCHEMA, ("data_pregao", "ticker"), "ano_mes"
        )

    def apply(self, batch_df: DataFrame) -> None:
        partition = F.col("data_particao")
        trading_day = F.col("data_pregao")
        parsed_day = F.when(F.length(partition) == 10, parse_day(partition)).alias(
            "data_pregao"
        )
        keys_df = (
            get_raw_file_notifications(batch_df)
            .select("ticker", parsed_day)
            .dropna()
            .distinct()
        )
        notified_keys = KeySet(keys_df, BAR_KEY)
        if notified_keys.keys.isEmpty():
            return
        # Log each bar once, before updating it, so a replay preserves its original close.
        self.refined.recover()
        log_columns = {
            "old_close": F.col("preco_fechamento"),
            "ano_mes": format_month(trading_day),
        }
        self.log.append_new(
            self._with_stored(notified_keys.keys).withColumns(log_columns)
        )
        reload_bars(notified_keys, self.raw, self.refined)
        if self.refined.partitions():
            publish(self.refined, self.table_name)

    def result(self) -> DataFrame:
        """Return notified bars with original and current close, marked added, withdrawn or refreshed."""
        old_close = F.col("old_close")
        new_close = F.col("preco_fechamento")
        change_type = F.when(old_close.isNull(), "added").when(
            new_close.isNull(), "withdrawn"
        )
        action = change_type.otherwise("refreshed")
        comparison_df = self._with_stored(self.log.read().drop("ano_mes"))
        return comparison_df.where(
            F.coalesce(old_close, new_close).isNotNull()
        ).withColumn("action", action)

    def _with_stored(self, keys_df: DataFrame) -> DataFrame:
        days_df = keys_df.select(
            format_date(F.col("data_pregao")).alias("data_particao")
        )
        stored_df = self.refined.read(self.refined.partitions_of(days_df))
        values_df = stored_df.select(*BAR_KEY, "preco_fechamento", "volume_negociado")
        return keys_df.join(values_df, list(BAR_KEY), "left")


class UploadSessions(StreamJob):
    """Maintains upload sessions per ticker. A late notification can extend a session or merge two."""

    def __init__(
        self, spark: SparkSession, base_dir: str, gap_seconds: int = SESSION_GAP_SECONDS
    ):
        super().__init__(spark, base_dir)
        self.gap_seconds = gap_seconds
        self.log = self.table("log", FILE_LOG_SCHEMA, ("event_id",), "event_day")
        self.sessions = self.table(
            "sessions", SESSIONS_SCHEMA, ("ticker", "first_time"), "last_day"
        )

    def apply(self, batch_df: DataFrame) -> None:
        notifications_df = materialize(
            with_event_day(get_raw_file_notifications(batch_df))
        )
        if notifications_df.isEmpty():
            return
        self.log.append_new(notifications_df)
        self.sessions.recover()
        time_col = F.col("event_time")
        new_spans_df = _get_ticker_spans(
            notifications_df.withColumns(
                {"first_time": time_col, "last_time": time_col}
            )
        )
        stale_df = materialize(self._sessions_near(new_spans_df))
        spans_df = materialize(
            _get_ticker_spans(
                new_spans_df.unionByName(stale_df.select(*new_spans_df.columns))
            )
        )
        rebuilt_df = materialize(self._sessions_within(spans_df))
        self.sessions.upsert(rebuilt_df, replacing=stale_df.unionByName(rebuilt_df))

    def result(self) -> DataFrame:
        return self.sessions.read().drop("last_day")

    def _sessions_near(self, spans_df: DataFrame) -> DataFrame:
        """Return stored sessions within the session gap of their ticker's time span."""
        gap = seconds_interval(self.gap_seconds)
        padded_spans_df = spans_df.withColumns(
            {
                "first_time": F.col("first_time") - gap,
                "last_time": F.col("last_time") + gap,
            }
        )
        first_day, _ = _get_date_range(padded_spans_df)
        days = [day for day in self.sessions.partitions() if day >= first_day]
        return _filter_overlapping_periods(self.sessions.read(days), padded_spans_df)

    def _sessions_within(self, spans_df: DataFrame) -> DataFrame:
        """Sessionize all logged notifications within their ticker's time span."""
        first_day, last_day = _get_date_range(spans_df)
        days = [day for day in self.log.partitions() if first_day <= day <= last_day]
        slots_df = _filter_overlapping_periods(
            aggregate_upload_slots(self.log.read(days), self.gap_seconds), spans_df
        )
        sessions_df = sessionize_uploads(slots_df, self.gap_seconds)
        return sessions_df.withColumn("last_day", format_date(F.col("last_time")))


class NotificationMatcher(StreamJob):
    """Matches landed rows to their notifications, regardless of arrival order.

    The input stream is ``NotificationMatcher.inputs(raw_stream, event_stream)``. Rows that landed
    before ``since``, the first day for which notifications are retained, are ignored.
    """

    def __init__(self, spark: SparkSession, base_dir: str, since: dt.date):
        super().__init__(spark, base_dir)
        self.since = since
        self.log = self.table("log", FILE_LOG_SCHEMA, ("event_id",), "event_day")
        self.matches = self.table("matches", MATCHES_SCHEMA, LANDING_KEY, "landing_day")

    @staticmethod
    def inputs(raw_df: DataFrame, events_df: DataFrame) -> DataFrame:
        """Union both inputs by name, filling missing columns with nulls."""
        return raw_df.select(*LANDING_KEY).unionByName(
            events_df, allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame) -> None:
        events_df = batch_df.where(F.col("event_id").isNotNull()).drop(*LANDING_KEY)
        notifications_df = materialize(
            with_event_day(get_raw_file_notifications(events_df))
        )
        self.log.append_new(notifications_df)
        self.matches.recover()
        lookback_days = _get_dates_within_offset(
            notifications_df, F.col("event_time"), -MATCH_WINDOW_SECONDS
        )
        file_keys_df = notifications_df.select(*FILE_KEY).distinct()
        prior_landings_df = (
            self.matches.read(lookback_days)
            .join(file_keys_df, list(FILE_KEY))
            .select(*LANDING_KEY)
        )
        landings_df = materialize(
            get_landings(batch_df, self.since).union(prior_landings_df).distinct()
        )
        landing_time = parse_timestamp_ntz(F.col("data_extracao"))
        log_df = self.log.read(
            _get_dates_within_offset(landings_df, landing_time, MATCH_WINDOW_SECONDS)
        )
        matched_df = match_notifications(landings_df, log_df)
        self.matches.upsert(
            materialize(matched_df.withColumn("landing_day", format_date(landing_time)))
        )

    def result(self) -> DataFrame:
        return self.matches.read().drop("landing_day")


def _get_ticker_spans(periods_df: DataFrame) -> DataFrame:
    """Return the time span that covers all periods for each ticker."""
    return periods_df.groupBy("ticker").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
    )


def _filter_overlapping_periods(
    periods_df: DataFrame, spans_df: DataFrame
) -> DataFrame:
    """Return the periods that overlap their ticker's time span, bounds included."""
    bounds_df = spans_df.withColumnsRenamed({"first_time": "start", "last_time": "end"})
    overlaps = (F.col("last_time") >= F.col("start")) & (
        F.col("first_time") <= F.col("end")
    )
    return (
        periods_df.join(bounds_df, "ticker").where(overlaps).select(*periods_df.columns)
    )


def _get_date_range(spans_df: DataFrame) -> tuple[str, str]:
    return tuple(
        spans_df.agg(
            format_date(F.min("first_time")), format_date(F.max("last_time"))
        ).first()
    )


def _get_dates_within_offset(
    df: DataFrame, time_col: Column, offset_seconds: int
) -> list[str]:
    """Return the distinct dates spanned by each timestamp and its offset, which must be under a day."""
    days = F.array(
        format_date(time_col), format_date(time_col + seconds_interval(offset_seconds))
    )
    return [row[0] for row in df.select(F.explode(days)).dropna().distinct().collect()]
