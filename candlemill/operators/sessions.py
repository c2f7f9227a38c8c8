"""Gap-based sessionization of storage events.

A single bucket or ticker may produce most of the events, so events are never sorted per key. They
are first pre-aggregated into time slots of the gap duration. A slot cannot contain a session
boundary, and a key has at most 288 five-minute slots per day, regardless of its event count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.dates import floor_timestamp, seconds_interval
from candlemill.operators.joins import broadcast_if_small
from candlemill.operators.notices import decoded_object_key
from candlemill.session import materialize

SESSION_GAP_SECONDS = 300


def arrival_bursts(
    triggers: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one refine request per bucket and trigger session, with its distinct file count."""
    slotted = materialize(
        _with_slot(triggers, gap_seconds)
        .withColumn("file", decoded_object_key())
        .drop("object_key")
    )
    slots = _aggregate_slots(
        slotted,
        "bucket",
        F.count("*").alias("triggers"),
        F.min(F.struct("event_time", "event_id")).alias("first_event"),
    )
    slots = materialize(_with_session(slots, "bucket", gap_seconds))
    session_lookup = broadcast_if_small(slots.select("bucket", "slot", "session"))
    file_counts = (
        slotted.join(session_lookup, ["bucket", "slot"])
        .groupBy("bucket", "session")
        .agg(F.count_distinct("file").alias("files"))
    )
    bursts = _aggregate_sessions(
        slots,
        "bucket",
        F.sum("triggers").alias("triggers"),
        F.min("first_event")["event_id"].alias("first_event_id"),
    )
    return bursts.join(file_counts, ["bucket", "session"]).select(
        "bucket", "first_time", "last_time", "triggers", "files", "first_event_id"
    )


def aggregate_upload_slots(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate distinct file events into time slots per ticker, for ``sessionize_uploads``."""
    return _aggregate_slots(
        _with_slot(events, gap_seconds),
        "ticker",
        F.count("*").alias("notices"),
        F.min("data_particao").alias("first_partition"),
        F.max("data_particao").alias("last_partition"),
    )


def sessionize_uploads(
    slots: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per ticker and upload session, with the range of partitions written."""
    return _aggregate_sessions(
        _with_session(slots, "ticker", gap_seconds),
        "ticker",
        F.sum("notices").alias("notices"),
        F.min("first_partition").alias("first_partition"),
        F.max("last_partition").alias("last_partition"),
    ).drop("session")


def _with_slot(events: DataFrame, gap_seconds: int) -> DataFrame:
    return events.withColumn("slot", floor_timestamp(F.col("event_time"), gap_seconds))


def _aggregate_slots(events: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    return events.groupBy(key, "slot").agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        *agg_exprs
    )


def _with_session(slots: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Assign session IDs per key using a running count of session boundaries."""
    window = Window.partitionBy(key).orderBy("slot")
    gap = F.col("first_time") - F.lag("last_time").over(window)
    flagged = slots.withColumn("after_break", gap > seconds_interval(gap_seconds))
    return flagged.withColumn("session", F.count_if("after_break").over(window))


def _aggregate_sessions(slots: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    return slots.groupBy(key, "session").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *agg_exprs
    )
