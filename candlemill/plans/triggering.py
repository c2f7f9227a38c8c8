"""Route storage events and trigger the refine job when needed."""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.notices import (
    classify_events,
    get_trigger_events,
    with_event_day,
)
from candlemill.schemas import LONG, STRING, TIMESTAMP, schema_of
from candlemill.session import materialize
from candlemill.sources.filesystem import Folder
from candlemill.sources.lock import LOCK_LIFETIME_SECONDS, run_lock
from candlemill.sources.partitioned import PartitionedTable

logger = logging.getLogger(__name__)

DECISIONS_SCHEMA = schema_of(
    event_id=LONG,
    event_time=TIMESTAMP,
    bucket=STRING,
    object_key=STRING,
    decision=STRING,
    run_id=LONG,
    event_day=STRING,
)

_DELIVERY = "delivery-"
_STATE = "_state"
_WAITING = "waiting"


def route_events(events: DataFrame, folder: str) -> DataFrame:
    """Classify and route each distinct event, and return the outcomes.

    Triggers are appended to ``requests`` under ``folder``, and unparseable events to ``malformed``
    with their payload. Writes are idempotent: redelivered or rerouted events are stored only once.
    """
    classified = materialize(classify_events(events).distinct())
    outputs = {
        "requests": ("trigger", ["bucket", "object_key"]),
        "malformed": ("error", ["payload"]),
    }
    for name, (outcome, columns) in outputs.items():
        matched = classified.where(F.col("outcome") == outcome)
        rows = with_event_day(matched.select("event_id", "event_time", *columns))
        PartitionedTable.like(
            rows, f"{folder}/{name}", ("event_id",), "event_day"
        ).append_new(rows)
    return classified.drop("payload")


def run_once_for_pending_triggers(
    events: DataFrame,
    job: Callable[[], object],
    control_folder: str,
    lock_lifetime_seconds: float = LOCK_LIFETIME_SECONDS,
) -> DataFrame:
    """Run ``job`` once for all unprocessed triggers in ``events``.

    Returns those triggers with a ``decision``. The earliest is marked ``started`` and provides the
    ``run_id``; the rest are ``skipped``, because that run also reads their files. If another process
    holds the lock, all are ``deferred``. Triggers stay in an inbox until a job succeeds for them,
    so the next call automatically retries deferred triggers and those from a failed run.
    """
    spark = events.sparkSession
    processed = PartitionedTable(
        spark,
        f"{control_folder}/served",
        DECISIONS_SCHEMA,
        ("event_id",),
        ("event_day",),
    )
    # Each caller writes to its own folder because it does not hold the lock yet.
    inbox = Folder(spark, f"{control_folder}/inbox")
    triggers = with_event_day(get_trigger_events(events))
    delivery_name = f"{_DELIVERY}{uuid.uuid4().hex}"
    triggers.write.parquet(f"{inbox.path}/{delivery_name}")
    inbox.write_text(f"{delivery_name}/{_STATE}", _WAITING)
    with run_lock(spark, f"{control_folder}/lock", lock_lifetime_seconds) as has_lock:
        names = inbox.names(_DELIVERY) if has_lock else [delivery_name]
        deliveries = [
            name for name in names if inbox.read_text(f"{name}/{_STATE}") == _WAITING
        ]
        paths = [f"{inbox.path}/{name}" for name in deliveries]
        received = spark.read.schema(triggers.schema).parquet(*paths).distinct()
        pending = received.join(
            processed.read(processed.partitions_of(received)), "event_id", "left_anti"
        )
        sorted_ids = pending.orderBy("event_time", "event_id").select("event_id")
        first_trigger = sorted_ids.first() if has_lock else None
        decisions = _with_decision(pending, first_trigger and first_trigger.event_id)
        if first_trigger:
            logger.info("Starting a run for event %d", first_trigger.event_id)
            job()
            processed.append_new(decisions)
        else:
            logger.info(
                "No run started: %s",
                "nothing waits" if has_lock else "another is going",
            )
        for name in deliveries if has_lock else ():
            inbox.write_text(f"{name}/{_STATE}", "served")
    return decisions.drop("event_day")


def _with_decision(pending: DataFrame, run_id: int | None) -> DataFrame:
    run_id_column = F.lit(run_id).cast("long")
    decision = (
        F.when(run_id_column.isNull(), "deferred")
        .when(F.col("event_id") == run_id_column, "started")
        .otherwise("skipped")
    )
    return pending.withColumns({"decision": decision, "run_id": run_id_column})
