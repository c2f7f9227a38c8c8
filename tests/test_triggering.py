"""Test notification routing and the locking that prevents concurrent refine jobs."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier
from unittest.mock import Mock

import pytest

from candlemill.plans.triggering import route_events, run_once_for_pending_triggers
from candlemill.queries.arrivals import start_refine_once
from candlemill.sources.lock import LOCK_LIFETIME_SECONDS, run_lock
from tests.compare import run_reference_query_as_pandas, values
from tests.rows import make_event, create_input_df, make_notification, make_s3_record

EVENTS = [
    make_notification(1, "2025-02-04 22:00:05"),
    make_notification(2, "2025-02-04 22:00:01"),
    make_notification(2, "2025-02-04 22:00:01"),
    make_event(3, "2025-02-04 22:00:00", [make_s3_record("refined/part.parquet")]),
    # Deliberately truncated JSON payload.
    make_event(4, "2025-02-04 22:00:00", '{"Records": ['),
]


def collect_trigger_decisions(spark, events, job, folder):
    decisions = run_once_for_pending_triggers(
        create_input_df(spark, "arrival_events", events), job, folder
    )
    return values(decisions, "event_id", "decision", "run_id")


def test_routing_stores_requests_and_malformed_notifications_idempotently(
    spark, folder
):
    for _ in range(2):
        route_events(create_input_df(spark, "arrival_events", EVENTS), folder)
    requests = spark.read.parquet(f"{folder}/requests")
    assert values(requests, "event_id", "bucket") == [(1, "quotes"), (2, "quotes")]
    assert values(spark.read.parquet(f"{folder}/malformed"), "payload") == [
        '{"Records": ['
    ]


def test_single_run_processes_all_pending_triggers_once(spark, folder):
    job = Mock()
    assert collect_trigger_decisions(spark, EVENTS, job, folder) == [
        (1, "skipped", 2),
        (2, "started", 2),
    ]
    assert collect_trigger_decisions(spark, EVENTS, job, folder) == []
    assert job.call_count == 1
    updated_events = [*EVENTS, make_notification(5, "2025-02-04 23:00:00")]
    assert collect_trigger_decisions(spark, updated_events, job, folder) == [
        (5, "started", 5)
    ]


def test_sample_notifications_trigger_single_run_that_refines_all_bars(
    spark, sample_dir, sample_bars
):
    triggers = run_reference_query_as_pandas("route_arrival_events", sample_dir).query(
        "outcome == 'trigger'"
    )
    first_event_id = triggers.sort_values(["event_time", "event_id"]).event_id.iloc[0]
    decisions = start_refine_once(spark, sample_dir)
    assert values(decisions.groupBy("decision", "run_id", "refined_bars").count()) == [
        ("skipped", first_event_id, len(sample_bars), len(triggers) - 1),
        ("started", first_event_id, len(sample_bars), 1),
    ]


def test_triggers_are_deferred_while_another_run_holds_lock(spark, folder):
    job = Mock()
    with run_lock(spark, f"{folder}/lock"):
        assert collect_trigger_decisions(spark, EVENTS[:1], job, folder) == [
            (1, "deferred", None)
        ]
    job.assert_not_called()
    assert collect_trigger_decisions(spark, [], job, folder) == [(1, "started", 1)]
    assert collect_trigger_decisions(spark, EVENTS[:1], job, folder) == []


def test_failed_run_releases_lock_and_leaves_triggers_pending(spark, folder):
    with pytest.raises(OSError):
        collect_trigger_decisions(spark, EVENTS[:1], Mock(side_effect=OSError), folder)
    assert collect_trigger_decisions(spark, [], Mock(), folder) == [(1, "started", 1)]


@pytest.mark.parametrize("seconds_left, available", [(60, False), (-60, True)])
def test_lock_from_killed_run_expires(spark, tmp_path, seconds_left, available):
    lock_file = tmp_path / "claim-killed"
    lock_file.touch()
    created_at = time.time() - LOCK_LIFETIME_SECONDS + seconds_left
    os.utime(lock_file, (created_at, created_at))
    with run_lock(spark, str(tmp_path)) as acquired:
        assert acquired == available


def test_exactly_one_concurrent_thread_acquires_lock(spark, folder):
    num_threads = 6
    barrier = Barrier(num_threads, timeout=60)

    def try_acquire_lock(_):
        barrier.wait()
        with run_lock(spark, folder) as acquired:
            barrier.wait()
            return acquired

    with ThreadPoolExecutor(num_threads) as pool:
        assert sum(pool.map(try_acquire_lock, range(num_threads))) == 1
