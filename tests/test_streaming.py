"""Test that streaming jobs produce the expected results regardless of batching and restarts."""

import os
import random
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from candlemill.operators.refine import refine
from candlemill.plans.landing import land_in_place
from candlemill.plans.refining import refine_all
from candlemill.queries.inputs import NOTIFICATIONS_SINCE
from candlemill.schemas import INPUT_SCHEMAS, RAW_SCHEMA
from candlemill.sources.files import stream_files
from candlemill.sources.partitioned import PartitionedTable
from candlemill.sources.tables import table_path
from candlemill.streaming import bars, notices
from tests.compare import (
    assert_same_rows,
    run_reference_query,
    list_partition_files,
    values,
)
from tests.faults import stopped_at
from tests.rows import (
    create_arrow_table,
    create_input_df,
    parse_timestamp,
    make_notification,
    create_raw_df,
    make_raw_row,
    series,
    write_parquet_file,
)

LATER_FETCHED_AT = "2025-03-02 22:00:00"
NUM_BATCHES = 3

# Query name -> (job class, input tables, extra constructor arguments).
JOBS = {
    "stream_ingest_raw": (bars.TypedLog, ["raw_bars"], []),
    "stream_refresh_refined": (bars.RefinedRefresh, ["raw_bars"], ["refined", "table"]),
    "stream_late_corrections": (bars.LateCorrections, ["raw_bars"], []),
    "stream_monthly_summary": (bars.MonthlySummary, ["raw_bars"], []),
    "stream_latest_quotes": (bars.QuoteBoard, ["raw_bars"], []),
    "stream_arrival_counts": (notices.ArrivalCounts, ["arrival_events"], []),
    "stream_event_driven_refresh": (
        notices.NotifiedMonthRefresh,
        ["arrival_events"],
        ["raw"],
    ),
    "stream_upload_sessions": (notices.UploadSessions, ["arrival_events"], []),
    "stream_match_notices": (
        notices.NotificationMatcher,
        ["raw_bars", "arrival_events"],
        ["since"],
    ),
}


def write_input_batch(data_dir, table_name, batch_index, output_dir):
    """Write one batch of a table's deterministically shuffled rows as a Parquet file."""
    arrow_table = pq.read_table(table_path(data_dir, table_name))
    indices = random.Random(table_name).sample(
        range(len(arrow_table)), len(arrow_table)
    )
    write_parquet_file(
        Path(output_dir, table_name, f"{batch_index}.parquet"),
        arrow_table.take(indices[batch_index::NUM_BATCHES]),
    )


@pytest.mark.parametrize("query", JOBS)
def test_result_is_unaffected_by_batching_restarts_and_redelivery(
    spark, odd_dir, folder, table, query
):
    job_class, table_names, extra_arg_names = JOBS[query]
    arguments = {
        "refined": f"{folder}/refined",
        "table": table,
        "raw": table_path(odd_dir, "raw_bars"),
        "since": NOTIFICATIONS_SINCE,
    }

    def run_job(*batch_indices, landing_dir=folder):
        for table_name in table_names:
            for batch_index in batch_indices:
                write_input_batch(odd_dir, table_name, batch_index, landing_dir)
        streams = [
            stream_files(
                spark,
                f"{folder}/{table_name}",
                INPUT_SCHEMAS[table_name],
                batch_bytes=1,
            )
            for table_name in table_names
        ]
        job = job_class(spark, f"{folder}/job", *map(arguments.get, extra_arg_names))
        return job.catch_up(job.inputs(*streams) if len(streams) > 1 else streams[0])

    run_job(2)
    with stopped_at(PartitionedTable, "_write", call=2):
        run_job(0, 1)
    # For single-input jobs, redeliver one file's rows under a different path.
    result = (
        run_job(2, landing_dir=f"{folder}/{table_names[0]}")
        if len(table_names) == 1
        else run_job()
    )
    assert_same_rows(result, run_reference_query(query, odd_dir))


def test_reads_only_new_files_inside_raw_folder(spark, folder):
    def run_job():
        job = bars.TypedLog(spark, f"{folder}/job")
        query = job.start(stream_files(spark, f"{folder}/raw", RAW_SCHEMA))
        query.awaitTermination()
        return any(batch.numInputRows for batch in query.recentProgress), job.result()

    write_parquet_file(
        f"{folder}/raw/2025/a.parquet",
        create_arrow_table("raw_bars", series("A3", [1.0])),
    )
    write_parquet_file(
        f"{folder}/rawdata/b.parquet",
        create_arrow_table("raw_bars", series("B3", [1.0])),
    )
    for expect_input in (True, False):
        had_input, log = run_job()
        assert (had_input, values(log, "ticker")) == (expect_input, ["A3"])


def test_running_job_ingests_files_regardless_of_age(spark, tmp_path):
    job = bars.TypedLog(spark, f"{tmp_path}/job")
    write_parquet_file(
        tmp_path / "raw" / "new.parquet",
        create_arrow_table("raw_bars", series("A3", [1.0])),
    )
    write_parquet_file(
        tmp_path / "old.parquet", create_arrow_table("raw_bars", series("B3", [1.0]))
    )
    old_mtime = parse_timestamp("2020-01-01").timestamp()
    os.utime(tmp_path / "old.parquet", (old_mtime, old_mtime))
    query = job.start(
        stream_files(spark, f"{tmp_path}/raw", RAW_SCHEMA), every="1 second"
    )
    try:
        query.processAllAvailable()
        (tmp_path / "old.parquet").rename(tmp_path / "raw" / "old.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.result(), "ticker") == ["A3", "B3"]


def test_catalog_table_is_updated_after_each_batch(spark, folder, table):
    job = bars.RefinedRefresh(spark, f"{folder}/job", f"{folder}/refined", table)
    batches = [
        (series("A3", [1.0]), [1.0]),
        (
            [
                make_raw_row("A3", "2025-01-06", 2.0, LATER_FETCHED_AT),
                make_raw_row("A3", "2025-01-07", 4.0),
            ],
            [2.0, 3.0],
        ),
    ]
    for batch_index, (rows, expected_averages) in enumerate(batches):
        write_parquet_file(
            f"{folder}/raw/{batch_index}.parquet", create_arrow_table("raw_bars", rows)
        )
        job.catch_up(stream_files(spark, f"{folder}/raw", RAW_SCHEMA))
        assert values(spark.table(table), "media_movel_5d") == expected_averages


def test_withdrawals_restore_previous_quote_then_remove_ticker(spark, folder):
    job = bars.QuoteBoard(spark, folder)
    job.apply(
        create_raw_df(
            spark, series("A3", [1.0], "2023-05-01") + series("B3", [5.0] * 30)
        )
    )
    job.apply(create_raw_df(spark, [make_raw_row("A3", "2025-02-03", 2.0)]))
    for withdrawn_date, expected_closes in (
        ("2025-02-03", [1.0, 5.0]),
        ("2023-05-01", [5.0]),
    ):
        job.apply(
            create_raw_df(
                spark, [make_raw_row("A3", withdrawn_date, None, LATER_FETCHED_AT)]
            )
        )
        assert values(job.result(), "close") == expected_closes


def test_summary_drops_month_when_all_its_bars_are_withdrawn(spark, folder):
    job = bars.MonthlySummary(spark, folder)
    job.apply(create_raw_df(spark, series("A3", [1.0, 9.0, 2.0], "2025-01-31")))
    tombstones = [
        make_raw_row("A3", date, None, LATER_FETCHED_AT)
        for date in ("2025-01-31", "2025-02-03")
    ]
    job.apply(create_raw_df(spark, tombstones))
    assert values(job.result(), "ano_mes", "maximo_mes") == [("2025-02", 2.0)]


def test_refreshes_only_notified_months_from_files_at_any_depth(spark, folder):
    job = notices.NotifiedMonthRefresh(spark, f"{folder}/job", f"{folder}/raw")
    steps = [
        ("top.parquet", "2025-02-03", ["A3", "B3"], [("A3", 1), ("B3", 1)]),
        ("2025/02/deep.parquet", "2025-02-04", ["A3"], [("A3", 2), ("B3", 1)]),
    ]
    # Deliberately corrupt file: a month with no notifications must never be read.
    Path(folder, "raw", "data_particao=2025-01-31").mkdir(parents=True)
    Path(folder, "raw", "data_particao=2025-01-31", "broken.parquet").write_text(
        "no Parquet"
    )
    event_ids = count()
    for relative_path, date, notified_tickers, expected in steps:
        rows = [make_raw_row(ticker, date, 1.0) for ticker in ("A3", "B3")]
        write_parquet_file(
            f"{folder}/raw/{relative_path}", create_arrow_table("raw_bars", rows)
        )
        events = [
            make_notification(next(event_ids), LATER_FETCHED_AT, ticker, date)
            for ticker in notified_tickers
        ]
        job.apply(create_input_df(spark, "arrival_events", events))
        assert values(job.result(), "ticker", "qtd_pregoes_mes") == expected


@pytest.mark.parametrize("by_ticker, write", [(False, 2), (True, 1)])
def test_overwritten_files_are_reprocessed_on_notification(
    spark, folder, table, by_ticker, write
):
    raw_dir = f"{folder}/raw"
    refined_dir = f"{folder}/refined"
    initial_rows = series("A3", [1.0, 2.0, 3.0], "2025-01-30") + series(
        "B3", [9.0], "2025-01-30"
    )
    land_in_place(create_raw_df(spark, initial_rows), raw_dir, by_ticker)
    refine_all(spark, raw_dir, refined_dir, table, by_ticker)
    closes = {"2025-01-30": 5.0, "2025-01-31": None, "2025-02-04": 7.0}
    updated_rows = [
        make_raw_row("A3", date, close, LATER_FETCHED_AT)
        for date, close in closes.items()
    ]
    unnotified_row = make_raw_row("B3", "2025-01-30", 8.0, LATER_FETCHED_AT)
    land_in_place(
        create_raw_df(spark, [*updated_rows, unnotified_row]), raw_dir, by_ticker
    )
    assert set().union(*list_partition_files(raw_dir).values()) == {"dados.parquet"}

    days = [*closes, "2025-02-05", "2025-01-30 00", "NaT"]
    batch = create_input_df(
        spark,
        "arrival_events",
        [make_notification(i, LATER_FETCHED_AT, "A3", d) for i, d in enumerate(days)],
    )
    job = notices.OverwrittenFileRefresh(
        spark, f"{folder}/job", raw_dir, refined_dir, table, by_ticker
    )
    with stopped_at(PartitionedTable, "_write", write):
        job.apply(batch)
    for _ in range(2):
        job.apply(batch)
    assert values(spark.table(table)) == values(
        refine(create_raw_df(spark, initial_rows + updated_rows)).select(
            spark.table(table).columns
        )
    )
    assert values(job.result(), "old_close", "preco_fechamento", "action") == [
        (1.0, 5.0, "refreshed"),
        (2.0, None, "withdrawn"),
        (None, 7.0, "added"),
    ]


def test_late_notification_merges_two_sessions_across_midnight(spark, folder):
    job = notices.UploadSessions(spark, folder)
    event_times = ["2025-02-04 23:52:00", "2025-02-04 23:56:00", "2025-02-05 00:06:00"]
    job.apply(
        create_input_df(
            spark,
            "arrival_events",
            [make_notification(*args) for args in enumerate(event_times)],
        )
    )
    assert values(job.result(), "notices") == [1, 2]
    job.apply(
        create_input_df(
            spark, "arrival_events", [make_notification(9, "2025-02-05 00:01:00")]
        )
    )
    assert values(job.result(), "notices") == [4]


def test_late_notification_replaces_worse_match(spark, folder):
    job = notices.NotificationMatcher(spark, folder, NOTIFICATIONS_SINCE)
    batches = [
        ([make_raw_row("AAA3", "2025-02-03", 1.0, "2025-02-04 23:30:00")], [], None),
        ([], [make_notification(1, "2025-02-05 00:30:00")], 3600.0),
        (
            [],
            [
                make_notification(2, "2025-02-04 23:30:00.5"),
                make_notification(3, "2025-02-04 23:29:59"),
            ],
            0.5,
        ),
    ]
    for raw_rows, events, expected_lag in batches:
        job.apply(
            job.inputs(
                create_raw_df(spark, raw_rows),
                create_input_df(spark, "arrival_events", events),
            )
        )
        assert values(job.result(), "lag_seconds") == [expected_lag]
