"""Test how partition size, shuffle volume and output size scale with job input."""

import gzip
import random
import re
from pathlib import Path

import pytest

from candlemill.operators.joins import KeySet
from candlemill.operators.payouts import get_bars_and_rescalings
from candlemill.operators.refine import refine
from candlemill.operators.versions import get_latest_versions
from candlemill.plans.landing import land_in_place
from candlemill.plans.merging import reload_bars
from candlemill.plans.refining import refine_all
from candlemill.plans.reporting import run_reports
from candlemill.queries import inputs
from candlemill.queries.registry import all_queries
from candlemill.reports.quality import find_stale_quote_runs
from candlemill.schemas import BAR_KEY
from candlemill.session import setting
from candlemill.sources.layers import raw_layer, refined_layer
from candlemill.sources.raw_files import RawFiles
from candlemill.streaming.bars import LateCorrections
from tests.compare import assert_same_rows, get_physical_plan, run_reference_query
from tests.rows import (
    create_arrow_table,
    create_bars_df,
    create_raw_df,
    make_raw_row,
    series,
    list_weekdays,
    write_parquet_file,
)

QUERIES = all_queries()


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory):
    """Write synthetic quotes for 200 tickers over 100 days, with the last ten days fetched twice."""
    data_dir = tmp_path_factory.mktemp("market")
    rng = random.Random(1)
    days = list_weekdays("2024-01-02", 100)
    tickers = [f"T{i}" for i in range(200)]

    def make_quote(ticker, date):
        low, open_price, close, high = sorted(rng.uniform(10, 11) for _ in range(4))
        return make_raw_row(
            ticker, date, close, f"{date} 22:00:00", open=open_price, high=high, low=low
        )

    rows = [make_quote(ticker, date) for date in days for ticker in tickers]
    refetched_rows = [
        row | {"data_extracao": "2024-06-01 22:00:00"}
        for row in rows[-10 * len(tickers) :]
    ]
    write_parquet_file(
        data_dir / "raw_bars.parquet",
        create_arrow_table("raw_bars", rows + refetched_rows),
    )
    write_parquet_file(
        data_dir / "symbols.parquet", create_arrow_table("symbols", [{"ticker": "T0"}])
    )
    return str(data_dir)


@pytest.fixture
def times_shuffled(spark, market_dir):
    """Return a function measuring a job's shuffle bytes relative to one shuffle of all raw rows."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in disk_manager.localDirsString()
            for file in Path(local_dir).rglob("shuffle*.data")
        }

    def get_file_size(file):
        try:
            return file.stat().st_size
        except FileNotFoundError:
            return 0

    def measure_shuffle_bytes(job):
        files_before = list_shuffle_files()
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
            job()
        return sum(map(get_file_size, list_shuffle_files() - files_before))

    repartitioned_df = inputs.raw(spark, market_dir).repartition("ticker")
    baseline_bytes = measure_shuffle_bytes(repartitioned_df.toArrow)
    return lambda job: measure_shuffle_bytes(job) / baseline_bytes


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower size thresholds so small tables hit the many-task and oversized-month code paths."""
    monkeypatch.setattr(
        "candlemill.operators.series.TASK_FILE_BYTES", 2**13, raising=False
    )
    monkeypatch.setattr("candlemill.operators.versions.CROWDED_ROWS", 21, raising=False)


def get_ticker_partition_count(df):
    return int(
        re.search(r"hashpartitioning\(ticker#\d+, (\d+)\)", get_physical_plan(df))[1]
    )


def assert_partitions_scale_with_input(spark, market_dir, query_name):
    result_df = QUERIES[query_name](spark, market_dir)
    assert (
        get_ticker_partition_count(result_df)
        >= Path(market_dir, "raw_bars.parquet").stat().st_size / 2**13
    )
    assert_same_rows(result_df, run_reference_query(query_name, market_dir))


def test_trailing_extremes_partitions_scale_with_input_size(
    spark, market_dir, small_tasks
):
    assert_partitions_scale_with_input(spark, market_dir, "trailing_year_extremes")


def test_oversized_and_regular_months_produce_same_bars(spark, odd_dir, small_tasks):
    assert_same_rows(inputs.series(spark, odd_dir), inputs.bars(spark, odd_dir))


def test_land_in_place_shuffles_rows_once(spark, market_dir, folder, times_shuffled):
    assert (
        times_shuffled(lambda: land_in_place(inputs.raw(spark, market_dir), folder))
        < 1.5
    )


def test_partitions_written_by_multiple_tasks_keep_one_row_per_bar(
    spark, market_dir, folder, small_tasks
):
    raw_df = inputs.raw(spark, market_dir)
    land_in_place(raw_df.where("data_extracao >= '2024-06'"), folder)
    land_in_place(raw_df.where("data_extracao < '2024-06'"), folder)
    assert_same_rows(
        raw_layer(spark, folder).read(),
        get_latest_versions(raw_df).select(raw_df.columns),
    )


def test_refine_shuffles_rows_once(spark, market_dir, times_shuffled):
    assert times_shuffled(lambda: refine(inputs.raw(spark, market_dir)).toArrow()) < 1.4


def test_reload_bars_does_not_shuffle_older_partitions(
    spark, market_dir, folder, times_shuffled
):
    refined_table = refined_layer(spark, f"{folder}/refined")
    refined_table.overwrite(refine(inputs.raw(spark, market_dir)))
    new_ticker_df = create_raw_df(spark, [make_raw_row("NEW3", "2024-05-20", 1.0)])
    land_in_place(new_ticker_df, f"{folder}/raw")
    keys = KeySet(get_latest_versions(new_ticker_df).select(*BAR_KEY), BAR_KEY)
    raw_files = RawFiles(spark, f"{folder}/raw")
    assert times_shuffled(lambda: reload_bars(keys, raw_files, refined_table)) < 0.2
    assert refined_table.read().count() == 200 * 100 + 1


def test_late_corrections_for_new_months_shuffle_once(
    spark, market_dir, times_shuffled
):
    assert (
        times_shuffled(lambda: QUERIES["stream_late_corrections"](spark, market_dir))
        < 2
    )


def test_batch_updates_existing_months_and_inserts_new_months(spark, folder):
    job = LateCorrections(spark, folder)
    job.apply(
        create_raw_df(
            spark, [make_raw_row("A3", "2025-01-31", 1.0, "2025-01-31 22:00:00")]
        )
    )
    job.apply(
        create_raw_df(
            spark,
            [make_raw_row("A3", day, 2.0) for day in ("2025-01-31", "2025-02-03")],
        )
    )
    result_df = (
        job.result().orderBy("data_pregao").select("first_close", "last_close", "late")
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (1.0, 2.0, False),
        (2.0, 2.0, True),
    ]


def test_back_adjustment_links_versions_in_one_shuffle(
    spark, market_dir, times_shuffled
):
    assert (
        times_shuffled(
            lambda: QUERIES["back_adjust_history"](spark, market_dir).toArrow()
        )
        < 3.5
    )


def test_restatement_audit_matches_reference_with_oversized_months(
    spark, odd_dir, small_tasks
):
    query_name = "restatement_audit"
    assert_same_rows(
        QUERIES[query_name](spark, odd_dir), run_reference_query(query_name, odd_dir)
    )


def test_compressed_daily_view_matches_uncompressed(spark, market_dir, tmp_path, table):
    refine_all(spark, f"{market_dir}/raw_bars.parquet", f"{tmp_path}/refined", table)
    symbols_df = inputs.read_symbols(spark, market_dir)
    assert_same_rows(
        run_reports(table, symbols_df, f"{tmp_path}/packed", "T0", "gzip"),
        run_reports(table, symbols_df, f"{tmp_path}/plain", "T0"),
    )
    compressed, uncompressed = (
        b"".join(
            file.read_bytes()
            for file in sorted(tmp_path.glob(f"{subdir}/daily_view*/part-*"))
        )
        for subdir in ("packed", "plain")
    )
    # Deduplicate lines: each file repeats the header, and range partition boundaries are sampled.
    lines = [
        list(dict.fromkeys(text.splitlines()))
        for text in (gzip.decompress(compressed), uncompressed)
    ]
    assert lines[0] == lines[1] and len(compressed) < len(uncompressed) / 2


def test_stale_quote_run_partitions_scale_with_input_size(
    spark, market_dir, small_tasks
):
    assert_partitions_scale_with_input(spark, market_dir, "frozen_price_runs")


@pytest.mark.parametrize("min_bars, lengths", [(1, [2, 1, 2, 1]), (2, [2, 2])])
def test_equal_price_runs_separated_by_one_bar_are_not_merged(spark, min_bars, lengths):
    runs_df = find_stale_quote_runs(
        create_bars_df(spark, series("A3", [1.0, 1.0, 2.0, 1.0, 1.0, 3.0])), min_bars
    )
    assert [row.bars for row in runs_df.orderBy("first_date").collect()] == lengths


def test_split_detection_does_not_shuffle_quotes_without_payouts(
    spark, market_dir, times_shuffled
):
    assert (
        times_shuffled(
            lambda: QUERIES["unadjusted_splits"](spark, market_dir).toArrow()
        )
        < 3
    )


def test_split_detection_shuffles_rows_once(spark, market_dir, times_shuffled):
    assert (
        times_shuffled(
            lambda: QUERIES["unadjusted_splits"](spark, market_dir).toArrow()
        )
        < 1.3
    )


def test_oversized_and_regular_months_produce_same_rescalings(spark, odd_dir, request):
    raw_df = inputs.raw(spark, odd_dir)
    bars_df, rescalings_df = get_bars_and_rescalings(raw_df)
    request.getfixturevalue("small_tasks")
    oversized_bars_df, oversized_rescalings_df = get_bars_and_rescalings(raw_df)
    assert not rescalings_df.isEmpty()
    assert_same_rows(oversized_rescalings_df, rescalings_df)
    for result_df in (bars_df, oversized_bars_df):
        assert_same_rows(result_df, inputs.bars(spark, odd_dir))


def test_revision_history_shuffles_once_to_compute_and_once_to_write(
    spark, market_dir, times_shuffled
):
    assert (
        times_shuffled(lambda: QUERIES["bar_revision_history"](spark, market_dir)) < 2.5
    )


def test_revision_history_matches_reference_with_oversized_months(
    spark, odd_dir, small_tasks
):
    query_name = "bar_revision_history"
    assert_same_rows(
        QUERIES[query_name](spark, odd_dir), run_reference_query(query_name, odd_dir)
    )
