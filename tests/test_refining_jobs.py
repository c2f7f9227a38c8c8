"""Test that full rebuilds, backfills and incremental merges produce the same refined table."""

import random
import re
from pathlib import Path

import pytest

from candlemill.operators import joins
from candlemill.operators.refine import refine
from candlemill.plans import landing, refining
from candlemill.plans.merging import merge_raw_rows
from candlemill.session import materialize, setting
from candlemill.sources import versions
from candlemill.sources.layers import refined_layer
from candlemill.sources.partitioned import PartitionedTable
from candlemill.sources.raw_files import RawFiles
from candlemill.streaming.bars import RefinedRefresh
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    find_rewritten_partitions,
    list_partition_files,
    values,
)
from tests.faults import stopped_at
from tests.odd_tables import make_edge_case_raw_rows
from tests.rows import (
    create_arrow_table,
    parse_date,
    make_download,
    make_download_entry,
    create_input_df,
    create_raw_df,
    make_raw_row,
    series,
    create_symbols_df,
    list_weekdays,
    write_parquet_file,
)

LATER_FETCHED_AT = "2025-03-02 22:00:00"


class IncrementalMergeHarness:
    """Merge batches into a refined layer, tracking all raw rows to compare with a full rebuild."""

    def __init__(self, spark, folder, by_ticker=False):
        self.spark = spark
        self.versions = versions.VersionStore(spark, f"{folder}/versions")
        self.layer = refined_layer(spark, f"{folder}/refined", by_ticker)
        self.rows = []

    def merge(self, rows, history=None):
        self.rows += rows
        return merge_raw_rows(
            create_raw_df(self.spark, rows), self.versions, self.layer, history
        )

    def assert_equals_rebuild(self):
        assert values(self.layer.read()) == values(
            refine(create_raw_df(self.spark, self.rows))
        )


def create_raw_files(spark, folder, rows):
    write_parquet_file(
        f"{folder}/raw/rows.parquet", create_arrow_table("raw_bars", rows)
    )
    return RawFiles(spark, f"{folder}/raw")


def test_full_rebuild_overwrites_existing_rows(spark, folder, table):
    for closes in ([1.0, 2.0, 3.0], [4.0, None]):
        write_parquet_file(
            f"{folder}/raw/part.parquet",
            create_arrow_table("raw_bars", series("A3", closes)),
        )
        refining.refine_all(spark, f"{folder}/raw", f"{folder}/refined", table)
        published_closes = values(spark.table(table), "preco_fechamento")
        assert published_closes == [close for close in closes if close]


@pytest.mark.parametrize(
    "stop",
    [
        (PartitionedTable, "_write", 1),
        (PartitionedTable, "_write", 2),
        (refining, "publish"),
    ],
    ids=["landing", "refining", "publishing"],
)
def test_daily_cycle_can_be_rerun_after_failure(spark, folder, table, stop):
    landing.import_history(
        create_raw_df(spark, series("A3", [1.0, 2.0])), f"{folder}/raw"
    )
    entries = [
        make_download_entry("2025-01-07", 3.0),
        make_download_entry("2025-01-08", 5.0),
    ]
    downloads_df = create_input_df(
        spark, "downloads", [make_download(1, "A3.SA", "2025-01-09 22:00", entries)]
    )
    cycle_args = (
        downloads_df,
        create_symbols_df(spark, "A3"),
        f"{folder}/raw",
        f"{folder}/refined",
        table,
    )
    with stopped_at(*stop):
        refining.run_daily_cycle(*cycle_args)
    assert values(refining.run_daily_cycle(*cycle_args)) == [
        ("A3", "2025-01", 3, 5, 1, 300, 3, 3)
    ]


def test_backfill_overwrites_only_partitions_in_date_range(spark, folder):
    layer = refined_layer(spark, folder)
    stale_rows = make_edge_case_raw_rows(seed=1) + [
        make_raw_row("GONE3", "2025-02-01", 1.0)
    ]
    layer.overwrite(refine(create_raw_df(spark, stale_rows)))
    files_before = list_partition_files(folder)
    raw_source = create_raw_files(spark, folder, make_edge_case_raw_rows())
    start_date = parse_date("2025-01-30")
    end_date = parse_date("2025-02-03")
    backfilled_df = refining.backfill(raw_source, start_date, end_date, folder)
    expected_df = refine(raw_source.read())
    assert_same_rows(
        backfilled_df,
        expected_df.where(expected_df.data_pregao.between(start_date, end_date)),
    )
    assert find_rewritten_partitions(files_before, folder) == [
        "2025-01-30",
        "2025-01-31",
        "2025-02-01",
        "2025-02-03",
    ]
    with pytest.raises(ValueError, match="before it starts"):
        refining.backfill(raw_source, end_date, start_date, folder)


def test_backfill_extends_lookback_without_reading_unneeded_partitions(spark, tmp_path):
    rows_with_gap = series("A3", [1.0, 2.0, 3.0], "2024-11-04") + series(
        "A3", [10.0], "2025-02-20"
    )
    landing.import_history(create_raw_df(spark, rows_with_gap), f"{tmp_path}/raw")
    manual_upload = create_arrow_table("raw_bars", series("A3", [4.0], "2024-11-07"))
    write_parquet_file(
        tmp_path / "raw" / "by_hand" / "2024" / "rows.parquet", manual_upload
    )
    for date in list_weekdays("2024-01-02", 320):
        Path(tmp_path, "raw", f"data_particao={date}").mkdir(exist_ok=True)
    for date in ("2024-01-02", "2025-03-03"):
        # Deliberately corrupt file: the job fails if it reads this partition.
        Path(tmp_path, "raw", f"data_particao={date}", "broken.parquet").write_text(
            "no Parquet"
        )
    raw_source = RawFiles(spark, f"{tmp_path}/raw")
    target_date = parse_date("2025-02-20")
    backfilled_df = refining.backfill(
        raw_source, target_date, target_date, f"{tmp_path}/refined"
    )
    assert values(backfilled_df, "media_movel_5d") == [4.0]


def test_backfill_without_broadcast_deduplicates_raw_rows_in_first_shuffle(
    spark, folder, monkeypatch
):
    plans = []
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(
        refining,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    raw_source = create_raw_files(
        spark, folder, series("A3", [1.0], "2024-01-02") + series("A3", [3.0])
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        backfilled_df = refining.backfill(
            raw_source, parse_date("2025-01-06"), parse_date("2025-01-06"), folder
        )
    assert values(backfilled_df, "media_movel_5d") == [2.0]
    assert len(plans) == 2 and "SortMergeJoin" in plans[1]
    for plan in plans:
        shuffle_keys = re.findall(
            r"Exchange hashpartitioning\((.*?)\)", plan.partition("FileScan")[0]
        )
        assert "data_pregao" in shuffle_keys[-1]


def test_merge_into_rebuilt_table_requires_raw_history(spark, folder, table):
    harness = IncrementalMergeHarness(spark, folder)
    harness.rows = series("A3", [1.0] * 5)
    history = create_raw_files(spark, folder, harness.rows)
    refining.refine_all(spark, history.path, harness.layer.path, table)
    files_before = list_partition_files(harness.layer.path)
    new_rows = series("A3", [7.0], "2025-01-13")
    stream = RefinedRefresh(spark, f"{folder}/job", harness.layer.path, table)
    for merge_batch in (
        harness.merge,
        lambda rows: stream.apply(create_raw_df(spark, rows)),
    ):
        with pytest.raises(ValueError, match="not empty"):
            merge_batch(new_rows)
    assert (
        list_partition_files(harness.layer.path) == files_before
        and not harness.versions.months()
    )
    stale_rows = [make_raw_row("A3", "2025-01-06", 9.0, "2025-01-07 22:00:00")]
    harness.merge(new_rows + stale_rows, history)
    harness.assert_equals_rebuild()


def test_merge_never_deletes_bars_that_another_job_added(spark, folder):
    harness = IncrementalMergeHarness(spark, folder)
    harness.merge(series("A3", [1.0]))
    harness.layer.overwrite(refine(create_raw_df(spark, series("A3", [1.0, 2.0]))))
    with pytest.raises(ValueError, match="another job has added bars"):
        harness.merge(series("A3", [3.0], "2025-01-08"))
    assert values(harness.layer.read(), "preco_fechamento") == [1.0, 2.0]


def test_version_store_appends_until_compaction_threshold(spark, folder, monkeypatch):
    monkeypatch.setattr(versions, "COMPACT_AFTER", 3)
    store = versions.VersionStore(spark, folder)
    store.absorb(create_raw_df(spark, series("A3", [1.0, 2.0]) + series("B3", [3.0])))
    initial_files = list_partition_files(folder)["2025-01"]
    store.absorb(
        create_raw_df(
            spark, [make_raw_row("A3", "2025-01-06", 4.0, LATER_FETCHED_AT)] * 2
        )
    )
    assert (
        initial_files < list_partition_files(folder)["2025-01"]
        and store.table.read().count() == 4
    )
    assert values(store.bars(), "close") == [2.0, 3.0, 4.0]
    store.absorb(
        create_raw_df(spark, [make_raw_row("B3", "2025-01-06", None, LATER_FETCHED_AT)])
    )
    assert values(store.table.read(), "close") == [2.0, 4.0, None]


@pytest.mark.parametrize(
    "in_order", [True, False], ids=["by download time", "at random"]
)
def test_incremental_merge_matches_full_rebuild_for_any_batching(
    spark, folder, in_order
):
    rows = make_edge_case_raw_rows(seed=2)
    if in_order:
        rows.sort(key=lambda row: row["data_extracao"])
    batch_boundaries = [
        0,
        *sorted(random.Random(0).sample(range(len(rows)), 2)),
        len(rows) - 2,
        len(rows),
    ]
    harness = IncrementalMergeHarness(spark, folder)
    for start, end in zip(batch_boundaries, batch_boundaries[1:]):
        harness.merge(rows[start:end])
    harness.assert_equals_rebuild()


def test_correction_updates_only_its_month_and_next_four_bars(spark, folder):
    harness = IncrementalMergeHarness(spark, folder)
    harness.merge(
        series("A3", [1.0] * 2, "2024-06-03") + series("A3", [1.0] * 8, "2025-01-30")
    )
    files_before = list_partition_files(harness.layer.path)
    correction = [make_raw_row("A3", "2025-01-31", 6.0, LATER_FETCHED_AT)]
    affected_dates = [
        "2025-01-30",
        "2025-01-31",
        "2025-02-03",
        "2025-02-04",
        "2025-02-05",
        "2025-02-06",
    ]
    changes_df = harness.merge(correction)
    assert values(changes_df, "data_particao", "action") == [
        (date, "update") for date in affected_dates
    ]
    assert find_rewritten_partitions(files_before, harness.layer.path) == affected_dates
    harness.assert_equals_rebuild()

    files_before = list_partition_files(harness.layer.path)
    assert harness.merge(correction).isEmpty()
    assert harness.merge([]).isEmpty()
    assert find_rewritten_partitions(files_before, harness.layer.path) == []


@pytest.mark.parametrize("by_ticker", [False, True])
def test_deleting_only_bar_in_partition_is_not_undone_by_stale_version(
    spark, folder, by_ticker
):
    harness = IncrementalMergeHarness(spark, folder, by_ticker)
    harness.merge(series("A3", [1.0, 3.0]))
    changes_df = harness.merge(
        [make_raw_row("A3", "2025-01-07", None, LATER_FETCHED_AT)]
    )
    assert values(changes_df, "preco_fechamento", "action") == [
        (1.0, "update"),
        (3.0, "delete"),
    ]
    harness.merge([make_raw_row("A3", "2025-01-07", 9.0, "2025-01-08 22:00:00")])
    harness.assert_equals_rebuild()


@pytest.mark.parametrize("write", [1, 2], ids=["versions", "refined"])
def test_merge_can_be_rerun_after_failure(spark, folder, write):
    harness = IncrementalMergeHarness(spark, folder)
    harness.merge(series("A3", [1.0, 3.0]) + series("B3", [5.0]))
    correction = [make_raw_row("A3", "2025-01-06", 2.0, LATER_FETCHED_AT)]
    with stopped_at(PartitionedTable, "_write", write):
        harness.merge(correction)
    harness.merge(correction)
    harness.assert_equals_rebuild()


def test_drift_counts_each_kind_of_difference(spark):
    stored_df = refine(create_raw_df(spark, series("A3", [1.0]) + series("B3", [1.0])))
    raw_df = create_raw_df(
        spark, series("B3", [2.0]) + series("C3", [1.0]) + series("D3", [1.0])
    )
    assert values(refining.drift(raw_df, stored_df)) == [("2025-01-06", 2, 1, 1)]
    assert refining.drift(raw_df, refine(raw_df)).isEmpty()
