"""Test vendor data ingestion and raw layer maintenance."""

from pathlib import Path

import pytest

from candlemill.operators.refine import refine
from candlemill.plans import landing, upkeep
from candlemill.schemas import SchemaError
from candlemill.sources.layers import raw_layer
from candlemill.sources.partitioned import PartitionedTable
from candlemill.sources.raw_files import read_raw_files
from tests.compare import (
    assert_same_rows,
    find_rewritten_partitions,
    list_partition_files,
    values,
)
from tests.faults import stopped_at
from tests.odd_tables import make_edge_case_raw_rows
from tests.rows import (
    parse_date,
    make_download,
    make_download_entry,
    create_input_df,
    parse_timestamp,
    create_raw_df,
    make_raw_row,
    series,
    create_symbols_df,
)

FETCHED_AT = "2025-01-08 22:00:00"


def make_csv_extract(extract_id, content, fetched_at=FETCHED_AT, symbol="A3.SA"):
    identifiers = {"file_id": extract_id, "extract_id": extract_id, "symbol": symbol}
    return {
        **identifiers,
        "fetched_at": parse_timestamp(fetched_at),
        "content": content,
    }


def test_nightly_run_upserts_only_fetched_rows_and_recovers_from_failure(spark, folder):
    landing.import_history(
        create_raw_df(spark, series("A3", [1.0, 2.0]) + series("B3", [3.0])), folder
    )
    files_before = list_partition_files(folder)
    downloads = [
        make_download(1, "A3.SA", FETCHED_AT, [make_download_entry("2025-01-06", 4.0)]),
        make_download(
            2, "A3.SA", "2025-01-09 00:00:00", [make_download_entry("2025-01-07", 5.0)]
        ),
    ]
    run_args = (
        create_input_df(spark, "downloads", downloads),
        create_symbols_df(spark, "A3"),
        parse_date("2025-01-08"),
        folder,
    )
    with stopped_at(PartitionedTable, "_write"):
        landing.land_run_day(*run_args)
    landing.land_run_day(*run_args)
    assert values(raw_layer(spark, folder).read(), "close") == [2.0, 3.0, 4.0]
    assert find_rewritten_partitions(files_before, folder) == ["2025-01-06"]


def test_downloads_without_data_are_logged_once_and_do_not_create_raw_layer(
    spark, folder
):
    bar_lists = [
        None,
        [],
        [
            make_download_entry("2025-01-08", 1.0),
            make_download_entry("2025-01-05", 1.0),
        ],
    ]
    rows = [
        make_download(download_id, "A3.SA", FETCHED_AT, bars)
        for download_id, bars in enumerate(bar_lists)
    ]
    downloads_df = create_input_df(spark, "downloads", rows)
    symbols_df = create_symbols_df(spark, "A3")
    for _ in range(2):
        landing.land_downloads(
            downloads_df,
            symbols_df,
            f"{folder}/raw",
            days=2,
            skipped_folder=f"{folder}/skipped",
        )
    assert not Path(folder, "raw").exists()
    skipped_df = spark.read.parquet(f"{folder}/skipped")
    assert values(skipped_df, "download_id", "reason") == [
        (0, "failed"),
        (1, "empty"),
        (2, "out_of_range"),
    ]


def test_extract_rejects_have_reasons_and_older_file_does_not_overwrite_rows(
    spark, folder
):
    newer_files = [
        make_csv_extract(2, "Date,Close\n2025-01-06,1\n2025-01-07\nNaT,2"),
        make_csv_extract(3, "Date,Adj Close,adj_close\n2025-01-06,3,3"),
    ]
    older_file = make_csv_extract(
        4, "Date,Close\n2025-01-06,4\n2025-01-03,5", "2025-01-07 22:00:00"
    )
    for files in (newer_files, [*newer_files, older_file], [older_file]):
        files = create_input_df(spark, "extract_files", files)
        raw_df = landing.land_extract_files(files, f"{folder}/raw", f"{folder}/rejects")
    assert values(raw_df, "data_particao", "close") == [
        ("2025-01-03", "5"),
        ("2025-01-06", "1"),
    ]
    rejects_df = spark.read.parquet(f"{folder}/rejects")
    assert values(rejects_df, "file_id", "line_no", "reason", "clashing_columns") == [
        (2, 3, "cell_count", None),
        (2, 4, "bad_date", None),
        (3, None, "clashing_columns", "adj_close"),
    ]
    refined_df = refine(read_raw_files(spark, f"{folder}/raw"))
    assert values(refined_df, "media_movel_5d") == [3.0, 5.0]


def test_wide_extracts_do_not_overwrite_newer_rows(spark, folder):
    existing_rows = [
        make_raw_row("A3", "2025-01-06", 1.0),
        make_raw_row("B3", "2025-01-06", 2.0, FETCHED_AT),
    ]
    landing.import_history(create_raw_df(spark, existing_rows), folder)
    content = "Price,Close,Close,Close\nTicker,A3.SA,B3.SA,C3.SA\n2025-01-06,7,8,9"
    extracts_df = create_input_df(
        spark, "wide_extracts", [make_csv_extract(1, content)]
    )
    raw_df = landing.land_wide_extracts(extracts_df, folder)
    assert values(raw_df, "ticker", "close") == [("A3", 1.0), ("B3", 8.0), ("C3", 9.0)]


def test_compaction_preserves_refined_output_and_unkeyed_rows(spark, folder):
    unkeyed_rows = [(None, "2025-02-03", 1.0), ("A3", "NaT", 2.0), ("A3", None, 3.0)]
    raw_df = create_raw_df(
        spark, make_edge_case_raw_rows() + [make_raw_row(*row) for row in unkeyed_rows]
    )
    for _ in range(2):
        upkeep.compact_raw(raw_df, folder)
    assert {
        len(files) for files in list_partition_files(f"{folder}/compacted").values()
    } == {1}
    assert_same_rows(
        refine(read_raw_files(spark, f"{folder}/compacted")), refine(raw_df)
    )
    assert values(spark.read.parquet(f"{folder}/unkeyed"), "close") == [1.0, 2.0, 3.0]


def test_merged_layer_can_be_refined_and_schema_error_names_source(spark, folder):
    typed_df = create_raw_df(spark, series("A3", [1.0]))
    text_df = create_input_df(
        spark, "text_bars", [make_raw_row("A3", "2025-01-07", "2", volume="5")]
    )
    upkeep.merge_schemas({"typed": typed_df, "text": text_df}, folder)
    refined_df = refine(read_raw_files(spark, f"{folder}/united"))
    assert values(refined_df, "media_movel_5d") == [1.0, 1.5]
    with pytest.raises(SchemaError, match="text: missing columns: close"):
        upkeep.merge_schemas({"typed": typed_df, "text": text_df.drop("close")}, folder)


def test_quarantine_preserves_original_text(spark, folder):
    rows = [
        make_raw_row("A3", "2025-01-06", close, volume="1")
        for close in ("12.5", "12,5")
    ]
    upkeep.cast_and_quarantine(create_input_df(spark, "text_bars", rows), folder)
    assert values(spark.read.parquet(f"{folder}/typed"), "preco_fechamento") == [12.5]
    quarantine_df = spark.read.parquet(f"{folder}/quarantine")
    assert values(quarantine_df, "close", "status") == [("12,5", "bad_close")]
