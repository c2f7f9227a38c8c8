"""Test storage layers, the catalog, CSV exports and the shared checkpoint directory."""

import os
import re
import shutil
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow as pa
import pytest

from candlemill.operators.refine import refine
from candlemill.plans.reporting import export_daily_view
from candlemill.reports import summaries
from candlemill.schemas import DAILY_VIEW_SCHEMA, SchemaError
from candlemill.session import materialize, setting, shared_folder
from candlemill.sources.catalog import publish
from candlemill.sources.export import read_daily_view
from candlemill.sources.filesystem import Folder
from candlemill.sources.layers import raw_layer, refined_layer
from candlemill.sources.partitioned import PartitionedTable
from candlemill.sources.raw_files import read_raw_files
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    find_rewritten_partitions,
    list_partition_files,
    values,
)
from tests.faults import stopped_at
from tests.rows import (
    create_arrow_table,
    parse_timestamp,
    create_raw_df,
    make_raw_row,
    series,
    write_parquet_file,
)

parametrize_layouts = pytest.mark.parametrize("by_ticker", [False, True])


def collect_closes(df):
    return values(df, "ticker", "data_particao", "close")


@parametrize_layouts
def test_overwrite_replaces_all_existing_rows(spark, tmp_path, by_ticker):
    layer = raw_layer(spark, str(tmp_path / "raw layer"), by_ticker)
    layer.overwrite(
        create_raw_df(spark, series("A3", [1.0, 2.0]) + series("b/ %3", [3.0]))
    )
    layer.overwrite(create_raw_df(spark, series("A3", [4.0])))
    assert collect_closes(layer.read()) == [("A3", "2025-01-06", 4.0)]


def test_upsert_lists_partitions_at_most_twice(spark, folder):
    layer = raw_layer(spark, folder)
    layer.overwrite(create_raw_df(spark, series("A3", [1.0])))
    original_method = PartitionedTable.partitions
    with patch.object(
        PartitionedTable, "partitions", autospec=True, side_effect=original_method
    ) as partitions_spy:
        layer.upsert(create_raw_df(spark, series("A3", [2.0, 3.0])))
    assert partitions_spy.call_count <= 2
    assert values(layer.read(), "close") == [2.0, 3.0]


@parametrize_layouts
def test_upsert_rewrites_only_affected_partitions(spark, folder, by_ticker):
    layer = raw_layer(spark, folder, by_ticker)
    layer.overwrite(
        create_raw_df(spark, series("A3", [1.0, 2.0]) + series("007", [3.0]))
    )
    files_before = list_partition_files(folder)
    layer.upsert(create_raw_df(spark, series("A3", [4.0])))
    assert find_rewritten_partitions(files_before, folder) == ["2025-01-06"]
    assert collect_closes(layer.read()) == [
        ("007", "2025-01-06", 3.0),
        ("A3", "2025-01-06", 4.0),
        ("A3", "2025-01-07", 2.0),
    ]


def test_overwrite_preserves_files_outside_partitions(spark, tmp_path):
    layer = raw_layer(spark, str(tmp_path))
    write_parquet_file(
        tmp_path / "by_hand.parquet",
        create_arrow_table("raw_bars", series("B3", [9.0])),
    )
    for close in (1.0, 2.0):
        layer.overwrite(create_raw_df(spark, series("A3", [close])))
    assert values(read_raw_files(spark, layer.path), "close") == [2.0, 9.0]


def test_write_rejects_mismatched_schema_or_partitioning(spark, folder):
    raw = create_raw_df(spark, series("A3", [1.0]))
    raw_layer(spark, folder).overwrite(raw)
    files_before = list_partition_files(folder)
    with pytest.raises(SchemaError, match="holds another table"):
        refined_layer(spark, folder).overwrite(refine(raw))
    with pytest.raises(SchemaError, match="not partitioned by data_particao, ticker"):
        raw_layer(spark, folder, by_ticker=True).upsert(raw)
    assert list_partition_files(folder) == files_before


def test_only_large_partitions_are_split_into_multiple_files(spark, folder):
    rows = [make_raw_row(f"T{i}", "2025-01-06", float(i)) for i in range(20_000)]
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"):
        repartitioned = create_raw_df(
            spark, rows + series("A3", [1.0] * 2)
        ).repartition(8)
        raw_layer(spark, folder).overwrite(repartitioned)
    files = list_partition_files(folder)
    assert len(files["2025-01-06"]) > 2 and len(files["2025-01-07"]) == 1


@pytest.mark.parametrize(
    "by_ticker, unswapped",
    [(False, "data_particao=2025-01-06"), (True, "data_particao=2025-01-06/ticker=B3")],
)
def test_upsert_recovers_from_interrupted_partition_swap(
    spark, folder, by_ticker, unswapped
):
    layer = raw_layer(spark, folder, by_ticker)
    layer.overwrite(create_raw_df(spark, series("A3", [1.0]) + series("B3", [2.0])))
    with stopped_at(Folder, "write_text", call=2):
        layer.upsert(create_raw_df(spark, series("A3", [3.0])))
    # Simulate the worst-case crash: the old partition is deleted and the new one is still staged.
    job_id = re.search(
        r"part-\d+-([-\w]+)", next(Path(folder, unswapped).glob("*.parquet")).name
    )[1]
    staging_dir = Path(folder, f".spark-staging-{job_id}")
    os.renames(Path(folder, unswapped), staging_dir / unswapped)
    (staging_dir / "_SUCCESS").touch()
    with pytest.raises(RuntimeError, match="unfinished"):
        read_raw_files(spark, folder)
    layer.upsert(create_raw_df(spark, series("C3", [4.0])))
    recovered = read_raw_files(spark, folder)
    assert values(recovered, "ticker", "close") == [
        ("A3", 3.0),
        ("B3", 2.0),
        ("C3", 4.0),
    ]


def test_partition_lost_in_failed_swap_blocks_upserts_until_rebuilt(spark, folder):
    layer = raw_layer(spark, folder)
    raw = create_raw_df(spark, series("A3", [1.0]))
    layer.overwrite(raw)
    with stopped_at(PartitionedTable, "_write"):
        layer.upsert(raw)
    shutil.rmtree(Path(folder, "data_particao=2025-01-06"))
    with pytest.raises(RuntimeError, match="lost.*2025-01-06"):
        layer.upsert(raw)
    layer.overwrite(raw, ["2025-01-06"])
    layer.upsert(raw)
    assert collect_closes(layer.read()) == [("A3", "2025-01-06", 1.0)]


def test_reads_raw_files_recursively_and_allows_extra_columns(spark, tmp_path):
    def make_table(ticker):
        return create_arrow_table("raw_bars", series(ticker, [1.0]))

    capitalized = make_table("B3").rename_columns(
        [name.title() for name in make_table("B3").column_names]
    )
    write_parquet_file(
        tmp_path / "top.parquet",
        make_table("A3").append_column("dividends", pa.array([0.5])),
    )
    write_parquet_file(tmp_path / "2025" / "01" / "by_hand.parquet", capitalized)
    partitioned_path = (
        tmp_path / "data_particao=2025-01-06" / "ticker=C%2F3 +" / "part.parquet"
    )
    write_parquet_file(
        partitioned_path,
        make_table("ignored").drop_columns(["ticker", "data_particao"]),
    )
    result = read_raw_files(spark, str(tmp_path))
    assert values(result, "ticker", "close") == [
        ("A3", 1.0),
        ("B3", 1.0),
        ("C/3 +", 1.0),
    ]


def test_refines_raw_files_with_mixed_column_types(spark, tmp_path):
    standard, float_volume, timestamp_date = (
        create_arrow_table("raw_bars", [row]) for row in series("A3", [1, 2, 6])
    )
    volume_index = standard.column_names.index("volume")
    write_parquet_file(tmp_path / "plain.parquet", standard)
    write_parquet_file(
        tmp_path / "a b%" / "x.parquet",
        float_volume.set_column(volume_index, "volume", [[7.9]]),
    )
    write_parquet_file(
        tmp_path / "timed.parquet",
        timestamp_date.set_column(0, "date", [[parse_timestamp("2025-01-08")]]),
    )
    refined = refine(read_raw_files(spark, str(tmp_path)))
    assert values(refined, "media_movel_5d", "volume_negociado") == [
        (1, 100),
        (1.5, 7),
        (3, 100),
    ]


def test_raw_files_with_same_schema_use_single_scan(spark, folder):
    raw_layer(spark, folder, True).overwrite(
        create_raw_df(spark, series("A3", [1.0, None]))
    )
    plan = get_physical_plan(read_raw_files(spark, folder))
    assert plan.count("FileScan") == 1 and "(1 paths)" in plan


@pytest.mark.parametrize("column", ["close", "ticker"])
def test_missing_column_error_includes_file_name(spark, tmp_path, column):
    arrow_table = create_arrow_table("raw_bars", series("A3", [1.0]))
    write_parquet_file(tmp_path / "whole.parquet", arrow_table)
    write_parquet_file(
        tmp_path / "2025" / "lacking.parquet", arrow_table.drop_columns(column)
    )
    with pytest.raises(
        SchemaError, match=f"lacking.parquet: missing columns: {column}"
    ):
        read_raw_files(spark, str(tmp_path))


def test_rejects_empty_ticker_as_partition_value(spark, folder):
    with pytest.raises(Exception, match="an empty ticker cannot have a folder"):
        raw_layer(spark, folder, by_ticker=True).overwrite(
            create_raw_df(spark, series("", [1.0]))
        )


def test_preserves_date_of_pandas_nanosecond_timestamps(spark, tmp_path):
    dates = pa.array([parse_timestamp("2025-01-06")], pa.timestamp("ns"))
    arrow_table = create_arrow_table("raw_bars", series("A3", [1.0])).set_column(
        0, "date", dates
    )
    write_parquet_file(tmp_path / "part.parquet", arrow_table)
    assert values(refine(read_raw_files(spark, str(tmp_path))), "data_particao") == [
        "2025-01-06"
    ]


def test_raw_file_with_ambiguous_columns_raises_schema_error(spark, tmp_path):
    arrow_table = create_arrow_table("raw_bars", series("A3", [1.0])).append_column(
        "Close", pa.array([2.0])
    )
    write_parquet_file(tmp_path / "clash.parquet", arrow_table)
    with pytest.raises(SchemaError, match="(?i)clashing columns.*close"):
        read_raw_files(spark, str(tmp_path))


@parametrize_layouts
def test_publish_adds_new_partitions_and_keeps_existing_ones(
    spark, folder, table, by_ticker
):
    layer = refined_layer(spark, folder, by_ticker)
    layer.upsert(refine(create_raw_df(spark, series("A3", [1.0]))))
    publish(layer, table)
    layer.upsert(refine(create_raw_df(spark, series("A3", [2.0], "2025-02-03"))))
    assert values(spark.table(table), "data_particao") == ["2025-01-06"]
    publish(layer, table)
    assert values(publish(layer, table), "data_particao") == [
        "2025-01-06",
        "2025-02-03",
    ]


def test_publish_rejects_invalid_locations_and_table_names(spark, folder, table):
    with pytest.raises(FileNotFoundError):
        publish(refined_layer(spark, f"{folder}/one"), table)
    Path(folder, "one").mkdir()
    publish(refined_layer(spark, f"{folder}/one"), table)
    with pytest.raises(ValueError, match="already exists"):
        publish(refined_layer(spark, folder), table)
    with pytest.raises(ValueError, match="not a table name"):
        publish(refined_layer(spark, folder), "a; DROP TABLE b")


def test_standard_reports_run_as_sql_on_catalog_table(spark, folder, table):
    layer = refined_layer(spark, folder)
    rows = [
        make_raw_row("A3", "2025-01-31", 11.0, open=10),
        make_raw_row("B3", "2025-02-03", 6.0, open=5),
    ]
    layer.overwrite(refine(create_raw_df(spark, rows)))
    publish(layer, table)

    def run_sql(statement):
        return [
            tuple(row) for row in spark.sql(statement.format(refined=table)).collect()
        ]

    assert run_sql(summaries.TICKER_SUMMARY_SQL) == [
        ("B3", 20.0, 6.0, 6.0),
        ("A3", 10.0, 11.0, 11.0),
    ]
    assert run_sql(summaries.MONTHLY_COMPARISON_SQL) == [
        ("A3", "2025-01", 11.0, 11.0, 11.0, 100, 1),
        ("B3", "2025-02", 6.0, 6.0, 6.0, 100, 1),
    ]


def test_export_is_sorted_and_quoted_and_preserves_previous_exports(spark, folder):
    refined = refine(
        create_raw_df(spark, series("B3", [3.0]) + series("A3", [1.0, 2.0])[::-1])
    )
    first_path = export_daily_view(refined, folder)
    second_path = export_daily_view(refined, folder)
    assert first_path != second_path
    lines_per_file = [
        file.read_text().splitlines() for file in sorted(Path(first_path).glob("*.csv"))
    ]
    assert {lines[0] for lines in lines_per_file} == {
        ",".join(f'"{name}"' for name in DAILY_VIEW_SCHEMA.names)
    }
    assert [line[:23] for lines in lines_per_file for line in lines[1:]] == [
        '"A3","2025-01-06","1.0"',
        '"A3","2025-01-07","2.0"',
        '"B3","2025-01-06","3.0"',
    ]


def test_export_round_trip_is_lossless(spark, folder):
    tickers = [" padded ", 'A,"B"', "back\\slash\\", "two\nlines", "", "#3", "null"]
    rows = [
        make_raw_row(ticker, "2025-02-03", 1 / 3e7, open=None, volume=2**62)
        for ticker in tickers
    ]
    refined = refine(create_raw_df(spark, rows))
    read_back = read_daily_view(spark, export_daily_view(refined, folder))
    assert values(read_back) == values(summaries.daily_view(refined))


def test_edited_export_columns_are_resolved_by_header(spark, tmp_path):
    columns = DAILY_VIEW_SCHEMA.names[::-1]
    valid_row = dict.fromkeys(columns, "1") | {
        "data_pregao": "2025-02-03",
        "preco_abertura": "n/d",
    }
    missing_date_row = valid_row | {"data_pregao": ""}
    lines = [columns, [], valid_row.values(), [], missing_date_row.values()]
    (tmp_path / "view.csv").write_text("\n".join(map(",".join, lines)))
    view = read_daily_view(spark, str(tmp_path))
    assert values(view, "preco_abertura", "preco_fechamento", "volume_total_mes") == [
        (None, 1, 1)
    ]


def test_materialize_uses_configured_checkpoint_dir(spark):
    raw = create_raw_df(spark, series("A3", [1.0]))
    assert_same_rows(materialize(raw), raw)
    assert spark.conf.get("spark.checkpoint.dir") in shared_folder(spark)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
