"""End-to-end CLI tests, from vendor file ingestion to the dashboard."""

import csv
import json
from pathlib import Path

import pytest

from candlemill.cli import main
from candlemill.commands import COMMANDS
from candlemill.queries.registry import all_queries
from candlemill.sources.raw_files import read_raw_files
from tests.compare import values
from tests.rows import (
    create_arrow_table,
    make_download,
    make_download_entry,
    make_notification,
    series,
    write_parquet_file,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([*args, *flags], spark)
        return capsys.readouterr().out.strip()

    return run_command


@pytest.fixture
def layers(folder, table):
    return {"raw": f"{folder}/raw", "refined": f"{folder}/refined", "table": table}


@pytest.fixture
def vendor(tmp_path):
    corrected_and_new = [
        make_download_entry("2025-01-06", 2.0),
        make_download_entry("2025-01-07", 4.0),
    ]
    downloads = [
        make_download(
            1, "A3.SA", "2025-01-07 22:00", [make_download_entry("2025-01-06", 1.0)]
        ),
        make_download(2, "A3.SA", "2025-01-08 22:00", corrected_and_new),
        make_download(
            3, "B3.SA", "2025-01-08 22:00", [make_download_entry("2025-01-06", 9.0)]
        ),
    ]
    lines = [
        json.dumps(download, default=lambda ts: ts.isoformat())
        for download in downloads
    ]
    (tmp_path / "downloads.jsonl").write_text("\n".join(lines))
    (tmp_path / "symbols.csv").write_text('ticker,company\nA3,"Alfa, S.A."\n')
    return {
        "downloads": tmp_path / "downloads.jsonl",
        "symbols": tmp_path / "symbols.csv",
    }


def read_csv_rows(folder):
    files = sorted(Path(folder).glob("*.csv"))
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_cycle_then_sql_export_and_dashboard(run, folder, vendor, layers):
    assert "|A3    |2025-01|3.0" in run("cycle", **vendor, **layers)
    refined_dir = layers["refined"]
    table = f"{layers['table']}_again"
    statement = f"SELECT sum(preco_fechamento) AS sum FROM {table}"
    assert "|6.0|" in run("sql", statement=statement, refined=refined_dir, table=table)
    export_dir = run("export", refined=refined_dir, into=folder)
    panels = read_csv_rows(
        run("dashboard", files=export_dir, ticker="A3", output=folder)
    )
    assert {
        "panel": "performance",
        "ticker": "A3",
        "label": "all",
        "value": "100.0",
    } in panels
    (card,) = read_csv_rows(
        run("dashboard", files=export_dir, view="cards", output=folder)
    )
    assert (card["last_close"], card["last_moving_average"]) == ("4.0", "3.0")
    assert (
        read_csv_rows(
            run("dashboard", files=export_dir, view="table", ticker="B", output=folder)
        )
        == []
    )
    last_day_rows = read_csv_rows(
        run("export", refined=refined_dir, into=folder, first_day="2025-01-07")
    )
    assert [row["media_movel_5d"] for row in last_day_rows] == ["3.0"]


@pytest.mark.parametrize(
    "layout", [[], ["--by-ticker"]], ids=["by day", "by day and ticker"]
)
def test_follow_processes_each_nightly_load(spark, run, folder, vendor, layers, layout):
    for run_day, expected_averages in (
        ("2025-01-07", [1.0]),
        ("2025-01-08", [2.0, 3.0]),
    ):
        run("land", *layout, **vendor, raw=layers["raw"], run_day=run_day)
        run("follow", *layout, **layers, state=f"{folder}/state")
        assert (
            values(spark.table(layers["table"]), "media_movel_5d") == expected_averages
        )
    assert "2025" not in run("drift", raw=layers["raw"], refined=layers["refined"])


def test_standard_reports_and_overview_do_not_require_raw_layer(
    run, tmp_path, vendor, layers
):
    run("cycle", **vendor, **layers)
    refined_options = {
        "refined": layers["refined"],
        "table": f"{layers['table']}_again",
    }
    stdout = run(
        "report",
        **refined_options,
        symbols=vendor["symbols"],
        ticker="A3",
        into=tmp_path / "out",
    )
    assert "Alfa, S.A." in stdout
    report_paths = {
        path.name.partition("-")[0]: path for path in (tmp_path / "out").iterdir()
    }
    assert set(report_paths) == {
        "ticker_summary",
        "monthly_comparison",
        "daily_view",
        "latest_bars",
    }
    assert [
        row["preco_fechamento"] for row in read_csv_rows(report_paths["latest_bars"])
    ] == ["4.0", "2.0"]
    overview_options = {
        "files": report_paths["daily_view"],
        "view": "overview",
        "output": tmp_path,
    }
    (card,) = read_csv_rows(
        run("dashboard", **overview_options, symbols=vendor["symbols"])
    )
    assert (card["company"], card["change_pct"], card["direction"]) == (
        "Alfa, S.A.",
        "100.0",
        "up",
    )
    with pytest.raises(SystemExit, match="needs the symbols"):
        run("dashboard", **overview_options)


def test_overwritten_file_is_reloaded_on_notification(spark, run, folder, layers):
    file_path = f"{layers['raw']}/data_particao=2025-02-03/ticker=AAA3/dados.parquet"
    for event_id, close in enumerate([1.0, 2.0, None]):
        write_parquet_file(
            file_path,
            create_arrow_table("raw_bars", series("AAA3", [close], "2025-02-03")),
        )
        notifications = create_arrow_table(
            "arrival_events", [make_notification(event_id, "2025-02-04 22:00")]
        )
        write_parquet_file(f"{folder}/events/{event_id}.parquet", notifications)
        run(
            "follow-notices",
            **layers,
            events=f"{folder}/events",
            state=f"{folder}/state",
        )
        assert values(spark.table(layers["table"]), "preco_fechamento") == [
            close
        ] * bool(close)


def test_trigger_then_drift_and_backfill(spark, run, folder, layers):
    def get_drifted_partitions():
        report_dir = run(
            "drift", raw=layers["raw"], refined=layers["refined"], output=folder
        )
        return [row["data_particao"] for row in read_csv_rows(report_dir)]

    events_path = f"{folder}/events.parquet"
    write_parquet_file(
        events_path,
        create_arrow_table(
            "arrival_events", [make_notification(1, "2025-02-04 22:00")]
        ),
    )
    write_parquet_file(
        f"{folder}/raw/a.parquet", create_arrow_table("raw_bars", series("A3", [1.0]))
    )
    assert "started" in run(
        "trigger", events=events_path, state=f"{folder}/state", **layers
    )
    late_bars = create_arrow_table("raw_bars", series("B3", [2.0], "2025-02-03"))
    write_parquet_file(f"{folder}/raw/b.parquet", late_bars)
    assert get_drifted_partitions() == ["2025-02-03"]
    run("backfill", **layers, first_day="2025-02-03", last_day="2025-02-03")
    assert get_drifted_partitions() == []
    assert values(spark.table(layers["table"]), "ticker") == ["A3", "B3"]


def test_csv_files_are_landed_merged_and_compacted(spark, run, tmp_path):
    contents = {
        "single/2025/A3.SA.csv": "Date,Close\r\n2025-01-06,1.5\r\n",
        "wide/all.csv": "Price,Close,Close\nTicker,B3.SA,C3.SA\nDate,,\n2025-01-06,2.5,\n",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(content)
    run(
        "land-csv",
        files=tmp_path / "single",
        raw=tmp_path / "text",
        rejects=tmp_path / "rejects",
    )
    run("land-wide-csv", files=tmp_path / "wide", raw=tmp_path / "typed")
    run("unite", "--sources", f"{tmp_path}/text", f"{tmp_path}/typed", into=tmp_path)
    run("compact", raw=tmp_path / "united", into=tmp_path)
    run("import-history", history=tmp_path / "compacted", raw=tmp_path / "raw")
    for layer in ("compacted", "raw"):
        df = read_raw_files(spark, f"{tmp_path}/{layer}")
        assert values(df, "ticker", "close") == [("A3", 1.5), ("B3", 2.5)]


def test_queries_are_listed_and_run_by_name(run, odd_dir):
    assert [line.split()[0] for line in run("list").splitlines()] == list(all_queries())
    assert "ZUVAQ3" in run("query", name="volume_share", tables=odd_dir)


def test_missing_directory_exits_with_one_line_error(run, folder):
    with pytest.raises(SystemExit, match="candlemill: no such folder: .*nowhere"):
        run("export", refined=f"{folder}/nowhere", into=folder)


@pytest.mark.parametrize(
    "command", [handler.__name__.replace("_", "-") for handler in COMMANDS]
)
def test_every_command_has_help_and_required_arguments(command):
    for args, exit_code in (([command, "--help"], 0), ([command], 2)):
        with pytest.raises(SystemExit) as exc_info:
            main(args)
        assert exc_info.value.code == exit_code
