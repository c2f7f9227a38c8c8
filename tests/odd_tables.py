"""Small synthetic input tables covering edge cases and malformed data."""

import datetime as dt
import json
import math
import random
from pathlib import Path

import pyarrow as pa

from candlemill.schemas import INPUT_SCHEMAS, VALUE_COLUMNS
from tests.rows import (
    create_arrow_table,
    make_download,
    make_download_entry,
    make_event,
    parse_timestamp,
    make_notification,
    make_raw_row,
    make_s3_record,
    series,
    list_weekdays,
    write_parquet_file,
)

TICKERS = [
    "ZUVAQ3",
    "KELMU4",
    "kelmu4.sa",
    "KELMU4 ",
    'A,"B"',
    "AÇÃO3",
    "",
    "a/b=c%20+",
]

LEGACY_SCHEMA = pa.schema(
    [
        ("date", pa.int64()),
        *[
            (name, pa.float32())
            for name in ("open", "high", "low", "close", "adj_close")
        ],
        ("volume", pa.float64()),
        ("ticker", pa.string()),
        ("data_extracao", pa.timestamp("us")),
    ]
)

EDGE_CASE_DATES = [
    None,
    "",
    "NaT",
    "2025-02-30",
    "03/02/2025",
    "2025-2-3",
    "2025-02-3 ",
    "0000-01-01",
]
EDGE_CASE_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -4.25, 2500.0]
EDGE_CASE_CELLS = [
    None,
    "",
    " 7 ",
    "+7.5",
    "-.5",
    "7.",
    "1e2",
    "1e999",
    "nan",
    "inf",
    "12,5",
    "R$ 1",
]
EDGE_CASE_CELLS += ["12*", "1d", "0x10", "\t7", "100.0", "9223372036854775808", "-0"]


def make_edge_case_raw_rows(seed: int = 0, tickers: list[str] = TICKERS) -> list[dict]:
    """Generate bars around month ends and long gaps, with late, corrected and withdrawn versions."""
    rng = random.Random(seed)
    days = (
        list_weekdays("2024-02-05", 4)
        + list_weekdays("2024-05-29", 12)
        + list_weekdays("2024-09-18", 5)
    )
    days += list_weekdays("2024-12-27", 4) + list_weekdays("2025-01-29", 17)
    rows = []
    for index, ticker in enumerate(tickers):
        for date in days:
            if rng.random() < (0.7 if index % 3 == 2 else 0.05):
                continue
            for offset_hours in rng.sample(
                [-3, 26, 46, 47, 48, 49, 300, 9000], rng.randint(1, 4)
            ):
                fetched_at = str(
                    parse_timestamp(date) + dt.timedelta(hours=offset_hours)
                )
                prices = {
                    name: rng.randint(1000, 1040) / 100 for name in VALUE_COLUMNS[:4]
                }
                for name in prices:
                    if rng.random() < 0.1:
                        prices[name] = rng.choice(EDGE_CASE_PRICES)
                volume = rng.choice([None, 0, -5, 5 * 10**9, *[100, 200, 300] * 5])
                raw_date = date + rng.choice(["", "", " 00:00:00", " 00:00:00-03:00"])
                rows.append(
                    make_raw_row(
                        ticker, raw_date, fetched=fetched_at, volume=volume, **prices
                    )
                )
                if rng.random() < 0.05:
                    rows.append(
                        make_raw_row(ticker, f"{date} 17:00:00", 10.5, fetched_at)
                    )
    rows += rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def write_edge_case_tables(output_dir: Path) -> None:
    tables = {
        "raw_bars": _make_raw_bars(),
        "text_bars": _make_text_bars(),
        "downloads": _make_downloads(),
        "extract_files": _make_extract_files(),
        "wide_extracts": _make_wide_extracts(),
        "arrival_events": _make_arrival_events(),
    }
    for name, rows in tables.items():
        write_parquet_file(
            output_dir / f"{name}.parquet", create_arrow_table(name, rows + rows[:3])
        )
    companies = {
        "ZUVAQ3": "Zuva, S.A.",
        "KELMU4": "Zuva, S.A.",
        "AÇÃO3": None,
        "NONE3": "Idle",
    }
    symbols = [
        {"ticker": ticker, "company": company} for ticker, company in companies.items()
    ]
    write_parquet_file(
        output_dir / "symbols.parquet", create_arrow_table("symbols", symbols)
    )
    write_parquet_file(
        output_dir / "legacy_bars.parquet",
        pa.Table.from_pylist(_make_legacy_bars(), LEGACY_SCHEMA),
    )


def write_empty_tables(output_dir: Path) -> None:
    for name in INPUT_SCHEMAS:
        write_parquet_file(output_dir / f"{name}.parquet", create_arrow_table(name, []))
    write_parquet_file(output_dir / "legacy_bars.parquet", LEGACY_SCHEMA.empty_table())


def _make_raw_bars() -> list[dict]:
    return [
        *make_edge_case_raw_rows(),
        *_make_frequently_updated_rows(),
        *[make_raw_row("ZUVAQ3", date, 1.0) for date in EDGE_CASE_DATES],
        *series("FLAT3", [5.0] * 22, "2025-01-22"),
        make_raw_row(None, "2025-02-03", 1.0),
        make_raw_row(
            "ONCE3", "2025-02-03", 0.0, open=None, high=None, low=None, volume=None
        ),
        make_raw_row("GONE3", "2025-02-22", None),
        make_raw_row("SOLO3", "2025-02-01", 3.0, "2025-02-02 22:00:00"),
        make_raw_row("SOLO3", "2025-02-01", None, "2025-02-12 22:00:00"),
        make_raw_row("TIME3", "2025-02-03", 1.0, "yesterday"),
        make_raw_row("TIME3", "2025-02-04", 2.0, ""),
        make_raw_row("TIME3", "2025-02-05", 3.0, "2025-02-30 22:00:00"),
        make_raw_row(
            "TIME3", "2025-02-06", 4.0, "2025-02-07T22:00:00", data_particao=None
        ),
        make_raw_row("TIME3", "2025-02-07", 5.0, "2025-03-09 02:30:00"),
        make_raw_row("TIME3", "2025-02-10", 6.0, "2025-02-11 23:30:00"),
        make_raw_row("TIME3", "2025-02-10", 6.0, "2025-02-11 23:29:59"),
    ]


def _make_frequently_updated_rows() -> list[dict]:
    """Generate bars with staggered first arrivals whose prices change and revert many times a day."""
    rng = random.Random(0)
    fetch_times = [
        str(parse_timestamp("2025-02-13") + dt.timedelta(hours=2 * step))
        for step in range(48)
    ]
    return [
        make_raw_row(
            "FLIP3", date, rng.choice([1.0, 1.0, 1.0, 2.0, 4.0, None]), fetched_at
        )
        for date in list_weekdays("2025-02-03", 8)
        for fetched_at in fetch_times[rng.randrange(30) :]
        if rng.random() < 0.7
    ]


def _make_text_bars() -> list[dict]:
    rows = [
        make_raw_row("TEXT3", date, cell, volume=cell)
        for date, cell in zip(
            list_weekdays("2025-01-06", len(EDGE_CASE_CELLS)), EDGE_CASE_CELLS
        )
    ]
    rows += [make_raw_row("TEXT3", date, "1", volume="1") for date in EDGE_CASE_DATES]
    return rows + [
        make_raw_row(ticker, "2025-02-03", "9", volume="9")
        for ticker in (None, "ONCE3", "TIE3")
    ]


def _make_legacy_bars() -> list[dict]:
    def make_row(ticker, epoch_nanos, close, volume):
        fetched_at = parse_timestamp("2025-03-01 22:00:00.900")
        base_row = make_raw_row(
            ticker, None, close, fetched_at, volume=volume, adj_close=close
        )
        return base_row | {"date": epoch_nanos}

    nanos_per_day = 86_400 * 10**9
    feb_3_nanos = 20_122 * nanos_per_day
    volumes = [math.nan, math.inf, 12.7, -12.7, 2.0**63, -(2.0**63), 1.8e19, None]
    return [
        *[
            make_row("OLD3", (19_700 + offset) * nanos_per_day, close, volume)
            for offset, (close, volume) in enumerate(zip(EDGE_CASE_PRICES, volumes))
        ],
        make_row("OLD3", feb_3_nanos + 1, 0.1, 1.0),
        make_row("OLD3", feb_3_nanos + 2, 0.2, 1.0),
        make_row("OLD3", -1000, 0.3, 1.0),
        make_row("OLD3", None, 0.4, 1.0),
        make_row(None, feb_3_nanos, 0.5, 1.0),
        make_row("TIE3", feb_3_nanos, 0.6, 1.0),
    ]


def _make_downloads() -> list[dict]:
    boundary_dates = [
        "2025-01-29 23:59:59",
        "2025-01-30",
        "2025-02-28 23:59:59.5",
        "2025-03-01",
        None,
    ]
    same_day_entries = [
        make_download_entry("2025-02-03 17:00:00", 1.0),
        make_download_entry("2025-02-03 00:00:00.25", math.nan),
    ]
    requests = [
        (
            "ZUVAQ3.SA",
            "2025-03-01 22:00:00.75",
            [*[make_download_entry(date, 7.0) for date in boundary_dates], None],
        ),
        (
            "ZUVAQ3.SA.SA",
            "2025-03-01 22:00:00.75",
            [make_download_entry("2025-01-30", 8.0, high=math.inf)],
        ),
        ("ZUVAQ3", "2025-03-01 22:00:00.25", [make_download_entry("2025-01-30", 9.0)]),
        ("KELMU4.SA", "2025-03-01 00:00:00", same_day_entries),
        (
            "KELMU4.SA",
            "2025-03-09 02:30:00",
            [
                make_download_entry("2025-02-10", 2.0),
                make_download_entry("2025-03-07", 3.0),
            ],
        ),
        ("KELMU4.SA", "2025-03-09 23:00:00", None),
        ("AÇÃO3.SA", "2025-03-01 22:00:00", None),
        ("AÇÃO3.SA", "2025-03-09 22:00:00", []),
        ("kelmu4.sa", "2025-03-02 22:00:00", same_day_entries),
        (None, "2025-03-02 22:00:00", same_day_entries),
    ]
    return [
        make_download(download_id, *request)
        for download_id, request in enumerate(requests)
    ]


def _make_extract_files() -> list[dict]:
    contents = [
        "Date,Open,Close,Adj Close\r\n2025-02-03, 1 ,,n/d\r\n\r\n2025-02-04,1,2\r\nNaT,1,2,3\r\n",
        "\nCLOSE,Lot Size,DATE\n5,1,2025-02-04 10:00\n6,1,2025-02-04\n"
        "7,1,2025-02-05,9\n8,1,2025-02-06\r",
        "Date,Close,close\n2025-02-07,1,2",
        "Date,Adj Close,adj_close\n2025-02-07,1,2",
        "Dia,Close\n2025-02-07,1",
        "Date\n2025-02-10\nDate\n2025-02-30",
        "too many requests",
        "",
        None,
    ]
    symbols = ["ZUVAQ3.SA"] * len(contents) + [None, "zuvaq3.sa"]
    fetched_at = parse_timestamp("2025-03-09 02:30:00.5")
    return [
        {
            "file_id": file_id,
            "symbol": symbol,
            "fetched_at": fetched_at,
            "content": content,
        }
        for file_id, (symbol, content) in enumerate(
            zip(symbols, contents + contents[:2])
        )
    ]


def _make_wide_extracts() -> list[dict]:
    contents = [
        "Price,Close,CLOSE,close,Volume,Extra\r\nTicker,A.SA,B.SA,A,A.SA,C.SA\r\nDate,,,,,\r\n\r\n"
        "2025-02-03,1.5,,9,10,1\r\n2025-02-03,n/d, 2e1 ,9,1.5,1\r\n2025-02-04,1,2\r\nNaT,1,2,3,4,5",
        "Close,Close,Open\nA,A,\n2025-02-03 10:00,3,4\n",
        "Price,Close\nTicker,A,B\n2025-02-03,1",
        "Price\nTicker\n2025-02-03",
        "Price,Close",
        "",
        None,
    ]
    return [
        {
            "extract_id": extract_id,
            "fetched_at": parse_timestamp("2025-02-05"),
            "content": content,
        }
        for extract_id, content in enumerate(contents)
    ]


def _make_arrival_events() -> list[dict]:
    # The malformed payloads are intentional.
    valid = json.dumps({"Records": [make_s3_record("raw/é.txt")]}, indent=1)
    payloads = [
        None,
        "",
        "null",
        "[]",
        "{}",
        valid,
        valid[:-2],
        valid + " x",
        valid + "}",
    ]
    payloads += [
        f"[{valid}]",
        f"{valid},{valid}",
        valid.lower(),
        valid.replace('"', "'"),
        [],
    ]
    payloads += [
        [json.dumps(make_s3_record("raw/x"))],
        valid + '],"complete":true}',
        valid + '],"a":[1',
    ]
    payloads += [
        valid + ',{"mark":"guess"}]',
        [make_s3_record("raw/x"), json.dumps(make_s3_record("raw/y"))],
    ]
    payloads += [
        [None],
        [make_s3_record(None)],
        [make_s3_record("raw/x", None)],
        [make_s3_record("raw/"), 5, None, "x"],
    ]
    payloads += [
        [make_s3_record(key)]
        for key in ("RAW/x", " raw/x", "rawdata/x", "", "refined/x")
    ]
    payloads += [[make_s3_record("raw/data_particao=/ticker=A/dados.parquet")]]
    payloads += [
        [make_s3_record("raw/data_particao=2025-02-03/ticker=ZUVAQ3/dados.parquet")]
    ]
    notifications = [
        ("2025-02-04 22:00:00", "ZUVAQ3", "2025-02-03"),
        ("2025-02-04 22:05:00", "ZUVAQ3", "2025-01-31"),
        ("2025-02-04 22:10:00.000001", "ZUVAQ3", "NaT"),
        ("2025-01-31 23:59:59.999999", "KELMU4 ", "2024-06-03"),
        ("2025-02-01 00:02:00", "KELMU4 ", "2023-01-01", "spare"),
        ("2025-02-12 00:30:00", "TIME3", "2025-02-10"),
        ("2025-03-09 01:59:00", "TIME3", "2025-02-07"),
        ("2025-03-09 02:29:59.9", "TIME3", "2025-02-07"),
        ("2025-03-09 03:01:00.5", "TIME3", "2025-02-07"),
        ("2025-03-09 03:01:00.5", "TIME3", "2025-02-07"),
    ]
    return [
        make_notification(event_id, *args)
        for event_id, args in enumerate(notifications)
    ] + [
        make_event(100 + index, "2025-02-04 22:00:00", payload)
        for index, payload in enumerate(payloads)
    ]
