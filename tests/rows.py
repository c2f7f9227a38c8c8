"""Factory helpers for test input rows and DataFrames."""

import datetime as dt
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from candlemill.operators.versions import current_bars
from candlemill.schemas import INPUT_SCHEMAS


def parse_date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parse_timestamp(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def list_weekdays(start_date: str, count: int) -> list[str]:
    days = (
        parse_date(start_date) + dt.timedelta(offset) for offset in range(2 * count + 2)
    )
    return [str(day) for day in days if day.weekday() < 5][:count]


def make_raw_row(ticker, date, close, fetched="2025-03-01 22:00:00", **values) -> dict:
    prices = dict.fromkeys(("open", "high", "low", "close"), close)
    key = {"date": date, "ticker": ticker, "data_extracao": fetched}
    return {
        **key,
        **prices,
        "volume": 100,
        "data_particao": date and date[:10],
        **values,
    }


def series(ticker: str, closes: list, start_date: str = "2025-01-06") -> list[dict]:
    return [
        make_raw_row(ticker, *bar)
        for bar in zip(list_weekdays(start_date, len(closes)), closes)
    ]


def make_series_from_returns(
    ticker: str, returns, start_date: str = "2024-01-02"
) -> list[dict]:
    """Build bars that open at 10 and have the given fractional open-to-close returns."""
    closes = [10 * (1 + intraday_return) for intraday_return in returns]
    return [
        row
        | {
            "open": 10.0,
            "high": max(row["close"], 10.0),
            "low": min(row["close"], 10.0),
        }
        for row in series(ticker, closes, start_date)
    ]


def make_download_entry(date, close, **values) -> dict:
    prices = dict.fromkeys(("open", "high", "low", "close"), close)
    return {"date": date and parse_timestamp(date), **prices, "volume": 100, **values}


def make_download(download_id, symbol, fetched, entries) -> dict:
    return {
        "download_id": download_id,
        "symbol": symbol,
        "fetched_at": parse_timestamp(fetched),
        "bars": entries,
    }


def make_s3_record(key, bucket="quotes") -> dict:
    return {"s3": {"bucket": {"name": bucket}, "object": {"key": key, "size": 1}}}


def make_event(event_id: int, event_time: str, payload) -> dict:
    payload_text = (
        json.dumps({"Records": payload}) if isinstance(payload, list) else payload
    )
    return {
        "event_id": event_id,
        "event_time": parse_timestamp(event_time),
        "payload": payload_text,
    }


def make_notification(
    event_id: int,
    event_time: str,
    ticker="AAA3",
    partition="2025-02-03",
    bucket="quotes",
) -> dict:
    key = f"raw/data_particao%3D{partition}/ticker%3D{ticker}/dados.parquet"
    return make_event(event_id, event_time, [make_s3_record(key, bucket)])


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))


def create_input_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def create_raw_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return create_input_df(spark, "raw_bars", rows)


def create_bars_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return current_bars(create_raw_df(spark, rows))


def create_symbols_df(spark: SparkSession, *tickers: str) -> DataFrame:
    return create_input_df(spark, "symbols", [{"ticker": ticker} for ticker in tickers])


def write_parquet_file(path: Path | str, table: pa.Table) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)
