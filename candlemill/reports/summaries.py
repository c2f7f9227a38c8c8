"""The standard SQL reports on the refined table.

Each query runs on any refined DataFrame, such as ``spark.table("market.refined_bars")``. To run
one in a SQL client, replace ``{refined}`` with the table name.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.figures import exact_mean_sql
from candlemill.operators.joins import with_company
from candlemill.operators.ranking import with_row_number
from candlemill.operators.versions import current_bars, filter_raw_by_date
from candlemill.schemas import BAR_KEY, DAILY_VIEW_SCHEMA, MONTHLY_SCHEMA, VALUE_COLUMNS

TICKER_SUMMARY_SQL = f"""
SELECT ticker,
       {exact_mean_sql("variacao_diaria_pct")} AS media_variacao,
       round(max(preco_maximo), 2) AS maior_preco,
       round(min(preco_minimo), 2) AS menor_preco
FROM {{refined}}
GROUP BY ticker
ORDER BY media_variacao DESC NULLS LAST, ticker
"""

MONTHLY_COMPARISON_SQL = f"""
SELECT DISTINCT {", ".join(MONTHLY_SCHEMA.names)}
FROM {{refined}}
ORDER BY ticker, ano_mes
"""

MONTH_END_SQL = f"""
SELECT {", ".join(MONTHLY_SCHEMA.names)}, max_by(media_movel_5d, data_pregao) AS last_moving_average
FROM {{refined}}
GROUP BY ALL
"""

DAILY_VIEW_SQL = f"""
SELECT {", ".join(DAILY_VIEW_SCHEMA.names)}
FROM {{refined}}
ORDER BY ticker, data_pregao
"""

LATEST_FOR_TICKER_SQL = """
SELECT ticker, data_pregao, preco_fechamento, media_movel_5d
FROM {refined}
WHERE ticker = :ticker
ORDER BY data_pregao DESC
LIMIT :count
"""


def standard_reports(
    refined: DataFrame, ticker: str, count: int = 10
) -> dict[str, DataFrame]:
    """Return the four standard reports as sorted DataFrames, keyed by report name."""
    return {
        "ticker_summary": _run_sql(TICKER_SUMMARY_SQL, refined),
        "monthly_comparison": monthly_comparison(refined),
        "daily_view": daily_view(refined),
        "latest_bars": _run_sql(
            LATEST_FOR_TICKER_SQL, refined, ticker=ticker, count=count
        ),
    }


def ticker_summary(refined: DataFrame) -> DataFrame:
    """Rank all tickers by mean daily change, including their highest and lowest prices."""
    order_by = [F.desc_nulls_last("media_variacao"), F.asc("ticker")]
    return with_row_number(_run_sql(TICKER_SUMMARY_SQL, refined), order_by).orderBy(
        "position"
    )


def monthly_comparison(refined: DataFrame) -> DataFrame:
    """Return each ticker's monthly metrics, ordered by ticker and month."""
    return _run_sql(MONTHLY_COMPARISON_SQL, refined)


def month_end_report(refined: DataFrame) -> DataFrame:
    """Return each ticker's monthly metrics with its month-end moving average."""
    return _run_sql(MONTH_END_SQL, refined)


def daily_view(refined: DataFrame) -> DataFrame:
    """Select the dashboard columns, ordered by ticker and date."""
    return _run_sql(DAILY_VIEW_SQL, refined)


def latest_for_ticker(refined: DataFrame, ticker: str, count: int = 10) -> DataFrame:
    """Return a ticker's latest bars with their moving average; ``position`` 1 is the latest."""
    latest_bars = _run_sql(LATEST_FOR_TICKER_SQL, refined, ticker=ticker, count=count)
    recency_window = Window.partitionBy("ticker").orderBy(F.desc("data_pregao"))
    return latest_bars.withColumn("position", F.row_number().over(recency_window))


def trailing_monitored_bars(
    raw: DataFrame, symbols: DataFrame, as_of: dt.date, days: int
) -> DataFrame:
    """Return recent bars for monitored tickers, with company names.

    Covers the ``days`` calendar days before ``as_of``, excluding ``as_of`` itself.
    """
    recent = filter_raw_by_date(
        raw, as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)
    )
    return with_company(current_bars(recent), symbols, "inner").select(
        *BAR_KEY, "company", *VALUE_COLUMNS
    )


def _run_sql(query: str, refined: DataFrame, **parameters: object) -> DataFrame:
    return refined.sparkSession.sql(query, args=parameters, refined=refined)
