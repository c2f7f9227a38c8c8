"""Metrics for the dashboard's cards, charts and table.

The ``daily`` argument is the refined table or an exported daily view of it.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.dates import format_date, format_month
from candlemill.functions.figures import (
    DISPLAY_DECIMALS,
    MILLION,
    change_direction,
    exact_mean_sql,
    percent_change,
    rounded,
    total_volume,
)
from candlemill.operators.calendar import align_to_axis, last_market_days, market_days
from candlemill.operators.joins import with_company
from candlemill.operators.ranking import top_per_group, with_row_number
from candlemill.schemas import BAR_KEY, MONTH_KEY, REFINED_NAMES
from candlemill.session import materialize

ALL_TICKERS = "ALL"
TABLE_ROWS = 30
RANGE_CHART_DAYS = 20


def filter_by_ticker(daily: DataFrame, ticker: str) -> DataFrame:
    """Filter to one ticker, or return all rows if ``ticker`` is ``ALL``."""
    return daily if ticker == ALL_TICKERS else daily.where(F.col("ticker") == ticker)


def period_performance(daily: DataFrame, symbols: DataFrame) -> DataFrame:
    """Build the overview cards: each ticker's last close and percent change since its first bar."""
    cards = daily.groupBy("ticker").agg(
        *_date_range(),
        _last_close().alias("last_close"),
        _performance().alias("change_pct"),
    )
    return with_company(cards, symbols).select(
        "ticker",
        "company",
        *cards.columns[1:],
        F.abs("change_pct").alias("abs_change_pct"),
        change_direction(F.col("change_pct")).alias("direction"),
    )


def ticker_cards(daily: DataFrame) -> DataFrame:
    """Build each ticker's detail cards: latest values, high, low, mean volume and mean change."""
    return daily.groupBy("ticker").agg(
        F.max("data_pregao").alias("last_date"),
        _last_close().alias("last_close"),
        F.max_by("media_movel_5d", "data_pregao").alias("last_moving_average"),
        F.round(F.max("preco_maximo"), DISPLAY_DECIMALS).alias("period_high"),
        F.round(F.min("preco_minimo"), DISPLAY_DECIMALS).alias("period_low"),
        F.round(F.avg("volume_negociado") / MILLION, 1).alias("mean_volume_millions"),
        F.expr(exact_mean_sql("variacao_diaria_pct")).alias("mean_change"),
    )


def volume_share(daily: DataFrame) -> DataFrame:
    """Return each ticker's total volume and share of market volume."""
    totals = daily.groupBy("ticker").agg(
        total_volume("volume_negociado").alias("total_volume")
    )
    market_total = totals.agg(
        F.sum(F.col("total_volume").cast("decimal(38, 0)")).cast("double")
    )
    return totals.withColumns(
        {
            "volume_millions": F.col("total_volume") / MILLION,
            "share": F.try_divide("total_volume", market_total.scalar()),
        }
    )


def axes(daily: DataFrame) -> DataFrame:
    """Return ordered ticker, day, month and overall axis labels with bar counts and date ranges."""
    bar_counts = materialize(
        daily.select(*BAR_KEY, F.col("data_pregao").alias("day"))
        .groupingSets([["ticker"], ["day"]], "ticker", "day")
        .agg(F.count("*").alias("bars"), *_date_range())
    )

    def tick(axis: str, label: Column) -> Column:
        return F.struct(F.lit(axis).alias("axis"), label.alias("label"))

    # Monthly and overall totals are rolled up from the daily aggregates, not from the bars.
    day = F.col("day")
    ticks = F.when(day.isNull(), F.array(tick("ticker", F.col("ticker")))).otherwise(
        F.array(
            tick("day", format_date(day)),
            tick("month", format_month(day)),
            tick("all", F.lit("all")),
        )
    )
    axis_labels = (
        bar_counts.select("*", F.inline(ticks))
        .groupBy("axis", "label")
        .agg(
            F.sum("bars").alias("bars"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    return with_row_number(axis_labels, [F.asc("label")], ["axis"]).select(
        "axis", "label", "position", "bars", "first_date", "last_date"
    )


def latest_rows(daily: DataFrame, count: int = TABLE_ROWS) -> DataFrame:
    """Build the detail table: the latest ``count`` bars across all tickers, rounded for display."""
    position = F.row_number().over(Window.orderBy(*_table_sort_order()))
    latest_bars = daily.orderBy(*_table_sort_order()).limit(count)
    return latest_bars.select(position.alias("position"), "ticker", *_display_columns())


def latest_tickers(bars: DataFrame, count: int = TABLE_ROWS) -> list[str]:
    """Return the tickers that appear in ``latest_rows``."""
    latest_keys = bars.select(*BAR_KEY).orderBy(*_table_sort_order()).take(count)
    return sorted({row.ticker for row in latest_keys})


def latest_rows_per_ticker(daily: DataFrame, count: int = TABLE_ROWS) -> DataFrame:
    """Build the detail table for every ticker: its latest ``count`` bars, rounded for display."""
    latest_bars = top_per_group(daily, ["ticker"], [F.desc("data_pregao")], count)
    return latest_bars.select("ticker", "position", *_display_columns())


def price_grid(daily: DataFrame) -> DataFrame:
    """Return each ticker's close and moving average per trading day; null where it has no bar."""
    series = daily.select(
        *BAR_KEY, F.col("preco_fechamento").alias("close"), "media_movel_5d"
    )
    return align_to_axis(series, market_days(series))


def pivot_closes(daily: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Pivot closes to one row per trading day and one lowercase-named column per given ticker."""
    if len({ticker.lower() for ticker in tickers}) < len(tickers):
        raise ValueError(f"tickers would share a column name: {list(tickers)}")
    close_cols = [
        F.max(F.when(F.col("ticker") == ticker, F.col("preco_fechamento"))).alias(
            ticker.lower()
        )
        for ticker in tickers
    ]
    return daily.groupBy("data_pregao").agg(*close_cols)


def range_grid(daily: DataFrame, days: int = RANGE_CHART_DAYS) -> DataFrame:
    """Return each ticker's high-low range on the last ``days`` trading days, labelled ``MM-dd``."""
    ranges = daily.select(*BAR_KEY, "amplitude_diaria")
    # Safe prefilter: a ticker's bars on the last N trading days are among its own latest N bars.
    latest_bars = materialize(
        top_per_group(ranges, ["ticker"], [F.desc("data_pregao")], days)
    )
    chart_days = last_market_days(latest_bars, days)
    chart_bars = latest_bars.join(F.broadcast(chart_days), "data_pregao").select(
        *ranges.columns
    )
    label = F.substring(format_date(F.col("data_pregao")), 6, 5)
    return align_to_axis(
        chart_bars, chart_days, latest_bars.where(F.col("position") == 1)
    ).select("data_pregao", "ticker", label.alias("label"), "amplitude_diaria")


def monthly_grid(daily: DataFrame) -> DataFrame:
    """Return each ticker's mean close for every month in the data; null where it has no bars."""
    series = materialize(_monthly_means(daily))
    return align_to_axis(series, series.select("ano_mes").distinct())


def panels(daily: DataFrame) -> DataFrame:
    """Return card and chart data in long format: ``panel``, ``ticker``, ``label``, ``value``."""
    metrics = [
        "preco_fechamento",
        "amplitude_diaria",
        "variacao_diaria_pct",
        "volume_negociado",
    ]
    daily = materialize(
        daily.select(*BAR_KEY, "ano_mes", "media_fechamento_mes", *metrics)
    )

    def build_panel(
        panel: str, df: DataFrame, label_col: str, value_col: str
    ) -> DataFrame:
        return df.select(
            F.lit(panel).alias("panel"),
            "ticker",
            F.col(label_col).cast("string").alias("label"),
            F.col(value_col).alias("value"),
        )

    recent_bars = daily.join(
        F.broadcast(last_market_days(daily, RANGE_CHART_DAYS)), "data_pregao"
    )
    cards = daily.groupBy("ticker").agg(
        _last_close().alias("last_close"),
        _performance().alias("performance"),
        F.avg("variacao_diaria_pct").alias("change"),
        (total_volume("volume_negociado") / MILLION).alias("volume"),
    )
    panel_dfs = [
        build_panel("price", daily, "data_pregao", "preco_fechamento"),
        build_panel("range", recent_bars, "data_pregao", "amplitude_diaria"),
        build_panel(
            "monthly", _monthly_means(daily), "ano_mes", "media_fechamento_mes"
        ),
        cards.unpivot("ticker", None, "panel", "value").withColumn(
            "label", F.lit("all")
        ),
    ]
    return reduce(lambda left, right: left.unionByName(right), panel_dfs)


def _table_sort_order() -> list[Column]:
    return [F.desc("data_pregao"), F.asc("ticker")]


def _monthly_means(daily: DataFrame) -> DataFrame:
    return daily.groupBy(*MONTH_KEY).agg(
        F.min_by("media_fechamento_mes", "data_pregao").alias("media_fechamento_mes")
    )


def _date_range() -> list[Column]:
    return [
        F.min("data_pregao").alias("first_date"),
        F.max("data_pregao").alias("last_date"),
    ]


def _last_close() -> Column:
    return F.round(F.max_by("preco_fechamento", "data_pregao"), DISPLAY_DECIMALS)


def _performance() -> Column:
    first_close = F.min_by("preco_fechamento", "data_pregao")
    last_close = F.max_by("preco_fechamento", "data_pregao")
    return percent_change(first_close, last_close, DISPLAY_DECIMALS)


def _display_columns() -> list[Column]:
    change = F.col("variacao_diaria_pct")
    prices = ("close", "open", "high", "low")
    return [
        F.col("data_pregao"),
        *[
            rounded(F.col(REFINED_NAMES[name]), DISPLAY_DECIMALS).alias(name)
            for name in prices
        ],
        change_direction(change).alias("direction"),
        F.abs(change).alias("abs_change_pct"),
        F.col("media_movel_5d"),
        rounded(F.col("volume_negociado") / MILLION, DISPLAY_DECIMALS).alias(
            "volume_millions"
        ),
    ]
