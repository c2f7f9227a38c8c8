"""Metrics for the refined table: moving average, daily change and range, and monthly aggregates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.dates import format_date
from candlemill.functions.figures import daily_percent_change, rounded, total_volume
from candlemill.operators.versions import current_bars_by_ticker
from candlemill.schemas import (
    BAR_KEY,
    MONTH_KEY,
    MONTHLY_SCHEMA,
    REFINED_SCHEMA,
    REFINED_NAMES,
)

MOVING_AVERAGE_BARS = 5
# Number of preceding bars that a bar's metrics depend on, in addition to those of its own month.
LOOKBACK_BARS = MOVING_AVERAGE_BARS - 1


def refine(raw: DataFrame) -> DataFrame:
    """Build the refined table from raw rows, using a single shuffle except for skewed tickers."""
    return refine_bars(current_bars_by_ticker(raw))


def refine_bars(bars: DataFrame) -> DataFrame:
    """Add all metrics to the bars and project them onto the refined schema."""
    return (
        bars.transform(with_moving_average)
        .transform(with_monthly_figures)
        .transform(with_daily_figures)
        .withColumn("data_particao", format_date(F.col("data_pregao")))
        .withColumnsRenamed(REFINED_NAMES)
        .select(*REFINED_SCHEMA.names)
    )


def as_bars(refined: DataFrame) -> DataFrame:
    """Convert the refined table back to bars, so that reports can read it instead of raw rows."""
    value_columns = [
        F.col(refined_name).alias(name) for name, refined_name in REFINED_NAMES.items()
    ]
    return refined.select(*BAR_KEY, "ano_mes", *value_columns)


def with_moving_average(bars: DataFrame) -> DataFrame:
    """Add the mean close of the ticker's last five bars, across gaps and month boundaries."""
    # Ordering by month first gives the same result, but shares a sort with the monthly window.
    window = Window.partitionBy("ticker").orderBy("ano_mes", "data_pregao")
    moving_average = F.avg("close").over(
        window.rowsBetween(1 - MOVING_AVERAGE_BARS, Window.currentRow)
    )
    return _with_rounded(bars, {"media_movel_5d": moving_average})


def with_daily_figures(bars: DataFrame) -> DataFrame:
    """Add the open-to-close percent change and the high-low range."""
    day_range = rounded(F.col("high") - F.col("low"))
    return bars.withColumns(
        {"variacao_diaria_pct": daily_percent_change(), "amplitude_diaria": day_range}
    )


def with_monthly_figures(bars: DataFrame) -> DataFrame:
    """Add the ticker-month's mean close, high, low, total volume and bar count to each bar.

    Closes are summed in date order, so the rounded mean does not depend on input row order.
    """
    month_window = (
        Window.partitionBy(*MONTH_KEY)
        .orderBy("data_pregao")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    bars_with_totals = bars.withColumns(
        {
            "volume_total_mes": total_volume("volume", month_window),
            "qtd_pregoes_mes": F.count("*").over(month_window),
        }
    )
    return _with_rounded(
        bars_with_totals,
        {
            "media_fechamento_mes": F.avg("close").over(month_window),
            "maximo_mes": F.max("high").over(month_window),
            "minimo_mes": F.min("low").over(month_window),
        },
    )


def monthly_summary(bars: DataFrame) -> DataFrame:
    """Return one row per ticker and month, with the same monthly metrics as the refined table."""
    return with_monthly_figures(bars).select(*MONTHLY_SCHEMA.names).distinct()


def _with_rounded(df: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """Add ``metrics`` and round them separately, since ``rounded`` repeats its input expression."""
    return df.withColumns(metrics).withColumns(
        {name: rounded(F.col(name)) for name in metrics}
    )
