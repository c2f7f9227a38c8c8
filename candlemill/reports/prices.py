"""Price series transformations: forward fill, resampling and returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.figures import total_volume
from candlemill.operators.series import expanding_window, ticker_window
from candlemill.schemas import BAR_KEY

GRAINS = ("week", "month", "quarter", "year")


def forward_fill_prices(bars: DataFrame) -> DataFrame:
    """Forward-fill closes by calendar day, from each ticker's first bar to the last trading day."""
    last_trading_day = bars.agg(F.max("data_pregao")).scalar()
    fill_ranges = bars.select(
        "ticker",
        "close",
        F.col("data_pregao").alias("source_date"),
        F.date_sub(F.lead("data_pregao").over(ticker_window()), 1).alias(
            "carried_until"
        ),
    ).withColumn(
        "oldest",
        F.datediff(F.coalesce("carried_until", last_trading_day), "source_date"),
    )
    return fill_ranges.withColumn(
        "age_days", F.explode(F.sequence(F.lit(0), "oldest"))
    ).select(
        "ticker",
        F.date_add("source_date", "age_days").alias("calendar_date"),
        "close",
        "source_date",
        "age_days",
    )


def resample(bars: DataFrame, grains: tuple[str, ...] = GRAINS) -> DataFrame:
    """Resample daily OHLCV bars to each time grain. Weeks start on Monday."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("data_pregao", grain).alias("period_start"),
        )
        for grain in grains
    ]
    day_with_open = F.when(F.col("open").isNotNull(), F.col("data_pregao"))
    return (
        # Repartition before exploding by grain so that each bar is shuffled only once.
        bars.repartition("ticker")
        .select("*", F.inline(F.array(*periods)))
        .groupBy("ticker", "grain", "period_start")
        .agg(
            F.min_by("open", day_with_open).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "data_pregao").alias("close"),
            total_volume("volume").alias("volume"),
            F.count("*").alias("bars"),
        )
    )


def compute_returns(bars: DataFrame) -> DataFrame:
    """Compute close-to-close returns, overnight gaps and closes rebased to 100.

    Only bars with a positive close are used.
    """
    lagged = bars.where(F.col("close") > 0).withColumns(
        {
            "previous_close": F.lag("close").over(ticker_window()),
            "previous_day": F.lag("data_pregao").over(ticker_window()),
            "first_close": F.first("close").over(expanding_window()),
        }
    )
    close_ratio = F.col("close") / F.col("previous_close")
    overnight_ratio = F.when(F.col("open") > 0, F.col("open") / F.col("previous_close"))
    return lagged.select(
        *BAR_KEY,
        "close",
        "previous_close",
        F.datediff("data_pregao", "previous_day").alias("days_since"),
        ((close_ratio - 1) * 100).alias("return_pct"),
        F.log(close_ratio).alias("log_return"),
        ((overnight_ratio - 1) * 100).alias("overnight_pct"),
        (100 * F.col("close") / F.col("first_close")).alias("rebased"),
    )
