"""Backtest of a simple trading strategy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.figures import rounded
from candlemill.operators.refine import with_moving_average
from candlemill.operators.series import expanding_window, ticker_window


def moving_average_trades(bars: DataFrame) -> DataFrame:
    """Return the trades from holding a ticker while it closes above its five-bar moving average.

    To avoid look-ahead bias, orders fill on the bar after the signal: at its open, or at its
    close if it has no positive open. An open position has no ``exit_date`` and is valued at the
    latest close. ``equity`` compounds the trades so far, and ``hold_equity`` is the buy-and-hold
    benchmark from the first entry. Bars without a positive close are excluded.
    """
    full_window = ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    signal = rounded(F.col("close")) > F.col("media_movel_5d")
    positions = with_moving_average(bars.where(F.col("close") > 0)).select(
        "ticker",
        "data_pregao",
        F.when(F.col("open") > 0, F.col("open"))
        .otherwise(F.col("close"))
        .alias("price"),
        F.lag(signal, 1, False).over(ticker_window()).alias("held"),
        F.lag(signal, 2, False).over(ticker_window()).alias("held_before"),
        F.last("close").over(full_window).alias("latest_close"),
    )
    exits = {
        "exit_date": F.lead("data_pregao").over(ticker_window()),
        "exit_price": F.coalesce(F.lead("price").over(ticker_window()), "latest_close"),
    }
    trades = (
        positions.where(F.col("held") != F.col("held_before"))
        .withColumns(exits)
        .where("held")
    )
    return trades.select(
        "ticker",
        F.col("data_pregao").alias("entry_date"),
        F.col("price").alias("entry_price"),
        *exits,
        F.product(F.col("exit_price") / F.col("price"))
        .over(expanding_window())
        .alias("equity"),
        (F.col("exit_price") / F.first("price").over(expanding_window())).alias(
            "hold_equity"
        ),
    )
