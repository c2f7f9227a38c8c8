"""Technical indicators computed per ticker."""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.figures import daily_percent_change, rounded
from candlemill.operators.series import (
    expanding_window,
    ticker_window,
    by_ticker,
    trailing_window,
    map_series,
)
from candlemill.schemas import BAR_KEY


def average_crossovers(bars: DataFrame, short: int = 5, long: int = 20) -> DataFrame:
    """Return the bars where the short moving average crosses the long moving average."""
    short_average = F.col("short_average")
    long_average = F.col("long_average")
    with_averages = bars.withColumns(
        {
            "number": F.row_number().over(ticker_window()),
            "short_average": F.avg("close").over(trailing_window(short)),
            "long_average": F.avg("close").over(trailing_window(long)),
        }
    ).withColumns(
        {"short_average": rounded(short_average), "long_average": rounded(long_average)}
    )
    return (
        with_averages.where((F.col("number") >= long) & (short_average != long_average))
        .withColumn(
            "direction", F.when(short_average > long_average, "up").otherwise("down")
        )
        .withColumn("before", F.lag("direction").over(ticker_window()))
        .where(F.col("direction") != F.col("before"))
        .select(*BAR_KEY, "direction", "close", "short_average", "long_average")
    )


def price_bands(
    bars: DataFrame, length: int = 20, num_stddev: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands at ``num_stddev`` standard deviations around a moving average.

    The bands are null until the window contains ``length`` bars.
    """
    is_window_full = F.row_number().over(ticker_window()) >= length
    middle = F.col("middle")
    stddev = F.col("deviation")
    return bars.select(
        *BAR_KEY,
        "close",
        F.when(is_window_full, F.avg("close").over(trailing_window(length))).alias(
            "middle"
        ),
        F.when(
            is_window_full, F.stddev_pop("close").over(trailing_window(length))
        ).alias("deviation"),
    ).withColumns(
        {
            "lower_band": middle - num_stddev * stddev,
            "upper_band": middle + num_stddev * stddev,
        }
    )


def trailing_extremes(bars: DataFrame, days: int = 364) -> DataFrame:
    """Compare each close with the highest and lowest close of the previous ``days`` calendar days.

    Spark recomputes a sliding frame for every row. To avoid that, dates are bucketed into blocks
    of ``days``, so each window is a prefix of the current block plus a suffix of the previous one.
    Duplicating each bar into the next block lets both be computed as running aggregates.
    """
    epoch_day = F.unix_date("data_pregao")
    close = F.col("close")
    is_copy = F.col("echo")
    with_copies = (
        by_ticker(bars)
        .withColumn("echo", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("block", F.floor(epoch_day / days) + is_copy.cast("int"))
        .withColumn("offset", F.pmod(epoch_day, F.lit(days)))
    )
    block_window = Window.partitionBy("ticker", "block")
    prefix_window = block_window.orderBy("offset", "echo").rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(F.desc("offset"), F.desc("echo")).rowsBetween(
        Window.unboundedPreceding, 0
    )

    def aggregate_parts(agg_func, value: Column) -> tuple[Column, Column]:
        return agg_func(F.when(~is_copy, value)).over(prefix_window), agg_func(
            F.when(is_copy, value)
        ).over(suffix_window)

    prefix_count, suffix_count = aggregate_parts(F.count, close)
    with_extremes = with_copies.withColumns(
        {
            "window_bars": prefix_count + suffix_count,
            "peak": F.greatest(
                *aggregate_parts(F.max, F.struct("close", "data_pregao"))
            ),
            "year_low": F.least(*aggregate_parts(F.min, close)),
        }
    )
    return with_extremes.where(~is_copy).select(
        *BAR_KEY,
        "close",
        "window_bars",
        F.col("peak.close").alias("year_high"),
        "year_low",
        F.col("peak.data_pregao").alias("high_date"),
        (close > F.col("peak.close")).eqNullSafe(True).alias("new_high"),
        (close < F.col("year_low")).eqNullSafe(True).alias("new_low"),
    )


def volume_surges(bars: DataFrame, length: int = 20, factor: int = 3) -> DataFrame:
    """Return bars with at least ``factor`` times the mean volume of the prior ``length`` bars."""
    # Decimals keep the comparison exact and cannot overflow.
    volume = F.col("volume").cast("decimal(19, 0)")
    prior_cumulative_volume = F.col("earlier")
    trailing_volume = F.col("recent")
    baseline = trailing_volume.cast("double") / length
    return (
        bars.where(F.col("volume") >= 0)
        .withColumn("earlier", F.sum(volume).over(expanding_window()) - volume)
        .withColumn(
            "recent",
            prior_cumulative_volume
            - F.lag(prior_cumulative_volume, length).over(ticker_window()),
        )
        .where((trailing_volume > 0) & (volume * length >= trailing_volume * factor))
        .select(
            *BAR_KEY,
            "volume",
            baseline.alias("baseline"),
            (F.col("volume") / baseline).alias("ratio"),
            daily_percent_change().alias("change_pct"),
        )
    )


def exponential_averages(bars: DataFrame) -> DataFrame:
    """Compute the 12- and 26-bar exponential moving averages (EMA), MACD and its signal line."""

    def compute_macd(pdf: pd.DataFrame) -> pd.DataFrame:
        fast = _exponential_smooth(pdf["close"], pdf["ticker"], span=12)
        slow = _exponential_smooth(pdf["close"], pdf["ticker"], span=26)
        signal = _exponential_smooth(fast - slow, pdf["ticker"], span=9)
        return pdf.assign(
            ema_12=fast, ema_26=slow, macd=fast - slow, macd_signal=signal
        )

    schema = (
        "ticker string, data_pregao date, close double, "
        "ema_12 double, ema_26 double, macd double, macd_signal double"
    )
    return map_series(bars.select(*BAR_KEY, "close"), compute_macd, schema)


def strength_and_true_range(bars: DataFrame, length: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index (RSI) and average true range (ATR)."""

    def compute_rsi_and_atr(pdf: pd.DataFrame) -> pd.DataFrame:
        by_ticker = pdf.groupby("ticker", sort=False)
        bar_index = by_ticker.cumcount()
        previous_close = by_ticker["close"].shift()

        def wilder_smooth(values: pd.Series) -> pd.Series:
            seed_sum = (
                values.where(bar_index.between(1, length))
                .groupby(pdf["ticker"])
                .cumsum()
            )
            seeded = values.where(
                bar_index > length, seed_sum.where(bar_index == length) / length
            )
            return _exponential_smooth(seeded, pdf["ticker"], alpha=1 / length)

        change = pdf["close"] - previous_close
        gain = wilder_smooth(change.clip(lower=0))
        loss = wilder_smooth((-change).clip(lower=0))
        range_prices = pdf[["high", "low", "close"]].assign(previous=previous_close)
        return pdf[list(BAR_KEY)].assign(
            rsi=(100 * gain / (gain + loss)).mask(gain + loss == 0, 50.0),
            atr=wilder_smooth(range_prices.max(axis=1) - range_prices.min(axis=1)),
        )

    schema = "ticker string, data_pregao date, rsi double, atr double"
    return map_series(
        bars.select(*BAR_KEY, "high", "low", "close"), compute_rsi_and_atr, schema
    )


def _exponential_smooth(
    values: pd.Series, tickers: pd.Series, **ewm_kwargs: float
) -> pd.Series:
    """Apply exponential smoothing per ticker, seeded with the ticker's first value."""
    return (
        values.groupby(tickers, sort=False)
        .ewm(adjust=False, **ewm_kwargs)
        .mean()
        .droplevel(0)
    )
