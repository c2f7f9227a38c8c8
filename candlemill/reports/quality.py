"""Data quality checks for the bars loaded into the refined table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.cells import VENDOR_SUFFIX
from candlemill.functions.figures import total_volume
from candlemill.operators.calendar import align_to_axis, market_calendar, market_days
from candlemill.operators.series import (
    expanding_window,
    ticker_window,
    by_ticker,
    preceding_window,
)
from candlemill.schemas import BAR_KEY, MONTH_KEY, PRICE_COLUMNS, VALUE_COLUMNS
from candlemill.session import materialize


def find_rule_violations(bars: DataFrame) -> DataFrame:
    """Return one row per bar for each price or volume validation rule it violates."""
    violated_rules = F.array(
        *[
            F.when(condition, rule)
            for rule, condition in _violation_conditions().items()
        ]
    )
    check_results = bars.select(
        *BAR_KEY, F.explode(violated_rules).alias("rule"), "data_extracao"
    )
    return check_results.dropna(subset="rule")


def find_session_gaps(bars: DataFrame) -> DataFrame:
    """Return the ranges of trading days missing between each ticker's bars, for backfilling."""
    with_calendar = bars.join(F.broadcast(market_calendar(bars)), "data_pregao")
    return with_calendar.select(
        "ticker",
        F.lag("day_after").over(ticker_window()).alias("gap_start"),
        F.col("day_before").alias("gap_end"),
        (F.col("session") - F.lag("session").over(ticker_window()) - 1).alias(
            "missing_days"
        ),
        F.lag("data_pregao").over(ticker_window()).alias("previous_bar"),
        F.col("data_pregao").alias("next_bar"),
    ).where(F.col("missing_days") > 0)


def compute_freshness(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute the lag in trading days and the coverage of every monitored or quoted ticker."""
    calendar = market_calendar(bars).select(
        "data_pregao",
        (F.max("session").over(Window.partitionBy()) - F.col("session")).alias("age"),
    )
    ticker_stats = (
        bars.join(F.broadcast(calendar), "data_pregao")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("bars"),
            F.max("data_pregao").alias("last_date"),
            F.min("age").alias("days_behind"),
            (F.count("*") / (F.max("age") - F.min("age") + 1)).alias("coverage"),
        )
    )
    days_behind = F.col("days_behind")
    status = (
        F.when(days_behind == 0, "current")
        .when(days_behind > 0, "stale")
        .otherwise("no_data")
    )
    monitored_tickers = symbols.select("ticker", F.lit(True).alias("listed"))
    return monitored_tickers.join(ticker_stats, "ticker", "full").select(
        "ticker",
        F.col("listed").isNotNull().alias("monitored"),
        F.coalesce("bars", F.lit(0)).alias("bars"),
        "last_date",
        "days_behind",
        "coverage",
        status.alias("status"),
    )


def find_price_spikes(
    bars: DataFrame, min_bars: int = 10, threshold: float = 10.0
) -> DataFrame:
    """Find outlier closes using the median absolute deviation (MAD).

    A close is an outlier if it is more than ``threshold`` MADs from its ticker's monthly median.
    """
    month_window = Window.partitionBy(*MONTH_KEY)
    deviation = F.col("close") - F.col("month_median")
    mad = F.col("month_mad")
    return (
        bars.withColumns(
            {
                "month_median": F.median("close").over(month_window),
                "bars": F.count("*").over(month_window),
            }
        )
        .where(F.col("bars") >= min_bars)
        .withColumn("month_mad", F.median(F.abs(deviation)).over(month_window))
        .where((mad > 0) & (F.abs(deviation) > threshold * mad))
        .select(
            *BAR_KEY,
            "close",
            "month_median",
            "month_mad",
            (deviation / mad).alias("score")
        )
    )


def find_stale_quote_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least ``min_bars`` consecutive bars with the same close."""
    close = F.col("close")
    flagged = by_ticker(bars).withColumns(
        {
            "moved": close != F.lag("close").over(ticker_window()),
            "moves_next": close != F.lead("close").over(ticker_window()),
            "latest": F.lead("data_pregao").over(ticker_window()).isNull(),
        }
    )
    # Nearly all runs are a single bar. Filter them out before aggregating to reduce memory use.
    is_single_bar_run = (F.col("moved") & F.col("moves_next")).eqNullSafe(True)
    return (
        flagged.withColumn("run", F.count_if("moved").over(expanding_window()))
        .where(~is_single_bar_run | F.lit(min_bars <= 1))
        .groupBy("ticker", "run")
        .agg(
            F.min("data_pregao").alias("first_date"),
            F.max("data_pregao").alias("last_date"),
            F.min("close").alias("close"),
            F.count("*").alias("bars"),
            total_volume("volume").alias("total_volume"),
            F.bool_or("latest").alias("ongoing"),
        )
        .where(F.col("bars") >= min_bars)
        .drop("run")
    )


def find_suspected_splits(
    bars: DataFrame, stable_bars: int = 3, tolerance: float = 0.05
) -> DataFrame:
    """Find likely stock splits: sustained overnight price jumps by a near-integer factor.

    The price level must hold for ``stable_bars`` bars on both sides, so jumps closer than that to
    either end of a ticker's history are not reported. On back-adjusted bars, the results are
    splits that no download has restated yet.
    """
    forward_window = ticker_window().rowsBetween(Window.currentRow, stable_bars - 1)
    log_jump = F.col("jump")
    log_close = F.log("close")
    with_jumps = bars.where(F.col("close") > 0).withColumns(
        {
            "previous_bar": F.lag("data_pregao").over(ticker_window()),
            "bars_seen": F.count("*").over(
                ticker_window().rowsBetween(-stable_bars, stable_bars - 1)
            ),
            "jump": F.coalesce(F.log("open"), log_close)
            - F.lag(log_close).over(ticker_window()),
            "rise": F.min(log_close).over(forward_window)
            - F.max(log_close).over(preceding_window(stable_bars)),
            "fall": F.min(log_close).over(preceding_window(stable_bars))
            - F.max(log_close).over(forward_window),
        }
    )
    split_ratio = F.rint(F.exp(F.abs(log_jump)))
    is_integer_ratio = (split_ratio >= 2) & (
        F.abs(F.abs(log_jump) - F.log(split_ratio)) <= tolerance
    )
    is_sustained = F.greatest("rise", "fall") > F.log(split_ratio) / 2
    return with_jumps.where(
        is_integer_ratio & is_sustained & (F.col("bars_seen") == 2 * stable_bars)
    ).select(
        *BAR_KEY, "previous_bar", F.pow(split_ratio, F.signum(log_jump)).alias("factor")
    )


def build_repair_requests(
    bars: DataFrame, symbols: DataFrame, max_gap_days: int = 7
) -> DataFrame:
    """Build the date ranges to backfill from the vendor for monitored tickers.

    From a ticker's first bar onward, a trading day needs a backfill if its bar is missing or
    invalid. A ticker with no bars needs every trading day. These days are merged into one request
    unless they are more than ``max_gap_days`` calendar days apart with a valid bar between them.
    """
    is_invalid = F.greatest(*_violation_conditions().values())
    flagged = materialize(bars.select(*BAR_KEY, is_invalid.alias("broken")))
    gap_days = F.datediff("data_pregao", F.lag("data_pregao").over(ticker_window()))
    gap_sessions = F.col("session") - F.lag("session").over(ticker_window())
    history_started = F.count("broken").over(expanding_window()) > 0
    has_no_bars = F.count("broken").over(Window.partitionBy("ticker")) == 0
    return (
        align_to_axis(flagged, market_days(flagged), symbols)
        .withColumns(
            {
                "due": history_started | has_no_bars,
                "session": F.row_number().over(ticker_window()),
            }
        )
        .where(F.col("due") & ~F.col("broken").eqNullSafe(False))
        .withColumn("apart", (gap_days > max_gap_days) & (gap_sessions > 1))
        .withColumn("request", F.count_if("apart").over(expanding_window()))
        .groupBy("ticker", "request")
        .agg(
            F.concat("ticker", F.lit(VENDOR_SUFFIX)).alias("symbol"),
            F.min("data_pregao").alias("first_day"),
            F.max("data_pregao").alias("last_day"),
            F.count_if(F.isnull("broken")).alias("missing_bars"),
            F.count_if("broken").alias("broken_bars"),
        )
        .drop("request")
    )


def _violation_conditions() -> dict[str, Column]:
    high, low = F.col("high"), F.col("low")

    def is_outside_range(price_column: str) -> Column:
        return (F.col(price_column) > high) | (F.col(price_column) < low)

    return {
        "missing_value": F.greatest(*[F.isnull(name) for name in VALUE_COLUMNS]),
        "non_positive_price": F.least(*PRICE_COLUMNS) <= 0,
        "high_below_low": high < low,
        "open_outside_range": is_outside_range("open"),
        "close_outside_range": is_outside_range("close"),
        "negative_volume": F.col("volume") < 0,
    }
