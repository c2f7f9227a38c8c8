"""Daily and monthly reports across all tickers.

Each day or month contains every ticker, so these reports aggregate or limit rows before shuffling
by date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.figures import (
    DISPLAY_DECIMALS,
    daily_percent_change,
    percent_change,
    rounded,
    total_volume,
)
from candlemill.operators.calendar import calendar_window
from candlemill.operators.joins import broadcast_if_small, with_company
from candlemill.operators.ranking import top_per_group, with_cumulative_weight
from candlemill.operators.refine import with_moving_average
from candlemill.operators.series import ticker_window
from candlemill.schemas import BAR_KEY, MONTH_KEY
from candlemill.session import materialize

# Consecutive daily closes that differ by more than this factor are treated as unit errors.
MAX_DAILY_RATIO = 3


def top_movers(bars: DataFrame, symbols: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top gainers, top losers and most traded tickers."""
    change = F.col("change_pct")
    leaderboard = F.col("board")
    leaderboards = F.array(
        F.when(change > 0, "gainers").when(change < 0, "losers"),
        F.when(F.col("volume") > 0, "most_traded"),
    )
    candidates = (
        bars.select(*BAR_KEY, daily_percent_change().alias("change_pct"), "volume")
        .withColumn("board", F.explode(leaderboards))
        .where(leaderboard.isNotNull())
    )
    order_by = [
        F.when(leaderboard == "most_traded", F.col("volume")).desc(),
        F.when(leaderboard != "most_traded", F.abs(change)).desc(),
        F.asc("ticker"),
    ]
    top_ranked = top_per_group(candidates, ["data_pregao", "board"], order_by, count)
    return with_company(top_ranked, symbols).select(
        "data_pregao", "board", "position", "ticker", "company", "change_pct", "volume"
    )


def breadth(bars: DataFrame) -> DataFrame:
    """Compute daily market breadth and the advance-decline line.

    Counts the tickers that advanced, declined, were unchanged or closed above their moving average.
    """
    change = F.col("change")
    daily_counts = (
        with_moving_average(bars)
        .withColumn("change", daily_percent_change())
        .groupBy("data_pregao")
        .agg(
            F.count("*").alias("bars"),
            F.count_if(change > 0).alias("advancing"),
            F.count_if(change < 0).alias("declining"),
            F.count_if(change == 0).alias("unchanged"),
            F.count_if(change.isNull()).alias("undefined"),
            F.count_if(rounded(F.col("close")) > F.col("media_movel_5d")).alias(
                "above_average"
            ),
        )
    )
    net_advances = F.col("advancing") - F.col("declining")
    return daily_counts.withColumn(
        "advance_decline_line", F.sum(net_advances).over(calendar_window())
    )


def equal_weight_index(bars: DataFrame) -> DataFrame:
    """Compute an equal-weight index (base 100) by compounding the mean daily return.

    Each day's mean includes only tickers that were also quoted on the previous trading day.
    """
    close = F.col("close")
    previous_close = F.col("previous_close")
    lower = F.least(close, previous_close)
    higher = F.greatest(close, previous_close)
    daily_return = F.when(
        (lower > 0) & (higher <= MAX_DAILY_RATIO * lower), close / previous_close - 1
    )
    interval_returns = (
        bars.withColumns(
            {
                "since": F.lag("data_pregao").over(ticker_window()),
                "previous_close": F.lag("close").over(ticker_window()),
            }
        )
        .groupBy("data_pregao", "since")
        .agg(
            F.count(daily_return).alias("members"),
            F.avg(daily_return).alias("mean_return"),
        )
    )
    # Only the shortest interval ending on each date can start on the previous trading day, so
    # there is no need to scan the bars again to build the trading calendar.
    shortest_intervals = interval_returns.groupBy("data_pregao").agg(
        F.max(F.struct("since", "members", "mean_return")).alias("step")
    )
    daily_stats = F.when(
        F.col("step.since") == F.lag("data_pregao").over(calendar_window()),
        F.col("step"),
    )
    return shortest_intervals.select(
        "data_pregao",
        F.coalesce(daily_stats["members"], F.lit(0)).alias("members"),
        F.coalesce(daily_stats["mean_return"], F.lit(0.0)).alias("mean_return"),
    ).withColumn(
        "index_level", 100 * F.product(1 + F.col("mean_return")).over(calendar_window())
    )


def monthly_ranks(bars: DataFrame) -> DataFrame:
    """Rank tickers by price change within each month, adding the decile and prior month's rank."""
    first_close = F.min_by("close", "data_pregao")
    last_close = F.max_by("close", "data_pregao")
    monthly_changes = materialize(
        bars.where(F.col("close") > 0)
        .groupBy(*MONTH_KEY)
        .agg(
            percent_change(first_close, last_close, DISPLAY_DECIMALS).alias(
                "change_pct"
            ),
            F.count("*").alias("bars"),
        )
        .where(F.col("bars") >= 2)
    )
    # Ties share a rank, so only the distinct change values need ranking.
    change_counts = monthly_changes.groupBy("ano_mes", "change_pct").count()
    cumulative_counts = materialize(
        with_cumulative_weight(
            change_counts, [F.desc("change_pct")], F.col("count"), ["ano_mes"]
        )
    )
    num_ranked_above = F.col("weight_before")
    month_window = Window.partitionBy("ticker").orderBy("ano_mes")
    month = F.col("ano_mes").cast("date")
    is_consecutive = F.add_months(F.lag(month).over(month_window), 1) == month
    return monthly_changes.join(
        broadcast_if_small(cumulative_counts), ["ano_mes", "change_pct"]
    ).select(
        *MONTH_KEY,
        "change_pct",
        (num_ranked_above + 1).alias("month_rank"),
        (F.floor(10 * num_ranked_above / F.col("weight_total")) + 1)
        .cast("int")
        .alias("decile"),
        F.when(is_consecutive, F.lag(num_ranked_above).over(month_window) + 1).alias(
            "previous_rank"
        ),
    )


def company_turnover(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Aggregate traded volume and value by company and month, with subtotals and a grand total."""
    monthly_totals = bars.groupBy(*MONTH_KEY).agg(
        F.count("*").alias("bars"),
        F.sum(F.col("volume").cast("decimal(19, 0)")).alias("volume"),
        F.sum(F.col("close") * F.col("volume")).alias("turnover"),
    )
    grains = F.lit(["company_month", "company", "month", "total"])
    return (
        with_company(monthly_totals, symbols)
        .cube("company", "ano_mes")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.count_distinct("ticker").alias("tickers"),
            F.sum("bars").alias("bars"),
            total_volume("volume").try_cast("long").alias("total_volume"),
            F.sum("turnover").alias("turnover"),
        )
        .select(
            "grain", "company", "ano_mes", "tickers", "bars", "total_volume", "turnover"
        )
    )
