"""Back-adjust each ticker's price history for payouts and splits.

After a payout or split, the vendor scales all earlier prices by an adjustment factor. Downloads cover
only 30 days, so older bars are never refetched and stay unadjusted, causing a spurious price jump.
The factor and its effective time are inferred from bars fetched both before and after the adjustment.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.cells import prevent_inlining
from candlemill.functions.dates import format_month
from candlemill.operators.history import link_versions_split_by_skew
from candlemill.operators.joins import KeySet
from candlemill.operators.series import ticker_window, estimate_num_partitions
from candlemill.operators.versions import filter_active_bars
from candlemill.schemas import BAR_KEY, PRICE_COLUMNS, VALUE_COLUMNS
from candlemill.session import materialize, materialize_partitioned

# Relative tolerance for comparing ratios; single-precision prices have an error of about 1e-7.
RATIO_TOLERANCE = 1e-5
# A factor explains a price jump only if the residual log return is within this normal range.
_MAX_ORDINARY_LOG_RETURN = math.log(1.5)


def get_bars_and_rescalings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the current bars, and the ``ratio`` of versions with uniformly scaled or unchanged prices.

    Both share one shuffle by ticker. The bars are materialized with that partitioning to avoid another.
    """
    has_valid_prices = reduce(and_, [F.col(name) > 0 for name in PRICE_COLUMNS])
    series, skewed = map(
        _with_ratio,
        link_versions_split_by_skew(
            raw, has_valid_prices, "data_extracao", *PRICE_COLUMNS
        ),
    )
    ratio_columns = [*BAR_KEY, "data_extracao", "absent_at", "ratio"]
    series = materialize_partitioned(
        series.where("current OR ratio IS NOT NULL").select(
            *ratio_columns, *VALUE_COLUMNS, "current"
        )
    )
    latest = series.where("current").withColumn(
        "ano_mes", format_month(F.col("data_pregao"))
    )
    rescalings = (
        series.select(ratio_columns)
        .union(skewed.select(ratio_columns))
        .where("ratio IS NOT NULL")
    )
    return filter_active_bars(latest), rescalings.withColumnRenamed(
        "data_pregao", "day"
    )


def find_payouts(
    raw: DataFrame, bars: DataFrame | None = None, rescalings: DataFrame | None = None
) -> DataFrame:
    """Infer vendor adjustments, each a ``factor`` applied between ``absent_at`` and ``applied_by``.

    A download scales each bar by all payouts since that bar was last fetched. Ordered by previous
    fetch time, its ratios therefore approach 1 in steps, and each step is one payout, of any size.
    Pass the current ``bars`` and the ``rescalings`` if they are already computed.
    """
    if bars is None or rescalings is None:
        current_bars, rescalings = get_bars_and_rescalings(raw)
        bars = current_bars if bars is None else bars
    if num_partitions := estimate_num_partitions(raw):
        rescalings = rescalings.repartition(num_partitions, "ticker", "data_extracao")
    bars = bars.where(F.col("close") > 0)
    quotes = bars.select(
        *BAR_KEY, F.col("data_extracao").alias("fetched"), "open", "close"
    )
    median_ratios = (
        _filter_corroborated_ratios(rescalings, quotes)
        .groupBy("ticker", "data_extracao", "absent_at")
        .agg(F.percentile_approx("ratio", 0.5).alias("ratio"))
    )
    download_window = Window.partitionBy("ticker", "data_extracao").orderBy("absent_at")
    candidates = median_ratios.select(
        "ticker",
        "absent_at",
        F.coalesce(F.lead("absent_at").over(download_window), "data_extracao").alias(
            "applied_by"
        ),
        (F.col("ratio") / F.lead("ratio", default=1.0).over(download_window)).alias(
            "factor"
        ),
    ).where(~_ratios_match(F.col("factor"), F.lit(1)))
    # A payout can be detected in several downloads, though only once per bar. Deduplicate by dropping
    # intervals that contain another, or that overlap another with the same factor.
    interval_window = Window.partitionBy("ticker").orderBy(
        "applied_by", F.desc("absent_at"), "factor"
    )
    latest_start = F.max("absent_at").over(
        interval_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = F.col("absent_at") < F.lag("applied_by").over(interval_window)
    payouts = materialize(
        candidates.withColumn("known", latest_start >= F.col("absent_at"))
        .where("known IS NOT TRUE")
        .withColumn(
            "known",
            overlaps
            & _ratios_match(F.col("factor"), F.lag("factor").over(interval_window)),
        )
        .where("known IS NOT TRUE")
        .drop("known")
    )
    return _align_to_price_jumps(payouts, _filter_by_tickers(quotes, payouts))


def back_adjust(bars: DataFrame, payouts: DataFrame) -> DataFrame:
    """Scale each bar's prices by the payouts that took effect after its last download.

    ``factor`` is the cumulative adjustment factor, ``payouts`` the number applied, and
    ``landed_close`` the close before adjustment. Volumes are unchanged.
    """
    sorted_payouts = F.sort_array(
        F.collect_list(F.struct("absent_at", "factor")), asc=False
    )
    payouts_by_ticker = (
        payouts.dropna(subset="factor")
        .groupBy("ticker")
        .agg(sorted_payouts.alias("listed"))
    )
    fetched_at = F.col("data_extracao")
    unapplied_payouts = F.filter(
        "listed", lambda payout: fetched_at.isNull() | (payout.absent_at >= fetched_at)
    )
    cumulative_factor = F.aggregate(
        "missed", F.lit(1.0), lambda acc, payout: acc * payout.factor
    )
    joined = (
        bars.join(payouts_by_ticker, "ticker", "left")
        .withColumn("missed", F.coalesce(unapplied_payouts, F.array()))
        .withColumns(
            {"payouts": F.size("missed").cast("long"), "factor": cumulative_factor}
        )
    )
    return joined.where(F.col("data_pregao").isNotNull()).select(
        *BAR_KEY,
        *[(F.col(name) * F.col("factor")).alias(name) for name in PRICE_COLUMNS],
        "volume",
        F.col("close").alias("landed_close"),
        "factor",
        "payouts",
    )


def _ratios_match(ratio: Column, other: Column) -> Column:
    return F.abs(ratio - other) <= RATIO_TOLERANCE * other


def _filter_by_tickers(quotes: DataFrame, df: DataFrame) -> DataFrame:
    """Filter quotes to the tickers in the materialized ``df`` to avoid shuffling the rest."""
    return KeySet(df.select("ticker").distinct(), ["ticker"]).of(quotes)


def _filter_corroborated_ratios(rescalings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Keep ratios from downloads that rescaled prices, excluding those explained by one bad quote.

    A ratio other than 1 must match that of another bar in the same download. Otherwise, it must
    explain a price jump between the nearest other bars last fetched before and after the rescaling.
    """
    ratio = F.col("ratio")
    download_window = Window.partitionBy("ticker", "data_extracao")
    adjacent_ratios = [
        F.lag(ratio, offset).over(download_window.orderBy(ratio)) for offset in (1, -1)
    ]
    flagged = rescalings.withColumns(
        {
            "shared": F.greatest(
                *(_ratios_match(ratio, other) for other in (F.lit(1), *adjacent_ratios))
            ),
            "quiet": F.bool_and(_ratios_match(ratio, F.lit(1))).over(download_window),
        }
    )
    flagged = materialize(flagged.where("NOT quiet"))

    def get_nearest_log_close(condition: Column) -> Column:
        distance = F.struct(F.abs(F.datediff("data_pregao", "day")), "data_pregao")
        return F.min_by(F.log("close"), F.when(condition, distance))

    log_close_before = get_nearest_log_close(F.col("fetched") <= F.col("absent_at"))
    log_close_after = get_nearest_log_close(F.col("fetched") >= F.col("data_extracao"))
    unmatched = flagged.where("NOT shared")
    confirmed_by_jump = (
        unmatched.join(_filter_by_tickers(quotes, unmatched), "ticker")
        .where(F.col("data_pregao") != F.col("day"))
        .groupBy(rescalings.columns)
        .agg((log_close_after - log_close_before).alias("jump"))
        .where(
            F.abs(F.col("jump") - F.log(ratio))
            < F.least(F.abs("jump"), F.lit(_MAX_ORDINARY_LOG_RETURN))
        )
    )
    return (
        flagged.where("shared")
        .select(rescalings.columns)
        .union(confirmed_by_jump.drop("jump"))
    )


def _align_to_price_jumps(payouts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Advance ``absent_at`` to the download preceding the price jump that the factor best explains.

    Otherwise, it is ambiguous whether bars last fetched within a payout's interval are already adjusted.
    """
    fetched_at = F.col("fetched")
    prev_fetched_at = F.lag("fetched").over(ticker_window())
    log_return = F.coalesce(F.log("open"), F.log("close")) - F.lag(F.log("close")).over(
        ticker_window()
    )
    price_jumps = quotes.select(
        F.col("ticker").alias("quoted"),
        F.least(prev_fetched_at, fetched_at).alias("older"),
        F.greatest(prev_fetched_at, fetched_at).alias("newer"),
        F.when(prev_fetched_at < fetched_at, log_return)
        .when(prev_fetched_at > fetched_at, -log_return)
        .alias("jump"),
    )
    jump_reduction = F.abs("jump") - F.abs(F.col("jump") - F.log("factor"))
    overlaps = (F.col("newer") > F.col("absent_at")) & (
        F.col("older") < F.col("applied_by")
    )
    best_cutoff = F.max(F.struct(jump_reduction, "older"))["older"]
    return (
        payouts.join(
            price_jumps,
            (F.col("ticker") == F.col("quoted")) & overlaps & (jump_reduction > 0),
            "left",
        )
        .groupBy(payouts.columns)
        .agg(best_cutoff.alias("seam"))
        .withColumn("absent_at", F.greatest("absent_at", "seam"))
        .drop("seam")
    )


def _with_ratio(linked: DataFrame) -> DataFrame:
    """Add each version's price ``ratio`` to the previous version, downloaded at ``absent_at``.

    Only the middle two of the four OHLC ratios must match, which tolerates a corrected close.
    """
    ratios = [F.col(name) / F.col("previous")[name] for name in PRICE_COLUMNS]
    pairs = ratios[:2], ratios[2:]
    middle_ratios = F.struct(
        F.greatest(*[F.least(*pair) for pair in pairs]).alias("one"),
        F.least(*[F.greatest(*pair) for pair in pairs]).alias("other"),
    )
    lower = F.least("middle.one", "middle.other")
    upper = F.greatest("middle.one", "middle.other")
    return linked.withColumn("middle", prevent_inlining(middle_ratios)).withColumns(
        {
            "absent_at": F.col("previous.data_extracao"),
            "ratio": F.when((lower > 0) & _ratios_match(upper, lower), lower),
        }
    )
