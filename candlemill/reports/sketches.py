"""Approximate market-wide statistics from mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import format_month
from candlemill.functions.figures import daily_percent_change

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# 2**15 HyperLogLog registers give a standard error of about 0.6%.
_DISTINCT_PRECISION = 15
# This many counters keep the frequent-items sketch error below 0.03% of the total row count.
_TRACKED_TICKERS = 10_000
_REPORTED_TICKERS = 1_000


def change_quantiles(
    bars: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the daily change across tickers, per month and overall (``all``)."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        bars.select(
            daily_percent_change().alias("change"),
            _explode_with_total_group(F.col("ano_mes")).alias("ano_mes"),
        )
        .groupBy("ano_mes")
        .agg(
            F.count("change").alias("observations"),
            F.percentile_approx("change", probabilities, _QUANTILE_ACCURACY).alias(
                "change_pct"
            ),
        )
        .withColumn("percentile", F.lit(list(percentiles)))
    )
    return quantiles.select(
        "ano_mes", "observations", F.inline(F.arrays_zip("percentile", "change_pct"))
    ).select("ano_mes", "percentile", "observations", "change_pct")


def distinct_counts(raw: DataFrame) -> DataFrame:
    """Count ingested rows and estimate distinct tickers and files, per month and overall."""

    def build_hll_sketch(*columns: str) -> Column:
        all_non_null = F.concat(*columns).isNotNull()
        return F.hll_sketch_agg(
            F.when(all_non_null, F.xxhash64(*columns)), _DISTINCT_PRECISION
        )

    monthly_sketches = raw.groupBy(
        format_month(F.col("data_extracao")).alias("month")
    ).agg(
        F.count("*").alias("landed"),
        build_hll_sketch("ticker").alias("tickers"),
        build_hll_sketch("data_particao", "ticker").alias("files"),
    )
    return (
        monthly_sketches.withColumn(
            "landing_month", _explode_with_total_group(F.col("month"))
        )
        .groupBy("landing_month")
        .agg(
            F.sum("landed").alias("landed"),
            F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("tickers"),
            F.hll_sketch_estimate(F.hll_union_agg("files")).alias("files"),
        )
    )


def approx_heavy_hitters(raw: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Estimate in one pass which tickers account for at least ``min_share`` of ingested rows."""
    if min_share < 1 / _REPORTED_TICKERS:
        raise ValueError(f"min_share must be at least {1 / _REPORTED_TICKERS}")
    # Merge in two stages so that no single task receives a sketch from every input file.
    partial_sketches = (
        raw.where(F.col("ticker").isNotNull())
        .groupBy(F.spark_partition_id() % 256)
        .agg(
            F.expr(f"approx_top_k_accumulate(ticker, {_TRACKED_TICKERS})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input returns no rows instead of merging zero sketches.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {_TRACKED_TICKERS})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_k = F.inline(F.expr(f"approx_top_k_estimate(sketch, {_REPORTED_TICKERS})"))
    return merged_sketch.select(
        top_k.alias("ticker", "estimated_rows"), "total_rows"
    ).where(F.col("estimated_rows") >= min_share * F.col("total_rows"))


def _explode_with_total_group(group_key: Column) -> Column:
    """Emit each row twice: once for its own group and once for the grand total group ``all``."""
    return F.explode(F.array(group_key, F.lit("all")))
