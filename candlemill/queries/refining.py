"""Queries that build, publish and export the refined table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators.history import point_in_time_averages
from candlemill.operators.payouts import (
    back_adjust,
    get_bars_and_rescalings,
    find_payouts,
)
from candlemill.plans import refining
from candlemill.plans.landing import import_history
from candlemill.plans.merging import merge_raw_rows
from candlemill.queries import inputs
from candlemill.session import materialize, scratch_folder
from candlemill.sources.catalog import publish
from candlemill.sources.layers import refined_layer
from candlemill.sources.raw_files import RawFiles
from candlemill.sources.tables import table_path
from candlemill.sources.versions import VersionStore

_DAY_TOTALS_SQL = """
SELECT data_particao, count(*) AS bars,
       try_cast(sum(volume_negociado::decimal(19, 0)) AS bigint) AS total_volume
FROM IDENTIFIER(:table)
GROUP BY data_particao
"""


def refine_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the whole raw layer, publish it and return the catalog table."""
    raw_folder = table_path(data_dir, "raw_bars")
    refined_folder = scratch_folder(spark, "refined")
    return refining.refine_all(
        spark, raw_folder, refined_folder, inputs.unique_table_name()
    )


def publish_refined_table(
    spark: SparkSession, data_dir: str, added_from: dt.date = dt.date(2025, 2, 1)
) -> DataFrame:
    """Publish earlier partitions, then later ones; compare per-partition row counts via SQL."""
    layer = refined_layer(spark, scratch_folder(spark, "refined"))
    table = inputs.unique_table_name()
    refined = materialize(inputs.refined(spark, data_dir))
    is_new = F.col("data_pregao") >= added_from

    def publish_and_count(batch: DataFrame) -> DataFrame:
        layer.upsert(batch)
        publish(layer, table)
        return spark.sql(_DAY_TOTALS_SQL, args={"table": table})

    initial_totals = publish_and_count(refined.where(~is_new))
    before = materialize(
        initial_totals.select("data_particao", F.col("bars").alias("bars_before"))
    )
    after = publish_and_count(refined.where(is_new)).withColumnRenamed(
        "bars", "bars_after"
    )
    return (
        after.join(before, "data_particao", "left")
        .fillna({"bars_before": 0})
        .select("data_particao", "bars_before", "bars_after", "total_volume")
    )


def run_daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new downloads on top of the raw history, then refine, publish and report by month."""
    folder = scratch_folder(spark, "daily-cycle")
    import_history(inputs.raw(spark, data_dir), f"{folder}/raw")
    return refining.run_daily_cycle(
        inputs.read_downloads(spark, data_dir),
        inputs.read_symbols(spark, data_dir),
        f"{folder}/raw",
        f"{folder}/refined",
        inputs.unique_table_name(),
    )


def refine_incremental_upsert(
    spark: SparkSession, data_dir: str, new_from: dt.date = dt.date(2025, 2, 10)
) -> DataFrame:
    """Upsert rows ingested on or after ``new_from`` and return the refined rows that change."""
    folder = scratch_folder(spark, "incremental")
    version_store = VersionStore(spark, f"{folder}/versions")
    layer = refined_layer(spark, f"{folder}/refined")
    raw = inputs.raw(spark, data_dir)
    is_new = F.col("data_extracao") >= str(new_from)
    merge_raw_rows(raw.where(~is_new), version_store, layer)
    return merge_raw_rows(raw.where(is_new), version_store, layer)


def backfill_refined_range(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = dt.date(2024, 6, 10),
    last_day: dt.date = dt.date(2024, 9, 20),
) -> DataFrame:
    """Backfill a date range of the refined layer and read it back."""
    raw_files = RawFiles(spark, table_path(data_dir, "raw_bars"))
    return refining.backfill(
        raw_files, first_day, last_day, scratch_folder(spark, "refined")
    )


def point_in_time_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's close and moving average as first available, with the current values."""
    return point_in_time_averages(inputs.raw(spark, data_dir))


def payout_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjustment factors the vendor applied to each ticker's history, with dates."""
    return find_payouts(inputs.raw(spark, data_dir))


def back_adjust_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust every bar to its ticker's latest price basis."""
    raw = inputs.raw(spark, data_dir)
    bars, rescalings = get_bars_and_rescalings(raw)
    return back_adjust(bars, find_payouts(raw, bars, rescalings))
