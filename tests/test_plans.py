"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from candlemill.operators.joins import broadcast_if_small
from candlemill.operators.refine import refine
from candlemill.queries import inputs, reporting
from candlemill.session import setting
from candlemill.sources.layers import filter_partition_range, refined_layer
from tests.compare import get_physical_plan
from tests.rows import parse_date, create_raw_df, series


def get_scan_metadata(df, key):
    with setting(df.sparkSession, "spark.sql.maxMetadataStringLength", 1000):
        return re.search(rf"{key}: (\[.*?\]|struct<.*>)", get_physical_plan(df))[1]


def test_refining_uses_one_scan_two_shuffles_and_no_joins_or_python_udfs(
    spark, odd_dir
):
    plan = get_physical_plan(inputs.refined(spark, odd_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert not re.search("Join|Python|Pandas", plan)


def test_bar_versions_are_partially_deduplicated_before_first_shuffle(spark, odd_dir):
    pre_shuffle_plan = get_physical_plan(inputs.refined(spark, odd_dir)).rpartition(
        "Exchange"
    )[2]
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_reports_prune_unused_columns(spark, odd_dir):
    schema = get_scan_metadata(reporting.volume_share(spark, odd_dir), "ReadSchema")
    assert re.findall(r"(\w+):", schema) == [
        "date",
        "close",
        "volume",
        "ticker",
        "data_extracao",
    ]


@pytest.mark.parametrize(
    "query, pushed",
    [
        (reporting.latest_for_ticker, "EqualTo(ticker,ZUVAQ3)"),
        (reporting.trailing_monitored_bars, "GreaterThanOrEqual(date,2025-01-21)"),
    ],
)
def test_filters_are_pushed_down_to_raw_scan(spark, odd_dir, query, pushed):
    assert pushed in get_scan_metadata(query(spark, odd_dir), "PushedFilters")


def test_date_range_filter_prunes_partitions(spark, folder):
    layer = refined_layer(spark, folder)
    layer.overwrite(refine(create_raw_df(spark, series("A3", [1.0, 2.0, 3.0]))))
    filtered_df = filter_partition_range(
        layer.read(), parse_date("2025-01-07"), parse_date("2025-01-07")
    )
    assert ">= 2025-01-07" in get_scan_metadata(filtered_df, "PartitionFilters")
    assert filtered_df.count() == 1


@pytest.mark.parametrize("limit_bytes, broadcast", [(10_000, True), (100, False)])
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, limit_bytes, broadcast
):
    lookup_df = spark.range(100).withColumn("text", F.lit("some text"))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = get_physical_plan(
            spark.range(1000).join(broadcast_if_small(lookup_df, limit_bytes), "id")
        )
    assert ("Broadcast" in plan) == broadcast
