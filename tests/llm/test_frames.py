"""Test that lookups return the same result with broadcast and shuffle joins."""

import pytest
from pyspark.sql import functions as F

from candlemill.llm import frames
from candlemill.session import setting
from tests.compare import get_physical_plan, values


@pytest.fixture(params=[True, False], ids=["broadcast", "shuffled"])
def broadcast(request, spark, monkeypatch):
    if not request.param:
        monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", 1):
        with setting(spark, "spark.sql.adaptive.enabled", "false"):
            yield request.param


def test_skewed_null_key_is_matched_and_spread_across_partitions(spark, broadcast):
    df = spark.range(4000, numPartitions=8).withColumn(
        "key", F.expr("if(id < 2, id, NULL)")
    )
    lookup_df = spark.createDataFrame(
        [(0, "zero"), (None, "none")], "key long, name string"
    )
    result_df = frames.attach(df, {"key": F.col("key")}, lookup_df, spread=F.col("id"))
    assert ("Broadcast" in get_physical_plan(result_df)) == broadcast
    assert values(result_df.groupBy("name").count()) == [
        ("none", 3998),
        ("zero", 1),
        (None, 1),
    ]
    assert max(values(result_df.groupBy(F.spark_partition_id()).count(), "count")) < 700


def test_replicate_rows_returns_requested_copies_per_key(spark, broadcast):
    df = spark.createDataFrame([(key,) for key in "abbbcd"], "key string")
    copy_counts = [("a", 1, 3), ("b", 3, 2), ("c", 1, 0)]
    copy_counts_df = spark.createDataFrame(
        copy_counts, "key string, n_rows long, copies long"
    )
    assert values(
        frames.replicate_rows(df, {"key": F.col("key")}, copy_counts_df)
    ) == list("aaabb")
