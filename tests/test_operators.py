"""Test generic operators against brute-force results across multiple partitions and batches."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from candlemill.operators.components import _with_least_neighbor, connected_components
from candlemill.operators.ranking import with_cumulative_weight
from candlemill.operators.series import map_series
from candlemill.session import setting
from tests.compare import find_connected_components, values
from tests.rows import create_bars_df, series


def test_cumulative_weights_carry_across_partitions(spark):
    rng = random.Random(0)
    weights = {"big": [rng.randint(1, 9) for _ in range(300)], "small": [2, 3]}
    rows = [(group, *pair) for group in weights for pair in enumerate(weights[group])]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), ["group", "place", "weight"]
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        result = with_cumulative_weight(
            df, [F.asc("place")], F.col("weight"), ["group"]
        )
    assert values(result, *df.columns, "weight_before", "weight_total") == [
        (group, position, weight, running_total - weight, sum(group_weights))
        for group, group_weights in weights.items()
        for position, (weight, running_total) in enumerate(
            zip(group_weights, accumulate(group_weights))
        )
    ]


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *[(199, leaf) for leaf in range(100, 200)]]
    edges += [tuple(rng.choices(range(200, 300), k=2)) for _ in range(60)]
    result = connected_components(spark.createDataFrame(edges * 2, "a int, b int"))
    roots = find_connected_components(edges)
    assert values(result) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize("end, leaves", [("root", (5000, 9000)), ("node", (1, 4001))])
def test_high_degree_node_does_not_skew_partitions(spark, end, leaves):
    hub = 4500
    neighbors = spark.range(*leaves).union(spark.range(1))
    edges = neighbors.selectExpr(
        f"greatest(id, {hub}) AS node", f"least(id, {hub}) AS root"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        with setting(spark, "spark.sql.adaptive.enabled", False):
            result = _with_least_neighbor(edges, end).withColumn(
                "task", F.spark_partition_id()
            )
            hub_edges = result.toPandas().query(f"{end} == {hub}")
    assert len(hub_edges) >= 4000 and set(hub_edges["least"]) == {0}
    assert hub_edges["task"].value_counts().max() < 0.4 * len(hub_edges)


@pytest.mark.parametrize("batch_rows", [1, 4])
def test_map_series_passes_complete_series_for_any_arrow_batch_size(spark, batch_rows):
    lengths = {f"T{length}": length for length in (1, 2, 3, 4, 9)}
    rows = [
        row
        for ticker, length in lengths.items()
        for row in series(ticker, [1.0] * length)
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows):
        counts_df = map_series(
            create_bars_df(spark, rows),
            lambda bars: bars.groupby("ticker", as_index=False).size(),
            "ticker string, size long",
        )
        assert values(counts_df) == list(lengths.items())
