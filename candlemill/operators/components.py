"""Distributed connected components for graphs of any size.

Implements the alternating star contraction of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). The number of iterations is logarithmic in path length. It uses only min
aggregations and salted joins, so a node's neighbors are never collected, even into one task.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.session import scratch_folder


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, its component's minimum node.

    Root nodes have no row of their own.
    """
    spark = edge_list.sparkSession
    folder = scratch_folder(spark, "components")
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("root"),
    ).where(F.col("node") != F.col("root"))
    for iteration in count():
        # Writing to Parquet resets Spark's size estimates, which would compound with a checkpoint.
        edges.distinct().write.parquet(f"{folder}/{iteration}")
        edges = spark.read.schema(edges.schema).parquet(f"{folder}/{iteration}")
        if _has_converged(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _with_least_neighbor(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least``, the minimum smaller neighbor of each edge's ``endpoint_col``; null if none.

    Most edges of a large component share one endpoint, which skews the join. Salting spreads them
    over all partitions, and each minimum is replicated only to the salts that its endpoint uses.
    """
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_edges = edges.withColumn(
        "salt", F.pmod(F.xxhash64("node", "root"), F.lit(num_partitions))
    )
    min_neighbors = (
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", endpoint_col)
    )
    salted_lookup = (
        salted_edges.select(endpoint_col, "salt")
        .distinct()
        .join(min_neighbors, endpoint_col)
    )
    return salted_edges.join(salted_lookup, [endpoint_col, "salt"], "left").drop("salt")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum smaller neighbor, if any."""
    return _with_least_neighbor(edges, "root").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to the minimum among them."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return _with_least_neighbor(edges, "node").select(
        source_node.alias("node"), F.col("least").alias("root")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    node_stats = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return node_stats.where((F.col("side") == 0) & (F.col("edges") > 1)).isEmpty()
