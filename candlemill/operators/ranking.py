"""Ranking operators that avoid shuffling a large group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.session import materialize


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``position``.

    Spark pushes a row number limit (up to 1,000) into every map task before the shuffle, so each
    task shuffles at most ``limit`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order))
    return df.withColumn("position", row_number).where(F.col("position") <= limit)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group. Unlike ``max`` of a struct, this allows column pruning."""
    return top_per_group(df, group_by, order, 1).drop("position")


def with_cumulative_weight(
    df: DataFrame, order: Sequence[Column], weight: Column, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``weight_before``, the sum over a group's preceding rows, and the group's ``weight_total``.

    ``order`` must be unique within a group. Rows are range-partitioned and each partition computes
    its own running sum. Only the partition totals are combined, to derive each partition's offset.
    """
    # Range boundaries are sampled, so materialize to give both downstream steps the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_key = [*group_by, "_slice"]
    group_window = Window.partitionBy(*group_by)
    offsets = (
        partitioned.groupBy(*partition_key)
        .agg(F.sum(weight).alias("weight"))
        .select(
            *partition_key,
            (
                F.sum("weight").over(group_window.orderBy("_slice")) - F.col("weight")
            ).alias("_offset"),
            F.sum("weight").over(group_window).alias("weight_total"),
        )
    )
    partition_window = Window.partitionBy(*partition_key).orderBy(*order)
    local_prefix_sum = (
        F.sum(weight).over(partition_window.rowsBetween(Window.unboundedPreceding, 0))
        - weight
    )
    return (
        partitioned.join(offsets, partition_key)
        .withColumn("weight_before", F.col("_offset") + local_prefix_sum)
        .drop("_slice", "_offset")
    )


def with_row_number(
    df: DataFrame, order: Sequence[Column], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as ``position``, either globally or within groups of any size."""
    counted = with_cumulative_weight(df, order, F.lit(1), group_by)
    return counted.select(*df.columns, (F.col("weight_before") + 1).alias("position"))
