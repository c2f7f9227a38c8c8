"""Table definitions for the raw and refined layers, both partitioned by trading day."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.schemas import BAR_KEY, RAW_SCHEMA, REFINED_SCHEMA
from candlemill.sources.partitioned import PartitionedTable

RAW_KEY = ("data_particao", "ticker")

# Monthly aggregates repeat across a ticker's rows and only compress in a shuffle if co-located.
_TEN_DAY_PREFIX_LENGTH = len("yyyy-MM-d")


def layer_partition_columns(by_ticker: bool) -> tuple[str, ...]:
    """Return a layer's partition columns.

    ``by_ticker`` subpartitions each day by ticker. This writes one file per bar, so it only suits
    a small watchlist. By default, each day's files are sorted by ticker instead.
    """
    return ("data_particao", "ticker") if by_ticker else ("data_particao",)


def raw_layer(
    spark: SparkSession, folder: str, by_ticker: bool = False
) -> PartitionedTable:
    """Return the raw table, which holds the latest download for each day and ticker."""
    return PartitionedTable(
        spark, folder, RAW_SCHEMA, RAW_KEY, layer_partition_columns(by_ticker)
    )


def refined_layer(
    spark: SparkSession, folder: str, by_ticker: bool = False
) -> PartitionedTable:
    """Return the refined table, which holds one row of metrics per bar."""
    return PartitionedTable(
        spark,
        folder,
        REFINED_SCHEMA,
        BAR_KEY,
        layer_partition_columns(by_ticker),
        _TEN_DAY_PREFIX_LENGTH,
    )


def filter_partition_range(
    df: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Filter to an inclusive date range, using the partition column to enable partition pruning."""
    return df.where(F.col("data_particao").between(str(start_date), str(end_date)))
