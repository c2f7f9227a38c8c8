"""Publish storage layers as catalog tables."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession

from candlemill.schemas import check_schema
from candlemill.sources.filesystem import Folder
from candlemill.sources.partitioned import PartitionedTable

logger = logging.getLogger(__name__)

_TABLE_NAME = re.compile(r"(?:(\w+)\.)?\w+", re.ASCII)


def publish(layer: PartitionedTable, table: str) -> DataFrame:
    """Register ``layer`` and all its partitions as the external table ``[database.]name``.

    The database and table are created if missing and never dropped, so existing data stays
    readable while new partitions are added. Returns the table as a DataFrame.
    """
    name_match = _TABLE_NAME.fullmatch(table)
    if not name_match:
        raise ValueError(f"not a table name of the form [database.]name: {table!r}")
    spark = layer.spark
    location = Folder(spark, layer.path).require().location()
    if name_match[1]:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name_match[1]}")
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {table} ({layer.schema.toDDL()})
        USING parquet
        PARTITIONED BY ({", ".join(layer.partition_by)})
        LOCATION {_quote_sql_string(location)}
        """)
    _check_location(spark, table, location)
    _register_partitions(layer, table)
    logger.info("Published %s as %s", location, table)
    return check_schema(spark.table(table), layer.schema)


def _register_partitions(layer: PartitionedTable, table: str) -> None:
    """Add missing partitions to the catalog.

    A full file listing runs only if the table has no registered partitions or is partitioned by
    more than one column.
    """
    spark, (column, *subpartition_columns) = layer.spark, layer.partition_by
    registered_partitions = (
        [] if subpartition_columns else spark.sql(f"SHOW PARTITIONS {table}").collect()
    )
    if not registered_partitions:
        spark.catalog.recoverPartitions(table)
    elif new_partitions := set(layer.partitions()) - {
        row[0].removeprefix(f"{column}=") for row in registered_partitions
    }:
        partition_specs = " ".join(
            f"PARTITION ({column} = {_quote_sql_string(value)})"
            for value in sorted(new_partitions)
        )
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_specs}")
    spark.catalog.refreshTable(table)


def _check_location(spark: SparkSession, table: str, location: str) -> None:
    """Raise ``ValueError`` if the table's registered location does not match ``location``."""
    metadata = {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {table}").collect()
    }
    registered_location = metadata.get("Location")
    if (
        registered_location is None
        or Folder(spark, registered_location).location() != location
    ):
        raise ValueError(
            f"table {table} already exists for {registered_location}, not for {location}"
        )


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
