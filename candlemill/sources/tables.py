"""Readers that load input tables and vendor CSV files with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.schemas import INPUT_SCHEMAS
from candlemill.sources.files import stream_files
from candlemill.sources.filesystem import Folder

# Tables whose rows hold documents, which take far longer to parse than to read.
_DOCUMENT_TABLES = ("extract_files", "wide_extracts", "arrival_events")


def table_path(data_dir: str, table_name: str) -> str:
    """Return an input table's path under ``data_dir``. It may be a file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_input(spark, table_path(data_dir, table_name), table_name)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir`` as a file stream."""
    path = table_path(data_dir, table_name)
    return _spread(
        stream_files(spark, path, INPUT_SCHEMAS[table_name]), path, table_name
    )


def read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read ``path`` with the schema declared for ``table_name``.

    The extension determines the format: CSV with a header for ``.csv``, JSON Lines for ``.json``
    or ``.jsonl``, and Parquet otherwise. CSV or JSON that does not match the schema fails the read.
    """
    reader = spark.read.schema(INPUT_SCHEMAS[table_name])
    if path.endswith(".csv"):
        df = reader.csv(
            path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
        )
    elif path.endswith((".json", ".jsonl")):
        df = reader.json(path, mode="FAILFAST")
    else:
        df = reader.parquet(path)
    return _spread(df, path, table_name)


def read_vendor_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``.csv`` files under ``folder`` into the ``extract_files`` schema.

    ``symbol`` comes from the file name, and ``fetched_at`` from the file's modification time in
    the session time zone.
    """
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.csv")
    metadata = F.col("_metadata")
    return reader.text(folder, wholetext=True).select(
        F.xxhash64(metadata["file_path"], metadata["file_modification_time"]).alias(
            "file_id"
        ),
        F.regexp_replace(metadata["file_name"], r"\.csv\z", "").alias("symbol"),
        metadata["file_modification_time"].cast("timestamp_ntz").alias("fetched_at"),
        F.col("value").alias("content"),
    )


def _spread(df: DataFrame, path: str, table_name: str) -> DataFrame:
    """Repartition a single-file document table across all cores, as its scan may be one task."""
    spark = df.sparkSession
    if table_name in _DOCUMENT_TABLES and Folder(spark, path).is_file():
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
