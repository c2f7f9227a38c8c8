"""Streaming reads of arbitrarily nested Parquet directories."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_BATCH_BYTES = 256 * 2**30


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    rewritten: bool = False,
) -> DataFrame:
    """Stream only the Parquet files that arrive under ``folder``, including its subdirectories.

    A backlog is processed in micro-batches of about ``batch_bytes``, with at least one file each.
    Set ``rewritten`` for a layer that landing jobs merge into: files missing at read time are
    then skipped, since their rows have been rewritten to new files.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=batch_bytes,
        ignoreMissingFiles=rewritten,
        # By default Spark ignores a file that is moved in more than a week after it was written.
        maxFileAge="36500d",
    )
    partition_columns = [
        name for name in ("data_particao", "ticker") if name in schema.names
    ]
    return with_partition_values(
        reader.schema(schema).parquet(folder), *partition_columns
    )


def with_partition_values(df: DataFrame, *columns: str) -> DataFrame:
    """Fill missing or null string ``columns`` from the ``name=value`` segments of the file path.

    Spark's partition discovery requires a uniform directory depth and at least one existing file.
    """

    def unescape(text: Column) -> Column:
        return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    def resolve_partition_value(name: str) -> Column:
        escaped = F.regexp_substr(
            "_metadata.file_path", F.lit(f"(?<=/{name}=)[^/]+(?=/)")
        )
        # The value is escaped twice: once as a directory name and again as part of a URI.
        path_value = F.nullif(
            unescape(unescape(escaped)), F.lit("__HIVE_DEFAULT_PARTITION__")
        )
        return F.coalesce(name, path_value) if name in df.columns else path_value

    return df.withColumns({name: resolve_partition_value(name) for name in columns})
