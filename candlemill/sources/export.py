"""Read and write CSV exports, including the dashboard export."""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.functions.cells import finite
from candlemill.functions.dates import parse_day
from candlemill.operators.conform import require_columns
from candlemill.schemas import DAILY_VIEW_SCHEMA, DATE, DOUBLE, LONG, STRING, schema_of

# Escape quotes by doubling them (RFC 4180) and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_CLEANERS = {
    DATE: parse_day,
    DOUBLE: finite,
    LONG: lambda column: column,
    # Quoted CSV cannot distinguish empty strings from nulls; report string columns are never null.
    STRING: lambda column: F.coalesce(column, F.lit("")),
}


def write_csv(
    df: DataFrame, output_dir: str, name: str, compression: str = "none"
) -> str:
    """Write ``df`` as CSV with a header and all values quoted, and return the export path.

    Each export gets a new directory under ``output_dir``, so earlier exports stay readable. Row
    order is preserved within each file and across files sorted by name. Setting ``compression``
    (e.g. ``gzip``) does not change the CSV content, and ``read_csv`` decompresses it transparently.
    """
    started_at = dt.datetime.now(dt.UTC)
    path = f"{output_dir}/{name}-{started_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    writer = df.write.options(quoteAll=True, compression=compression, **_CSV_OPTIONS)
    writer.option("zlib.compress.level", "BEST_SPEED").csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of ``schema`` from a CSV export, matching them by header name.

    Unparseable numbers and dates become null, and empty lines are dropped. Files with mismatched
    headers fail the read instead of being matched by position.
    """
    reader = spark.read.options(multiLine=True, enforceSchema=False, **_CSV_OPTIONS)
    header_df = reader.csv(path)
    require_columns(header_df, schema.names)
    numeric_types = {
        field.name: field.dataType
        for field in schema
        if field.dataType in (DOUBLE, LONG)
    }
    read_schema = schema_of(
        **{name: numeric_types.get(name, STRING) for name in header_df.columns}
    )
    columns = [
        _CLEANERS[field.dataType](F.col(field.name)).alias(field.name)
        for field in schema
    ]
    return reader.schema(read_schema).csv(path).select(*columns)


def read_daily_view(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported daily view, dropping rows with a null date."""
    return read_csv(spark, path, DAILY_VIEW_SCHEMA).dropna(subset="data_pregao")
