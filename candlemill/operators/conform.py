"""Conform raw data from any schema version to standard column names and types."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, LongType, StringType

from candlemill.functions.cells import (
    finite,
    parse_cut_volume,
    parse_price,
    parse_volume,
    truncate_volume,
)
from candlemill.functions.dates import (
    bar_date_text,
    format_timestamp,
    format_date,
    epoch_nanos_text,
    parse_day,
)
from candlemill.operators.ranking import first_per_group
from candlemill.operators.versions import get_keyed_rows
from candlemill.schemas import (
    BAR_KEY,
    PRICE_COLUMNS,
    REFINED_NAMES,
    UNIFIED_SCHEMA,
    VALUE_COLUMNS,
    SchemaError,
    columns_of,
)

REQUIRED_RAW_COLUMNS = ("date", *VALUE_COLUMNS, "ticker", "data_extracao")

# Matches a serialized pandas MultiIndex column name, such as "('Close', 'ZUVAQ3.SA')".
_MULTIINDEX_NAME_PATTERN = re.compile(r"\A\('([^']*)', '[^']*'\)\Z")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lowercase column names and replace spaces with underscores; raise on name collisions.

    MultiIndex names are flattened to their first level, the field name.
    """
    names = [
        _MULTIINDEX_NAME_PATTERN.sub(r"\1", name).lower().replace(" ", "_")
        for name in df.columns
    ]
    name_counts = Counter(names)
    collisions = [
        original for original, name in zip(df.columns, names) if name_counts[name] > 1
    ]
    if collisions:
        raise SchemaError(f"clashing columns: {', '.join(collisions)}")
    return df.toDF(*names)


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Raise ``SchemaError`` if ``df`` is missing any required column."""
    missing = [name for name in required_cols if name not in df.columns]
    if missing:
        raise SchemaError(f"missing columns: {', '.join(missing)} (found {df.columns})")


def conform_raw(df: DataFrame) -> DataFrame:
    """Cast raw rows to the raw schema, regardless of their source types.

    Numbers may be strings or any numeric type. Times may be strings, dates, timestamps or epoch
    nanoseconds. Extra vendor columns are dropped, except for ``adj_close``.
    """
    df = normalize_columns(df)
    require_columns(df, REQUIRED_RAW_COLUMNS)
    column_types = columns_of(df.schema)
    converters = {
        "date": _to_date_string,
        **dict.fromkeys((*PRICE_COLUMNS, "adj_close"), _cast_price),
        "volume": _cast_volume,
        "ticker": lambda value, _: value.cast("string"),
        "data_extracao": _to_timestamp_string,
    }
    converted_cols = [
        convert(F.col(name), column_types[name]).alias(name)
        for name, convert in converters.items()
        if name in column_types
    ]
    return df.select(*converted_cols).withColumn(
        "data_particao", format_date(F.col("date"))
    )


def union_raw_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union conformed sources and keep the latest version of each bar, tagged with its ``origin``.

    If two sources were downloaded in the same second, the one listed first takes precedence.
    """
    tagged_dfs = [
        df.withColumns({"origin": F.lit(origin), "precedence": F.lit(precedence)})
        for precedence, (origin, df) in enumerate(sources.items())
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
    if "adj_close" not in combined_df.columns:
        combined_df = combined_df.withColumn("adj_close", F.lit(None).cast("double"))
    order_by = [F.desc("data_extracao"), F.asc("precedence"), F.desc("date")]
    return first_per_group(get_keyed_rows(combined_df), BAR_KEY, order_by).select(
        *UNIFIED_SCHEMA.names
    )


def cast_text_rows(text_df: DataFrame) -> DataFrame:
    """Parse rows ingested as strings, adding typed columns with refined names and a ``status``.

    The status is ``ok`` or the first failed check: ``bad_date``, ``bad_close`` or ``no_ticker``.
    """
    typed_df = text_df.withColumns(
        {
            "data_pregao": parse_day(F.col("date")),
            **{REFINED_NAMES[name]: parse_price(F.col(name)) for name in PRICE_COLUMNS},
            REFINED_NAMES["volume"]: parse_cut_volume(F.col("volume")),
        }
    )
    status = (
        F.when(F.col("data_pregao").isNull(), "bad_date")
        .when(F.col("preco_fechamento").isNull(), "bad_close")
        .when(F.col("ticker").isNull(), "no_ticker")
        .otherwise("ok")
    )
    return typed_df.withColumn("status", status)


def _cast_price(value: Column, kind: DataType) -> Column:
    return (
        parse_price(value)
        if isinstance(kind, StringType)
        else finite(value.cast("double"))
    )


def _cast_volume(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType):
        return parse_volume(value)
    if isinstance(kind, (FloatType, DoubleType)):
        return truncate_volume(value)
    return value.try_cast("long")


def _to_date_string(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType):
        return value
    return (
        epoch_nanos_text(value) if isinstance(kind, LongType) else bar_date_text(value)
    )


def _to_timestamp_string(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType):
        return value
    return format_timestamp(
        epoch_nanos_text(value) if isinstance(kind, LongType) else value
    )
