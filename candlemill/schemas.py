"""Schema definitions for the input tables and storage layers."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

PRICE_COLUMNS = ("open", "high", "low", "close")
VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_KEY = ("ticker", "data_pregao")
MONTH_KEY = ("ticker", "ano_mes")

# Maps vendor column names to refined table column names.
REFINED_NAMES = {
    "open": "preco_abertura",
    "close": "preco_fechamento",
    "high": "preco_maximo",
    "low": "preco_minimo",
    "volume": "volume_negociado",
}


class SchemaError(ValueError):
    """Raised when a table does not match the schema that a job requires."""


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def columns_of(schema: StructType, *names: str) -> dict[str, DataType]:
    """Map the given column names to their types in ``schema``. Defaults to all columns."""
    return {name: schema[name].dataType for name in names or schema.names}


def check_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate ``df`` against ``schema`` and select the schema's columns in order.

    Raises ``SchemaError`` if a column is missing or has the wrong type.
    """
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} should be {expected_type.simpleString()} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in columns_of(schema).items()
        if actual_types.get(name) != expected_type.simpleString()
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df.select(*schema.names)


_VALUE_TYPES = {**dict.fromkeys(PRICE_COLUMNS, DOUBLE), "volume": LONG}

RAW_SCHEMA = schema_of(
    date=STRING,
    **_VALUE_TYPES,
    ticker=STRING,
    data_extracao=STRING,
    data_particao=STRING,
)

# Combines raw rows from several schema versions. Keeps ``date`` so that the result can be refined
# like any other raw layer.
UNIFIED_SCHEMA = schema_of(
    ticker=STRING,
    data_pregao=DATE,
    **dict.fromkeys((*PRICE_COLUMNS, "adj_close"), DOUBLE),
    volume=LONG,
    data_extracao=STRING,
    origin=STRING,
    date=STRING,
    ano_mes=STRING,
)

MONTHLY_METRIC_TYPES = {
    "media_fechamento_mes": DOUBLE,
    "maximo_mes": DOUBLE,
    "minimo_mes": DOUBLE,
    "volume_total_mes": LONG,
    "qtd_pregoes_mes": LONG,
}

MONTHLY_SCHEMA = schema_of(ticker=STRING, ano_mes=STRING, **MONTHLY_METRIC_TYPES)

REFINED_SCHEMA = schema_of(
    data_pregao=DATE,
    ticker=STRING,
    **{
        refined_name: _VALUE_TYPES[name] for name, refined_name in REFINED_NAMES.items()
    },
    media_movel_5d=DOUBLE,
    variacao_diaria_pct=DOUBLE,
    amplitude_diaria=DOUBLE,
    ano_mes=STRING,
    **MONTHLY_METRIC_TYPES,
    data_particao=STRING,
)

# The CSV export columns, in the order the dashboard expects.
DAILY_VIEW_SCHEMA = schema_of(
    **columns_of(
        REFINED_SCHEMA,
        "ticker",
        "data_pregao",
        "preco_fechamento",
        "preco_abertura",
        "preco_maximo",
        "preco_minimo",
        "volume_negociado",
        "media_movel_5d",
        "variacao_diaria_pct",
        "amplitude_diaria",
        "ano_mes",
        "media_fechamento_mes",
        "volume_total_mes",
    )
)

INPUT_SCHEMAS = {
    "raw_bars": RAW_SCHEMA,
    "text_bars": schema_of(**dict.fromkeys(RAW_SCHEMA.names, STRING)),
    "downloads": schema_of(
        download_id=LONG,
        symbol=STRING,
        fetched_at=TIMESTAMP,
        bars=ArrayType(schema_of(date=TIMESTAMP, **_VALUE_TYPES)),
    ),
    "extract_files": schema_of(
        file_id=LONG, symbol=STRING, fetched_at=TIMESTAMP, content=STRING
    ),
    "wide_extracts": schema_of(extract_id=LONG, fetched_at=TIMESTAMP, content=STRING),
    "arrival_events": schema_of(event_id=LONG, event_time=TIMESTAMP, payload=STRING),
    "symbols": schema_of(ticker=STRING, company=STRING),
}
