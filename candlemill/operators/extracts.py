"""Parse vendor CSV extracts, stored as one text row per file. Fields are comma-separated and never quoted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.cells import (
    prevent_inlining,
    parse_price,
    parse_volume,
    ticker_of,
)
from candlemill.functions.dates import format_timestamp, format_date, parse_day
from candlemill.operators.ranking import first_per_group
from candlemill.schemas import (
    BAR_KEY,
    LONG,
    PRICE_COLUMNS,
    RAW_SCHEMA,
    STRING,
    VALUE_COLUMNS,
    schema_of,
)

EXTRACT_FIELDS = ("date", *PRICE_COLUMNS, "adj_close", "volume")

EXTRACTED_SCHEMA = schema_of(
    data_particao=STRING,
    ticker=STRING,
    **dict.fromkeys(EXTRACT_FIELDS, STRING),
    data_extracao=STRING,
    file_id=LONG,
)


def parse_extract_files(files: DataFrame) -> DataFrame:
    """Parse single-symbol files into untyped rows, keeping the latest file's last line per ticker and day."""
    parsed = (
        _validate_lines(files)
        .where(F.col("reason").isNull())
        .select(
            "file_id",
            "fetched_at",
            "line_no",
            ticker_of(F.col("symbol")).alias("ticker"),
            *[
                F.nullif(_get_cell(name), F.lit("")).alias(name)
                for name in EXTRACT_FIELDS
            ],
        )
        .withColumn("data_particao", format_date(F.col("date")))
    )
    order = [F.desc("fetched_at"), F.desc("file_id"), F.desc("line_no")]
    return (
        first_per_group(parsed, ["ticker", "data_particao"], order)
        .withColumn("data_extracao", format_timestamp(F.col("fetched_at")))
        .select(*EXTRACTED_SCHEMA.names)
    )


def find_extract_rejects(files: DataFrame) -> DataFrame:
    """Return the input that ``parse_extract_files`` rejects, with the ``reason`` and offending ``text``.

    A rejected file yields one row with a null ``line_no``; a rejected line yields one with it set.
    """
    header = F.col("header")
    duplicate_columns = F.filter(
        header, lambda name, index: F.array_position(header, name) <= index
    )
    duplicate_columns_csv = F.array_join(
        F.sort_array(F.array_distinct(duplicate_columns)), ","
    )
    rejected_files = (
        _validate_files(files)
        .where(F.col("reason").isNotNull())
        .select(
            "file_id",
            "fetched_at",
            "reason",
            F.get("lines", 0).alias("text"),
            F.when(F.col("reason") == "clashing_columns", duplicate_columns_csv).alias(
                "clashing_columns"
            ),
        )
    )
    rejected_lines = (
        _validate_lines(files)
        .where(F.col("reason").isNotNull())
        .select(
            "file_id", "fetched_at", "line_no", "reason", F.col("line").alias("text")
        )
    )
    return rejected_lines.unionByName(
        rejected_files, allowMissingColumns=True
    ).distinct()


def unpivot_wide(extracts: DataFrame) -> DataFrame:
    """Unpivot wide, multi-symbol files into one typed row per line and ticker.

    The first header line gives each column's field and the second its symbol. For duplicate
    columns, the leftmost is used. Days on which a symbol has no parseable value are dropped.
    """
    return _parse_wide_rows(extracts).drop("fetched_at")


def wide_extracts_to_raw(extracts: DataFrame) -> DataFrame:
    """Convert multi-symbol files to raw rows, keeping the latest file's last line per ticker and day."""
    order = [F.desc("fetched_at"), F.desc("extract_id"), F.desc("line_no")]
    day = format_date(F.col("data_pregao"))
    date_columns = {
        "date": day,
        "data_extracao": format_timestamp(F.col("fetched_at")),
        "data_particao": day,
    }
    latest = first_per_group(_parse_wide_rows(extracts), BAR_KEY, order)
    return latest.withColumns(date_columns).select(*RAW_SCHEMA.names)


def _parse_wide_rows(extracts: DataFrame) -> DataFrame:
    files = (
        extracts.select("extract_id", "fetched_at", "content")
        .distinct()
        .select(
            "extract_id", "fetched_at", prevent_inlining(_split_lines()).alias("lines")
        )
        .withColumns(
            {
                "fields": _split_cells(F.lower(F.get("lines", 0))),
                "tickers": _split_cells(ticker_of(F.get("lines", 1))),
            }
        )
        .where(F.size("fields") == F.size("tickers"))
        .withColumn("labels", F.zip_with("fields", "tickers", _column_label))
        .withColumn("layouts", _ticker_column_indexes())
    )
    valid_lines = (
        _explode_data_lines(files, header_lines=2)
        .withColumn("data_pregao", parse_day(F.get("cells", 0)))
        .where((F.size("cells") == F.size("labels")) & F.col("data_pregao").isNotNull())
    )
    values = F.struct(
        *[parse_price(_get_cell(name)).alias(name) for name in PRICE_COLUMNS],
        parse_volume(_get_cell("volume")).alias("volume"),
    )
    return (
        valid_lines.withColumn("layout", F.explode("layouts"))
        .withColumn("values", prevent_inlining(values))
        .select(
            "extract_id",
            "line_no",
            "layout.ticker",
            "data_pregao",
            "values.*",
            "fetched_at",
        )
        .dropna(how="all", subset=list(VALUE_COLUMNS))
    )


def _validate_files(files: DataFrame) -> DataFrame:
    """Add each file's ``lines``, normalized ``header`` and rejection ``reason`` (null if valid)."""
    header = F.col("header")
    reason = (
        F.when(F.col("symbol").isNull(), "no_symbol")
        .when(header.isNull(), "no_content")
        .when(F.size(F.array_distinct(header)) < F.size(header), "clashing_columns")
        .when(~F.array_contains(header, "date"), "no_date_column")
    )
    return (
        files.withColumn("lines", prevent_inlining(_split_lines()))
        .withColumn(
            "header", _split_cells(F.translate(F.lower(F.get("lines", 0)), " ", "_"))
        )
        .withColumn("reason", reason)
    )


def _validate_lines(files: DataFrame) -> DataFrame:
    """Return the data lines of valid files, each with a rejection ``reason`` (null if valid)."""
    layout = F.struct(
        *[_index_of(F.col("header"), name).alias(name) for name in EXTRACT_FIELDS]
    )
    valid_files = (
        _validate_files(files)
        .where(F.col("reason").isNull())
        .withColumns({"layout": layout, "width": F.size("header")})
    )
    reason = F.when(F.size("cells") != F.col("width"), "cell_count").when(
        parse_day(_get_cell("date")).isNull(), "bad_date"
    )
    return _explode_data_lines(valid_files, header_lines=1).withColumn("reason", reason)


def _ticker_column_indexes() -> Column:
    """Return the column indexes of each ticker in a wide file, skipping the leading date column."""
    num_columns = F.size("labels")
    labels = F.concat(F.array(F.lit("")), F.slice("labels", 2, num_columns))

    def build_layout(ticker: Column) -> Column:
        indexes = [
            _index_of(labels, _column_label(F.lit(name), ticker)).alias(name)
            for name in VALUE_COLUMNS
        ]
        return F.struct(ticker.alias("ticker"), *indexes)

    return F.transform(
        F.array_distinct(F.slice("tickers", 2, num_columns)), build_layout
    )


def _explode_data_lines(files: DataFrame, header_lines: int) -> DataFrame:
    """Explode files into one row per line after the header, with its ``line_no`` and ``cells``."""
    return (
        files.select("*", F.posexplode("lines").alias("line_index", "line"))
        .where(F.col("line_index") >= header_lines)
        .withColumn("line_no", F.col("line_index") + 1)
        .withColumn("cells", prevent_inlining(_split_cells(F.col("line"))))
    )


def _split_lines() -> Column:
    return F.array_remove(F.split("content", r"\r?\n"), "")


def _split_cells(line: Column) -> Column:
    return F.split(line, ",")


def _column_label(field: Column, ticker: Column) -> Column:
    return F.concat(field, F.lit(","), ticker)


def _index_of(names: Column, name: Column | str) -> Column:
    """Return the first index of ``name``, or -1 if absent, for which ``_get_cell`` returns null."""
    return (F.array_position(names, name) - 1).cast("int")


def _get_cell(field: str) -> Column:
    return F.get("cells", F.col("layout")[field])
