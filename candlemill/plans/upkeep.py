"""Raw layer maintenance jobs. Each writes tables under a folder without modifying its source."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import format_month
from candlemill.operators.conform import conform_raw, cast_text_rows, union_raw_sources
from candlemill.operators.history import build_revision_history
from candlemill.operators.versions import compact_versions, has_valid_key
from candlemill.schemas import (
    BAR_KEY,
    REFINED_NAMES,
    UNIFIED_SCHEMA,
    SchemaError,
    check_schema,
)
from candlemill.sources.partitioned import PartitionedTable


def compact_raw(raw: DataFrame, folder: str) -> DataFrame:
    """Write each bar's latest version to ``compacted``, partitioned by month, and return the rows.

    Rows without a ticker or a valid date go to ``unkeyed`` unchanged, partitioned by ``reason``.
    """
    reason = F.when(F.col("ticker").isNull(), "no_ticker").otherwise("bad_date")
    _overwrite_table(
        raw.where(~has_valid_key()).withColumn("reason", reason),
        f"{folder}/unkeyed",
        (),
        "reason",
    )
    return _overwrite_table(
        compact_versions(raw), f"{folder}/compacted", ("ticker", "date"), "ano_mes"
    )


def merge_schemas(sources: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Conform raw sources to a common schema, write their union to ``united`` and return it."""
    conformed = {}
    for source_name, df in sources.items():
        try:
            conformed[source_name] = conform_raw(df)
        except SchemaError as error:
            raise SchemaError(f"{source_name}: {error}") from error
    unified = check_schema(union_raw_sources(conformed), UNIFIED_SCHEMA)
    return _overwrite_table(unified, f"{folder}/united", BAR_KEY, "ano_mes").drop(
        "date", "ano_mes"
    )


def cast_and_quarantine(text_rows: DataFrame, folder: str) -> DataFrame:
    """Cast string rows, split them into ``typed`` and ``quarantine``, and return both with status.

    Quarantined rows keep their original strings alongside any values that could be parsed.
    """
    columns = [
        "data_pregao",
        "ticker",
        *REFINED_NAMES.values(),
        "data_extracao",
        "status",
    ]
    parsed = cast_text_rows(text_rows)
    is_valid = F.col("status") == "ok"
    typed = _overwrite_monthly_table(
        parsed.where(is_valid).select(*columns), f"{folder}/typed", BAR_KEY
    )
    quarantined = _overwrite_table(
        parsed.where(~is_valid), f"{folder}/quarantine", (), "status"
    )
    written = typed.union(quarantined.select(*columns))
    input_count = text_rows.count()
    output_count = written.count()
    if output_count != input_count:
        raise RuntimeError(
            f"{input_count} rows were read but {output_count} were written to {folder}"
        )
    return written


def write_revision_history(raw: DataFrame, folder: str) -> DataFrame:
    """Write the full revision history of each bar to ``revisions`` and return it."""
    return _overwrite_monthly_table(
        build_revision_history(raw), f"{folder}/revisions", (*BAR_KEY, "revision")
    )


def _overwrite_table(
    df: DataFrame, path: str, order: tuple[str, ...], partition_column: str
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the rows read back from it."""
    table = PartitionedTable.like(df, path, order, partition_column)
    table.overwrite(df)
    return table.read()


def _overwrite_monthly_table(
    df: DataFrame, path: str, order: tuple[str, ...]
) -> DataFrame:
    with_month = df.withColumn("ano_mes", format_month(F.col("data_pregao")))
    return _overwrite_table(with_month, path, order, "ano_mes").drop("ano_mes")
