"""Ingest vendor data into the raw layer."""

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import format_month
from candlemill.operators.downloads import (
    DOWNLOAD_DAYS,
    downloads_to_raw,
    find_skipped_downloads,
    run_day,
)
from candlemill.operators.extracts import (
    EXTRACTED_SCHEMA,
    find_extract_rejects,
    parse_extract_files,
    wide_extracts_to_raw,
)
from candlemill.operators.notices import RAW_FILE_STEM
from candlemill.operators.versions import (
    get_keyed_rows,
    get_latest_versions,
    deduplicate_skewed_months,
)
from candlemill.schemas import VALUE_COLUMNS
from candlemill.session import materialize
from candlemill.sources.filesystem import Folder
from candlemill.sources.layers import RAW_KEY, layer_partition_columns, raw_layer
from candlemill.sources.partitioned import PartitionedTable

logger = logging.getLogger(__name__)


def import_history(raw: DataFrame, raw_folder: str, by_ticker: bool = False) -> None:
    """Bootstrap a raw layer from historical rows, keeping the latest version per day and ticker."""
    raw_layer(raw.sparkSession, raw_folder, by_ticker).overwrite(
        get_latest_versions(raw)
    )


def land_in_place(raw: DataFrame, raw_folder: str, by_ticker: bool = False) -> None:
    """Upsert raw rows into a layer with fixed file names, for readers that depend on them.

    Keeps the latest version per day and ticker. A streaming file source cannot detect these
    in-place updates; consume the storage events instead.
    """
    layer = raw_layer(raw.sparkSession, raw_folder, by_ticker)
    layer.upsert_newest(
        deduplicate_skewed_months(get_keyed_rows(raw)),
        ["data_extracao", "date"],
        even=True,
    )
    part_file_glob = "/".join(
        [*(f"{column}=*" for column in layer.partition_by), "part-*"]
    )
    Folder(raw.sparkSession, raw_folder).name_files(part_file_glob, RAW_FILE_STEM)


def land_downloads(
    downloads: DataFrame,
    symbols: DataFrame,
    raw_folder: str,
    days: int = DOWNLOAD_DAYS,
    by_ticker: bool = False,
    skipped_folder: str | None = None,
) -> DataFrame:
    """Upsert the monitored symbols' downloads into the raw layer and return the ingested rows.

    Only the fetched days and tickers are replaced, and nothing is written if there are none.
    Downloads without data are skipped, and recorded in ``skipped_folder`` if one is given.
    """
    if skipped_folder:
        _write_rejects(
            find_skipped_downloads(downloads, symbols, days),
            skipped_folder,
            "download_id",
        )
    rows = materialize(downloads_to_raw(downloads, symbols, days))
    if row_count := rows.count():
        raw_layer(downloads.sparkSession, raw_folder, by_ticker).upsert(rows)
        logger.info("Landed %d rows in %s", row_count, raw_folder)
    else:
        logger.warning("No rows to land in %s", raw_folder)
    return rows


def land_run_day(
    downloads: DataFrame, symbols: DataFrame, day: dt.date, raw_folder: str, **options
) -> DataFrame:
    """Ingest the downloads fetched on ``day`` (nightly run). See ``land_downloads`` for options."""
    start = F.lit(str(day)).cast("timestamp_ntz")
    fetched_at = F.col("fetched_at")
    daily_downloads = downloads.where(
        (fetched_at >= start) & (fetched_at < start + dt.timedelta(days=1))
    )
    return land_downloads(daily_downloads, symbols, raw_folder, **options)


def land_each_run_day(
    downloads: DataFrame, symbols: DataFrame, raw_folder: str, by_ticker: bool = False
) -> DataFrame:
    """Backfill missed nightly runs, one per fetch date in ``downloads``, oldest first.

    Returns the full layer with an ``action`` per row: ``kept``, ``replaced`` or ``added``.
    """
    layer = raw_layer(downloads.sparkSession, raw_folder, by_ticker)
    key_columns = list(RAW_KEY)
    layer.recover()
    run_dates = sorted(
        row[0] for row in downloads.select(run_day()).distinct().collect()
    )
    lookback_offsets = [dt.timedelta(days=n + 1) for n in range(DOWNLOAD_DAYS)]
    candidate_days = {
        str(run_date - offset) for run_date in run_dates for offset in lookback_offsets
    }
    existing_keys = materialize(
        layer.read(candidate_days).select(
            *key_columns, F.lit("replaced").alias("action")
        )
    )
    batches = [
        land_run_day(downloads, symbols, run_date, raw_folder, by_ticker=by_ticker)
        for run_date in run_dates
    ]
    ingested_keys = (
        reduce(DataFrame.union, batches, layer.read([])).select(*key_columns).distinct()
    )
    actions = ingested_keys.join(existing_keys, key_columns, "left").fillna(
        {"action": "added"}
    )
    # Partitions outside every download's lookback window are unchanged, so they skip the join.
    unaffected = layer.read(set(layer.partitions()) - candidate_days)
    return (
        layer.read(candidate_days)
        .join(actions, key_columns, "left")
        .unionByName(unaffected, allowMissingColumns=True)
        .select(
            *key_columns,
            *VALUE_COLUMNS,
            "data_extracao",
            F.coalesce("action", F.lit("kept")).alias("action"),
        )
    )


def land_extract_files(
    files: DataFrame, raw_folder: str, rejects_folder: str, by_ticker: bool = False
) -> DataFrame:
    """Upsert single-symbol CSV files into a raw layer of uncast strings and return that layer.

    Rejected files and skipped lines are recorded in ``rejects_folder`` with the reason.
    """
    _write_rejects(find_extract_rejects(files), rejects_folder, "file_id")
    layer = PartitionedTable(
        files.sparkSession,
        raw_folder,
        EXTRACTED_SCHEMA,
        RAW_KEY,
        layer_partition_columns(by_ticker),
    )
    layer.upsert_newest(parse_extract_files(files), ["data_extracao", "file_id"])
    return layer.read()


def land_wide_extracts(
    extracts: DataFrame, raw_folder: str, by_ticker: bool = False
) -> DataFrame:
    """Upsert multi-symbol CSV files into the raw layer and return that layer.

    Files are often ingested long after they were fetched, so newer existing rows are preserved.
    """
    layer = raw_layer(extracts.sparkSession, raw_folder, by_ticker)
    layer.upsert_newest(wide_extracts_to_raw(extracts), ["data_extracao"])
    return layer.read()


def _write_rejects(rejects: DataFrame, folder: str, source_id_column: str) -> None:
    """Append rejects for sources not yet recorded, partitioned by fetch month."""
    with_month = rejects.withColumn("fetch_month", format_month(F.col("fetched_at")))
    PartitionedTable.like(
        with_month, folder, (source_id_column,), "fetch_month"
    ).append_new(with_month)
