"""Queries that ingest vendor data or maintain the raw layer."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.downloads import find_skipped_downloads
from candlemill.operators.extracts import find_extract_rejects, unpivot_wide
from candlemill.plans import landing, upkeep
from candlemill.queries import inputs
from candlemill.session import scratch_folder
from candlemill.sources.layers import raw_layer
from candlemill.sources.tables import read_table, table_path


def land_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all downloads of monitored symbols into a new raw layer and read it back."""
    folder = scratch_folder(spark, "land-downloads")
    landing.land_downloads(
        inputs.read_downloads(spark, data_dir),
        inputs.read_symbols(spark, data_dir),
        f"{folder}/raw",
        skipped_folder=f"{folder}/skipped",
    )
    return raw_layer(spark, f"{folder}/raw").read()


def skipped_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return downloads of monitored symbols that yield no raw rows, with the skip reason."""
    downloads = inputs.read_downloads(spark, data_dir)
    symbols = inputs.read_symbols(spark, data_dir)
    return find_skipped_downloads(downloads, symbols)


def land_scheduled_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly upsert for each download day; mark rows as kept, replaced or added."""
    folder = scratch_folder(spark, "nightly-raw")
    landing.import_history(inputs.raw(spark, data_dir), folder)
    downloads = inputs.read_downloads(spark, data_dir)
    symbols = inputs.read_symbols(spark, data_dir)
    return landing.land_each_run_day(downloads, symbols, folder)


def land_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest single-symbol vendor CSV files into a string-typed raw layer and read it back."""
    folder = scratch_folder(spark, "land-extracts")
    files = read_table(spark, data_dir, "extract_files")
    return landing.land_extract_files(files, f"{folder}/raw", f"{folder}/rejects")


def rejected_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected single-symbol CSV files and lines, with the rejection reason."""
    return find_extract_rejects(read_table(spark, data_dir, "extract_files"))


def unpivot_wide_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot multi-symbol vendor CSV files into one typed row per line and ticker."""
    return unpivot_wide(read_table(spark, data_dir, "wide_extracts"))


def land_wide_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest multi-symbol vendor CSV files into a new raw layer and read it back."""
    extracts = read_table(spark, data_dir, "wide_extracts")
    return landing.land_wide_extracts(extracts, scratch_folder(spark, "land-wide"))


def compact_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact raw rows into monthly files of each bar's latest version and read them back."""
    return upkeep.compact_raw(
        inputs.raw(spark, data_dir), scratch_folder(spark, "compact")
    )


def merge_raw_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the typed, all-string and legacy raw tables into one typed layer."""
    names = ("raw_bars", "text_bars", "legacy_bars")
    sources = {name: spark.read.parquet(table_path(data_dir, name)) for name in names}
    return upkeep.merge_schemas(sources, scratch_folder(spark, "merge-schemas"))


def type_and_quarantine_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the rows ingested as strings and return each with its quarantine status."""
    text_rows = read_table(spark, data_dir, "text_bars")
    return upkeep.cast_and_quarantine(text_rows, scratch_folder(spark, "quarantine"))


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct revision of each bar with its validity interval."""
    folder = scratch_folder(spark, "history")
    return upkeep.write_revision_history(inputs.raw(spark, data_dir), folder)
