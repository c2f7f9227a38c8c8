"""Export CSV reports from the refined table and build dashboard views from the exports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.reports import dashboard, summaries
from candlemill.sources.export import read_csv, read_daily_view, write_csv

logger = logging.getLogger(__name__)

DASHBOARD_VIEWS = {
    "panels": dashboard.panels,
    "overview": dashboard.period_performance,
    "cards": dashboard.ticker_cards,
    "table": dashboard.latest_rows,
    "prices": dashboard.price_grid,
    "ranges": dashboard.range_grid,
    "months": dashboard.monthly_grid,
    "volumes": dashboard.volume_share,
    "axes": dashboard.axes,
}


def export_daily_view(refined: DataFrame, results_folder: str) -> str:
    """Export the daily view as quoted CSV, sorted by ticker and day; return the output path."""
    return write_csv(summaries.daily_view(refined), results_folder, "daily_view")


def dashboard_from_export(
    spark: SparkSession,
    export_folder: str,
    ticker: str = dashboard.ALL_TICKERS,
    view: str = "panels",
    symbols: DataFrame | None = None,
) -> DataFrame:
    """Return the data for one of the ``DASHBOARD_VIEWS``, for a single ticker or ``ALL``.

    The overview requires ``symbols`` to look up company names.
    """
    daily = dashboard.filter_by_ticker(read_daily_view(spark, export_folder), ticker)
    if view != "overview":
        return DASHBOARD_VIEWS[view](daily)
    if symbols is None:
        raise ValueError("the overview needs the symbols for its company names")
    return dashboard.period_performance(daily, symbols)


def run_reports(
    table: str,
    symbols: DataFrame,
    results_folder: str,
    ticker: str,
    compression: str = "none",
) -> DataFrame:
    """Run the standard reports on the published ``table`` and write each under ``results_folder``.

    ``ticker`` selects whose latest bars are listed. Returns one row per ticker, read back from the
    exported files, with its summary, month count and dashboard overview metrics.
    ``compression`` applies only to the daily view, whose CSV is several times the table's size.
    """
    spark, output_paths = symbols.sparkSession, {}
    reports = summaries.standard_reports(spark.table(table), ticker)
    for name, report in reports.items():
        codec = compression if name == "daily_view" else "none"
        output_paths[name] = write_csv(report, results_folder, name, codec)
        logger.info("Saved %s", output_paths[name])

    def read_report(name: str) -> DataFrame:
        return read_csv(spark, output_paths[name], reports[name].schema)

    month_counts = (
        read_report("monthly_comparison")
        .groupBy("ticker")
        .agg(F.count("*").alias("months"))
    )
    overview = dashboard_from_export(
        spark, output_paths["daily_view"], view="overview", symbols=symbols
    )
    return (
        read_report("ticker_summary")
        .join(month_counts, "ticker")
        .join(
            overview.select(
                "ticker", "company", "last_close", "change_pct", "direction"
            ),
            "ticker",
        )
    )
