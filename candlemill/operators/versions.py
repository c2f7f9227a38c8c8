"""Deduplicate raw rows into daily bars.

Downloads overlap, so each ticker and day has multiple versions. The latest is kept, ordered by
``data_extracao`` and then ``date`` as a string. If its close is null, the bar is treated as deleted.

Raw rows are heavily skewed toward frequently fetched tickers. Bars are not, since a ticker has at
most one per day. Windows partitioned by ticker therefore run only on bars, or on raw rows whose
skewed months have been split off or deduplicated.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.cells import prevent_inlining, finite
from candlemill.functions.dates import format_date, format_month, parse_day
from candlemill.operators.ranking import first_per_group
from candlemill.operators.series import by_ticker
from candlemill.schemas import BAR_KEY, MONTH_KEY, PRICE_COLUMNS, VALUE_COLUMNS

# A bar that arrives this many days after its trading date has missed the next day's run.
LATE_AFTER_DAYS = 2

# Skew threshold. Nightly 30-day downloads produce under 1,000 rows per ticker and month.
CROWDED_ROWS = 5000


def has_valid_key() -> Column:
    """Return a predicate matching raw rows with a non-null ticker and a valid date."""
    return F.col("ticker").isNotNull() & parse_day(F.col("date")).isNotNull()


def get_keyed_rows(raw: DataFrame) -> DataFrame:
    """Return raw rows with a ticker and valid date (``data_pregao``), nulling non-finite prices."""
    return (
        raw.withColumn("data_pregao", prevent_inlining(parse_day(F.col("date"))))
        .where(F.col("ticker").isNotNull() & F.col("data_pregao").isNotNull())
        .withColumns(
            {name: finite(F.col(name)) for name in PRICE_COLUMNS} | _partition_labels()
        )
    )


def newest_first() -> list[Column]:
    """Return the sort order that ranks a bar's versions from latest to earliest."""
    return [F.desc("data_extracao"), F.desc("date")]


def get_latest_versions(raw: DataFrame) -> DataFrame:
    """Return the latest version for each ticker and day, even if its close is null."""
    latest = first_per_group(get_keyed_rows(raw), BAR_KEY, newest_first())
    # Recompute the partition columns here to keep them out of the shuffle.
    return latest.withColumns(_partition_labels())


def filter_active_bars(versions: DataFrame) -> DataFrame:
    """Filter the latest versions to active bars, i.e. those with a non-null close."""
    bars = versions.where(F.col("close").isNotNull())
    return bars.select(*BAR_KEY, "ano_mes", *VALUE_COLUMNS, "data_extracao")


def current_bars(raw: DataFrame) -> DataFrame:
    """Return the latest version for each ticker and day, unless its close is null."""
    return filter_active_bars(get_latest_versions(raw))


def find_skewed_months(keyed: DataFrame) -> DataFrame:
    """Return the ticker-months with more than ``CROWDED_ROWS`` keyed rows."""
    row_counts = keyed.groupBy(*MONTH_KEY).count()
    return row_counts.where(F.col("count") > CROWDED_ROWS).select(*MONTH_KEY)


def split_by_skew(
    keyed: DataFrame, months: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split keyed rows into non-skewed (at most ``CROWDED_ROWS`` per ticker-month) and skewed.

    A ticker's non-skewed rows are bounded by its number of months, so they fit in a single task.
    Pass the skewed ``months`` if they are already computed.
    """
    skewed_months = F.broadcast(find_skewed_months(keyed) if months is None else months)
    return tuple(
        keyed.join(skewed_months, list(MONTH_KEY), how)
        for how in ("left_anti", "left_semi")
    )


def deduplicate_skewed_months(keyed: DataFrame) -> DataFrame:
    """Drop superseded versions in skewed ticker-months, leaving all other rows unchanged."""
    non_skewed, skewed = split_by_skew(keyed)
    return non_skewed.unionByName(first_per_group(skewed, BAR_KEY, newest_first()))


def current_bars_by_ticker(raw: DataFrame) -> DataFrame:
    """Compute ``current_bars`` with a shuffle by ticker that downstream windows can reuse."""
    repartitioned = by_ticker(deduplicate_skewed_months(get_keyed_rows(raw)))
    return last_bars_of(repartitioned.withColumns(_partition_labels()))


def last_bars_of(keyed: DataFrame) -> DataFrame:
    """Compute ``current_bars`` for rows already processed by ``get_keyed_rows``."""
    return filter_active_bars(first_per_group(keyed, BAR_KEY, newest_first()))


def filter_raw_by_date(
    raw: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Filter raw rows to an inclusive date range, comparing strings to allow Parquet pushdown."""
    end_exclusive = last_day + dt.timedelta(days=1)
    return raw.where(
        (F.col("date") >= str(first_day)) & (F.col("date") < str(end_exclusive))
    )


def get_landings(raw: DataFrame, since: dt.date) -> DataFrame:
    """Return raw layer writes on or after ``since``, one per partition, ticker and download."""
    recent = raw.where(F.col("data_extracao") >= str(since))
    return recent.select("ticker", "data_particao", "data_extracao").dropna().distinct()


def compact_versions(raw: DataFrame) -> DataFrame:
    """Return each bar's latest version with its version count and first extraction time."""
    key_columns = ["ticker", "data_particao", "ano_mes"]
    version_columns = ["data_extracao", "date"]
    latest_fields = [
        f"last.{name}" for name in ("date", *VALUE_COLUMNS, "data_extracao")
    ]
    return (
        get_keyed_rows(raw)
        .groupBy(*key_columns)
        .agg(
            F.max(F.struct(*version_columns, *VALUE_COLUMNS)).alias("last"),
            F.count_distinct(*version_columns).alias("versions"),
            F.min("data_extracao").alias("first_extracao"),
        )
        .select(*key_columns, *latest_fields, "versions", "first_extracao")
    )


def _partition_labels() -> dict[str, Column]:
    return {
        "data_particao": format_date(F.col("date")),
        "ano_mes": format_month(F.col("date")),
    }
