"""The trading calendar and alignment of ticker series to it.

DataFrames with one row per day have about 250 rows a year regardless of data volume. They are the
only ones that the library broadcasts without a size check or sorts in a single partition.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def calendar_window() -> WindowSpec:
    """Return an unpartitioned window ordered by date, for DataFrames with one row per day."""
    return Window.orderBy("data_pregao")


def market_days(bars: DataFrame) -> DataFrame:
    """Return the distinct days on which any ticker has a bar."""
    return bars.select("data_pregao").distinct()


def last_market_days(bars: DataFrame, num_days: int) -> DataFrame:
    """Return the latest ``num_days`` market days."""
    return market_days(bars).orderBy(F.desc("data_pregao")).limit(num_days)


def market_calendar(bars: DataFrame) -> DataFrame:
    """Return market days with a 1-based ``session`` number and the previous and next market day."""
    return market_days(bars).withColumns(
        {
            "session": F.row_number().over(calendar_window()),
            "day_before": F.lag("data_pregao").over(calendar_window()),
            "day_after": F.lead("data_pregao").over(calendar_window()),
        }
    )


def align_to_axis(
    series: DataFrame, axis: DataFrame, tickers: DataFrame | None = None
) -> DataFrame:
    """Reindex each ticker's series to the periods in ``axis``, filling gaps with nulls.

    ``axis`` is a single column of days or months that includes those of ``series``. ``tickers``
    defaults to the tickers in ``series``. The axis is sent to the tasks as one array and gaps are
    filled within each partition, so the full grid is never joined or shuffled.
    """
    (time_col,) = axis.columns
    value_cols = [name for name in series.columns if name not in (time_col, "ticker")]
    grouped = series.groupBy("ticker").agg(
        F.collect_list(F.struct(time_col, *value_cols)).alias("own")
    )
    if tickers is not None:
        grouped = tickers.select("ticker").join(grouped, "ticker", "left")
    observed = F.coalesce("own", F.array())
    periods = F.concat(observed[time_col], F.array_except("axis", observed[time_col]))
    # Missing periods come after the observed ones, so arrays_zip pads their values with nulls.
    rows = F.arrays_zip(periods, *[observed[name] for name in value_cols])
    return (
        grouped.withColumn("axis", axis.agg(F.collect_set(time_col)).scalar())
        .select("ticker", F.inline(rows).alias(time_col, *value_cols))
        .select(time_col, "ticker", *value_cols)
    )
