"""Windows and partitioning helpers for per-ticker time series.

A ticker has at most one bar per day, so its series is limited to about 250 rows per year.
"""

from collections.abc import Callable, Iterator, Sequence
from urllib.parse import unquote

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

import candlemill
from candlemill.sources.filesystem import Folder

# Pickle functions for Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(candlemill)

# Each sort in a task needs about ten times the rows' Parquet size in memory.
TASK_FILE_BYTES = 8 * 2**20
_FILE_SAMPLE_SIZE = 64


def estimate_num_partitions(df: DataFrame) -> int | None:
    """Estimate a partition count from the input file size; None if default parallelism is enough."""
    num_partitions = -(-_estimate_input_bytes(df) // TASK_FILE_BYTES)
    return (
        num_partitions
        if num_partitions > df.sparkSession.sparkContext.defaultParallelism
        else None
    )


def by_ticker(df: DataFrame) -> DataFrame:
    """Repartition by ticker, scaling the partition count with the input file size.

    Adaptive query execution only coalesces a window's partitions, so with the session's fixed
    partition count each task would sort a fixed fraction of the data, however large the input.
    """
    num_partitions = estimate_num_partitions(df)
    return (
        df.repartition(num_partitions, "ticker")
        if num_partitions
        else df.repartition("ticker")
    )


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by trading day."""
    return Window.partitionBy("ticker").orderBy("data_pregao")


def trailing_window(num_bars: int) -> WindowSpec:
    """Return a per-ticker window of up to ``num_bars`` bars, ending at the current one."""
    return ticker_window().rowsBetween(1 - num_bars, Window.currentRow)


def preceding_window(num_bars: int) -> WindowSpec:
    """Return a per-ticker window of the ``num_bars`` bars before the current one."""
    return ticker_window().rowsBetween(-num_bars, -1)


def expanding_window() -> WindowSpec:
    """Return a per-ticker window of all bars up to and including the current one."""
    return ticker_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def daily_moves(bars: DataFrame) -> DataFrame:
    """Return the unrounded open-to-close percent change as ``move``, where both prices are positive."""
    valid_bars = bars.where((F.col("open") > 0) & (F.col("close") > 0))
    percent_change = (F.try_divide("close", "open") - 1) * 100
    return valid_bars.select("ticker", "data_pregao", percent_change.alias("move"))


def map_series(
    df: DataFrame,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    order: Sequence[str] = ("data_pregao",),
) -> DataFrame:
    """Apply ``func`` to pandas batches of complete ticker series, sorted by ticker and then ``order``.

    Use this for recurrences that window functions cannot express. Unlike ``applyInPandas``, it passes
    many tickers per call, which avoids per-group overhead and lets NumPy vectorize across them.
    """

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffered = None
        for batch in batches:
            pdf = pd.concat([buffered, batch], ignore_index=True)
            is_last_ticker = pdf["ticker"] == pdf["ticker"].iat[-1]
            buffered = pdf[is_last_ticker].reset_index(drop=True)
            if not is_last_ticker.all():
                yield func(pdf[~is_last_ticker])
        if buffered is not None:
            yield func(buffered)

    sorted_df = by_ticker(df).sortWithinPartitions("ticker", *order)
    return sorted_df.mapInPandas(process_batches, schema)


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the input files, extrapolating from a sample if there are many."""
    files = sorted(df.inputFiles())
    sampled_files = files[:: len(files) // _FILE_SAMPLE_SIZE + 1]
    sizes = [Folder(df.sparkSession, unquote(path)).size() for path in sampled_files]
    return sum(sizes) * len(files) // max(len(sizes), 1)
