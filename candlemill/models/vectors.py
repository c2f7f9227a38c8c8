"""Per-ticker vectors of daily returns for similarity search."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.cells import finite
from candlemill.operators.series import daily_moves

MIN_DAYS = 60

# A dense block of this many values takes 32 MB, regardless of the calendar length.
_BLOCK_CELLS = 2**22


def build_return_vectors(bars: DataFrame) -> DataFrame:
    """Build a mean-centered, L2-normalized return vector per ticker; missing days count as zero.

    Vectors are sparse: ``days`` since the Unix epoch, and their ``values``. Tickers with too few
    returns or zero variance are excluded.
    """
    dated_return = F.struct(F.unix_date("data_pregao").alias("day"), "move")
    series = (
        daily_moves(bars)
        .repartition("ticker")
        .groupBy("ticker")
        .agg(
            F.collect_list(dated_return).alias("moves"),
            F.avg("move").alias("mean"),
            F.sqrt(F.var_pop("move") * F.count("*")).alias("length"),
        )
        .where((F.size("moves") >= MIN_DAYS) & (finite(F.col("length")) > 0))
    )
    normalized = F.transform(
        "moves.move", lambda x: (x - F.col("mean")) / F.col("length")
    )
    return series.select(
        "ticker", F.col("moves.day").alias("days"), normalized.alias("values")
    )


def iter_dense_blocks(
    batches: Iterator[pd.DataFrame], sorted_days: np.ndarray
) -> Iterator[tuple[pd.Series, np.ndarray]]:
    """Yield blocks of tickers with their dense ticker-by-day matrix; missing returns are NaN."""
    rows_per_block = max(1, _BLOCK_CELLS // max(1, len(sorted_days)))
    for batch in batches:
        for start in range(0, len(batch), rows_per_block):
            block = batch.iloc[start : start + rows_per_block]
            matrix = np.full((len(block), len(sorted_days)), np.nan)
            row_indices = np.repeat(np.arange(len(block)), block["days"].map(len))
            col_indices = np.searchsorted(
                sorted_days, np.concatenate(block["days"].to_list())
            )
            matrix[row_indices, col_indices] = np.concatenate(block["values"].to_list())
            yield block["ticker"], matrix
