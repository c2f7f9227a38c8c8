"""Lookup joins and table diffs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.session import materialize

BROADCAST_BYTES = 32 * 2**20


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint if the materialized ``df`` fits the limit; otherwise leave it to a shuffle join.

    Spark would make the same choice at runtime, but only after shuffling the large side.
    """
    row_bytes = sum(_estimate_bytes(df[name], dtype) for name, dtype in df.dtypes)
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if total_bytes <= limit_bytes else df


class KeySet:
    """The distinct join keys a job processes, materialized and sized once for reuse across joins."""

    def __init__(self, keys: DataFrame, on: Sequence[str]):
        self.keys = materialize(keys)
        self._on = list(on)
        self._lookup = broadcast_if_small(self.keys, BROADCAST_BYTES)

    def of(self, df: DataFrame) -> DataFrame:
        """Inner join ``df`` to the key set, adding the key set's other columns."""
        return df.join(self._lookup, self._on)

    def thinned(
        self, df: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Join a skewed ``df`` to the keys, applying ``reduce_fn`` before a shuffle join or after a broadcast join."""
        return (
            self.of(reduce_fn(df))
            if self._lookup is self.keys
            else reduce_fn(self.of(df))
        )


def with_company(df: DataFrame, symbols: DataFrame, how: str = "left") -> DataFrame:
    """Add each ticker's ``company``. The symbol list grows, so Spark picks the join strategy by size."""
    return df.join(symbols.select("ticker", "company"), "ticker", how)


def filter_monitored(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep the rows whose ticker is in ``symbols``, which must be unique by ticker.

    Uses an inner join because Catalyst would push a semi join below the step that reduces skewed tickers.
    """
    return df.join(symbols.select("ticker"), "ticker").select(*df.columns)


def diff_rows(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the changed rows with an ``action`` of ``insert``, ``update`` or ``delete``.

    Deletes carry the old values; inserts and updates carry the new ones.
    """
    value_columns = [name for name in new.columns if name not in key]
    before, after = F.col("before"), F.col("after")
    joined = old.select(*key, F.struct(*value_columns).alias("before")).join(
        new.select(*key, F.struct(*value_columns).alias("after")), list(key), "full"
    )
    action = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        joined.where(~before.eqNullSafe(after))
        .select(*key, F.coalesce(after, before).alias("row"), action.alias("action"))
        .select(*key, "row.*", "action")
        .select(*new.columns, "action")
    )


def _estimate_bytes(value: Column, kind: str) -> Column:
    """Estimate a value's size in a row: an eight-byte slot plus any variable-length data."""
    if kind.startswith(("array", "map", "struct")):
        value = F.to_json(value)
    elif kind not in ("string", "binary"):
        return F.lit(8)
    return 8 + F.coalesce(F.octet_length(value), F.lit(0))
