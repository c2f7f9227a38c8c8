"""Per-bar state from which incremental jobs recompute their output."""

import json
from collections import Counter
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators.joins import KeySet
from candlemill.operators.ranking import first_per_group
from candlemill.operators.versions import (
    get_keyed_rows,
    newest_first,
    filter_active_bars,
)
from candlemill.schemas import (
    BAR_KEY,
    DATE,
    RAW_SCHEMA,
    STRING,
    VALUE_COLUMNS,
    columns_of,
    schema_of,
)
from candlemill.session import materialize
from candlemill.sources.filesystem import Folder
from candlemill.sources.partitioned import PartitionedTable

VERSIONS_SCHEMA = schema_of(
    data_pregao=DATE,
    **columns_of(RAW_SCHEMA, "ticker", "date", *VALUE_COLUMNS, "data_extracao"),
    ano_mes=STRING,
)

COMPACT_AFTER = 16

_APPENDS, _PRIMED = "_appends.json", "_primed"


class BarLog:
    """A merge-on-read log of bar records, partitioned by month.

    ``deduplicate`` must reduce the records to one per bar, regardless of their order or number.
    Each batch appends only its own deduplicated rows, and reads deduplicate only the requested
    keys. A month is compacted after ``COMPACT_AFTER`` appends, which caps the rows per bar.
    """

    def __init__(
        self, table: PartitionedTable, deduplicate: Callable[[DataFrame], DataFrame]
    ):
        self.table = table
        self._thin = deduplicate
        self._folder = Folder(table.spark, table.path)

    def months(self) -> list[str]:
        """Return the stored months, sorted."""
        return self.table.partitions()

    def add(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` by bar, then append and return the result. Reads ``df`` only once."""
        incoming_df = materialize(self._thin(df.select(*self.table.schema.names)))
        counts = self._appends() + Counter(self.table.partitions_of(incoming_df))
        # Deduplication already distributed the rows evenly, and compaction merges the files later.
        self.table.append(incoming_df, rebalance=False)
        if to_compact := [
            month for month, count in counts.items() if count >= COMPACT_AFTER
        ]:
            self.table.merge(to_compact, self._thin)
        self._folder.write_text(
            _APPENDS, json.dumps({**counts, **dict.fromkeys(to_compact, 1)})
        )
        return incoming_df

    def update(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Append ``df`` via ``add``; return the appended rows and the merged state of those bars.

        Only months that existed before the append are read back.
        """
        self.table.recover()
        existing = self.months()
        incoming_df = self.add(df)
        month_exists = F.col("ano_mes").isin(existing)
        if not existing or not (
            months := self.table.partitions_of(incoming_df.where(month_exists))
        ):
            return incoming_df, incoming_df
        affected_keys = KeySet(
            incoming_df.where(month_exists).select(*BAR_KEY), BAR_KEY
        )
        # If there are too many keys to broadcast, deduplication reuses the join's shuffle.
        merged_df = self._thin(affected_keys.of(self.table.read(months)))
        return incoming_df, incoming_df.where(~month_exists).unionByName(merged_df)

    def read(
        self, months: Collection[str] | None, key_filter: KeySet | None = None
    ) -> DataFrame:
        """Return one row per bar, optionally restricted by ``months`` and ``key_filter``."""
        df = self.table.read(months)
        # Few enough rows remain per ticker that downstream window functions can reuse this shuffle.
        return self._thin(
            (key_filter.of(df) if key_filter else df).repartition("ticker")
        )

    def _appends(self) -> Counter:
        try:
            return Counter(json.loads(self._folder.read_text(_APPENDS)))
        except json.JSONDecodeError:
            # A missing or partially written counter file only delays the next compaction.
            return Counter()


class VersionStore(BarLog):
    """Stores the latest version of each bar, including withdrawn bars.

    The refined table holds neither download times nor withdrawn bars, so this store is needed to
    determine whether an incoming row is newer than those already processed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            PartitionedTable(spark, folder, VERSIONS_SCHEMA, BAR_KEY, ("ano_mes",)),
            lambda df: first_per_group(df, BAR_KEY, newest_first()),
        )

    def absorb(self, raw: DataFrame) -> DataFrame:
        """Ingest raw rows and return their latest versions. Idempotent and order-independent."""
        return self.add(get_keyed_rows(raw))

    def bars(
        self, months: list[str] | None = None, key_filter: KeySet | None = None
    ) -> DataFrame:
        """Return the active bars, optionally restricted by ``months`` and ``key_filter``."""
        return filter_active_bars(self.read(months, key_filter))

    def is_primed(self) -> bool:
        """Return whether ``prime`` has completed."""
        return self._folder.contains(_PRIMED)

    def prime(self, history: DataFrame | None) -> None:
        """Bootstrap the store from the raw rows, if any, used to build the refined table."""
        if history is not None:
            self.absorb(history)
        self._folder.write_text(_PRIMED, "")
