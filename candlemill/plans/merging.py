"""Incremental updates to the refined table.

A bar affects its month's aggregates and subsequent moving averages, so each affected ticker is
recomputed from its earliest affected month. Only date partitions with changed rows are rewritten.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import format_date, format_month
from candlemill.operators.joins import KeySet, diff_rows
from candlemill.operators.ranking import top_per_group
from candlemill.operators.refine import LOOKBACK_BARS, as_bars, refine_bars
from candlemill.operators.versions import get_keyed_rows, last_bars_of
from candlemill.schemas import BAR_KEY, REFINED_SCHEMA
from candlemill.session import materialize
from candlemill.sources.partitioned import PartitionedTable
from candlemill.sources.raw_files import RawFiles
from candlemill.sources.versions import VersionStore

# Reads the bars for the given months and tickers.
BarReader = Callable[[list[str], KeySet], DataFrame]


def merge_raw_rows(
    raw: DataFrame,
    version_store: VersionStore,
    refined: PartitionedTable,
    history: RawFiles | None = None,
) -> DataFrame:
    """Merge new, late and corrected raw rows into the refined layer; return the changed rows.

    ``version_store`` must track every stored bar, which holds if the layer starts empty. For a
    layer populated by another job, pass the raw files it was built from as ``history``.
    """
    refined.recover()
    is_initial_load = not refined.partitions()
    if not version_store.is_primed():
        if not is_initial_load and history is None:
            raise ValueError(
                f"{refined.path} is not empty; name the raw files it was built from"
            )
        version_store.prime(None if is_initial_load else history.read())
    incoming = version_store.absorb(raw)
    if is_initial_load:
        refined.overwrite(refine_bars(version_store.bars()))
        return refined.read().withColumn("action", F.lit("insert"))

    changes = _compute_changes(
        refined, incoming, version_store.months(), version_store.bars
    )
    deleted = changes.where(F.col("action") == "delete")
    if months := version_store.table.partitions_of(deleted):
        if not deleted.join(
            version_store.table.read(months), list(BAR_KEY), "left_anti"
        ).isEmpty():
            raise ValueError(
                f"another job has added bars to {refined.path}; start a new state"
            )
    _apply_changes(refined, changes)
    return changes


def reload_bars(keys: KeySet, raw: RawFiles, refined: PartitionedTable) -> DataFrame:
    """Reload the bars for the given ticker-day keys from raw files; return the changed rows.

    A bar is deleted if its file is missing or has no close. Other bars keep their stored values.
    """
    reload_days = set(refined.partitions_of(_with_partition_columns(keys.keys)))
    reloaded = materialize(
        keys.thinned(get_keyed_rows(raw.read(reload_days.__contains__)), last_bars_of)
    )
    refined.recover()
    stored_days = refined.partitions()

    def read_bars(months: list[str], tickers: KeySet) -> DataFrame:
        requested_days = {day for day in stored_days if day[:7] in months}
        # Days with no keys to reload skip the join, which would shuffle them for all tickers.
        unaffected, affected = (
            as_bars(refined.read(days))
            for days in (requested_days - reload_days, requested_days & reload_days)
        )
        retained = affected.join(keys.keys, list(BAR_KEY), "left_anti")
        replacements = reloaded.where(F.col("ano_mes").isin(months)).select(
            unaffected.columns
        )
        return tickers.of(
            unaffected.unionByName(retained).unionByName(replacements)
        ).select(unaffected.columns)

    all_months = sorted({day[:7] for day in (*stored_days, *reload_days)})
    changes = _compute_changes(
        refined, _with_partition_columns(keys.keys), all_months, read_bars
    )
    _apply_changes(refined, changes)
    return changes


def read_bars_with_lookback(
    start_months: KeySet,
    earliest_month: str,
    months: list[str],
    read_bars: BarReader,
    lookback: int,
) -> DataFrame:
    """Read each ticker's bars from its ``since`` month on, plus ``lookback`` or more prior bars.

    The month before ``earliest_month`` covers the lookback for nearly all tickers. Older months are
    scanned only for tickers that still lack history (halted, thinly traded or new), if any.
    """
    older_months = [month for month in months if month < earliest_month][:-1]
    recent_bars = read_bars(months[len(older_months) :], start_months)
    if not older_months:
        return recent_bars
    recent_bars = materialize(recent_bars)
    prior_bars = start_months.of(recent_bars).where(F.col("ano_mes") < F.col("since"))
    complete_tickers = (
        prior_bars.groupBy("ticker").count().where(F.col("count") >= lookback)
    )
    incomplete_tickers = KeySet(
        start_months.keys.join(complete_tickers, "ticker", "left_anti"), ["ticker"]
    )
    if incomplete_tickers.keys.isEmpty():
        return recent_bars
    lookback_bars = top_per_group(
        read_bars(older_months, incomplete_tickers),
        ["ticker"],
        [F.desc("data_pregao")],
        lookback,
    )
    return recent_bars.unionByName(lookback_bars.drop("position"))


def _compute_changes(
    refined: PartitionedTable,
    affected_keys: DataFrame,
    months: list[str],
    read_bars: BarReader,
) -> DataFrame:
    """Recompute the rows that depend on ``affected_keys`` and diff them against the stored rows."""
    start_months = KeySet(
        affected_keys.groupBy("ticker").agg(F.min("ano_mes").alias("since")), ["ticker"]
    )
    earliest_month = start_months.keys.agg(F.min("since")).first()[0]
    if earliest_month is None:
        return refined.read([]).withColumn("action", F.lit("update"))

    def filter_affected(df: DataFrame) -> DataFrame:
        return (
            start_months.of(df)
            .where(F.col("ano_mes") >= F.col("since"))
            .select(*REFINED_SCHEMA.names)
        )

    stored = refined.read(
        [day for day in refined.partitions() if day >= earliest_month]
    )
    recomputed = refine_bars(
        read_bars_with_lookback(
            start_months, earliest_month, months, read_bars, LOOKBACK_BARS
        )
    )
    return materialize(
        diff_rows(filter_affected(stored), filter_affected(recomputed), BAR_KEY)
    )


def _apply_changes(refined: PartitionedTable, changes: DataFrame) -> None:
    if not changes.isEmpty():
        refined.upsert(changes.where(F.col("action") != "delete"), replacing=changes)


def _with_partition_columns(keys: DataFrame) -> DataFrame:
    day = F.col("data_pregao")
    return keys.withColumns(
        {"data_particao": format_date(day), "ano_mes": format_month(day)}
    )
