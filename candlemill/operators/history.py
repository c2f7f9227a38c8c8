"""Version history and point-in-time values of bars.

A frequently fetched bar can have an unbounded number of versions. For these skewed keys, every step
runs in two stages: first within each landing day, which has at most one version per second, and then
across the reduced daily results. All other bars need a single shuffle.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions.dates import format_date
from candlemill.functions.figures import rounded
from candlemill.operators.ranking import first_per_group
from candlemill.operators.refine import MOVING_AVERAGE_BARS
from candlemill.operators.series import by_ticker, map_series
from candlemill.operators.versions import (
    find_skewed_months,
    get_keyed_rows,
    newest_first,
    split_by_skew,
)
from candlemill.schemas import BAR_KEY, VALUE_COLUMNS
from candlemill.session import materialize

_BAR_LANDING_DAY_KEY = (*BAR_KEY, "landing_day")


def get_all_versions(raw: DataFrame) -> DataFrame:
    """Return one row per bar and download, resolving duplicates by the latest ``date`` timestamp."""
    return _deduplicate_versions(get_keyed_rows(raw))


def link_versions(raw: DataFrame, is_valid: Column, *columns: str) -> DataFrame:
    """Return the valid versions, each with ``columns`` of the prior valid version in ``previous``."""
    non_skewed, skewed = (
        versions.where(is_valid) for versions in _split_versions_by_skew(raw)
    )
    bar_window = Window.partitionBy(*BAR_KEY).orderBy("data_extracao")
    linked = non_skewed.withColumn(
        "previous", F.lag(F.struct(*columns)).over(bar_window)
    )
    return linked.unionByName(with_previous_version(skewed, *columns))


def link_versions_split_by_skew(
    raw: DataFrame, is_valid: Column, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return the links of ``link_versions`` as two DataFrames, the first including the current bars.

    The first is partitioned by ticker and flags each bar's latest version, valid or not, as
    ``current``. For skewed ticker-months it holds only those versions, with a null ``previous``;
    their linked versions are in the second.
    """
    keyed = get_keyed_rows(raw)
    non_skewed, skewed = split_by_skew(keyed, materialize(find_skewed_months(keyed)))
    skewed = materialize(_deduplicate_versions(skewed))
    latest_skewed = first_per_group(skewed, BAR_KEY, newest_first()).select(
        non_skewed.columns
    )
    bar_window = Window.partitionBy(*BAR_KEY).orderBy("data_extracao")
    preceding_rows = bar_window.rowsBetween(Window.unboundedPreceding, -1)
    last_valid = F.last(F.when(is_valid, F.struct(*columns)), ignorenulls=True)
    series = _deduplicate_versions(
        by_ticker(non_skewed.union(latest_skewed))
    ).withColumns(
        {
            "previous": F.when(is_valid, last_valid.over(preceding_rows)),
            "current": F.lead("data_pregao").over(bar_window).isNull(),
        }
    )
    return series, with_previous_version(skewed.where(is_valid), *columns)


def with_previous_version(versions: DataFrame, *columns: str) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the bar's preceding version, if any."""
    state = F.struct(*columns)
    day_window = Window.partitionBy(*_BAR_LANDING_DAY_KEY).orderBy("data_extracao")
    linked = versions.withColumns(
        {
            "previous": F.lag(state).over(day_window),
            "_next": F.lead("data_extracao").over(day_window),
        }
    )
    # Only the first and last versions of each landing day need to share a partition across days.
    is_interior = F.col("previous").isNotNull() & F.col("_next").isNotNull()
    cross_day_window = Window.partitionBy(*BAR_KEY, "_inside").orderBy("data_extracao")
    return (
        linked.withColumn("_inside", F.when(is_interior, F.col("landing_day")))
        .withColumn(
            "previous", F.coalesce("previous", F.lag(state).over(cross_day_window))
        )
        .drop("_next", "_inside")
    )


def build_revision_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per bar revision and its validity interval.

    Consecutive identical versions form one revision; reverting to earlier values starts a new one.
    """
    non_skewed, skewed = _split_versions_by_skew(raw)
    merged = _merge_daily_runs(
        materialize(_group_unchanged_runs(skewed, _BAR_LANDING_DAY_KEY))
    )
    return merged.unionByName(
        _group_unchanged_runs(non_skewed, BAR_KEY).withColumnRenamed("run", "revision")
    )


def _merge_daily_runs(runs: DataFrame) -> DataFrame:
    """Merge runs computed per landing day into revisions that can span days."""
    run = F.col("run")
    has_next_run = F.col("valid_to").isNotNull()
    is_interior = (run > 1) & has_next_run
    # Only a landing day's first and last runs can span days, so the window excludes interior runs.
    bar_window = Window.partitionBy(*BAR_KEY).orderBy("valid_from")
    boundary_runs = (
        runs.where(~is_interior)
        .withColumns(
            {
                "new_states": F.when(run > 1, run - 1).otherwise(
                    _has_changed(bar_window).cast("int")
                ),
                "opens_day": has_next_run,
                "next_from": F.lead("valid_from").over(bar_window),
            }
        )
        .withColumn("revision", F.sum("new_states").over(bar_window).cast("int"))
    )
    boundary_revisions = boundary_runs.groupBy(
        *BAR_KEY, "revision", *VALUE_COLUMNS
    ).agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by(F.coalesce("valid_to", "next_from"), "valid_from").alias("valid_to"),
        F.sum("downloads").alias("downloads"),
    )
    interior_revisions = (
        runs.where(is_interior)
        .join(
            boundary_runs.where("opens_day").select(*_BAR_LANDING_DAY_KEY, "revision"),
            list(_BAR_LANDING_DAY_KEY),
        )
        .withColumn("revision", F.col("revision") + run - 1)
    )
    return boundary_revisions.unionByName(
        interior_revisions.select(*boundary_revisions.columns)
    )


def point_in_time_averages(raw: DataFrame) -> DataFrame:
    """Return each bar's close and moving average as of its first download, plus the current values."""
    schema = (
        "ticker string, data_pregao date, first_landed string, "
        "close_then double, average_then double, close_now double, average_now double"
    )
    replayed = map_series(
        _filter_visible_versions(raw),
        _replay_versions,
        schema,
        ["data_pregao", "data_extracao"],
    )
    return replayed.withColumns(
        {name: rounded(F.col(name)) for name in ("average_then", "average_now")}
    )


def _deduplicate_versions(keyed: DataFrame) -> DataFrame:
    versions = first_per_group(keyed, [*BAR_KEY, "data_extracao"], [F.desc("date")])
    return versions.withColumn("landing_day", format_date(F.col("data_extracao")))


def _split_versions_by_skew(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split versions into non-skewed ticker-months, partitioned by ticker, and skewed ones."""
    non_skewed, skewed = split_by_skew(get_keyed_rows(raw))
    return _deduplicate_versions(by_ticker(non_skewed)), _deduplicate_versions(skewed)


def _has_changed(window: WindowSpec) -> Column:
    state = F.struct(*VALUE_COLUMNS)
    return ~state.eqNullSafe(F.lag(state).over(window))


def _group_unchanged_runs(versions: DataFrame, group_by: tuple[str, ...]) -> DataFrame:
    """Collapse consecutive identical versions in each group into runs, numbered from 1 in ``run``."""
    window = Window.partitionBy(*group_by).orderBy("data_extracao")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining = F.count("*").over(full_window) - F.row_number().over(window) + 1
    flagged = versions.withColumns(
        {"changed": _has_changed(window), "remaining": remaining}
    )
    return flagged.where("changed").select(
        *group_by,
        *VALUE_COLUMNS,
        F.row_number().over(window).alias("run"),
        F.col("data_extracao").alias("valid_from"),
        F.lead("data_extracao").over(window).alias("valid_to"),
        (F.col("remaining") - F.lead("remaining", default=0).over(window)).alias(
            "downloads"
        ),
    )


def _filter_visible_versions(raw: DataFrame) -> DataFrame:
    """Keep the versions that may have been current when any of the ticker's bars first landed.

    These are the last versions of each landing day, plus those current at any bar's first download
    of that day. The remaining row count per ticker is bounded by the calendar.
    """
    fetched_at = F.col("data_extracao")
    replaced_at = F.col("replaced")
    ticker_day_window = Window.partitionBy("ticker", "landing_day")
    bar_day_window = Window.partitionBy("ticker", "landing_day", "data_pregao").orderBy(
        fetched_at
    )
    is_visible = F.exists(
        "firsts",
        lambda first_fetch: (fetched_at <= first_fetch) & (first_fetch < replaced_at),
    )
    return (
        get_all_versions(raw)
        .repartition("ticker", "landing_day")
        .withColumns(
            {
                "first": F.min(fetched_at).over(bar_day_window),
                "replaced": F.lead(fetched_at).over(bar_day_window),
            }
        )
        .withColumn("firsts", F.collect_set("first").over(ticker_day_window))
        .where(replaced_at.isNull() | is_visible)
        .select(*BAR_KEY, "data_extracao", "close")
    )


def _replay_versions(versions: pd.DataFrame) -> pd.DataFrame:
    """Reduce each ticker's complete, sorted versions to one row per active bar."""
    is_first_version = ~versions.duplicated(list(BAR_KEY)).to_numpy()
    first_idx = np.flatnonzero(is_first_version)
    last_idx = np.append(first_idx[1:], len(versions)) - 1
    bars = versions.iloc[first_idx]
    num_prior_bars = bars.groupby("ticker", sort=False).cumcount().to_numpy()
    closes = versions["close"].to_numpy()
    fetch_ranks, fetch_times = pd.factorize(versions["data_extracao"], sort=True)
    # Versions are sorted by this composite key, so an as-of lookup is a binary search.
    sort_keys = (np.cumsum(is_first_version) - 1) * len(fetch_times) + fetch_ranks

    def compute_averages(as_of: np.ndarray) -> np.ndarray:
        """Average up to five closes known at each bar's ``as_of`` rank, using a vectorized backward scan."""
        window = np.zeros((MOVING_AVERAGE_BARS, len(bars)))
        counts = np.zeros(len(bars), dtype=int)
        pending, offset = np.arange(len(bars)), 0
        while pending.size:
            bar_idx = pending - offset
            version_idx = (
                np.searchsorted(
                    sort_keys, bar_idx * len(fetch_times) + as_of[pending], "right"
                )
                - 1
            )
            has_close = (version_idx >= first_idx[bar_idx]) & ~np.isnan(
                closes[version_idx]
            )
            matched = pending[has_close]
            window[counts[matched], matched] = closes[version_idx[has_close]]
            counts[matched] += 1
            offset += 1
            is_pending = (counts < MOVING_AVERAGE_BARS) & (num_prior_bars >= offset)
            pending = np.flatnonzero(is_pending)
        # Sum the oldest close first, as the refined table does, so that rounding matches.
        return sum(window[::-1]) / np.maximum(counts, 1)

    replayed = bars[list(BAR_KEY)].assign(
        first_landed=bars["data_extracao"],
        close_then=closes[first_idx],
        average_then=np.where(
            np.isnan(closes[first_idx]),
            np.nan,
            compute_averages(fetch_ranks[first_idx]),
        ),
        close_now=closes[last_idx],
        average_now=compute_averages(np.full(len(bars), len(fetch_times) - 1)),
    )
    return replayed.dropna(subset="close_now")
