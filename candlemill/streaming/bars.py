"""Streaming jobs that process incoming raw rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators.joins import KeySet
from candlemill.operators.ranking import first_per_group
from candlemill.operators.refine import (
    MOVING_AVERAGE_BARS,
    monthly_summary,
    with_moving_average,
)
from candlemill.operators.series import ticker_window
from candlemill.operators.versions import LATE_AFTER_DAYS, get_keyed_rows
from candlemill.plans.merging import read_bars_with_lookback, merge_raw_rows
from candlemill.schemas import (
    BAR_KEY,
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    MONTH_KEY,
    MONTHLY_SCHEMA,
    RAW_SCHEMA,
    REFINED_SCHEMA,
    REFINED_NAMES,
    STRING,
    VALUE_COLUMNS,
    columns_of,
    schema_of,
)
from candlemill.sources.catalog import publish
from candlemill.sources.layers import refined_layer
from candlemill.sources.raw_files import RawFiles
from candlemill.sources.versions import BarLog, VersionStore
from candlemill.streaming.job import StreamJob

TYPED_LOG_SCHEMA = schema_of(
    **columns_of(RAW_SCHEMA, "ticker", "date", "data_extracao"),
    **columns_of(REFINED_SCHEMA, "data_pregao", *REFINED_NAMES.values(), "ano_mes"),
)

_VERSION_STRUCT = schema_of(
    **columns_of(RAW_SCHEMA, "data_extracao", "date", *VALUE_COLUMNS)
)

# ``last`` may be null while a bar has only one version.
FIRST_AND_LAST_SCHEMA = schema_of(
    ticker=STRING,
    data_pregao=DATE,
    first=_VERSION_STRUCT,
    last=_VERSION_STRUCT,
    ano_mes=STRING,
)

CORRECTIONS_SCHEMA = schema_of(
    ticker=STRING,
    data_pregao=DATE,
    first_extracao=STRING,
    last_extracao=STRING,
    first_close=DOUBLE,
    last_close=DOUBLE,
    late=BOOLEAN,
    corrected=BOOLEAN,
    withdrawn=BOOLEAN,
    ano_mes=STRING,
)

QUOTES_SCHEMA = schema_of(
    ticker=STRING,
    data_pregao=DATE,
    close=DOUBLE,
    volume=LONG,
    data_extracao=STRING,
    previous_close=DOUBLE,
    media_movel_5d=DOUBLE,
    shard=STRING,
)


class TypedLog(StreamJob):
    """Appends each valid raw row to a typed log exactly once, retaining earlier downloads."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.log = self.table(
            "log", TYPED_LOG_SCHEMA, ("data_extracao", "ticker", "date"), "ano_mes"
        )

    def apply(self, batch_df: DataFrame) -> None:
        valid_df = get_keyed_rows(batch_df).where(F.col("close").isNotNull())
        typed_df = valid_df.withColumnsRenamed(REFINED_NAMES).select(
            *TYPED_LOG_SCHEMA.names
        )
        self.log.append_new(typed_df.distinct())

    def result(self) -> DataFrame:
        return self.log.read().drop("ano_mes")


class RefinedRefresh(StreamJob):
    """Incrementally updates the refined layer and its catalog table to match a full rebuild.

    To bootstrap from a non-empty layer, pass the raw files it was built from as ``history``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        refined_folder: str,
        table_name: str,
        by_ticker: bool = False,
        history: RawFiles | None = None,
    ):
        super().__init__(spark, folder)
        self.history = history
        self.table_name = table_name
        self.versions = VersionStore(spark, f"{folder}/versions")
        self.refined = refined_layer(spark, refined_folder, by_ticker)

    def apply(self, batch_df: DataFrame) -> None:
        merge_raw_rows(batch_df, self.versions, self.refined, self.history)
        publish(self.refined, self.table_name)

    def result(self) -> DataFrame:
        return self.refined.read()


class MonthlySummary(StreamJob):
    """Maintains monthly aggregates for each ticker.

    A superseded high or low cannot be retracted, so affected ticker-months are recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.versions = VersionStore(spark, f"{folder}/versions")
        self.summary = self.table("summary", MONTHLY_SCHEMA, MONTH_KEY, "ano_mes")

    def apply(self, batch_df: DataFrame) -> None:
        affected = KeySet(
            self.versions.absorb(batch_df).select(*MONTH_KEY).distinct(), MONTH_KEY
        )
        bars_df = self.versions.bars(
            self.summary.partitions_of(affected.keys), affected
        )
        self.summary.upsert(monthly_summary(bars_df), replacing=affected.keys)

    def result(self) -> DataFrame:
        return self.summary.read()


class QuoteBoard(StreamJob):
    """Maintains each ticker's latest bar with its previous close and moving average."""

    SHARDS = 16

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.versions = VersionStore(spark, f"{folder}/versions")
        self.board = self.table("board", QUOTES_SCHEMA, ("ticker",), "shard")

    def apply(self, batch_df: DataFrame) -> None:
        shard = F.pmod(F.xxhash64("ticker"), F.lit(self.SHARDS)).cast("string")
        tickers_df = self.versions.absorb(batch_df).select("ticker").distinct()
        # Quotes depend only on each ticker's latest bars, regardless of which months changed.
        if not (months := self.versions.months()):
            return
        starts = KeySet(tickers_df.withColumn("since", F.lit(months[-1])), ["ticker"])
        recent_df = read_bars_with_lookback(
            starts, months[-1], months, self.versions.bars, MOVING_AVERAGE_BARS
        )
        series_df = with_moving_average(recent_df)
        lagged_df = series_df.withColumn(
            "previous_close", F.lag("close").over(ticker_window())
        )
        quotes_df = first_per_group(lagged_df, ["ticker"], [F.desc("data_pregao")])
        self.board.upsert(
            quotes_df.withColumn("shard", shard),
            replacing=starts.keys.withColumn("shard", shard),
        )

    def result(self) -> DataFrame:
        return self.board.read().drop("shard")


class LateCorrections(StreamJob):
    """Tracks bars that arrived late or whose latest version differs from their first."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        state_table = self.table(
            "first_and_last", FIRST_AND_LAST_SCHEMA, BAR_KEY, "ano_mes"
        )
        self.ends = BarLog(state_table, _merge_first_and_last)
        self.corrections = self.table(
            "corrections", CORRECTIONS_SCHEMA, BAR_KEY, "ano_mes"
        )

    def apply(self, batch_df: DataFrame) -> None:
        version_cols = {
            "first": F.struct(*_VERSION_STRUCT.names),
            "last": F.lit(None).cast(_VERSION_STRUCT),
        }
        incoming_df, state_df = self.ends.update(
            get_keyed_rows(batch_df).withColumns(version_cols)
        )
        self.corrections.upsert(_flag_corrections(state_df), replacing=incoming_df)

    def result(self) -> DataFrame:
        return self.corrections.read().drop("ano_mes")


def _last_version() -> Column:
    return F.coalesce("last", "first")


def _merge_first_and_last(ends: DataFrame) -> DataFrame:
    grouped = ends.groupBy(*BAR_KEY, "ano_mes")
    merged_df = grouped.agg(
        F.min("first").alias("first"), F.max(_last_version()).alias("last")
    )
    return merged_df.withColumn(
        "last", F.when(F.col("last") != F.col("first"), F.col("last"))
    )


def _flag_corrections(ends: DataFrame) -> DataFrame:
    first, last = F.col("first"), _last_version()
    late_cutoff = F.date_add("data_pregao", LATE_AFTER_DAYS).cast("string")
    change_flags = [~first[name].eqNullSafe(last[name]) for name in VALUE_COLUMNS]
    return ends.select(
        *BAR_KEY,
        first["data_extracao"].alias("first_extracao"),
        last["data_extracao"].alias("last_extracao"),
        first["close"].alias("first_close"),
        last["close"].alias("last_close"),
        (first["data_extracao"] >= late_cutoff).alias("late"),
        F.greatest(*change_flags).alias("corrected"),
        (first["close"].isNotNull() & last["close"].isNull()).alias("withdrawn"),
        "ano_mes",
    ).where(F.col("late") | F.col("corrected"))
