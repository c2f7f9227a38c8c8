"""Materialize intermediate tables and join them back to documents without task skew."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.operators.joins import broadcast_if_small
from candlemill.session import scratch_folder, setting
from candlemill.sources.filesystem import Folder

BROADCAST_BYTES = 16 * 2**20
NUM_SALTS = 4096

Columns = Mapping[str, Column]


def alias_columns(columns: Columns) -> list[Column]:
    """Alias each expression to its name, for use in ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once and write it to shared scratch storage, to survive executor loss."""
    return _materialize_at(df, scratch_folder(df.sparkSession, purpose))


def with_derived_columns(
    df: DataFrame, value: Column, outputs: Callable[[Column], Columns]
) -> DataFrame:
    """Add or replace the columns ``outputs(value)``, computing ``value`` once per row."""
    temp_name = temp_column_name()
    return (
        df.withColumn(temp_name, value)
        .withColumns(dict(outputs(F.col(temp_name))))
        .drop(temp_name)
    )


def attach(
    df: DataFrame,
    keys: Columns,
    table: DataFrame,
    outputs: Callable[[Column], Columns] | None = None,
    spread: Column | None = None,
) -> DataFrame:
    """Left join ``df`` to ``table`` on ``keys``, which must be unique in ``table``.

    Adds the table's non-key columns or, if given, ``outputs`` applied to a struct of them that is
    null for unmatched rows. The join is null-safe. The table is materialized, and broadcast only if
    it is small and the session allows broadcasts. Otherwise, ``spread`` salts the join key to
    distribute hot keys across tasks, and table rows are replicated only for the salts in use.
    """
    return LookupTable(table).attach(df, keys, outputs, spread)


class LookupTable:
    """A lookup table that is materialized and sized once, for reuse across joins."""

    def __init__(self, table: DataFrame):
        spark = table.sparkSession
        path = scratch_folder(spark, "lookup")
        self._hinted = self._stored = _materialize_at(table, path)
        broadcast_enabled = (
            spark.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
        )
        if broadcast_enabled and Folder(spark, path).size() <= BROADCAST_BYTES:
            self._hinted = broadcast_if_small(self._stored, BROADCAST_BYTES)

    def attach(
        self,
        df: DataFrame,
        keys: Columns,
        outputs: Callable[[Column], Columns] | None = None,
        spread: Column | None = None,
    ) -> DataFrame:
        """Left join ``df`` to this table. See the module-level ``attach`` for details."""
        if self._hinted is not self._stored or spread is None:
            return _left_join(df, keys, self._hinted, outputs)
        salted_keys = {**keys, "salt": F.pmod(F.xxhash64(spread), F.lit(NUM_SALTS))}
        distinct_keys_df = df.select(alias_columns(salted_keys)).distinct()
        salted_lookup_df = _left_join(
            distinct_keys_df, {name: F.col(name) for name in keys}, self._stored
        )
        return _left_join(df, salted_keys, salted_lookup_df, outputs)


def replicate_rows(df: DataFrame, keys: Columns, decisions_df: DataFrame) -> DataFrame:
    """Replicate one row per key as specified in ``decisions_df``, dropping all other keys.

    Each decision has the key, its input row count ``n_rows``, and the number of output ``copies``.
    """
    temp_name = temp_column_name()
    decision = F.col(temp_name)
    joined_df = attach(
        df, keys, decisions_df.where("copies > 0"), lambda matched: {temp_name: matched}
    )
    deduplicated_df = joined_df.where(decision["n_rows"] > 1).dropDuplicates(
        [temp_name]
    )
    unique_df = joined_df.where(decision["n_rows"] == 1).union(deduplicated_df)
    return unique_df.withColumn(
        temp_name, F.explode(F.sequence(F.lit(1), decision["copies"]))
    ).drop(temp_name)


def bounded_sample(
    df: DataFrame, random_value: Column, size: int, total: int
) -> DataFrame:
    """Sample about ``size`` of ``total`` rows, never more, by lowest uniform ``random_value``."""
    return (
        df.where(random_value < size / max(total, 1)).orderBy(random_value).limit(size)
    )


def _materialize_at(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    # Upstream shuffle files are not read again after the write, so clean them up immediately.
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def _left_join(
    df: DataFrame,
    keys: Columns,
    table: DataFrame,
    outputs: Callable[[Column], Columns] | None = None,
) -> DataFrame:
    value_names = [name for name in table.columns if name not in keys]
    left_keys, right_keys = (
        {name: temp_column_name() for name in keys} for _ in range(2)
    )
    struct_name = temp_column_name()
    lookup_df = table.select(
        *(F.col(name).alias(right_keys[name]) for name in keys),
        F.struct(*value_names).alias(struct_name),
    )
    joined_df = df.withColumns({left_keys[name]: keys[name] for name in keys}).join(
        lookup_df,
        [F.col(left_keys[name]).eqNullSafe(F.col(right_keys[name])) for name in keys],
        "left",
    )
    new_columns = (
        outputs(F.col(struct_name))
        if outputs
        else {name: F.col(struct_name)[name] for name in value_names}
    )
    return joined_df.withColumns(dict(new_columns)).drop(
        *left_keys.values(), *right_keys.values(), struct_name
    )
