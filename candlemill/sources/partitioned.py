"""Partitioned Parquet tables with partition-level updates."""

import json
import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.operators.ranking import first_per_group
from candlemill.operators.series import estimate_num_partitions
from candlemill.schemas import SchemaError, check_schema
from candlemill.session import materialize, setting
from candlemill.sources.filesystem import Folder

logger = logging.getLogger(__name__)

_PENDING_FILE = "_pending.json"
# Spark stages an overwrite under this prefix plus the job ID, which also appears in file names.
_STAGING_PREFIX = ".spark-staging-"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_PARTITION_SIZE_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize"

# High enough that partitions rarely hash to the same bucket. AQE then coalesces or splits by size.
_WRITE_BUCKETS = 1024


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer Parquet table with a declared schema and key.

    "Partitions" are the values of the first ``partition_by`` column: days, months or shard numbers
    as strings, so their cardinality stays low regardless of row count. Writes use Spark's dynamic
    partition overwrite, so old files stay readable until the new ones are complete. Partitions
    that share their first ``shared_prefix`` characters are written by the same tasks.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]
    partition_by: tuple[str, ...]
    shared_prefix: int | None = None

    @classmethod
    def like(
        cls, df: DataFrame, path: str, key: tuple[str, ...], partition_column: str
    ) -> Self:
        """Define a table with the same schema as ``df``."""
        return cls(df.sparkSession, path, df.schema, key, (partition_column,))

    def partitions(self) -> list[str]:
        """Return the table's existing partition values, sorted."""
        prefix = f"{self.partition_by[0]}="
        return sorted(name.removeprefix(prefix) for name in self._folder.names(prefix))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``, sorted."""
        return sorted(
            row[0] for row in df.select(self.partition_by[0]).distinct().collect()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in any others."""
        return self._read_stored(self._stored_among(partitions))

    def overwrite(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the whole table, or the given partitions, with ``df``.

        Use this only if ``df`` can be recomputed without this table; otherwise use ``merge``.
        """
        self._check_stored(self.partitions())
        self.recover(rebuilding=lambda name: partitions is None or name in partitions)
        with self._clearing(partitions):
            self._write(df, "overwrite")

    def merge(
        self,
        partitions: Collection[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        rebalance: bool = True,
    ) -> None:
        """Rewrite the given partitions in a single pass by applying ``merge_fn`` to their rows.

        Spark stages the new files and then commits the partitions one by one. The existing rows
        have no other copy, so a pending marker lets ``recover`` finish an interrupted commit.
        """
        self.recover()
        existing = self._stored_among(partitions)
        merged_df = check_schema(merge_fn(self._read_stored(existing)), self.schema)
        marker = {
            "partitions": existing,
            "leftovers": self._folder.names(_STAGING_PREFIX),
        }
        self._folder.write_text(_PENDING_FILE, json.dumps(marker))
        self._write(merged_df, "overwrite", rebalance)
        self._folder.write_text(_PENDING_FILE, "")

    def upsert(self, df: DataFrame, replacing: DataFrame | None = None) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same key.

        To also delete rows, pass ``replacing`` with the keys and partition values of both the
        upserted and the deleted rows.
        """
        affected_df = df if replacing is None else replacing

        def merge_rows(existing_df: DataFrame) -> DataFrame:
            unchanged_df = existing_df.join(affected_df, list(self.key), "left_anti")
            return unchanged_df.unionByName(df.select(*self.schema.names))

        partitions = self._touched_by(affected_df)
        with self._clearing([] if replacing is None else partitions):
            self.merge(partitions, merge_rows)

    def upsert_newest(
        self, df: DataFrame, version_cols: Sequence[str], even: bool = False
    ) -> None:
        """Upsert ``df``, skipping keys whose existing row is newer according to ``version_cols``.

        Set ``even`` if the keys are not skewed. A single shuffle then handles both deduplication
        and file layout, provided that the key starts with the partition column.
        """
        incoming_df = df.select(*self.schema.names, F.lit(True).alias("arrived"))
        order = [F.desc(name) for name in (*version_cols, "arrived")]

        def merge_rows(existing_df: DataFrame) -> DataFrame:
            all_df = incoming_df.unionByName(
                existing_df.withColumn("arrived", F.lit(False))
            )
            return first_per_group(
                self._in_key_ranges(all_df) if even else all_df, self.key, order
            )

        self.merge(self._touched_by(df), merge_rows, rebalance=not even)

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append ``df`` as new files, leaving existing files unchanged.

        Disabling ``rebalance`` skips the shuffle, so each task writes a file per partition it has.
        """
        self.recover()
        self._write(df, "append", rebalance)

    def append_new(self, df: DataFrame) -> None:
        """Append the rows whose key is not in the table yet. ``df`` must be deduplicated.

        If the first key column increases over time, Parquet statistics skip earlier appends.
        """
        if self.partitions():
            key_col = F.col(self.key[0])
            bounds_df = df.agg(
                F.collect_set(self.partition_by[0]), F.min(key_col), F.max(key_col)
            )
            partitions, min_key, max_key = bounds_df.first()
            existing_df = self.read(partitions).where(key_col.between(min_key, max_key))
            df = df.join(existing_df, list(self.key), "left_anti")
        self._write(df, "append")

    def recover(self, rebuilding: Callable[[str], bool] = lambda _: False) -> None:
        """Finish the last merge if it was interrupted while committing partitions.

        Raises if a partition is unrecoverable, unless ``rebuilding`` returns true for it.
        """
        if not (pending := self.pending_merge()):
            return
        # Spark only starts replacing partitions after marking the staged files as complete.
        staging_dirs = [
            name
            for name in self._folder.names(_STAGING_PREFIX)
            if name not in pending["leftovers"]
            and self._folder.contains(f"{name}/_SUCCESS")
        ]
        staged_tables = [
            replace(self, path=f"{self.path}/{name}") for name in staging_dirs
        ]
        if uncommitted := {
            value for table in staged_tables for value in table.partitions()
        }:
            job_id_pattern = "|".join(
                name.removeprefix(_STAGING_PREFIX) for name in staging_dirs
            )
            # Object stores move files one at a time, so some may already be at the destination.
            recovered_dfs = [
                table.read(uncommitted).where(
                    F.col("_metadata.file_name").rlike(job_id_pattern)
                )
                for table in (self, *staged_tables)
                if table._stored_among(uncommitted)
            ]
            self._write(reduce(DataFrame.union, recovered_dfs).distinct(), "overwrite")
            logger.info(
                "Finished swapping %d partitions of %s", len(uncommitted), self.path
            )
        missing = set(pending["partitions"]) - set(self.partitions())
        if lost := sorted(name for name in missing if not rebuilding(name)):
            raise RuntimeError(
                f"a failed write lost {lost} of {self.path}; restore or rebuild it"
            )
        self._folder.write_text(_PENDING_FILE, "")

    def pending_merge(self) -> dict | None:
        """Return the pending marker of a merge that has not fully committed, or ``None``."""
        try:
            return json.loads(self._folder.read_text(_PENDING_FILE))
        except json.JSONDecodeError:
            # An empty or partially written marker means that no commit is in progress.
            return None

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _file_schema(self) -> StructType:
        return StructType(
            [field for field in self.schema if field.name not in self.partition_by]
        )

    def _stored_among(self, partitions: Collection[str] | None) -> list[str]:
        if partitions is None:
            return self.partitions()
        return (
            sorted(set(partitions).intersection(self.partitions()))
            if partitions
            else []
        )

    def _read_stored(self, partitions: Sequence[str]) -> DataFrame:
        """Read partitions that are known to exist, without listing the table directory."""
        if not partitions:
            return self._no_rows()
        paths = [f"{self.path}/{self.partition_by[0]}={value}" for value in partitions]
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        # By default Spark starts one task per directory, which costs more than the listing itself.
        with setting(
            self.spark,
            _LISTING_PARALLELISM_CONF,
            self.spark.sparkContext.defaultParallelism,
        ):
            return reader.parquet(*paths).select(*self.schema.names)

    def _no_rows(self) -> DataFrame:
        # limit(0) tells Catalyst that the DataFrame is empty, so joins with it are optimized away.
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _touched_by(self, df: DataFrame) -> list[str]:
        """Validate and recover the table, then return the partitions that ``df`` may overlap."""
        existing = self.partitions()
        self._check_stored(existing)
        self.recover()
        # Recheck an empty table, since recovery may have restored its only partition.
        return self.partitions_of(df) if existing or self.partitions() else []

    def _check_stored(self, partitions: Sequence[str]) -> None:
        """Validate one file's partitioning and schema to avoid overwriting the wrong table."""
        for path in self._read_stored(partitions[:1]).inputFiles()[:1]:
            partition_dirs = path.split("/")[-1 - len(self.partition_by) : -1]
            if (
                tuple(name.partition("=")[0] for name in partition_dirs)
                != self.partition_by
            ):
                expected_columns = ", ".join(self.partition_by)
                raise SchemaError(
                    f"{self.path} is not partitioned by {expected_columns}"
                )
            try:
                check_schema(self.spark.read.parquet(unquote(path)), self._file_schema)
            except SchemaError as error:
                raise SchemaError(
                    f"{self.path} holds another table: {error}"
                ) from error

    @contextmanager
    def _clearing(self, partitions: Collection[str] | None) -> Iterator[None]:
        """Truncate directories in ``partitions`` (all if ``None``) not overwritten by the block."""
        existing = self._stored_among(partitions)
        if not existing:
            yield
            return
        old_df = materialize(
            self._read_stored(existing).select("_metadata.file_path").distinct()
        )
        yield
        stale_df = (
            self.read(existing)
            .select("_metadata.file_path")
            .distinct()
            .intersect(old_df)
        )
        folders_df = stale_df.select(
            F.regexp_replace("file_path", "/[^/]*$", "")
        ).distinct()
        for (folder,) in folders_df.toLocalIterator():
            self._no_rows().drop(*self.partition_by).write.parquet(
                unquote(folder), "overwrite"
            )

    def _write(self, df: DataFrame, mode: str, rebalance: bool = True) -> None:
        sort_columns = [name for name in self.key if name not in self.partition_by]
        non_empty_checks = {
            name: _require_non_empty(name) for name in self.partition_by[1:]
        }
        validated_df = check_schema(df, self.schema).withColumns(non_empty_checks)
        writer = (
            (self._rebalanced(validated_df) if rebalance else validated_df)
            .sortWithinPartitions(*self.partition_by, *sort_columns)
            .write.mode(mode)
            .option("compression", "zstd")
            .option("partitionOverwriteMode", "dynamic")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*self.partition_by)
        )
        # File creation dominates small writes, so they also benefit from parallelism.
        with setting(self.spark, _MIN_PARTITION_SIZE_CONF, "16k"):
            writer.parquet(self.path)

    def _in_key_ranges(self, df: DataFrame) -> DataFrame:
        """Repartition by key range, or by the partition columns if the input is small."""
        if num_partitions := estimate_num_partitions(df):
            return df.repartitionByRange(num_partitions, *self.key)
        return df.repartition(*self.partition_by)

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so small partitions get one file each and large ones are split across tasks."""
        if self.shared_prefix is None:
            return df.hint("rebalance", _WRITE_BUCKETS, *self.partition_by)
        first_col, *subpartition_cols = self.partition_by
        grouped_df = df.withColumn(
            "_group", F.hash(F.substring(first_col, 1, self.shared_prefix))
        )
        return grouped_df.hint(
            "rebalance", _WRITE_BUCKETS, "_group", *subpartition_cols
        ).drop("_group")


def _require_non_empty(name: str) -> Column:
    """Reject empty strings, which Spark would write to the null partition and read back as null."""
    error = F.raise_error(
        f"an empty {name} cannot have a folder; use the layout by day only"
    )
    return F.when(F.col(name) == "", error).otherwise(F.col(name))
