"""Reader for raw Parquet files from any producer and in any directory layout."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

import candlemill
from candlemill.operators.conform import (
    REQUIRED_RAW_COLUMNS,
    conform_raw,
    normalize_columns,
)
from candlemill.schemas import RAW_SCHEMA, SchemaError
from candlemill.sources.files import with_partition_values
from candlemill.sources.filesystem import Folder
from candlemill.sources.layers import raw_layer

cloudpickle.register_pickle_by_value(candlemill)

_DAY_PARTITION_PREFIX = "data_particao="
_TICKER_PARTITION_PREFIX = "/ticker="


@dataclass(frozen=True)
class RawFiles:
    """A raw Parquet source: either a single file or a directory that is read recursively."""

    spark: SparkSession
    path: str

    def days(self) -> list[str]:
        """The days that have a ``data_particao=...`` folder at the top, in order."""
        return raw_layer(self.spark, self.path).partitions()

    def read(self, day_filter: Callable[[str], bool] | None = None) -> DataFrame:
        """Read the files as typed raw rows, pruning partitions that ``day_filter`` rejects.

        Files may differ in column types and extra columns. A missing ticker is taken from the
        ``ticker=...`` directory. Missing or conflicting columns raise an error naming the file.
        """
        folder = Folder(self.spark, self.path).require()
        if folder.is_file():
            return self._read_alike([self.path], _TICKER_PARTITION_PREFIX in self.path)
        if raw_layer(self.spark, self.path).pending_merge():
            raise RuntimeError(
                f"a landing in {self.path} is unfinished; wait or run it again"
            )
        paths = [self.path]
        if day_filter and (
            skipped := {
                _DAY_PARTITION_PREFIX + day
                for day in self.days()
                if not day_filter(day)
            }
        ):
            names = (
                name for name in folder.names("") if not name.startswith(("_", "."))
            )
            paths = [f"{self.path}/{name}" for name in names if name not in skipped]
        if not paths:
            return self.spark.createDataFrame([], RAW_SCHEMA)
        return self._read_together(paths) or self._read_by_schema(paths)

    def _read_together(self, paths: list[str]) -> DataFrame | None:
        """Read in one scan. Return ``None`` if types conflict or required columns may be absent."""
        try:
            source_df = self.spark.read.parquet(
                *paths, recursiveFileLookup=True, mergeSchema=True
            )
            conformed_df = _conform_files(source_df, ticker_in_path=True)
        except (AnalysisException, Py4JJavaError, SchemaError):
            # The per-schema fallback either handles the problem or reports the offending file.
            return None
        return None if self._may_lack_columns(paths, source_df) else conformed_df

    def _may_lack_columns(self, paths: list[str], source_df: DataFrame) -> bool:
        """Check for sentinel defaults, which Spark substitutes for columns missing from a file.

        Parquet statistics rule out the sentinels for most files, so this mostly reads footers.
        """
        fields = dict(zip(normalize_columns(source_df).columns, source_df.schema))
        fields.setdefault("ticker", RAW_SCHEMA["ticker"])
        required_fields = [_with_default(fields[name]) for name in REQUIRED_RAW_COLUMNS]
        reader = self.spark.read.schema(StructType(required_fields))
        probe_df = reader.parquet(*paths, recursiveFileLookup=True)
        is_missing = dict(zip(REQUIRED_RAW_COLUMNS, map(_is_default, required_fields)))
        no_ticker_dir_df = probe_df.where(
            ~F.col("_metadata.file_path").contains(_TICKER_PARTITION_PREFIX)
        )
        missing_ticker_df = no_ticker_dir_df.where(is_missing.pop("ticker"))
        missing_others_df = probe_df.where(reduce(Column.__or__, is_missing.values()))
        return missing_ticker_df.union(missing_others_df).count() > 0

    def _read_by_schema(self, paths: list[str]) -> DataFrame:
        """Read every file's footer on the executors, then run one scan per distinct schema."""
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        schema_groups_df = (
            files_df.select("path", "content")
            .mapInArrow(_read_footer_schemas, "path string, columns string")
            .groupBy(
                "columns",
                F.col("path")
                .contains(_TICKER_PARTITION_PREFIX)
                .alias("ticker_in_path"),
            )
            .agg(F.sort_array(F.collect_list("path")).alias("paths"))
        )
        result_df = self.spark.createDataFrame([], RAW_SCHEMA).limit(0)
        for group in schema_groups_df.toLocalIterator():
            group_df = self._read_alike(group.paths, group.ticker_in_path)
            result_df = result_df.unionByName(group_df, allowMissingColumns=True)
        return result_df

    def _read_alike(self, paths: list[str], ticker_in_path: bool) -> DataFrame:
        try:
            source_df = self.spark.read.parquet(*paths, recursiveFileLookup=True)
            return _conform_files(source_df, ticker_in_path)
        except SchemaError as error:
            raise SchemaError(f"{paths[0]}: {error}") from error
        except AnalysisException as error:
            if error.getCondition() != "COLUMN_ALREADY_EXISTS":
                raise
            duplicate_column = error.getMessageParameters()["columnName"]
            raise SchemaError(
                f"{paths[0]}: clashing columns: {duplicate_column}"
            ) from error


def read_raw_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every Parquet file at or under ``path`` as typed raw rows."""
    return RawFiles(spark, path).read()


def _conform_files(source_df: DataFrame, ticker_in_path: bool) -> DataFrame:
    df = normalize_columns(source_df)
    return conform_raw(with_partition_values(df, "ticker") if ticker_in_path else df)


def _with_default(field: StructField) -> StructField:
    """Return ``field`` with a sentinel default. A match in real data only slows down the read."""
    sentinel = "-101" if isinstance(field.dataType, NumericType) else "'1601-01-01'"
    default = f"CAST({sentinel} AS {field.dataType.simpleString()})"
    return StructField(field.name, field.dataType, metadata={"EXISTS_DEFAULT": default})


def _is_default(field: StructField) -> Column:
    return F.col(f"`{field.name}`") == F.expr(field.metadata["EXISTS_DEFAULT"])


def _read_footer_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the path and serialized schema of each Parquet file that has rows."""
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                file = pq.ParquetFile(content.as_buffer())
            except pa.ArrowInvalid as error:
                raise ValueError(f"{path}: {error}") from error
            if file.metadata.num_rows:
                columns = [
                    (c.path, c.physical_type, str(c.logical_type)) for c in file.schema
                ]
                yield pa.record_batch({"path": [path], "columns": [repr(columns)]})
