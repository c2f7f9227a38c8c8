"""Helpers for running vectorized text kernels in Spark tasks, in batches of a few megabytes.

A kernel takes Arrow data and returns a mapping of column names to Arrow or NumPy arrays. The
runners lower the session's Arrow batch size to ``BATCH_BYTES``, because every task would otherwise
hold several copies of Spark's default 64 MB batch in memory.
"""

import ctypes
import pickle
import platform
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import candlemill
from candlemill.llm.frames import with_derived_columns

# Pickle kernels and models by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(candlemill)

MEGABYTE = 2**20
BATCH_BYTES = 4 * MEGABYTE

Arrays = Mapping[str, np.ndarray | pa.Array | list]
Kernel = Callable[..., Arrays]


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Arrays, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the column order and types of ``schema``."""
    return pa.record_batch(
        [pa.array(columns[f.name], f.type) for f in schema], schema=schema
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each worker process loads it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def with_kernel_columns(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    *inputs: Column,
    slice_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add the columns that ``kernel`` computes from ``inputs``.

    The first input must be a text column, and the kernel must return one row per input row.
    """
    _set_arrow_batch_limit(df)
    pa_schema = arrow_schema(schema)

    def apply_kernel(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else [batch]
            chunks = [
                to_record_batch(
                    kernel(*(array[row_slice] for array in arrays)), pa_schema
                ).to_struct_array()
                for row_slice in _slice_by_bytes(arrays[0], slice_bytes)
            ]
            yield pa.concat_arrays(chunks)
        _release_memory()

    # Mark the UDF nondeterministic so Catalyst does not duplicate it in filters on its output.
    kernel_udf = F.arrow_udf(apply_kernel, schema).asNondeterministic()
    return with_derived_columns(
        df,
        kernel_udf(*inputs),
        lambda result: {name: result[name] for name in pa_schema.names},
    )


def map_texts(
    df: DataFrame, kernel: Kernel, schema: str, slice_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Apply ``kernel`` to each record batch. The ``text`` column must be non-null."""
    pa_schema = arrow_schema(schema)
    return map_text_partitions(
        df,
        lambda batches: (
            to_record_batch(kernel(batch), pa_schema) for batch in batches
        ),
        schema,
        slice_bytes,
    )


def map_text_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    slice_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like ``map_texts``, but ``partition_fn`` can keep state across a partition's batches."""
    _set_arrow_batch_limit(df)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from partition_fn(
            b[row_slice]
            for b in batches
            for row_slice in _slice_by_bytes(b["text"], slice_bytes)
        )
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(groups: GroupedData, kernel: Kernel, schema: str) -> DataFrame:
    """Apply ``kernel`` to each group as a single record batch. Group size must be bounded."""
    pa_schema = arrow_schema(schema)

    def apply_kernel(group: pa.Table) -> pa.Table:
        return pa.table(
            to_record_batch(kernel(pa.concat_batches(group.to_batches())), pa_schema)
        )

    return groups.applyInArrow(apply_kernel, schema)


def map_cogroups(
    left_groups: GroupedData, right_groups: GroupedData, kernel: Kernel, schema: str
) -> DataFrame:
    """Like ``map_groups``, but also pass ``kernel`` the right-side table with the same key."""
    pa_schema = arrow_schema(schema)

    def apply_kernel(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left):
            return pa_schema.empty_table()
        result = to_record_batch(
            kernel(pa.concat_batches(left.to_batches()), right), pa_schema
        )
        _release_memory()
        return pa.table(result)

    return left_groups.cogroup(right_groups).applyInArrow(apply_kernel, schema)


class _PickleByValue:
    """Wrapper that serializes an object with cloudpickle and unpickles as that object.

    Standard pickle would store the object's classes by reference only.
    """

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        # Use out-of-band buffers so arrays are written without being copied.
        buffers: list[pickle.PickleBuffer] = []
        payload = cloudpickle.dumps(
            self._value, protocol=5, buffer_callback=buffers.append
        )
        return partial(pickle.loads, buffers=buffers), (payload,)


def _set_arrow_batch_limit(df: DataFrame) -> None:
    df.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )


def _release_memory() -> None:
    """Release unused memory to the OS.

    Workers are reused across tasks, so allocators would otherwise retain each stage's peak memory.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _slice_by_bytes(texts: pa.Array, slice_bytes: int) -> list[slice]:
    """Return row slices that group whole texts starting in the same ``slice_bytes`` block."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // slice_bytes)) + 1
    )
    return [
        slice(start, end)
        for start, end in zip([0, *split_points], [*split_points, len(texts)])
    ]
