"""Helpers for comparing Spark results with each other and with reference SQL queries."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.queries.definitions import load_sql_definition


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    return run_sql(load_sql_definition(name), data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return pa.table(conn.sql(statement).arrow())


def run_reference_query_as_pandas(name: str, data_dir: str) -> pd.DataFrame:
    return run_reference_query(name, data_dir).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and small floating-point differences."""
    actual_table, expected_table = _as_arrow(actual), _as_arrow(expected)
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    fields_floats_last = sorted(
        actual_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual_table, expected_table = actual_table.sort_by(
        sort_keys
    ), expected_table.sort_by(sort_keys)
    for field in fields_floats_last:
        left = actual_table[field.name]
        right = expected_table[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left, right, rtol=1e-10, atol=1e-9, err_msg=field.name
            )
        else:
            pairs = zip(left.to_pylist(), right.to_pylist())
            assert [pair for pair in pairs if pair[0] != pair[1]][:5] == [], field.name


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as scalars for a single column. Nulls sort last."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]


def list_partition_files(table_dir: str) -> dict[str, set[str]]:
    """Return the Parquet file names in each partition, used to detect rewritten partitions."""
    return {
        partition.name.partition("=")[2]: {
            file.name for file in partition.rglob("*.parquet")
        }
        for partition in Path(table_dir).glob("*=*")
    }


def find_rewritten_partitions(
    snapshot: dict[str, set[str]], table_dir: str
) -> list[str]:
    """Return the current partitions whose file names differ from those in ``snapshot``."""
    return sorted(
        name
        for name, files in list_partition_files(table_dir).items()
        if files != snapshot.get(name)
    )


def find_connected_components(edges: list[tuple]) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data
