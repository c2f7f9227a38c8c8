"""Test queries that use only built-in functions against their reference SQL."""

import re

import duckdb
import pyarrow as pa
import pytest

from candlemill.llm import definitions, queries
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_edge_case_documents
from tests.rows import write_parquet_file

REFERENCE_SQL = {
    queries.site_line_dedup: definitions.SITE_LINE_DEDUP_SQL,
    queries.host_quality_rules: definitions.HOST_QUALITY_RULES_SQL,
}


@pytest.fixture
def awkward_dir(folder):
    write_parquet_file(
        f"{folder}/documents.parquet",
        pa.Table.from_pylist(make_edge_case_documents(), DOCUMENTS_SCHEMA),
    )
    return folder


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql_without_python_udfs(request, spark, query, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = query(spark, data_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        assert_same_rows(result_df, pa.table(conn.sql(REFERENCE_SQL[query]).arrow()))
