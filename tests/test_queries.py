"""Test registered queries against their SQL definitions on sample, edge-case and empty tables."""

import re
from pathlib import Path

import pytest

from candlemill.queries.definitions import has_sql_definition
from candlemill.queries.registry import all_queries
from tests.compare import assert_same_rows, get_physical_plan, run_reference_query
from tests.parallel import side_by_side

QUERIES = all_queries()


def run_query(spark, name, data_dir):
    result = QUERIES[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )
    return result.toArrow()


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, odd_dir, empty_dir):
    data_dirs = {"sample_dir": sample_dir, "odd_dir": odd_dir, "empty_dir": empty_dir}

    def run(session, name, tables):
        return run_query(session, name, data_dirs[tables])

    with side_by_side(request, spark, run) as get_result:
        yield get_result


@pytest.fixture(scope="module")
def odd_and_empty(request, spark, odd_dir, empty_dir):
    def run(session, name):
        return run_query(session, name, odd_dir), run_query(session, name, empty_dir)

    with side_by_side(request, spark, run) as get_result:
        yield get_result


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_definition(name)])
def test_query_matches_sql_definition(request, results, name, tables):
    expected = run_reference_query(name, request.getfixturevalue(tables))
    assert_same_rows(results(request.node), expected)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not has_sql_definition(name)]
)
def test_query_without_sql_definition_handles_edge_case_and_empty_tables(
    request, odd_and_empty, name
):
    edge_case_result, empty_result = odd_and_empty(request.node)
    assert [(f.name, f.type) for f in edge_case_result.schema] == [
        (f.name, f.type) for f in empty_result.schema
    ]
    assert not edge_case_result.to_pandas().duplicated().any()
    assert empty_result.num_rows == 0


def test_every_query_is_documented():
    docs_path = Path(__file__).parents[1] / "docs" / "queries.md"
    assert re.findall(r"^\| `(\w+)`", docs_path.read_text(), re.MULTILINE) == list(
        QUERIES
    )
