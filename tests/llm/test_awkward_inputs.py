"""Test that every query and stage handles edge-case rows, empty tables and conflicting column names.

The run with extra columns also disables broadcast joins to exercise the joins used on a large corpus.
"""

import re

import pyarrow as pa
import pytest

import corpus_pipeline
from candlemill.llm import queries
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    make_numbered_documents,
    prose,
)
from tests.parallel import side_by_side
from tests.rows import write_parquet_file

ROWS = make_edge_case_documents() + make_numbered_documents(
    f"Menu\n{prose(seed)}" for seed in range(20)
)
# Output and intermediate column names used by operators, added here with different types and casing.
CONFLICTING_COLUMN_NAMES = """
    Score host content size label count rank root key word salt kept bits doc draw copies
    n_rows priority places marks fingerprint held_out n_dropped_lines toxicity length ids block a.b
""".split()
PER_DOCUMENT_QUERIES = [
    queries.site_line_dedup,
    queries.pareto_source_mix,
    queries.context_mixing_scores,
    queries.suffix_array_dedup,
    queries.host_quality_rules,
    queries.weak_toxicity_scores,
    queries.simhash_near_dedup,
    queries.kneser_ney_language_id,
]
QUERIES = [*PER_DOCUMENT_QUERIES, queries.best_fit_packing, queries.one_bit_neighbors]
FILTER_STAGES = [stage for _, stage in corpus_pipeline.STAGES[:-1]]


def tables():
    vectors = [
        [1.0, 2.0],
        [2.0, 1.0],
        [1.0, 2.0],
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [1.0],
    ]
    return {
        "documents": pa.Table.from_pylist(ROWS, DOCUMENTS_SCHEMA),
        "labels": pa.table({"doc_id": [0, 1, 1, 3, None], "toxic": [0, 0, 0, None, 1]}),
        "embeddings": pa.table(
            {"vec_id": [0, 1, None, 50, 100, 3, 4, 5], "embedding": vectors}
        ),
    }


def with_clashing_columns(table):
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["extra"] * len(table)))
    return table


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dirs = []
    for transform in (pa.table, with_clashing_columns, lambda table: table[:0]):
        data_dirs.append(str(tmp_path_factory.mktemp("corpus")))
        for name, table in tables().items():
            write_parquet_file(
                f"{data_dirs[-1]}/{name}.parquet/part.parquet", transform(table)
            )

    def run_job(session, job):
        outputs = []
        for data_dir, threshold in zip(data_dirs, ("10m", "-1", "10m")):
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
            stage_args = (
                [queries.read_corpus(session, data_dir)] if job in FILTER_STAGES else []
            )
            result_df = job(session, *stage_args, data_dir)
            assert not re.search(
                "Cartesian|NestedLoop|BatchEvalPython", get_physical_plan(result_df)
            )
            outputs.append(result_df.toArrow())
        return outputs

    with side_by_side(request, spark, run_job) as get_result:
        yield get_result


@pytest.mark.parametrize("job", QUERIES)
def test_query_handles_edge_case_inputs(request, results, job):
    baseline, with_conflicts, empty = results(request.node)
    assert_same_rows(with_conflicts, baseline)
    assert_same_rows(empty, baseline[:0])
    assert (
        len(baseline) == len(ROWS) if job in PER_DOCUMENT_QUERIES else len(baseline) > 0
    )


@pytest.mark.parametrize("job", FILTER_STAGES)
def test_stage_preserves_input_columns(request, results, job):
    baseline, with_conflicts, empty = results(request.node)
    assert len(baseline) > 0
    assert_same_rows(with_conflicts.select(DOCUMENTS_SCHEMA.names), baseline)
    extra_columns = with_conflicts.drop_columns(DOCUMENTS_SCHEMA.names).to_pydict()
    assert extra_columns == dict.fromkeys(
        CONFLICTING_COLUMN_NAMES, ["extra"] * len(baseline)
    )
    assert_same_rows(empty, DOCUMENTS_SCHEMA.empty_table())
