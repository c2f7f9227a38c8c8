"""End-to-end test that the packed sequences reflect every pipeline stage."""

import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from candlemill.llm.queries import TOKENIZER_FILE
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_document,
    make_numbered_documents,
    prose,
)
from tests.rows import write_parquet_file


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files"
)
def test_removes_injected_bad_data_and_packs_clean_documents_by_weight(spark, folder):
    # After cleaning, the source sizes already match the 5:2 mixing weights.
    clean_rows = make_numbered_documents(map(prose, range(50)), source="a")
    clean_rows += make_numbered_documents(map(prose, range(50, 70)), 50, source="b")
    # Synthetic data: toxic documents and a duplicate that differs only in case and whitespace.
    toxic_rows = make_numbered_documents(
        (f"{prose(n)} idiot, scum, stupid trash" for n in range(100, 110)), 100
    )
    duplicate = make_document(
        200, clean_rows[3]["text"].upper().replace(" ", "  "), "b"
    )
    with_boilerplate = [
        row | {"text": f"Home | Contact\n{row['text']}"} for row in clean_rows
    ]
    table = pa.Table.from_pylist(
        [*with_boilerplate, *toxic_rows, duplicate], DOCUMENTS_SCHEMA
    )
    write_parquet_file(f"{folder}/documents.parquet", table)
    write_parquet_file(
        f"{folder}/labels.parquet",
        pa.table({"doc_id": [0, 1, 101], "toxic": [0, 0, 1]}),
    )

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")
    packed = corpus_pipeline.run_pipeline(spark, folder).orderBy("doc_id").collect()
    assert [(chunk.doc_id, chunk.length) for chunk in packed] == [
        (row["doc_id"], len(tokenizer.encode(row["text"]).ids) + 1)
        for row in clean_rows
    ]
