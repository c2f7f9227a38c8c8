"""Tests for tokenization, best-fit packing and the document-to-sequence round trip."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.llm.packing import (
    OpenSequences,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from candlemill.llm.queries import TOKENIZER_FILE
from candlemill.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from tests.llm.corpus import (
    make_edge_case_documents,
    create_documents_df,
    make_numbered_documents,
    prose,
)


@pytest.fixture(scope="module")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the vocabulary files")
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_ids_match_reference_tokenizer(tokenizer_dir, name):
    rng = random.Random(0)
    parts = [
        *"   \n\t\r\x00\x1c\x85\xa0\u2003\u3000é漢😀'.1",
        "the",
        "'s",
        "ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5000)]
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    encoder = Encoder(f"{tokenizer_dir}/{name}")
    for _ in ("cold cache", "warm cache"):
        ids, bounds = encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


@settings(deadline=None, database=None)
@given(st.sampled_from([16, 21]), st.lists(st.integers(1, 16), max_size=60))
def test_segment_tree_selects_best_fit_sequence(capacity, lengths):
    sequences = OpenSequences(capacity)
    used_tokens = Counter()
    for length in lengths:
        best_fit_offset = max(
            (used for used in used_tokens.values() if used + length <= capacity),
            default=0,
        )
        sequence_id, offset = sequences.place(length)
        assert offset == used_tokens[sequence_id] == best_fit_offset
        used_tokens[sequence_id] += length


def test_rejects_chunk_longer_than_sequence_capacity():
    with pytest.raises(ValueError, match="fits no sequence"):
        OpenSequences(8).place(9)


def test_packs_every_token_once_with_high_utilization(spark, tokenizer_dir):
    tokenizer_path = f"{tokenizer_dir}/{TOKENIZER_FILE}"
    capacity = 64
    chunk_boundary_texts = [" a" * count for count in (62, 63, 64, 127)]
    varied_length_texts = [prose(count, count) for count in range(300)]
    rows = make_edge_case_documents(3000) + make_numbered_documents(
        chunk_boundary_texts + varied_length_texts
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for row in rows:
        ids = (*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0)
        bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
        for chunk_index, (start, end) in enumerate(zip(bounds, bounds[1:])):
            expected[row["doc_id"], chunk_index, start, ids[start:end]] += 1

    chunks_df = tokenize_and_chunk(
        create_documents_df(spark, rows), tokenizer_path, capacity
    )
    packed_df = pack_chunks(chunks_df, capacity, shard_pieces=1000)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    tokens = {
        sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE)
        for sequence_id, row in sequences.items()
    }
    actual = Counter()
    for row in packed_df.collect():
        assert (row.doc_id, row.offset) in zip(*sequences[row.sequence_id][2:])
        ids = tuple(tokens[row.sequence_id][row.offset :][: row.length])
        actual[row.doc_id, row.piece, row.start, ids] += 1
    assert actual == expected
    lengths = list(map(len, tokens.values()))
    assert max(lengths) == capacity and np.mean(lengths) > 0.99 * capacity
