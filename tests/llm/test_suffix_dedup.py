"""Tests for maximal repeat detection and removal against a brute-force reference."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm.arrays import flatten_bytes
from candlemill.llm.segments import anchor_length, find_segments
from candlemill.llm.suffix_array import find_maximal_repeats
from candlemill.llm.suffix_dedup import find_repeats, remove_repeats
from tests.llm.corpus import (
    make_edge_case_documents,
    create_documents_df,
    sort_by_doc_id,
    make_numbered_documents,
    prose,
)


def byte_strings(min_size, max_size):
    return st.lists(
        st.sampled_from(b"\x00a\xff"), min_size=min_size, max_size=max_size
    ).map(bytes)


def get_sliding_windows(text: bytes, length: int) -> list[bytes]:
    return [text[start : start + length] for start in range(len(text) - length + 1)]


@settings(deadline=None, database=None)
@given(st.dictionaries(byte_strings(2, 9), st.integers(1, 2), min_size=1, max_size=5))
def test_suffix_array_finds_exactly_the_maximal_repeats(text_counts):
    occurrences = defaultdict(list)
    for text_index, text in enumerate(text_counts):
        for copy_index in range(text_counts[text]):
            # Pad each copy with a sentinel distinct from every byte and every other copy's sentinel.
            padded = [(text_index, copy_index), *text, (text_index, copy_index)]
            for length in range(2, len(text) + 1):
                for pos, substring in enumerate(get_sliding_windows(text, length)):
                    occurrences[substring].append(
                        (padded[pos], padded[pos + length + 1], (text_index, pos))
                    )
    expected = []
    for substring, matches in occurrences.items():
        before, after, members = map(set, zip(*matches))
        expected += [(len(substring), sorted(members))] * (
            len(before) > 1 and len(after) > 1
        )

    counts = np.array([*text_counts.values()])
    empty_mask = np.zeros(len(text_counts), bool)
    repeats = find_maximal_repeats(
        *flatten_bytes(pa.array(list(text_counts))), counts, empty_mask, 2
    )
    members = zip(repeats.string, repeats.offset)
    groups = [sorted(next(members) for _ in range(count)) for count in repeats.members]
    assert sorted(zip(repeats.length, groups)) == sorted(expected)


@settings(deadline=None, database=None)
@given(st.lists(byte_strings(0, 90), max_size=4), st.sampled_from([8, 12, 50]))
def test_each_window_has_one_segment_and_a_content_defined_anchor(texts, length):
    texts += [b"a" + text for text in texts]
    data, bounds = flatten_bytes(pa.array(texts, pa.binary()))
    actual, anchors = [], {}
    for text_index, start, size, anchor_pos in zip(
        *find_segments(data, bounds, length)
    ):
        anchor = data[anchor_pos : anchor_pos + anchor_length(length)].tobytes()
        for window in get_sliding_windows(data[start : start + size].tobytes(), length):
            assert anchor in window and anchors.setdefault(window, anchor) == anchor
            actual.append((text_index, window))
    assert actual == [
        (n, substring)
        for n, text in enumerate(texts)
        for substring in get_sliding_windows(text, length)
    ]


def make_corpus():
    rng = random.Random(0)
    passage = prose("passage", 60, "bb")
    at_threshold = ["1" + "0123456789" * 5 + "2", "3" + "0123456789" * 5 + "4"]
    excerpts = [passage[rng.randrange(60) : rng.randrange(100, 400)] for _ in range(60)]
    with_excerpts = [
        prose(number, 9) + excerpt + prose(-number)
        for number, excerpt in enumerate(excerpts)
    ]
    below_threshold = "x" + at_threshold[0][1:50] + "x"
    return make_edge_case_documents(8000) + make_numbered_documents(
        [*at_threshold, below_threshold, passage[:40], passage[40:], *with_excerpts]
    )


@pytest.mark.parametrize(
    "shard_size", [16_384, 16], ids=["roomy shards", "crowded anchors"]
)
def test_removed_spans_and_repeat_groups_match_brute_force(spark, shard_size):
    rows = make_corpus()
    first_doc_ids = {}
    for row in sort_by_doc_id(rows):
        for window in get_sliding_windows((row["text"] or "").encode(), 50):
            first_doc_ids.setdefault(window, row["doc_id"])

    docs_df = create_documents_df(spark, rows).repartition(3)
    index = find_repeats(docs_df, shard_size=shard_size)
    deduplicated_rows = remove_repeats(docs_df, index).collect()
    assert len(deduplicated_rows) == len(rows)
    for row in deduplicated_rows:
        text = (row.text or "").encode()
        removed_mask = bytearray(len(text))
        for pos, window in enumerate(get_sliding_windows(text, 50)):
            if row.doc_id is not None and first_doc_ids[window] < row.doc_id:
                removed_mask[pos : pos + 50] = b"x" * 50
        assert row.removed_spans == [
            run.span() for run in re.finditer(b"x+", removed_mask)
        ]
        assert row.kept_bytes == bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
    assert [row.kept_text for row in deduplicated_rows if row.doc_id == 1] == ["34"]

    texts = {
        row["doc_id"]: row["text"].encode()
        for row in rows
        if row["doc_id"] in range(100)
    }
    occurrences_pdf = (
        index.occurrences().where("first_doc_id BETWEEN 0 AND 99").toPandas()
    )
    assert occurrences_pdf.n_occurrences.max() > 30
    for _, group in occurrences_pdf.groupby("repeat_id"):
        substrings = {
            texts[member.doc_id][member.start :][: member.length]
            for member in group.itertuples()
        }
        assert len(substrings) == 1 and set(group.n_occurrences) == {len(group)}
        assert set(group.first_doc_id) == {group.doc_id.min()}


def test_long_passage_and_its_more_frequent_prefix_form_one_group_each(spark):
    passage = prose("passage", 150)
    texts = [
        f"1{passage}2",
        f"33{passage}4",
        f"555{passage[:300]}6",
        passage,
        prose("other"),
    ]
    passages_pdf = (
        find_repeats(create_documents_df(spark, make_numbered_documents(texts)))
        .passages()
        .toPandas()
    )
    groups = {
        len(group): sorted(zip(group.doc_id, group.start, group.start + group.length))
        for _, group in passages_pdf.groupby("repeat_id")
    }
    assert passages_pdf.repeat_id.nunique() == 2
    assert groups[4] == [(0, 1, 301), (1, 2, 302), (2, 3, 303), (3, 0, 300)]
    assert {doc_id: end - len(passage) for doc_id, _, end in groups[3]} == {
        0: 1,
        1: 2,
        3: 0,
    }
    assert all(start < 300 for _, start, _ in groups[3])
