"""Tests that Golay keys cover all near-duplicate pairs and SimHash groups match brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from candlemill.llm import golay
from candlemill.llm.simhash import drop_near_duplicates, group_near_duplicates
from candlemill.session import setting
from tests.compare import find_connected_components, values
from tests.llm.corpus import (
    make_edge_case_documents,
    create_documents_df,
    sort_by_doc_id,
    tokenize_lowercase,
    make_numbered_documents,
    prose,
)


def fingerprint(text):
    words = tokenize_lowercase(text)
    if not words:
        return 0
    shingles = [words[start : start + 4] for start in range(len(words) - 3)] or [words]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_word_decodes_to_one_or_six_codewords():
    input_indices, codeword_indices = golay.nearby_codewords(np.arange(2**11))
    assert sorted(np.bincount(input_indices)) == [1] * 277 + [6] * 1771
    assert 0 <= codeword_indices.min() and codeword_indices.max() < 2**12


@pytest.mark.parametrize("seed", range(3))
def test_fingerprints_within_hamming_distance_four_share_a_key(seed):
    rng = random.Random(seed)
    flips = [
        *combinations(range(64), 2),
        *(rng.sample(range(64), 4) for _ in range(20_000)),
    ]
    original = rng.getrandbits(64)
    fingerprints = [original] + [
        original ^ sum(1 << bit for bit in bits) for bits in flips
    ]
    input_indices, keys = golay.fuzzy_keys(
        np.array(fingerprints, np.uint64).view(np.int64)
    )
    assert len(set(input_indices[np.isin(keys, keys[input_indices == 0])])) == len(
        fingerprints
    )


@pytest.mark.parametrize("tile_size", [256, 3], ids=["whole buckets", "tiles"])
def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark, tile_size):
    words = prose("drifting", 700).split()
    overlapping_texts = [
        " ".join(words[start : start + 500]) for start in range(0, 200, 4)
    ]
    rows = make_edge_case_documents(2000) + make_numbered_documents(
        [*overlapping_texts, "ONE", "a b c", "A b c d", "É b", "é b"]
    )
    fingerprints = {row["text"]: fingerprint(row["text"]) for row in rows}
    similar_pairs = [
        (a, b)
        for a in fingerprints.values()
        for b in fingerprints.values()
        if (a ^ b).bit_count() <= 4
    ]
    roots = find_connected_components(similar_pairs)
    assert any((value ^ root).bit_count() > 4 for value, root in roots.items())
    min_doc_ids = dict.fromkeys(roots.values())
    for row in reversed(sort_by_doc_id(rows)):
        min_doc_ids[roots[fingerprints[row["text"]]]] = row["doc_id"]

    docs_df = create_documents_df(spark, rows)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 50):
        groups_df = group_near_duplicates(docs_df, tile_size=tile_size)
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups_df.collect()
    ]
    expected = [
        (r["doc_id"], fp := fingerprints[r["text"]], min_doc_ids[roots[fp]])
        for r in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    deduplicated_ids = values(drop_near_duplicates(docs_df, groups_df), "doc_id")
    assert sorted(deduplicated_ids, key=repr) == sorted(min_doc_ids.values(), key=repr)


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="from 0 to 4"):
        group_near_duplicates(create_documents_df(spark, []), max_distance=5)
