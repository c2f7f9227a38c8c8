"""Tests for 1-bit quantized nearest-neighbor search against exact cosine similarity."""

import math

import numpy as np
import pytest

from candlemill.llm import neighbors
from tests.compare import values


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_search_has_high_recall_and_reranks_few_candidates(spark):
    matrix = np.random.default_rng(0).standard_normal((3000, 48)) + 0.3
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))
    vectors_df = create_embeddings_df(spark, list(enumerate(matrix.tolist())))
    index = neighbors.build_index(vectors_df, block_size=1000)
    actual = neighbors.search(
        index, vectors_df.where("vec_id % 50 = 0"), block_size=25
    ).toPandas()
    expected = {
        (query, neighbor)
        for query in range(0, 3000, 50)
        for neighbor in cosines[query].argsort()[-5:]
    }
    assert (
        len(actual) == len(expected)
        and len(expected & set(zip(actual.query_id, actual.vec_id))) >= 297
    )
    assert actual.score.tolist() == pytest.approx(
        cosines[actual.query_id, actual.vec_id], abs=1e-14
    )

    (rotated,), (score_offset,) = index.quantizer.rotate(matrix[:1])
    block = neighbors._IndexBlock(index.rows.orderBy("vec_id").toArrow())
    bounds = block.upper_bounds(rotated, 3.0) + score_offset
    assert (bounds >= cosines[0]).mean() > 0.99
    assert (bounds >= np.sort(cosines[0])[-5]).mean() < 0.05


def test_search_handles_ties_invalid_vectors_and_too_few_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (7, [3.0, 4.0]),
        (7, [3.0, 4.0]),
        (2, [3 * 2.0**600, 4 * 2.0**600]),
    ]
    valid_rows += [(9, [-1.0, 0.0]), (1, [5.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors_df = create_embeddings_df(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 20)]
    )
    queries_df = vectors_df.where("vec_id NOT IN (2, 7, 9)")
    result_df = neighbors.search(neighbors.build_index(vectors_df), queries_df)
    assert values(result_df) == [(0, 1, 2, 0.6), (0, 2, 7, 0.6), (0, 3, 9, -1.0)]
