"""Nearest neighbor search by cosine similarity, using random rotation and binary quantization.

Implements Gao and Long, "RaBitQ" (2024). Each unit vector's residual from the mean is randomly
rotated and stored as one sign bit per dimension, plus three correction scalars. Popcounts against
a four-bit quantized query give an unbiased similarity estimate and an error bound. Only vectors
whose upper bound reaches the best exact scores so far are reranked. Query blocks are cogrouped with
index blocks into tiles of bounded size, so neither side is broadcast or collected.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import to_binary_array, flatten_bytes
from candlemill.llm.batches import Arrays, arrow_schema, to_record_batch, map_groups
from candlemill.llm.frames import materialize
from candlemill.operators.ranking import top_per_group

_INDEX_SCHEMA = (
    "block long, vec_id long, embedding array<double>, "
    "code binary, scale double, shift double, spread double"
)
_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_QUERY_BITS = 4
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Quantizer:
    """The rotation settings and mean unit vector per dimensionality, shared by index and queries."""

    means: dict[int, np.ndarray]
    min_bits: int
    seed: int

    def rotate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Normalize, center and rotate vectors, returning their residuals and shift terms.

        The cosine similarity of two vectors is the dot product of their residuals plus both shifts.
        """
        dim = vectors.shape[1]
        mean = self.means[dim]
        residuals = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) - mean
        n_bits = 64 * math.ceil(max(dim, self.min_bits) / 64)
        return (
            residuals @ _random_rotation(dim, n_bits, self.seed),
            residuals @ mean + mean @ mean / 2,
        )


@dataclass(frozen=True)
class QuantizedIndex:
    """A materialized table of vectors and their binary codes, hash-partitioned into ``blocks``."""

    rows: DataFrame
    blocks: int
    quantizer: Quantizer


def build_index(
    vectors: DataFrame, min_bits: int = 256, block_size: int = 8192, seed: int = 0
) -> QuantizedIndex:
    """Build a quantized index from all rows with a valid ``vec_id`` and ``embedding``.

    Codes have one bit per dimension and are padded to ``min_bits``, which tightens the error bounds
    for low-dimensional vectors. Rows are dropped if the id is null or the vector is null, empty,
    all zeros, or has a null or non-finite component. Rows are deduplicated by id, keeping the
    lexicographically smallest vector.
    """
    valid_vectors = materialize(_clean_vectors(vectors), "vectors")
    n_blocks = max(math.ceil(valid_vectors.count() / block_size), 1)
    quantizer = Quantizer(_mean_unit_vectors(valid_vectors), min_bits, seed)

    def encode_batch(batch: pa.RecordBatch) -> Arrays:
        rotated, shift = quantizer.rotate(_to_scaled_matrix(batch["embedding"]))
        n_vectors, n_bits = rotated.shape
        norm = np.linalg.norm(rotated, axis=1)
        projection = np.abs(rotated).sum(axis=1) / n_bits**0.5
        scale = np.divide(
            norm**2, projection, out=np.zeros(n_vectors), where=projection > 0
        )
        codes = np.packbits(rotated > 0)
        return dict(zip(batch.column_names, batch.columns)) | {
            "code": to_binary_array(codes, np.arange(n_vectors + 1) * n_bits // 8),
            "scale": scale,
            "shift": shift,
            "spread": np.sqrt(np.maximum(scale**2 - norm**2, 0) / (n_bits - 1)),
        }

    keyed_vectors = valid_vectors.withColumns(
        {"block": _block_id(n_blocks), "width": F.size("embedding")}
    )
    encoded = map_groups(
        keyed_vectors.groupBy("block", "width"), encode_batch, _INDEX_SCHEMA
    )
    return QuantizedIndex(materialize(encoded, "codes"), n_blocks, quantizer)


def search(
    index: QuantizedIndex,
    queries: DataFrame,
    k: int = 5,
    sigmas: float = 3.0,
    block_size: int = 4096,
) -> DataFrame:
    """Find the ``k`` nearest neighbors of each query.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine ``score``.
    Queries follow the same schema and validation rules as the input to ``build_index``. Candidates
    are all indexed vectors with the query's dimensionality, excluding the query's own id; all are
    returned if there are fewer than ``k``. Ties are broken by the smaller id. Error bounds are
    ``sigmas`` standard errors wide. Extra columns are ignored, and the result is empty if there are
    no queries or no candidates.
    """
    queries = materialize(_clean_vectors(queries), "queries")
    n_query_blocks = max(math.ceil(queries.count() / block_size), 1)
    quantizer = index.quantizer
    schema = arrow_schema(_MATCH_SCHEMA)

    def search_tile(query_rows: pa.Table, index_rows: pa.Table) -> pa.Table:
        if not query_rows.num_rows or not index_rows.num_rows:
            return schema.empty_table()
        block = _IndexBlock(index_rows)
        query_ids = query_rows["vec_id"].to_numpy()
        vectors = _to_scaled_matrix(query_rows["embedding"])
        results = [
            block.nearest(
                query_id, vector, block.upper_bounds(rotated, sigmas) + shift, k
            )
            for query_id, vector, rotated, shift in zip(
                query_ids, vectors, *quantizer.rotate(vectors)
            )
        ]
        matches = {
            "query_id": np.repeat(query_ids, [len(scores) for _, scores in results]),
            "vec_id": np.concatenate([neighbor_ids for neighbor_ids, _ in results]),
            "score": np.concatenate([scores for _, scores in results]),
        }
        return pa.table(to_record_batch(matches, schema))

    tile_keys = ["query_block", "block", "width"]
    dim = F.size("embedding")
    keyed_queries = queries.withColumns(
        {"query_block": _block_id(n_query_blocks), "width": dim}
    )
    keyed_index = index.rows.withColumn("width", dim).withColumn(
        "query_block", _explode_block_ids(n_query_blocks)
    )
    matches = (
        keyed_queries.withColumn("block", _explode_block_ids(index.blocks))
        .groupBy(*tile_keys)
        .cogroup(keyed_index.groupBy(*tile_keys))
        .applyInArrow(search_tile, _MATCH_SCHEMA)
    )
    top_k = top_per_group(matches, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)
    return top_k.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


class _IndexBlock:
    """A single index block loaded into memory."""

    def __init__(self, index_rows: pa.Table):
        self._ids, self._scale, self._shift, self._spread = (
            index_rows[name].to_numpy()
            for name in ("vec_id", "scale", "shift", "spread")
        )
        self._vectors = _to_scaled_matrix(index_rows["embedding"])
        self._norms = np.linalg.norm(self._vectors, axis=1)
        codes, _ = flatten_bytes(index_rows["code"].combine_chunks())
        self._codes = np.ascontiguousarray(
            codes.view(np.uint64).reshape(len(index_rows), -1).T
        )
        self._ones = np.bitwise_count(self._codes).sum(axis=0)

    def upper_bounds(self, rotated_query: np.ndarray, sigmas: float) -> np.ndarray:
        """Return upper bounds on each vector's similarity to a query, excluding the query's shift."""
        min_value = rotated_query.min()
        step = np.ptp(rotated_query) / (2**_QUERY_BITS - 1)
        quantized = np.rint((rotated_query - min_value) / (step or 1)).astype(np.uint8)
        masked_sum = min_value * self._ones
        for bit in range(_QUERY_BITS):
            bit_plane = np.packbits(quantized >> bit & 1).view(np.uint64)
            popcounts = np.bitwise_count(self._codes & bit_plane[:, None]).sum(
                axis=0, dtype=np.uint32
            )
            masked_sum += step * 2**bit * popcounts
        signed_sum = 2 * masked_sum - (min_value + step * quantized).sum()
        estimate = self._scale * signed_sum / len(rotated_query) ** 0.5 + self._shift
        std_error = (
            self._spread * np.linalg.norm(rotated_query) + self._scale * step / 12**0.5
        )
        return estimate + sigmas * std_error

    def nearest(
        self, query_id: int, query: np.ndarray, upper_bounds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the query's ``k`` nearest neighbors in this block.

        Scores a shortlist with the highest upper bounds, then reranks it together with every
        vector whose upper bound reaches the shortlist's k-th best score.
        """
        candidates = np.flatnonzero(self._ids != query_id)
        if len(candidates) > 4 * k:
            shortlist = candidates[
                np.argpartition(upper_bounds[candidates], -4 * k)[-4 * k :]
            ]
            threshold = np.sort(self._cosines(shortlist, query))[-k]
            candidates = np.union1d(
                shortlist,
                candidates[upper_bounds[candidates] >= threshold - _ROUNDING_TOLERANCE],
            )
        ids = self._ids[candidates]
        scores = self._cosines(candidates, query)
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]

    def _cosines(self, row_idx: np.ndarray, query: np.ndarray) -> np.ndarray:
        # Sum row by row so identical vectors get identical scores, which matmul does not guarantee.
        dot_products = (self._vectors[row_idx] * query).sum(axis=1)
        return dot_products / (self._norms[row_idx] * np.sqrt((query * query).sum()))


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return (
        vectors.where(
            F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("embedding"))
    )


def _mean_unit_vectors(valid_vectors: DataFrame) -> dict[int, np.ndarray]:
    """Compute the mean of the unit vectors per dimensionality, rounded for reproducibility."""
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    component_means = (
        valid_vectors.select(
            "embedding", norm.alias("norm"), F.size("embedding").alias("width")
        )
        .select("width", "norm", F.posexplode("embedding").alias("place", "value"))
        .groupBy("width", "place")
        .agg(F.round(F.avg(F.col("value") / F.col("norm")), 6))
    )
    means: dict[int, np.ndarray] = {}
    for dim, pos, value in component_means.collect():
        means.setdefault(dim, np.zeros(dim))[pos] = value
    return means


def _block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1)))


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two to avoid overflow when squared."""
    matrix = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _random_rotation(dim: int, n_bits: int, seed: int) -> np.ndarray:
    """Return a random map from ``dim`` to ``n_bits`` dimensions that preserves inner products."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((n_bits, dim)))[0].T
