"""Find tickers with similar returns using locality-sensitive hashing (LSH), without a cross join.

In each of several bands, a ticker is hashed to the bucket of the random direction nearest to its
vector (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015). Only tickers that
share a bucket are compared. Pairs are prefiltered by their SimHash sketches (Charikar,
"Similarity Estimation Techniques from Rounding Algorithms", 2002), and the few that remain are
verified by exact cosine similarity. There are no false positives, and the false negative rate is
small and known.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.models.vectors import iter_dense_blocks, build_return_vectors
from candlemill.operators.components import connected_components
from candlemill.operators.joins import broadcast_if_small
from candlemill.session import materialize

MIN_COSINE = 0.8
# False negative rate for a pair exactly at the threshold. It is lower for more similar pairs.
MISS_RATE = 0.01
# Buckets with more tickers than this are compared in tiles of this size to mitigate skew.
TICKERS_PER_TILE = 1_000

_TICKERS_PER_BUCKET = 8
_MIN_BUCKETS = 64
_MAX_DIRECTIONS = 512
_SIMULATED_PAIRS = 5_000
_SKETCH_WORDS = 8
_SKETCH_BITS = 64 * _SKETCH_WORDS


def find_similar_pairs(
    bars: DataFrame,
    min_cosine: float = MIN_COSINE,
    tile_tickers: int = TICKERS_PER_TILE,
) -> DataFrame:
    """Find ticker pairs whose returns have a cosine similarity of at least ``min_cosine``."""
    search = _Search.over(bars, min_cosine, tile_tickers)
    return search.verified(search.candidates())


def find_comovement_groups(
    bars: DataFrame,
    min_cosine: float = MIN_COSINE,
    tile_tickers: int = TICKERS_PER_TILE,
) -> DataFrame:
    """Find connected components of similar tickers, each labeled with its minimum ticker.

    A large set of near-identical tickers has far more edges than are needed to connect it. Members
    of each oversized bucket are therefore compared with one representative first, and tickers
    already known to be connected are not compared again.
    """
    search = _Search.over(bars, min_cosine, tile_tickers)

    def build_edges(candidates: DataFrame) -> DataFrame:
        return search.verified(candidates).select("ticker_a", "ticker_b")

    if search.crowded.isEmpty():
        roots = connected_components(build_edges(search.candidates()))
    else:
        known_roots = connected_components(build_edges(search.crowd_candidates()))
        roots = connected_components(
            build_edges(search.candidates(known_roots)).union(known_roots)
        )
    members = _with_group(search.vectors.select("ticker"), roots)
    group_sizes = members.groupBy("group_ticker").agg(F.count("*").alias("group_size"))
    return members.join(group_sizes, "group_ticker").select(
        "ticker", "group_ticker", "group_size"
    )


def choose_lsh_params(num_tickers: int, min_cosine: float) -> tuple[int, int, int]:
    """Return the number of directions per hash, hashes per band and bands.

    The first two are chosen to keep buckets small, and the last to meet ``MISS_RATE``.
    """
    num_buckets = max(num_tickers / _TICKERS_PER_BUCKET, _MIN_BUCKETS)
    hashes_per_band = math.ceil(math.log(num_buckets, 2 * _MAX_DIRECTIONS))
    num_directions = math.ceil(num_buckets ** (1 / hashes_per_band) / 2)
    # The collision probability has no closed form, so simulate it. The projections of two vectors
    # on a random direction are normal, with correlation equal to their cosine similarity.
    projections_a, noise = np.random.default_rng(0).standard_normal(
        (2, _SIMULATED_PAIRS, num_directions)
    )
    projections_b = min_cosine * projections_a + math.sqrt(1 - min_cosine**2) * noise
    collision_prob = (
        np.mean(_nearest_direction(projections_a) == _nearest_direction(projections_b))
        ** hashes_per_band
    )
    return (
        num_directions,
        hashes_per_band,
        math.ceil(-math.log(MISS_RATE) / collision_prob),
    )


@dataclass(frozen=True)
class _Search:
    """LSH index of vectors, ``entries`` (ticker, sketch, bucket) and oversized buckets to tile."""

    vectors: DataFrame
    entries: DataFrame
    crowded: DataFrame
    min_cosine: float

    @classmethod
    def over(cls, bars: DataFrame, min_cosine: float, tile_tickers: int) -> "_Search":
        vectors = materialize(
            _compute_signatures(materialize(build_return_vectors(bars)), min_cosine)
        )
        entries = vectors.select(
            "ticker", "sketch", F.explode("buckets").alias("bucket")
        )
        oversized_buckets = (
            entries.groupBy("bucket")
            .agg(F.ceil(F.count("*") / tile_tickers).alias("strips"))
            .where(F.col("strips") > 1)
        )
        return cls(vectors, entries, materialize(oversized_buckets), min_cosine)

    def candidates(self, known_roots: DataFrame | None = None) -> DataFrame:
        """Return same-bucket pairs that pass the prefilter and are not known to be connected."""
        entries = self.entries.join(broadcast_if_small(self.crowded), "bucket", "left")
        if known_roots is None:
            singleton_cols = {"group_ticker": F.col("ticker"), "passive": F.lit(False)}
            entries = entries.withColumns(singleton_cols)
        else:
            entries = _mark_largest_group_passive(_with_group(entries, known_roots))
        num_salts = F.coalesce("strips", F.lit(1))
        salt = F.pmod(F.xxhash64("ticker"), num_salts)
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        member = F.struct("ticker", "sketch", "group_ticker", "passive")
        left = entries.where(~F.col("passive")).select(
            "bucket", salt.alias("row"), all_salts.alias("column"), member.alias("a")
        )
        right = entries.select(
            "bucket", all_salts.alias("row"), salt.alias("column"), member.alias("b")
        )
        a, b = F.col("a"), F.col("b")
        is_canonical_pair = (a["ticker"] < b["ticker"]) | b["passive"]
        # Force a sort-merge join: Spark underestimates exploded rows and would broadcast them.
        pairs = left.join(right.hint("merge"), ["bucket", "row", "column"])
        return self._screened(
            pairs.where(is_canonical_pair & (a["group_ticker"] != b["group_ticker"]))
        )

    def crowd_candidates(self) -> DataFrame:
        """Pair the members of each oversized bucket with a random representative of that bucket."""
        members = self.entries.join(
            broadcast_if_small(self.crowded), "bucket"
        ).withColumn("a", F.struct("ticker", "sketch"))
        representative = F.min_by("a", F.xxhash64("ticker", "bucket"))
        pairs = members.join(
            members.groupBy("bucket").agg(representative.alias("b")), "bucket"
        )
        return self._screened(pairs.where(F.col("a.ticker") != F.col("b.ticker")))

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return candidates whose exact similarity meets the threshold, with shared day counts."""
        for side in "ab":
            ticker = F.col("ticker").alias(f"ticker_{side}")
            returns = F.col("moves").alias(side)
            vectors = self.vectors.select(ticker, returns)
            candidates = candidates.join(vectors.hint("merge"), f"ticker_{side}")
        schema = "ticker_a string, ticker_b string, similarity double, shared_days long"
        scored_pairs = candidates.mapInPandas(
            lambda batches: map(_compute_similarity, batches), schema
        )
        return scored_pairs.where(F.col("similarity") >= self.min_cosine)

    def _screened(self, pairs: DataFrame) -> DataFrame:
        """Filter pairs by the Hamming distance between their sketches and deduplicate them.

        The cutoff is four standard errors above the distance expected at the similarity threshold.
        """
        mismatch_prob = _bit_mismatch_probability(self.min_cosine)
        max_distance = _SKETCH_BITS * mismatch_prob + 4 * math.sqrt(
            _SKETCH_BITS * mismatch_prob * (1 - mismatch_prob)
        )
        a, b = F.col("a.sketch"), F.col("b.sketch")
        hamming_distance = sum(
            F.bit_count(a[word].bitwiseXOR(b[word])) for word in range(_SKETCH_WORDS)
        )
        return (
            pairs.where(hamming_distance <= max_distance)
            .select(
                F.least("a.ticker", "b.ticker").alias("ticker_a"),
                F.greatest("a.ticker", "b.ticker").alias("ticker_b"),
            )
            .distinct()
        )


def _compute_similarity(pairs: pd.DataFrame) -> pd.DataFrame:
    a, b = (
        np.frombuffer(b"".join(pairs[side])).reshape(len(pairs), -1) for side in "ab"
    )
    products = a * b
    shared_mask = ~np.isnan(products)
    return pairs[["ticker_a", "ticker_b"]].assign(
        similarity=products.sum(axis=1, where=shared_mask),
        shared_days=shared_mask.sum(axis=1),
    )


def _nearest_direction(projections: np.ndarray) -> np.ndarray:
    """Return the index of each row's nearest direction, including the negated directions."""
    return np.hstack([projections, -projections]).argmax(axis=1)


def _bit_mismatch_probability(cosine: float) -> float:
    """Return the probability that a random hyperplane separates two vectors with this cosine."""
    return math.acos(cosine) / math.pi


def _with_group(tickers: DataFrame, roots: DataFrame) -> DataFrame:
    joined = tickers.join(roots.withColumnRenamed("node", "ticker"), "ticker", "left")
    return joined.withColumn("group_ticker", F.coalesce("root", "ticker")).drop("root")


def _mark_largest_group_passive(entries: DataFrame) -> DataFrame:
    """Flag each oversized bucket's largest group to exclude it from the self-join's left side."""
    oversized_bucket_entries = entries.where(F.col("strips").isNotNull())
    largest_groups = (
        oversized_bucket_entries.groupBy("bucket", "group_ticker")
        .count()
        .groupBy("bucket")
        .agg(F.max(F.struct("count", "group_ticker"))["group_ticker"].alias("largest"))
    )
    is_passive = F.col("group_ticker").eqNullSafe(F.col("largest"))
    return entries.join(largest_groups, "bucket", "left").withColumn(
        "passive", is_passive
    )


def _compute_signatures(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Compute each ticker's sketch, its bucket per band, and its ``moves`` for exact comparison.

    ``moves`` holds the returns as packed doubles, NaN on missing days, which Spark copies as a
    single block.
    """
    num_tickers, days = (
        vectors.select(F.posexplode("days").alias("index", "day"))
        .agg(F.count_if(F.col("index") == 0), F.collect_set("day"))
        .first()
    )
    sorted_days = np.sort(days)
    num_directions, hashes_per_band, num_bands = choose_lsh_params(
        num_tickers, min_cosine
    )

    def hash_block(tickers: pd.Series, returns: np.ndarray) -> pd.DataFrame:
        matrix = np.nan_to_num(returns)
        # Use a fixed seed so that every block is projected onto the same directions.
        rng = np.random.default_rng(0)

        def project(num_projections: int) -> np.ndarray:
            return matrix @ rng.standard_normal((len(sorted_days), num_projections))

        def assign_buckets(band: int) -> np.ndarray:
            hashes = [
                _nearest_direction(project(num_directions))
                for _ in range(hashes_per_band)
            ]
            return band + num_bands * np.ravel_multi_index(
                hashes, [2 * num_directions] * hashes_per_band
            )

        sketches = np.packbits(project(_SKETCH_BITS) > 0, axis=1).view(np.int64)
        buckets = np.stack([assign_buckets(band) for band in range(num_bands)], axis=1)
        packed_returns = [row.tobytes() for row in returns]
        return tickers.to_frame().assign(
            sketch=list(sketches), buckets=list(buckets), moves=packed_returns
        )

    def hash_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (hash_block(*block) for block in iter_dense_blocks(batches, sorted_days))

    schema = "ticker string, sketch array<long>, buckets array<long>, moves binary"
    return vectors.mapInPandas(hash_batches, schema)
