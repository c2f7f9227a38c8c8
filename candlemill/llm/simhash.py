"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy hashing.

Fingerprints are deduplicated before the search, so any number of copies costs one row. Distinct
fingerprints are bucketed by the ``golay`` blocking keys, which produce no false negatives. Skewed
buckets are split into tiles of bounded size. Each task verifies Hamming distances and emits a
spanning forest instead of all matching pairs, and a connected components pass merges the forests.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm import golay
from candlemill.llm.arrays import sizes_to_offsets, enumerate_runs, split_words, xxh64
from candlemill.llm.batches import MEGABYTE, Arrays, with_kernel_columns
from candlemill.llm.frames import attach, alias_columns, materialize, replicate_rows
from candlemill.llm.text import document_key, text_or_empty
from candlemill.operators.components import connected_components
from candlemill.operators.ranking import first_per_group

_EDGE_SCHEMA = "node long, root long"
_FINGERPRINTS_PER_TASK = 10_000
_EDGES_PER_TASK = 500_000


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, tile_size: int = 256
) -> DataFrame:
    """Return each row's ``doc_id``, ``content`` hash, signed 64-bit ``fingerprint`` and group.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's
    ASCII-lowercased shingles; ties give zero. Text shorter than a shingle is treated as a single
    shingle, and null or blank text has fingerprint zero. Fingerprints within Hamming distance
    ``max_distance`` (at most four) are connected. Rows in a connected component share its minimum
    fingerprint as ``root`` and its minimum id as ``component_id``, which is null only if all its
    ids are null. Extra columns are dropped. Texts are not truncated, duplicate rows are preserved,
    and empty input produces empty output.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {golay.MAX_DISTANCE}")
    texts = docs.select(*alias_columns(document_key()), text_or_empty().alias("text"))
    kernel = partial(_compute_fingerprints, shingle_words=shingle_words)
    doc_fingerprints = with_kernel_columns(
        texts, kernel, "fingerprint long", F.col("text"), slice_bytes=MEGABYTE
    )
    doc_fingerprints = materialize(doc_fingerprints.drop("text"), "fingerprints")
    distinct = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
        "distinct",
    )
    roots = connected_components(
        _find_near_duplicate_edges(
            distinct.select("fingerprint"), max_distance, tile_size
        )
    )

    fingerprint = F.col("fingerprint")
    matched = attach(distinct, {"node": fingerprint}, _add_root_rows(roots)).where(
        "root IS NOT NULL"
    )
    component_ids = matched.groupBy("root").agg(F.min("first").alias("component_id"))
    members = attach(
        matched, {"root": F.col("root")}, component_ids, spread=fingerprint
    )
    groups = attach(
        distinct,
        {"fingerprint": fingerprint},
        members,
        lambda member: {
            "root": F.coalesce(member["root"], fingerprint),
            "component_id": F.coalesce(member["component_id"], F.col("first")),
        },
    )
    salt_key = F.struct("doc_id", "content")
    return attach(
        doc_fingerprints,
        {"fingerprint": fingerprint},
        groups.drop("first"),
        spread=salt_key,
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep exactly one unmodified row of ``docs`` per group from ``group_near_duplicates``.

    The row with the lowest id is kept, with nulls ordered last and ties broken by content hash.
    """
    key = document_key()
    candidates = groups.groupBy(*key, "root").agg(F.count("*").alias("n_rows"))
    order_by = [F.col("doc_id").asc_nulls_last(), F.col("content")]
    canonical = first_per_group(candidates, ["root"], order_by)
    return replicate_rows(
        docs, key, canonical.select(*key, "n_rows", F.lit(1).alias("copies"))
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Arrays:
    words, word_doc_idx = split_words(pc.ascii_lower(texts))
    n_words = np.bincount(word_doc_idx, minlength=len(texts))
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    doc_idx, shingle_idx = enumerate_runs(n_shingles)
    first_word = sizes_to_offsets(n_words)[doc_idx] + shingle_idx
    doc_length = n_words[doc_idx]
    parts = [
        words.take(pa.array(first_word + k, mask=k >= doc_length))
        for k in range(shingle_words)
    ]
    separator = pa.scalar(" ", words.type)
    hashes = xxh64(pc.binary_join_element_wise(*parts, separator, null_handling="skip"))

    non_empty = n_shingles > 0
    starts = sizes_to_offsets(n_shingles)[:-1][non_empty]
    thresholds = n_shingles[non_empty] // 2
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        bit_counts = np.add.reduceat(hashes.view(np.int64) >> bit & 1, starts)
        fingerprints[non_empty] |= (bit_counts > thresholds).astype(np.int64) << bit
    return {"fingerprint": fingerprints}


def _add_root_rows(members: DataFrame) -> DataFrame:
    """Add a row mapping each component root to itself."""
    return members.union(members.select("root", "root").distinct())


def _find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return edges between distinct fingerprints that span each near-duplicate component."""
    n_tasks = max(math.ceil(fingerprints.count() / _FINGERPRINTS_PER_TASK), 1)
    keyed = fingerprints.repartition(n_tasks).mapInArrow(
        _emit_blocking_keys, "key long, fingerprint long"
    )
    split_counts = keyed.groupBy("key").agg(
        F.ceil(F.count("*") / tile_size).alias("parts")
    )
    with_split_counts = attach(
        keyed,
        {"key": F.col("key")},
        split_counts.where("parts > 1"),
        spread=F.col("fingerprint"),
    )
    # Split each skewed bucket into sub-buckets; each pair of sub-buckets forms a tile.
    n_splits = F.coalesce("parts", F.lit(1))
    split_id = F.pmod(F.xxhash64("fingerprint"), n_splits)
    other_split_id = F.col("other")
    tile = F.xxhash64(
        "key", F.least(split_id, other_split_id), F.greatest(split_id, other_split_id)
    )
    forests = (
        with_split_counts.withColumn(
            "other", F.explode(F.sequence(F.lit(0), n_splits - 1))
        )
        .select(tile.alias("tile"), "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_verify_candidates, max_distance=max_distance), _EDGE_SCHEMA
        )
    )
    # A matching pair shares many blocking keys. An extra forest merge saves several shuffles later.
    forests = materialize(forests, "links")
    n_tasks = max(math.ceil(forests.count() / _EDGES_PER_TASK), 1)
    return forests.repartitionByRange(n_tasks, "root", "node").mapInArrow(
        _merge_forests, _EDGE_SCHEMA
    )


def _emit_blocking_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        row_idx, keys = golay.fuzzy_keys(fingerprints)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[row_idx]})


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints pairwise within each tile. Input must be sorted by tile."""
    tiles = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        carryover_mask = tiles == batch["tile"][0].as_py()
        tiles = np.concatenate([tiles[carryover_mask], batch["tile"]])
        fingerprints = np.concatenate(
            [fingerprints[carryover_mask], batch["fingerprint"]]
        )
        forest = _UnionFind(fingerprints)
        left = np.flatnonzero(tiles[1:] == tiles[:-1])
        offset = 1
        while len(left):
            diff_bits = fingerprints[left] ^ fingerprints[left + offset]
            matches = left[np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance]
            forest.unite(matches, matches + offset)
            offset += 1
            left = left[left + offset < len(tiles)]
            left = left[tiles[left] == tiles[left + offset]]
        yield forest.links()


def _merge_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        np.column_stack([batch["node"], batch["root"]]).ravel() for batch in batches
    ]:
        nodes = np.concatenate(endpoints)
        forest = _UnionFind(nodes)
        forest.unite(np.arange(0, len(nodes), 2), np.arange(1, len(nodes), 2))
        yield forest.links()


class _UnionFind:
    """Disjoint sets over an array of values, where each value points to the minimum of its set."""

    def __init__(self, values: np.ndarray):
        self._values, self._node_at = np.unique(values, return_inverse=True)
        self._root = np.arange(len(self._values))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing the values at each pair of indices."""
        edges = self._node_at[np.stack([left, right])]
        while (edges := edges[:, self._root[edges[0]] != self._root[edges[1]]]).size:
            roots = self._root[edges]
            np.minimum.at(self._root, roots.max(axis=0), roots.min(axis=0))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root value to its root, the minimum of its set."""
        roots = self._values[self._root]
        non_root = roots != self._values
        return pa.record_batch(
            {"node": self._values[non_root], "root": roots[non_root]}
        )
