"""Pack documents into training sequences using best-fit decreasing bin packing.

This follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): only documents
longer than a sequence are split, and a segment tree over the remaining capacities finds the
best-fitting open sequence. Chunks are repartitioned evenly into shards, and each shard is packed
independently as a stream in descending length order. Token ids are stored in binary columns as
little-endian unsigned 32-bit integers.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.llm.arrays import to_binary_array, sizes_to_offsets, enumerate_runs
from candlemill.llm.batches import MEGABYTE, Arrays, map_texts, broadcast_model
from candlemill.llm.frames import materialize
from candlemill.llm.text import valid_utf8_text
from candlemill.llm.tokenizing import Encoder

_SEQUENCE_BITS = 32


class OpenSequences:
    """Partially filled sequences, indexed by remaining capacity.

    Leaf ``r`` of the segment tree holds ``r`` if some sequence has that remaining capacity, and 0
    otherwise. Each internal node holds the maximum of its children.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._count = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add a chunk to the best-fitting sequence or a new one; return the sequence id and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens fits no sequence of {self._capacity}"
            )
        if self._tree[1] >= length:
            remaining = self._tightest(length)
            sequence_id = self._with_room[remaining].pop()
            self._refresh(remaining)
        else:
            remaining = self._capacity
            sequence_id = self._count
            self._count += 1
        if remaining > length:
            self._with_room[remaining - length].append(sequence_id)
            self._refresh(remaining - length)
        return sequence_id, self._capacity - remaining

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        value = remaining if self._with_room[remaining] else 0
        while node and self._tree[node] != value:
            self._tree[node] = value
            node, value = node // 2, max(value, self._tree[node ^ 1])


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into chunks of at most ``capacity`` tokens.

    Only a document's first chunk can be shorter than ``capacity``. Each chunk has ``doc_id``, its
    index ``piece``, its ``start`` offset in the document, its ``length`` and its token ``ids``;
    extra columns are dropped. Null or empty text yields one chunk containing only the EOS token.
    Duplicate rows and null ids are processed like any other row, and empty input yields no chunks.
    The tokenizer file is only needed on the submitting machine.
    """
    encoder = broadcast_model(docs.sparkSession, Encoder(tokenizer_file))

    def chunk_batch(batch: pa.RecordBatch) -> Arrays:
        token_ids, offsets = encoder.value.encode(batch["text"])
        doc_lengths = np.diff(offsets) + 1
        chunk_counts = -(-doc_lengths // capacity)
        doc_idx, chunk_idx = enumerate_runs(chunk_counts)
        end = doc_lengths[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
        start = np.maximum(end - capacity, 0)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": chunk_idx,
            "start": start,
            "length": end - start,
            "ids": to_binary_array(
                np.insert(token_ids, offsets[1:], eos_id), sizes_to_offsets(end - start)
            ),
        }

    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(texts, chunk_batch, schema, MEGABYTE)


def pack_chunks(
    chunks: DataFrame, capacity: int = 2048, shard_pieces: int = 50_000
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, without gaps.

    Other columns pass through. Chunks of equal length are ordered by ``doc_id`` and ``piece``.
    Each shard of about ``shard_pieces`` chunks leaves its last sequence partially filled, so larger
    shards waste less space but run in fewer tasks. A length outside 1 to ``capacity`` fails the job.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    n_shards = max(math.ceil(chunks.count() / shard_pieces), 1)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity)
        for batch in batches:
            placements = [
                sequences.place(length or 0) for length in batch["length"].to_pylist()
            ]
            local_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            global_ids = batch["sequence_id"].to_numpy() + local_ids
            packed = batch.drop_columns("sequence_id").append_column(
                "sequence_id", pa.array(global_ids)
            )
            yield packed.append_column("offset", pa.array(offsets))

    partition_base_id = F.shiftleft(F.spark_partition_id().cast("long"), _SEQUENCE_BITS)
    schema = (
        StructType(list(chunks.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return (
        chunks.repartition(n_shards)
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece")
        .withColumn("sequence_id", partition_base_id)
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, ``doc_ids`` and chunk ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(chunks["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )
