"""Exact substring deduplication using a sharded suffix array.

The suffix array of a corpus does not fit on one machine, so it is sharded by content:

1. Split texts into ``segments`` and shuffle only their anchor hashes. Segments whose anchor is
   unique in the corpus are pruned, since none of their windows can repeat.
2. Deduplicate the segments, so a passage with a million copies is sorted only once.
3. Shard the distinct segments by anchor, which co-locates identical windows. Segments with a
   skewed anchor are split into individual windows and sharded by content instead.
4. Use ``suffix_array`` to find each shard's maximal repeats and all their occurrences.

The repeats cover exactly the duplicate windows in the corpus. Shards contain only segments, so a
long passage is reported as a chain of overlapping repeats, which ``RepeatIndex.passages`` merges.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    gather_byte_windows,
    distinct,
    flatten_bytes,
)
from candlemill.llm.batches import (
    MEGABYTE,
    Arrays,
    map_groups,
    map_texts,
    with_kernel_columns,
)
from candlemill.llm.frames import attach, alias_columns, materialize, temp_column_name
from candlemill.llm.segments import (
    MAX_WINDOWS,
    anchor_length,
    hash_anchors,
    find_segments,
)
from candlemill.llm.suffix_array import find_maximal_repeats
from candlemill.llm.text import document_key, text_or_empty

_OCCURRENCE_DTYPE = np.dtype(
    [("anchor", "<u8"), ("doc", "<i8"), ("at", "<i4"), ("repeated", "?")]
)
_TEXT_BYTES_PER_ANCHOR_SHARD = 4 * MEGABYTE
_SEGMENT_KEY = ["anchor", "digest"]
_LOCATION_SCHEMA = (
    "doc_id long, content long, start int, segment binary, anchor_offset int"
)
_MEMBER_SCHEMA = (
    "anchor long, digest long, offset int, "
    "repeat_id long, length int, n_occurrences long, first_doc_id long"
)
_NULL_ID_SENTINEL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class RepeatIndex:
    """Index of the repeats in a corpus.

    ``members`` locates repeats within segments, and ``places`` locates segments within documents.
    """

    places: DataFrame
    members: DataFrame
    min_length: int

    def occurrences(self) -> DataFrame:
        """Return each repeat occurrence as ``doc_id``, ``content`` hash and ``start`` byte offset.

        Occurrences of the same repeat share ``repeat_id``, ``length``, ``n_occurrences`` and
        ``first_doc_id``.
        """
        return (
            self.members.join(self.places, _SEGMENT_KEY)
            .withColumn("start", F.col("start") + F.col("offset"))
            .drop(*_SEGMENT_KEY, "offset")
        )

    def passages(self) -> DataFrame:
        """Return ``occurrences``, merging repeats that overlap everywhere they occur.

        A passage ends where its occurrences diverge, or within a long span that also occurs
        elsewhere.
        """
        occurrences = materialize(self.occurrences(), "occurrences")
        join_key = {"repeat_id": F.col("repeat_id")}
        location = F.struct("doc_id", "content", "start")
        first_locations = occurrences.groupBy("repeat_id").agg(
            F.min(location).alias("first")
        )
        start = F.col("first.start")
        end = start + F.col("length")
        # Two repeats have the same layout if their occurrences differ by a constant offset.
        layout_hash = F.sum(
            F.xxhash64("doc_id", "content", F.col("start") - start).cast("decimal(20)")
        )
        partition_cols = ["layout", "first.doc_id", "first.content"]
        window_spec = Window.partitionBy(*partition_cols).orderBy(start, "repeat_id")
        prev_max_end = F.max(end).over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        chains = (
            attach(occurrences, join_key, first_locations, spread=location)
            .groupBy("repeat_id", "first", "length")
            .agg(layout_hash.alias("layout"))
            .withColumn("apart", start > prev_max_end)
            .withColumn("chain", F.count_if("apart").over(window_spec))
            .groupBy(*partition_cols, "chain")
            .agg(
                F.min_by("repeat_id", start).alias("repeat_id"),
                (F.max(end) - F.min(start)).alias("length"),
            )
        )
        passage_lengths = chains.select("repeat_id", "length")
        return attach(occurrences, join_key, passage_lengths, spread=location).where(
            "length IS NOT NULL"
        )


def find_repeats(
    docs: DataFrame, min_length: int = 50, shard_size: int = 16_384
) -> RepeatIndex:
    """Index all repeated substrings of at least ``min_length`` UTF-8 bytes in ``docs``.

    Occurrences may overlap or be in the same document, but never cross document boundaries. All
    rows are counted, including duplicates. A shard holds up to about ``shard_size`` distinct
    segments.
    """
    texts = docs.select(
        *alias_columns(document_key()), text_or_empty().cast("binary").alias("text")
    )
    # Rows with the same id share candidates, which adds some work but does not affect the result.
    texts = texts.withColumn("doc", F.coalesce("doc_id", "content"))
    candidates = texts.join(_find_repeated_anchors(texts, min_length), "doc")
    kernel = partial(_extract_segments, length=min_length)
    locations = materialize(
        map_texts(candidates, kernel, _LOCATION_SCHEMA, MEGABYTE), "places"
    )
    distinct_segments = locations.groupBy("segment", "anchor_offset").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_doc_id")
    )
    anchor = F.substring(
        "segment", F.col("anchor_offset") + 1, anchor_length(min_length)
    )
    key = _segment_key(anchor)
    members = _scan_segments(
        materialize(distinct_segments, "segments").withColumns(key),
        min_length,
        shard_size,
    )
    return RepeatIndex(
        locations.select("doc_id", "content", "start", *alias_columns(key)),
        members,
        min_length,
    )


def remove_repeats(docs: DataFrame, index: RepeatIndex) -> DataFrame:
    """Remove all bytes covered by a repeat that also occurs in a document with a lower id.

    Adds ``removed_spans`` (maximal byte ranges ``[start, end)``), ``kept_bytes`` and ``kept_text``
    (the decoded bytes, with U+FFFD replacing partial characters), overwriting any existing columns
    with those names. Rows with the same id are not deduplicated against each other, and rows with
    a null id neither lose text nor cause removals elsewhere. All rows are preserved, and null text
    is treated as empty.
    """
    marks_col = temp_column_name()
    marked = attach(
        docs,
        document_key(),
        _mark_duplicate_windows(index),
        lambda row: {marks_col: row["marks"]},
    )
    deduplicated = with_kernel_columns(
        marked,
        partial(_remove_marked_spans, length=index.min_length),
        "removed_spans array<struct<start: long, end: long>>, kept_bytes binary",
        text_or_empty().cast("binary"),
        F.col(marks_col),
        slice_bytes=MEGABYTE,
    )
    kept_text = F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    return deduplicated.drop(marks_col).withColumn("kept_text", kept_text)


def _segment_key(anchor: Column) -> dict[str, Column]:
    """Return the two hashes that identify a segment. The anchor hash is also the shard key."""
    return {
        "anchor": F.xxhash64(F.lit("anchor"), anchor),
        "digest": F.xxhash64("segment"),
    }


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _shard_count(df: DataFrame, min_shards: float) -> int:
    """Round ``min_shards`` up so that every task gets the same number of shards, at least one."""
    return _num_shuffle_partitions(df) * max(
        math.ceil(min_shards / _num_shuffle_partitions(df)), 1
    )


def _group_by_shard(df: DataFrame) -> GroupedData:
    """Group by shard, assigning shards to tasks round-robin to avoid hash partitioning skew."""
    return df.repartitionById(_num_shuffle_partitions(df), "shard").groupBy("shard")


def _find_repeated_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Return the ``positions``, per ``doc``, of anchors that occur more than once in the corpus."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = _shard_count(texts, total_bytes / _TEXT_BYTES_PER_ANCHOR_SHARD)
    kernel = partial(_shard_anchors, length=length, shards=n_shards)
    sharded = map_texts(
        texts.select("doc", "text"), kernel, "shard int, sightings binary"
    )
    repeated = map_groups(
        _group_by_shard(sharded), _filter_repeated_anchors, "doc long, at int"
    )
    by_doc = repeated.repartition("doc").groupBy("doc")
    return materialize(by_doc.agg(F.collect_set("at").alias("positions")), "anchors")


def _shard_anchors(batch: pa.RecordBatch, length: int, shards: int) -> Arrays:
    """Pack a batch's anchor occurrences into one binary value per shard.

    If an anchor repeats within the batch, only one representative has to reach the anchor's shard.
    The others are already known to be duplicates, so they are distributed across shards to prevent
    a hot anchor from causing skew.
    """
    data, offsets = flatten_bytes(batch["text"])
    segments = find_segments(data, offsets, length)
    anchors = hash_anchors(data, segments.anchor_at, length)
    group_ids, representative_idx = distinct(anchors)
    occurrences = np.empty(len(anchors), _OCCURRENCE_DTYPE)
    occurrences["anchor"] = anchors
    occurrences["doc"] = batch["doc"].to_numpy()[segments.text]
    occurrences["at"] = segments.anchor_at - offsets[segments.text]
    occurrences["repeated"] = np.bincount(group_ids)[group_ids] > 1

    row_idx = np.arange(len(anchors))
    shard = (
        anchors.view(np.int64) % shards + row_idx - representative_idx[group_ids]
    ) % shards
    order = np.sort(shard << 32 | row_idx) & 0xFFFFFFFF
    shard_ids, sizes = np.unique(shard, return_counts=True)
    return {
        "shard": shard_ids,
        "sightings": to_binary_array(occurrences.take(order), sizes_to_offsets(sizes)),
    }


def _filter_repeated_anchors(shard: pa.RecordBatch) -> Arrays:
    occurrences = flatten_bytes(shard["sightings"])[0].view(_OCCURRENCE_DTYPE)
    group_ids, _ = distinct(occurrences["anchor"].copy())
    is_repeated = occurrences["repeated"] | (np.bincount(group_ids)[group_ids] > 1)
    return {
        "doc": occurrences["doc"][is_repeated],
        "at": occurrences["at"][is_repeated],
    }


def _extract_segments(batch: pa.RecordBatch, length: int) -> Arrays:
    """Extract the segments whose anchors start at the ``positions`` listed for each text."""
    data, offsets = flatten_bytes(batch["text"])
    parent_idx = pc.list_parent_indices(batch["positions"]).to_numpy()
    positions = offsets[parent_idx] + batch["positions"].flatten().to_numpy()
    is_candidate = np.zeros(len(data), bool)
    is_candidate[positions[positions < offsets[parent_idx + 1]]] = True

    segments = find_segments(data, offsets, length)
    text_idx, start, size, anchor_pos = (
        field[is_candidate[segments.anchor_at]] for field in segments
    )
    width = length + MAX_WINDOWS - 1
    segment_bytes = gather_byte_windows(data, start, width)[
        np.arange(width) < size[:, None]
    ]
    return {
        "doc_id": batch["doc_id"].take(text_idx),
        "content": batch["content"].take(text_idx),
        "start": start - offsets[text_idx],
        "segment": to_binary_array(segment_bytes, sizes_to_offsets(size)),
        "anchor_offset": anchor_pos - start,
    }


def _scan_segments(segments: DataFrame, length: int, shard_size: int) -> DataFrame:
    """Find all repeat occurrences in distinct segments, handling skewed anchors separately."""
    anchor_counts = segments.groupBy("anchor").agg(F.count("*").alias("crowd"))
    anchor_counts = materialize(
        anchor_counts.where(F.col("crowd") > shard_size / 4), "crowds"
    )
    n_skewed = anchor_counts.agg(F.sum("crowd")).first()[0]
    n_shards = _shard_count(segments, segments.count() / shard_size)
    if not n_skewed:
        return _scan_shards(segments, length, range(n_shards))

    segments = attach(
        segments, {"anchor": F.col("anchor")}, anchor_counts, spread=F.col("digest")
    )
    windows = (
        segments.where("crowd IS NOT NULL")
        .withColumn("whole", F.struct(*_SEGMENT_KEY))
        .withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.octet_length("segment") - length))
        )
        .withColumn("segment", F.substring("segment", F.col("shift") + 1, length))
        .withColumns(_segment_key(F.col("segment")))
    )
    distinct_windows = windows.groupBy("segment", *_SEGMENT_KEY).agg(
        F.sum("copies").alias("copies"), F.min("first_doc_id").alias("first_doc_id")
    )
    n_window_shards = _shard_count(segments, n_skewed * MAX_WINDOWS / shard_size)
    window_members = (
        _scan_shards(
            distinct_windows.where("copies > 1"),
            length,
            range(n_shards, n_shards + n_window_shards),
        )
        .join(windows.select(*_SEGMENT_KEY, "whole", "shift"), _SEGMENT_KEY)
        .drop(*_SEGMENT_KEY, "offset")
        .select("*", "whole.*", F.col("shift").alias("offset"))
    )
    segment_members = _scan_shards(
        segments.where("crowd IS NULL"), length, range(n_shards)
    )
    return segment_members.union(window_members.select(segment_members.columns))


def _scan_shards(segments: DataFrame, length: int, shards: range) -> DataFrame:
    def scan_shard(shard: pa.RecordBatch) -> Arrays:
        copy_counts = shard["copies"].to_numpy()
        group_ids, _ = distinct(shard["anchor"].to_numpy())
        is_isolated = np.bincount(group_ids)[group_ids] == 1
        repeats = find_maximal_repeats(
            *flatten_bytes(shard["segment"]), copy_counts, is_isolated, length
        )
        starts = sizes_to_offsets(repeats.members)[:-1]
        repeat_idx = np.repeat(np.arange(len(starts)), repeats.members)
        first_doc_ids = shard["first_doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()
        min_doc_ids = np.minimum.reduceat(first_doc_ids[repeats.string], starts)[
            repeat_idx
        ]
        return {
            "anchor": shard["anchor"].take(repeats.string),
            "digest": shard["digest"].take(repeats.string),
            "offset": repeats.offset,
            "repeat_id": shard["shard"][0].as_py() << 32 | repeat_idx,
            "length": repeats.length[repeat_idx],
            "n_occurrences": np.add.reduceat(copy_counts[repeats.string], starts)[
                repeat_idx
            ],
            "first_doc_id": pa.array(
                min_doc_ids, mask=min_doc_ids == _NULL_ID_SENTINEL
            ),
        }

    shard_id = F.pmod("anchor", F.lit(len(shards))).cast("int") + shards.start
    sharded = segments.select(
        shard_id.alias("shard"), *_SEGMENT_KEY, "segment", "copies", "first_doc_id"
    )
    return map_groups(_group_by_shard(sharded), scan_shard, _MEMBER_SCHEMA)


def _mark_duplicate_windows(index: RepeatIndex) -> DataFrame:
    """Return each document's duplicate windows as ``marks``.

    Each mark packs a segment's start offset with a bitmask of its windows that also occur in a
    document with a lower id.
    """
    window_mask = F.expr(
        f"shiftleft(shiftleft(1L, length - {index.min_length} + 1) - 1, offset)"
    )
    segment_masks = index.members.groupBy(*_SEGMENT_KEY, "first_doc_id").agg(
        F.bit_or(window_mask).alias("windows")
    )
    # With both join sides materialized, Spark can split the skewed partition of a hot segment.
    duplicates = index.places.join(
        materialize(segment_masks, "claims"), _SEGMENT_KEY
    ).where("first_doc_id < doc_id")
    mark = F.shiftleft(F.col("start").cast("long"), MAX_WINDOWS) + F.col("windows")
    return (
        duplicates.select("doc_id", "content", mark.alias("mark"))
        .repartition("doc_id", "content")
        .groupBy("doc_id", "content")
        .agg(F.collect_set("mark").alias("marks"))
    )


def _remove_marked_spans(texts: pa.Array, marks: pa.Array, length: int) -> Arrays:
    data, offsets = flatten_bytes(texts)
    packed = marks.flatten().to_numpy()
    segment_starts = offsets[pc.list_parent_indices(marks).to_numpy()] + (
        packed >> MAX_WINDOWS
    )
    is_duplicate = np.zeros(len(data), bool)
    for window in range(MAX_WINDOWS):
        is_duplicate[segment_starts[packed >> window & 1 == 1] + window] = True

    positions = np.flatnonzero(is_duplicate)
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(positions, offsets))
    )
    is_start = np.ones(len(positions), bool)
    is_start[1:] = (np.diff(positions) > length) | (np.diff(text_idx) > 0)
    text_idx = text_idx[is_start]
    start = positions[is_start]
    end = positions[np.roll(is_start, -1)] + length

    boundaries = np.concatenate(
        [[0], np.column_stack([start, end]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    spans = pa.StructArray.from_arrays(
        [start - offsets[text_idx], end - offsets[text_idx]], ["start", "end"]
    )
    return {
        "removed_spans": pa.ListArray.from_arrays(span_offsets, spans),
        "kept_bytes": to_binary_array(
            data[keep_mask], offsets - sizes_to_offsets(end - start)[span_offsets]
        ),
    }
