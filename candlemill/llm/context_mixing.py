"""Score texts by how well a context-mixing model of the corpus compresses them.

The model stores counts for every context in the training texts, so it grows with the corpus and is
kept in a table sharded by context hash. Each bundle of texts requests its distinct keys from the
shards and is scored with the returned log-odds. See ``bit_mixer`` for the numerical routines.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from candlemill.llm.arrays import to_binary_array, sizes_to_offsets, flatten_bytes
from candlemill.llm.batches import MEGABYTE, Arrays, map_cogroups, map_groups
from candlemill.llm.bit_mixer import (
    BitMixer,
    Contexts,
    Counts,
    PredictionTable,
    compute_log_odds,
)
from candlemill.llm.bundles import Bundles
from candlemill.llm.frames import materialize
from candlemill.llm.text import text_or_empty

_SHARD_SCHEMA = "shard int, keys binary, times binary"
_BUNDLE_BYTES = 16 * MEGABYTE
_KEYS_PER_ROW = 2**10
# Weights are summed as fixed-point integers so that the result does not depend on task order.
_WEIGHT_SCALE = 2**16


@dataclass(frozen=True)
class MixingModel:
    """Context ``counts`` partitioned into ``n_shards`` shards, and the ``mixer`` that uses them."""

    counts: DataFrame
    n_shards: int
    mixer: BitMixer


def train_mixer(docs: DataFrame, orders: tuple[int, ...] = (1, 2, 3, 5)) -> MixingModel:
    """Train a model on the UTF-8 bytes of all texts, with ASCII letters lowercased.

    There is one predictor for each of ``orders`` and one for the word prefix. Counts include every
    row, even duplicates. The initial weights and adaptive probability map (APM) are trained once on
    each full document. With empty input, the model assigns eight bits to every byte.
    """
    initial_mixer = BitMixer.untrained(Contexts(orders))
    bundles = Bundles.of(docs, text_or_empty(), _BUNDLE_BYTES)
    # With one shard per bundle, each shard aggregates about as many keys as one bundle produces.
    requests = _build_shard_requests(
        bundles, initial_mixer.contexts, bundles.count, with_times=True
    )
    model = MixingModel(
        map_groups(requests, _sum_shard, _SHARD_SCHEMA), bundles.count, initial_mixer
    )
    stats_df = _aggregate_training_stats(
        bundles,
        initial_mixer,
        _lookup_log_odds(bundles, model, leave_out=True, requests=requests),
    )
    # Write counts and weights in one job so that they share the shuffle of the requests.
    materialized_df = materialize(
        model.counts.unionByName(stats_df, allowMissingColumns=True), "model"
    )
    counts_df, sums_df = (
        materialized_df.select(df.columns).dropna() for df in (model.counts, stats_df)
    )
    return MixingModel(
        counts_df, bundles.count, _build_trained_mixer(initial_mixer, sums_df)
    )


def with_compression_score(docs: DataFrame, model: MixingModel) -> DataFrame:
    """Add each text's code length under the model as ``bits`` and ``bits_per_byte``.

    The end marker counts as a byte, so null and empty texts also get finite scores. A score depends
    only on the model and the full text, so duplicate rows score the same. Existing columns with
    these names are replaced, and empty input gives empty output.
    """
    bundles = Bundles.of(docs, text_or_empty(), _BUNDLE_BYTES)
    mixer = model.mixer

    def score_texts(texts: pa.Array, predictions: pa.Table) -> Arrays:
        texts = pc.ascii_lower(texts)
        bits = mixer.bits(texts, _decode_predictions(predictions))
        return {
            "bits": bits,
            "bits_per_byte": bits / (pc.binary_length(texts).to_numpy() + 1),
        }

    predictions_df = _lookup_log_odds(bundles, model, leave_out=False)
    return bundles.add_results(
        docs, predictions_df, score_texts, "bits double, bits_per_byte double"
    )


def _aggregate_training_stats(
    bundles: Bundles, initial_mixer: BitMixer, predictions_df: DataFrame
) -> DataFrame:
    """Sum the block counts, weights and APM outcomes over all bundles.

    ``predictions_df`` must exclude each bundle's own counts to avoid overfitting to long contexts.
    """

    def train_bundle(batch: pa.RecordBatch, predictions: pa.Table) -> Arrays:
        texts = pc.ascii_lower(batch["text"]).sort()
        n_blocks, weights, outcomes = initial_mixer.learn(
            texts, _decode_predictions(predictions)
        )
        stats = np.hstack(
            [n_blocks, weights.ravel() * n_blocks * _WEIGHT_SCALE, outcomes.ravel()]
        )
        return {
            "place": np.arange(len(stats)),
            "value": np.rint(stats).astype(np.int64),
        }

    stats_df = bundles.meet(predictions_df, train_bundle, "place int, value long")
    return stats_df.groupBy("place").agg(F.sum("value").alias("value"))


def _build_trained_mixer(initial_mixer: BitMixer, stats_df: DataFrame) -> BitMixer:
    """Build a mixer from the bundles' length-weighted mean weights and pooled APM outcomes."""
    rows = stats_df.collect()
    if not rows:
        return initial_mixer
    values = np.array([value for _, value in sorted(rows)], float)
    n_blocks, weights, outcomes = np.split(values, [1, 1 + initial_mixer.weights.size])
    return initial_mixer.starting_from(weights / (n_blocks * _WEIGHT_SCALE), outcomes)


def _count(bundles: Bundles, contexts: Contexts, n_shards: int) -> DataFrame:
    """Compute each bundle's counts, range-partition them into shards by key, and compress them."""

    def count_bundle(batch: pa.RecordBatch) -> Arrays:
        texts = pc.ascii_lower(batch["text"])
        copies = batch["copies"].to_numpy()
        parts = [
            contexts.count(texts.filter(copies == n), n) for n in np.unique(copies)
        ]
        keys, times = Counts.merged(parts) if len(parts) > 1 else parts[0]
        shard_ids = (
            (keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
        ).astype(np.int32)
        starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
        offsets = np.append(starts, len(keys))
        keys = _compress_arrays(keys, offsets, _encode_keys)
        times = _compress_arrays(times, offsets)
        return {"shard": shard_ids[starts], "keys": keys, "times": times}

    return bundles.map(count_bundle, _SHARD_SCHEMA)


def _sum_shard(batch: pa.RecordBatch) -> Arrays:
    keys = _decompress_arrays(batch["keys"], _decode_keys)[0]
    times = _decompress_arrays(batch["times"])[0]
    counts = Counts.merged([Counts(keys, times)], in_runs=True)
    starts = np.arange(0, len(counts.keys), _KEYS_PER_ROW)
    return _rows(np.full(len(starts), batch["shard"][0].as_py()), counts, starts)


def _replica_count(bundles: Bundles, n_shards: int) -> int:
    """Return the replicas per shard that keep a large corpus from overloading a small model."""
    return -(-bundles.count // n_shards)


def _build_shard_requests(
    bundles: Bundles, contexts: Contexts, n_shards: int, with_times: bool
) -> GroupedData:
    """Group the keys of all bundles by the shard replica that will serve them."""
    n_replicas = _replica_count(bundles, n_shards)
    replica_id = F.col("shard") * n_replicas + F.col("bundle") % n_replicas
    counts_df = _count(bundles, contexts, n_shards).withColumn("replica", replica_id)
    requests_df = counts_df if with_times else counts_df.drop("times")
    return requests_df.repartitionById(n_replicas * n_shards, "replica").groupBy(
        "replica"
    )


def _lookup_log_odds(
    bundles: Bundles,
    model: MixingModel,
    leave_out: bool,
    requests: GroupedData | None = None,
) -> DataFrame:
    """Return the requested keys and their log-odds for each bundle and shard.

    Keys are returned unchanged so that the bundle does not have to recount its texts.
    """

    def serve_requests(requests: pa.RecordBatch, shard: pa.Table) -> Arrays:
        keys, offsets = _decompress_arrays(requests["keys"], _decode_keys)
        held_out = None
        if leave_out:
            held_out = Counts(
                keys, _decompress_arrays(requests["times"])[0]
            ).kept_apart(offsets[:-1])
        log_odds = _compress_arrays(
            compute_log_odds(
                Counts.merged([_counts(shard)], in_runs=True), keys, held_out
            ),
            offsets,
        )
        return {
            "bundle": requests["bundle"],
            "keys": requests["keys"],
            "odds": log_odds,
        }

    requests = requests or _build_shard_requests(
        bundles, model.mixer.contexts, model.n_shards, leave_out
    )
    n_replicas = _replica_count(bundles, model.n_shards)
    first_replica = F.col("shard") * n_replicas
    replicated_df = model.counts.withColumn(
        "replica", F.explode(F.sequence(first_replica, first_replica + n_replicas - 1))
    )
    shards = replicated_df.repartitionById(
        n_replicas * model.n_shards, "replica"
    ).groupBy("replica")
    return map_cogroups(
        requests, shards, serve_requests, "bundle int, keys binary, odds binary"
    )


def _decode_predictions(predictions: pa.Table) -> PredictionTable:
    return PredictionTable(
        _decompress_arrays(predictions["keys"], _decode_keys)[0],
        _decompress_arrays(predictions["odds"])[0],
    )


def _encode_int64(numbers: np.ndarray) -> bytes:
    """Byte-stream-split 64-bit integers: all first bytes, then all second bytes, and so on."""
    return numbers.view(np.uint8).reshape(-1, 8).T.copy().tobytes()


def _decode_int64(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.ravel().view(np.int64)


def _encode_keys(keys: np.ndarray) -> bytes:
    """Encode sorted keys as a count, low bytes, a context-change bitmap and context deltas."""
    deltas = keys >> np.uint64(8)
    deltas[1:] -= deltas[:-1].copy()
    bytes_and_bitmap = (
        keys.astype(np.uint8).tobytes() + np.packbits(deltas > 0).tobytes()
    )
    return (
        len(keys).to_bytes(4)
        + bytes_and_bitmap
        + _encode_int64(deltas.compress(deltas > 0))
    )


def _decode_keys(data: bytes) -> np.ndarray:
    n_keys = int.from_bytes(data[:4])
    bytes_and_bitmap = np.frombuffer(
        data, np.uint8, n_keys + (n_keys + 7) // 8, offset=4
    )
    deltas = np.zeros(n_keys, np.uint64)
    change_indices = np.flatnonzero(np.unpackbits(bytes_and_bitmap[n_keys:]).view(bool))
    deltas[change_indices] = _decode_int64(data[4 + len(bytes_and_bitmap) :])
    return deltas.cumsum() << np.uint64(8) | bytes_and_bitmap[:n_keys]


def _compress_arrays(
    numbers: np.ndarray,
    offsets: np.ndarray,
    encode: Callable[[np.ndarray], bytes] = _encode_int64,
) -> pa.Array:
    """Encode and compress each slice between ``offsets``, prefixed with its uncompressed size.

    Spark's default shuffle codec only exploits repeats, which are rare in hashes and log-odds.
    """
    codec = pa.Codec("zstd")
    parts = (encode(numbers[start:end]) for start, end in pairwise(offsets))
    values = [
        len(part).to_bytes(4) + codec.compress(part, asbytes=True) for part in parts
    ]
    return pa.array(values, pa.large_binary())


def _decompress_arrays(
    values: pa.Array | pa.ChunkedArray,
    decode: Callable[[bytes], np.ndarray] = _decode_int64,
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress ``values`` and return the concatenated arrays and their offsets."""
    codec = pa.Codec("zstd")
    parts = [
        decode(codec.decompress(value[4:], int.from_bytes(value[:4]), asbytes=True))
        for value in values.to_pylist()
    ]
    return np.concatenate(parts), sizes_to_offsets([len(part) for part in parts])


def _rows(shards: np.ndarray, counts: Counts, starts: np.ndarray) -> Arrays:
    keys, times = (
        to_binary_array(array, np.append(starts, len(array))) for array in counts
    )
    return {"shard": shards, "keys": keys, "times": times}


def _counts(rows: pa.RecordBatch | pa.Table) -> Counts:
    return Counts(
        _binary_to_numpy(rows["keys"], np.uint64),
        _binary_to_numpy(rows["times"], np.int64),
    )


def _binary_to_numpy(values: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    combined = (
        values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    )
    return flatten_bytes(combined)[0].view(kind)
