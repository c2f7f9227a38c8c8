"""Tests that the context-mixing byte model is normalized and adaptive, and unigram scores are exact."""

import math
import random
import tracemalloc
from collections import Counter
from itertools import takewhile
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from candlemill.llm import bit_mixer, context_mixing, unigram
from candlemill.llm.bit_mixer import (
    BitMixer,
    Contexts,
    Counts,
    PredictionTable,
    split_into_blocks,
    compute_log_odds,
)
from candlemill.llm.bundles import Bundles
from candlemill.llm.context_mixing import train_mixer, with_compression_score
from candlemill.llm.text import text_or_empty
from candlemill.llm.unigram import build_vocabulary, with_unigram_score
from tests.compare import values
from tests.llm.corpus import (
    make_edge_case_documents,
    create_documents_df,
    tokenize_lowercase,
    make_numbered_documents,
    prose,
)

TRAINING_TEXTS = [prose(number, 300) for number in range(200)]


@pytest.fixture(scope="module")
def mixer(spark):
    return train_mixer(
        create_documents_df(spark, make_numbered_documents(TRAINING_TEXTS)).repartition(
            5
        )
    )


def collect_model_counts(model):
    rows = model.counts.select("keys", "times").collect() or [(b"", b"")]
    return Counts.merged(
        [(np.frombuffer(k, "u8"), np.frombuffer(t, "i8")) for k, t in rows]
    )


def make_predictions(model, texts):
    keys = model.mixer.contexts.count(texts).keys
    return PredictionTable(keys, compute_log_odds(collect_model_counts(model), keys))


def bits(model, *texts):
    texts = pa.array(texts, pa.binary())
    return model.mixer.bits(texts, make_predictions(model, texts))


def test_distributed_counts_match_single_pass(mixer):
    counts = mixer.mixer.contexts.count(pa.array(TRAINING_TEXTS))
    assert counts.times.sum() == 5 * sum(len(text) + 1 for text in TRAINING_TEXTS)
    assert all(map(np.array_equal, counts, collect_model_counts(mixer)))


def test_shuffled_counts_and_log_odds_compress_below_half_size(spark, mixer):
    bundles = Bundles.of(
        create_documents_df(spark, make_numbered_documents(TRAINING_TEXTS)),
        text_or_empty(),
        2**20,
    )
    contexts = mixer.mixer.contexts
    texts = bundles.texts.toPandas().groupby("bundle")["text"]
    n_keys = sum(
        len(contexts.count(pa.array(list(bundle))).keys) for _, bundle in texts
    )
    count_rows = context_mixing._count(bundles, contexts, mixer.n_shards).collect()
    odds_rows = context_mixing._lookup_log_odds(
        bundles, mixer, leave_out=False
    ).collect()
    shuffle_bytes = sum(len(row.keys + row.times) for row in count_rows) + sum(
        len(row.odds) for row in odds_rows
    )
    assert shuffle_bytes < 3 * 8 * n_keys / 2


def test_high_cardinality_contexts_do_not_collide(spark):
    # Synthetic data: random letters, so nearly every context is unique.
    rng = random.Random(0)
    *texts, unseen = ("".join(rng.choices(ascii_lowercase, k=4000)) for _ in range(101))
    rows = make_numbered_documents(texts) + make_numbered_documents(texts[:3])
    model = train_mixer(create_documents_df(spark, rows), orders=(5,))
    assert collect_model_counts(model).times.sum() == 2 * 4001 * len(rows)
    seen = {text[pos - 5 : pos] for text in texts for pos in range(5, 4001)}
    assert len(seen) > 2**18
    probe = pa.array([unseen])
    log_odds = model.mixer.contexts.look_up(
        make_predictions(model, probe), split_into_blocks(probe).rows
    )
    is_known = log_odds[0, 0].ravel()[5:4001] != 0
    assert is_known.tolist() == [
        unseen[pos - 5 : pos] in seen for pos in range(5, 4001)
    ]


def test_sharded_scores_match_in_memory_model(spark, mixer, monkeypatch):
    monkeypatch.setattr(context_mixing, "_BUNDLE_BYTES", 2000)
    texts = [prose(-number, 90, lang) for number in range(20) for lang in ("aa", "bb")]
    scored = values(
        with_compression_score(
            create_documents_df(spark, make_numbered_documents(texts)), mixer
        ),
        "doc_id",
        "bits",
    )
    assert [cost for _, cost in scored] == bits(mixer, *texts).tolist()


def test_leave_out_log_odds_match_counts_of_remaining_texts(mixer):
    parts = (TRAINING_TEXTS[:9], TRAINING_TEXTS[9:20], TRAINING_TEXTS[:20])
    first, second, both = (mixer.mixer.contexts.count(pa.array(part)) for part in parts)
    requested = Counts(*map(np.concatenate, zip(first, second)))
    actual = compute_log_odds(
        both, requested.keys, requested.kept_apart(np.array([0, len(first.keys)]))
    )
    assert actual.tolist() == [
        *compute_log_odds(second, first.keys),
        *compute_log_odds(first, second.keys),
    ]


def test_lookup_keys_are_deduplicated_across_bundles(mixer, monkeypatch):
    counts, bundle_counts = (
        mixer.mixer.contexts.count(pa.array(TRAINING_TEXTS[:n])) for n in (20, 5)
    )
    requested = Counts(*(np.tile(part, 10) for part in bundle_counts))
    expected = [
        compute_log_odds(counts, bundle_counts.keys, excluded)
        for excluded in (None, bundle_counts)
    ]
    lookup_sizes = []
    original_matches = Counts.matches

    def spy_matches(self, keys):
        lookup_sizes.append(len(keys))
        return original_matches(self, keys)

    monkeypatch.setattr(Counts, "matches", spy_matches)
    for excluded, log_odds in zip(
        (None, requested.kept_apart(np.arange(10) * len(bundle_counts.keys))), expected
    ):
        assert np.array_equal(
            compute_log_odds(counts, requested.keys, excluded), np.tile(log_odds, 10)
        )
    assert lookup_sizes == [len(bundle_counts.keys)] * 2


def test_prefix_counts_match_brute_force_without_per_bit_search(monkeypatch):
    counts, other = (
        Contexts((2,)).count(pa.array([prose(1, 60, lang)])) for lang in ("aa", "bb")
    )
    search_calls = []
    original_search = np.searchsorted
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda *a, **k: search_calls.append(a) or original_search(*a, **k),
    )
    for keys in (
        counts.keys,
        np.concatenate([other.keys, counts.keys[::3] ^ np.uint64(1)]),
    ):
        expected = [
            (keys[:, None] >> n == counts.keys >> n) @ counts.times
            for n in range(8, -1, -1)
        ]
        assert np.array_equal(list(counts.matches(keys)), expected)
    assert len(search_calls) <= 1


def test_leave_out_log_odds_have_bounded_peak_memory():
    counts, bundle_counts = (
        Contexts((1, 2, 3, 5)).count(pa.array(TRAINING_TEXTS[:n])) for n in (20, 5)
    )
    requested = Counts(*(np.tile(part, 100) for part in bundle_counts))
    excluded = requested.kept_apart(np.arange(100) * len(bundle_counts.keys))
    tracemalloc.start()
    try:
        log_odds = compute_log_odds(counts, requested.keys, excluded)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    remaining_counts = Contexts((1, 2, 3, 5)).count(pa.array(TRAINING_TEXTS[5:20]))
    assert np.array_equal(
        log_odds, np.tile(compute_log_odds(remaining_counts, bundle_counts.keys), 100)
    )
    assert peak < 6 * requested.keys.nbytes


def test_training_emits_counts_once_per_text(spark, monkeypatch):
    text_count = spark.sparkContext.accumulator(0)
    original_map = Bundles.map

    def spy_map(bundles, kernel, schema):
        return original_map(
            bundles, lambda batch: text_count.add(len(batch)) or kernel(batch), schema
        )

    monkeypatch.setattr(Bundles, "map", spy_map)
    train_mixer(
        create_documents_df(spark, make_numbered_documents(TRAINING_TEXTS[:30]))
    )
    assert text_count.value == 30


def test_texts_are_not_recounted_after_log_odds_lookup(spark, monkeypatch):
    text_count = spark.sparkContext.accumulator(0)

    class SpyContexts(Contexts):
        def count(self, texts, copies=1):
            text_count.add(len(texts))
            return super().count(texts, copies)

    monkeypatch.setattr(context_mixing, "Contexts", SpyContexts)
    model = train_mixer(
        create_documents_df(spark, make_numbered_documents(TRAINING_TEXTS[:30]))
    )
    assert text_count.value == 30
    with_compression_score(
        create_documents_df(spark, make_numbered_documents(TRAINING_TEXTS[:7])), model
    ).collect()
    assert text_count.value == 37


def test_short_context_lookups_are_cached():
    untrained = BitMixer.untrained(Contexts((1, 2, 3, 5)))
    texts = pa.array(TRAINING_TEXTS * 5)
    counts = untrained.contexts.count(texts)
    lookup_sizes = []

    class SpyPredictionTable(PredictionTable):
        def get(self, keys, level=0):
            lookup_sizes.append(0 if level else len(keys))
            return super().get(keys, level)

    untrained.bits(
        texts, SpyPredictionTable(counts.keys, compute_log_odds(counts, counts.keys))
    )
    assert sum(lookup_sizes) < 0.6 * counts.times.sum()


@pytest.mark.parametrize("orders", [(1, 2, 3, 5), (1,), (7, 2, 2), (4,)])
def test_counts_and_lookups_match_bytewise_reference(orders, monkeypatch):
    monkeypatch.setattr(bit_mixer, "_REMEMBERED", 16)
    # Synthetic data: random characters, including control bytes and words of varying length.
    rng = random.Random(0)
    sizes = (0, 1, 255, 256, 900)
    texts = ["".join(rng.choices("aaabbé語 \n\0", k=size)).encode() for size in sizes]
    keys = []
    for text in texts:
        padded = b"\xff" * 8 + text + b"\xff"
        for pos in range(8, len(padded)):
            word = bytes(
                takewhile(lambda byte: byte > 0x20, padded[pos - 8 : pos][::-1])
            )
            context_bytes = [*(padded[pos - order : pos] for order in orders), word]
            context_values = np.array(
                [[int.from_bytes(part, "little")] for part in context_bytes], np.uint64
            )
            keys.append(
                [
                    bit_mixer._context_keys(*pair, padded[pos])[0]
                    for pair in enumerate(context_values)
                ]
            )
    keys, contexts = np.array(keys), Contexts(orders)
    counts = contexts.count(pa.array(texts))
    assert all(map(np.array_equal, counts, np.unique(keys, return_counts=True)))

    table = PredictionTable(counts.keys, np.arange(len(counts.keys)))
    blocks = split_into_blocks(pa.array(texts))
    cache = bit_mixer._ShortCells(orders, table)
    valid_mask = np.arange(256) < blocks.filled[:, None]
    for _ in range(3):
        key_indices = contexts.look_up(table, blocks.rows, cache)
        assert np.array_equal(counts.keys[key_indices[:, 0, valid_mask]], keys.T)


def test_key_compression_round_trip():
    keys = np.array(
        [0, 7, 255, *range(256, 512), 2**40, 2**63 + 1, 2**64 - 1], np.uint64
    )
    bounds = np.array([0, 2, 260, len(keys)])
    compressed = context_mixing._compress_arrays(
        keys, bounds, context_mixing._encode_keys
    )
    decompressed = context_mixing._decompress_arrays(
        compressed, context_mixing._decode_keys
    )
    assert [part.tolist() for part in decompressed] == [keys.tolist(), bounds.tolist()]


def test_initial_weights_are_learned_from_long_texts(spark):
    texts = [prose(number, 12_000) for number in range(8)]
    assert min(map(len, texts)) > 2**16
    assert (
        train_mixer(
            create_documents_df(spark, make_numbered_documents(texts))
        ).mixer.weights.std()
        > 0.01
    )


def test_probability_map_trains_on_every_byte_regardless_of_partitioning(
    spark, monkeypatch
):
    training_sums = []
    monkeypatch.setattr(
        BitMixer, "starting_from", lambda _, *sums: training_sums.append(sums)
    )
    texts = [prose(number, 20) for number in range(400)]
    for n_partitions in (1, 7):
        train_mixer(
            create_documents_df(spark, make_numbered_documents(texts)).repartition(
                n_partitions
            )
        )
    assert training_sums[0][1].sum() == 8 * sum(len(text) + 1 for text in texts)
    assert all(map(np.array_equal, *training_sums))


def test_holdout_text_scores_near_entropy_and_scrambled_text_scores_higher(
    spark, mixer
):
    holdout = prose("held out", 2000)
    scrambled = "".join(random.Random(0).sample(holdout, len(holdout)))
    texts = [holdout, holdout.upper(), scrambled, None, ""]
    scored_df = with_compression_score(
        create_documents_df(spark, make_numbered_documents(texts)), mixer
    )
    (_, total_bits, bits_per_byte), upper, noise, null, empty = values(
        scored_df, "doc_id", "bits", "bits_per_byte"
    )
    # Each word has one of four lengths and averages 2.5 syllables, drawn from a set of twelve.
    assert total_bits == pytest.approx(2000 * (2 + 2.5 * math.log2(12)), rel=0.08)
    assert upper[1] == total_bits and noise[2] > 2 * bits_per_byte
    assert null[1:] == empty[1:] and 0 < empty[1] < 100


def test_next_byte_probabilities_sum_to_one(mixer):
    texts = pa.array([prose(1, 90).encode() + bytes([byte]) for byte in range(256)])
    blocks = split_into_blocks(texts)
    table = make_predictions(mixer, texts)

    def compute_prefix_bits(n_trimmed_bytes):
        block_lengths = blocks.filled.copy()
        block_lengths[blocks.first[1:] - 1] -= n_trimmed_bytes
        return mixer.mixer._code(
            table, blocks._replace(filled=block_lengths), np.arange(256), 0.03
        )[0]

    assert np.exp2(
        compute_prefix_bits(2) - compute_prefix_bits(1)
    ).sum() == pytest.approx(1)


def test_model_adapts_within_a_text_but_not_across_texts(mixer):
    foreign_text = prose("foreign", 200, "bb")
    single_bits, repeated_bits = bits(mixer, foreign_text, " ".join([foreign_text] * 4))
    assert repeated_bits < 3.9 * single_bits
    assert bits(mixer, *TRAINING_TEXTS[:40], foreign_text, "")[-2] == single_bits


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained = train_mixer(create_documents_df(spark, []))
    assert bits(untrained, "", "x" * 255, "é" * 500).tolist() == [8, 8 * 256, 8 * 1001]
    assert (
        with_compression_score(
            create_documents_df(spark, make_numbered_documents(["x" * 255])), untrained
        )
        .first()
        .bits
        == 8 * 256
    )


@pytest.mark.parametrize("frequent_words", [0, 100])
def test_unigram_score_matches_reference(spark, frequent_words):
    rows = make_edge_case_documents(500) + make_numbered_documents(TRAINING_TEXTS[:20])
    training_rows = rows[::2]
    counts = Counter(
        token
        for row in training_rows
        for token in [*tokenize_lowercase(row["text"]), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    vocabulary = build_vocabulary(
        create_documents_df(spark, training_rows), frequent_words
    )
    assert len(vocabulary.frequent) <= frequent_words
    scored = with_unigram_score(create_documents_df(spark, rows), vocabulary).collect()
    assert len(scored) == len(rows)
    for row in scored:
        token_counts = [
            counts[token] for token in [*tokenize_lowercase(row.text), None]
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.unigram_score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
        )


def test_long_words_stay_distinct_and_hot_key_bypasses_join(spark):
    hot, rare, unseen = ("é" * 5000 + suffix for suffix in "abc")
    vocabulary = build_vocabulary(
        create_documents_df(spark, make_numbered_documents([hot] * 9 + [rare])),
        frequent_words=2,
    )
    assert sorted(vocabulary.frequent["count"].to_pylist()) == [9, 10]
    assert vocabulary.frequent.nbytes < 200
    scored_df = with_unigram_score(
        create_documents_df(spark, make_numbered_documents([hot, rare, unseen])),
        vocabulary,
    )
    _, n_known, scores = zip(*values(scored_df, "doc_id", "n_known", "unigram_score"))
    assert n_known == (2, 2, 1)
    assert scores == pytest.approx(
        [math.log10((c + 0.1) * 10.1 / 20.4**2) for c in (9, 1, 0)]
    )


def test_frequent_words_are_not_rehashed_per_slice(spark, monkeypatch):
    hashed_count = spark.sparkContext.accumulator(0)

    class SpyArrowCompute:
        def __getattr__(self, name):
            return getattr(pc, name)

        def index_in(self, tokens, words):
            hashed_count.add(len(words))
            return pc.index_in(tokens, words)

    docs_df = create_documents_df(
        spark, make_numbered_documents(TRAINING_TEXTS)
    ).repartition(4)
    vocabulary = build_vocabulary(docs_df)
    monkeypatch.setattr(unigram, "pc", SpyArrowCompute())
    scored = with_unigram_score(docs_df, vocabulary).collect()
    assert all(row.n_known == row.n_tokens for row in scored)
    assert 0 < hashed_count.value < len(vocabulary.frequent)


def test_frequent_words_with_same_prefix_and_suffix_do_not_collide(spark):
    # Synthetic data: words that differ only in the middle or in trailing null bytes.
    words = [
        *(f"beginning{middle}andending" for middle in "abcd"),
        "\0",
        "\0\0",
        "a",
        "a\0",
    ]
    training_text = " ".join(
        word for count, word in enumerate(words) for _ in range(count)
    )
    vocabulary = build_vocabulary(
        create_documents_df(spark, make_numbered_documents([training_text]))
    )
    scored_df = with_unigram_score(
        create_documents_df(spark, make_numbered_documents(words)), vocabulary
    )
    scores = [score for _, score in values(scored_df, "doc_id", "unigram_score")]
    assert scores == pytest.approx(
        [math.log10((c + 0.1) * 1.1 / 29.9**2) for c in range(8)]
    )
