"""Corpus operators with production settings, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains the ``documents``, ``labels`` and ``embeddings`` tables. Models are trained on
all but one fold of the documents; ``held_out`` flags the fold reserved for evaluation.
"""

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import (
    context_mixing,
    language_id,
    line_dedup,
    mixing,
    neighbors,
    packing,
    quality,
    simhash,
    suffix_dedup,
    toxicity,
    unigram,
)
from candlemill.llm.text import in_fold
from candlemill.sources.filesystem import Folder
from candlemill.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table.

    A single-file ``documents`` table may not be splittable, so it is repartitioned over all cores.
    """
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    if name == "documents" and Folder(spark, path).is_file():
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def build_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on three quarters of the documents and their labels."""
    labels = read_corpus(docs.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity(
        docs.where(~in_fold(4, 2)), labels.where(~in_fold(4, 2))
    )


def build_token_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into chunks, each with token ``ids`` and their ``ids_crc32`` checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = packing.tokenize_and_chunk(docs, tokenizer_file, SEQUENCE_TOKENS)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in more than 2% of a source's documents."""
    return line_dedup.drop_boilerplate(read_corpus(spark, data_dir)).select(
        "doc_id", "source", "text", "n_dropped_lines"
    )


def pareto_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words sampled per document, with source weights cycling through 5, 2 and 1."""
    return mixing.plan_mix(read_corpus(spark, data_dir), SOURCE_WEIGHTS).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def context_mixing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under the context-mixing and word unigram models."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", in_fold(10, 0).alias("held_out")
    )
    train_docs = docs.where(~F.col("held_out"))
    vocabulary = unigram.build_vocabulary(train_docs)
    # Score before joining the unigram totals so that the join does not need the text column.
    scored = context_mixing.with_compression_score(
        docs, context_mixing.train_mixer(train_docs)
    )
    return unigram.with_unigram_score(scored, vocabulary).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"),
        "bits_per_byte",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document and return per-document stats."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return suffix_dedup.remove_repeats(
        docs, suffix_dedup.find_repeats(docs, 50)
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it and its source pass the quality rules."""
    return quality.evaluate_document_quality(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", F.lit(list(quality.BASE_RULES))).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_kept",
    )


def weak_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and flag scores of 0.3 or higher."""
    docs = read_corpus(spark, data_dir)
    return toxicity.with_toxicity(
        docs, build_toxicity_model(docs, data_dir), "score"
    ).select(
        "doc_id",
        in_fold(4, 2).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    chunks = build_token_chunks(read_corpus(spark, data_dir))
    return packing.pack_chunks(chunks.drop("ids"), SEQUENCE_TOKENS)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most four.
    """
    docs = read_corpus(spark, data_dir)
    return simhash.group_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def one_bit_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors by cosine for each embedding whose id is divisible by 50."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return neighbors.search(
        neighbors.build_index(vectors), vectors.where("vec_id % 50 = 0"), k=5
    )


def kneser_ney_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, setting ``rejected`` if even the best match fits poorly."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", in_fold(3, 1))
    models = language_id.train_language_models(docs.where(~F.col("held_out")))
    return language_id.with_language(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )
