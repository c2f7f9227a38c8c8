"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns, so extra columns pass through regardless
of name. Texts are never truncated, and a null text is treated as empty but stays null. Null ids
and sources are treated as regular values. Duplicate rows are separate documents until the third
stage deduplicates them. Empty input produces empty output at every stage.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import line_dedup, mixing, packing, queries, simhash, toxicity
from candlemill.llm.frames import materialize, temp_column_name
from candlemill.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a model on the documents and their labels, then drop those it classifies as toxic."""
    return toxicity.drop_toxic(
        docs, queries.build_toxicity_model(docs, sf_dir), queries.TOXICITY_THRESHOLD
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and update ``n_chars``. No rows are dropped."""
    dropped_count_col = temp_column_name()
    cleaned_df = line_dedup.drop_boilerplate(docs, count_as=dropped_count_col)
    n_chars = F.when(F.col(dropped_count_col) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return cleaned_df.withColumn("n_chars", n_chars).drop(dropped_count_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group. All texts without words form one group."""
    groups_df = simhash.group_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )
    return simhash.drop_near_duplicates(docs, groups_df)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights. Each document appears zero to three times, id unchanged."""
    return mixing.apply_mix(docs, mixing.plan_mix(docs, queries.SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including upsampled copies, into sequences.

    Returns one row per chunk with its token ids. Use ``packing.assemble_sequences`` for full sequences.
    """
    return packing.pack_chunks(
        queries.build_token_chunks(docs), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each result as Parquet for the next."""
    docs = queries.read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write the assembled sequences as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(
        run_pipeline(build_session(), args.tables)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
