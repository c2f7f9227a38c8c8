"""Small test corpora in synthetic languages. All texts, including toxic ones, are made up."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": "ka to mi ne su ra lo pe da vi gu ha".split(),
    "bb": "sch ung ei berg lich tz ach ver kö wür pf nen".split(),
    "cc": "да но ми ро ст ва ку ле жи пя то бе".split(),
}
DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def prose(seed: object, n_words: int = 80, lang: str = "aa") -> str:
    rng = random.Random(str(seed))
    lengths = rng.choices(range(1, 5), k=n_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[bytes]:
    return [word.encode().lower() for word in words(text)]


def make_document(doc_id, text, source="web", lang="aa") -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_numbered_documents(texts, first_id: int = 0, **columns) -> list[dict]:
    return [
        make_document(doc_id, text, **columns)
        for doc_id, text in enumerate(texts, first_id)
    ]


def sort_by_doc_id(rows: list[dict]) -> list[dict]:
    """Drop rows with a null ``doc_id`` and sort the rest by ascending id."""
    return sorted(
        (row for row in rows if row["doc_id"] is not None),
        key=lambda row: row["doc_id"],
    )


def create_documents_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA))


def make_edge_case_documents(long_doc_words: int = 30_000) -> list[dict]:
    """Build edge cases: nulls in every column, blank, long and unusual texts, duplicate rows and ids."""
    shared_text = prose("shared")
    edge_case_texts = [
        None,
        "",
        " \t\r\n\v\f",
        "One",
        "12 + 3",
        "É İ 😀\x00\x1c 漢字\n\n",
        "ab " * 900,
    ]
    return [
        *make_numbered_documents(edge_case_texts, 9000),
        make_document(9010, prose("long", long_doc_words)),
        *[make_document(9011, shared_text)] * 2,
        make_document(9011, prose("same id")),
        make_document(None, shared_text),
        make_document(None, prose("no id"), None, None),
        make_document(-7, shared_text + "\n" + prose("more"), None),
        make_document(None, None, None, None),
    ]
