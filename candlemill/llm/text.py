"""Column expressions for documents."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the document's text, or an empty string if it is null."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return the full text with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key(*extra_cols: Column) -> dict[str, Column]:
    """Return a composite key of id and content hash, since ids may be duplicated or null."""
    content_hash = F.xxhash64(
        text_or_empty(), *extra_cols, *(column.isNull() for column in extra_cols)
    )
    return {"doc_id": F.col("doc_id").cast("long"), "content": content_hash}


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the id's CRC-32 modulo ``n_folds`` equals ``fold``. Null ids are in no fold."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def uniform(*values: Column) -> Column:
    """Hash ``values`` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / 2.0**52


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]
