"""Removing boilerplate: the lines that a large share of one host's pages have in common.

Only built-in functions are used. Lines travel as 64-bit hashes and are counted in each task
before any shuffle, so neither a huge host nor a line on every page gathers in one place.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.frames import Columns, attach, alias_columns, materialize
from candlemill.llm.text import ASCII_WHITESPACE, bind, document_key, text_or_empty


def drop_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
    count_as: str = "n_dropped_lines",
) -> DataFrame:
    """Remove boilerplate lines from ``text``, and add their number as the column ``count_as``.

    A line is boilerplate on a host if more than ``max_ratio`` of the host's pages contain it, and
    at least ``min_pages`` do, which protects the content of tiny hosts. It then goes from all of
    them. Lines end at line feeds and are compared without surrounding blanks; blank lines stay.

    Every row is a page, whatever its length and even if it repeats or has no id. The rows with a
    null host form one host. No row is added or dropped: a null text stays null, and a page of
    nothing but boilerplate becomes empty. Extra columns pass through, unless named ``count_as``.
    """
    host = F.col(host) if isinstance(host, str) else host
    key = document_key(host)
    hashes = F.transform(F.split(text_or_empty(), "\n"), _line_hash)
    pages = materialize(
        docs.select(*alias_columns(key), host.alias("host"), hashes.alias("lines")),
        "pages",
    )
    lines = pages.select(*key, "host", F.posexplode("lines").alias("place", "line"))
    judged = attach(
        lines.where(F.col("line").isNotNull()),
        {"host": F.col("host"), "line": F.col("line")},
        _find_boilerplate_lines(pages, max_ratio, min_pages),
        spread=F.struct(*key),
    )
    dropped = (
        judged.where(F.col("ratio").isNotNull())
        .groupBy(*key)
        .agg(F.collect_set("place").alias("places"))
    )
    return attach(
        docs, key, dropped, lambda found: _remove_lines(found["places"], count_as)
    )


def _line_hash(line: Column) -> Column:
    content = F.btrim(line, F.lit(ASCII_WHITESPACE))
    return F.when(content != "", F.xxhash64(content))


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Each ``host`` and ``line`` over both limits, with the ``ratio`` of pages that have it."""
    shared = (
        pages.select("host", F.explode(F.array_distinct("lines")).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("line").alias("line_pages"))
        .where(F.col("line_pages") >= min_pages)
    )
    totals = pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    return (
        attach(shared, {"host": F.col("host")}, totals, spread=F.col("line"))
        .select(
            "host", "line", (F.col("line_pages") / F.col("host_pages")).alias("ratio")
        )
        .where(F.col("ratio") > max_ratio)
    )


def _remove_lines(places: Column, count_as: str) -> Columns:
    def rejoin(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(kept, lambda place: lines[place]), "\n")

    shortened = bind(F.split("text", "\n"), rejoin)
    return {
        "text": F.when(places.isNull(), F.col("text")).otherwise(shortened),
        count_as: F.coalesce(F.array_size(places), F.lit(0)).cast("long"),
    }
