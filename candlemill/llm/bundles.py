"""Run vectorized kernels on texts that need parts of a model too large to broadcast.

Texts are hash-partitioned into bundles of several megabytes. Each bundle emits the distinct keys it
needs and is cogrouped with the matching model entries, so a hot key is fetched once per bundle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import BATCH_BYTES, Arrays, Kernel, map_cogroups, map_groups
from candlemill.llm.frames import Columns, attach, alias_columns
from candlemill.llm.text import document_key

_MIN_BUNDLES = 12


@dataclass(frozen=True)
class Bundles:
    """Documents in ``count`` bundles, each with its key, ``text``, ``copies`` and ``bundle`` ID."""

    texts: DataFrame
    count: int

    @classmethod
    def of(cls, df: DataFrame, text: Column, bundle_bytes: int) -> "Bundles":
        """Assign rows to bundles by key hash, so bundles do not depend on input partitioning."""
        key = _row_key(df)
        texts_df = df.select(*alias_columns(key), text.alias("text"))
        total_bytes = (
            texts_df.agg(F.sum(F.octet_length("text").cast("long") + 64)).first()[0]
            or 0
        )
        n_bundles = max(_MIN_BUNDLES, -(-total_bytes // bundle_bytes))
        bundled_df = texts_df.withColumn(
            "bundle", F.pmod(F.xxhash64(*key), F.lit(n_bundles)).cast("int")
        )
        grouped = bundled_df.repartitionById(n_bundles, "bundle").groupBy(
            "bundle", *key
        )
        deduplicated_df = grouped.agg(
            F.first("text").alias("text"), F.count("*").alias("copies")
        )
        return cls(deduplicated_df, n_bundles)

    def map(self, kernel: Kernel, schema: str) -> DataFrame:
        """Apply ``kernel`` to each bundle and tag the output rows with their ``bundle`` ID."""

        def apply_kernel(batch: pa.RecordBatch) -> Arrays:
            result = kernel(batch)
            n_rows = len(next(iter(result.values())))
            return {**result, "bundle": np.full(n_rows, batch["bundle"][0].as_py())}

        return map_groups(
            self.texts.groupBy("bundle"), apply_kernel, f"bundle int, {schema}"
        )

    def meet(self, entries: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
        """Cogroup the texts with ``entries`` by bundle and apply ``kernel`` to each group."""
        # New column IDs avoid self-join ambiguity, since the entries are derived from the texts.
        texts = self.texts.toDF(*self.texts.columns).groupBy("bundle")
        entries = entries.repartitionById(self.count, "bundle").groupBy("bundle")
        return map_cogroups(texts, entries, kernel, schema)

    def add_results(
        self, df: DataFrame, entries: DataFrame, kernel: Kernel, schema: str
    ) -> DataFrame:
        """Apply ``kernel`` to the texts and their entries, and join the results back to ``df``."""
        key = _row_key(df)
        key_names = list(key)

        def apply_kernel(batch: pa.RecordBatch, bundle_entries: pa.Table) -> Arrays:
            return {
                **kernel(batch["text"], bundle_entries),
                **{name: batch[name] for name in key_names},
            }

        keyed_schema = ", ".join([*(f"{name} long" for name in key_names), schema])
        return attach(df, key, self.meet(entries, apply_kernel, keyed_schema))


def with_joined_kernel_columns(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    text: Column,
    lookup_df: DataFrame,
    join_keys: list[str],
    extract_keys: Kernel,
) -> DataFrame:
    """Like ``with_kernel_columns``, but ``kernel`` takes texts and matching ``lookup_df`` rows.

    Rows are matched on the distinct ``join_keys`` values that ``extract_keys`` finds in the texts.
    """
    bundles = Bundles.of(df, text, BATCH_BYTES)
    requests_df = bundles.map(
        lambda batch: extract_keys(batch["text"]),
        lookup_df.select(join_keys).schema.toDDL(),
    )
    return bundles.add_results(
        df, requests_df.join(lookup_df, join_keys), kernel, schema
    )


def _row_key(df: DataFrame) -> Columns:
    key = document_key()
    return (
        key
        if "doc_id" in df.columns
        else {**key, "doc_id": F.xxhash64(F.lit(1), "text")}
    )
