"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from candlemill.sources.partitioned import PartitionedTable


class StreamJob(ABC):
    """Incrementally updates the tables under ``folder``, one micro-batch at a time.

    Bars and notices can arrive arbitrarily late, so no watermark could bound Spark's state store.
    State is kept in partitioned tables instead, and each batch reads only the partitions it needs.
    ``apply`` is idempotent and independent of batch order. Combined with checkpointing, this
    provides exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch into the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently stored output."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query.

        ``every`` is a trigger interval such as ``"1 minute"``. If omitted, the query processes
        all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(lambda batch_df, _: self.apply(batch_df))
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process the files that arrived since the last run, then return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def table(
        self, name: str, schema: StructType, key: tuple[str, ...], partition_col: str
    ) -> PartitionedTable:
        """Define a partitioned table under the job's directory."""
        return PartitionedTable(
            self.spark, f"{self.folder}/{name}", schema, key, (partition_col,)
        )
