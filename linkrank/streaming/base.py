"""Shared sources, startup and recovery logic for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkrank.scratch import scratch_scope
from linkrank.session import temporary_settings
from linkrank.sources.crawl import SCHEMAS
from linkrank.sources.text import with_file_names

# Limits micro-batch size, including when processing a large backlog.
FILES_PER_BATCH = 1000

# Arbitrarily late events are accepted, so no watermark evicts state and it must be kept on disk.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream ``file_name, line`` rows from text files arriving in ``folder``."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return with_file_names(reader.text(folder))


def stream_link_events(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream link events from Parquet files arriving in ``folder``."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(SCHEMAS["link_events"]).parquet(folder)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``path``.

    A job restarted with the same path resumes from the checkpoint. Spark replays the interrupted
    micro-batch, so ``write_batch`` must be idempotent.

    ``source`` reads a directory as the input stream. Any stream with the same schema also works.
    """

    source = staticmethod(stream_link_events)

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit only rows updated by a batch."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``transform`` output to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if None."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._write_and_tidy_up)
        )
        conf = self.spark.conf
        settings = {
            key: conf.get(key, default) for key, default in STATE_STORE_DEFAULTS.items()
        }
        with temporary_settings(self.spark, settings):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(stream).awaitTermination()

    def _write_and_tidy_up(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.write_batch(batch, batch_id)
