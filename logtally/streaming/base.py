"""Base classes and helpers for streaming jobs.

Logs can arrive days late and every line must be counted, so there is no watermark. Running
aggregates are kept on disk in the RocksDB state store, where each micro-batch looks up only its
own keys. Updates are appended to Parquet by batch ID, so the cost per batch does not grow with
the history, and replaying a batch after a failure is idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logtally.sources.filesystem import join_path

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_latest_rows(changes: DataFrame, *keys: str) -> DataFrame:
    """Return the row with the highest ``batch_id`` for each key in a ``BatchTable``."""
    value_cols = [name for name in changes.columns if name not in (*keys, "batch_id")]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), "batch_id").alias("latest")
    )
    return latest.select(*keys, "latest.*")


class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint and tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_path = join_path(self.folder, "checkpoint")
        # The query copies the session config on start, so it can be restored immediately after.
        conf = stream_df.sparkSession.conf
        unset_keys = [
            key for key in _ROCKSDB_STATE_STORE_CONF if conf.get(key, None) is None
        ]
        for key in unset_keys:
            conf.set(key, _ROCKSDB_STATE_STORE_CONF[key])
        try:
            return (
                self.writer(stream_df)
                .trigger(**trigger)
                .start(checkpointLocation=checkpoint_path)
            )
        finally:
            for key in unset_keys:
                conf.unset(key)

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the ``DataStreamWriter`` for the input stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""


class ForeachBatchJob(StreamJob):
    """A streaming job that updates its tables using ``foreachBatch``."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Return the stream passed to ``process``. Aggregations emit only updated rows."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, as Spark may replay it after a failure."""
