"""Shared streaming infrastructure: storage layout, checkpointing and idempotent handling of replayed micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoalmark.lake import STREAMS, Lake
from shoalmark.sources.keyed_table import KeyedTable
from shoalmark.sources.scratch import scratch_scope

# Use RocksDB for state that exceeds executor memory. Changelog checkpointing uploads only each micro-batch's changes.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Stream(ABC):
    """A streaming job. Its checkpoint and tables are stored under ``streams/<name>`` and must be managed as a unit."""

    name: str

    def __init__(self, lake: Lake):
        self.home = Lake(lake.spark, lake.path(STREAMS, self.name))

    @abstractmethod
    def writer(self, source: DataFrame) -> DataStreamWriter:
        """Apply the stream's transformations and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output that the stream has produced so far."""

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` (e.g. "1 minute") or with ``availableNow`` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.writer(source)
            .option("checkpointLocation", self.home.path("checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(source).awaitTermination()
        return self.read()


class LargeStateStream(Stream):
    """A stream that keeps state for every record it has processed."""

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with the RocksDB state store, unless the session is configured otherwise.

        A query copies the session configuration at startup, so the original settings are restored afterwards.
        """
        conf = source.sparkSession.conf
        unset_keys = [
            key for key in _LARGE_STATE_SETTINGS if conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                conf.set(key, _LARGE_STATE_SETTINGS[key])
            return super().start(source, interval)
        finally:
            for key in unset_keys:
                conf.unset(key)


def foreach_batch_writer(
    df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` on each micro-batch and then cleans up its scratch data."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    return df.writeStream.foreachBatch(process_with_cleanup)


def is_batch_committed(table: KeyedTable, batch_id: int) -> bool:
    """Return whether the table has already committed a micro-batch. Spark replays the last one after a failure."""
    return batch_id <= table.commit_info().get("batch_id", -1)
