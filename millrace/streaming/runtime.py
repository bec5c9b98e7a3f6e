"""Start checkpointed streaming queries that resume after a restart, and await their termination."""

import json
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.functions.times import to_interval_string
from millrace.session import session_settings
from millrace.sources.files import FileSystemClient
from millrace.sources.growing import AppendTable

# Defaults applied at query start unless already set on the session. State is kept on disk in RocksDB
# with changelog checkpointing. Row count tracking is disabled because it costs a read per write.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# In update mode, a no-data micro-batch emits nothing, and the next batch evicts old state anyway.
UPDATE_MODE_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# On a local disk, the default checkpoint file manager spawns several processes per file rename.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}

# Queries that start concurrently must not see each other's temporary session settings.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Batch:
    """A micro-batch whose ``number`` and ``name`` are stable when it is replayed after a restart.

    The name is also unique across streams and checkpoints, so it can identify a table load.
    """

    rows: DataFrame
    number: int
    stream_id: str

    @property
    def name(self) -> str:
        return f"stream-{self.stream_id}-{self.number}"

    def append_to(self, table: AppendTable, df: DataFrame) -> None:
        """Append ``df`` to a table idempotently, so replaying the batch adds no duplicates."""
        table.append(df, self.name, follows=replace(self, number=self.number - 1).name)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, trigger and state configuration for a streaming query.

    If ``every`` is set, the query runs one micro-batch per interval until stopped. Otherwise it
    processes the available data and terminates. Either way, the next run resumes from ``checkpoint``.

    ``state_partitions`` defaults to the session's shuffle partition count. Spark does not tune
    this number adaptively, and it cannot be changed after the first run.

    Streams that close windows first wait for all of the topic's ``partitions``.
    """

    checkpoint: str
    every: timedelta | None = None
    state_partitions: int | None = None
    partitions: Sequence[int] = ()

    def branch(self, name: str) -> "StreamRun":
        """Return a copy with its own checkpoint subfolder, for one of several related queries."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def to_folder(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Append each row exactly once to a Parquet folder that has no other writers."""
        writer = stream.writeStream.format("parquet").option("path", path)
        return self._start(stream.sparkSession, writer, "append")

    def to_table(
        self, stream: DataFrame, table: AppendTable, mode: str = "append"
    ) -> StreamingQuery:
        """Append each row exactly once to a table that other jobs may also append to."""
        return self.for_each_batch(
            stream, lambda batch: batch.append_to(table, batch.rows), mode
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[Batch], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Pass each micro-batch to ``handler``, which must be idempotent as batches can be replayed."""
        spark = stream.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = json.loads(
                FileSystemClient(spark).read_text(f"{self.checkpoint}/metadata")
            )["id"]
            handler(Batch(batch_df, batch_id, stream_id))

        return self._start(spark, stream.writeStream.foreachBatch(process_batch), mode)

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, mode: str
    ) -> StreamingQuery:
        if self.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=to_interval_string(self.every))
        writer = writer.outputMode(mode).option("checkpointLocation", self.checkpoint)
        with _QUERY_START_LOCK, session_settings(spark, self._settings(spark, mode)):
            return writer.start()

    def _settings(self, spark: SparkSession, mode: str) -> dict[str, str]:
        defaults = dict(STATE_SETTINGS)
        if mode == "update":
            defaults |= UPDATE_MODE_SETTINGS
        if FileSystemClient(spark).absolute(self.checkpoint).startswith("file:"):
            defaults |= LOCAL_DISK_SETTINGS
        settings = {
            key: defaults[key] for key in defaults if not spark.conf.get(key, None)
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
