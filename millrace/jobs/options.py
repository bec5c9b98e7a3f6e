"""Paths and parameters that a scheduler passes to a job."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from millrace import schemas
from millrace.jobs.retention import RETENTION_DAYS
from millrace.sources.topic import (
    DEFAULT_TOPIC,
    stream_folder_messages,
    kafka_messages,
    retained_messages,
    get_topic_partitions,
)
from millrace.streaming.runtime import StreamRun
from millrace.warehouse import Warehouse


class InvalidJobError(ValueError):
    """The job does not exist or a required option is missing. Nothing was written."""


@dataclass(frozen=True)
class JobOptions:
    """Job paths and parameters; each job reads the ones it needs.

    ``input``, ``archive`` and ``refused`` contain one subfolder per table name. Events are read
    from Kafka if ``kafka_servers`` is set, otherwise from captured messages in ``input/events``.
    Streams run indefinitely if ``every_seconds`` is set, and otherwise stop once caught up.
    """

    warehouse: str | None = None
    input: str | None = None
    archive: str | None = None
    refused: str | None = None
    output: str | None = None
    monitor: str | None = None
    purge_country: str | None = None
    require_key: bool = False
    day: date | None = None
    run_no: int = 1
    kafka_servers: str | None = None
    topic: str = DEFAULT_TOPIC
    every_seconds: float | None = None
    state_partitions: int | None = None
    partitions: Sequence[int] = ()
    writers: int | None = None
    added_fields: Sequence[str] = ()
    retention_days: int = RETENTION_DAYS

    def required(self, name: str) -> Any:
        value = getattr(self, name)
        if value is None:
            raise InvalidJobError(f"this job needs the option '{name}'")
        return value

    def input_of(self, table_name: str) -> str:
        return f"{self.required('input')}/{table_name}"

    def archive_of(self, table_name: str) -> str | None:
        return self.archive and f"{self.archive}/{table_name}"

    def message_stream(self, spark: SparkSession) -> DataFrame:
        if self.kafka_servers:
            return kafka_messages(spark, self.kafka_servers, self.topic)
        return stream_folder_messages(spark, self.input_of("events"))

    def retained_messages(self, spark: SparkSession) -> DataFrame:
        if self.kafka_servers:
            return retained_messages(spark, self.kafka_servers, self.topic)
        return spark.read.schema(schemas.MESSAGE).parquet(self.input_of("events"))

    def stream_run(
        self, warehouse: Warehouse, name: str, is_paced: bool = False
    ) -> StreamRun:
        interval = (
            None
            if self.every_seconds is None
            else timedelta(seconds=self.every_seconds)
        )
        partitions = self._topic_partitions(warehouse.spark) if is_paced else ()
        return StreamRun(
            warehouse.checkpoint(name), interval, self.state_partitions, partitions
        )

    def _topic_partitions(self, spark: SparkSession) -> Sequence[int]:
        """Return ``partitions`` or infer them from the folder; Kafka would need a topic scan."""
        if self.kafka_servers and not self.partitions:
            raise InvalidJobError("this job needs the option 'partitions'")
        return self.partitions or get_topic_partitions(self.retained_messages(spark))
