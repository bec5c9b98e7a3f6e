"""Republish stored events in the producer's format, to seed a new topic or consumer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace import schemas
from millrace.functions.times import format_iso_timestamp


def serialize_events(events: DataFrame) -> DataFrame:
    """Serialize each event to a UTF-8 JSON ``value`` with all four fields, including nulls."""
    payload = F.struct(*schemas.EVENT_PAYLOAD.names)
    payload = payload.withField(
        "event_timestamp", format_iso_timestamp("event_timestamp")
    )
    payload_json = F.to_json(payload, {"ignoreNullFields": "false"})
    return events.select(payload_json.cast("binary").alias("value"))


def republish_to_folder(events: DataFrame, folder: str) -> None:
    """Write the events as messages to a new folder, with one topic partition per Spark partition."""
    messages = serialize_events(events).select(
        F.spark_partition_id().cast("long").alias("partition_no"),
        F.monotonically_increasing_id().alias("offset_no"),
        F.current_timestamp().alias("broker_time"),
        "value",
    )
    messages.write.parquet(folder)


def republish_to_kafka(events: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish the events without keys. Delivery is at-least-once: a retried task resends them."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
    serialize_events(events).write.save(format="kafka", **options)
