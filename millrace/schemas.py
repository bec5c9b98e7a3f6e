"""Schemas for all inputs and stored tables, and constants shared across jobs."""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

# Placeholder country code or name for an existing user whose country is unknown.
UNKNOWN = "UNKNOWN"

# Valid event types that producers are expected to send.
EVENT_TYPES = ("view", "click", "purchase", "login")

# The unique key of a topic message, and the sort key that orders messages by arrival.
POSITION = ("partition_no", "offset_no")
ARRIVAL_ORDER = ("broker_time", *POSITION)

DEVICE = StructType().add("os", StringType()).add("version", IntegerType())

USER = (
    StructType()
    .add("user_id", StringType())
    .add("created_at", TimestampType())
    .add("country_code", StringType())
    .add("device", DEVICE)
)

COUNTRY = (
    StructType().add("country_code", StringType()).add("country_name", StringType())
)

EVENT_PAYLOAD = (
    StructType()
    .add("event_id", StringType())
    .add("user_id", StringType())
    .add("event_type", StringType())
    .add("event_timestamp", TimestampType())
)

EVENT = StructType([*EVENT_PAYLOAD]).add("date", DateType())

MESSAGE_POSITION = (
    StructType().add("partition_no", LongType()).add("offset_no", LongType())
)

MESSAGE = (
    StructType([*MESSAGE_POSITION])
    .add("broker_time", TimestampType())
    .add("value", BinaryType())
)

DROPPED_LINE = (
    StructType()
    .add("drop_date", DateType())
    .add("file_name", StringType())
    .add("line_no", LongType())
    .add("line", StringType())
)

ACTIVITY = (
    StructType()
    .add("user_id", StringType())
    .add("country_name", StringType())
    .add("date", DateType())
    .add("event_count", LongType())
    .add("run_no", IntegerType())
)
