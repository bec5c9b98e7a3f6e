"""Repair recoverable dead letters and append each to the event store exactly once."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructType

from millrace import schemas
from millrace.functions.records import parse_messages
from millrace.functions.times import utc_date
from millrace.operators.frames import partition_by_date
from millrace.sources.growing import AppendTable
from millrace.sources.scratch import staged
from millrace.streaming.ingest import rejection_reason

RECOVERED, DEAD = "recovered", "dead"

REDRIVE_OUTCOME_SCHEMA = (
    StructType([*schemas.MESSAGE_POSITION])
    .add("outcome", StringType())
    .add("event", schemas.EVENT)
    .add("value", BinaryType())
    .add("redrive_no", IntegerType())
)


def redrive(
    dead_letters: AppendTable, store: AppendTable, outcomes: AppendTable
) -> int:
    """Reprocess dead letters that have no outcome yet, and return the number recovered.

    Repairs trim and lowercase the event type and fill a missing timestamp with the broker time; ids
    are never changed. Outcomes are written first, with the repaired event or the original bytes.
    Recovered events are then appended to the store under a deterministic name, so rerunning after
    a failure at any point creates no duplicates.
    """

    def append_recovered(redrive_no: int) -> int:
        classified = outcomes.read().filter(F.col("redrive_no") == redrive_no)
        events = partition_by_date(classified.dropna(subset="event").select("event.*"))
        return store.append(events, f"redrive-{redrive_no}", {"rows": F.count("*")})[
            "rows"
        ]

    last_run = outcomes.read().agg(F.max("redrive_no")).first()[0] or 0
    if last_run:
        append_recovered(last_run)
    pending = dead_letters.read().join(
        outcomes.read(), list(schemas.POSITION), "left_anti"
    )
    with staged(
        _classify_dead_letters(pending).withColumn("redrive_no", F.lit(last_run + 1)),
        "redrive",
    ) as classified:
        if classified.isEmpty():
            return 0
        outcomes.append(classified, f"redrive-{last_run + 1}")
    return append_recovered(last_run + 1)


def _classify_dead_letters(dead_letters: DataFrame) -> DataFrame:
    event_ts = F.coalesce("event_timestamp", "broker_time")
    event_type = F.translate(
        F.trim("event_type"), string.ascii_uppercase, string.ascii_lowercase
    )
    repairs = {
        "event_type": event_type,
        "event_timestamp": event_ts,
        "date": utc_date(event_ts),
    }
    is_valid = rejection_reason().isNull()
    repaired = parse_messages(dead_letters).withColumns(repairs)
    return repaired.select(
        *schemas.POSITION,
        F.when(is_valid, RECOVERED).otherwise(DEAD).alias("outcome"),
        F.when(is_valid, F.struct(*schemas.EVENT.names)).alias("event"),
        F.when(~is_valid, F.col("value")).alias("value"),
    )
