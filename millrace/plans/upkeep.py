"""Plans that check, repair, clean and compact the event store."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import schemas
from millrace.audits.store import summarize_file_layout, row_count
from millrace.jobs.purge import purge_country
from millrace.jobs.republish import republish_to_folder
from millrace.jobs.retention import (
    RETENTION_DAYS,
    read_summary,
    roll_up_expired,
    count_events_by_type,
)
from millrace.jobs.upkeep import (
    ROWS_PER_FILE,
    backfill_events,
    compact,
    deduplicate_stored_events,
)
from millrace.plans.defaults import DEFAULT_PURGE_COUNTRY, DEFAULT_REPORT_DATE
from millrace.sources.export import Export, create_empty_warehouse
from millrace.sources.scratch import new_scratch_path

_LEAST_BATCHES = 100


def events_row_count(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count the rows in the event store's date partitions, including the null partition."""
    warehouse = Export(spark, export_dir).restore_warehouse(
        "events", events_by_date=True
    )
    return row_count(warehouse.events.read())


def events_backfill_merge(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the event store after backfilling missing events from retained topic messages."""
    export = Export(spark, export_dir)
    store = export.restore_warehouse("events", events_by_date=True).events
    backfill_events(store, export.messages())
    return store.read()


def events_dedup_rewrite(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the event store after deduplicating by event ID, keeping the earliest row."""
    store = Export(spark, export_dir).restore_warehouse("events").events
    deduplicate_stored_events(store)
    return store.read()


def events_compaction(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compact a fragmented store and return row, distinct event ID and file counts per date.

    The setup mimics unshuffled micro-batch writes, leaving small files in every date partition.
    """
    events = Export(spark, export_dir).events()
    store = create_empty_warehouse(spark).events
    rows_per_batch = min(
        math.ceil(events.count() / _LEAST_BATCHES), ROWS_PER_FILE // 10
    )
    store.replace(events, maxRecordsPerFile=rows_per_batch)
    compact(store)
    return summarize_file_layout(store.read())


def country_purge_cascade(
    spark: SparkSession, export_dir: str, country_code: str = DEFAULT_PURGE_COUNTRY
) -> DataFrame:
    """Return the event store after deleting one country's users and all their events."""
    warehouse = Export(spark, export_dir).restore_warehouse(
        "user", "events", events_by_date=True
    )
    purge_country(warehouse, country_code)
    return warehouse.events.read()


def events_retention_rollup(
    spark: SparkSession,
    export_dir: str,
    run_date: date = DEFAULT_REPORT_DATE,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Roll up expired events and return daily counts for both the summary and raw tiers."""
    warehouse = Export(spark, export_dir).restore_warehouse(
        "events", events_by_date=True
    )
    roll_up_expired(warehouse, run_date, retention_days)
    summary = read_summary(warehouse).select(F.lit("summary").alias("tier"), "*")
    return summary.union(
        count_events_by_type(warehouse.events.read()).select(F.lit("raw"), "*")
    )


def events_topic_republish(
    spark: SparkSession, export_dir: str, destination: str | None = None
) -> DataFrame:
    """Republish stored events to a new topic and return each payload with its parsed fields."""
    destination = destination or new_scratch_path(spark, "topic")
    republish_to_folder(Export(spark, export_dir).events(), destination)
    payload = F.col("value").cast("string").alias("value")
    fields = F.json_tuple(payload, *schemas.EVENT_PAYLOAD.names)
    messages = spark.read.schema(schemas.MESSAGE).parquet(destination)
    return messages.select(
        fields.alias("event_id", "user_id", "event_type", "time_text"), payload
    )
