"""Plans that replay the exported topic or file drops through a streaming job to completion."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import schemas
from millrace.audits.store import count_events_by_date
from millrace.functions.records import flatten_device
from millrace.functions.times import utc_date
from millrace.jobs.dispatch import run_job
from millrace.jobs.options import JobOptions
from millrace.jobs.redrive import REDRIVE_OUTCOME_SCHEMA, redrive
from millrace.operators.merge import delete_where
from millrace.plans.defaults import DEFAULT_ADDED_FIELDS, DEFAULT_STREAM_STOP
from millrace.sources.export import REPLAY_BATCHES, Export, create_empty_warehouse
from millrace.sources.files import FileSystemClient
from millrace.sources.growing import AppendTable
from millrace.sources.scratch import materialize, new_scratch_path
from millrace.sources.topic import stream_folder_messages, get_topic_partitions
from millrace.streaming import (
    clocks,
    days,
    dimensions,
    ingest,
    journeys,
    monitors,
    windows,
)
from millrace.streaming.ledger import LEDGER_ENTRY_SCHEMA
from millrace.streaming.runtime import StreamRun, await_all
from millrace.warehouse import Warehouse


def events_stream_ingest(spark: SparkSession, export_dir: str) -> DataFrame:
    """Ingest the topic into a new date-partitioned event store, one event per message."""
    export = Export(spark, export_dir)
    store = create_empty_warehouse(spark).events
    await_all(ingest.ingest_events(export.message_stream(), store, _create_run(export)))
    return store.read()


def events_stream_restart(
    spark: SparkSession, export_dir: str, stop_at: datetime = DEFAULT_STREAM_STOP
) -> DataFrame:
    """Run a stream three times on one checkpoint and return stored counts per date after each.

    Run 1 reads the messages before ``stop_at``, run 2 reads the rest, and run 3 has no new input.
    """
    export = Export(spark, export_dir)
    store = create_empty_warehouse(spark).events
    messages = export.messages()
    topic_dir = new_scratch_path(spark, "topic")
    run = _create_run(export)

    def run_stream(run_no: int) -> DataFrame:
        await_all(
            ingest.ingest_events(stream_folder_messages(spark, topic_dir), store, run)
        )
        counts = materialize(count_events_by_date(store.read()), "store-counts")
        return counts.select(F.lit(run_no).alias("run_no"), "*")

    is_before_stop = F.col("broker_time") < stop_at
    messages.filter(is_before_stop).write.parquet(topic_dir)
    first_run_counts = run_stream(1)
    messages.filter(~is_before_stop).write.parquet(topic_dir, mode="append")
    return first_run_counts.union(run_stream(2)).union(run_stream(3))


def events_stream_fan_out(spark: SparkSession, export_dir: str) -> DataFrame:
    """Fan out a stream to the event store and monitoring feed, and count by sink and date."""
    export = Export(spark, export_dir)
    store = create_empty_warehouse(spark).events
    monitor_dir = new_scratch_path(spark, "monitor")
    await_all(
        *ingest.fan_out(
            export.message_stream(), store, monitor_dir, _create_run(export)
        )
    )

    def count_sink_events(sink: str, events: DataFrame) -> DataFrame:
        return count_events_by_date(events).select(F.lit(sink).alias("sink"), "*")

    monitor_events = spark.read.schema(schemas.EVENT).parquet(monitor_dir)
    return count_sink_events("store", store.read()).union(
        count_sink_events("monitor", monitor_events)
    )


def events_stream_watermark_dedup(
    spark: SparkSession, export_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Return the events stored after deduplicating within a ten-minute event-time watermark."""
    export = Export(spark, export_dir)
    store = create_empty_warehouse(spark).events
    messages = export.replay_topic(batches)
    run = _create_watermarked_run(export)
    await_all(ingest.ingest_without_recent_repeats(messages, store, run))
    return store.read()


def events_stream_exact_dedup(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the events stored after deduplicating by event ID, keeping the first arrival."""
    export = Export(spark, export_dir)
    store = create_empty_warehouse(spark).events
    await_all(
        ingest.ingest_each_id_once(export.replay_topic(), store, _create_run(export))
    )
    return store.read()


def stream_dead_letters(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the position, rejection reason and size of each message that failed validation."""
    dead_letters = _create_dead_letter_table(
        Export(spark, export_dir), create_empty_warehouse(spark)
    )
    value_bytes = F.length("value").cast("long").alias("value_bytes")
    return dead_letters.read().select(*schemas.POSITION, "reason", value_bytes)


def stream_late_events(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return events that arrived over ten minutes behind their topic partition's max event time."""
    export = Export(spark, export_dir)
    late_events = create_empty_warehouse(spark).append_table(
        "late_events", clocks.LATE_EVENT_SCHEMA
    )
    await_all(
        clocks.capture_late_events(
            export.replay_topic(), late_events, _create_run(export)
        )
    )
    return late_events.read()


def stream_enriched_events(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return every event enriched with its partition, offset and the user's home country."""
    export = Export(spark, export_dir)
    messages = export.message_stream()
    warehouse = export.restore_warehouse()
    enriched = warehouse.append_table(
        "enriched_events", dimensions.ENRICHED_EVENT_SCHEMA, "date"
    )
    await_all(
        dimensions.enrich_events(messages, warehouse, enriched, _create_run(export))
    )
    return enriched.read()


def stream_activity_report(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build a new activity report incrementally from the stream, including late events."""
    export = Export(spark, export_dir)
    messages = export.message_stream(REPLAY_BATCHES)
    warehouse = export.restore_warehouse()
    report = warehouse.append_table(
        "live_activity", dimensions.LIVE_ACTIVITY_SCHEMA, "date"
    )
    await_all(
        dimensions.maintain_report(messages, warehouse, report, _create_run(export))
    )
    return dimensions.read_live_report(report)


def stream_user_upsert(spark: SparkSession, export_dir: str) -> DataFrame:
    """Upsert streamed user files into the user table, keeping each user's top-ranked record."""
    export = Export(spark, export_dir)
    users = export.restore_users()
    run = StreamRun(new_scratch_path(spark, "checkpoint"))
    await_all(dimensions.merge_user_stream(export.replay_user_drops(), users, run))
    return flatten_device(users.read())


def stream_user_sessions(
    spark: SparkSession, export_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Sessionize the event stream and return both closed and open sessions."""
    export = Export(spark, export_dir)
    messages = export.replay_topic(batches)
    run = _create_watermarked_run(export)
    sessions = create_empty_warehouse(spark).append_table(
        "sessions", journeys.SESSION_SCHEMA
    )
    await_all(journeys.build_sessions(messages, sessions, run))
    return journeys.read_sessions(sessions, run)


def stream_purchase_attribution(
    spark: SparkSession, export_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Attribute each streamed purchase to the user's last click in the preceding thirty minutes."""
    export = Export(spark, export_dir)
    messages = export.replay_topic(batches)
    run = _create_watermarked_run(export)
    attributions = create_empty_warehouse(spark).append_table(
        "attributions", journeys.ATTRIBUTION_SCHEMA
    )
    await_all(journeys.attribute_purchases(messages, attributions, run))
    return journeys.read_attributions(attributions, run)


def stream_window_counts(
    spark: SparkSession, export_dir: str, batches: int = 1
) -> DataFrame:
    """Count events by type in ten-minute tumbling event-time windows."""
    export = Export(spark, export_dir)
    counts = create_empty_warehouse(spark).append_table(
        "window_counts", windows.WINDOW_COUNT_SCHEMA, "date"
    )
    await_all(
        windows.count_windows(
            export.message_stream(batches), counts, _create_run(export)
        )
    )
    return windows.read_window_counts(counts).drop("date")


def stream_burst_alerts(
    spark: SparkSession, export_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Return the five-minute sliding windows in which a user sent at least fifteen events."""
    export = Export(spark, export_dir)
    messages = export.replay_topic(batches)
    run = _create_watermarked_run(export)
    bursts = create_empty_warehouse(spark).append_table(
        "bursts", windows.BURST_SCHEMA, "date"
    )
    await_all(windows.flag_bursts(messages, bursts, run))
    return windows.read_bursts(bursts, run).drop("date")


def stream_day_close(
    spark: SparkSession,
    export_dir: str,
    stall_at: datetime = DEFAULT_STREAM_STOP,
    grace: timedelta = days.GRACE_PERIOD,
) -> DataFrame:
    """Return day-close status with the lowest partition stalled (run 1), then caught up (run 2)."""
    export = Export(spark, export_dir)
    store = create_empty_warehouse(spark).events
    messages = export.messages()
    topic_dir = new_scratch_path(spark, "topic")
    run = _create_watermarked_run(export)
    is_stalled_partition = F.col("partition_no") == min(run.partitions, default=None)
    delayed_messages = messages.filter(
        is_stalled_partition & (F.col("broker_time") >= stall_at)
    )
    is_delayed = is_stalled_partition & (
        F.col("offset_no") >= delayed_messages.agg(F.min("offset_no")).first()[0]
    )

    def run_stream(run_no: int, new_messages: DataFrame) -> DataFrame:
        # The files are unordered, so each run must process them in a single micro-batch.
        new_messages.write.parquet(topic_dir, mode="append")
        stream = stream_folder_messages(spark, topic_dir, files_per_batch=None)
        await_all(days.close_days(stream, store, run, grace))
        day_status = materialize(days.read_day_status(spark, run), "days")
        return day_status.select(F.lit(run_no).alias("run_no"), "*")

    first_run_status = run_stream(1, delete_where(messages, is_delayed))
    return first_run_status.union(run_stream(2, messages.filter(is_delayed)))


def stream_batch_ledger(
    spark: SparkSession, export_dir: str, writers: int = 1
) -> DataFrame:
    """Run the events job on one day of messages at a time and summarize writes to both sinks."""
    export = Export(spark, export_dir)
    warehouse = create_empty_warehouse(spark)
    input_dir, monitor_dir, staging_dir = (
        new_scratch_path(spark, n) for n in ("input", "monitor", "topic")
    )
    messages = export.messages().withColumn("day", utc_date("broker_time"))
    messages.write.partitionBy("day").parquet(staging_dir)
    options = JobOptions(
        warehouse.root, input=input_dir, monitor=monitor_dir, writers=writers
    )
    fs = FileSystemClient(spark)
    for day_dir in fs.names(staging_dir):
        part_files = fs.names(f"{staging_dir}/{day_dir}")
        fs.move_all(
            {
                f"{staging_dir}/{day_dir}/{p}": f"{input_dir}/events/{day_dir[4:]}-{p}"
                for p in part_files
            }
        )
        run_job(spark, "streaming", "events", options)
    totals = (
        F.sum(name).alias(name) for name in ("file_count", "store_rows", "monitor_rows")
    )
    entries = warehouse.append_table("batch_ledger", LEDGER_ENTRY_SCHEMA).read()
    grouped_entries = entries.groupBy(
        utc_date("first_arrival").alias("arrival_date"), "date"
    )
    return grouped_entries.agg(F.count("*").alias("batch_count"), *totals)


def events_schema_upgrade(
    spark: SparkSession,
    export_dir: str,
    added_fields: Sequence[str] = DEFAULT_ADDED_FIELDS,
    upgrade_at: datetime = DEFAULT_STREAM_STOP,
) -> DataFrame:
    """Return the event store after stopping its stream, adding schema fields and resuming."""
    export = Export(spark, export_dir)
    root = create_empty_warehouse(spark).root
    topic_dir = new_scratch_path(spark, "topic")
    run = _create_run(export)
    is_before_upgrade = F.col("broker_time") < upgrade_at
    for condition, fields in (
        (is_before_upgrade, ()),
        (~is_before_upgrade, added_fields),
    ):
        export.messages().filter(condition).write.parquet(topic_dir, mode="append")
        store = Warehouse(spark, root, fields).events
        await_all(
            ingest.ingest_events(stream_folder_messages(spark, topic_dir), store, run)
        )
    return store.read()


def dead_letter_redrive(spark: SparkSession, export_dir: str) -> DataFrame:
    """Redrive dead letters into the store and return each outcome with any recovered event."""
    warehouse = create_empty_warehouse(spark)
    outcomes = warehouse.append_table("letter_outcomes", REDRIVE_OUTCOME_SCHEMA)
    redrive(
        _create_dead_letter_table(Export(spark, export_dir), warehouse),
        warehouse.events,
        outcomes,
    )
    return outcomes.read().select(*schemas.POSITION, "outcome", "event.*")


def stream_user_last_seen(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each user's latest event, latest login and event count."""
    export = Export(spark, export_dir)
    return _run_monitor(
        monitors.LAST_SEEN, export.message_stream(REPLAY_BATCHES), export
    )


def stream_approx_active_users(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the event count and approximate active user count for each date."""
    export = Export(spark, export_dir)
    return _run_monitor(monitors.DAILY_ACTIVES, export.message_stream(), export)


def _create_dead_letter_table(export: Export, warehouse: Warehouse) -> AppendTable:
    messages = export.message_stream()
    run = _create_run(export)
    dead_letters = warehouse.append_table("dead_letters", ingest.DEAD_LETTER_SCHEMA)
    await_all(ingest.ingest_validated(messages, warehouse.events, dead_letters, run))
    return dead_letters


def _run_monitor(
    monitor: monitors.Monitor, messages: DataFrame, export: Export
) -> DataFrame:
    path = new_scratch_path(export.spark, "monitor")
    await_all(monitor.start(messages, path, _create_run(export)))
    return monitor.read(export.spark, path)


def _create_run(export: Export) -> StreamRun:
    checkpoint = new_scratch_path(export.spark, "checkpoint")
    return StreamRun(checkpoint, state_partitions=export.state_partitions())


def _create_watermarked_run(export: Export) -> StreamRun:
    return replace(
        _create_run(export), partitions=get_topic_partitions(export.messages())
    )
