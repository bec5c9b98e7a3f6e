"""Ingest events from the topic into storage: unfiltered, deduplicated or validated."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from millrace import schemas
from millrace.functions.records import parse_messages
from millrace.operators.frames import partition_by_date
from millrace.operators.latest import least_per_key
from millrace.sources.growing import AppendTable
from millrace.sources.scratch import cached
from millrace.streaming.pacing import MicroBatch, run_with_watermark
from millrace.streaming.runtime import Batch, StreamRun

# How long, in event time, an id is retained when deduplication state must stay bounded.
DEDUP_WINDOW = timedelta(minutes=10)

DEAD_LETTER_SCHEMA = StructType([*schemas.MESSAGE]).add("reason", StringType())

_DEDUP_STATE_SCHEMA = StructType(
    [schemas.EVENT["event_id"], schemas.EVENT["event_timestamp"]]
)


def messages_to_events(
    messages: DataFrame, schema: StructType = schemas.EVENT
) -> DataFrame:
    """Parse each message into exactly one event with the event store's columns."""
    return parse_with_schema(messages, schema).select(*schema.names)


def parse_with_schema(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse messages so that the result includes every column of the given store schema."""
    return parse_messages(
        messages, StructType([field for field in schema if field.name != "date"])
    )


def ingest_events(
    messages: DataFrame, store: AppendTable, run: StreamRun, writers: int | None = None
) -> StreamingQuery:
    """Append every event to the store, including duplicate, late and malformed ones.

    Events are parsed with the store's schema, which may gain fields between runs. There is no
    shuffle unless ``writers`` is set to limit the number of files a batch writes per date.
    """
    return run.to_table(
        limit_writers_per_date(messages_to_events(messages, store.schema), writers),
        store,
    )


def limit_writers_per_date(events: DataFrame, writers: int | None) -> DataFrame:
    """Repartition so that at most ``writers`` tasks write each date, if a limit is given."""
    if not writers:
        return events
    return events.repartition("date", F.pmod(F.hash(*events.columns), F.lit(writers)))


def fan_out(
    messages: DataFrame, store: AppendTable, monitor_path: str, run: StreamRun
) -> list[StreamingQuery]:
    """Write to the store and a monitoring folder in separate queries, so neither slows the other."""
    events = messages_to_events(messages)
    store_query = run.branch("store").to_table(events, store)
    try:
        return [store_query, run.branch("monitor").to_folder(events, monitor_path)]
    except Exception:
        store_query.stop()
        raise


def ingest_without_recent_repeats(
    messages: DataFrame,
    store: AppendTable,
    run: StreamRun,
    horizon: timedelta = DEDUP_WINDOW,
) -> StreamingQuery:
    """Append events to a date-partitioned store, deduplicating ids within ``horizon`` of event time.

    Older ids are evicted from state. As a result, a much later duplicate is stored again, and an
    event more than ``horizon`` behind every topic partition goes to the rejected events table.
    Progress is capped at broker time, so a fast producer clock cannot advance the watermark early.
    """

    def process_batch(micro_batch: MicroBatch) -> None:
        batch_events = micro_batch.events.select(*schemas.EVENT.names)
        deduplicated = least_per_key(batch_events, ["event_id"], ["event_timestamp"])
        with cached(
            deduplicated.join(micro_batch.carried, "event_id", "left_anti")
        ) as new_events:
            micro_batch.batch.append_to(store, partition_by_date(new_events))
            seen_ids = new_events.select(*_DEDUP_STATE_SCHEMA.names).unionByName(
                micro_batch.carried
            )
            micro_batch.hand_on(
                seen_ids.filter(
                    ~micro_batch.after.is_past("event_timestamp", by=horizon)
                )
            )

    events = parse_messages(messages).dropna(subset=_DEDUP_STATE_SCHEMA.names)
    progress_time = F.least("event_timestamp", "broker_time")
    return run_with_watermark(
        events, run, _DEDUP_STATE_SCHEMA, process_batch, progress_time, horizon
    )


def ingest_each_id_once(
    messages: DataFrame, store: AppendTable, run: StreamRun
) -> StreamingQuery:
    """Deduplicate by event id with no time limit, storing the first arrival of each id.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch. An aggregation keeps the
    first, and its min and max batch times distinguish new ids from those already stored. The
    state holds every id on disk, but each batch accesses only its own ids.
    """
    payload_columns = [name for name in schemas.EVENT.names if name != "event_id"]
    first_arrivals = (
        parse_messages(messages)
        .dropna(subset="event_id")
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("event_id")
        .agg(
            F.min(F.struct(*schemas.ARRIVAL_ORDER, *payload_columns)).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    new_events = first_arrivals.filter("is_new").select("event_id", "first.*")
    return run.to_table(new_events, store, mode="update")


def ingest_validated(
    messages: DataFrame, store: AppendTable, dead_letters: AppendTable, run: StreamRun
) -> StreamingQuery:
    """Store valid events, and dead-letter invalid messages with their raw payload and a reason."""

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as batch_df:
            batch.append_to(store, batch_df.filter(F.isnull("reason")))
            batch.append_to(dead_letters, batch_df.dropna(subset="reason"))

    validated = parse_messages(messages).withColumn("reason", rejection_reason())
    pruned = validated.withColumn(
        "value", F.when(F.isnotnull("reason"), F.col("value"))
    )
    return run.for_each_batch(pruned, process_batch)


def rejection_reason() -> Column:
    """Return the first validation failure for a parsed message, or null if it is valid."""
    is_known_type = F.col("event_type").isin(*schemas.EVENT_TYPES).eqNullSafe(True)
    return (
        F.when(F.zeroifnull(F.length("value")) == 0, "empty")
        .when(~F.col("is_object"), "malformed")
        .when(F.isnull("event_id"), "no_event_id")
        .when(F.isnull("user_id"), "no_user_id")
        .when(F.isnull("event_timestamp"), "bad_time")
        .when(~is_known_type, "bad_type")
    )
