"""Streaming sessionization and last-click purchase attribution."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from millrace import schemas
from millrace.analytics.journeys import SESSION_GAP
from millrace.functions.events import count_event_type, event_rows, is_event_type
from millrace.functions.times import to_micros, micros_between, time_bucket
from millrace.operators.asof import asof_join
from millrace.sources.growing import AppendTable
from millrace.sources.scratch import cached
from millrace.streaming.carry import BatchStateStore
from millrace.streaming.clocks import punctual_events, run_on_time_stream
from millrace.streaming.pacing import MicroBatch
from millrace.streaming.runtime import StreamRun

# Maximum time between a click and a purchase attributed to it.
ATTRIBUTION_WINDOW = timedelta(minutes=30)

SESSION_SCHEMA = (
    StructType()
    .add("user_id", StringType())
    .add("session_start", TimestampType())
    .add("session_end", TimestampType())
    .add("event_rows", LongType())
    .add("purchases", LongType())
)

ATTRIBUTION_SCHEMA = (
    StructType([*schemas.MESSAGE_POSITION])
    .add("user_id", StringType())
    .add("purchase_time", TimestampType())
    .add("click_time", TimestampType())
)

_USER_ACTION_SCHEMA = (
    StructType([*schemas.MESSAGE_POSITION])
    .add("user_id", StringType())
    .add("event_type", StringType())
    .add("event_timestamp", TimestampType())
)


def build_sessions(
    messages: DataFrame,
    output: AppendTable,
    run: StreamRun,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Sessionize on-time events and append each session once the watermark closes it."""

    def process_batch(micro_batch: MicroBatch) -> None:
        partial_sessions = _build_partial_sessions(micro_batch.events, gap).unionByName(
            micro_batch.carried
        )
        is_closed = micro_batch.after.is_past("session_end", by=gap)
        with cached(_merge_partial_sessions(partial_sessions, gap)) as sessions:
            micro_batch.batch.append_to(
                output, sessions.filter(is_closed).hint("rebalance")
            )
            micro_batch.hand_on(sessions.filter(~is_closed))

    return run_on_time_stream(
        punctual_events(messages), run, SESSION_SCHEMA, process_batch
    )


def read_sessions(output: AppendTable, run: StreamRun) -> DataFrame:
    """Return the closed sessions plus the open sessions left in state after a run."""
    return output.read().unionByName(
        BatchStateStore(output.spark, run, SESSION_SCHEMA).read()
    )


def attribute_purchases(
    messages: DataFrame, output: AppendTable, run: StreamRun
) -> StreamingQuery:
    """Append each on-time purchase with its user's last click, once the watermark passes it.

    A stream-stream join would match each purchase with every click in its window. Instead, each
    batch runs an as-of join and keeps pending purchases and still-eligible clicks in state.
    """

    def process_batch(micro_batch: MicroBatch) -> None:
        new_actions = micro_batch.events.filter(
            is_event_type("click") | is_event_type("purchase")
        ).dropna(subset="user_id")
        actions = new_actions.select(*_USER_ACTION_SCHEMA.names).unionByName(
            micro_batch.carried
        )
        finalized = _attribute_purchases(actions).filter(
            micro_batch.after.is_past("purchase_time")
        )
        micro_batch.batch.append_to(output, finalized)
        is_eligible_click = is_event_type("click") & ~micro_batch.after.is_past(
            "event_timestamp", by=ATTRIBUTION_WINDOW
        )
        micro_batch.hand_on(
            actions.filter(
                is_eligible_click | ~micro_batch.after.is_past("event_timestamp")
            )
        )

    return run_on_time_stream(
        punctual_events(messages), run, _USER_ACTION_SCHEMA, process_batch
    )


def read_attributions(output: AppendTable, run: StreamRun) -> DataFrame:
    """Return finalized attributions plus provisional ones for purchases pending after a run."""
    pending = _attribute_purchases(
        BatchStateStore(output.spark, run, _USER_ACTION_SCHEMA).read()
    )
    return output.read().unionByName(pending)


def _build_partial_sessions(events: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate by user and ``gap``-wide time bucket, whose events always share a session."""
    return (
        events.dropna(subset="user_id")
        .groupBy("user_id", time_bucket("event_timestamp", gap))
        .agg(
            F.min("event_timestamp").alias("session_start"),
            F.max("event_timestamp").alias("session_end"),
            event_rows(),
            count_event_type("purchase").alias("purchases"),
        )
        .select(*SESSION_SCHEMA.names)
    )


def _merge_partial_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's partial sessions that overlap or are at most ``gap`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "opens", micros_between(prev_max_end, "session_start") > to_micros(gap)
        )
        .withColumn("session_no", F.count_if("opens").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_rows").alias("event_rows"),
            F.sum("purchases").alias("purchases"),
        )
    )


def _attribute_purchases(actions: DataFrame) -> DataFrame:
    event_time = F.col("event_timestamp")
    purchases = actions.filter(is_event_type("purchase")).withColumn(
        "purchase_time", event_time
    )
    clicks = actions.filter(is_event_type("click")).select(
        "user_id", event_time.alias("click_time")
    )
    is_in_window = micros_between("click_time", "purchase_time") <= to_micros(
        ATTRIBUTION_WINDOW
    )
    return (
        asof_join(purchases, clicks, "user_id", "purchase_time", "click_time")
        .withColumn("click_time", F.when(is_in_window, F.col("click_time")))
        .select(*ATTRIBUTION_SCHEMA.names)
    )
