"""Filter events by producer clock skew and detect late-arriving events."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from millrace import schemas
from millrace.functions.records import parse_messages
from millrace.functions.times import to_micros, micros_between
from millrace.operators.arrivals import with_running_max_event_time
from millrace.operators.skew import salted_join
from millrace.sources.growing import AppendTable
from millrace.sources.scratch import cached
from millrace.streaming.carry import BatchStateStore
from millrace.streaming.pacing import MicroBatch, run_with_watermark
from millrace.streaming.runtime import Batch, StreamRun

# An event timestamp is trusted if it is within this tolerance of the broker timestamp.
CLOCK_SKEW_TOLERANCE = timedelta(minutes=10)

# An event is late if it lags its topic partition's max event time so far by more than this.
ALLOWED_LAG = timedelta(minutes=10)

LATE_EVENT_SCHEMA = (
    StructType([*schemas.MESSAGE_POSITION])
    .add("event_id", StringType())
    .add("event_timestamp", TimestampType())
    .add("high_mark", TimestampType())
)

_PROGRESS_SCHEMA = (
    StructType().add("partition_no", LongType()).add("progress", TimestampType())
)


def punctual_events(messages: DataFrame) -> DataFrame:
    """Parse messages and keep the events whose timestamps are within the clock skew tolerance."""
    clock_skew = F.abs(micros_between("broker_time", "event_timestamp"))
    return (
        parse_messages(messages)
        .filter(clock_skew <= to_micros(CLOCK_SKEW_TOLERANCE))
        .drop("value")
    )


def run_on_time_stream(
    events_df: DataFrame,
    run: StreamRun,
    state_schema: StructType,
    process_batch: Callable[[MicroBatch], None],
) -> StreamingQuery:
    """Process on-time events with a broker-time watermark delayed by ``CLOCK_SKEW_TOLERANCE``.

    On-time events cannot lag their topic partition by more than that tolerance.
    """
    return run_with_watermark(
        events_df,
        run,
        state_schema,
        process_batch,
        F.col("broker_time"),
        CLOCK_SKEW_TOLERANCE,
    )


def capture_late_events(
    messages: DataFrame,
    output: AppendTable,
    run: StreamRun,
    allowed_lag: timedelta = ALLOWED_LAG,
) -> StreamingQuery:
    """Append events more than ``allowed_lag`` behind their partition's running max event time."""
    state_store = BatchStateStore(messages.sparkSession, run, _PROGRESS_SCHEMA)

    def process_batch(batch: Batch) -> None:
        if state_store.is_done(batch):
            return
        progress_df = state_store.read()
        with cached(batch.rows) as events_df:
            batch.append_to(
                output,
                _find_late_events(events_df, progress_df, allowed_lag).hint(
                    "rebalance"
                ),
            )
            times_df = events_df.select(
                "partition_no", F.col("event_timestamp").alias("progress")
            )
            max_event_time = F.max("progress").alias("progress")
            state_store.hand_on(
                batch,
                times_df.unionByName(progress_df)
                .groupBy("partition_no")
                .agg(max_event_time),
            )

    timestamped_df = parse_messages(messages).dropna(subset="event_timestamp")
    return run.for_each_batch(
        timestamped_df.select(*schemas.ARRIVAL_ORDER, "event_id", "event_timestamp"),
        process_batch,
    )


def _find_late_events(
    events_df: DataFrame, progress_df: DataFrame, allowed_lag: timedelta
) -> DataFrame:
    running_max_df = with_running_max_event_time(events_df, events_df, ["partition_no"])
    return (
        salted_join(running_max_df, progress_df, ["partition_no"], "left")
        .withColumn("high_mark", F.greatest("high_mark", "progress"))
        .filter(micros_between("event_timestamp", "high_mark") > to_micros(allowed_lag))
    )
