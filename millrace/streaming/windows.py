"""Event-time window counts. Each micro-batch writes only its own windows, partitioned by date."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructType, TimestampType

from millrace.functions.events import event_rows
from millrace.functions.times import to_interval_string, utc_date
from millrace.operators.frames import partition_by_date, sum_counts
from millrace.sources.growing import AppendTable
from millrace.sources.scratch import cached
from millrace.streaming.carry import BatchStateStore
from millrace.streaming.clocks import punctual_events, run_on_time_stream
from millrace.streaming.pacing import MicroBatch, Watermark
from millrace.streaming.runtime import Batch, StreamRun

WINDOW_WIDTH = timedelta(minutes=10)

WINDOW_COUNT_SCHEMA = (
    StructType()
    .add("window_start", TimestampType())
    .add("event_type", StringType())
    .add("event_rows", LongType())
    .add("date", DateType())
)

_USER_COUNT_SCHEMA = (
    StructType()
    .add("user_id", StringType())
    .add("window_start", TimestampType())
    .add("event_rows", LongType())
)

BURST_SCHEMA = StructType([*_USER_COUNT_SCHEMA]).add("date", DateType())


@dataclass(frozen=True)
class BurstRule:
    """Defines a burst as ``least_events`` or more events from one user within ``width``.

    ``width`` must be a multiple of ``slide``.
    """

    width: timedelta = timedelta(minutes=5)
    slide: timedelta = timedelta(minutes=1)
    least_events: int = 15

    def bursts(self, slide_counts: DataFrame) -> DataFrame:
        windows = _assign_windows(slide_counts, "window_start", self.width, self.slide)
        counts = sum_counts(windows, "event_rows")
        return counts.filter(F.col("event_rows") >= self.least_events).withColumn(
            "date", _window_start_date()
        )


def count_windows(
    messages: DataFrame,
    output: AppendTable,
    run: StreamRun,
    width: timedelta = WINDOW_WIDTH,
) -> StreamingQuery:
    """Append each batch's counts of on-time events per tumbling window and event type.

    Counts can be summed in any order, so this needs no state or watermark and rejects no events.
    """

    def process_batch(batch: Batch) -> None:
        windows = _assign_windows(batch.rows, "event_timestamp", width, width)
        counts = windows.groupBy("window_start", "event_type").agg(event_rows())
        batch.append_to(
            output, partition_by_date(counts.withColumn("date", _window_start_date()))
        )

    events = punctual_events(messages).select("event_timestamp", "event_type")
    return run.for_each_batch(events, process_batch)


def read_window_counts(output: AppendTable) -> DataFrame:
    """Return the counts per window as of the last committed batch, including open windows."""
    return sum_counts(output.read(), "event_rows")


def flag_bursts(
    messages: DataFrame,
    output: AppendTable,
    run: StreamRun,
    rule: BurstRule = BurstRule(),
) -> StreamingQuery:
    """Append each sliding window that contains a burst of on-time events, once it has closed.

    Each user's counts per slide interval stay in state for as long as an open window covers them.
    """

    def process_batch(micro_batch: MicroBatch) -> None:
        events = micro_batch.events.dropna(subset="user_id")
        slide_windows = _assign_windows(
            events, "event_timestamp", rule.slide, rule.slide
        )
        new_counts = slide_windows.select(
            "user_id", "window_start", F.lit(1).cast("long").alias("event_rows")
        )
        is_closed = micro_batch.after.is_past("window_start", by=rule.width)
        was_closed = micro_batch.before.is_past("window_start", by=rule.width)
        with cached(
            sum_counts(new_counts.unionByName(micro_batch.carried), "event_rows")
        ) as counts:
            newly_closed_bursts = rule.bursts(counts).filter(is_closed & ~was_closed)
            micro_batch.batch.append_to(output, partition_by_date(newly_closed_bursts))
            micro_batch.hand_on(counts.filter(~is_closed))

    return run_on_time_stream(
        punctual_events(messages), run, _USER_COUNT_SCHEMA, process_batch
    )


def read_bursts(
    output: AppendTable, run: StreamRun, rule: BurstRule = BurstRule()
) -> DataFrame:
    """Return the bursts in closed windows plus those in windows still open after a run."""
    state_store = BatchStateStore(output.spark, run, _USER_COUNT_SCHEMA)
    is_closed = Watermark.of(state_store).is_past("window_start", by=rule.width)
    return output.read().unionByName(rule.bursts(state_store.read()).filter(~is_closed))


def _assign_windows(
    df: DataFrame, time_col: str, width: timedelta, slide: timedelta
) -> DataFrame:
    """Explode each row into one row per window containing ``time_col``, adding ``window_start``."""
    windowed = df.withColumn(
        "window",
        F.window(time_col, to_interval_string(width), to_interval_string(slide)),
    )
    return windowed.withColumn("window_start", F.col("window.start")).drop("window")


def _window_start_date() -> Column:
    return utc_date("window_start")
