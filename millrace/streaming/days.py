"""Close a day for reporting once every topic partition has advanced past it.

A partition *passes* a date with its first message that arrives at least a grace period after the
date ends. From then on, that partition's events for the date are late. A closed date's on-time
events therefore never change, regardless of how far one partition lags behind the others.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructType, TimestampType

from millrace import schemas
from millrace.functions.records import parse_messages
from millrace.functions.times import floor_div, to_micros, utc_date
from millrace.operators.ordered import with_running_max
from millrace.sources.growing import AppendTable
from millrace.sources.scratch import cached
from millrace.streaming.carry import BatchStateStore
from millrace.streaming.runtime import Batch, StreamRun

GRACE_PERIOD = timedelta(minutes=10)

_OFFSETS_PER_BLOCK = 100_000

# Each row holds either the counts for a date or the time at which a partition entered a date.
_STATE_SCHEMA = (
    StructType()
    .add("date", DateType())
    .add("punctual_rows", LongType())
    .add("late_rows", LongType())
    .add("partition_no", LongType())
    .add("entered_at", TimestampType())
)


def close_days(
    messages: DataFrame,
    store: AppendTable,
    run: StreamRun,
    grace: timedelta = GRACE_PERIOD,
) -> StreamingQuery:
    """Append every event to the store, tracking counts per date and progress per partition.

    Messages must arrive in offset order within each partition.
    """
    state_store = BatchStateStore(messages.sparkSession, run, _STATE_SCHEMA)

    def process_batch(batch: Batch) -> None:
        if state_store.is_done(batch):
            return
        with cached(batch.rows) as events:
            batch.append_to(store, events)
            state_store.hand_on(batch, _update_state(state_store.read(), events))

    open_date = utc_date(
        F.timestamp_micros(F.unix_micros("broker_time") - to_micros(grace))
    )
    events = parse_messages(messages).select(
        *schemas.ARRIVAL_ORDER, *schemas.EVENT.names
    )
    return run.for_each_batch(events.withColumn("open_date", open_date), process_batch)


def read_day_status(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Return each date's on-time and late counts, and when all ``run.partitions`` had passed it."""
    state = BatchStateStore(spark, run, _STATE_SCHEMA).read()
    counts = state.filter(F.isnull("partition_no")).select(
        "date", "punctual_rows", "late_rows"
    )
    close_times = _compute_close_times(
        counts.select("date"), state.dropna(subset="partition_no"), run.partitions
    )
    return counts.join(close_times, "date", "left")


def _update_state(state: DataFrame, events: DataFrame) -> DataFrame:
    """Merge events into the state. Each event must include the ``open_date`` as of its arrival."""
    progress = state.groupBy("partition_no").agg(F.max("date").alias("progress"))
    offset_block = floor_div(F.col("offset_no"), _OFFSETS_PER_BLOCK)
    with_high_mark = with_running_max(
        events, ["partition_no"], ["offset_no"], offset_block, "open_date"
    )
    prev_open_date = F.greatest("high_mark", "progress")
    is_late = (F.col("date") < F.greatest(prev_open_date, "open_date")).cast("long")
    is_new_date = prev_open_date.isNull() | (F.col("open_date") > prev_open_date)
    count_row = _build_state_row(
        date=F.col("date"), punctual_rows=1 - is_late, late_rows=is_late
    )
    progress_row = _build_state_row(
        date=F.when(is_new_date, F.col("open_date")),
        partition_no=F.col("partition_no"),
        entered_at=F.col("broker_time"),
    )
    updates = with_high_mark.join(progress, "partition_no", "left").select(
        F.inline(F.array(count_row, progress_row))
    )
    return (
        state.unionByName(updates.dropna(subset="date"))
        .groupBy("date", "partition_no", "entered_at")
        .agg(*(F.sum(name).alias(name) for name in ("punctual_rows", "late_rows")))
    )


def _compute_close_times(
    dates: DataFrame, progress: DataFrame, partitions: Sequence[int]
) -> DataFrame:
    """Return, for each date, when all partitions had entered a later date (null if still open)."""
    partition_ids = sorted(set(partitions))
    date_partition_pairs = dates.withColumn(
        "partition_no", F.explode(F.lit(partition_ids).cast("array<long>"))
    )
    latest_first = Window.partitionBy("partition_no").orderBy(
        F.desc(F.unix_date("date"))
    )
    passed_at = F.min("entered_at").over(
        latest_first.rangeBetween(Window.unboundedPreceding, -1)
    )
    closed_at = F.when(F.count("passed_at") == len(partition_ids), F.max("passed_at"))
    return (
        date_partition_pairs.unionByName(progress, allowMissingColumns=True)
        .withColumn("passed_at", passed_at)
        .filter(F.isnull("entered_at"))
        .groupBy("date")
        .agg(closed_at.alias("closed_at"))
    )


def _build_state_row(**overrides: Column) -> Column:
    values = {
        field.name: F.lit(None).cast(field.dataType) for field in _STATE_SCHEMA
    } | overrides
    return F.struct(*(value.alias(name) for name, value in values.items()))
