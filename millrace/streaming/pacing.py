"""Partition-aware watermarking that advances with the slowest topic partition.

Messages are ordered only within a partition. While a stream catches up, one partition can lag hours
behind another. Spark's built-in watermark follows the fastest partition and would drop the slower
one's events as late. This watermark uses the minimum progress across all partitions instead.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType, TimestampType

from millrace import schemas
from millrace.functions.times import to_micros
from millrace.sources.growing import AppendTable
from millrace.sources.scratch import cached
from millrace.streaming.carry import BatchStateStore
from millrace.streaming.runtime import Batch, StreamRun

log = logging.getLogger(__name__)

ARRIVED_EVENT_SCHEMA = StructType([*schemas.MESSAGE_POSITION, *schemas.EVENT]).add(
    "broker_time", TimestampType()
)

# Sentinel progress, in microseconds, for a partition with no messages yet. Precedes any real time.
_NOT_STARTED = -(2**62)


class Watermark(NamedTuple):
    """The event-time cutoff for late events, and the per-partition progress it is derived from."""

    time: int = _NOT_STARTED
    progress: Sequence[tuple[int, int]] = ()

    @classmethod
    def of(cls, state_store: BatchStateStore) -> Self:
        """Load the watermark saved by the last completed batch."""
        return cls(*state_store.note() or ())

    def is_past(self, time_col: Column | str, by: timedelta = timedelta(0)) -> Column:
        """Return whether the watermark is more than ``by`` past ``time_col``."""
        return F.unix_micros(time_col) < self.time - to_micros(by)

    def advanced(
        self, new_progress: Iterable[tuple[int, int]], delay: timedelta
    ) -> Self:
        """Return the watermark updated with new ``(partition, time)`` pairs. It never decreases."""
        progress = dict(sorted([*map(tuple, self.progress), *new_progress]))
        min_progress = min(progress.values(), default=_NOT_STARTED)
        return Watermark(
            max(self.time, min_progress - to_micros(delay)), list(progress.items())
        )


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's events, the previous batch's state, and the watermarks before and after it."""

    batch: Batch
    events: DataFrame
    carried: DataFrame
    before: Watermark
    after: Watermark
    hand_on: Callable[[DataFrame], None]


def run_with_watermark(
    events: DataFrame,
    run: StreamRun,
    state_schema: StructType,
    handler: Callable[[MicroBatch], None],
    progress_time: Column,
    delay: timedelta,
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch of parsed messages. Its last step must be to save state.

    A partition's progress is its maximum ``progress_time`` so far, and the watermark is the minimum
    progress minus ``delay``. The watermark waits for all of ``run.partitions`` and for any other
    partition once it has been seen. Events that arrive behind the watermark are written to the
    table from ``get_rejected_events_table``, and their count is logged.
    """
    state_store = BatchStateStore(events.sparkSession, run, state_schema)
    rejected_table = get_rejected_events_table(events.sparkSession, run)
    initial_progress = [(partition, _NOT_STARTED) for partition in run.partitions]

    def process_batch(batch: Batch) -> None:
        if state_store.is_done(batch):
            return
        prev_watermark = Watermark.of(state_store)
        is_late = prev_watermark.is_past("event_timestamp")
        with cached(batch.rows) as batch_df:
            aggregations = F.max(F.unix_micros(progress_time)), F.count_if(is_late)
            partition_stats = (
                batch_df.groupBy("partition_no").agg(*aggregations).collect()
            )
            if late_count := sum(count for *_, count in partition_stats):
                batch.append_to(
                    rejected_table, batch_df.filter(is_late).hint("rebalance")
                )
                log.warning(
                    "%d events came too late and are in %s",
                    late_count,
                    rejected_table.path,
                )
            new_watermark = prev_watermark.advanced(
                [*initial_progress, *(row[:2] for row in partition_stats)], delay
            )
            save_state = partial(state_store.hand_on, batch, note=new_watermark)
            handler(
                MicroBatch(
                    batch,
                    batch_df.filter(~is_late),
                    state_store.read(),
                    prev_watermark,
                    new_watermark,
                    save_state,
                )
            )

    return run.for_each_batch(events.select(*ARRIVED_EVENT_SCHEMA.names), process_batch)


def get_rejected_events_table(spark: SparkSession, run: StreamRun) -> AppendTable:
    """Return the table of events rejected by the watermark, with their partition and offset."""
    return AppendTable(spark, f"{run.checkpoint}/refused", ARRIVED_EVENT_SCHEMA)
