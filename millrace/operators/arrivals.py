"""Compute running aggregates in message arrival order without sorting a burst in a single task."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace import schemas
from millrace.functions.times import floor_div, time_bucket, utc_hour
from millrace.operators.ordered import with_running_max
from millrace.operators.skew import LANES, hot_keys

ROWS_PER_BLOCK = 100_000


def with_running_max_event_time(
    events: DataFrame,
    arrivals_df: DataFrame,
    keys: Sequence[str],
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``high_mark``: the maximum event time among earlier arrivals with the same key.

    Rows are partitioned into one-second blocks. Seconds with more than ``rows_per_block`` rows are
    split further by broker time, topic partition and offset range. These hot seconds are detected
    from ``arrivals_df``, which needs only each event's ``broker_time`` and so can skip parsing.
    """
    arrival_second = time_bucket("broker_time", timedelta(seconds=1)).alias("_second")
    bucketed_df = events.select("*", arrival_second)
    block = F.col("_second")
    if hot_seconds := hot_keys(
        arrivals_df.select(arrival_second), ["_second"], rows_per_block
    ):
        offset_bucket = floor_div(F.col("offset_no"), rows_per_block)
        sub_block = F.when(
            F.col(LANES) > 1, F.struct("broker_time", "partition_no", offset_bucket)
        )
        bucketed_df = hot_seconds.with_lanes(bucketed_df)
        block = F.struct(block, sub_block)
    order_cols = schemas.ARRIVAL_ORDER
    hour = utc_hour("broker_time")
    result_df = with_running_max(
        bucketed_df, keys, order_cols, block, "event_timestamp", span=hour
    )
    return result_df.select(*events.columns, "high_mark")
