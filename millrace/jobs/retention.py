"""Enforce retention on the event store by rolling up expired events into daily counts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructType

from millrace.functions.events import collect_dates, event_rows
from millrace.operators.frames import partition_by_date
from millrace.sources.files import FileSystemClient
from millrace.sources.swaps import count_completed_swaps
from millrace.sources.tables import Table
from millrace.warehouse import Warehouse

RETENTION_DAYS = 30

_KEYS = ("date", "user_id", "event_type")
_COUNTS = ("event_rows", "event_count")
_SUMMARY_SCHEMA = (
    StructType()
    .add("date", DateType())
    .add("user_id", StringType())
    .add("event_type", StringType())
    .add("event_rows", LongType())
    .add("event_count", LongType())
    .add("rollup_no", IntegerType())
)


def roll_up_expired(
    warehouse: Warehouse, run_date: date, retention_days: int = RETENTION_DAYS
) -> list[str]:
    """Roll up and delete the partitions before the last ``retention_days``; return their dates.

    The summary is written first, keyed by the number of deletions completed so far. A rerun after
    a failure therefore overwrites it, while late-arriving events for a date add to its counts.
    Null and future dates are retained.
    """
    if retention_days < 1:
        raise ValueError("the run date itself must be retained")
    store = warehouse.events
    store.lay_out()
    expired_dates = collect_dates(
        store.read().filter(F.col("date") <= run_date - timedelta(retention_days))
    )
    if expired_dates:
        rollup_no = count_completed_swaps(
            FileSystemClient(store.spark), store.path, "retention"
        )
        counts = count_events_by_type(store.read_dates(expired_dates)).withColumn(
            "rollup_no", F.lit(rollup_no)
        )
        _get_summary_table(warehouse).replace_partitions(partition_by_date(counts))
        store.swap_dates(expired_dates, lambda events: events.limit(0), "retention")
    return sorted(expired_dates)


def count_events_by_type(events: DataFrame) -> DataFrame:
    """Count rows (``event_rows``) and non-null ids (``event_count``) per date, user and type."""
    return events.groupBy(*_KEYS).agg(
        event_rows(), F.count("event_id").alias("event_count")
    )


def read_summary(warehouse: Warehouse) -> DataFrame:
    """Return the ``count_events_by_type`` totals for all events removed by retention."""
    totals = (F.sum(name).alias(name) for name in _COUNTS)
    return _get_summary_table(warehouse).read().groupBy(*_KEYS).agg(*totals)


def _get_summary_table(warehouse: Warehouse) -> Table:
    return warehouse.table("event_summary", _SUMMARY_SCHEMA, "date", "rollup_no")
