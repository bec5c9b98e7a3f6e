"""Audits of the event store, which retains malformed and duplicate messages as received."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace import schemas

# Output alias for each payload column's null count.
_NULL_COUNT_ALIASES = {
    "event_id": "null_ids",
    "user_id": "null_users",
    "event_type": "null_types",
    "event_timestamp": "null_times",
}


def row_count(events: DataFrame) -> DataFrame:
    """Return the total row count as a single-row DataFrame."""
    return events.agg(F.count("*").alias("row_count"))


def count_events_by_date(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count rows and distinct event ids per date (including null), along with any ``extra_aggs``."""
    return events.groupBy("date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_id").alias("distinct_event_ids"),
        *extra_aggs,
    )


def summarize_file_layout(stored_events: DataFrame) -> DataFrame:
    """Return ``count_events_by_date`` plus each date's data file count. Input must be a Parquet scan."""
    is_first_row_in_file = F.col("_metadata.row_index") == 0
    flagged_events = stored_events.withColumn("opens_file", is_first_row_in_file)
    return count_events_by_date(
        flagged_events, F.count_if("opens_file").alias("file_count")
    )


def compute_daily_quality_metrics(events: DataFrame) -> DataFrame:
    """Count empty rows, nulls per column, unknown event types and duplicate ids for each date."""
    is_empty = F.least(*map(F.isnull, _NULL_COUNT_ALIASES))
    daily_counts = count_events_by_date(
        events,
        F.count_if(is_empty).alias("empty_rows"),
        *(
            F.count_if(F.isnull(column)).alias(name)
            for column, name in _NULL_COUNT_ALIASES.items()
        ),
        F.count_if(~F.col("event_type").isin(*schemas.EVENT_TYPES)).alias(
            "unknown_types"
        ),
    )
    duplicate_count = (
        F.col("row_count") - F.col("null_ids") - F.col("distinct_event_ids")
    )
    return daily_counts.withColumn("repeated_ids", duplicate_count).drop(
        "distinct_event_ids"
    )


def reconcile_report(events: DataFrame, report: DataFrame) -> DataFrame:
    """Compare the count of stored events that have an id with the reported count for each date.

    A positive ``surplus`` is caused by duplicate dimension keys. A negative one means that events
    arrived for the date after it was reported.
    """
    stored = events.select(
        "date", F.isnotnull("event_id").cast("long").alias("stored_events")
    )
    reported = report.select("date", F.col("event_count").alias("reported_events"))
    return (
        stored.unionByName(reported, allowMissingColumns=True)
        .groupBy("date")
        .agg(
            *(
                F.zeroifnull(F.sum(n)).alias(n)
                for n in ("stored_events", "reported_events")
            )
        )
        .withColumn("surplus", F.col("reported_events") - F.col("stored_events"))
    )
