"""Ingest events into two sinks, with an audit ledger of what each batch wrote to both."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructType, TimestampType

from millrace.sources.growing import AppendTable
from millrace.sources.scratch import cached
from millrace.streaming.ingest import limit_writers_per_date, parse_with_schema
from millrace.streaming.runtime import Batch, StreamRun

LEDGER_ENTRY_SCHEMA = (
    StructType()
    .add("batch_no", LongType())
    .add("first_arrival", TimestampType())
    .add("date", DateType())
    .add("file_count", LongType())
    .add("store_rows", LongType())
    .add("monitor_rows", LongType())
)


def ingest_with_ledger(
    messages: DataFrame,
    store: AppendTable,
    monitor: AppendTable,
    ledger: AppendTable,
    run: StreamRun,
    writers: int | None = None,
) -> StreamingQuery:
    """Append every event to the store and a monitoring table, with a ledger entry per batch and date.

    A single query writes both sinks, so a failure in either stops it, and it can resume from the
    plain event stream's checkpoint. Ledger entries count the files and rows actually written.
    """

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as events:
            batch.append_to(store, limit_writers_per_date(events, writers))
            batch.append_to(monitor, limit_writers_per_date(events, writers))
            events_by_date = events.groupBy(F.col("date").cast("string"))
            first_arrival_by_date = dict(
                events_by_date.agg(F.min(F.unix_micros("broker_time"))).collect()
            )
        if first_arrival_by_date:
            store_df, monitor_df = (
                table.read_load(batch.name, first_arrival_by_date)
                for table in (store, monitor)
            )
            first_arrival = F.timestamp_micros(
                F.lit(min(first_arrival_by_date.values()))
            )
            batch_columns = {
                "batch_no": F.lit(batch.number).cast("long"),
                "first_arrival": first_arrival,
            }
            batch.append_to(
                ledger,
                _count_writes_by_date(store_df, monitor_df).withColumns(batch_columns),
            )

    events = parse_with_schema(messages, store.schema).select(
        *store.schema.names, "broker_time"
    )
    return run.for_each_batch(events, process_batch)


def _count_writes_by_date(store_df: DataFrame, monitor_df: DataFrame) -> DataFrame:
    written_df = store_df.select("date", "_metadata.row_index")
    written_df = written_df.unionByName(
        monitor_df.select("date"), allowMissingColumns=True
    )
    return written_df.groupBy("date").agg(
        F.count_if(F.col("row_index") == 0).alias("file_count"),
        F.count("row_index").alias("store_rows"),
        F.count_if(F.isnull("row_index")).alias("monitor_rows"),
    )
