"""Streaming jobs that use dimension tables: user upserts, event enrichment and the live report."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from millrace import schemas
from millrace.analytics.activity import count_daily_events
from millrace.analytics.geography import resolve_home_countries
from millrace.functions.records import good_records, parse_messages
from millrace.jobs.report import enrich_with_countries
from millrace.operators.frames import partition_by_date, create_empty_df, sum_counts
from millrace.operators.sizes import prefilter_by_keys
from millrace.operators.skew import salted_join
from millrace.operators.users import one_row_per_user
from millrace.sources.growing import AppendTable, KeyedTable
from millrace.sources.scratch import cached
from millrace.streaming.ingest import messages_to_events
from millrace.streaming.runtime import Batch, StreamRun
from millrace.warehouse import Warehouse

ENRICHED_EVENT_SCHEMA = StructType([*schemas.MESSAGE_POSITION, *schemas.EVENT]).add(
    "country_name", StringType()
)

LIVE_ACTIVITY_SCHEMA = StructType(
    [field for field in schemas.ACTIVITY if field.name != "run_no"]
)


def merge_user_stream(
    parsed_lines: DataFrame, users: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert user records as they arrive, with a result that is independent of arrival order.

    This requires stricter rules than the batch load: one row per user, no null ids, and conflicts
    resolved by keeping the greatest record across all columns. Each batch writes only its own users.
    """
    # Write an empty revision so that reads apply these rules even before the first file arrives.
    users.revise(create_empty_df(users.spark, schemas.USER))
    records = good_records(parsed_lines).select(*schemas.USER.names)
    return run.for_each_batch(
        records, lambda batch: users.revise(one_row_per_user(batch.rows))
    )


def enrich_events(
    messages: DataFrame, warehouse: Warehouse, output: AppendTable, run: StreamRun
) -> StreamingQuery:
    """Append each event with its user's home country, looked up at processing time."""

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as events:
            # Materialize the cache so that Spark has accurate size statistics for the batch.
            events.count()
            batch_users = prefilter_by_keys(warehouse.users.read(), events, "user_id")
            home_countries = resolve_home_countries(
                batch_users, warehouse.countries.read()
            )
            batch.append_to(
                output,
                partition_by_date(
                    salted_join(events, home_countries, ["user_id"], "left")
                ),
            )

    events = parse_messages(messages).select(*schemas.POSITION, *schemas.EVENT.names)
    return run.for_each_batch(events, process_batch)


def maintain_report(
    messages: DataFrame, warehouse: Warehouse, report: AppendTable, run: StreamRun
) -> StreamingQuery:
    """Incrementally update an activity report from the stream, including arbitrarily late events.

    Each batch appends only its own counts, with countries looked up at processing time, so its
    cost does not grow with history. ``read_live_report`` sums the counts across batches.
    """

    def process_batch(batch: Batch) -> None:
        with cached(count_daily_events(batch.rows)) as counts:
            # Materialize the cache so that Spark has accurate size statistics for the batch.
            counts.count()
            batch.append_to(
                report, partition_by_date(enrich_with_countries(warehouse, counts))
            )

    return run.for_each_batch(
        messages_to_events(messages).dropna(subset="date"), process_batch
    )


def read_live_report(report: AppendTable) -> DataFrame:
    """Return event counts per user, country and date, as of the last committed batch."""
    return sum_counts(report.read(), "event_count")
