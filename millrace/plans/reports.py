"""Plans that write the activity report or run multiple jobs against a single warehouse."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.analytics.geography import join_user_countries
from millrace.audits.store import reconcile_report
from millrace.jobs.countries import load_country_drops
from millrace.jobs.dispatch import run_job
from millrace.jobs.options import InvalidJobError, JobOptions
from millrace.jobs.report import (
    backfill_report,
    refresh_late_dates,
    refresh_stale_dates,
    refresh_report_dates,
    write_report,
)
from millrace.jobs.upkeep import backfill_events
from millrace.jobs.users import load_users
from millrace.operators.frames import create_small_df
from millrace.plans.defaults import DEFAULT_PURGE_COUNTRY, DEFAULT_REPORT_DATE
from millrace.session import run_concurrently
from millrace.sources.export import Export, create_empty_warehouse
from millrace.sources.scratch import cached, new_scratch_path
from millrace.streaming.ingest import messages_to_events, ingest_events
from millrace.streaming.runtime import StreamRun, await_all

# Three calls that populate a new warehouse, followed by two examples of invalid calls.
FIRST_CALLS = (
    ("batch", "countries"),
    ("batch", "user"),
    ("streaming", "events"),
    ("batch", "devices"),
    ("hourly", "user"),
)


def user_country_lookup(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return every stored user row with its country name, defaulting to UNKNOWN."""
    export = Export(spark, export_dir)
    return join_user_countries(export.users(), export.countries())


def user_activity_report(
    spark: SparkSession, export_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count all events by user, country and date, joining countries only for the report date."""
    warehouse = Export(spark, export_dir).restore_warehouse(events_by_date=True)
    write_report(warehouse, report_date)
    return warehouse.activity.read().drop("run_no")


def user_activity_one_day(
    spark: SparkSession, export_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Run the report as a daily job that recomputes and overwrites only the report date."""
    warehouse = Export(spark, export_dir).restore_warehouse()
    refresh_report_dates(warehouse, [report_date])
    return warehouse.activity.read_dates([report_date]).drop("run_no")


def activity_report_backfill(spark: SparkSession, export_dir: str) -> DataFrame:
    """Backfill the full report history in one run, joining countries for every date."""
    warehouse = Export(spark, export_dir).restore_warehouse()
    backfill_report(warehouse)
    return warehouse.activity.read().drop("run_no")


def activity_report_late_refresh(
    spark: SparkSession, export_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Build the full report (run 1), then refresh the dates with late-arriving events (run 2)."""
    export = Export(spark, export_dir)
    warehouse = export.restore_warehouse()
    backfill_report(warehouse, run_no=1)
    cutoff = datetime.combine(report_date + timedelta(days=1), time.min, UTC)
    new_events = messages_to_events(
        export.messages().filter(F.col("broker_time") >= cutoff)
    )
    with cached(new_events.filter(F.col("date") <= report_date)) as late_events:
        refresh_late_dates(warehouse, late_events, run_no=2)
    return warehouse.activity.read()


def activity_report_stale_refresh(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build the full report (run 1), then refresh only the dates changed by a backfill (run 2)."""
    export = Export(spark, export_dir)
    warehouse = export.restore_warehouse(events_by_date=True)
    refresh_stale_dates(warehouse, run_no=1)
    backfill_events(warehouse.events, export.messages())
    refresh_stale_dates(warehouse, run_no=2)
    return warehouse.activity.read()


def activity_report_balance(spark: SparkSession, export_dir: str) -> DataFrame:
    """Reconcile a new report with the event store: reported minus stored events per date."""
    warehouse = Export(spark, export_dir).restore_warehouse()
    backfill_report(warehouse)
    return reconcile_report(
        warehouse.events.read().dropna(subset="date"), warehouse.activity.read()
    )


def warehouse_end_to_end(
    spark: SparkSession,
    export_dir: str,
    report_date: date = DEFAULT_REPORT_DATE,
    purge_country: str | None = DEFAULT_PURGE_COUNTRY,
) -> DataFrame:
    """Load countries, users and streamed events into one warehouse, then build the report.

    The three loads write to different tables, so they run concurrently.
    """
    export = Export(spark, export_dir)
    warehouse = export.restore_warehouse()

    def run_country_load() -> None:
        load_country_drops(warehouse.countries, export.restore_country_drops())

    def run_user_load() -> None:
        load_users(
            warehouse.users, export.restore_user_drops(), purge_country=purge_country
        )

    def run_event_ingestion() -> None:
        warehouse.events.lay_out()
        run = StreamRun(warehouse.checkpoint("events"))
        await_all(ingest_events(export.message_stream(), warehouse.events, run))

    run_concurrently(spark, run_country_load, run_user_load, run_event_ingestion)
    write_report(warehouse, report_date)
    return warehouse.activity.read().drop("run_no")


def job_entry_point(
    spark: SparkSession, export_dir: str, calls: Sequence[tuple[str, str]] = FIRST_CALLS
) -> DataFrame:
    """Run a sequence of (job type, table name) calls against an empty warehouse.

    Returns the status of each call and, if it was accepted, its table's resulting row count.
    """
    export = Export(spark, export_dir)
    warehouse = create_empty_warehouse(spark)
    input_dir = new_scratch_path(spark, "input")
    run_concurrently(
        spark,
        lambda: export.restore_country_drops(f"{input_dir}/countries"),
        lambda: export.restore_user_drops(f"{input_dir}/user"),
        lambda: export.messages().write.parquet(f"{input_dir}/events"),
    )
    options = JobOptions(
        warehouse.root, input=input_dir, archive=new_scratch_path(spark, "archive")
    )

    results = []
    for call_no, (job_type, table_name) in enumerate(calls, start=1):
        try:
            run_job(spark, job_type, table_name, options)
            status, table_rows = "ok", warehouse.core[table_name].read().count()
        except InvalidJobError:
            status, table_rows = "rejected", None
        results.append((call_no, job_type, table_name, status, table_rows))
    schema = "call_no int, job_type string, table_name string, status string, table_rows long"
    return create_small_df(spark, results, schema)
