"""Plans that audit the drop folders, the topic and the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from millrace import schemas
from millrace.audits import dimensions, drops, shapes, store, topic
from millrace.functions.records import flatten_device, parse_messages
from millrace.jobs.dispatch import run_job
from millrace.jobs.options import JobOptions
from millrace.jobs.quarantine import quarantine_lines
from millrace.sources.drops import COUNTRY_FEED, USER_FEED
from millrace.sources.export import (
    Export,
    create_empty_warehouse,
    to_exported_name,
    restore_files,
)
from millrace.sources.scratch import new_scratch_path


def ingest_quality_counts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count valid and corrupt records per drop folder file, and flag which files are input."""
    export = Export(spark, export_dir)
    user_counts_df = drops.count_records_by_file(USER_FEED, export.user_lines())
    return user_counts_df.union(
        drops.count_records_by_file(COUNTRY_FEED, export.country_lines())
    )


def corrupt_line_quarantine(spark: SparkSession, export_dir: str) -> DataFrame:
    """Quarantine corrupt lines from both drop folders and return them with source and reason."""
    export = Export(spark, export_dir)
    warehouse = create_empty_warehouse(spark)
    return quarantine_lines(
        warehouse, export.user_lines(), export.country_lines()
    ).read()


def user_json_schema_inference(spark: SparkSession, export_dir: str) -> DataFrame:
    """Infer the fields in the user input files and flag which are declared in the schema."""
    lines_df = Export(spark, export_dir).user_lines().filter(USER_FEED.is_input())
    return shapes.infer_fields(lines_df, schemas.USER)


def user_drop_preview(spark: SparkSession, export_dir: str) -> DataFrame:
    """Preview the first five lines of each user file, with all fields found in the drop folder."""
    input_dir = new_scratch_path(spark, "input")
    restore_files(
        Export(spark, export_dir).user_lines(), f"{input_dir}/user", lines_per_file=None
    )
    preview_df = run_job(spark, "preview", "user", JobOptions(input=input_dir))
    return preview_df.withColumn("file_name", to_exported_name(preview_df.file_name))


def countries_csv_preview(spark: SparkSession, export_dir: str) -> DataFrame:
    """Preview the cells in the first five rows of each input CSV file, including the header."""
    lines_df = Export(spark, export_dir).country_lines().filter(COUNTRY_FEED.is_input())
    return drops.preview_csv(lines_df)


def countries_merge_conflicts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Report duplicate country codes in each file drop and the outcome of merging them."""
    export = Export(spark, export_dir)
    return dimensions.find_country_conflicts(
        export.country_records(), export.countries()
    )


def user_merge_change_feed(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dry-run the load of pending files and return the merge action for each user."""
    export = Export(spark, export_dir)
    return dimensions.preview_user_merge(export.user_records(), export.users())


def dimension_key_audit(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find null and duplicate keys in the user and countries tables."""
    export = Export(spark, export_dir)
    user_violations_df = dimensions.find_key_violations(
        flatten_device(export.users()), "user_table", "user_id"
    )
    country_violations_df = dimensions.find_key_violations(
        export.countries(), "countries_table", "country_code"
    )
    return user_violations_df.union(country_violations_df)


def unmapped_country_codes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find the country codes that reports show as UNKNOWN, with their user and event counts."""
    export = Export(spark, export_dir)
    return dimensions.find_unmapped_codes(
        export.users(), export.countries(), export.events()
    )


def orphan_event_users(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find users with events but no user table row, and flag those present in a pending file."""
    export = Export(spark, export_dir)
    return dimensions.find_orphan_users(
        export.events(), export.users(), export.user_records()
    )


def events_quality_by_day(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count empty rows, nulls, unknown event types and duplicate IDs per day of stored events."""
    return store.compute_daily_quality_metrics(Export(spark, export_dir).events())


def topic_batch_replay(spark: SparkSession, export_dir: str) -> DataFrame:
    """Parse every retained message into an event, keeping its topic position for traceability."""
    events = parse_messages(Export(spark, export_dir).messages())
    return events.select(*schemas.POSITION, *schemas.EVENT.names)


def event_schema_drift(spark: SparkSession, export_dir: str) -> DataFrame:
    """Report the fields and JSON types that producers sent each day, including undeclared ones."""
    return shapes.compute_schema_drift(Export(spark, export_dir).messages())


def topic_store_reconciliation(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count the topic's events present in and missing from the event store, per arrival hour."""
    export = Export(spark, export_dir)
    return topic.reconcile_messages(export.messages(), export.events())


def topic_offset_audit(spark: SparkSession, export_dir: str) -> DataFrame:
    """Report message volume and offset gaps for each topic partition."""
    return topic.find_offset_gaps(Export(spark, export_dir).messages())


def watermark_delay_sizing(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count the late events that each candidate watermark delay could drop."""
    return topic.count_late_events(Export(spark, export_dir).messages())
