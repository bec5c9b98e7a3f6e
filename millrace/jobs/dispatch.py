"""Dispatch scheduled jobs by job type and table name."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from millrace.audits.drops import preview_csv, preview_json
from millrace.jobs import report, republish, upkeep
from millrace.jobs.countries import load_countries, load_country_drops
from millrace.jobs.options import InvalidJobError, JobOptions
from millrace.jobs.outcome import LoadOutcome
from millrace.jobs.purge import PurgeOutcome, purge_country
from millrace.jobs.quarantine import quarantine_lines
from millrace.jobs.redrive import REDRIVE_OUTCOME_SCHEMA, redrive
from millrace.jobs.retention import roll_up_expired
from millrace.jobs.users import load_users, repair_user_keys
from millrace.sources.drops import (
    COUNTRY_FEED,
    USER_FEED,
    read_lines,
    stream_user_files,
)
from millrace.sources.export import write_export
from millrace.sources.growing import AppendTable
from millrace.streaming.consumers import CONSUMERS
from millrace.streaming.dimensions import merge_user_stream
from millrace.streaming.ingest import ingest_events
from millrace.streaming.ledger import LEDGER_ENTRY_SCHEMA, ingest_with_ledger
from millrace.streaming.runtime import await_all
from millrace.warehouse import CORE_TABLES, Warehouse


@dataclass(frozen=True)
class Job:
    """A job definition. ``run`` takes the warehouse (or session, if none is needed) and options."""

    purpose: str
    run: Callable[[Any, JobOptions], Any]
    needs_warehouse: bool = True


def run_job(
    spark: SparkSession, job_type: str, table_name: str, options: JobOptions
) -> Any:
    """Run a job to completion and return its outcome; an unknown job raises ``InvalidJobError``."""
    job = find_job(job_type, table_name)
    if not job.needs_warehouse:
        return job.run(spark, options)
    return job.run(
        Warehouse(spark, options.required("warehouse"), options.added_fields), options
    )


def find_job(job_type: str, table_name: str) -> Job:
    if (job_type, table_name) not in JOBS:
        choices = ", ".join(" ".join(key) for key in JOBS)
        raise InvalidJobError(
            f"there is no job '{job_type} {table_name}'; choose from: {choices}"
        )
    return JOBS[job_type, table_name]


def _load_users(warehouse: Warehouse, options: JobOptions) -> LoadOutcome:
    return load_users(
        warehouse.users,
        options.input_of("user"),
        purge_country=options.purge_country,
        require_key=options.require_key,
        archive_folder=options.archive_of("user"),
    )


def _load_countries(warehouse: Warehouse, options: JobOptions) -> LoadOutcome:
    input_folder = options.input_of("countries")
    archive_folder = options.archive_of("countries")
    return load_countries(
        warehouse.countries, input_folder, archive_folder=archive_folder
    )


def _load_country_drops(
    warehouse: Warehouse, options: JobOptions
) -> dict[str, LoadOutcome]:
    return load_country_drops(
        warehouse.countries,
        options.input_of("countries"),
        archive_folder=f"{options.required('archive')}/countries",
        refused_folder=f"{options.required('refused')}/countries",
    )


def _preview_users(spark: SparkSession, options: JobOptions) -> DataFrame:
    return preview_json(read_lines(spark, options.input_of("user"), USER_FEED.suffix))


def _preview_countries(spark: SparkSession, options: JobOptions) -> DataFrame:
    return preview_csv(
        read_lines(spark, options.input_of("countries"), COUNTRY_FEED.suffix)
    )


def _quarantine(warehouse: Warehouse, options: JobOptions) -> int:
    folders = map(options.input_of, ("user", "countries"))
    lines = (read_lines(warehouse.spark, folder) for folder in folders)
    return quarantine_lines(warehouse, *lines).read().count()


def _stream_users(warehouse: Warehouse, options: JobOptions) -> None:
    lines = stream_user_files(warehouse.spark, options.input_of("user"))
    await_all(
        merge_user_stream(lines, warehouse.users, options.stream_run(warehouse, "user"))
    )


def _run_consumer(name: str, warehouse: Warehouse, options: JobOptions) -> None:
    run = options.stream_run(warehouse, name, CONSUMERS[name].is_paced)
    await_all(
        CONSUMERS[name].start(options.message_stream(warehouse.spark), warehouse, run)
    )


def _stream_events(warehouse: Warehouse, options: JobOptions) -> None:
    messages = options.message_stream(warehouse.spark)
    run = options.stream_run(warehouse, "events")
    store = warehouse.events
    if options.monitor:
        monitor = AppendTable(warehouse.spark, options.monitor, store.schema, ["date"])
        ledger = warehouse.append_table("batch_ledger", LEDGER_ENTRY_SCHEMA)
        await_all(
            ingest_with_ledger(messages, store, monitor, ledger, run, options.writers)
        )
    else:
        await_all(ingest_events(messages, store, run, options.writers))


def _redrive(warehouse: Warehouse, _: JobOptions) -> int:
    store, dead_letters = CONSUMERS["valid_events"].targets(warehouse)
    return redrive(
        dead_letters,
        store,
        warehouse.append_table("letter_outcomes", REDRIVE_OUTCOME_SCHEMA),
    )


def _roll_up(warehouse: Warehouse, options: JobOptions) -> list[str]:
    return roll_up_expired(warehouse, options.required("day"), options.retention_days)


def _republish(warehouse: Warehouse, options: JobOptions) -> None:
    events = warehouse.events.read()
    destination = options.required("output")
    if options.kafka_servers:
        republish.republish_to_kafka(events, options.kafka_servers, destination)
    else:
        republish.republish_to_folder(events, destination)


def _consolidate(
    name: str, count: str, warehouse: Warehouse, _: JobOptions
) -> list[str | None]:
    return upkeep.merge_partial_counts(CONSUMERS[name].targets(warehouse)[-1], count)


def _write_report(warehouse: Warehouse, options: JobOptions) -> report.ReportOutcome:
    return report.write_report(warehouse, options.required("day"), options.run_no)


def _write_daily_report(
    warehouse: Warehouse, options: JobOptions
) -> report.ReportOutcome:
    return report.refresh_report_dates(
        warehouse, [options.required("day")], options.run_no
    )


def _refresh_report(warehouse: Warehouse, options: JobOptions) -> report.ReportOutcome:
    return report.refresh_stale_dates(warehouse, options.run_no)


def _backfill_report(warehouse: Warehouse, options: JobOptions) -> report.ReportOutcome:
    return report.backfill_report(warehouse, options.run_no)


def _backfill_events(warehouse: Warehouse, options: JobOptions) -> int:
    return upkeep.backfill_events(
        warehouse.events, options.retained_messages(warehouse.spark)
    )


def _compact_events(warehouse: Warehouse, _: JobOptions) -> list[str | None]:
    return upkeep.compact(warehouse.events)


def _deduplicate_events(warehouse: Warehouse, _: JobOptions) -> None:
    upkeep.deduplicate_stored_events(warehouse.events)


def _repair_users(warehouse: Warehouse, _: JobOptions) -> None:
    repair_user_keys(warehouse.users)


def _purge_users(warehouse: Warehouse, options: JobOptions) -> PurgeOutcome:
    return purge_country(warehouse, options.required("purge_country"))


def _export(warehouse: Warehouse, options: JobOptions) -> None:
    input_folder = options.required("input")
    output_folder = options.required("output")
    write_export(
        warehouse,
        input_folder,
        options.retained_messages(warehouse.spark),
        output_folder,
    )


def _adopt_table(name: str, warehouse: Warehouse, options: JobOptions) -> None:
    warehouse.core[name].adopt(options.required("input"))


def _count(name: str, warehouse: Warehouse, _: JobOptions) -> int:
    return warehouse.core[name].read().count()


_GENERIC_TABLE_JOBS = {
    "adopt": (
        "Start the table from the Parquet data at --input, without a copy.",
        _adopt_table,
    ),
    "count": ("Count the table's rows.", _count),
}

JOBS = {
    ("batch", "user"): Job(
        "Merge the dropped user files into their table.", _load_users
    ),
    ("batch", "countries"): Job(
        "Merge the dropped country files into theirs.", _load_countries
    ),
    ("intake", "countries"): Job(
        "Merge each country drop on its own.", _load_country_drops
    ),
    ("preview", "user"): Job(
        "Show the start of each user file.", _preview_users, False
    ),
    ("preview", "countries"): Job(
        "Show the start of each CSV file.", _preview_countries, False
    ),
    ("quarantine", "drops"): Job(
        "Store and count the pending corrupt lines.", _quarantine
    ),
    ("streaming", "user"): Job("Merge user files as they land.", _stream_users),
    **{
        ("streaming", name): Job(consumer.purpose, partial(_run_consumer, name))
        for name, consumer in CONSUMERS.items()
    },
    ("streaming", "events"): Job(CONSUMERS["events"].purpose, _stream_events),
    ("redrive", "valid_events"): Job("Repair and store dead letters.", _redrive),
    **{
        ("compact", name): Job(
            "Add up the batches' counts.", partial(_consolidate, name, column)
        )
        for name, column in (
            ("activity", "event_count"),
            ("window_counts", "event_rows"),
        )
    },
    ("report", "activity"): Job(
        "Report on all dates, with countries on --day.", _write_report
    ),
    ("daily", "activity"): Job(
        "Replace only --day of the report.", _write_daily_report
    ),
    ("refresh", "activity"): Job(
        "Redo the days that are out of date.", _refresh_report
    ),
    ("backfill", "activity"): Job(
        "Report with countries on every day.", _backfill_report
    ),
    ("backfill", "events"): Job(
        "Add the topic's events that the store lacks.", _backfill_events
    ),
    ("compact", "events"): Job("Merge the event store's small files.", _compact_events),
    ("dedup", "events"): Job(
        "Remove repeated event ids from the store.", _deduplicate_events
    ),
    ("rollup", "events"): Job(
        "Replace the events past retention by daily counts.", _roll_up
    ),
    ("republish", "events"): Job(
        "Send the stored events to --output as messages.", _republish
    ),
    ("dedup", "user"): Job("Leave one row per user in the user table.", _repair_users),
    ("purge", "user"): Job(
        "Delete the users of --purge-country and their events.", _purge_users
    ),
    ("export", "warehouse"): Job(
        "Write the tables and pending inputs to --output.", _export
    ),
    **{
        (job_type, name): Job(purpose, partial(run, name))
        for job_type, (purpose, run) in _GENERIC_TABLE_JOBS.items()
        for name in CORE_TABLES
    },
}
