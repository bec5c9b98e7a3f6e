"""Plans that read the drop folders and load the dimension tables."""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.analytics.history import HISTORY_SCHEMA, user_versions, validity_periods
from millrace.functions.records import flatten_device, good_records
from millrace.jobs.countries import load_country_drops
from millrace.jobs.dispatch import run_job
from millrace.jobs.options import JobOptions
from millrace.jobs.outcome import LoadOutcome, LoadStatus
from millrace.jobs.users import (
    delete_users,
    in_country,
    load_users,
    prepare_user_load,
    repair_user_keys,
)
from millrace.operators.frames import create_small_df
from millrace.operators.merge import diff_rows
from millrace.plans.defaults import DEFAULT_PURGE_COUNTRY
from millrace.sources.drops import read_country_files, read_user_files
from millrace.sources.export import Export, create_empty_warehouse, restore_files
from millrace.sources.files import FileSystemClient
from millrace.sources.scratch import new_scratch_path


def user_json_read(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the user JSON records that match the declared schema, leaving their values unchanged."""
    batch = read_user_files(spark, Export(spark, export_dir).restore_user_drops())
    return flatten_device(good_records(batch.records))


def countries_csv_read(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the country CSV records that have exactly two fields, along with their drop dates."""
    batch = read_country_files(spark, Export(spark, export_dir).restore_country_drops())
    return good_records(batch.records)


def user_dimension_load(
    spark: SparkSession,
    export_dir: str,
    purge_country: str | None = DEFAULT_PURGE_COUNTRY,
) -> DataFrame:
    """Purge ``purge_country`` if set, upsert all drops in one load and return the user table."""
    export = Export(spark, export_dir)
    users = export.restore_users()
    load_users(users, export.restore_user_drops(), purge_country=purge_country)
    return flatten_device(users.read())


def user_first_load(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build a new user table from the drops, deduplicating by user ID and excluding null IDs."""
    users = create_empty_warehouse(spark).users
    load_users(users, Export(spark, export_dir).restore_user_drops(), require_key=True)
    return flatten_device(users.read())


def user_daily_loads_archived(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load and archive each daily drop through a shared inbox, then return the user table."""
    export = Export(spark, export_dir)
    fs = FileSystemClient(spark)
    users = export.restore_users()
    drops = export.restore_user_drops()
    inbox = new_scratch_path(spark, "inbox")
    archive = new_scratch_path(spark, "archive")
    for day in fs.names(drops):
        fs.move(f"{drops}/{day}", f"{inbox}/{day}")
        load_users(users, inbox, archive_folder=archive)
    return flatten_device(users.read())


def user_load_restart(spark: SparkSession, export_dir: str) -> DataFrame:
    """Simulate a load interrupted before commit, followed by a retry and a redundant rerun.

    Returns each stage's committed insert and update counts and the row count visible to readers.
    """
    export = Export(spark, export_dir)
    users = export.restore_users()
    drops = export.restore_user_drops()

    def summarize_stage(stage: str, outcome: LoadOutcome) -> DataFrame:
        return users.read().select(
            F.lit(stage).alias("stage"),
            F.lit(outcome.inserted_rows).cast("long").alias("inserted_rows"),
            F.lit(outcome.updated_rows).cast("long").alias("updated_rows"),
            F.count("*").alias("row_count"),
        )

    prepare_user_load(users, read_user_files(spark, drops).records)
    interrupted = summarize_stage("interrupted", LoadOutcome(LoadStatus.SKIPPED))
    resumed = summarize_stage("resumed", load_users(users, drops))
    repeated = summarize_stage("repeated", load_users(users, drops))
    return interrupted.union(resumed).union(repeated)


def user_delete_by_country(
    spark: SparkSession, export_dir: str, country_code: str = DEFAULT_PURGE_COUNTRY
) -> DataFrame:
    """Delete the rows that exactly match ``country_code`` and return the user table."""
    users = Export(spark, export_dir).restore_users()
    delete_users(users, in_country(country_code))
    return flatten_device(users.read())


def user_key_repair(spark: SparkSession, export_dir: str) -> DataFrame:
    """Deduplicate the user table, keeping the latest row per user ID and dropping null IDs."""
    users = Export(spark, export_dir).restore_users()
    repair_user_keys(users)
    return flatten_device(users.read())


def user_table_version_diff(
    spark: SparkSession,
    export_dir: str,
    purge_country: str | None = DEFAULT_PURGE_COUNTRY,
) -> DataFrame:
    """Diff the user table versions before and after a load to get the added and removed rows."""
    export = Export(spark, export_dir)
    users = export.restore_users()
    previous_version = users.current()
    load_users(users, export.restore_user_drops(), purge_country=purge_country)
    return diff_rows(
        flatten_device(users.read(previous_version)), flatten_device(users.read())
    )


def user_version_history(spark: SparkSession, export_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 history of each user's country and device."""
    export = Export(spark, export_dir)
    history = create_empty_warehouse(spark).table("user_history", HISTORY_SCHEMA)
    history.replace(
        validity_periods(user_versions(export.users(), export.user_records()))
    )
    return history.read()


def countries_dimension_load(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load each country drop in date order, rejecting ambiguous drops, and return the table."""
    export = Export(spark, export_dir)
    countries = export.restore_warehouse("countries").countries
    load_country_drops(countries, export.restore_country_drops())
    return countries.read()


def countries_inbox_intake(spark: SparkSession, export_dir: str) -> DataFrame:
    """Run the intake job after each country drop and report outcomes and file counts by folder."""
    export = Export(spark, export_dir)
    fs = FileSystemClient(spark)
    warehouse = export.restore_warehouse("countries")
    root = new_scratch_path(spark, "intake")
    drops, inbox, archive, rejected = (
        f"{root}/{n}" for n in ("drops", "in", "done", "refused")
    )
    restore_files(export.country_lines(), drops, lines_per_file=None)
    options = JobOptions(warehouse.root, input=inbox, archive=archive, refused=rejected)
    results = []
    for day in fs.names(drops):
        fs.move(f"{drops}/{day}", f"{inbox}/countries/{day}")
        load = run_job(spark, "intake", "countries", options)[day]
        row_count = warehouse.countries.read().count()
        results.append(
            (day, load.status.value, load.inserted_rows, load.updated_rows, row_count)
        )
    file_counts = [
        Counter(f.split("/")[-2] for f in fs.walk(p))
        for p in (archive, rejected, inbox)
    ]
    return create_small_df(
        spark,
        [
            (date.fromisoformat(day), *rest, *(c[day] for c in file_counts))
            for day, *rest in results
        ],
        "drop_date date, status string, inserted_rows long, renamed_rows long, table_rows long, "
        "archived_files long, refused_files long, inbox_files long",
    )
