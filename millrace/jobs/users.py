"""Upsert user files from a landing folder into the user table, keeping each user's latest record."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace import schemas
from millrace.functions.records import fill_null_country
from millrace.jobs.outcome import LoadOutcome, LoadStatus
from millrace.operators.frames import observe_metrics
from millrace.operators.latest import greatest_per_key
from millrace.operators.merge import INSERT, UPDATE, count_action, delete_where, upsert
from millrace.operators.users import VERSION_ORDER, is_newer, one_row_per_user
from millrace.sources.drops import USER_FEED, read_user_files
from millrace.sources.scratch import staged
from millrace.sources.tables import StagedVersion, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparedLoad:
    """A staged, unpublished merge and the outcome it will have once published."""

    draft: StagedVersion
    outcome: LoadOutcome


def load_users(
    table: Table,
    input_folder: str,
    *,
    purge_country: str | None = None,
    require_key: bool = False,
    archive_folder: str | None = None,
) -> LoadOutcome:
    """Merge a folder's ``.json`` files into the user table, creating it if it does not exist.

    ``purge_country`` deletes that country's existing rows first, even if there are no input files.
    ``require_key`` rejects records with a null user id, which would otherwise be reinserted on
    every load. If ``archive_folder`` is set, the loaded files are moved there once the merge is
    published, into a subfolder named after the table version that contains them.
    """
    batch = read_user_files(table.spark, input_folder)
    if not batch.files:
        log.warning(
            "Skipping the load: %s has no %s file", input_folder, USER_FEED.suffix
        )
        if purge_country is not None:
            delete_users(table, in_country(purge_country))
        return LoadOutcome(LoadStatus.SKIPPED, hidden_files=len(batch.hidden))

    load = prepare_user_load(table, batch.records, purge_country, require_key)
    table.publish(load.draft)
    outcome = replace(load.outcome, hidden_files=len(batch.hidden))
    log.info("%d user files for %s were %s", len(batch.files), table.path, outcome)
    if archive_folder:
        batch.archive(f"{archive_folder}/version-{table.current().number:08d}")
    return outcome


def prepare_user_load(
    table: Table,
    parsed: DataFrame,
    purge_country: str | None = None,
    require_key: bool = False,
) -> PreparedLoad:
    """Stage a table version with the purge and merge applied, without publishing it.

    The files are parsed once: lines are counted in the pass that finds each user's latest record.
    """
    records = fill_null_country(parsed).select("defect", *schemas.USER.names)
    latest = greatest_per_key(
        records, ["defect", "user_id"], VERSION_ORDER, lines=F.count("*")
    )
    is_valid = F.isnull("defect")
    is_rejected = is_valid & F.isnull("user_id") & F.lit(require_key)
    latest, get_line_counts = observe_metrics(
        latest,
        {
            "raw_records": _count_lines_where(F.lit(True)),
            "good_records": _count_lines_where(is_valid),
            "rejected_records": _count_lines_where(is_rejected),
        },
    )
    accepted = latest.filter(is_valid & ~is_rejected).select(*schemas.USER.names)

    is_purged = F.lit(False) if purge_country is None else in_country(purge_country)
    with staged(accepted, "incoming-users") as incoming:
        staged_version = table.draft(
            lambda existing: upsert(
                delete_where(existing, is_purged), incoming, "user_id", is_newer
            ),
            {
                "inserted_rows": count_action(INSERT),
                "updated_rows": count_action(UPDATE),
            },
        )
    return PreparedLoad(
        staged_version,
        LoadOutcome(LoadStatus.LOADED, **get_line_counts(), **staged_version.measured),
    )


def delete_users(table: Table, condition: Column) -> None:
    """Delete the rows for which ``condition`` is true."""
    table.rewrite(lambda existing: delete_where(existing, condition))


def repair_user_keys(table: Table) -> None:
    """Deduplicate the table to one row per user, so join fan-out does not inflate report counts."""
    table.rewrite(one_row_per_user)


def in_country(country_code: str) -> Column:
    return F.col("country_code") == country_code


def _count_lines_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("lines"))), F.lit(0))
