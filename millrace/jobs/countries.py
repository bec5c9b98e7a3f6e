"""Upsert incoming country files into the countries table, updating names that have changed."""

import logging
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.records import good_records
from millrace.jobs.outcome import LoadOutcome, LoadStatus
from millrace.operators.frames import observe_metrics
from millrace.operators.merge import (
    AMBIGUOUS,
    INSERT,
    UPDATE,
    count_action,
    upsert_changed,
)
from millrace.operators.sizes import single_partition_if_small
from millrace.sources.drops import COUNTRY_FEED, FileBatch, read_country_files
from millrace.sources.files import FileSystemClient
from millrace.sources.scratch import cached, staged
from millrace.sources.tables import Table

log = logging.getLogger(__name__)


def load_countries(
    table: Table, input_folder: str, *, archive_folder: str | None = None
) -> LoadOutcome:
    """Merge a folder's ``.csv`` files into the countries table, creating it if needed.

    If multiple source records would update the same target row, the entire load is refused: the
    table is unchanged and the files are left in place for manual correction. Otherwise the files
    are moved to ``archive_folder``, if given, once the merge is committed.
    """
    batch = read_country_files(table.spark, input_folder)
    outcome = _merge_countries(table, batch)
    if archive_folder and outcome.status is LoadStatus.LOADED:
        batch.archive(_get_versioned_archive_path(archive_folder, table))
    return outcome


def load_country_drops(
    table: Table,
    input_folder: str,
    *,
    archive_folder: str | None = None,
    refused_folder: str | None = None,
) -> dict[str, LoadOutcome]:
    """Load each subfolder or top-level file in name order, so dated drops load oldest first.

    A skipped or refused drop does not block later ones. Loaded files move to ``archive_folder``
    and refused files to ``refused_folder``, if given, with a new subfolder per drop to avoid name
    collisions. Files with other extensions are left in place.
    """
    outcomes = {}
    for drop_name in FileSystemClient(table.spark).names(input_folder):
        batch = read_country_files(table.spark, f"{input_folder}/{drop_name}")
        outcome = outcomes[drop_name] = _merge_countries(table, batch)
        batch = replace(batch, folder=input_folder)
        if archive_folder and outcome.status is LoadStatus.LOADED:
            batch.archive(_get_versioned_archive_path(archive_folder, table))
        if refused_folder and outcome.status is LoadStatus.REFUSED:
            batch.archive(f"{refused_folder}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}")
    return outcomes


def _merge_countries(table: Table, batch: FileBatch) -> LoadOutcome:
    """Parse the files once, and write the table only if the merge is unambiguous."""
    hidden_count = len(batch.hidden)
    if not batch.files:
        log.warning(
            "Skipping the load: %s has no %s file", batch.folder, COUNTRY_FEED.suffix
        )
        return LoadOutcome(LoadStatus.SKIPPED, hidden_files=hidden_count)

    metrics = {
        "raw_records": F.count("*"),
        "good_records": F.count_if(F.isnull("defect")),
    }
    records, get_metrics = observe_metrics(batch.records, metrics)
    with staged(records, "incoming-countries") as parsed:
        source = single_partition_if_small(good_records(parsed))

        def upsert_into(target: DataFrame) -> DataFrame:
            return upsert_changed(
                single_partition_if_small(target),
                source,
                "country_code",
                "country_name",
            )

        outcome = LoadOutcome(
            LoadStatus.REFUSED, **get_metrics(), hidden_files=hidden_count
        )
        action_counts = map(count_action, (INSERT, UPDATE, AMBIGUOUS))
        with cached(upsert_into(table.read())) as preview:
            inserted, updated, ambiguous = preview.agg(*action_counts).first()
            if ambiguous:
                message = "The files in %s would rename %d stored rows more than once, and were %s"
                log.warning(message, batch.folder, ambiguous, outcome)
                return outcome
            # Without the rebalance, every load would add another file to this small table.
            table.rewrite(lambda target: upsert_into(target).hint("rebalance"))

    change_counts = {"inserted_rows": inserted, "updated_rows": updated}
    outcome = replace(outcome, status=LoadStatus.LOADED, **change_counts)
    log.info("%d country files for %s were %s", len(batch.files), table.path, outcome)
    return outcome


def _get_versioned_archive_path(archive_folder: str, table: Table) -> str:
    return f"{archive_folder}/version-{table.current().number:08d}"
