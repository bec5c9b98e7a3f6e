"""Write the activity report: event counts per user, country and day, partitioned by date.

Every row includes the ``run_no`` passed to its writer, so readers can tell which run last wrote
a date partition.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from millrace.analytics.activity import (
    build_activity_report,
    join_countries,
    count_daily_events,
)
from millrace.functions.events import Day, collect_dates, distinct_dates
from millrace.operators.frames import Metrics, partition_by_date
from millrace.operators.merge import diff_rows
from millrace.sources.scratch import staged
from millrace.sources.tables import Table
from millrace.warehouse import Warehouse

log = logging.getLogger(__name__)

_CHECKSUM_SCHEMA = StructType().add("date", DateType()).add("checksum", StringType())


@dataclass(frozen=True)
class ReportOutcome:
    """Row counts for a report run: event rows after the dimension joins, and report rows written."""

    joined_rows: int
    output_rows: int

    def __str__(self) -> str:
        return f"{self.joined_rows} joined rows, {self.output_rows} report rows"


def write_report(
    warehouse: Warehouse, report_date: date, run_no: int = 1
) -> ReportOutcome:
    """Rebuild the report from all stored events, joining countries for ``report_date`` only."""
    activity = build_activity_report(
        warehouse.events.read(),
        warehouse.users.read(),
        warehouse.countries.read(),
        report_date,
    )
    return _overwrite_report(warehouse.activity, activity, run_no)


def backfill_report(warehouse: Warehouse, run_no: int = 1) -> ReportOutcome:
    """Rebuild the report from all events with a non-null date, joining countries for every date."""
    counts = count_daily_events(warehouse.events.read().dropna(subset="date"))
    return _overwrite_report(
        warehouse.activity, enrich_with_countries(warehouse, counts), run_no
    )


def refresh_report_dates(
    warehouse: Warehouse, dates: Collection[Day], run_no: int = 1
) -> ReportOutcome:
    """Recompute the report for ``dates`` from stored events and overwrite only those partitions."""
    counts = count_daily_events(warehouse.events.read_dates(dates))
    return overwrite_report_dates(
        warehouse.activity, enrich_with_countries(warehouse, counts), dates, run_no
    )


def refresh_late_dates(
    warehouse: Warehouse, late_events: DataFrame, run_no: int
) -> ReportOutcome:
    """Recompute each date with late-arriving events, counting both its stored and late events.

    Use this for events that are not in the store; ``refresh_stale_dates`` detects those that are.
    """
    late_events = late_events.dropna(subset="date")
    dates = late_events.agg(distinct_dates()).first()[0]
    counts = count_daily_events(
        warehouse.events.read_dates(dates).unionByName(late_events)
    )
    return overwrite_report_dates(
        warehouse.activity, enrich_with_countries(warehouse, counts), dates, run_no
    )


def refresh_stale_dates(warehouse: Warehouse, run_no: int = 1) -> ReportOutcome:
    """Incrementally refresh the report to match a full backfill, recomputing only stale dates.

    A date is stale if its events, the dimensions or its report rows have changed since this job
    last wrote it. Checksums detect this without shuffling the rows. Input checksums are computed
    before the report is written and published afterwards, so neither a failure nor events that
    arrive mid-run can cause a stale date to be missed.
    """
    checksum_table = warehouse.table("report_checksums", _CHECKSUM_SCHEMA)
    report = warehouse.activity
    with staged(_compute_input_checksums(warehouse), "checksums") as inputs:
        stale_dates = collect_dates(
            diff_rows(
                checksum_table.read(), inputs.union(_compute_report_checksums(report))
            )
        )
        if not stale_dates:
            return ReportOutcome(0, 0)
        counts = count_daily_events(
            warehouse.events.read_dates([day for day in stale_dates if day])
        )
        outcome = overwrite_report_dates(
            report, enrich_with_countries(warehouse, counts), stale_dates, run_no
        )
        checksum_table.replace(inputs.union(_compute_report_checksums(report)))
    return outcome


def enrich_with_countries(warehouse: Warehouse, counts: DataFrame) -> DataFrame:
    """Join daily counts to the current user and country dimensions to produce report rows."""
    return join_countries(counts, warehouse.users.read(), warehouse.countries.read())


def overwrite_report_dates(
    report: Table, activity: DataFrame, dates: Collection[Day | None], run_no: int
) -> ReportOutcome:
    """Overwrite the partitions for ``dates`` with ``activity``, which must hold all their rows."""
    metrics = {**_row_count_metrics(), "dates": distinct_dates()}
    metric_values = report.replace_partitions(
        _with_run_number(activity, run_no), metrics
    )
    # A partition overwrite skips dates with no output rows, so delete those partitions explicitly.
    empty_dates = {day and str(day) for day in dates} - set(metric_values["dates"])
    if empty_dates and not report.read_dates(empty_dates).isEmpty():
        report.swap_dates(empty_dates, lambda df: df.limit(0), "report")
    return _build_report_outcome(report, metric_values)


def _compute_input_checksums(warehouse: Warehouse) -> DataFrame:
    users_hash = (
        warehouse.users.read().agg(_checksum("user_id", "country_code")).first()[0]
    )
    countries_hash = (
        warehouse.countries.read()
        .agg(_checksum("country_code", "country_name"))
        .first()[0]
    )
    events_hash = _checksum("user_id", F.isnull("event_id"))
    checksum = F.concat_ws(
        "/", events_hash, F.lit(users_hash), F.lit(countries_hash)
    ).alias("checksum")
    return warehouse.events.read().dropna(subset="date").groupBy("date").agg(checksum)


def _compute_report_checksums(report: Table) -> DataFrame:
    return (
        report.read()
        .groupBy("date")
        .agg(_checksum("user_id", "country_name", "event_count"))
    )


def _checksum(*columns: Column | str) -> Column:
    """Sum row hashes into a checksum that ignores row order but is sensitive to null positions."""
    hashes = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(28)")
    return F.zeroifnull(F.sum(hashes)).cast("string")


def _overwrite_report(report: Table, activity: DataFrame, run_no: int) -> ReportOutcome:
    return _build_report_outcome(
        report, report.replace(_with_run_number(activity, run_no), _row_count_metrics())
    )


def _with_run_number(activity: DataFrame, run_no: int) -> DataFrame:
    return partition_by_date(activity).withColumn("run_no", F.lit(run_no))


def _row_count_metrics() -> Metrics:
    return {"joined_rows": F.sum("joined_rows"), "output_rows": F.count("*")}


def _build_report_outcome(
    report: Table, metric_values: Mapping[str, Any]
) -> ReportOutcome:
    outcome = ReportOutcome(
        metric_values["joined_rows"] or 0, metric_values["output_rows"]
    )
    log.info("Wrote %s: %s", report.path, outcome)
    return outcome
