"""Tests for the activity report and which partitions each type of run may overwrite."""

import pytest

from millrace import schemas
from millrace.analytics.adhoc import ACTIVITY_ROLLUP_SQL, run_sql
from millrace.audits.store import reconcile_report
from millrace.jobs.report import (
    ReportOutcome,
    backfill_report,
    refresh_late_dates,
    refresh_stale_dates,
    refresh_report_dates,
    write_report,
)
from tests.support import (
    assert_rows_equal,
    at,
    list_data_files,
    event,
    create_df,
    collect_rows,
)

TODAY, YESTERDAY = at().date(), at(days=-1).date()


@pytest.fixture
def stocked(spark, warehouse):
    users = [("ann", "AA"), ("bo", "??"), ("twin", "BB"), ("twin", "BB"), (None, "AA")]
    countries = [("AA", "Aye"), ("BB", "Bee"), ("BB", "Bee"), (None, "Keyless")]
    events = [
        event("e", user_id, "view", at())
        for user_id in ("ann", "bo", "twin", "new", None)
    ]
    events += [event(None, "ann", "view", at(days=-1)), event("e", "ann", "view", None)]
    warehouse.users.replace(
        create_df(spark, [(u, at(), c, None) for u, c in users], schemas.USER)
    )
    warehouse.countries.replace(create_df(spark, countries, schemas.COUNTRY))
    warehouse.events.replace(create_df(spark, events, schemas.EVENT))
    return warehouse


def list_partition_files(table, day):
    return {
        file for file in list_data_files(table) if file.parent.name == f"date={day}"
    }


def test_countries_are_joined_only_for_report_date(stocked):
    for _ in range(2):
        assert write_report(stocked, TODAY) == ReportOutcome(
            joined_rows=10, output_rows=7
        )
    assert_rows_equal(
        stocked.activity.read().drop("run_no"),
        [
            ("ann", "Aye", TODAY, 1),
            ("bo", "UNKNOWN", TODAY, 1),
            ("twin", "Bee", TODAY, 4),
            ("new", None, TODAY, 1),
            (None, None, TODAY, 1),
            ("ann", None, YESTERDAY, 0),
            ("ann", None, None, 1),
        ],
    )


def test_daily_runs_match_backfill_and_preserve_other_partitions(stocked):
    refresh_report_dates(stocked, [YESTERDAY])
    yesterday_files = list_partition_files(stocked.activity, YESTERDAY)
    for _ in range(2):
        refresh_report_dates(stocked, [TODAY])
    assert list_partition_files(stocked.activity, YESTERDAY) == yesterday_files
    incremental_rows = collect_rows(stocked.activity.read())
    backfill_report(stocked)
    assert_rows_equal(stocked.activity.read(), incremental_rows)


def test_read_dates_scans_only_requested_partition(stocked):
    assert all(
        f"date={TODAY}" in file
        for file in stocked.events.read_dates([TODAY]).inputFiles()
    )


def test_late_events_refresh_only_affected_partitions(spark, stocked):
    backfill_report(stocked)
    today_files = list_partition_files(stocked.activity, TODAY)
    late_events = [
        event("late", "ann", "view", at(days=-1)),
        event("undated", "ann", "view", None),
    ]
    refresh_late_dates(stocked, create_df(spark, late_events, schemas.EVENT), run_no=2)
    assert list_partition_files(stocked.activity, TODAY) == today_files
    assert_rows_equal(
        stocked.activity.read().filter("run_no = 2"), [("ann", "Aye", YESTERDAY, 1, 2)]
    )


def test_refresh_recomputes_only_stale_partitions(spark, stocked):
    refresh_stale_dates(stocked, run_no=1)
    today_files = list_partition_files(stocked.activity, TODAY)
    assert refresh_stale_dates(stocked, run_no=2) == ReportOutcome(0, 0)

    late_df = create_df(
        spark, [event("late", "ann", "view", at(days=-1))], schemas.EVENT
    )
    stocked.events.append(late_df, "late")
    refresh_stale_dates(stocked, run_no=3)
    assert list_partition_files(stocked.activity, TODAY) == today_files

    stocked.events.rewrite(lambda df: df.filter(df.date == YESTERDAY))
    refresh_stale_dates(stocked, run_no=4)
    assert_rows_equal(stocked.activity.read(), [("ann", "Aye", YESTERDAY, 1, 3)])


@pytest.mark.parametrize(
    "change", ["same row count", "renamed country", "replaced report"]
)
def test_refresh_matches_backfill_after_table_changes(spark, stocked, change):
    refresh_stale_dates(stocked)
    if change == "same row count":
        stocked.events.rewrite(lambda df: df.replace("bo", "ann", "user_id"))
    elif change == "renamed country":
        stocked.countries.rewrite(lambda df: df.replace("Aye", "Renamed"))
    else:
        write_report(stocked, TODAY)
    refresh_stale_dates(stocked)
    refreshed_rows = collect_rows(stocked.activity.read())
    backfill_report(stocked)
    assert_rows_equal(stocked.activity.read(), refreshed_rows)


def test_rollup_counts_distinct_users_at_each_level(spark, stocked):
    today_rows = [
        ("ann", "view", 0),
        ("ann", None, 0),
        ("twin", "view", 0),
        (None, "view", 0),
    ]
    events = [
        event("e", *fields, at(days=day))
        for *fields, day in [*today_rows, ("bo", "view", 1)]
    ]
    stocked.events.replace(create_df(spark, events, schemas.EVENT))
    assert_rows_equal(
        run_sql(stocked, ACTIVITY_ROLLUP_SQL, end_date=TODAY),
        [
            ("detail", "Aye", "view", 1, 1),
            ("detail", "Aye", None, 1, 1),
            ("detail", "Bee", "view", 1, 1),
            ("detail", None, "view", 1, 0),
            ("country", "Aye", None, 2, 1),
            ("country", "Bee", None, 1, 1),
            ("country", None, None, 1, 0),
            ("total", None, None, 4, 2),
        ],
    )


def test_reconciliation_detects_duplicate_keys_and_unreported_events(spark, stocked):
    backfill_report(stocked)
    late_df = create_df(
        spark, [event("late", "ann", "view", at(days=-1))], schemas.EVENT
    )
    result_df = reconcile_report(
        stocked.events.read().union(late_df), stocked.activity.read()
    )
    assert_rows_equal(
        result_df, [(TODAY, 5, 8, 3), (YESTERDAY, 1, 0, -1), (None, 1, 0, -1)]
    )


def test_late_events_with_extreme_dates_are_reported(spark, stocked):
    days = ["0000-12-31", "0001-01-01", "1582-10-10", "+10000-01-01"]
    late_df = create_df(
        spark, [event(day, "ann", "view", None) for day in days], schemas.EVENT
    )
    late_df = late_df.withColumn("date", late_df.event_id.cast("date"))
    stocked.events.append(late_df, "earlier")
    refresh_late_dates(stocked, late_df, run_no=2)
    assert_rows_equal(
        stocked.activity.read().selectExpr("string(date)", "event_count"),
        [(d, 2) for d in days],
    )


def test_refresh_drops_partition_with_no_remaining_events(stocked):
    backfill_report(stocked)
    stocked.events.rewrite(lambda df: df.filter(df.date == TODAY))
    assert refresh_report_dates(stocked, [YESTERDAY]) == ReportOutcome(0, 0)
    assert_rows_equal(stocked.activity.read().select("date").distinct(), [(TODAY,)])


def test_sql_parameters_are_bound_not_interpolated(stocked):
    query = "SELECT count(*) FROM events_data WHERE date = :day AND user_id = :who"
    assert_rows_equal(run_sql(stocked, query, day=TODAY, who="ann"), [(1,)])
    # Simulated SQL injection attempt.
    assert_rows_equal(run_sql(stocked, query, day=TODAY, who="' OR ''='"), [(0,)])
