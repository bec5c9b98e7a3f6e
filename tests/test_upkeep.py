"""Tests that maintenance jobs are idempotent, safe to interrupt and leave unrelated data intact."""

import math
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from millrace import schemas
from millrace.audits.store import summarize_file_layout
from millrace.jobs import upkeep
from millrace.jobs.purge import PurgeOutcome, purge_country
from millrace.jobs.redrive import REDRIVE_OUTCOME_SCHEMA, redrive
from millrace.jobs.republish import republish_to_folder
from millrace.jobs.retention import read_summary, roll_up_expired
from millrace.plans import upkeep_sql
from millrace.sources.export import Export
from millrace.streaming.ingest import DEAD_LETTER_SCHEMA, messages_to_events
from millrace.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    list_data_files,
    event,
    create_df,
    payload,
    collect_rows,
    stopping_after,
)


def test_backfill_is_idempotent(spark, awkward_export):
    export = Export(spark, awkward_export)
    events_table = export.restore_warehouse(events_by_date=True).events
    files_before = list_data_files(events_table)
    assert upkeep.backfill_events(events_table, export.messages()) > 0
    assert upkeep.backfill_events(events_table, export.messages()) == 0
    assert files_before < list_data_files(events_table)
    assert_matches_sql(
        events_table.read(), awkward_export, upkeep_sql.EVENTS_BACKFILL_MERGE
    )


def test_deduplication_is_idempotent(spark, awkward_export):
    events_table = Export(spark, awkward_export).restore_warehouse().events
    for _ in range(2):
        upkeep.deduplicate_stored_events(events_table)
    assert_matches_sql(
        events_table.read(), awkward_export, upkeep_sql.EVENTS_DEDUP_REWRITE
    )


def test_compaction_bounds_file_size_and_count(spark, warehouse, as_if_large):
    events = [event(str(n), "ann", "view", at()) for n in range(350)]
    events += [event("copy", "ann", "view", None)] * 201 + [
        event("", "", "", at(days=1))
    ] * 100
    warehouse.events.replace(
        create_df(spark, events, schemas.EVENT), maxRecordsPerFile=20
    )
    upkeep.compact(warehouse.events, rows_per_file=100)

    assert_rows_equal(warehouse.events.read(), events)
    files = list_data_files(warehouse.events)
    assert max(pq.read_metadata(file).num_rows for file in files) <= 100
    layout = collect_rows(summarize_file_layout(warehouse.events.read()))
    assert sum(file_count for *_, file_count in layout) == len(files)
    assert {day: row_count for day, row_count, *_ in layout} == Counter(
        row[-1] for row in events
    )
    for _, row_count, _, file_count in layout:
        assert (
            math.ceil(row_count / 100) <= file_count <= 2 * math.ceil(row_count / 100)
        )


def test_purge_interrupted_between_tables_completes_on_rerun(
    spark, warehouse, as_if_large, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    user_countries = [
        ("ann", "IN"),
        ("ann", "DE"),
        (None, "IN"),
        ("bo", "in"),
        (None, None),
    ]
    users = [
        (user_id, at(), country_code, None) for user_id, country_code in user_countries
    ]
    events = [event("e", "ann", "view", ts) for ts in (at(), at(days=1), None)]
    events += [
        event("e", user_id, "view", at()) for user_id in ("bo", "stranger", None)
    ]
    warehouse.users.replace(create_df(spark, users, schemas.USER))
    warehouse.events.replace(create_df(spark, events, schemas.EVENT))

    monkeypatch.setattr(warehouse.users, "publish", raise_connection_error)
    with pytest.raises(ConnectionError):
        purge_country(warehouse, "IN")
    purge_country(Warehouse(spark, warehouse.root), "IN")

    assert_rows_equal(warehouse.users.read(), users[3:])
    assert_rows_equal(warehouse.events.read(), events[3:])


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    spark, warehouse
):
    events = [
        event("e", "ann", "view", ts) for ts in (at(), at(), None, None, at(days=1))
    ]
    warehouse.events.replace(
        create_df(spark, events, schemas.EVENT), maxRecordsPerFile=1
    )
    files_before = list_data_files(warehouse.events)
    assert set(upkeep.compact(warehouse.events)) == {str(at().date()), None}
    files_after = list_data_files(warehouse.events)
    assert (len(files_after), len(files_before & files_after)) == (3, 1)
    assert upkeep.compact(warehouse.events) == []
    assert list_data_files(warehouse.events) == files_after


@pytest.mark.parametrize("moves", range(6))
def test_interrupted_compaction_loses_no_data(spark, warehouse, moves):
    events = [event("e", "ann", "view", ts) for ts in (at(), None)] * 2
    warehouse.events.replace(
        create_df(spark, events, schemas.EVENT), maxRecordsPerFile=1
    )
    with stopping_after(moves):
        upkeep.compact(warehouse.events)
    assert_rows_equal(warehouse.events.read(), events)
    assert_rows_equal(warehouse.events.read_dates([None]), events[1::2])
    upkeep.compact(Warehouse(spark, warehouse.root).events)
    assert_rows_equal(warehouse.events.read(), events)
    assert len(list_data_files(warehouse.events)) == 2


def test_purge_rewrites_only_affected_partitions_and_reports_leftover_dirs(
    spark, warehouse
):
    users = [("ann", at(), "IN", None), ("bo", at(), "DE", None)]
    events = [
        event("e", user_id, "view", at(days=day))
        for user_id, day in [("ann", 0), ("bo", 1)]
    ] * 2
    warehouse.users.replace(create_df(spark, users, schemas.USER))
    warehouse.events.replace(
        create_df(spark, events, schemas.EVENT), maxRecordsPerFile=1
    )
    upkeep.compact(warehouse.events)
    files_before = list_data_files(warehouse.events)

    outcome = purge_country(warehouse, "IN")

    files = set(Path(warehouse.root).rglob("*.parquet"))
    leftover_dirs = {
        f.parent
        for f in files
        if "ann" in pq.ParquetFile(f).read()["user_id"].to_pylist()
    }
    assert {
        Path(urlparse(folder).path) for folder in outcome.leftover_folders
    } == leftover_dirs
    assert outcome.rewritten_dates == [str(at().date())]
    assert list_data_files(warehouse.events) < files_before
    assert purge_country(warehouse, "IN") == PurgeOutcome([], outcome.leftover_folders)
    assert set(Path(warehouse.root).rglob("*.parquet")) == files


@pytest.mark.parametrize("moves", [1, 2, 3])
def test_interrupted_rollup_includes_late_events_without_double_counting(
    spark, warehouse, moves
):
    expired_event = event(None, "ann", "view", at(days=-2))
    retained_events = [
        event("e", "ann", "view", ts) for ts in (at(days=-1), at(days=9), None)
    ]
    warehouse.events.replace(
        create_df(spark, [expired_event, *retained_events], schemas.EVENT)
    )
    files_before = list_data_files(warehouse.events)
    with stopping_after(moves):
        roll_up_expired(warehouse, at().date(), retention_days=2)
    for load_id in ("late", "later"):
        warehouse.events.append(
            create_df(spark, [("e", *expired_event[1:])], schemas.EVENT), load_id
        )
        roll_up_expired(warehouse, at().date(), retention_days=2)
    assert roll_up_expired(warehouse, at().date(), retention_days=2) == []
    assert_rows_equal(
        read_summary(warehouse), [(expired_event[-1], "ann", "view", 3, 2)]
    )
    assert_rows_equal(warehouse.events.read(), retained_events)
    assert list_data_files(warehouse.events) < files_before


@pytest.mark.parametrize("moves", [1, 3])
def test_interrupted_redrive_writes_recovered_events_exactly_once(
    spark, warehouse, moves
):
    # The invalid messages are synthetic.
    values = [
        payload("a", "", " VIEW ", None),
        payload("b", "ann", "view\t", at()),
        b"\xff",
    ]
    rows = [(0, offset, at(), value, "reason") for offset, value in enumerate(values)]
    dead_letter_table = warehouse.append_table("dead_letters", DEAD_LETTER_SCHEMA)
    dead_letter_table.append(create_df(spark, rows, DEAD_LETTER_SCHEMA), "letters")
    outcomes_table = warehouse.append_table("letter_outcomes", REDRIVE_OUTCOME_SCHEMA)
    with stopping_after(moves):
        redrive(dead_letter_table, warehouse.events, outcomes_table)
    redrive(dead_letter_table, warehouse.events, outcomes_table)
    assert redrive(dead_letter_table, warehouse.events, outcomes_table) == 0
    assert_rows_equal(warehouse.events.read(), [event("a", "", "view", at())])
    expected = [("recovered", None), ("dead", values[1]), ("dead", values[2])]
    assert_rows_equal(outcomes_table.read().select("outcome", "value"), expected)


def test_republished_messages_round_trip_to_original_events(
    spark, awkward_export, tmp_path
):
    edge_case_df = create_df(
        spark, [event('"\\\n', "😀", None, at(-1e-6, days=-25_000))], schemas.EVENT
    )
    events_df = Export(spark, awkward_export).events().union(edge_case_df)
    republish_to_folder(events_df, str(tmp_path / "topic"))
    messages_df = spark.read.parquet(str(tmp_path / "topic"))
    assert_rows_equal(
        messages_to_events(messages_df).drop("date"),
        collect_rows(events_df.drop("date")),
    )
