"""Tests for dimension loads, from input files to stored tables. Malformed lines are synthetic."""

import logging
from datetime import date
from pathlib import Path

import pytest

from millrace import schemas
from millrace.functions.records import good_records
from millrace.jobs.countries import load_countries, load_country_drops
from millrace.jobs.outcome import LoadOutcome, LoadStatus
from millrace.jobs.users import load_users
from millrace.plans.loads import countries_inbox_intake
from millrace.session import session_settings
from millrace.sources.drops import (
    COUNTRY_FEED,
    read_country_files,
    read_lines,
    read_user_files,
)
from millrace.sources.export import restore_files
from millrace.sources.tables import Table
from tests.support import (
    assert_rows_equal,
    at,
    write_input_file,
    create_df,
    get_physical_plan,
)

HEADER = "country_code,country_name"


@pytest.fixture
def inbox(tmp_path) -> Path:
    return tmp_path / "in box"


@pytest.fixture
def archive(tmp_path) -> Path:
    return tmp_path / "archive"


def user(user_id, minutes=0, country_code="DE", **fields) -> dict:
    return {
        "user_id": user_id,
        "created_at": at(minutes),
        "country_code": country_code,
        **fields,
    }


def list_relative_paths(directory: Path) -> set[str]:
    return {
        str(path.relative_to(directory))
        for path in directory.rglob("*")
        if path.is_file()
    }


def test_load_reports_record_and_upsert_counts(spark, warehouse, inbox, caplog):
    stored = [("ann", at(), "FR", ("ios", 1)), ("bo", at(), "FR", None)]
    warehouse.users.replace(create_df(spark, stored, schemas.USER))
    write_input_file(
        inbox / "a.json", user("ann", 1), user("ann", 2, None), user("bo"), "{cut", ""
    )
    write_input_file(
        inbox / "deep/b.json",
        user("cy", device={"os": "ios"}),
        user(None),
        user(None, 1),
    )
    write_input_file(inbox / "c.json.tmp", user("still uploading"))

    with caplog.at_level(logging.INFO):
        outcome = load_users(warehouse.users, str(inbox), require_key=True)

    assert outcome == LoadOutcome(
        LoadStatus.LOADED, 7, 6, 2, inserted_rows=1, updated_rows=1
    )
    assert str(outcome) in caplog.text
    assert_rows_equal(
        warehouse.users.read(),
        [("ann", at(2), "UNKNOWN", None), stored[1], ("cy", at(), "DE", ("ios", None))],
    )


def test_purged_user_is_reinserted_from_older_record(spark, warehouse, inbox):
    stored = [
        ("ann", at(), "IN", None),
        ("bo", at(), "IN", None),
        ("cy", at(), None, None),
    ]
    warehouse.users.replace(create_df(spark, stored, schemas.USER))
    write_input_file(inbox / "a.json", user("ann", -99, "IN"))
    load_users(warehouse.users, str(inbox), purge_country="IN")
    assert_rows_equal(warehouse.users.read(), [("ann", at(-99), "IN", None), stored[2]])


@pytest.mark.parametrize("folder_exists", [False, True])
def test_load_without_input_files_is_skipped(warehouse, inbox, caplog, folder_exists):
    if folder_exists:
        write_input_file(inbox / "notes.txt", user("ann"))
    assert load_users(warehouse.users, str(inbox)).status is LoadStatus.SKIPPED
    assert load_countries(warehouse.countries, str(inbox)).status is LoadStatus.SKIPPED
    assert "no .json file" in caplog.text
    assert "no .csv file" in caplog.text
    assert not Path(warehouse.root).exists()


def test_file_with_only_corrupt_lines_loads_no_rows(warehouse, inbox):
    write_input_file(inbox / "a.json", "{cut", "junk")
    assert load_users(warehouse.users, str(inbox)) == LoadOutcome(
        LoadStatus.LOADED, raw_records=2
    )
    assert_rows_equal(warehouse.users.read(), [])


def test_loaded_files_are_archived_without_overwriting(warehouse, inbox, archive):
    write_input_file(inbox / "notes.txt", "for people")
    for user_id in ("ann", "bo"):
        write_input_file(inbox / "é 100%+.json", user(user_id))
        load_users(warehouse.users, str(inbox), archive_folder=str(archive))
    assert list_relative_paths(inbox) == {"notes.txt"}
    assert list_relative_paths(archive) == {
        f"version-0000000{n}/é 100%+.json" for n in (1, 2)
    }
    assert load_users(warehouse.users, str(inbox)).status is LoadStatus.SKIPPED


def test_files_are_not_archived_when_merge_fails(
    warehouse, inbox, archive, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    write_input_file(inbox / "a.json", user("ann"))
    monkeypatch.setattr(Table, "publish", raise_connection_error)
    with pytest.raises(ConnectionError):
        load_users(warehouse.users, str(inbox), archive_folder=str(archive))
    assert list_relative_paths(inbox) == {"a.json"}
    assert_rows_equal(warehouse.users.read(), [])


def test_file_arriving_during_load_is_left_for_next_batch(spark, inbox, archive):
    write_input_file(inbox / "early.json", user("ann"))
    batch = read_user_files(spark, str(inbox))
    write_input_file(inbox / "late.json", user("bo"))
    assert_rows_equal(batch.records.select("user_id"), [("ann",)])
    batch.archive(str(archive))
    assert list_relative_paths(inbox) == {"late.json"}


def test_ambiguous_batch_is_fully_rejected_without_blocking_later_batches(
    warehouse, inbox
):
    write_input_file(inbox / "2026-01-01/all.csv", HEADER, "AA,Aye\r", "NA,", "BB")
    write_input_file(
        inbox / "2026-01-02/clash.csv", HEADER, "CC,Lost", "AA,One", "AA,Other"
    )
    write_input_file(inbox / "2026-01-03/notes.txt", "nothing today")
    write_input_file(
        inbox / "2026-01-04/fix.csv", HEADER, "AA,Aye", "AA,One", "NA,Too late"
    )

    assert list(load_country_drops(warehouse.countries, str(inbox)).values()) == [
        LoadOutcome(LoadStatus.LOADED, 3, 2, inserted_rows=2),
        LoadOutcome(LoadStatus.REFUSED, 3, 3),
        LoadOutcome(LoadStatus.SKIPPED),
        LoadOutcome(LoadStatus.LOADED, 3, 3, updated_rows=1),
    ]
    assert_rows_equal(warehouse.countries.read(), [("AA", "One"), ("NA", None)])
    assert len(list(Path(warehouse.countries.path, "data").iterdir())) == 2


def test_csv_validation_is_unaffected_by_column_pruning(spark, inbox):
    write_input_file(inbox / "a.csv", HEADER, "AA,Aye", "BB", "CC,too,many")
    records_df = read_country_files(spark, str(inbox)).records
    assert_rows_equal(
        records_df.filter("defect IS NULL").select("country_code"), [("AA",)]
    )


def test_small_batch_is_read_without_shuffle(spark, inbox):
    for name in ("a", "b"):
        write_input_file(inbox / f"{name}.csv", HEADER, f"{name},Name")
    records_df = read_country_files(spark, str(inbox)).records
    assert "Exchange" not in get_physical_plan(records_df)
    assert_rows_equal(records_df.select("country_code"), [("a",), ("b",)])


@pytest.mark.parametrize("is_large", [False, True])
def test_line_numbers_are_consecutive_across_file_splits(
    spark, inbox, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    lines = [f"line {line_no}" for line_no in range(1, 301)]
    write_input_file(inbox / "2026-01-02/a+b c.json", *lines)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert_rows_equal(
            read_lines(spark, str(inbox)),
            [
                (date(2026, 1, 2), "a+b c.json", *line)
                for line in enumerate(lines, start=1)
            ],
        )


def test_restore_splits_long_file_and_repeats_header(spark, inbox):
    countries = [(f"C{i}", "Name") for i in range(9)]
    lines = enumerate([HEADER, *map(",".join, countries)], start=1)
    lines_df = create_df(
        spark,
        [(date(2026, 1, 2), "a.csv", *line) for line in lines],
        schemas.DROPPED_LINE,
    )
    restore_files(lines_df, str(inbox), HEADER, lines_per_file=4)
    batch = read_country_files(spark, str(inbox))
    assert len(batch.files) == 3
    assert_rows_equal(batch.records.select(*schemas.COUNTRY.names), countries)


def test_loads_and_audits_parse_csv_lines_identically(spark, inbox):
    lines = ['A1,"', "A4,a\rb", '"A,5", b \r', "A6,x,y"]
    write_input_file(inbox / "a.csv", HEADER, *lines * 30)
    expected = [("A1", None), ("A4", "a\rb"), ("A,5", " b ")] * 30
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        loaded_df = read_country_files(spark, str(inbox)).records
        for records_df in (
            loaded_df,
            COUNTRY_FEED.records(read_lines(spark, str(inbox))),
        ):
            assert_rows_equal(
                good_records(records_df).select(*schemas.COUNTRY.names), expected
            )


def test_hidden_files_are_reported_and_not_archived(warehouse, inbox, archive, caplog):
    for name in ("a.json", "_b.json", ".uploads/c.json", "_d.csv", "_SUCCESS"):
        write_input_file(inbox / name, user("ann"))
    outcome = load_users(warehouse.users, str(inbox), archive_folder=str(archive))
    assert (outcome.raw_records, outcome.hidden_files) == (1, 2)
    assert load_countries(warehouse.countries, str(inbox)).hidden_files == 1
    assert all(
        f"{name} is not read" in caplog.text for name in ("_b.json", "c.json", "_d.csv")
    )
    assert (inbox / "_b.json").exists()


def test_ingestion_leaves_each_file_in_exactly_one_location(
    spark, awkward_export, empty_export
):
    assert_rows_equal(countries_inbox_intake(spark, empty_export), [])
    assert_rows_equal(
        countries_inbox_intake(spark, awkward_export),
        [
            (date(2026, 1, 2), "loaded", 7, 3, 16, 1, 0, 1),
            (date(2026, 1, 3), "refused", 0, 0, 16, 0, 1, 0),
            (date(2026, 1, 4), "loaded", 0, 4, 16, 1, 0, 0),
            (date(2026, 1, 6), "skipped", 0, 0, 16, 0, 0, 1),
            (date(2026, 1, 7), "loaded", 0, 0, 16, 1, 0, 0),
        ],
    )
