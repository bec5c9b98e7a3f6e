"""End-to-end tests for the CLI commands as documented in the README."""

from pathlib import Path

import pytest

from millrace import cli, schemas
from millrace.audits.drops import QUARANTINE_SCHEMA
from millrace.plans import cli as plans_cli
from millrace.sources.export import Export
from millrace.sources.topic import write_replay_files
from millrace.streaming.ledger import LEDGER_ENTRY_SCHEMA
from millrace.warehouse import Warehouse
from tests.support import (
    assert_rows_equal,
    at,
    write_input_file,
    event,
    create_df,
    payload,
)

HEADER = "country_code,country_name"


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    for module in (cli, plans_cli):
        monkeypatch.setattr(module, "build_session", lambda: spark)


@pytest.fixture
def inputs(spark, tmp_path) -> Path:
    input_dir = tmp_path / "input"
    write_input_file(input_dir / "countries/all.csv", HEADER, "DE,Germany", "IN,India")
    users = [
        {"user_id": "ann", "country_code": "DE"},
        {"user_id": "bo", "country_code": "IN"},
    ]
    write_input_file(input_dir / "user/a.json", *users)
    offset_user_pairs = enumerate(["ann", "ann", "bo"])
    messages = [
        (0, offset, at(), payload(user_id, user_id, "view", at()))
        for offset, user_id in offset_user_pairs
    ]
    write_replay_files(
        create_df(spark, messages, schemas.MESSAGE), str(input_dir / "events"), 1
    )
    return input_dir


@pytest.fixture
def millrace(warehouse, inputs):
    common_args = ["--warehouse", warehouse.root, "--input", str(inputs)]
    return lambda command: cli.main([*common_args, *command.split()])


def test_runbook_commands_load_and_maintain_warehouse(millrace, warehouse, capsys):
    today = at().date()
    for command in ("batch countries", "batch user", "streaming events"):
        assert millrace(command) == 0
    assert millrace(f"report activity --day {today}") == 0
    assert_rows_equal(
        warehouse.activity.read(),
        [("ann", "Germany", today, 2, 1), ("bo", "India", today, 1, 1)],
    )

    for command in (
        "streaming user",
        "backfill events",
        "dedup events",
        "dedup user",
        "purge user --purge-country IN",
        "compact events",
        f"rollup events --day {today}",
        "streaming window_counts",
        "compact window_counts",
        "streaming closed_days",
        "redrive valid_events",
        "backfill activity",
        "refresh activity",
        f"daily activity --day {today} --run-no 7",
    ):
        assert millrace(command) == 0
    assert_rows_equal(warehouse.activity.read(), [("ann", "Germany", today, 1, 7)])

    capsys.readouterr()
    millrace("count events")
    assert capsys.readouterr().out == "1\n"


@pytest.mark.parametrize(
    "command", ["batch devices", "hourly user", "Batch user", "purge user"]
)
def test_invalid_command_fails_without_writing(millrace, warehouse, command):
    with pytest.raises(SystemExit) as exc_info:
        millrace(command)
    assert exc_info.value.code == 2
    assert not Path(warehouse.root).exists()


def test_rejected_load_fails_without_archiving_input_files(millrace, inputs, tmp_path):
    assert millrace(f"batch countries --archive {tmp_path}/archive") == 0
    write_input_file(inputs / "countries/clash.csv", HEADER, "DE,One", "DE,Other")
    assert millrace(f"batch countries --archive {tmp_path}/archive") == 1
    assert [file.name for file in (inputs / "countries").iterdir()] == ["clash.csv"]


def test_intake_quarantines_rejected_batch_and_loads_next(
    millrace, warehouse, inputs, tmp_path
):
    command = (
        f"intake countries --archive {tmp_path}/archive --refused {tmp_path}/refused"
    )
    assert millrace(command) == 0
    write_input_file(
        inputs / "countries/2026-01-01/a.csv", HEADER, "DE,One", "DE,Other"
    )
    write_input_file(inputs / "countries/2026-01-02/a.csv", HEADER, "BB,Bee")
    assert [millrace(command), millrace(command)] == [1, 0]
    assert_rows_equal(
        warehouse.countries.read(), [("BB", "Bee"), ("DE", "Germany"), ("IN", "India")]
    )
    assert [file.parent.name for file in tmp_path.glob("refused/**/*.csv")] == [
        "2026-01-01"
    ]
    assert len(list(tmp_path.glob("archive/**/*.csv"))) == 2


def test_input_preview_does_not_require_warehouse(inputs, capsys):
    for table, expected_value in (("user", "ann"), ("countries", "Germany")):
        assert cli.main(["preview", table, "--input", str(inputs)]) == 0
        assert expected_value in capsys.readouterr().out


def test_existing_stream_supports_adding_sink_and_field(
    spark, millrace, warehouse, inputs, tmp_path
):
    millrace("streaming events")
    messages = [(0, n, at(n), b'{"event_id": %d, "build": 7}' % n) for n in range(3, 9)]
    write_replay_files(
        create_df(spark, messages, schemas.MESSAGE), str(inputs / "events"), 3
    )
    for _ in range(2):
        millrace(
            f"streaming events --monitor {tmp_path}/feed --writers 1 --added-fields build"
        )
        for commit in Path(warehouse.checkpoint("events"), "commits").glob("*1*"):
            commit.unlink()
    ledger = warehouse.append_table("batch_ledger", LEDGER_ENTRY_SCHEMA)
    assert_rows_equal(ledger.read(), [(1, at(3), None, 1, 6, 6)])
    millrace("dedup events")
    stored_df = Warehouse(spark, warehouse.root).events.read()
    assert_rows_equal(stored_df.groupBy("build").count(), [(None, 2), ("7", 6)])


def test_corrupt_input_lines_are_quarantined(millrace, warehouse, inputs):
    # The malformed lines are synthetic.
    write_input_file(inputs / "user/2026-01-14/b.json", "{}", "{cut")
    write_input_file(inputs / "countries/2026-01-14/b.csv", "an,odd,header", "XX\r")
    millrace("quarantine drops")
    assert_rows_equal(
        warehouse.table("quarantine", QUARANTINE_SCHEMA, "source").read(),
        [
            ("user", at().date(), "b.json", "{cut", "syntax"),
            ("countries", at().date(), "b.csv", "XX", "field_count"),
        ],
    )


def test_stream_appends_to_imported_event_data(spark, millrace, warehouse, tmp_path):
    existing_df = create_df(
        spark, [event("old", "ann", "view", at(days=-1))], schemas.EVENT
    )
    existing_df.write.partitionBy("date").parquet(str(tmp_path / "earlier"))
    millrace(f"adopt events --input {tmp_path}/earlier")
    millrace("streaming events")
    assert warehouse.events.read().count() == 4


def test_plans_run_on_live_warehouse_export(spark, millrace, tmp_path):
    export_dir = str(tmp_path / "export")
    output_dir = str(tmp_path / "result")
    millrace("streaming events")
    millrace(f"export warehouse --output {export_dir}")
    assert Export(spark, export_dir).country_lines().count() == 3

    plans_cli.main(["orphan_event_users", export_dir, "--output", output_dir])
    assert_rows_equal(
        spark.read.parquet(output_dir),
        [("ann", 2, at(), at(), True), ("bo", 1, at(), at(), True)],
    )


@pytest.mark.parametrize(
    ("main", "entry"),
    [(cli.main, "streaming sessions"), (plans_cli.main, "purchase_funnel")],
)
def test_help_lists_available_commands(main, entry, capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert entry in capsys.readouterr().out
