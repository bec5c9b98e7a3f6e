"""Tests that tables stay consistent under failed, retried and concurrent writes."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.operators.latest import greatest_per_key
from millrace.sources.files import FileSystemClient, CreatedPathTracker
from millrace.sources.growing import AppendTable, KeyedTable
from millrace.sources.tables import ConcurrentWriteError, Table
from tests.support import assert_rows_equal, list_data_files, create_df

MONDAY = date(2026, 1, 12)
TUESDAY = date(2026, 1, 13)
ROWS = [(1, MONDAY), (2, TUESDAY), (3, None)]


@pytest.fixture
def schema(spark) -> StructType:
    return StructType.fromDDL("n int, date date")


@pytest.fixture
def rows(spark, schema):
    return lambda *values: create_df(spark, values, schema)


@pytest.fixture
def table(spark, tmp_path, schema) -> Table:
    return Table(spark, str(tmp_path / "table"), schema, ["date"])


@pytest.fixture
def log(spark, tmp_path, schema) -> AppendTable:
    return AppendTable(spark, str(tmp_path / "log"), schema, ["date"])


@pytest.fixture
def keyed(spark, tmp_path, schema) -> KeyedTable:
    path = str(tmp_path / "keyed")
    return KeyedTable(
        spark, path, schema, lambda rows: greatest_per_key(rows, ["date"], ["n"])
    )


def unchanged(rows):
    return rows


def test_missing_table_reads_as_empty(table):
    assert table.current() is None
    assert_rows_equal(table.read(), [])
    assert_rows_equal(table.read_dates([MONDAY]), [])


def test_rewrite_transforms_current_data_and_keeps_previous_version(table, rows):
    table.replace(rows(*ROWS))
    table.rewrite(lambda df: df.filter("n > 1"))
    assert_rows_equal(table.read(), ROWS[1:])
    assert_rows_equal(table.read(table.versions()[0]), ROWS)


def test_failed_rewrite_leaves_table_unchanged(table, rows):
    table.replace(rows(*ROWS))
    failing_expr = F.when(F.col("n") == 2, F.raise_error("disk full")).otherwise(0)
    with pytest.raises(PySparkException, match="disk full"):
        table.rewrite(lambda df: df.withColumn("n", failing_expr))
    assert_rows_equal(table.read(), ROWS)


def test_draft_is_visible_only_after_publish(table, rows):
    draft = table.draft(lambda _: rows(*ROWS), {"total": F.sum("n")})
    assert draft.measured == {"total": 6}
    assert_rows_equal(table.read(), [])
    table.publish(draft)
    assert_rows_equal(table.read(), ROWS)


def test_publishing_stale_draft_raises_concurrent_write_error(table, rows):
    table.replace(rows(*ROWS))
    stale_draft = table.draft(unchanged)
    table.replace(rows(ROWS[0]))
    with pytest.raises(ConcurrentWriteError):
        table.publish(stale_draft)
    assert_rows_equal(table.read(), ROWS[:1])


def test_replace_partitions_preserves_files_in_other_partitions(table, rows):
    table.replace(rows(*ROWS))
    other_files = {
        file for file in list_data_files(table) if str(MONDAY) not in file.parent.name
    }
    table.replace_partitions(rows((9, MONDAY)))
    assert other_files < list_data_files(table)
    assert_rows_equal(table.read(), [(9, MONDAY), *ROWS[1:]])


def test_adopted_external_data_is_not_modified(log, rows, tmp_path):
    external_dir = tmp_path / "theirs"
    rows(*ROWS).write.partitionBy("date").parquet(str(external_dir))
    paths_before = set(external_dir.rglob("*"))
    log.adopt(str(external_dir))
    assert_rows_equal(log.read_dates([MONDAY]), ROWS[:1])
    log.append(rows((4, MONDAY)), "more")
    assert not log.retire(log.versions()[0])
    assert_rows_equal(log.read(), [*ROWS, (4, MONDAY)])
    assert set(external_dir.rglob("*")) == paths_before


def test_adopt_raises_for_missing_path(table, tmp_path):
    with pytest.raises(FileNotFoundError):
        table.adopt(str(tmp_path / "typo"))


def test_trim_preserves_versions_from_earlier_runs(spark, table, rows):
    table.replace(rows(*ROWS))
    reopened_table = Table(spark, table.path, table.schema, ["date"])
    for _ in range(3):
        reopened_table.rewrite(unchanged)
    reopened_table.trim(keep=2)
    assert [version.number for version in table.versions()] == [1, 3, 4]
    assert len(list(Path(table.path, "data").iterdir())) == 3


def test_append_is_idempotent_across_rewrite(log, rows):
    log.append(rows(*ROWS), "first")
    log.append(rows(ROWS[0]), "second")
    log.rewrite(unchanged)
    assert log.append(rows(ROWS[0]), "second", {"rows": F.count("*")}) == {"rows": 1}
    assert_rows_equal(log.read(), [*ROWS, ROWS[0]])


@pytest.mark.parametrize("rewritten_meanwhile", [False, True])
def test_uncommitted_load_is_invisible_until_retried(
    log, rows, monkeypatch, rewritten_meanwhile
):
    def raise_connection_error(*_):
        raise ConnectionError

    log.append(rows(*ROWS), "first")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(FileSystemClient, "move", raise_connection_error)
        log.append(rows((4, MONDAY)), "second")
    assert any("load=second" in file.parts for file in list_data_files(log))
    assert_rows_equal(log.read(), ROWS)
    assert_rows_equal(log.read_dates([MONDAY]), ROWS[:1])

    if rewritten_meanwhile:
        log.rewrite(unchanged)
    log.append(rows((4, MONDAY)), "second")
    assert_rows_equal(log.read(), [*ROWS, (4, MONDAY)])


def test_rewrite_is_rejected_after_concurrent_append_or_upsert(log, keyed, rows):
    for target, add_rows in {
        log: lambda df: log.append(df, "more"),
        keyed: keyed.revise,
    }.items():
        target.replace(rows(ROWS[0]))
        draft = target.draft(unchanged)
        add_rows(rows(ROWS[1]))
        with pytest.raises(ConcurrentWriteError):
            target.publish(draft)
        assert_rows_equal(target.read(), ROWS[:2])


def test_upsert_does_not_rewrite_base_files(keyed, rows):
    keyed.revise(rows(*ROWS, (0, MONDAY)))
    base_files = list_data_files(keyed)
    for _ in range(2):
        keyed.revise(rows((7, MONDAY), (0, TUESDAY), (8, None)))
    assert list_data_files(keyed) == base_files
    assert_rows_equal(keyed.read(), [(7, MONDAY), (2, TUESDAY), (8, None)])


def test_revisions_are_compacted_and_cleaned_up(keyed, rows):
    for n in range(8):
        keyed.revise(rows((n, MONDAY), (-n, TUESDAY)), fold_every=2)
    assert_rows_equal(keyed.read(), [(7, MONDAY), (0, TUESDAY)])
    assert [version.number for version in keyed.versions()] == [3, 4]
    assert len(list(Path(keyed.path).glob("revisions/*/*"))) == 3


def test_path_tracker_cannot_claim_or_remove_preexisting_path(spark, tmp_path):
    tracker = CreatedPathTracker(spark)
    with pytest.raises(FileExistsError):
        tracker.claim(str(tmp_path))
    with pytest.raises(PermissionError):
        tracker.remove(str(tmp_path))
    assert tmp_path.exists()
