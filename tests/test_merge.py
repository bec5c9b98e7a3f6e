"""Test MERGE, DELETE and latest-per-key against row-by-row reference implementations."""

from collections import Counter

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.operators.latest import greatest_per_key, least_per_key
from millrace.operators.merge import delete_where, upsert, upsert_changed
from millrace.operators.users import is_newer
from tests.support import assert_rows_equal, create_df, collect_rows

VERSIONED_SCHEMA = "id string, created_at int, note string"
CODE_NAME_SCHEMA = "code string, name string"

keys = st.sampled_from([None, "", "a", "A"])
times = st.sampled_from([None, 1, 2, 3])
names = st.sampled_from([None, "x", "y", "z"])
versions = st.lists(st.tuples(keys, times, names), max_size=12)
versioned_batches = st.lists(
    st.tuples(keys, times, names), unique_by=lambda row: row[0]
)
code_name_batches = st.lists(st.tuples(keys, names), max_size=10)

hypothesis_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)


def run_upsert(spark, stored, incoming):
    stored, incoming = (
        create_df(spark, rows, VERSIONED_SCHEMA) for rows in (stored, incoming)
    )
    return upsert(stored, incoming, "id", is_newer).drop("action")


def nulls_lowest(row):
    return [(value is not None, value) for value in row]


def nulls_highest(row):
    return [(value is None, value) for value in row]


@hypothesis_settings
@given(stored=versions, incoming=versioned_batches)
def test_upsert_matches_sql_merge(spark, stored, incoming):
    with duckdb.connect() as conn:
        for table, rows in {"t": stored, "s": incoming}.items():
            conn.execute(f"CREATE TABLE {table} ({VERSIONED_SCHEMA})")
            for row in rows:
                conn.execute(f"INSERT INTO {table} VALUES (?, ?, ?)", row)
        conn.execute("""MERGE INTO t USING s ON t.id = s.id
            WHEN MATCHED AND s.created_at > t.created_at THEN UPDATE
            WHEN NOT MATCHED THEN INSERT""")
        assert_rows_equal(
            run_upsert(spark, stored, incoming), conn.sql("FROM t").fetchall()
        )


def test_upsert_is_idempotent_except_for_null_keys(spark):
    stored = [("old", 1, "x"), ("old", 3, "x"), ("undated", None, "x"), (None, 1, "x")]
    incoming = [
        ("old", 2, "y"),
        ("undated", 2, "y"),
        ("new", None, "y"),
        (None, 2, "y"),
    ]
    first_result = collect_rows(run_upsert(spark, stored, incoming))
    assert Counter(first_result) == Counter([incoming[0], *stored[1:], *incoming[2:]])
    assert_rows_equal(
        run_upsert(spark, first_result, incoming), [*first_result, (None, 2, "y")]
    )


@hypothesis_settings
@given(stored=code_name_batches, incoming=code_name_batches)
def test_upsert_changed_updates_value_unless_ambiguous(spark, stored, incoming):
    expected = []
    for code, name in stored:
        updates = [
            n
            for c, n in incoming
            if c == code and None not in (c, n, name) and n != name
        ]
        if len(updates) == 1:
            expected.append((code, updates[0], "update"))
        else:
            expected.append((code, name, "ambiguous" if updates else "keep"))
    stored_codes = {code for code, _ in stored} - {None}
    expected += [
        (code, name, "insert") for code, name in incoming if code not in stored_codes
    ]

    stored, incoming = (
        create_df(spark, rows, CODE_NAME_SCHEMA) for rows in (stored, incoming)
    )
    assert_rows_equal(upsert_changed(stored, incoming, "code", "name"), expected)


@hypothesis_settings
@given(rows=versions)
def test_deduplication_keeps_one_complete_row_per_key(spark, rows):
    groups = [
        [row for row in rows if row[0] == key] for key in {row[0] for row in rows}
    ]
    df = create_df(spark, rows, VERSIONED_SCHEMA)
    assert_rows_equal(
        greatest_per_key(df, ["id"], ["created_at"], copies=F.count("*")),
        [(*max(group, key=nulls_lowest), len(group)) for group in groups],
    )
    assert_rows_equal(
        least_per_key(df, ["id"], ["created_at"]),
        [min(group, key=nulls_highest) for group in groups],
    )


def test_delete_keeps_rows_where_condition_is_null(spark):
    codes_df = create_df(spark, [("IN",), ("in",), ("IN ",), (None,)], "code string")
    assert_rows_equal(
        delete_where(codes_df, F.col("code") == "IN"), [("in",), ("IN ",), (None,)]
    )
