"""Edge-case tests for the audits, with hand-computed results. Malformed input is synthetic."""

import json
from collections import Counter
from functools import partial

from millrace import schemas
from millrace.audits import dimensions, drops, shapes, store, topic
from millrace.plans.audits import user_drop_preview
from millrace.plans.audits_sql import USER_PREVIEW_CELLS
from millrace.sources.drops import COUNTRY_FEED
from tests.support import (
    assert_rows_equal,
    at,
    event,
    create_df,
    payload,
    collect_rows,
    query_rows,
)

TODAY = at().date()


def make_input_lines_df(spark, files: dict[str, list[str]]):
    rows = [
        (TODAY, name, *line)
        for name in files
        for line in enumerate(files[name], start=1)
    ]
    return create_df(spark, rows, schemas.DROPPED_LINE)


def messages(spark, payloads):
    """Create one message per payload in a single topic partition, arriving a minute apart."""
    return create_df(
        spark,
        [(0, n, at(n), value) for n, value in enumerate(payloads)],
        schemas.MESSAGE,
    )


def test_lists_all_files_but_counts_records_only_for_input_files(spark):
    files = {
        "a.csv": ["h,h", "AA,Aye", "", "BB"],
        "empty.csv": ["h,h"],
        "a.CSV": ["h,h", "AA,Aye"],
    }
    assert_rows_equal(
        drops.count_records_by_file(
            COUNTRY_FEED, make_input_lines_df(spark, files)
        ).drop("source", "drop_date"),
        [
            ("a.csv", True, 2, 1, 1),
            ("empty.csv", True, 0, 0, 0),
            ("a.CSV", False, *[None] * 3),
        ],
    )


def test_csv_preview_infers_column_count_from_first_nonblank_line(spark):
    lines_df = make_input_lines_df(
        spark, {"a.csv": ["", "a,b\r", "short", "1,2,3", "not,shown"]}
    )
    cells = {1: ("a", "b"), 2: ("short", None), 3: ("1", "2")}
    assert_rows_equal(
        drops.preview_csv(lines_df, rows=3).select("row_no", "column_name", "cell"),
        [
            (row, f"_c{column}", cells[row][column])
            for row in cells
            for column in (0, 1)
        ],
    )


def test_infers_nested_fields_except_inside_mixed_types(spark):
    lines = [
        '{"user_id": 1, "device": {"screen": {"dpi": 1}}, "mixed": {"inner": 1}, "never": null}',
        '{"user_id": 2, "device": {"screen": {"dpi": 1.0}}, "mixed": 1, "tags": [{"inner": 1}]}',
        '{"cut": ',
    ]
    assert_rows_equal(
        shapes.infer_fields(
            make_input_lines_df(spark, {"a.json": lines}), schemas.USER
        ),
        [
            ("user_id", "bigint", 2, True),
            ("device", "struct", 2, True),
            ("device.screen", "struct", 2, False),
            ("device.screen.dpi", "double", 2, False),
            ("mixed", "string", 2, False),
            ("never", "string", 0, False),
            ("tags", "array", 1, False),
        ],
    )


def test_schema_drift_counts_top_level_fields_by_json_type(spark):
    payloads = [
        b'{"user_id": "7"}',
        b'{"user_id": 7}',
        b'{"user_id": 7.5, "x": {"y": 1}}',
        b"{",
    ]
    assert_rows_equal(
        shapes.compute_schema_drift(messages(spark, payloads)).drop("arrival_date"),
        [
            ("user_id", "string", 1, True),
            ("user_id", "number", 2, True),
            ("x", "object", 1, False),
        ],
    )


def test_finds_offset_gaps_within_and_across_bitmap_words(spark):
    offsets = {0: [-1, 0, 3, 62, 63, 64, 2**40], 1: [5], 2: [64, 127]}
    rows = [
        (partition, offset, at(), None)
        for partition in offsets
        for offset in offsets[partition]
    ]
    assert_rows_equal(
        topic.find_offset_gaps(create_df(spark, rows, schemas.MESSAGE)),
        [
            (0, 7, -1, 2**40, 3, 2**40 - 5, 2**40 - 65),
            (1, 1, 5, 5, 0, 0, 0),
            (2, 2, 64, 127, 1, 62, 62),
        ],
    )


def test_lag_equal_to_watermark_delay_counts_as_late(spark):
    timestamps = [at(0), at(60), at(50), None, at(59.5), at(0)]
    messages_df = messages(
        spark, [payload("e", "ann", "view", ts) for ts in timestamps]
    )
    expected = [(10, 5, 2, 0.4), (11, 5, 1, 0.2), (61, 5, 0, 0.0)]
    assert_rows_equal(
        topic.count_late_events(messages_df, delay_minutes=[10, 11, 61]), expected
    )


def test_reconciliation_counts_stored_missing_and_null_id_messages(spark):
    messages_df = messages(
        spark, [payload(i, "ann", "view", at()) for i in ("a", "a", "A", None)]
    )
    stored_df = create_df(
        spark, [event(i, None, None, None) for i in ("a", "a", None)], schemas.EVENT
    )
    assert_rows_equal(
        topic.reconcile_messages(messages_df, stored_df), [(at(), 4, 2, 1, 1)]
    )


def test_daily_quality_metrics_distinguish_nulls_from_empty_strings(spark):
    events_df = create_df(
        spark, [(None,) * 5, *[event("", "", "", None)] * 3], schemas.EVENT
    )
    assert_rows_equal(
        store.compute_daily_quality_metrics(events_df), [(None, 4, 1, 1, 1, 1, 4, 3, 2)]
    )


def test_duplicate_country_codes_are_classified_by_merge_outcome(spark):
    stored_df = create_df(
        spark, [("AA", "Aye"), ("BB", "Bee"), ("CC", None)], schemas.COUNTRY
    )
    incoming_names = {
        "AA": ["New", "New"],
        "BB": ["Bee", "New", None],
        "CC": ["X", "Y"],
        "DD": ["X", "X"],
    }
    rows = [
        (TODAY, code, name) for code in incoming_names for name in incoming_names[code]
    ]
    incoming_df = create_df(
        spark, rows, "drop_date date, country_code string, country_name string"
    )
    assert_rows_equal(
        dimensions.find_country_conflicts(incoming_df, stored_df).drop("drop_date"),
        [
            ("AA", 2, 1, "abort"),
            ("BB", 3, 2, "harmless"),
            ("CC", 2, 2, "harmless"),
            ("DD", 2, 1, "duplicate_insert"),
        ],
    )


def test_user_merge_preview_reports_skip_reasons(spark):
    timestamps = {
        "update": at(1),
        "skip_same_time": at(),
        "skip_stale": at(-1),
        "skip_undated": None,
    }
    stored_df = create_df(
        spark,
        [(user_id, at(), None, None) for user_id in [*timestamps, None]],
        schemas.USER,
    )
    records = [
        (user_id, ts, None, None)
        for user_id, ts in [*timestamps.items(), (None, at(1))]
    ]
    preview_df = dimensions.preview_user_merge(
        create_df(spark, records, schemas.USER), stored_df
    )
    assert_rows_equal(
        preview_df.select("user_id", "action"),
        [*zip(timestamps, timestamps), (None, "insert")],
    )


def test_only_null_and_duplicate_keys_are_violations(spark):
    rows = [
        (None, "Keyless"),
        ("AA", "Aye"),
        ("aa", "Aye"),
        ("BB", None),
        ("BB", None),
        ("BB", ""),
    ]
    violations_df = dimensions.find_key_violations(
        create_df(spark, rows, schemas.COUNTRY), "t", "country_code"
    )
    assert_rows_equal(
        violations_df,
        [("t", None, "null_key", 1, 1), ("t", "BB", "repeated_key", 3, 2)],
    )


def test_unmapped_codes_do_not_double_count_user_events(spark):
    codes = [("ann", "AA"), ("bo", "BB"), ("bo", "BB"), ("cy", None), (None, "??")]
    users_df = create_df(
        spark, [(user_id, None, code, None) for user_id, code in codes], schemas.USER
    )
    countries = [("AA", None), ("AA", "Aye"), ("BB", None), (None, "Keyless")]
    countries_df = create_df(spark, countries, schemas.COUNTRY)
    events = [
        event("e", user_id, "view", at()) for user_id in ("ann", "bo", "bo", None)
    ]
    assert_rows_equal(
        dimensions.find_unmapped_codes(
            users_df, countries_df, create_df(spark, events, schemas.EVENT)
        ),
        [
            ("BB", "no_name", 1, 2),
            (None, "not_listed", 1, 0),
            ("??", "not_listed", 0, 0),
        ],
    )


def test_orphan_detection_matches_user_ids_exactly(spark):
    user_timestamps = [
        ("ann", at()),
        ("Ann", at(1)),
        ("Ann", None),
        ("Ann", at(2)),
        ("bo", None),
    ]
    events_df = create_df(
        spark,
        [event("e", user_id, "view", ts) for user_id, ts in user_timestamps],
        schemas.EVENT,
    )
    stored_df, pending_df = (
        create_df(spark, [(user_id,)] * 2, "user_id string")
        for user_id in ("ann", "bo")
    )
    assert_rows_equal(
        dimensions.find_orphan_users(events_df, stored_df, pending_df),
        [("Ann", 3, at(1), at(2), False), ("bo", 1, None, None, True)],
    )


def test_user_preview_matches_reference_sql_after_json_normalization(spark, export_dir):
    def normalize_rows(rows):
        parse_json = partial(json.loads, parse_int=float, object_pairs_hook=sorted)
        return Counter(
            (*cells, text and repr(parse_json(text))) for *cells, text in rows
        )

    actual = collect_rows(user_drop_preview(spark, export_dir))
    assert normalize_rows(actual) == normalize_rows(
        query_rows(export_dir, USER_PREVIEW_CELLS)
    )
