"""Tests for line and message parsing. All malformed input is synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from millrace import schemas
from millrace.functions.records import (
    fill_null_country,
    good_records,
    parse_country_lines,
    parse_messages,
    parse_user_lines,
)
from millrace.functions.text import csv_fields, json_kind
from millrace.functions.times import readable_time, utc_date, utc_hour
from tests.support import assert_rows_equal, create_df, get_physical_plan, collect_rows


def evaluate_expression(spark, column_fn, inputs) -> dict:
    df = create_df(spark, [(text,) for text in inputs], "text string")
    return dict(collect_rows(df.select("text", column_fn(F.col("text")))))


def test_only_complete_valid_timestamps_are_parsed(spark):
    expected = {
        "2026-01-14T12:00:00": datetime(2026, 1, 14, 12),
        "2026-01-14 12:00:00.000001Z": datetime(2026, 1, 14, 12, microsecond=1),
        "2026-01-14T23:30:00-05:30": datetime(2026, 1, 15, 5),
        "2024-02-29T00:00:00.5": datetime(2024, 2, 29, microsecond=500_000),
        "2026-02-29T00:00:00": None,
        "2026-01-14T12:00:60": None,
        "2026-01-14T12:00:00.1234567": None,
        "2026-01-14T12:00:00\n": None,
        "2026-01-14T12:00": None,
        "2026-01-14": None,
        "2026": None,
        "now": None,
        "": None,
        None: None,
    }
    assert evaluate_expression(spark, readable_time, expected) == expected


def test_date_and_hour_truncation_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2026, 1, 14, 23, 59),
    ]
    df = create_df(spark, [(ts,) for ts in timestamps], "time timestamp")
    assert_rows_equal(
        df.select(utc_date("time"), utc_hour("time")),
        [
            (ts.date(), ts.replace(minute=0, second=0, microsecond=0))
            for ts in timestamps
        ],
    )


def test_csv_fields_handles_quotes_and_preserves_whitespace(spark):
    expected = {
        "a,b": ("a", "b"),
        ' a ,"b, c",': (" a ", "b, c", None),
        '"open, to the end': ("open, to the end",),
        ',""': (None, None),
    }
    assert evaluate_expression(spark, csv_fields, expected) == expected


def test_json_types_are_detected_without_coercion(spark):
    expected = {
        "14": "integer",
        "123456789012345678901234": "integer",
        "14.0": "fraction",
        "1e2": "fraction",
        '"14"': "string",
        "true": "boolean",
        "null": "null",
        "[]": "array",
        "{}": "object",
        "{": None,
    }
    assert (
        evaluate_expression(
            spark, lambda text: json_kind(F.try_parse_json(text)), expected
        )
        == expected
    )


def test_user_parser_flags_corrupt_lines_and_skips_blank_lines(spark):
    expected_errors = {
        "{}": None,
        '{"user_id": 7, "unknown": [1], "device": null}\r': None,
        '{"device": {"version": -2147483648}}': None,
        '{"created_at": "yesterday"}': "type",
        '{"device": "phone"}': "type",
        '{"device": []}': "type",
        '{"device": {"version": "12"}}': "type",
        '{"device": {"version": 14.2}}': "type",
        '{"device": {"version": 2147483648}}': "type",
        '{"device": {"version": "12"}, "user_': "syntax",
        "null": "syntax",
        "junk": "syntax",
    }
    lines_df = create_df(
        spark, [(line,) for line in [*expected_errors, "", " \t\r"]], "line string"
    )
    assert_rows_equal(
        parse_user_lines(lines_df).select("line", "defect"), expected_errors.items()
    )


@pytest.mark.parametrize("column", ["user_id", "country_code", "device.os"])
def test_user_validation_is_unaffected_by_column_pruning(spark, column):
    template = '{{"user_id": "x", "country_code": "x", "device": {{"os": "x", "version": {}}}}}'
    lines_df = create_df(
        spark, [(template.format(version),) for version in (1, '"1"')], "line string"
    )
    assert_rows_equal(good_records(parse_user_lines(lines_df)).select(column), [("x",)])


def test_country_lines_require_exactly_two_fields(spark):
    lines = [
        "code,name",
        "NA,Namibia\r",
        "XX",
        "YY,Y,more",
        ",Keyless",
        "ZZ,",
        '"Q,',
        " \r",
    ]
    parsed_df = parse_country_lines(
        create_df(spark, enumerate(lines, 1), "line_no long, line string")
    )
    assert_rows_equal(
        good_records(parsed_df).select(*schemas.COUNTRY.names),
        [("NA", "Namibia"), (None, "Keyless"), ("ZZ", None)],
    )
    assert_rows_equal(
        parsed_df.dropna(subset="defect").select("line_no"), [(3,), (4,), (7,)]
    )


def test_each_message_produces_exactly_one_event(spark):
    null_event = (None,) * 5
    expected = {
        b'{"event_id": 5, "user_id": "\\u00e9", "event_timestamp": "2026-01-15T01:00:00+02:00"}': (
            ("5", "é", None, datetime(2026, 1, 14, 23), date(2026, 1, 14), True)
        ),
        b'{"event_id": "a", "event_timestamp": "soon"}': (
            "a",
            None,
            None,
            None,
            None,
            True,
        ),
        b'{"Event_id": "a"}': (*null_event, True),
        b'{"event_id": "a", "user_': (*null_event, False),
        b"\xfe\xff{": (*null_event, False),
        b'"{"': (*null_event, False),
        b"": (*null_event, False),
        None: (*null_event, False),
    }
    parsed_df = parse_messages(
        create_df(spark, [(value,) for value in expected], "value binary")
    )
    assert_rows_equal(
        parsed_df.select("value", F.struct(*schemas.EVENT.names, "is_object")),
        expected.items(),
    )


def test_filter_does_not_duplicate_message_parsing(spark):
    messages_df = spark.range(1).select(
        F.col("id").cast("string").cast("binary").alias("value")
    )
    physical_plan = get_physical_plan(
        parse_messages(messages_df).dropna(subset=["user_id", "date"])
    )
    assert (physical_plan.count("from_json("), physical_plan.count("try_cast(")) == (
        1,
        1,
    )


def test_only_null_country_is_filled_with_unknown(spark):
    users_df = create_df(spark, [(None,), ("",), ("in",)], "country_code string")
    assert_rows_equal(fill_null_country(users_df), [("UNKNOWN",), ("",), ("in",)])
