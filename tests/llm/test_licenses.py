"""Tests for exact license name matching and fuzzy notice matching with required key phrases."""

import random

import pytest

from millrace.llm.license_notices import NOTICES, Notice
from millrace.llm.licenses import scan_licenses
from millrace.llm.plans import license_labels
from millrace.llm.plans_sql import LICENSE_NAMES
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    query_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

NOTICE_TEXT_BY_LABEL = {notice.label: notice.text for notice in NOTICES}


def collect_notices(spark, *texts: str) -> list[tuple]:
    licenses_df = scan_licenses(documents(spark, enumerate(texts)).coalesce(1))
    return [
        notices
        for _, notices in sorted(collect_rows(licenses_df.select("doc_id", "notices")))
    ]


def test_license_names_match_reference_sql_and_appear_in_labels(spark, corpus_dir):
    rows = collect_rows(license_labels(spark, corpus_dir))
    assert sorted(row[:6] for row in rows) == sorted(
        query_rows(corpus_dir, LICENSE_NAMES)
    )
    for *_, named_licenses, labels, score in rows:
        assert set(named_licenses.split(",")) - {""} <= set(labels.split(","))
        assert 0.7 <= score <= 1 if labels else score == 0


def test_uniquely_identifies_each_notice_at_end_of_long_text(spark):
    prefix = generate_text(random.Random(0), 5_000)
    matches = collect_notices(
        spark, *(f"{prefix}\n# {notice.text.upper()}" for notice in NOTICES)
    )
    assert matches == [((5_000, notice.label, 1.0),) for notice in NOTICES]


def test_edited_notice_matches_with_lower_score(spark):
    edited = (
        NOTICE_TEXT_BY_LABEL["mit"]
        .replace("any person", "anyone at all")
        .replace("associated ", "")
    )
    (((_, label, score),),) = collect_notices(spark, edited)
    assert label == "mit"
    assert 0.7 < score < 1


def test_notice_match_requires_key_phrases_word_order_and_single_document(spark):
    words = NOTICE_TEXT_BY_LABEL["bsd"].split()
    negated = NOTICE_TEXT_BY_LABEL["bsd"].replace("are permitted", "are not permitted")
    interleaved = " x x x ".join(words) + " redistribution and use are permitted"
    halves = " ".join(words[:11]), " ".join(words[11:])
    assert collect_notices(spark, negated, interleaved, *halves) == [()] * 4


def test_returns_first_match_on_tie(spark):
    assert collect_notices(spark, "x All rights reserved. " * 500) == [
        ((1, "all-rights-reserved", 1),)
    ]


def test_returns_one_result_per_edge_case_row(spark):
    rows = make_edge_case_documents()
    licenses_df = scan_licenses(
        with_conflicting_columns(documents(spark, rows)), notices=()
    )
    assert_rows_equal(
        licenses_df.drop("n_words"), [(doc_id, (), ()) for doc_id, _ in rows]
    )
    assert "Exchange" not in get_physical_plan(licenses_df)


def test_rejects_notice_without_words(spark):
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(documents(spark, []), notices=[Notice("blank", "...", ())])
