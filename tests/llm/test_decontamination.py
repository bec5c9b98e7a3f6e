"""Tests for suffix-array decontamination against a brute-force reference."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm.decontamination import remove_contaminated, find_verbatim_matches
from millrace.llm.plans import benchmark_overlap
from millrace.llm.plans_sql import BENCHMARK_OVERLAP
from millrace.llm.suffix_array import SENTINEL, SuffixArray
from tests.llm.support import (
    TABLE_SCHEMAS,
    documents,
    make_edge_case_documents,
    query_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan, collect_rows


def find_matches_brute_force(
    words: list[str], items: list[tuple], window: int
) -> list[tuple]:
    matches = []
    for item_id, text in items:
        item_words, max_end = text.split(), 0
        ngrams = {
            tuple(item_words[a:b]) for b in range(len(item_words) + 1) for a in range(b)
        }
        for start in range(len(words)):
            ends = range(start + max(1, min(window, len(item_words))), len(words) + 1)
            end = max(
                (end for end in ends if tuple(words[start:end]) in ngrams), default=0
            )
            if end > max_end:
                matches.append((start, end - start, str(item_id)))
                max_end = end
    return sorted(matches)


def test_benchmark_overlap_matches_reference_sql(spark, corpus_dir):
    assert_rows_equal(
        benchmark_overlap(spark, corpus_dir), query_rows(corpus_dir, BENCHMARK_OVERLAP)
    )


@given(st.lists(st.sampled_from([SENTINEL, 0, 0, 0, 1]), max_size=40))
def test_suffixes_are_sorted_up_to_first_sentinel(words):
    words = [*words, SENTINEL]
    starts = SuffixArray(np.array(words)).starts
    suffixes = [words[start : words.index(SENTINEL, start)] for start in starts]
    assert sorted(starts) == list(range(len(words)))
    assert suffixes == sorted(suffixes)


@pytest.mark.parametrize(
    "block_bytes", [10**6, 70], ids=["one block", "several blocks"]
)
def test_longest_matches_and_offsets_match_brute_force(spark, block_bytes):
    rng = random.Random(0)
    rows = [
        (n, " ".join(rng.choices("aaabbx", k=rng.randint(0, 40)))) for n in range(80)
    ]
    items = [
        (n, " ".join(rng.choices("aab", k=n))) for n in (0, 3, 4, 5, 6, 12, 20, 25)
    ]
    expected = []
    for doc_id, text in rows:
        matches = find_matches_brute_force(text.split(), items, window=5)
        matched_positions = {
            start + i for start, length, _ in matches for i in range(length)
        }
        expected.append(
            (doc_id, len(text.split()), len(matched_positions), tuple(matches))
        )

    inputs = (
        documents(spark, rows),
        create_df(spark, items * 2, TABLE_SCHEMAS["benchmark"]),
        5,
        block_bytes,
    )
    assert_rows_equal(find_verbatim_matches(*inputs), expected)
    assert_rows_equal(
        remove_contaminated(*inputs), [rows[row[0]] for row in expected if not row[2]]
    )


def test_repeated_word_does_not_cause_quadratic_matching(spark):
    docs_df = documents(spark, [(1, "la " * 200_000)])
    items = [(7, "la " * 300)]
    matches_df = find_verbatim_matches(
        docs_df, create_df(spark, items, TABLE_SCHEMAS["benchmark"])
    )
    assert_rows_equal(
        matches_df.selectExpr("n_hit", "array_max(matches.length)"), [(200_000, 300)]
    )


def test_decontamination_preserves_clean_rows_without_shuffle(spark):
    rows = make_edge_case_documents()
    longest_text_suffix = " ".join(
        max((text or "" for _, text in rows), key=len).split()[-10:]
    )
    benchmark_df = create_df(
        spark,
        [(None, longest_text_suffix), (2, "WITHOUT an"), (3, None)],
        TABLE_SCHEMAS["benchmark"],
    )
    docs_df = with_conflicting_columns(documents(spark, rows))
    clean_df = remove_contaminated(docs_df, benchmark_df)
    assert_rows_equal(
        clean_df, [row for row in collect_rows(docs_df) if row[0] not in (9, None)]
    )
    assert "Exchange" not in get_physical_plan(clean_df)
    assert find_verbatim_matches(docs_df, benchmark_df).count() == len(set(rows))
