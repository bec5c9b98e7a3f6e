"""Tests that token counts match the reference tokenizer library."""

import json
import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import tokens
from millrace.llm.plans import token_counts
from millrace.llm.texts import TextBatch
from millrace.llm.token_counts import count_tokens, count_bpe_tokens
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000aé…1.,!'(",
    "  ",
    "'s",
    "ll",
    "<|endoftext|>",
]


def test_counts_match_reference_tokenizer(spark, corpus_dir, tokenizer):
    texts = [
        (doc_id, text or "") for doc_id, text in stored_rows(corpus_dir, "documents")
    ]
    counts = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    ]
    assert_rows_equal(
        token_counts(spark, corpus_dir), [(*row, row[2] > 1024) for row in counts]
    )


def test_count_tokens_handles_edge_cases_and_very_long_words(spark, tokenizer):
    rows = [*make_edge_case_documents(), (99, "ab" * 100_000), (100, " " * 50_001)]
    counts_df = count_tokens(with_conflicting_columns(documents(spark, rows)))
    expected = [(doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in rows]
    assert_rows_equal(counts_df.drop("n_bytes"), expected)
    assert "Exchange" not in get_physical_plan(counts_df)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join), max_size=3)
)
def test_tokens_do_not_cross_segment_boundaries(tokenizer, texts):
    segments = tokens.split_into_segments(TextBatch.of(texts)).items.to_pylist()
    segment_tokens = [
        token
        for segment in segments
        for token in tokenizer.encode(segment.decode()).ids
    ]
    assert segment_tokens == [
        token for text in texts for token in tokenizer.encode(text).ids
    ]


@given(
    st.text("ab", max_size=14),
    st.permutations(["a a", "a b", "b a", "aa a", "ab ab", "b ab"]),
)
def test_heap_based_bpe_matches_naive_rescan(word, merges):
    ranks = {tuple(pair.split()): rank for rank, pair in enumerate(merges)}
    symbols = list(word)
    while candidates := [
        (ranks[p], pos) for pos, p in enumerate(pairwise(symbols)) if p in ranks
    ]:
        _, pos = min(candidates)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    assert count_bpe_tokens(word, ranks) == len(symbols)


@pytest.mark.parametrize(
    ("memo_bytes", "computed"), [(10_000, "a bb ccc"), (0, "a bb ccc a")]
)
def test_cache_eviction_does_not_change_results(monkeypatch, memo_bytes, computed):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", memo_bytes)
    misses = []
    cache = tokens.SegmentCache(
        lambda keys: misses.extend(keys) or pa.array(map(len, keys), pa.int64())
    )
    for block in ([b"a", b"bb"], [b"ccc", b"bb"], [b"bb", b"a"]):
        assert cache.look_up(pa.array(block, pa.large_binary())).tolist() == list(
            map(len, block)
        )
    assert misses == computed.split()


def test_read_tokenizer_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        tokens.read_tokenizer(
            str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )


def test_read_tokenizer_disables_truncation(tmp_path):
    truncating_config = {
        **json.loads(tokens.read_tokenizer()),
        "truncation": {"max_length": 8},
    }
    (tmp_path / "short.json").write_text(json.dumps(truncating_config))
    assert (
        json.loads(tokens.read_tokenizer(str(tmp_path / "short.json")))["truncation"]
        is None
    )
