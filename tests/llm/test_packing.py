"""Tests that packing preserves tokens, respects capacity and is about as dense as serial best fit."""

import bisect
import random
import struct
import zlib
from collections import Counter

import pytest

from millrace.llm.packing import assemble_sequences, pack_best_fit
from millrace.llm.pieces import tokenize_into_pieces
from millrace.llm.plans import packed_pieces
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_rows


def encode_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def cut(tokenizer, rows: list[tuple], max_tokens: int):
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, stop in enumerate(
            reversed(range(len(token_ids), 0, -max_tokens))
        ):
            start = max(stop - max_tokens, 0)
            yield doc_id, piece_index, start, stop - start, encode_token_ids(
                token_ids[start:stop]
            )


def count_best_fit_bins(lengths: list[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_well_packed(packed_df, capacity: int) -> None:
    placements = sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    )
    sequence_lengths = Counter()
    for sequence_id, offset, length in placements:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert all(total <= capacity for total in sequence_lengths.values())
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    assert (
        len(sequence_lengths)
        <= 1.02 * count_best_fit_bins([length for *_, length in placements], capacity)
        + 1
    )


def test_packs_every_piece_in_corpus(spark, corpus_dir, tokenizer):
    packed_df = packed_pieces(spark, corpus_dir)
    pieces = cut(tokenizer, stored_rows(corpus_dir, "documents"), 2048)
    expected = [(*piece, zlib.crc32(encoded_ids)) for *piece, encoded_ids in pieces]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert_well_packed(packed_df, 2048)


@pytest.mark.parametrize("limit", [1, 2, 1_000])
def test_splits_edge_case_rows_with_remainder_first(spark, tokenizer, limit):
    rows = make_edge_case_documents(long_words=2_000)
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, rows)), limit, end_id=0
    )
    assert_rows_equal(pieces_df, cut(tokenizer, rows, limit))


def test_assigns_pieces_to_best_fitting_bins_in_rank_order(spark):
    pieces_df = create_df(
        spark, enumerate([60, 70, 80, 25, 25, 20]), "doc_id long, length long"
    )
    packed_rows = collect_rows(pack_best_fit(pieces_df, 100))
    doc_id_groups = {
        frozenset(row[0] for row in packed_rows if row[2] == other[2])
        for other in packed_rows
    }
    assert doc_id_groups == {frozenset(pair) for pair in [(1, 3), (0, 4), (2, 5)]}


def test_packs_skewed_lengths_across_multiple_ranges(spark, as_if_large):
    rng = random.Random(0)
    lengths = [(7,)] * 400 + [(rng.randint(1, 40),) for _ in range(800)]
    packed_df = pack_best_fit(
        create_df(spark, lengths, "length int"), 40, rows_per_range=30
    )
    assert_rows_equal(packed_df.select("length"), lengths)
    assert_well_packed(packed_df, 40)


def test_preserves_extra_columns_of_small_duplicate_pieces(spark):
    pieces_df = with_conflicting_columns(
        create_df(spark, [(1, "old")] * 900, "length long, offset string")
    )
    packed_df = pack_best_fit(pieces_df, 300)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), collect_rows(pieces_df.drop("offset"))
    )
    assert_rows_equal(
        packed_df.groupBy("sequence_id").count(),
        [(sequence_id, 300) for sequence_id in range(3)],
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_best_fit(create_df(spark, [(5,), (length,)], "length long"), 10)


def test_assemble_sequences_concatenates_token_ids(spark, tokenizer):
    rows = [(1, "one two three"), (2, None)]
    sequences_df = assemble_sequences(
        pack_best_fit(tokenize_into_pieces(documents(spark, rows), 5, 0), 5)
    )
    encoded_ids = encode_token_ids([*tokenizer.encode("one two three").ids, 0, 0])
    assert_rows_equal(sequences_df, [(0, encoded_ids, (1, 2), (4, 1))])
