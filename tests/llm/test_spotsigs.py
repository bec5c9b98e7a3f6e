"""Tests for SpotSigs signatures and pruned Jaccard similarity against a Python reference."""

import random
import re
from itertools import combinations, islice

import pytest
import regex
from pyspark.sql import functions as F

from millrace.llm import spotsigs
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan, collect_rows

ANCHORS = set(spotsigs.ANCHORS)


def plain_signatures(text: str | None, length: int = 2, distance: int = 1) -> frozenset:
    words = regex.findall(r"[^\p{Z}\p{P}\p{S}\p{Cc}]+", (text or "").lower())

    def build_chain(pos: int, stopwords: set[str]) -> list[str]:
        following = (
            words[n] for n in range(pos + 1, len(words)) if words[n] not in stopwords
        )
        return list(islice(following, distance - 1, length * distance, distance))

    anchor_positions = [pos for pos, word in enumerate(words) if word in ANCHORS]
    signatures = {
        (words[pos], *chain)
        for pos in anchor_positions
        if (chain := build_chain(pos, ANCHORS))
    }
    return frozenset(
        signatures
        or {(word, *build_chain(pos, set())) for pos, word in enumerate(words)}
        or {()}
    )


@pytest.mark.parametrize(("length", "distance"), [(2, 1), (3, 2)])
def test_produces_one_hash_per_signature(spark, length, distance):
    rows = [
        *make_edge_case_documents(),
        (20, "of the"),
        (21, "The Cat, of the hat; THE cat hat is a"),
    ]
    signatures = spotsigs.signatures(F.col("text"), length, distance)
    expected = [
        (doc_id, len(plain_signatures(text, length, distance))) for doc_id, text in rows
    ]
    assert_rows_equal(
        documents(spark, rows).select("doc_id", F.size(signatures)), expected
    )


def test_fingerprint_ignores_page_boilerplate(spark):
    article = "The storm closed a mountain road for three long days."
    texts = [
        article,
        f"Home | News | Login\n{article.upper()}\nContact Imprint",
        f"The old {article}",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, enumerate([*texts, None, "", "?"]))
    )
    fingerprints_df = spotsigs.fingerprint_documents(docs_df.repartition(2))
    fingerprints = [
        fingerprint for *_, fingerprint in sorted(collect_rows(fingerprints_df))
    ]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        2,
        3,
        3,
        3,
    ]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(fingerprints_df))


def test_pair_at_exact_threshold_is_not_pruned(spark):
    pairs = [
        (list(range(4 * n)), list(range(5 * n + extra)))
        for n in (1, 5, 16)
        for extra in (0, 1)
    ]
    pairs_df = create_df(spark, pairs, "a array<long>, b array<long>")
    assert_rows_equal(
        pairs_df.select(spotsigs.pruned_jaccard(pairs_df.a, pairs_df.b)),
        [(0.8,), (None,)] * 3,
    )


@pytest.mark.parametrize("threshold", [0.4, 0.8, 1.0])
def test_pruning_has_no_false_negatives(spark, threshold):
    rng, texts = random.Random(0), [None, "", "menu only", "menu only"]
    for _ in range(12):
        words = generate_text(rng, rng.randint(10, 200)).split()
        texts += [" ".join(words[rng.randint(0, len(words) // 2) :]) for _ in range(6)]
    fingerprints_df = spotsigs.fingerprint_documents(documents(spark, enumerate(texts)))
    signatures = {
        digest: plain_signatures(texts[doc_id])
        for doc_id, _, digest in collect_rows(fingerprints_df)
    }
    pairs = combinations(sorted(signatures), 2)
    scored = [
        (a, b, len(signatures[a] & signatures[b]) / len(signatures[a] | signatures[b]))
        for a, b in pairs
    ]
    expected = [pair for pair in scored if pair[2] >= threshold]
    assert_rows_equal(
        spotsigs.find_similar_fingerprints(fingerprints_df, threshold), expected
    )


def test_splitting_skewed_bucket_preserves_near_duplicate_pairs(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(spotsigs, "_SETS_PER_LANE", 3)
    shared_prefix = " ".join(f"the common phrase{n}" for n in range(8))
    texts = [f"{shared_prefix} the ending number{n}" for n in range(10)]
    fingerprints_df = spotsigs.fingerprint_documents(documents(spark, enumerate(texts)))
    pairs = combinations(
        sorted(digest for *_, digest in collect_rows(fingerprints_df)), 2
    )
    assert_rows_equal(
        spotsigs.find_similar_fingerprints(fingerprints_df),
        [(*pair, 0.8) for pair in pairs],
    )


def test_compare_texts_matches_reference_jaccard(spark):
    texts = [text for _, text in make_edge_case_documents(long_words=3_000)]
    pairs = [
        *zip(texts, texts[1:]),
        *((text, text and text[:-40]) for text in texts),
        (None, None),
    ]
    pairs_df = with_conflicting_columns(
        create_df(spark, pairs, "text string, earlier string")
    )
    compared_df = spotsigs.compare_texts(pairs_df.repartition(2), ["earlier"])

    signature_pairs = [map(plain_signatures, pair) for pair in pairs]
    similarities = [
        len(left & right) / len(left | right) for left, right in signature_pairs
    ]
    same_fingerprint = F.col("fingerprint") == F.col("earlier_fingerprint")
    assert_rows_equal(
        compared_df.select(
            "text",
            "earlier",
            "near_earlier",
            "earlier_is_near_copy",
            same_fingerprint,
            "row",
        ),
        [
            (*pair, score, score >= 0.8, score == 1, "row")
            for pair, score in zip(pairs, similarities)
        ],
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(compared_df))


def test_compare_texts_tokenizes_each_column_once(spark):
    pairs_df = create_df(
        spark, [("a cat", "a hat")], "text string, earlier string"
    ).repartition(2)
    assert (
        get_physical_plan(spotsigs.compare_texts(pairs_df, ["earlier"])).count("split(")
        == 2
    )


def test_empty_input_returns_no_pairs(spark):
    fingerprints_df = spotsigs.fingerprint_documents(documents(spark, []))
    assert_rows_equal(spotsigs.find_similar_fingerprints(fingerprints_df), [])
    assert_rows_equal(
        spotsigs.compare_texts(
            create_df(spark, [], "text string, old string"), ["old"]
        ),
        [],
    )
