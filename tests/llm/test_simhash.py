"""Tests for the SimHash pigeonhole search against an all-pairs fingerprint comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from millrace.llm.components import EDGE_SCHEMA, find_connected_components
from millrace.llm.hamming import find_near_duplicate_edges
from millrace.llm.pigeonhole import plan_partitions
from millrace.llm.plans import near_duplicate_groups, read_table
from millrace.llm.simhash import remove_near_duplicates, simhash_groups
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan, collect_rows


def compute_reference_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def compute_reference_groups(
    fingerprints: set[int], distance: int
) -> dict[int, set[int]]:
    groups = {value: {value} for value in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if ((a ^ b) % 2**64).bit_count() <= distance and groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def count_bit_cooccurrences(bits: np.ndarray, count: int) -> np.ndarray:
    return bits.T.astype(float) @ bits * count / len(bits)


def test_groups_match_all_pairs_comparison(spark, corpus_dir):
    fingerprints = {
        n: compute_reference_fingerprint(text)
        for n, text in stored_rows(corpus_dir, "documents")
    }
    groups = compute_reference_groups(set(fingerprints.values()), 4)
    min_doc_ids = {
        value: min(n for n in fingerprints if fingerprints[n] in groups[value])
        for value in groups
    }
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids[value])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows_equal(near_duplicate_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("distance", "partitions", "tile_side"),
    [(4, 3, 5), (4, 6, 1_000), (3, 2, 20), (0, 3, 5)],
)
def test_components_are_independent_of_partitioning_and_tile_size(
    spark, as_if_large, distance, partitions, tile_side
):
    rng, fingerprints = random.Random(0), set()
    for cluster_size in [200, *[8] * 40]:
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randint(1, 5)) for _ in range(cluster_size)
        )
        fingerprints |= {
            (centre ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
        }
    fingerprints_df = create_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    groups = compute_reference_groups(fingerprints, distance)
    assert_rows_equal(
        find_connected_components(
            find_near_duplicate_edges(fingerprints_df, distance, partitions, tile_side),
            len(fingerprints),
        ),
        [(value, min(group)) for value, group in groups.items() if value != min(group)],
    )


def test_long_chain_forms_single_component(spark, as_if_large):
    nodes = random.Random(0).sample(range(300), 300)
    edges_df = create_df(
        spark, [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])], EDGE_SCHEMA
    )
    assert_rows_equal(
        find_connected_components(edges_df, 300), [(node, 0) for node in range(1, 300)]
    )


@pytest.mark.parametrize("count", [0, 10**4, 10**7, 10**11])
def test_partition_plan_uses_each_bit_once_with_unequal_thresholds(count):
    bits = np.random.default_rng(0).integers(0, 2, (5_000, 64))
    plan = plan_partitions(
        count_bit_cooccurrences(bits, count), count, distance=4, partitions=3
    )
    assert sorted(bit for partition in plan for bit in partition.bits) == list(
        range(64)
    )
    assert sum(partition.threshold + 1 for partition in plan) == 5
    assert len({partition.threshold for partition in plan}) > 1


def test_correlated_bits_share_one_partition_with_independent_bits():
    bits = np.random.default_rng(0).integers(0, 2, (5_000, 64))
    correlated_bits = set(range(0, 64, 3))
    bits[:, sorted(correlated_bits)] = bits[:, :1]
    plan = plan_partitions(
        count_bit_cooccurrences(bits, 10**6), 10**6, distance=4, partitions=3
    )
    assert any(correlated_bits < set(partition.bits) for partition in plan)


def test_deduplication_keeps_one_row_per_group(spark):
    original = generate_text(random.Random(1), 3_000)
    rows = [
        *make_edge_case_documents(),
        (50, original),
        (None, original),
        (20, f"{original} and more"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    duplicates = {(1, ""), (2, rows[2][1]), (50, original), (None, original)}
    expected = {row for row in collect_rows(docs_df) if row[:2] not in duplicates}
    assert_rows_equal(remove_near_duplicates(docs_df), expected)
    groups_df = (
        simhash_groups(docs_df)
        .filter("NOT doc_id <=> component_id")
        .drop("fingerprint")
    )
    assert_rows_equal(groups_df, [(1, 0), (2, 0), (50, 20), (None, 20)])


def test_deduplication_shuffles_text_once(spark, as_if_large, odd_corpus):
    deduplicated_df = remove_near_duplicates(read_table(spark, odd_corpus, "documents"))
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(deduplicated_df)
    )
    assert (
        sum(bool(re.search("row#|first#|text#", columns)) for columns in shuffle_inputs)
        == 1
    )
