"""Link all 64-bit fingerprints within a given Hamming distance using multi-index hashing.

For each bit partition in the plan, a fingerprint is indexed in its *home* bucket, keyed by its
masked bits, and probes the lower-keyed buckets within the partition's threshold. Every probe and
home fingerprint that share a bucket form a candidate pair, which is verified on all 64 bits. Hot
buckets are salted into tiles to spread them across tasks. Each task returns a spanning forest of
the edges it finds, never the full set of pairs.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    bounded_slices,
    expand_runs,
    lengths_to_offsets,
    run_start_mask,
)
from millrace.llm.components import EDGE_SCHEMA, build_local_stars
from millrace.llm.pigeonhole import FINGERPRINT_BITS, BitPartition, plan_partitions
from millrace.llm.tasks import Batches, map_batches, map_groups
from millrace.sources.scratch import materialize

NUM_BIT_PARTITIONS = 3

# Buckets with more home fingerprints than this are split into tiles of about this many per side.
TILE_SIDE = 2_000

_CANDIDATES_PER_BATCH = 1 << 19
_TILE_KEY_COLUMNS = ("partition", "bucket", "home_lane", "probe_lane")


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    distance: int,
    num_bit_partitions: int = NUM_BIT_PARTITIONS,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return edges over distinct ``fingerprint`` values with the same components as all near pairs."""
    plan = plan_partitions(
        _count_bit_pairs(fingerprints),
        fingerprints.count(),
        distance,
        num_bit_partitions,
    )
    plan = [partition for partition in plan if partition.threshold >= 0]
    buckets = F.array(
        *(
            F.col("fingerprint").bitwiseAND(_signed_long_literal(part.mask))
            for part in plan
        )
    )
    home_buckets = fingerprints.select(
        "fingerprint", F.posexplode(buckets).alias("partition", "bucket")
    )
    salt_counts = materialize(
        _compute_hot_bucket_salts(home_buckets, plan, tile_side), "crowded-buckets"
    )
    tiles = _replicate_to_tiles(_generate_probes(home_buckets, plan), salt_counts)
    return map_groups(
        tiles,
        _TILE_KEY_COLUMNS,
        partial(_verify_candidates, distance=distance),
        EDGE_SCHEMA,
    )


def _count_bit_pairs(fingerprints: DataFrame) -> np.ndarray:
    """Count the fingerprints that have both bits set, for every pair of bit positions."""

    def count_cooccurrences(batches: Batches) -> Batches:
        total = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
        for batch in batches:
            raw_bytes = batch["fingerprint"].to_numpy().astype("<i8").view(np.uint8)
            bits = (
                np.unpackbits(raw_bytes, bitorder="little")
                .reshape(-1, FINGERPRINT_BITS)
                .astype(float)
            )
            total += bits.T @ bits
        yield pa.record_batch({"cell": np.arange(total.size), "count": total.ravel()})

    partial_counts = map_batches(
        fingerprints.select("fingerprint"),
        count_cooccurrences,
        "cell long, count double",
    )
    cooccurrences = np.zeros(FINGERPRINT_BITS * FINGERPRINT_BITS)
    for cell, total in partial_counts.groupBy("cell").sum("count").collect():
        cooccurrences[cell] = total
    return cooccurrences.reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)


def _generate_probes(
    home_buckets: DataFrame, plan: Sequence[BitPartition]
) -> DataFrame:
    """Emit each row for its own bucket (``is_home``) and for neighbouring buckets with lower keys."""
    flip_masks = F.array(
        *(F.lit(np.fromiter(part.flips(), np.uint64).view(np.int64)) for part in plan)
    )
    probe_bucket = F.col("bucket").bitwiseXOR(F.col("flip"))
    return (
        home_buckets.withColumn("flip", F.explode(flip_masks[F.col("partition")]))
        .filter(probe_bucket <= F.col("bucket"))
        .withColumns({"bucket": probe_bucket, "is_home": F.col("flip") == 0})
        .drop("flip")
    )


def _compute_hot_bucket_salts(
    home_buckets: DataFrame, plan: Sequence[BitPartition], tile_side: int
) -> DataFrame:
    """Compute the home-side and probe-side salt counts for each bucket probed by a hot bucket."""
    hot_buckets = (
        home_buckets.groupBy("partition", "bucket")
        .count()
        .filter(F.col("count") > tile_side)
    )
    home_count = F.when(F.col("is_home"), F.col("count"))
    return (
        _generate_probes(hot_buckets, plan)
        .groupBy("partition", "bucket")
        .agg(
            F.ceil(F.sum(home_count) / tile_side).cast("int").alias("home_lanes"),
            F.ceil(F.sum("count") / tile_side).cast("int").alias("probe_lanes"),
        )
    )


def _replicate_to_tiles(probes: DataFrame, salt_counts: DataFrame) -> DataFrame:
    """Replicate probes across a column of their bucket's tile grid, and home entries across a row."""
    num_home_salts, num_probe_salts = (
        F.coalesce(name, F.lit(1)) for name in ("home_lanes", "probe_lanes")
    )
    sides = F.when(F.col("is_home"), F.lit([True, False])).otherwise(F.lit([False]))
    is_home = F.col("as_home")
    replica_salt = F.col("other_lane")
    hash_salt = F.pmod(
        F.hash("fingerprint"),
        F.when(is_home, num_home_salts).otherwise(num_probe_salts),
    )
    replica_salts = F.sequence(
        F.lit(0), F.when(is_home, num_probe_salts).otherwise(num_home_salts) - 1
    )
    return (
        probes.join(salt_counts, ["partition", "bucket"], "left")
        .withColumn("as_home", F.explode(sides))
        .withColumn("other_lane", F.explode(replica_salts))
        .select(
            "partition",
            "bucket",
            F.when(is_home, hash_salt).otherwise(replica_salt).alias("home_lane"),
            F.when(is_home, replica_salt).otherwise(hash_salt).alias("probe_lane"),
            is_home.alias("is_home"),
            "fingerprint",
        )
    )


def _verify_candidates(tiles: pa.Table, distance: int) -> Batches:
    tile_ids = (
        np.cumsum(run_start_mask(*(tiles[key].to_numpy() for key in _TILE_KEY_COLUMNS)))
        - 1
    )
    fingerprints = tiles["fingerprint"].to_numpy()
    is_home = tiles["is_home"].to_numpy()
    home_fingerprints = fingerprints[is_home]
    probes = fingerprints[~is_home]
    probe_tile_ids = tile_ids[~is_home]
    home_counts = np.bincount(tile_ids[is_home], minlength=tile_ids[-1] + 1)
    home_offsets = lengths_to_offsets(home_counts)[probe_tile_ids]
    candidate_counts = home_counts[probe_tile_ids]
    nodes = parents = np.empty(0, np.int64)
    for batch in bounded_slices(candidate_counts, _CANDIDATES_PER_BATCH):
        left = np.repeat(probes[batch], candidate_counts[batch])
        right = home_fingerprints[
            expand_runs(home_offsets[batch], candidate_counts[batch])
        ]
        is_match = (left != right) & (
            np.bitwise_count((left ^ right).view(np.uint64)) <= distance
        )
        nodes, parents = build_local_stars(
            np.append(nodes, left[is_match]), np.append(parents, right[is_match])
        )
    yield pa.record_batch({"node": nodes, "parent": parents})


def _signed_long_literal(unsigned: int) -> Column:
    return F.lit(int(np.uint64(unsigned).view(np.int64))).cast("long")
