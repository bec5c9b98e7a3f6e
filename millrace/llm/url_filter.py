"""Classify URLs against any number of allow and block rules, without shuffling the pages.

Spark writes the rules to shards sorted by 64-bit xxHash digest. Tasks memory-map the shards, so
workers on the same machine share a single copy. Lookups binary-search a batch of digests and then
compare the stored keys, so a hash collision never affects a verdict.
"""

import math
import posixpath
import string
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import expand_runs
from millrace.llm.storage import create_file, open_memory_mapped
from millrace.llm.tasks import Batches, map_groups
from millrace.sources.files import FileSystemClient
from millrace.sources.scratch import cached, new_scratch_path

ALLOW, BLOCK = "allow", "block"

KEYS_PER_SHARD = 1_000_000

# An index up to this size is copied to each executor's disk; a larger one is read in place.
MAX_BROADCAST_BYTES = 4 << 30

# Must match the seed of Spark's xxhash64, which computes the stored digests.
_SEED = 42
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_DECISION = pa.struct([("rule", pa.string()), ("verdict", pa.string())])


@dataclass(frozen=True)
class RuleIndex:
    """Shard locations and metadata for an index of URL rules.

    Each rule's verdict is keyed by host and path. Each host also has its own entry listing the path
    lengths of its rules, so only path prefixes of those lengths need a lookup.
    """

    shards: dict[int, str]
    shard_count: int
    shipped: bool
    longest_host: int
    digest_bits: int

    def decide(self, hosts: Sequence[str], paths: Sequence[str]) -> list[dict | None]:
        """Return the longest matching rule and its verdict for each URL, or None if unmatched."""
        domains = [
            (row, name)
            for row, host in enumerate(hosts)
            for name in self._domains(host)
        ]
        candidates = []
        for i, lengths in self._find([name for _, name in domains], "path_lengths"):
            row, name = domains[i]
            candidates += [
                (row, name, paths[row][:n]) for n in lengths if n <= len(paths[row])
            ]
        candidates.sort(key=lambda rule: (len(rule[1]) + len(rule[2]), len(rule[1])))
        rule_keys = [name + path for _, name, path in candidates]
        decisions: list[dict | None] = [None] * len(hosts)
        for i, verdict in sorted(self._find(rule_keys, "verdict")):
            decisions[candidates[i][0]] = {"rule": rule_keys[i], "verdict": verdict}
        return decisions

    def _domains(self, host: str) -> list[str]:
        """Return the host and its parent domains, skipping any longer than ``longest_host``."""
        labels = host[-self.longest_host - 1 :].split(".")
        skip_first = len(host) > self.longest_host
        return [".".join(labels[start:]) for start in range(skip_first, len(labels))]

    def _find(self, keys: Sequence[str], column: str) -> Iterator[tuple]:
        """Yield (position in ``keys``, value) for each key stored with a non-null ``column``."""
        hashes = (xxhash.xxh64_intdigest(key.encode(), _SEED) for key in keys)
        digests = (
            np.fromiter(hashes, np.uint64, len(keys)).view(np.int64)
            >> 64 - self.digest_bits
        )
        shard_ids = digests % self.shard_count
        queries = pa.array(keys, pa.string())
        for shard_id in self.shards.keys() & set(shard_ids.tolist()):
            shard = self._open(shard_id)
            indices = np.flatnonzero(shard_ids == shard_id)
            shard_digests = shard["digest"].to_numpy()
            starts = np.searchsorted(shard_digests, digests[indices], "left")
            counts = np.searchsorted(shard_digests, digests[indices], "right") - starts
            indices = np.repeat(indices, counts)
            hits = shard.take(expand_runs(starts, counts))
            matched = pc.and_(
                pc.equal(hits["key"], queries.take(indices)), hits[column].is_valid()
            )
            yield from zip(
                indices[np.asarray(matched)], hits[column].filter(matched).to_pylist()
            )

    def _open(self, shard_id: int) -> pa.RecordBatch:
        path = self.shards[shard_id]
        source = open_memory_mapped(
            SparkFiles.get(posixpath.basename(path)) if self.shipped else path
        )
        return pa.ipc.open_file(source).get_batch(0)


def index_rules(
    rules: DataFrame,
    keys_per_shard: int = KEYS_PER_SHARD,
    max_shipped_bytes: int = MAX_BROADCAST_BYTES,
    digest_bits: int = 64,
) -> RuleIndex:
    """Build an index of ``rules`` (host, path, verdict) in the shared scratch directory.

    A null path is treated as empty and matches every URL on the host. Rules with no host, or with a
    verdict other than allow or block, are ignored. If a rule has both verdicts, block takes
    precedence. Lowering ``digest_bits`` causes more collisions but does not change the results.
    """
    spark = rules.sparkSession
    index_dir = FileSystemClient(spark).absolute(new_scratch_path(spark, "url-rules"))

    def write_shards(entries: pa.Table) -> Batches:
        for shard_id in pc.unique(entries["shard"]).to_pylist():
            shard = entries.filter(pc.field("shard") == shard_id).drop_columns("shard")
            path = f"{index_dir}/rules-{uuid.uuid4().hex}.arrow"
            with create_file(path) as sink, pa.ipc.new_file(
                sink, shard.schema
            ) as writer:
                writer.write_table(shard.sort_by("digest").combine_chunks())
            yield pa.record_batch(
                {"shard": [shard_id], "path": [path], "size": [shard.nbytes]}
            )

    with cached(_build_index_entries(rules)) as entries:
        host_length = F.when(F.col("path_lengths").isNotNull(), F.length("key"))
        key_count, max_host_length = entries.agg(
            F.count("*"), F.max(host_length)
        ).first()
        shard_count = max(1, math.ceil(key_count / keys_per_shard))
        digest = F.shiftright(F.xxhash64("key"), 64 - digest_bits)
        keyed = entries.withColumns(
            {"digest": digest, "shard": F.pmod(digest, F.lit(shard_count))}
        )
        schema = "shard long, path string, size long"
        manifest = map_groups(keyed, ["shard"], write_shards, schema).collect()
    should_ship = sum(shard.size for shard in manifest) <= max_shipped_bytes
    if should_ship:
        for shard in manifest:
            spark.sparkContext.addFile(shard.path)
    shard_paths = {shard.shard: shard.path for shard in manifest}
    return RuleIndex(
        shard_paths, shard_count, should_ship, max_host_length or 0, digest_bits
    )


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Return page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url).

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest match wins, with ties broken by the
    longer host. Unmatched URLs get a null rule and the ``default`` verdict. Duplicate rows are
    classified independently.
    """

    @F.arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(index.decide(hosts.to_pylist(), paths.to_pylist()), _DECISION)

    url = F.coalesce("url", F.lit(""))
    parsed = pages.select(
        "page_id",
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    verdict = F.coalesce("decision.verdict", F.lit(default)).alias("verdict")
    classified = parsed.withColumn("decision", match_rules("host", "path"))
    return classified.select("page_id", "host", "path", "decision.rule", verdict)


def _build_index_entries(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    host_entries = valid_rules.select(
        host.alias("key"), F.length(path).alias("path_length")
    )
    rule_entries = valid_rules.select(F.concat(host, path).alias("key"), "verdict")
    lengths = F.when(F.count("path_length") > 0, F.collect_set("path_length"))
    entries = host_entries.unionByName(rule_entries, allowMissingColumns=True)
    return entries.groupBy("key").agg(
        F.max("verdict").alias("verdict"), lengths.alias("path_lengths")
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
