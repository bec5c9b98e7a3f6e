"""Near-duplicate detection with 64-bit SimHash fingerprints of word shingles.

Text is split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set in
more than half of the shingles' XXH64 hashes, so a tie gives 0. A text shorter than the shingle size
forms a single shingle. Null, empty and blank texts have fingerprint 0 and are matched like any
other. Fingerprints are deduplicated before the search, so any number of copies counts as one.
"""

from collections.abc import Iterable
from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from millrace.llm.arrays import lengths_to_run_ids
from millrace.llm.components import find_connected_components
from millrace.llm.hamming import find_near_duplicate_edges
from millrace.llm.tasks import map_text_blocks, repartition_for_row_count
from millrace.llm.texts import TextBatch
from millrace.operators.skew import salted_join
from millrace.sources.scratch import materialize, staging

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint (signed long) and component_id for each row, including duplicates.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is
    the smallest doc_id in the connected component, and is null only if all its doc_ids are null.
    """
    grouped_df = _with_group_representatives(docs, shingle_words, max_distance)
    component_id = F.col("leader.doc_id").alias("component_id")
    return grouped_df.select("document.doc_id", "fingerprint", component_id)


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, choosing the smallest doc_id and preserving all columns."""
    grouped_df = _with_group_representatives(docs, shingle_words, max_distance)
    # A string join key, unlike a struct, lets the join reuse the deduplication shuffle.
    representatives = grouped_df.select(
        F.col("leader").cast("string").alias("document")
    ).distinct()
    keyed_df = docs.select(
        _document_key().cast("string").alias("document"), F.struct("*").alias("row")
    )
    return (
        keyed_df.dropDuplicates(["document"])
        .join(representatives, "document", "left_semi")
        .select("row.*")
    )


def fingerprints(texts: TextBatch, shingle_words: int) -> np.ndarray:
    """Compute the SimHash fingerprint of each text as a signed 64-bit integer."""
    hashes = [
        np.fromiter(
            map(xxh64_intdigest, _iter_shingles(text, shingle_words), repeat(_SEED)),
            np.uint64,
        )
        for text in texts.lower()
    ]
    shingle_counts = np.array([len(text_hashes) for text_hashes in hashes])
    bin_offsets = lengths_to_run_ids(shingle_counts) * 256
    majority_bits = []
    for byte in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T:
        histogram = np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        majority_bits.append(2 * (histogram @ _BYTE_TO_BITS) > shingle_counts[:, None])
    return np.packbits(np.hstack(majority_bits)).view(np.int64)


def _iter_shingles(text: bytes, size: int) -> Iterable[bytes]:
    words = text.split()
    return map(
        b" ".join, zip(*(words[start:] for start in range(min(size, len(words)))))
    )


def _document_key() -> Column:
    """Build a key that distinguishes documents with null or duplicate ids; sorts by id, nulls last."""
    is_id_null = F.col("doc_id").isNull().alias("no_id")
    return F.struct(is_id_null, "doc_id", F.xxhash64("text").alias("version"))


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and group's smallest key (``leader``)."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("a shingle needs a word, and a distance cannot be negative")
    fingerprint_fn = partial(fingerprints, shingle_words=shingle_words)
    fingerprint = map_text_blocks(docs.sparkSession, fingerprint_fn, "long").alias(
        "fingerprint"
    )
    fingerprints_df = materialize(
        docs.select(_document_key().alias("document"), fingerprint), "fingerprints"
    )
    row_count = fingerprints_df.count()
    with staging("simhash") as stage:
        distinct_df = fingerprints_df.groupBy("fingerprint").agg(
            F.min("document").alias("first")
        )
        distinct_df = stage(repartition_for_row_count(distinct_df, row_count))
        roots = find_connected_components(
            find_near_duplicate_edges(distinct_df, max_distance), row_count
        )
        root = F.coalesce("parent", "fingerprint").alias("root")
        joined_df = distinct_df.join(
            roots, F.col("fingerprint") == F.col("node"), "left"
        )
        components_df = stage(
            repartition_for_row_count(
                joined_df.select("fingerprint", "first", root), row_count
            )
        )
        representatives = components_df.groupBy("root").agg(
            F.min("first").alias("leader")
        )
        lookup_df = salted_join(
            components_df, representatives, ["root"], "inner"
        ).select("fingerprint", "leader")
        lookup_df = materialize(
            repartition_for_row_count(lookup_df, row_count), "simhash-groups"
        )
    return salted_join(fingerprints_df, lookup_df, ["fingerprint"], "inner")
