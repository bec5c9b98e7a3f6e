"""SpotSigs fingerprints of a document's main text, using only built-in Spark functions.

A *signature* is a stopword, the anchor, plus the chain of content words that follows it. Anchors
are frequent in sentences and rare in menus and banners, so signatures ignore page boilerplate. A
document's fingerprint is its set of signatures. Two sets can be similar only if their lengths are
similar, so sets are partitioned by length to prune Jaccard comparisons.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.skew import salted_join
from millrace.sources.scratch import materialize, staged

# Articles, auxiliaries, conjunctions and prepositions of English, French, German and Spanish.
ANCHORS = """
    a an and are as at be been by for from had has have in is it of on
    that the this to was were with
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    als auf das dem den der die ein eine für im ist mit nicht sich und von zu
    al con del el es las los no para por se su una y
""".split()

CHAIN_WORDS = 2
SPOT_DISTANCE = 1
THRESHOLD = 0.8

# Spaces, punctuation, symbols and control characters. Letters unknown to the JVM stay in words.
_BETWEEN_WORDS = r"[\p{Z}\p{P}\p{S}\p{Cc}]+"

# Join keys (a rare signature or a candidate) shared by more sets than this are salted across tasks.
_SETS_PER_LANE = 1_000

# Tolerance that prevents rounding errors from pruning a pair exactly at the threshold.
_MARGIN = 1e-9


def signatures(
    text: Column, chain_words: int = CHAIN_WORDS, spot_distance: int = SPOT_DISTANCE
) -> Column:
    """Return the distinct signatures of a text as a sorted, non-empty array of 64-bit hashes.

    A chain takes every ``spot_distance``-th content word after its anchor, and is truncated at the
    end of the text. Case and punctuation are ignored. If no anchor is followed by a content word,
    every word starts a chain. Texts without words, including nulls, share a single signature.
    """

    def hash_chain(anchor: Column, words: Column, offset: Column) -> Column:
        steps = range(spot_distance - 1, chain_words * spot_distance, spot_distance)
        return F.xxhash64(anchor, *(F.get(words, offset + step) for step in steps))

    def extract_anchor_signatures(words: Column, content: Column) -> Column:
        anchor_positions = F.transform(
            words, lambda word, pos: F.when(word.isin(ANCHORS), pos)
        )

        def build_signature(pos: Column, anchor_idx: Column) -> Column:
            content_offset = pos - anchor_idx
            has_chain = content_offset + spot_distance <= F.size(content)
            return F.when(
                has_chain, hash_chain(F.get(words, pos), content, content_offset)
            )

        return F.array_compact(
            F.transform(F.array_compact(anchor_positions), build_signature)
        )

    def extract_signatures(words: Column) -> Column:
        content = F.filter(words, lambda word: ~word.isin(ANCHORS))
        anchor_sigs = _evaluate_once(
            content, lambda content: extract_anchor_signatures(words, content)
        )
        word_sigs = F.transform(
            words, lambda word, pos: hash_chain(word, words, pos + 1)
        )
        fallback = F.when(F.size(words) > 0, word_sigs).otherwise(
            F.array(F.xxhash64(F.lit("")))
        )
        return _evaluate_once(
            anchor_sigs, lambda sigs: F.when(F.size(sigs) > 0, sigs).otherwise(fallback)
        )

    words = F.array_remove(
        F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS), ""
    )
    return F.sort_array(F.array_distinct(_evaluate_once(words, extract_signatures)))


def length_partition(signature_set: Column, threshold: float = THRESHOLD) -> Column:
    """Partition sets by length so pairs that meet ``threshold`` are at most one partition apart.

    Every pair meets a threshold of 0, so that case uses a single partition.
    """
    if threshold <= _MARGIN:
        return F.lit(0)
    return F.floor(F.log(F.size(signature_set)) / -math.log(threshold - _MARGIN))


def pruned_jaccard(left: Column, right: Column, threshold: float = THRESHOLD) -> Column:
    """Return the Jaccard similarity of two signature sets, or null if it is below ``threshold``.

    The intersection is skipped when partitions or lengths show that the threshold cannot be met.
    """
    sizes = F.size(left), F.size(right)
    partition_distance = F.abs(
        length_partition(left, threshold) - length_partition(right, threshold)
    )
    is_candidate = (partition_distance <= 1) & (
        F.least(*sizes) / F.greatest(*sizes) >= threshold
    )

    def compute_similarity(overlap: Column) -> Column:
        similarity = overlap / (sizes[0] + sizes[1] - overlap)
        return F.when(similarity >= threshold, similarity)

    return F.when(
        is_candidate,
        _evaluate_once(F.size(F.array_intersect(left, right)), compute_similarity),
    )


def digest(signature_set: Column) -> Column:
    """Return the SHA-256 hex digest of a sorted signature set; equal sets have equal digests."""
    return F.sha2(F.concat_ws(",", signature_set.cast("array<string>")), 256)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return doc_id, signatures and fingerprint (their digest) per row, including duplicates."""
    signatures_df = docs.select("doc_id", signatures(F.col("text")).alias("signatures"))
    return signatures_df.withColumn("fingerprint", digest(F.col("signatures")))


def compare_texts(
    docs: DataFrame, other_cols: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Compare each row's ``text`` with ``other_cols``, such as a page with its earlier crawls.

    Adds the text's ``fingerprint`` and ``length_partition``. For each other column NAME, adds
    ``NAME_fingerprint``, the Jaccard similarity ``near_NAME`` and ``NAME_is_near_copy``, which is
    true if the similarity meets ``threshold``. Existing columns with these names are overwritten.
    Null text is treated as empty, texts without words compare equal, and duplicate rows are
    compared independently.
    """
    signature_sets = F.struct(
        *(signatures(F.col(name)).alias(name) for name in ("text", *other_cols))
    )
    signatures_df = docs.select(
        F.struct("*").alias("row"), signature_sets.alias("sets")
    )
    text_sigs = F.col("sets")["text"]
    new_cols = {
        "fingerprint": digest(text_sigs),
        "length_partition": length_partition(text_sigs, threshold),
    }
    for name in other_cols:
        other_sigs = F.col("sets")[name]
        new_cols[f"{name}_fingerprint"] = digest(other_sigs)
        new_cols[f"near_{name}"] = pruned_jaccard(text_sigs, other_sigs, threshold=0)
        new_cols[f"{name}_is_near_copy"] = pruned_jaccard(
            text_sigs, other_sigs, threshold
        ).isNotNull()
    passthrough_cols = (
        F.col("row")[name].alias(name) for name in docs.drop(*new_cols).columns
    )
    return signatures_df.select(
        *passthrough_cols, *(value.alias(name) for name, value in new_cols.items())
    )


def find_similar_fingerprints(
    fingerprints_df: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return fingerprint, other and similarity for distinct fingerprints that meet ``threshold``.

    ``fingerprints_df`` is the output of ``fingerprint_documents`` and maps documents to
    fingerprints, so duplicates are never expanded into pairs. Two sets are compared only if their
    partitions are equal or adjacent and they share one of their rarest signatures (prefix filter),
    with enough signatures remaining on both sides to meet the threshold (positional filter). These
    filters produce no false negatives.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    signatures_df = fingerprints_df.select("fingerprint", "signatures").dropDuplicates(
        ["fingerprint"]
    )
    signatures_df = materialize(signatures_df, "signatures")
    with staged(
        _select_rarest_signatures(signatures_df, threshold), "signature-index"
    ) as index:
        candidates = materialize(
            _find_candidate_pairs(index, threshold), "signature-candidates"
        )
    pairs_df = salted_join(
        candidates, signatures_df, ["fingerprint"], "inner", _SETS_PER_LANE
    )
    other_df = signatures_df.toDF("other", "other_signatures")
    pairs_df = salted_join(pairs_df, other_df, ["other"], "inner", _SETS_PER_LANE)
    similarity = pruned_jaccard(
        F.col("signatures"), F.col("other_signatures"), threshold
    )
    return pairs_df.select(
        "fingerprint", "other", similarity.alias("similarity")
    ).dropna()


def _find_candidate_pairs(index: DataFrame, threshold: float) -> DataFrame:
    """Find pairs sharing a rare signature whose similarity upper bound meets ``threshold``."""
    probe_partition = F.explode(
        F.sequence(F.col("partition") - 1, F.col("partition") + 1)
    ).alias("partition")
    other = F.struct("fingerprint", "size", "remaining").alias("other")
    probes = index.select("signature", probe_partition, other)
    max_overlap = F.least("remaining", "other.remaining")
    max_similarity = max_overlap / (F.col("size") + F.col("other.size") - max_overlap)
    return (
        salted_join(index, probes, ["signature", "partition"], "inner", _SETS_PER_LANE)
        .filter(
            (F.col("fingerprint") < F.col("other.fingerprint"))
            & (max_similarity >= threshold)
        )
        .select("fingerprint", F.col("other.fingerprint").alias("other"))
        .distinct()
    )


def _select_rarest_signatures(signatures_df: DataFrame, threshold: float) -> DataFrame:
    """Select enough of each set's rarest signatures that any similar set must share at least one.

    ``remaining`` counts the signature itself plus those after it in its set, ordered rarest first.
    """
    postings = signatures_df.select(
        "fingerprint",
        length_partition(F.col("signatures"), threshold).alias("partition"),
        F.size("signatures").alias("size"),
        F.explode("signatures").alias("signature"),
    )
    frequencies_df = salted_join(
        postings, postings.groupBy("signature").count(), ["signature"], "inner"
    )
    frequency_window = Window.partitionBy("fingerprint").orderBy(
        F.desc("count"), "signature"
    )
    # Signatures unique to one set sort last, so dropping them does not change other row numbers.
    shared_df = frequencies_df.filter(F.col("count") > 1)
    ranked_df = shared_df.withColumn("remaining", F.row_number().over(frequency_window))
    return ranked_df.filter(F.col("remaining") / F.col("size") >= threshold).drop(
        "count"
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, making Spark evaluate ``value`` once instead of at each reference."""
    return F.transform(F.array(value), func)[0]
