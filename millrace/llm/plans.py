"""Predefined reports over a corpus directory, each a function of ``(spark, corpus_dir)``.

A corpus directory contains the Parquet tables ``documents`` (doc_id, text), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Each report
applies one operator to a whole table and summarises large outputs as counts and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import quality, toxicity
from millrace.llm.archive_reader import read_index, read_records
from millrace.llm.archive_writer import write_archives
from millrace.llm.decontamination import find_verbatim_matches
from millrace.llm.labels import TrainingSample, held_out, training_sample
from millrace.llm.licenses import scan_licenses
from millrace.llm.packing import pack_best_fit
from millrace.llm.pieces import tokenize_into_pieces
from millrace.llm.simhash import simhash_groups
from millrace.llm.token_counts import count_tokens
from millrace.llm.url_filter import ALLOW, BLOCK, index_rules, classify_urls
from millrace.llm.warc_records import RESPONSE, REVISIT
from millrace.operators.frames import create_small_df
from millrace.operators.skew import salted_join
from millrace.sources.scratch import materialize, new_scratch_path

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

TOKEN_LIMIT = 1_024
SEQUENCE_TOKENS = 2_048
END_OF_DOCUMENT = 0


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def load_training_sample(
    spark: SparkSession, corpus_dir: str, label: str
) -> TrainingSample:
    """Load training examples for ``label`` from the corpus's labelled documents."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    return training_sample(docs, labels, label)


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_table(spark, corpus_dir, "pages"), index_rules(rules))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    model = toxicity.ToxicityModel.fit(load_training_sample(spark, corpus_dir, "toxic"))
    scores = toxicity.score_toxicity(read_table(spark, corpus_dir, "documents"), model)
    return _with_prediction(scores, toxicity.THRESHOLD)


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its near-duplicate group's smallest doc_id."""
    groups = simhash_groups(read_table(spark, corpus_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def license_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report where each document mentions a licence name, and any licences matched by notice.

    The score is 1 if the document names a licence, otherwise its best notice score, or 0 if none.
    """
    matches_df = scan_licenses(read_table(spark, corpus_dir, "documents"))
    num_mentions = F.size("places")
    return matches_df.select(
        "doc_id",
        "n_words",
        num_mentions.cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        _join_sorted_distinct(F.col("places.label")).alias("base_labels"),
        _join_sorted_distinct(F.concat("places.label", "notices.label")).alias(
            "labels"
        ),
        F.greatest(
            (num_mentions > 0).cast("double"), F.array_max("notices.score")
        ).alias("score"),
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality with a network trained without the held-out labels."""
    model = quality.QualityModel.fit(load_training_sample(spark, corpus_dir, "quality"))
    scores = quality.score_quality(read_table(spark, corpus_dir, "documents"), model)
    return _with_prediction(scores, quality.THRESHOLD)


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    docs = read_table(spark, corpus_dir, "documents")
    pieces = tokenize_into_pieces(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    checksummed_df = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_best_fit(checksummed_df, SEQUENCE_TOKENS)


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words that match the benchmark verbatim, and the items they match."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_distinct(F.array_compact("matches.item_id"))
    return find_verbatim_matches(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(_join_sorted_distinct(item_ids), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return each page's payload size and digest."""
    pages = read_table(spark, corpus_dir, "pages")
    records = read_records(
        read_index(write_archives(pages, new_scratch_path(spark, "archives")))
    )
    payload_bytes = F.octet_length("payload").cast("long").alias("payload_bytes")
    payload_stats = F.struct(
        payload_bytes, F.sha1("payload").alias("payload_digest")
    ).alias("measures")
    metadata_cols = (
        "page_id",
        "record_type",
        "refers_to",
        "record_id",
        "refers_to_record",
    )
    stats_df = materialize(records.select(*metadata_cols, payload_stats), "records")
    responses, revisits = (
        stats_df.filter(F.col("record_type") == t) for t in (RESPONSE, REVISIT)
    )
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"), "measures"
    )
    revisits = revisits.drop("measures")
    revisits = salted_join(revisits, originals.distinct(), ["refers_to_record"], "left")
    combined_df = responses.unionByName(revisits)
    return combined_df.select("page_id", "measures.*", "record_type", "refers_to")


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    counts = count_tokens(read_table(spark, corpus_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted)


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")
