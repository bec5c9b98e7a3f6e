"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. It receives the previous stage's full output
and reads labels and the benchmark from the corpus directory ``sf_dir``. All stages except the last
are filters: they return input rows unchanged and preserve extra columns regardless of name. Every
stage processes texts without truncation, treats null text as empty and returns no rows for empty
input. Duplicate rows are evaluated independently, except in near-duplicate removal, which keeps one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.decontamination import remove_contaminated
from millrace.llm.packing import pack_best_fit
from millrace.llm.pieces import tokenize_into_pieces
from millrace.llm.plans import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    load_training_sample,
    read_table,
)
from millrace.llm.quality import QualityModel, remove_poor
from millrace.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, remove_near_duplicates
from millrace.llm.toxicity import ToxicityModel, remove_toxic
from millrace.sources.scratch import materialize, staging


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.7 or more. No-op if a class has no labelled text."""
    return remove_toxic(
        docs, ToxicityModel.fit(load_training_sample(spark, sf_dir, "toxic"))
    )


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a quality score below 0.5. No-op if a class has no labelled text."""
    return remove_poor(
        docs, QualityModel.fit(load_training_sample(spark, sf_dir, "quality"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest doc_id (nulls last) in each near-duplicate cluster.

    Texts with no words, including null, are treated as duplicates of each other.
    """
    return remove_near_duplicates(docs, SHINGLE_WORDS, MAX_DISTANCE)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or all of a shorter item.

    Texts with no words are kept, and benchmark items with no words match nothing.
    """
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, their checksum and its sequence position."""
    pieces = tokenize_into_pieces(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_best_fit(
        pieces.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet for the next stage to read."""
    *filter_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with staging("corpus") as materialize_stage:
        for _, stage in filter_stages:
            docs = materialize_stage(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
