"""Split labelled documents into a one-third holdout and a bounded classifier training sample."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.tasks import to_utf8_bytes
from millrace.llm.texts import TextBatch
from millrace.operators.frames import create_small_df
from millrace.sources.scratch import staged

MAX_ROWS_PER_CLASS = 2_500
MAX_BYTES_PER_CLASS = 8 << 20


@dataclass(frozen=True)
class TrainingSample:
    """Full texts with labels and weights. A weight is the number of labelled texts represented."""

    texts: TextBatch
    labels: np.ndarray
    weights: np.ndarray


def held_out() -> Column:
    """Return whether a document is in the holdout set. A null doc_id is not held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def training_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int = MAX_ROWS_PER_CLASS,
    max_bytes: int = MAX_BYTES_PER_CLASS,
) -> TrainingSample:
    """Sample up to ``max_rows`` distinct texts and ``max_bytes`` per class, excluding the holdout.

    Texts are selected in hash order, so the sample does not depend on partitioning.
    Labels other than 0 and 1 are ignored, and a text with both labels is treated as 1.
    """
    text = to_utf8_bytes("text")
    digest = F.xxhash64(to_utf8_bytes("text")).alias("digest")
    train_labels = labels.filter(~held_out()).select(
        "doc_id", F.col(label).cast("int").alias("label")
    )
    doc_metadata = docs.select("doc_id", digest, F.octet_length(text).alias("size"))
    candidates = (
        doc_metadata.join(train_labels.filter(F.col("label").isin(0, 1)), "doc_id")
        .groupBy("digest")
        .agg(F.max("label").alias("label"), F.max("size").alias("size"))
    )
    selected = []
    with staged(candidates, "labelled") as candidates:
        for class_label, class_count in candidates.groupBy("label").count().collect():
            class_candidates = candidates.filter(F.col("label") == class_label).orderBy(
                "digest"
            )
            digests = _select_within_budget(
                class_candidates.select("digest", "size").take(max_rows), max_bytes
            )
            selected += [
                (text_digest, class_label, class_count / len(digests))
                for text_digest in digests
            ]
    selected = create_small_df(
        docs.sparkSession, selected, "digest long, label int, weight double"
    )
    sampled_docs = docs.select(digest, text.alias("text")).join(
        F.broadcast(selected), "digest"
    )
    sample = sampled_docs.distinct().toArrow().sort_by("digest")
    texts = TextBatch.of(sample["text"].to_pylist())
    return TrainingSample(
        texts, sample["label"].to_numpy() == 1, sample["weight"].to_numpy()
    )


def _select_within_budget(
    candidates: list[tuple[int, int]], budget_bytes: int
) -> list[int]:
    digests = []
    for digest, size in candidates:
        if size <= budget_bytes:
            digests.append(digest)
            budget_bytes -= size
    return digests
