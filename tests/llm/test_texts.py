"""Tests for splitting text batches into words and batching blocks and groups for tasks."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm.tasks import map_groups, iter_text_blocks
from millrace.llm.texts import TextBatch
from millrace.session import session_settings
from tests.support import assert_rows_equal


@given(st.lists(st.none() | st.text("aZ9 .\né_`{", max_size=12), max_size=6))
def test_words_do_not_cross_text_boundaries(texts):
    words = TextBatch.of(texts).words()
    actual = np.split(np.array(words.items.to_pylist(), object), words.offsets[1:])[:-1]
    pattern = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    assert list(map(list, actual)) == [
        pattern.findall((text or "").encode()) for text in texts
    ]


def test_blocks_are_size_bounded_without_splitting_texts():
    texts = [b"a" * size for size in (600, 600, 5_000, 0, 0, 0, 0, 600)]
    blocks = [
        list(block) for _, block in iter_text_blocks(pa.array(texts), block_bytes=1_600)
    ]
    assert blocks == [texts[:2], texts[2:3], texts[3:6], texts[6:]]


def test_map_groups_does_not_split_groups_at_batch_boundaries(spark):
    def count_rows_by_key(table: pa.Table):
        return table.group_by("key").aggregate([([], "count_all")]).to_batches()

    df = spark.range(500).select(F.floor(F.sqrt("id")).alias("key"))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        counts_df = map_groups(
            df, ["key"], count_rows_by_key, "key long, count_all long"
        )
        assert_rows_equal(counts_df, map(tuple, df.groupBy("key").count().collect()))
