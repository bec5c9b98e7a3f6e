"""Count byte-level BPE tokens without materializing them.

A word's symbols are stored in a linked list, and adjacent pairs in a heap ordered by merge rank.
Each merge removes one symbol, so the token count is the byte count minus the merge count. A word of
n bytes takes O(n log n) time, even for very long words.
"""

import json
import re
from collections.abc import Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from millrace.llm.arrays import sum_runs
from millrace.llm.tasks import map_text_blocks, to_utf8_bytes
from millrace.llm.texts import TextBatch
from millrace.llm.tokens import (
    TOKEN_BLOCK_BYTES,
    SegmentCache,
    read_tokenizer,
    split_into_segments,
)

MergeRanks = Mapping[tuple[str, str], int]


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return doc_id, n_bytes and n_tokens for every row of ``docs``, including duplicates.

    No BOS or EOS token is added. A special token appearing in the text counts as one token.
    Null or empty text has zero bytes and zero tokens.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def count_batch(texts: TextBatch) -> np.ndarray:
        segments = split_into_segments(texts)
        codes, unique_segments = segments.encoded()
        counts = (
            _get_token_counter(tokenizer_broadcast.value)
            .look_up(unique_segments)
            .to_numpy()
        )
        return sum_runs(counts[codes], segments.offsets)

    return docs.select(
        "doc_id",
        F.octet_length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        map_text_blocks(spark, count_batch, "long", TOKEN_BLOCK_BYTES).alias(
            "n_tokens"
        ),
    )


def count_bpe_tokens(word: str, ranks: MergeRanks) -> int:
    """Count the symbols left in ``word`` after merging pairs by rank, leftmost first on ties."""
    get_rank, size = ranks.get, len(word)
    pair_ranks = map(get_rank, pairwise(word))
    heap = [(rank, left) for left, rank in enumerate(pair_ranks) if rank is not None]
    heapify(heap)
    # The empty string is the sentinel for both ends of the list and marks slots removed by a merge.
    symbols = [*word, ""]
    next_index = list(range(1, size + 2))
    prev_index = list(range(-1, size))
    merge_count = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        merge_count += 1
        if (rank := get_rank((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return size - merge_count


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> SegmentCache:
    """Return this Python worker's token counter, whose cache is reused across tasks."""
    config = json.loads(definition)
    merges = config["model"]["merges"]
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in merges)
    ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
    added = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    split_on_added_tokens = re.compile("|".join(map(re.escape, added)) or "(?!)").split
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def count_segment(segment: str) -> int:
        parts = split_on_added_tokens(segment)
        words = (word for part in parts for word, _ in pre_tokenize(part))
        return len(parts) - 1 + sum(count_bpe_tokens(word, ranks) for word in words)

    return SegmentCache(
        lambda segments: pa.array(map(count_segment, segments), pa.int64())
    )
