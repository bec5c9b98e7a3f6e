"""Detect and remove training documents that overlap verbatim with a benchmark.

Each task builds a suffix array over a shard of the training text and binary-searches it for every
suffix of every benchmark item, which gives the longest verbatim matches and their positions. The
benchmark is broadcast in blocks of bounded size, so the corpus is never shuffled.

Words are runs of ASCII letters, digits and any non-ASCII characters, with only A-Z lowercased.
A match spans at least ``window`` words, or the entire item if it is shorter. Null or empty text,
in either the corpus or the benchmark, has no words and never matches.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from millrace.llm.arrays import expand_runs, lengths_to_run_ids, run_start_mask
from millrace.llm.suffix_array import SENTINEL, SuffixArray
from millrace.llm.tasks import map_text_blocks, to_utf8_bytes
from millrace.llm.texts import TextBatch
from millrace.sources.scratch import materialize

WINDOW_WORDS = 10

# Maximum benchmark text per broadcast. Each additional block costs another pass over the corpus.
BENCHMARK_BLOCK_BYTES = 8 << 20

SHARD_BYTES = 4 << 20

_MATCH_RESULT_SCHEMA = (
    "n_words long, matches array<struct<start: long, length: long, item_id: string>>"
)


def find_verbatim_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return doc_id, n_words, n_hit and matches for each document, collapsing duplicate rows.

    ``matches`` is sorted by start and holds the start, length (both in words) and item_id (as a
    string) of each match not contained in a longer match of the same item. ``n_hit`` is the number
    of words covered by at least one match.
    """
    block_results = [
        docs.select(
            "doc_id", F.xxhash64("text").alias("version"), search_expr.alias("found")
        )
        for search_expr in _iter_search_exprs(benchmark, window, block_bytes)
    ]
    matches = F.sort_array(F.flatten(F.collect_set("found.matches")))
    return (
        reduce(DataFrame.unionByName, block_results)
        .groupBy("doc_id", "version")
        .agg(F.max("found.n_words").alias("n_words"), matches.alias("matches"))
        .select(
            "doc_id",
            "n_words",
            _count_covered_words(F.col("matches")).alias("n_hit"),
            "matches",
        )
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` with no benchmark match, unchanged and including duplicates."""
    for block_idx, search_expr in enumerate(
        _iter_search_exprs(benchmark, window, block_bytes)
    ):
        remaining = materialize(docs, "decontaminated") if block_idx else docs
        docs = remaining.filter(F.size(search_expr["matches"]) == 0)
    return docs


@dataclass(frozen=True)
class _BenchmarkIndex:
    """A block of benchmark items as concatenated word IDs, with all suffixes long enough to match."""

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    least_words: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[Row], window: int) -> Self:
        words = TextBatch.of(row.text for row in rows).lower().words()
        codes, vocabulary = words.encoded()
        min_match_lengths = np.clip(words.counts, 1, window)
        suffix_counts = words.counts - min_match_lengths + 1
        return cls(
            item_ids=pa.array([row.item_id for row in rows], pa.string()),
            vocabulary=vocabulary,
            words=np.insert(codes, words.offsets[1:], SENTINEL),
            starts=expand_runs(
                words.offsets[:-1] + np.arange(len(rows)), suffix_counts
            ),
            items=lengths_to_run_ids(suffix_counts),
            least_words=min_match_lengths,
        )

    def find_in(self, shard: TextBatch) -> pa.StructArray:
        words = shard.lower().words()
        index = SuffixArray(
            np.insert(words.codes_in(self.vocabulary), words.offsets[1:], SENTINEL)
        )
        start, length, item = self._longest_matches(index)
        text_starts = words.offsets + np.arange(len(shard) + 1)
        offsets = np.searchsorted(start, text_starts).astype(np.int32)
        start = start - np.repeat(text_starts[:-1], np.diff(offsets))
        fields = [start, length, self.item_ids.take(item)]
        matches = pa.StructArray.from_arrays(fields, ["start", "length", "item_id"])
        matches_by_text = pa.ListArray.from_arrays(offsets, matches)
        return pa.StructArray.from_arrays(
            [words.counts, matches_by_text], ["n_words", "matches"]
        )

    def _longest_matches(
        self, index: SuffixArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (start, length, item) for matches not contained in a longer one of the same item."""
        size = len(index.words)
        item, low, high, depth = np.concatenate(
            list(self._matching_ranges(index)), axis=1
        )
        low, high = item * size + low, item * size + high
        is_outermost = depth == self.least_words[item]
        hits = np.sort(expand_runs(low[is_outermost], (high - low)[is_outermost]))
        # A hit falls in one range at the minimum match length, plus one nested range per extra word.
        num_opened, num_closed = (
            np.searchsorted(np.sort(bounds), hits, "right") for bounds in (low, high)
        )
        item = hits // size
        start = index.starts[hits % size]
        length = self.least_words[item] + num_opened - num_closed - 1
        order = np.lexsort((start, item))
        maximal_idx = order[run_start_mask(item[order], (start + length)[order])]
        maximal_idx = maximal_idx[np.argsort(start[maximal_idx])]
        return start[maximal_idx], length[maximal_idx], item[maximal_idx]

    def _matching_ranges(self, index: SuffixArray) -> Iterator[np.ndarray]:
        """Extend matches one word at a time, yielding the distinct (item, low, high, depth) ranges."""
        suffix = np.arange(len(self.starts))
        low = np.zeros_like(suffix)
        high = np.full_like(suffix, len(index.words))
        depth = 0
        yield np.empty((4, 0), np.int64)
        while suffix.size:
            next_words = self.words[self.starts[suffix] + depth]
            low, high = index.narrow(low, high, depth, next_words)
            has_match = (low < high) & (next_words != SENTINEL)
            suffix = suffix[has_match]
            low = low[has_match]
            high = high[has_match]
            depth = depth + 1
            item = self.items[suffix]
            ranges = np.stack([item, low, high, np.full_like(item, depth)])
            ranges = ranges[:, self.least_words[item] <= depth]
            yield ranges[
                :, np.unique_all(ranges[0] * len(index.words) + ranges[1]).indices
            ]


def _iter_search_exprs(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[Column]:
    """Yield one search expression per benchmark block. An empty benchmark still yields one."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    )
    block, size = [], 0
    for row in items.distinct().toLocalIterator():
        row_size = len(row.text) + len(row.item_id or "") + 1
        if block and size + row_size > block_bytes:
            yield _build_search_expr(
                benchmark.sparkSession, _BenchmarkIndex.of(block, window)
            )
            block, size = [], 0
        block.append(row)
        size += row_size
    yield _build_search_expr(benchmark.sparkSession, _BenchmarkIndex.of(block, window))


def _build_search_expr(spark: SparkSession, block: _BenchmarkIndex) -> Column:
    broadcast = spark.sparkContext.broadcast(block)
    return map_text_blocks(
        spark,
        lambda shard: broadcast.value.find_in(shard),
        _MATCH_RESULT_SCHEMA,
        SHARD_BYTES,
    )


def _count_covered_words(matches: Column) -> Column:
    def merge_match(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc.reach, match.start + match.length)
        newly_covered = max_end - F.greatest(acc.reach, match.start)
        return F.struct(
            (acc.words + newly_covered).alias("words"), max_end.alias("reach")
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches, F.struct(zero.alias("words"), zero.alias("reach")), merge_match
    ).words
