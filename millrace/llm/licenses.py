"""Find licence notices in documents with a positional index of rare words.

The first pass computes the document frequency of each word in the known notices. The highest-IDF
words of each notice are its anchors. In the second pass, each anchor occurrence gives a candidate
start position for its notice. Candidates supported by multiple anchors are then verified: most of
the notice's words must be near their expected positions, and all its key phrases must be present.
Neither pass shuffles any text.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.arrays import lengths_to_offsets, run_start_mask
from millrace.llm.license_notices import NOTICES, Notice
from millrace.llm.tasks import (
    Batches,
    map_batches,
    map_text_blocks,
    iter_text_blocks,
    to_utf8_bytes,
)
from millrace.llm.texts import TextBatch

# Phrases that identify a licence on their own, mapped to their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Minimum fraction of a notice's total IDF that must come from words near their expected positions.
MIN_SCORE = 0.7

# Maximum distance in words from the expected position, to tolerate insertions and deletions.
SLACK = 4

NUM_ANCHORS = 6
_MIN_MATCHING_ANCHORS = 2

_SCAN_RESULT_SCHEMA = (
    "n_words long, places array<struct<start: long, label: string>>, "
    "notices array<struct<start: long, label: string, score: double>>"
)


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Sequence[Notice] = NOTICES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return doc_id, n_words, places and notices for every row of ``docs``, including duplicates.

    ``places`` holds the start and label of every occurrence of any of ``phrases``. ``notices`` holds
    the start, label and score of each detected notice's best match, taking the earliest on a tie.
    Both are sorted by start, a zero-based word offset. Words are runs of ASCII letters, digits and
    any non-ASCII characters, with only A-Z lowercased. Null or empty text has no words.
    """
    reference_texts = [
        *phrases,
        *(text for notice in notices for text in (notice.text, *notice.key_phrases)),
    ]
    _, vocabulary = TextBatch.of(reference_texts).lower().words().encoded()
    idf = _inverse_document_frequencies(docs, vocabulary)
    scanner = _Scanner(
        vocabulary,
        [
            _Template(Notice(label, text, ()), vocabulary, idf)
            for text, label in phrases.items()
        ],
        [_Template(notice, vocabulary, idf) for notice in notices],
        min_score,
    )
    scan_expr = map_text_blocks(docs.sparkSession, scanner.scan, _SCAN_RESULT_SCHEMA)
    return docs.select("doc_id", scan_expr.alias("found")).select("doc_id", "found.*")


class _Postings:
    """Positional inverted index of the vocabulary words in a batch of texts.

    Each position stores the text index in its high 32 bits, so matches cannot span texts.
    """

    _FIRST_WORD = 1 << 31

    def __init__(self, texts: TextBatch, vocabulary: pa.Array):
        words = texts.lower().words()
        codes = words.codes_in(vocabulary)
        in_vocab_idx = np.flatnonzero(codes >= 0)
        text_ids = np.searchsorted(words.offsets, in_vocab_idx, "right") - 1
        positions = (
            (text_ids << 32) + self._FIRST_WORD + in_vocab_idx - words.offsets[text_ids]
        )
        self.word_counts = words.counts
        self._positions = positions[np.argsort(codes[in_vocab_idx], kind="stable")]
        self._offsets = lengths_to_offsets(
            np.bincount(codes[in_vocab_idx], minlength=len(vocabulary))
        )

    def __getitem__(self, code: int) -> np.ndarray:
        return self._positions[self._offsets[code] : self._offsets[code + 1]]

    @staticmethod
    def text_at(positions: np.ndarray) -> np.ndarray:
        return positions >> 32

    @classmethod
    def word_at(cls, positions: np.ndarray) -> np.ndarray:
        """Return word offsets within each text, clamped to 0 for notices truncated at the start."""
        return np.maximum(positions % (1 << 32) - cls._FIRST_WORD, 0)


class _Template:
    """A notice encoded as vocabulary codes for matching."""

    def __init__(self, notice: Notice, vocabulary: pa.Array, idf: np.ndarray):
        self.label, self._idf = notice.label, idf
        self.words, *self._key_phrases = (
            TextBatch.of([text]).lower().words().codes_in(vocabulary)
            for text in (notice.text, *notice.key_phrases)
        )
        if not all(map(len, (self.words, *self._key_phrases))):
            raise ValueError(f"a text or phrase of {notice.label} has no words")

    def exact_starts(self, postings: _Postings, phrase: np.ndarray) -> np.ndarray:
        """Intersect the postings of a phrase's words by relative position, rarest first."""
        rarest_offset, *other_offsets = self._rarest_first(phrase)
        starts = postings[phrase[rarest_offset]] - rarest_offset
        for offset in other_offsets:
            starts = starts[
                _any_between(postings[phrase[offset]], starts + offset, starts + offset)
            ]
        return starts

    def best_matches(
        self, postings: _Postings, min_score: float
    ) -> tuple[np.ndarray, ...]:
        """Return the start and score of the best match in each matching text."""
        starts = self._where_anchors_agree(postings)
        for phrase in self._key_phrases if starts.size else ():
            phrase_starts = self.exact_starts(postings, phrase)
            starts = starts[
                _any_between(
                    phrase_starts, starts - SLACK, starts + len(self.words) + SLACK
                )
            ]
        weights = self._idf[self.words]
        offsets = range(len(self.words))
        score = (
            weights @ self._present(postings, starts, offsets, SLACK) / weights.sum()
        ).round(9)
        exact_counts = self._present(postings, starts, offsets, 0).sum(axis=0)
        order = np.lexsort((starts, -exact_counts, -score, postings.text_at(starts)))
        best = order[
            run_start_mask(postings.text_at(starts[order]))
            & (score[order] >= min_score)
        ]
        return starts[best], score[best]

    def _where_anchors_agree(self, postings: _Postings) -> np.ndarray:
        anchors = self._rarest_first(self.words)[:NUM_ANCHORS]
        starts = np.unique(
            np.concatenate(
                [postings[self.words[offset]] - offset for offset in anchors]
            )
        )
        anchor_counts = self._present(postings, starts, anchors, SLACK).sum(axis=0)
        return starts[anchor_counts >= min(_MIN_MATCHING_ANCHORS, len(anchors))]

    def _present(
        self,
        postings: _Postings,
        starts: np.ndarray,
        offsets: Iterable[int],
        slack: int,
    ) -> np.ndarray:
        """Return an (offset, start) mask of words found within ``slack`` of their expected position."""
        low, high = starts - slack, starts + slack
        rows = (
            _any_between(postings[self.words[offset]], low + offset, high + offset)
            for offset in offsets
        )
        return np.stack(list(rows))

    def _rarest_first(self, words: np.ndarray) -> np.ndarray:
        return np.argsort(-self._idf[words], kind="stable")


@dataclass(frozen=True)
class _Scanner:
    vocabulary: pa.Array
    phrases: list[_Template]
    notices: list[_Template]
    least_score: float

    def scan(self, texts: TextBatch) -> pa.StructArray:
        postings = _Postings(texts, self.vocabulary)
        phrase_starts = [
            phrase.exact_starts(postings, phrase.words) for phrase in self.phrases
        ]
        matches = [
            notice.best_matches(postings, self.least_score) for notice in self.notices
        ]
        scores = np.concatenate([np.empty(0), *(scores for _, scores in matches)])
        phrase_matches = _group_matches_by_text(postings, self.phrases, phrase_starts)
        notice_matches = _group_matches_by_text(
            postings, self.notices, [starts for starts, _ in matches], score=scores
        )
        field_names = ["n_words", "places", "notices"]
        return pa.StructArray.from_arrays(
            [postings.word_counts, phrase_matches, notice_matches], field_names
        )


def _group_matches_by_text(
    postings: _Postings,
    templates: list[_Template],
    starts: list[np.ndarray],
    **extra_fields: np.ndarray,
) -> pa.ListArray:
    """Regroup per-template start positions into a sorted list of matches per text."""
    labels = np.repeat(
        [template.label for template in templates], list(map(len, starts))
    )
    positions = np.concatenate([np.empty(0, np.int64), *starts])
    fields = {
        "start": postings.word_at(positions),
        "label": labels.astype(str),
        **extra_fields,
    }
    matches = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    counts = np.bincount(
        postings.text_at(positions), minlength=len(postings.word_counts)
    )
    sorted_matches = matches.take(np.argsort(positions, kind="stable"))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(counts).astype(np.int32), sorted_matches
    )


def _any_between(
    positions: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return np.searchsorted(positions, low, "left") < np.searchsorted(
        positions, high, "right"
    )


def _inverse_document_frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each vocabulary word over all documents."""
    vocab_size = len(vocabulary)

    def count_doc_frequencies(batches: Batches) -> Batches:
        # The extra last slot holds the total document count.
        counts = np.zeros(vocab_size + 1, np.int64)
        for batch in batches:
            for _, texts in iter_text_blocks(batch["text"]):
                postings = _Postings(texts, vocabulary)
                text_ids_by_word = (
                    postings.text_at(postings[code]) for code in range(vocab_size)
                )
                counts += [
                    *(run_start_mask(text_ids).sum() for text_ids in text_ids_by_word),
                    len(texts),
                ]
        yield pa.record_batch({"code": np.arange(vocab_size + 1), "texts": counts})

    partial_counts = map_batches(
        docs.select(to_utf8_bytes("text").alias("text")),
        count_doc_frequencies,
        "code long, texts long",
    )
    totals = np.zeros(vocab_size + 1)
    for code, total in partial_counts.groupBy("code").sum("texts").collect():
        totals[code] = total
    return np.log((totals[-1] + 1) / (totals[:-1] + 1)) + 1
