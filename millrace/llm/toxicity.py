"""Score toxicity with gradient-boosted trees over a few dense document-level features.

The model is trained on a bounded sample and is a few kilobytes in size. Scoring takes one pass over
the corpus with no shuffle. Null text is treated as empty, duplicate rows are scored independently,
and a score depends only on the text.
"""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from millrace.llm.boosting import BoostedTrees, IsotonicCurve, sigmoid
from millrace.llm.labels import TrainingSample
from millrace.llm.lexicon import (
    INSULTS,
    PROFANITY,
    SECOND_PERSON,
    THREATS,
    Lexicon,
    LexiconLearner,
    EncodedWords,
)
from millrace.llm.tasks import map_text_blocks
from millrace.llm.texts import TextBatch

THRESHOLD = 0.7

# An abusive term within this many words of a second-person pronoun counts as targeting the reader.
PROXIMITY_WINDOW_WORDS = 5

_FOLDS = 5

# Weight of the uncalibrated probability, which breaks ties where the calibration curve is flat.
_TIE_BREAK = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon = Lexicon()
    trees: BoostedTrees | None = None
    calibration: IsotonicCurve | None = None

    @classmethod
    def fit(cls, sample: TrainingSample) -> Self:
        """Fit the lexicon, trees and calibration curve. If a class is missing, every score is 0.

        Lexicon features and calibration margins are computed out of fold. Otherwise, target leakage
        would make both look more reliable than they are on unseen texts.
        """
        labels = sample.labels
        if labels.all() or not labels.any():
            return cls()
        signals = _ToxicitySignals(sample.texts)
        learner = LexiconLearner(signals.words, signals.listed, labels, sample.weights)
        folds = [
            np.arange(len(labels)) % _FOLDS == fold_id for fold_id in range(_FOLDS)
        ]
        features = signals.features(Lexicon())
        margins = np.zeros(len(labels))
        for fold in folds:
            features[fold] = signals.features(learner.learn(~fold))[fold]
        for fold in folds:
            margins[fold] = BoostedTrees.fit(features[~fold], labels[~fold]).margins(
                features[fold]
            )
        return cls(
            learner.learn(np.ones_like(labels)),
            BoostedTrees.fit(features, labels),
            IsotonicCurve.fit(margins, labels, sample.weights),
        )

    def predict(self, texts: TextBatch) -> np.ndarray:
        """Return the probability that each text is toxic."""
        if self.trees is None:
            return np.zeros(len(texts))
        margins = self.trees.margins(_ToxicitySignals(texts).features(self.lexicon))
        return (1 - _TIE_BREAK) * self.calibration(margins) + _TIE_BREAK * sigmoid(
            margins
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id and a score between 0 and 1 for every row of ``docs``."""
    score = map_text_blocks(docs.sparkSession, model.predict, "double")
    return docs.select("doc_id", score.alias("score"))


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return docs.filter(
        map_text_blocks(docs.sparkSession, model.predict, "double") < threshold
    )


class _ToxicitySignals:
    """Precomputed toxicity signals for a batch of texts, independent of any learned lexicon."""

    def __init__(self, texts: TextBatch):
        self.words = words = EncodedWords.of(texts)
        self._word_counts = np.diff(words.offsets)
        masks = [
            Lexicon(tuple(terms)).holds(words.plain)
            for terms in (INSULTS, PROFANITY, THREATS)
        ]
        self.listed = np.logical_or.reduce(masks)
        is_second_person = Lexicon(tuple(SECOND_PERSON)).holds(words.plain)
        self._addresses = self._spaced(np.flatnonzero(is_second_person[words.codes]))
        feature_masks = (*masks, is_second_person, words.shouted, words.disguised)
        char_sets = (string.ascii_uppercase, string.punctuation, "!?")
        self._fixed = [
            *(self._density(words.count(mask)) for mask in feature_masks),
            *(
                texts.count_of(chars.encode()) / np.maximum(texts.sizes, 1)
                for chars in char_sets
            ),
        ]

    def features(self, lexicon: Lexicon) -> np.ndarray:
        """Build the feature matrix, with one row per text."""
        in_lexicon = lexicon.holds(self.words.plain)
        matches = np.flatnonzero((self.listed | in_lexicon)[self.words.codes])
        keys = self._text_of(matches) * len(in_lexicon) + self.words.codes[matches]
        hits, distinct_hits = map(
            self._per_text, (matches, matches[np.unique_all(keys).indices])
        )
        windows = self._spaced(matches) + [
            [-PROXIMITY_WINDOW_WORDS],
            [PROXIMITY_WINDOW_WORDS + 1],
        ]
        starts, stops = np.searchsorted(self._addresses, windows)
        targeted = self._per_text(matches[starts < stops])
        extra_hits = np.maximum(hits - 1, 0)
        densities = map(
            self._density, (extra_hits, hits, self.words.count(in_lexicon), targeted)
        )
        return np.column_stack([*densities, hits, distinct_hits, *self._fixed])

    def _text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.offsets, positions, "right") - 1

    def _spaced(self, positions: np.ndarray) -> np.ndarray:
        """Offset word positions so that proximity windows never cross text boundaries."""
        return positions + PROXIMITY_WINDOW_WORDS * self._text_of(positions)

    def _per_text(self, positions: np.ndarray) -> np.ndarray:
        return np.bincount(self._text_of(positions), minlength=len(self._word_counts))

    def _density(self, counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(self._word_counts, 1)
