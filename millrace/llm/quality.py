"""Score document quality with a byte-level convolutional network.

The network is trained on a bounded sample and has about four thousand weights. Scoring is a single
pass over every byte of the corpus, with no shuffle. Null text is treated as empty, duplicate rows
are scored independently, and a score depends only on the text.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from millrace.llm.convnet import TRAINING_STEPS, ForwardPass, Weights, train
from millrace.llm.labels import TrainingSample
from millrace.llm.tasks import map_text_blocks
from millrace.llm.texts import TextBatch

THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityModel:
    weights: Weights | None = None

    @classmethod
    def fit(cls, sample: TrainingSample, steps: int = TRAINING_STEPS) -> Self:
        """Train the network. If either class is missing from the sample, every score is 1."""
        if sample.labels.all() or not sample.labels.any():
            return cls()
        return cls(train(sample.texts, sample.labels, steps))

    def predict(self, texts: TextBatch) -> np.ndarray:
        """Return the probability that each text is high quality, assuming equal class priors."""
        if self.weights is None:
            return np.ones(len(texts))
        return ForwardPass.of(self.weights, texts).chances


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return doc_id and a quality score from 0 to 1 for each row of ``docs``."""
    score = map_text_blocks(docs.sparkSession, model.predict, "double")
    return docs.select("doc_id", score.alias("score"))


def remove_poor(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, unchanged."""
    return docs.filter(
        map_text_blocks(docs.sparkSession, model.predict, "double") >= threshold
    )
