"""A small byte-level convolutional network in numpy.

Bytes are embedded, and learned filters slide over every position of the text. Their responses are
max-pooled over chunks of 64 bytes that overlap by half. A hidden layer judges each chunk, and the
mean and the maximum of its units over all chunks are combined into one probability.

Responses are pooled over *cells* of half a chunk first, so that the overlap costs nothing.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from millrace.llm.arrays import expand_runs, lengths_to_offsets
from millrace.llm.boosting import sigmoid
from millrace.llm.texts import TextBatch

EMBEDDING_DIM = 8
FILTER_BYTES = 4
NUM_FILTERS = 32
CELL_BYTES = 32
HIDDEN_DIM = 32

TRAINING_STEPS = 400
BATCH_SIZE = 16
LEARNING_RATE = 0.02

# Fills the space around texts. It occurs in no UTF-8.
_PADDING = b"\xff"
_CELLS_PER_BATCH = 128


class Weights(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, random: np.random.Generator) -> Self:
        def normal(*shape: int, spread: float) -> np.ndarray:
            return random.normal(0, spread, shape).astype(np.float32)

        window = FILTER_BYTES * EMBEDDING_DIM
        return cls(
            embedding=normal(256, EMBEDDING_DIM, spread=1),
            filters=normal(window, NUM_FILTERS, spread=window**-0.5),
            # The largest of a chunk's random responses is about 2; this centres it.
            filter_bias=np.full(NUM_FILTERS, -2, np.float32),
            hidden=normal(NUM_FILTERS, HIDDEN_DIM, spread=NUM_FILTERS**-0.5),
            hidden_bias=np.zeros(HIDDEN_DIM, np.float32),
            output=normal(2 * HIDDEN_DIM, spread=0.1),
            output_bias=np.zeros(1, np.float32),
        )


@dataclass(frozen=True)
class ForwardPass:
    """The network's values on a block of texts. ``chances`` has one probability for each."""

    weights: Weights
    cells: np.ndarray
    cell_peaks: np.ndarray
    chunk_counts: np.ndarray
    first_cells: np.ndarray
    chunk_peaks: np.ndarray
    units: np.ndarray
    summary: np.ndarray
    chances: np.ndarray

    @classmethod
    def of(cls, weights: Weights, texts: TextBatch) -> Self:
        cells, cell_counts = _split_into_cells(texts)
        cell_peaks = np.empty((len(cells), NUM_FILTERS), weights.filters.dtype)
        for some, windows in _iter_embedded_windows(weights, cells):
            cell_peaks[some] = (windows @ weights.filters).max(axis=0)
        counts = cell_counts - 1
        first = expand_runs(lengths_to_offsets(cell_counts)[:-1], counts)
        peaks = (
            np.maximum(cell_peaks[first], cell_peaks[first + 1]) + weights.filter_bias
        )
        units = np.maximum(peaks @ weights.hidden + weights.hidden_bias, 0)
        starts = lengths_to_offsets(counts)[:-1]
        means = np.add.reduceat(units, starts) / counts[:, None]
        summary = np.hstack([means, np.maximum.reduceat(units, starts)])
        chances = sigmoid(summary @ weights.output + weights.output_bias)
        return cls(
            weights, cells, cell_peaks, counts, first, peaks, units, summary, chances
        )

    def gradient(self, labels: np.ndarray) -> Weights:
        """The gradient of the mean cross-entropy. Tied maxima share theirs equally."""
        weights, counts = self.weights, self.chunk_counts
        d_margin = (self.chances - labels) / len(labels)
        d_mean, d_top = np.hsplit(np.outer(d_margin, weights.output), 2)
        is_top = self.units == np.repeat(self.summary[:, HIDDEN_DIM:], counts, axis=0)
        ties = np.add.reduceat(is_top, lengths_to_offsets(counts)[:-1], dtype=np.int32)
        d_units = np.repeat(d_mean / counts[:, None], counts, axis=0)
        d_units += is_top * np.repeat(d_top / ties, counts, axis=0)
        d_units = (d_units * (self.units > 0)).astype(self.units.dtype)
        d_peaks = d_units @ weights.hidden.T
        return Weights(
            *self._convolution_gradient(d_peaks),
            filter_bias=d_peaks.sum(axis=0),
            hidden=self.chunk_peaks.T @ d_units,
            hidden_bias=d_units.sum(axis=0),
            output=d_margin @ self.summary,
            output_bias=d_margin.sum(keepdims=True),
        )

    def _convolution_gradient(
        self, d_peaks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        weights, first = self.weights, self.first_cells
        first_wins = self.cell_peaks[first] >= self.cell_peaks[first + 1]
        d_cells = np.zeros_like(self.cell_peaks)
        d_cells[first] = d_peaks * first_wins
        d_cells[first + 1] += d_peaks * ~first_wins
        places = np.empty(d_cells.shape, np.int64)
        for some, windows in _iter_embedded_windows(weights, self.cells):
            places[some] = (windows @ weights.filters).argmax(axis=0)
        # What each byte value at each place of a filter adds to the loss, per unit of response.
        d_table = np.empty((FILTER_BYTES, 256, NUM_FILTERS))
        for shift in range(FILTER_BYTES):
            byte = np.take_along_axis(self.cells, places + shift, axis=1).astype(
                np.int64
            )
            entry = (byte * NUM_FILTERS + np.arange(NUM_FILTERS)).ravel()
            d_table[shift] = np.bincount(
                entry, d_cells.ravel(), 256 * NUM_FILTERS
            ).reshape(256, -1)
        filters = weights.filters.reshape(FILTER_BYTES, EMBEDDING_DIM, NUM_FILTERS)
        d_embedding = (d_table @ filters.transpose(0, 2, 1)).sum(axis=0)
        return d_embedding, (weights.embedding.T @ d_table).reshape(
            weights.filters.shape
        )


def train(
    texts: TextBatch, labels: np.ndarray, steps: int = TRAINING_STEPS, seed: int = 0
) -> Weights:
    """Fit with Adam on whole texts, drawing both classes equally and short texts more often."""
    random = np.random.default_rng(seed)
    weights = Weights.random(random)
    appeal = 1 / (texts.sizes + 4 * CELL_BYTES)
    appeal /= 2 * np.bincount(labels, appeal)[labels.astype(int)]
    means, squares = ([np.zeros_like(part) for part in weights] for _ in range(2))
    for step in range(1, steps + 1):
        drawn = random.choice(len(texts), BATCH_SIZE, p=appeal)
        batch = ForwardPass.of(weights, TextBatch.of(texts[number] for number in drawn))
        rate = LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        slopes = batch.gradient(labels[drawn])
        for part, slope, mean, square in zip(weights, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            part -= (
                rate
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
            )
    return weights


def _split_into_cells(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that each cell's filters see, and the number of cells of each text, two at least.

    A filter that runs over the end of a text sees only padding, never the next text.
    """
    lead = _PADDING * (FILTER_BYTES - 1)
    counts = np.maximum(-(-(texts.sizes + len(lead)) // CELL_BYTES), 2)
    padded = [
        (lead + text).ljust(n * CELL_BYTES, _PADDING) for text, n in zip(texts, counts)
    ]
    data = np.frombuffer(b"".join([*padded, lead]), np.uint8)
    return sliding_window_view(data, CELL_BYTES + len(lead))[::CELL_BYTES], counts


def _iter_embedded_windows(
    weights: Weights, cells: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """For a few cells at a time, the embedded bytes under a filter, by position and cell."""
    for start in range(0, len(cells), _CELLS_PER_BATCH):
        some = slice(start, start + _CELLS_PER_BATCH)
        embedded = weights.embedding.take(cells[some], axis=0).reshape(
            len(cells[some]), -1
        )
        windows = sliding_window_view(embedded, FILTER_BYTES * EMBEDDING_DIM, axis=1)[
            :, ::EMBEDDING_DIM
        ]
        yield some, windows.transpose(1, 0, 2)
