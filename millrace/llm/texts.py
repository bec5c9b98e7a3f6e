"""Text batches stored in one UTF-8 buffer and split into words without per-word Python objects."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import lengths_to_offsets

# All non-alphanumeric ASCII characters. Any other byte is treated as part of a word.
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class WordBatch:
    """Words from a batch of texts. Text ``i`` maps to ``items[offsets[i]:offsets[i + 1]]``."""

    items: pa.LargeBinaryArray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def codes_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or -1 if it is missing."""
        return pc.index_in(self.items, vocabulary).fill_null(-1).to_numpy()

    def encoded(self) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Dictionary-encode the words and return (indices, dictionary)."""
        encoded = self.items.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


@dataclass(frozen=True)
class TextBatch:
    """A batch of complete texts. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[str | bytes | None]) -> Self:
        """Build a batch from ``texts``, treating null as empty."""
        parts = [
            text.encode() if isinstance(text, str) else text or b"" for text in texts
        ]
        return cls(b"".join(parts), lengths_to_offsets([len(part) for part in parts]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, number: int) -> bytes:
        return self.data[self.offsets[number] : self.offsets[number + 1]]

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lower(self) -> Self:
        """Return a copy with ASCII letters lowercased and all other bytes unchanged."""
        return type(self)(self.data.lower(), self.offsets)

    def is_any_of(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the buffer's bytes that are in ``byte_set``."""
        table = bytes(code in byte_set for code in range(256))
        return np.frombuffer(self.data.translate(table), bool)

    def count_of(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.is_any_of(byte_set)), self.offsets)
        )

    def words(self, separators: bytes = NON_ALPHANUMERIC) -> WordBatch:
        """Split each text into words: maximal runs of bytes not in ``separators``."""
        starts, lengths = self._runs(~self.is_any_of(separators))
        items = to_binary_array(
            self.data.translate(None, separators), lengths_to_offsets(lengths)
        )
        return WordBatch(items, np.searchsorted(starts, self.offsets))

    def _runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each run of True in ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[:-1], mask[1:], out=continues_run[1:-1])
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask > continues_run[:-1])
        return starts, np.flatnonzero(mask > continues_run[1:]) - starts + 1


def to_binary_array(
    data: bytes | pa.Buffer, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Return a zero-copy Arrow array of the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
