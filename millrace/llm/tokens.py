"""Shared helpers for token counting and packing that tokenize each distinct segment only once.

A byte-level BPE tokenizer never merges a character with the whitespace after it, or a letter or
digit with the punctuation after it. Texts can therefore be split at those boundaries into
*segments*, typically a space and a word, that tokenize independently. Segments repeat heavily
within a corpus, so they cache well.
"""

import json
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.texts import TextBatch, WordBatch, to_binary_array

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each block's lookup scans the whole cache, so use larger blocks than usual to amortize the cost.
TOKEN_BLOCK_BYTES = 6 << 20

_MEMO_BYTES = 48 << 20
_STRETCHES_AT_ONCE = 10_000

# Non-ASCII Unicode whitespace code points.
_WIDE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_SPACES, _MARKS = b" \n", b'!"#$%&()*,.:;?'


def read_tokenizer(path: str | None = None) -> str:
    """Read a byte-level BPE tokenizer's JSON, by default from the ``TOKENIZER_DIR`` directory.

    Raises ``ValueError`` if its tokens could span segment boundaries.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    config = json.loads(file.read_bytes())
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported)
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(map(_is_segment_safe, config["added_tokens"]))
    )
    if not is_supported:
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    return json.dumps({**config, "truncation": None, "padding": None})


def split_into_segments(texts: TextBatch) -> WordBatch:
    """Split each text into segments that concatenate back to the original text."""
    data = np.frombuffer(b"\0\0" + texts.data, np.uint8)
    spaces, punct = (
        np.flatnonzero(texts.is_any_of(byte_set)) for byte_set in (_SPACES, _MARKS)
    )
    is_split = np.zeros(len(texts.data) + 1, bool)
    is_split[spaces] = ~_build_whitespace_end_table()[data[spaces], data[spaces + 1]]
    is_split[punct] = np.isin(
        data[punct + 1], list((string.ascii_letters + string.digits).encode())
    )
    is_split[texts.offsets] = True
    splits = np.flatnonzero(is_split)
    return WordBatch(
        to_binary_array(texts.data, splits), np.searchsorted(splits, texts.offsets)
    )


class SegmentCache:
    """Cache of ``compute`` results by segment. When full, it evicts all but the latest lookup."""

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self._compute = compute
        self._stretches = pa.array([], pa.large_binary())
        self._values = compute([])

    def look_up(self, segments: pa.LargeBinaryArray) -> pa.Array:
        """Return each segment's value, computing cache misses. ``segments`` must be distinct."""
        query_indices = pc.index_in(self._stretches, segments).fill_null(-1).to_numpy()
        hits = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(segments), -1)
        cache_indices[query_indices[hits]] = hits
        misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._stretches) + np.arange(len(misses))
        computed = [
            self._compute(
                misses.slice(i, _STRETCHES_AT_ONCE).cast(pa.large_string()).to_pylist()
            )
            for i in range(0, len(misses), _STRETCHES_AT_ONCE)
        ]
        self._stretches = pa.concat_arrays([self._stretches, misses])
        self._values = pa.concat_arrays([self._values, *computed])
        values = self._values.take(cache_indices)
        if self._stretches.nbytes + self._values.nbytes > _MEMO_BYTES:
            self._stretches, self._values = segments, values
        return values


def _build_whitespace_end_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a whitespace or control character."""
    table = np.zeros((256, 256), bool)
    table[:, : ord(" ") + 1] = True
    for code_point in _WIDE_SPACES:
        table[tuple(chr(code_point).encode()[-2:])] = True
    return table


def _is_segment_safe(token: dict) -> bool:
    needs_context = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not needs_context and set(token["content"].encode()).isdisjoint(
        _SPACES + _MARKS
    )
