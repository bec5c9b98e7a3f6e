"""Tokenize documents and split them into pieces that fit a training sequence."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm.arrays import expand_runs, lengths_to_offsets, lengths_to_run_ids
from millrace.llm.tasks import Batches, map_batches, iter_text_blocks, to_utf8_bytes
from millrace.llm.texts import TextBatch, to_binary_array
from millrace.llm.tokens import (
    TOKEN_BLOCK_BYTES,
    SegmentCache,
    read_tokenizer,
    split_into_segments,
)

TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_into_pieces(
    docs: DataFrame, max_tokens: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` and return doc_id, piece, start, length and ids for each piece.

    ``end_id`` is appended to each document's token ids, so a null or empty text has one token.
    Only documents longer than ``max_tokens`` are split: the first piece holds the remainder and all
    others are full. ``start`` is the piece's token offset within the document, and ``ids`` holds
    little-endian unsigned 32-bit integers. Duplicate rows are processed independently.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in batches:
            for rows, texts in iter_text_blocks(batch["text"], TOKEN_BLOCK_BYTES):
                token_ids, doc_lengths = _encode_texts(
                    texts, _get_encoder(definition.value), end_id
                )
                yield _split_into_pieces(
                    batch["doc_id"][rows], token_ids, doc_lengths, max_tokens
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _encode_texts(
    texts: TextBatch, encoder: SegmentCache, end_id: int
) -> tuple[pa.Buffer, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count of each text."""
    segments = split_into_segments(texts)
    codes, unique_segments = segments.encoded()
    end_token = pa.array(
        [np.array(end_id, TOKEN_ID_DTYPE).tobytes()], pa.large_binary()
    )
    terminated_codes = np.insert(codes, segments.offsets[1:], len(unique_segments))
    _, offsets, token_ids = (
        pa.concat_arrays([encoder.look_up(unique_segments), end_token])
        .take(terminated_codes)
        .buffers()
    )
    text_offsets = np.frombuffer(offsets, np.int64)[
        lengths_to_offsets(segments.counts + 1)
    ]
    return token_ids, np.diff(text_offsets) // TOKEN_ID_DTYPE.itemsize


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.Buffer, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_tokens)
    doc_idx = lengths_to_run_ids(piece_counts)
    piece_idx = expand_runs(np.zeros_like(piece_counts), piece_counts)
    stop = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * max_tokens
    start = np.maximum(stop - max_tokens, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": stop - start,
            "ids": to_binary_array(
                token_ids, lengths_to_offsets(stop - start) * TOKEN_ID_DTYPE.itemsize
            ).cast("binary"),
        }
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> SegmentCache:
    """Return one encoder per Python worker, so that later tasks reuse its segment cache."""
    tokenizer = Tokenizer.from_str(definition)

    def encode(segments: list[str]) -> pa.Array:
        encoding = tokenizer.encode(
            segments, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(segments)
        )
        token_ids = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
        return to_binary_array(
            token_ids, lengths_to_offsets(token_counts) * TOKEN_ID_DTYPE.itemsize
        )

    return SegmentCache(encode)
