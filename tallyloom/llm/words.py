"""Tokenization for the corpus operators: split on ASCII whitespace and lowercase A-Z.

Within tasks, words are represented by 64-bit hashes, computed for a whole batch of texts at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from tallyloom.llm.arrays import (
    flatten_binary_column,
    lengths_to_offsets,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedBatch(NamedTuple):
    """The hashed words of a batch. Text ``i`` spans words ``offsets[i]`` to ``offsets[i + 1]``.

    ``starts`` holds each word's byte offset from the start of the batch.
    """

    hashes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Tokenize a batch of texts and hash each word. Null texts yield no words."""
    data, text_offsets = flatten_binary_column(texts)
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1

    lowercased = np.zeros(len(data) + 8, np.uint8)
    lowercased[:-8] = data + (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(
        32
    )
    hashes = _hash_spans(lowercased, starts, ends - starts)
    return TokenizedBatch(hashes, starts, np.searchsorted(starts, text_offsets))


def _hash_spans(
    padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans in 8-byte blocks, salting each block with the number of bytes remaining."""
    blocks = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[offsets] & LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    num_tail_blocks = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, num_tail_blocks)
    consumed = 8 * concat_ranges(1, num_tail_blocks)
    tail_hashes = hash_blocks(starts[spans] + consumed, lengths[spans] - consumed)
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(num_tail_blocks)[:-1]
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine each run of ``n`` consecutive word hashes into an n-gram hash."""
    if len(hashes) < n:
        return hashes[:0]
    return mix64(
        np.convolve(hashes, GOLDEN_RATIO_64 ** np.arange(n, dtype=np.uint64), "valid")
    )
