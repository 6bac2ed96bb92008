"""Tokenize documents with a byte-level BPE tokenizer and split the token ids into pieces."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tallyloom.llm import arrays
from tallyloom.llm.tables import prepare_for_python_tasks

TOKEN_ID_DTYPE = np.dtype("<u4")
SLICE_BYTES = 5 * 2**19
BYTES_PER_TOKENIZER_CALL = 128 * 2**10
WORDS_PER_LINE = 32
# Maximum total size, in bytes, of the distinct words whose token ids a task caches.
REMEMBERED_BYTES = 8 * 2**20
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_piece_tokens: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split the token ids into pieces.

    The columns are ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Every piece has ``max_piece_tokens`` tokens,
    except that a document's first piece may be shorter. The tokenizer file is read on the driver.

    A null or empty text produces one piece containing only ``eos_token_id``. Rows are processed
    independently, even if their ids are null or duplicated. Other columns are ignored, and empty
    input returns no rows.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    _validate_tokenizer_boundaries(json.loads(tokenizer_json))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so extra threads would only increase memory usage.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = WordEncoder(tokenizer_broadcast.value)
        for batch in arrays.split_batches_by_bytes(batches, "text", SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id)
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // max_piece_tokens)
            rows = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = arrays.concat_ranges(0, piece_counts)
            ends = token_counts[rows] - max_piece_tokens * (
                piece_counts[rows] - 1 - piece_indices
            )
            starts = np.maximum(ends - max_piece_tokens, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": arrays.to_binary_array(
                        ids, arrays.lengths_to_offsets(ends - starts)
                    ),
                }
            )
            # Otherwise Arrow's memory pool would retain every old copy of the encoder's cache.
            pa.default_memory_pool().release_unused()

    return prepare_for_python_tasks(
        docs.select(col("doc_id").cast("long"), "text")
    ).mapInArrow(tokenize_batches, PIECE_SCHEMA)


def _validate_tokenizer_boundaries(config: dict) -> None:
    """Reject a tokenizer whose tokens could span a word and the space after it."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    unsupported_options = [
        config[key] for key in ("normalizer", "truncation", "padding")
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            token["lstrip"],
            token["rstrip"],
            " " in token["content"],
        ]
    if (
        not is_plain_byte_level
        or pre_tokenizer["add_prefix_space"]
        or any(unsupported_options)
    ):
        raise ValueError("the tokenizer must be a plain byte-level BPE")


def _mark_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag byte offsets where a space follows a visible character. No token spans these offsets."""
    # Printable ASCII and two-byte letters from U+00C0 onward are guaranteed to be visible.
    is_visible = data - np.uint8(0x21) < 0x7F - 0x21
    is_visible[1:] |= data[:-1] - np.uint8(0xC3) < 0xE0 - 0xC3
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (data[1:] == 0x20)
    return is_boundary


class WordEncoder:
    """A tokenizer wrapper that caches ids per word. Its output matches tokenizing whole texts."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        # Disable the built-in cache: it would get no hits and is not freed with the tokenizer.
        self._tokenizer.model._resize_cache(0)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, text_offsets = arrays.flatten_binary_column(texts)
        is_boundary = _mark_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, word_offsets).dictionary_encode()
        ids, offsets = arrays.flatten_binary_column(
            self._recall(words.dictionary).take(words.indices), TOKEN_ID_DTYPE
        )
        return ids, offsets[np.searchsorted(word_offsets, text_offsets)]

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, tokenizing only the cache misses."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        new_ids = (
            self._tokenize(new_words[row_slice])
            for row_slice in arrays.iter_row_ranges(new_words, BYTES_PER_TOKENIZER_CALL)
        )
        ids = pa.concat_arrays([self._ids, *new_ids])
        if self._words.nbytes + new_words.nbytes <= REMEMBERED_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Tokenize words batched into lines, then split the ids by word using token byte lengths."""
        data, offsets = arrays.flatten_binary_column(words)
        is_line_start = ~_mark_word_boundaries(data)[offsets]
        is_line_start[::WORDS_PER_LINE] = True
        lines = (
            arrays.to_binary_array(data, offsets[is_line_start])
            .cast(pa.string())
            .to_pylist()
        )
        encodings = self._tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[ids])
        return arrays.to_binary_array(ids, np.searchsorted(token_offsets, offsets))
