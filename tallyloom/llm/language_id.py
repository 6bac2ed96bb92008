"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that occur in a language's reference text,
using the reference's suffix automaton. Fewer, longer phrases indicate lower cross entropy. The
phrase count is weighted by the bits needed to encode a phrase pointer, so that references of
different sizes are comparable. The language that needs the fewest bits is predicted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    row_number,
    substring,
    xxhash64,
)

from tallyloom.llm import arrays
from tallyloom.llm.tables import (
    discard,
    prepare_for_python_tasks,
    store,
    unpack_row,
    pack_row,
)

UNDETERMINED = "und"
LETTER = r"\p{L}"
# Parsing restarts after this many bytes, so it can be vectorised across all blocks of a batch.
BLOCK_BYTES = 512
SLICE_BYTES = 8 * 2**20
# Cost of encoding a byte as a literal instead of copying it from a reference text.
LITERAL_BITS = 8
# Maps every non-letter ASCII byte to a space.
LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageProfiles:
    """The name, reference text length and suffix automaton transitions of each language."""

    automata: Sequence[tuple[str, int, bytes]]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``bits_per_byte``, computed from ``text`` alone.

        The score is the fraction of bits the predicted language saves over the runner-up, or over
        literal encoding if that is cheaper. It is near 0 for unknown scripts and for texts split
        evenly between two languages. Ties go to the name that sorts first.

        The result is ``und`` with score 0 if the text is null or has no letters, or if no language
        was trained. Texts are never truncated, duplicate rows get identical results, and existing
        columns with the output names are overwritten. Empty input produces an empty result.
        """
        automata_bc = docs.sparkSession.sparkContext.broadcast(list(self.automata))

        @arrow_udf("lang_pred string, score double, bits_per_byte double")
        def predict(texts: pa.Array) -> pa.Array:
            chunks = (
                texts[row_range]
                for row_range in arrays.iter_row_ranges(texts, SLICE_BYTES)
            )
            return pa.concat_arrays(
                [_predict_languages(chunk, automata_bc.value) for chunk in chunks]
            )

        # Mark the UDF nondeterministic to block filter pushdown, which would parse every text twice.
        prediction = predict.asNondeterministic()("text").alias("verdict")
        output_columns = {
            name: col("verdict")[name] for name in predict.returnType.names
        }
        return unpack_row(
            prepare_for_python_tasks(docs).select(pack_row(), prediction),
            **output_columns,
        )


def train_language_profiles(
    labelled_df: DataFrame,
    docs_per_language: int = 250,
    chars_per_doc: int = 400,
    max_languages: int = 300,
) -> LanguageProfiles:
    """Build a suffix automaton for each value of ``lang`` from a bounded sample of ``text``.

    Samples up to ``docs_per_language`` distinct texts by hash and takes the middle ``chars_per_doc``
    characters of each. Rows with no label or no letters are ignored. The three limits bound the
    model size. Raises ``ValueError`` if there are more than ``max_languages`` labels.
    """
    excerpt_start = (
        greatest((length("text") - chars_per_doc) / 2, lit(0)).cast("int") + 1
    )
    valid_df = labelled_df.filter(isnotnull("lang") & col("text").rlike(LETTER)).select(
        col("lang").cast("string"),
        (xxhash64("text") / 2.0**64 + 0.5).alias("lot"),
        substring("text", excerpt_start, chars_per_doc).alias("excerpt"),
    )
    # The cutoff keeps only about twice the sample size, however many rows a language has.
    cutoff = greatest(
        2 * docs_per_language / approx_count_distinct("lot"), F.min("lot")
    )
    cutoffs = store(valid_df.groupBy("lang").agg(cutoff.alias("cutoff")))
    if cutoffs.count > max_languages:
        raise ValueError(
            f"{cutoffs.count} languages are more than max_languages allows"
        )

    automata = (
        valid_df.join(broadcast(cutoffs.rows), "lang")
        .filter("lot <= cutoff")
        .distinct()
        .withColumn(
            "draw", row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
        .filter(col("draw") <= docs_per_language)
        .groupBy("lang")
        .applyInArrow(
            _build_language_profile, "lang string, length long, transitions binary"
        )
        .collect()
    )
    discard(cutoffs)
    return LanguageProfiles(
        sorted((lang, size, bytes(transitions)) for lang, size, transitions in automata)
    )


def normalize_text(text: str) -> bytes:
    """Lowercase a text, split it on ASCII non-letters and surround each word with single spaces."""
    return b" ".join(
        [b"", *text.lower().encode().translate(LETTERS_ONLY_TABLE).split(), b""]
    )


def build_suffix_automaton(text: bytes) -> np.ndarray:
    """Return (state, byte, next state) rows whose paths from state 0 are the text's substrings."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_length, last = [-1], [0], 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if max_length[target] == max_length[state] + 1:
            suffix_link[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_link.append(suffix_link[target])
        max_length.append(max_length[state] + 1)
        suffix_link[target] = suffix_link[last] = clone
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = suffix_link[state]
    rows = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return np.array(rows, np.int32)


def count_phrases(texts: Sequence[bytes], automata: Sequence[np.ndarray]) -> np.ndarray:
    """Count the phrases in the longest-match parse of each text against each automaton.

    A byte missing from the reference text is parsed as its own phrase. So is each padding byte,
    which is why the padding is subtracted from the counts.
    """
    lengths = np.array([len(text) for text in texts])
    padding = -lengths % BLOCK_BYTES
    padded = b"".join(
        text + bytes(count) for text, count in zip(texts, padding.tolist())
    )
    blocks = np.frombuffer(padded, np.uint8).reshape(-1, BLOCK_BYTES).T.copy()
    block_offsets = arrays.lengths_to_offsets((lengths + padding) // BLOCK_BYTES)

    counts = np.empty((len(automata), len(texts)), np.int64)
    for transitions, row in zip(automata, counts, strict=True):
        row[:] = (
            np.diff(
                arrays.lengths_to_offsets(_run_automaton(transitions, blocks))[
                    block_offsets
                ]
            )
            - padding
        )
    return counts


def _run_automaton(transitions: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Count the phrases in each block, given one column of bytes per block."""
    table, byte_to_column = _build_transition_table(transitions)
    states, phrase_counts = np.zeros((2, blocks.shape[1]), np.int32)
    for symbols in blocks:
        entries = table.take(states + byte_to_column.take(symbols))
        phrase_counts += entries & 1
        states = entries >> 1
    return phrase_counts


def _build_transition_table(transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an automaton's dense transition table and the column index of each byte.

    Each entry is twice the offset of the next state's row, plus 1 if a new phrase begins.
    """
    states, symbols, targets = transitions.T
    alphabet = np.unique(symbols)
    byte_to_column = np.zeros(256, np.int32)
    width = len(alphabet) + 1
    byte_to_column[alphabet] = np.arange(1, width)
    restart_row = np.ones(width, np.int32)
    restart_row[byte_to_column[symbols[states == 0]]] += (
        2 * width * targets[states == 0]
    )
    table = np.tile(restart_row, targets.max() + 1)
    table[width * states + byte_to_column[symbols]] = 2 * width * targets + (
        states == 0
    )
    return table, byte_to_column


def _build_language_profile(sample: pa.Table) -> pa.Table:
    reference_text = normalize_text(
        " ".join(sample.sort_by("draw")["excerpt"].to_pylist())
    )
    transitions = build_suffix_automaton(reference_text).tobytes()
    return pa.table(
        {
            "lang": sample["lang"][:1],
            "length": [len(reference_text)],
            "transitions": [transitions],
        }
    )


def _predict_languages(
    column: pa.Array, automata: Sequence[tuple[str, int, bytes]]
) -> pa.Array:
    texts = [
        (
            normalize_text(text)
            if automata and text and any(map(str.isalpha, text))
            else b""
        )
        for text in column.to_pylist()
    ]
    lengths = np.array([len(text) for text in texts])
    tables = [
        np.frombuffer(transitions, np.int32).reshape(-1, 3)
        for _, _, transitions in automata
    ]
    # A phrase is encoded as a position in the reference text or as one of 256 literal bytes.
    pointer_bits = np.array([math.log2(size + 256) for _, size, _ in automata])
    bits_per_byte = (
        count_phrases(texts, tables).T * pointer_bits / np.maximum(lengths, 1)[:, None]
    )

    # Add two infinite-cost sentinel columns so that a best and a runner-up always exist.
    bits_per_byte = np.pad(bits_per_byte, ((0, 0), (0, 2)), constant_values=np.inf)
    best, runner_up = np.sort(bits_per_byte)[:, :2].T
    baseline = np.where(lengths > 0, np.minimum(runner_up, LITERAL_BITS), LITERAL_BITS)
    labels = pa.array([*(lang for lang, _, _ in automata), UNDETERMINED])
    fields = {
        "lang_pred": labels.take(
            np.where(lengths > 0, bits_per_byte.argmin(axis=1), len(automata))
        ),
        "score": np.where(lengths > 0, np.maximum(1 - best / baseline, 0), 0.0),
        "bits_per_byte": pa.array(best, mask=lengths == 0),
    }
    return pa.record_batch(fields).to_struct_array()
