"""Test tokenizer parity, sequence round trips and bin-packing lower bounds."""

import os
import random
import zlib
from itertools import permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyloom.llm import queries, tokens
from tallyloom.llm.packing import assemble_sequences, pack_best_fit, lower_bound, pack
from tallyloom.sources.memory import from_rows
from tests.llm.corpus import documents, generate_words, with_conflicting_columns
from tests.support import read_table_rows

SNIPPETS = [*"a É1.\n\t\xa0 '😀漢\0", "  ", "'s", " the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_NAME)


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return tokens.WordEncoder(Path(tokenizer_file).read_text("utf-8"))


def count_bins(lengths, capacity):
    return len({bin_id for bin_id, _ in pack_best_fit(lengths, capacity)})


def validate_and_count_sequences(rows, capacity):
    """Assert that sequences are contiguous from offset 0 and within capacity; return the count."""
    sequence_lengths = {}
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths.get(row.sequence_id, 0)
        sequence_lengths[row.sequence_id] = row.offset + (row.length or 0)
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(
    st.lists(st.none() | st.lists(st.sampled_from(SNIPPETS)).map("".join), min_size=1)
)
@settings(deadline=None, database=None, max_examples=300)
def test_cached_word_encoding_matches_full_text_tokenization(encoder, plain_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_full_cache_does_not_change_token_ids(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 0)
    text = " ".join(generate_words(1, 500, "él"))
    assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_file):
    unsupported_file = str(Path(tokenizer_file).with_name("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="byte-level"):
        tokens.tokenize_into_pieces(documents(spark, []), unsupported_file, 8, 0)


@given(st.integers(1, 21), st.lists(st.integers(0, 21), min_size=1, max_size=6))
@settings(deadline=None, database=None, max_examples=300)
def test_lower_bound_is_between_total_length_bound_and_optimum(capacity, lengths):
    lengths = [length % (capacity + 1) for length in lengths]
    optimum = min(count_bins(order, capacity) for order in set(permutations(lengths)))
    assert (
        sum(lengths) / capacity <= lower_bound(np.array(lengths), capacity) <= optimum
    )


@pytest.mark.parametrize(
    ("lengths", "bins"), [([34] * 10, 5), ([80] * 4 + [25] * 8, 6)]
)
def test_lower_bound_can_improve_on_total_length_bound(lengths, bins):
    assert lower_bound(np.array(lengths), 100) == bins


def test_exchanges_reduce_sequence_count_and_certificates_are_consistent(spark):
    rng = random.Random(1)
    # Best fit is rarely optimal for lengths near a third of capacity, so many partitions have gaps.
    rows = [(n, rng.randint(20, 45)) for n in range(600)]
    pieces = from_rows(spark, rows, "doc_id long, length long")
    baseline, with_exchanges = (
        pack(pieces, 100, 25, exchanges) for exchanges in (0, 3)
    )
    packed_rows = with_exchanges.pieces.collect()
    assert sorted(row[:2] for row in packed_rows) == rows
    n_sequences = validate_and_count_sequences(packed_rows, 100)
    assert n_sequences < validate_and_count_sequences(baseline.pieces.collect(), 100)
    certificates = with_exchanges.certificates.collect()
    assert sum(row.sequences for row in certificates) == n_sequences
    assert all(0 <= row.sequences - row.lower_bound <= 1 for row in certificates)


@pytest.mark.usefixtures("tight_limits")
def test_handles_equal_and_null_lengths(spark):
    pieces = with_conflicting_columns(
        from_rows(spark, [(5,)] * 400 + [(None,)], "length int")
    )
    packing = pack(pieces.repartition(8), 10, pieces_per_partition=50)
    packed_rows = packing.pieces.collect()
    assert (
        len(packed_rows) == 401 and validate_and_count_sequences(packed_rows, 10) <= 204
    )
    assert max(row.sequences for row in packing.certificates.collect()) < 150
    with pytest.raises(ValueError, match="don't fit"):
        pack(pieces, 4)


def test_edge_case_documents_round_trip_through_packing(
    spark, tokenizer_file, plain_ids
):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "a" + " a" * 62),
    ]
    rows += [(5, "a" + " a" * 63), (6, " ".join(generate_words(1, 30_000)))]
    docs = with_conflicting_columns(documents(spark, rows))
    packed_df = pack(
        tokens.tokenize_into_pieces(docs, tokenizer_file, 64, 0), 64
    ).pieces
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    reconstructed = {}
    for row in packed_df.dropDuplicates(["doc_id", "piece"]).orderBy("piece").collect():
        ids = reconstructed.setdefault(row.doc_id, [])
        assert row.start == len(ids) and (row.length == 64 or row.piece == 0)
        ids += np.frombuffer(sequences[row.sequence_id], "<u4")[row.offset :][
            : row.length
        ].tolist()
    assert reconstructed == {doc_id: [*plain_ids(text), 0] for doc_id, text in rows}
    assert packed_df.filter("doc_id = 3").count() == 2


def test_corpus_packing_is_near_optimal(spark, tables, plain_ids):
    ids_by_doc = {
        row["doc_id"]: [*plain_ids(row["text"]), 0]
        for row in read_table_rows(tables, "documents")
    }
    packed_rows = queries.packed_documents(spark, tables).collect()
    total_tokens = sum(map(len, ids_by_doc.values()))
    for row in packed_rows:
        piece = np.array(
            ids_by_doc[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert row.ids_crc32 == zlib.crc32(piece)
    assert sum(row.length for row in packed_rows) == total_tokens
    assert (
        validate_and_count_sequences(packed_rows, 2048)
        <= 1.005 * total_tokens / 2048 + 1
    )
