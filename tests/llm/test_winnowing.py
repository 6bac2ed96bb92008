"""Test winnowing against a textbook reference implementation."""

import random
import re
from functools import reduce

import pytest
import xxhash
from pyspark.sql.functions import col

from tallyloom.llm.winnowing import (
    WinnowingConfig,
    format_fingerprint,
    fingerprint,
    jaccard_similarity,
    shared_positions,
    with_fingerprints,
)
from tallyloom.sources.memory import from_rows
from tests.llm.corpus import documents, generate_words, with_conflicting_columns
from tests.support import assert_rows, get_physical_plan


def reference_fingerprints(words, config):
    def rotate_xor(acc, token):
        return (acc << 1 | acc >> 63) % 2**64 ^ token

    size, window = config.gram_tokens, config.window
    tokens = [xxhash.xxh64_intdigest(word.encode(), 42) for word in words]
    tokens += [0] * (size - len(tokens))
    gram_hashes = (
        reduce(rotate_xor, tokens[i : i + size]) for i in range(len(tokens) - size + 1)
    )
    sort_keys = [
        ((hash_ + 2**63) % 2**64 - 2**63, -pos) for pos, hash_ in enumerate(gram_hashes)
    ]
    minima = {
        min(sort_keys[i : i + window])
        for i in range(max(len(sort_keys) - window + 1, 1))
    }
    return sorted(
        ((hash_, -neg_pos) for hash_, neg_pos in minima), key=lambda entry: entry[1]
    )


@pytest.mark.parametrize(
    "settings", [WinnowingConfig(), WinnowingConfig(1, 1), WinnowingConfig(5, 11)]
)
def test_fingerprints_are_rightmost_window_minima(spark, settings):
    rng = random.Random(1)
    texts = [rng.choices("ab", k=size) for size in range(1, 60)] + [
        ["a"] * 40,
        generate_words(1, 500),
    ]
    fingerprinted_df = with_fingerprints(
        documents(spark, enumerate(texts)), settings=settings
    )
    expected = [
        (doc_id, reference_fingerprints(words, settings))
        for doc_id, words in enumerate(texts)
    ]
    assert_rows(fingerprinted_df.select("doc_id", "marks"), expected)


def test_locates_every_shared_run_of_guaranteed_length(spark):
    size, rows = WinnowingConfig().guarantee, []
    for n in range(60):
        run = generate_words(n, size, "or")
        texts = generate_words(n, n) + run + generate_words(
            n + 100, n % 5
        ), generate_words(-n, 9, "él") + run + ["end"]
        rows.append((n, *map(" ".join, texts)))
    pairs_df = from_rows(spark, rows, "start int, a string, b string")
    actual_df = pairs_df.select(
        "start", shared_positions(fingerprint("a"), fingerprint("b"))
    )
    for start, matches in actual_df.collect():
        assert matches and all(
            0 <= pos_a - start == pos_b - 9 < size for pos_a, pos_b in matches
        )


def test_jaccard_similarity_is_fraction_of_shared_hashes(spark):
    words = generate_words(1, 400)
    unrelated = generate_words(2, 400)
    mixed = words[:200] + unrelated[:200]
    hashes, mixed_hashes = (
        {hash_ for hash_, _ in reference_fingerprints(text, WinnowingConfig())}
        for text in (words, mixed)
    )
    rows = [
        (" ".join(words), " ".join(text).upper()) for text in (words, mixed, unrelated)
    ]
    pairs_df = from_rows(spark, [*rows, (None, " "), ("", "a")], "a string, b string")
    actual = [
        row[0]
        for row in pairs_df.select(
            jaccard_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]
    assert actual == [
        1.0,
        len(hashes & mixed_hashes) / len(hashes | mixed_hashes),
        0.0,
        1.0,
        0.0,
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_words(1, 200_000)
    ideographs = "春眠不觉晓处处闻啼鸟夜来风雨声"
    rows = [(1, None), (2, ""), (None, "Two  words"), (None, "two\nwords")]
    docs_df = documents(spark, [*rows, (3, long_text), (4, ideographs)]).repartition(2)
    fingerprinted_df = with_fingerprints(with_conflicting_columns(docs_df), marks="row")
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(fingerprinted_df))

    def format_reference(words):
        return " ".join(
            f"{pos}:{hash_ % 2**64:X}"
            for hash_, pos in reference_fingerprints(words, WinnowingConfig())
        )

    expected = [(1, ""), (2, ""), *[(None, format_reference(["two", "words"]))] * 2]
    expected += [(3, format_reference(long_text)), (4, format_reference(ideographs))]
    assert_rows(
        fingerprinted_df.select("doc_id", format_fingerprint(col("row"))), expected
    )
    assert with_fingerprints(documents(spark, [])).isEmpty()
