"""Test cross-parsing against naive substring search, and language ID accuracy on held-out texts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import language_id, queries
from tallyloom.llm.language_id import BLOCK_BYTES, train_language_profiles
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_rows, read_table_rows


def reference_phrase_count(text, exemplar):
    count = 0
    for start in range(0, len(text), BLOCK_BYTES):
        remaining = text[start : start + BLOCK_BYTES]
        while remaining:
            match_length = max(
                n
                for n in range(min(len(remaining), 60) + 1)
                if remaining[:n] in exemplar
            )
            remaining, count = remaining[max(match_length, 1) :], count + 1
    return count


@given(
    st.text("abc", min_size=1, max_size=60),
    st.lists(st.text("abcd", max_size=40), min_size=1),
)
@settings(deadline=None, database=None, max_examples=50)
def test_suffix_automaton_finds_longest_matches(exemplar, texts):
    texts = [*texts, texts[0] * 30]
    automaton = language_id.build_suffix_automaton(exemplar.encode())
    assert automaton[:, 2].max() < 2 * len(exemplar)
    (counts,) = language_id.count_phrases(
        [text.encode() for text in texts], [automaton]
    )
    assert counts.tolist() == [reference_phrase_count(text, exemplar) for text in texts]


@pytest.fixture(scope="module")
def profiles(spark):
    sizes = {"ka": 300, "or": 20, "él": 2}
    rows = [
        (n, generate_words(n, 50, lang), lang)
        for lang, size in sizes.items()
        for n in range(size)
    ]
    rows += [
        (0, "a", "tiny"),
        (1, None, "void"),
        (2, "123", "void"),
        (3, "no label", None),
    ]
    return train_language_profiles(
        with_conflicting_columns(documents(spark, rows)), docs_per_language=40
    )


def test_exemplar_size_is_bounded(profiles):
    sizes = {lang: size for lang, size, _ in profiles.automata}
    assert set(sizes) == {*SYLLABLES, "tiny"} and 10_000 < sizes["ka"] <= 40 * 401 + 1


def test_identifies_languages_with_imbalanced_exemplar_sizes(spark, profiles):
    rows = [
        (n, generate_words(-n, 8, lang), lang)
        for lang in SYLLABLES
        for n in range(1, 30)
    ]
    assert (
        profiles.identify(documents(spark, rows)).filter("lang != lang_pred").isEmpty()
    )


def test_handles_edge_case_rows(spark, profiles):
    mixed_language_words = generate_words(1, 2_000, "ka") + generate_words(
        2, 200_000, "or"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 → …"),
        (None, "KAKI TONA"),
        (None, "kaki, tona!"),
    ]
    rows += [(5, mixed_language_words, None, None), (6, "почти неизвестно")]
    results = profiles.identify(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    predictions = {(row.doc_id, row.lang_pred, row.score) for row in results}
    assert {(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0)} < predictions and len(
        predictions
    ) == 6
    assert {(None, "ka"), (5, "or")} == {
        pred[:2] for pred in predictions if pred[2] > 0
    }
    assert {row.row for row in results} == {"mine"}


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="max_languages"):
        train_language_profiles(
            documents(spark, [(1, "a", "x"), (2, "b", "y")]), max_languages=1
        )


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "some text", None)])
    assert_rows(
        train_language_profiles(docs).identify(docs).select("lang_pred", "score"),
        [("und", 0.0)],
    )


def test_accuracy_on_held_out_documents(spark, tables):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(tables, "documents")
    }
    results = queries.document_languages(spark, tables).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in results if row.held_out
    ]
    assert len(results) == len(labels) and all(0 <= row.score <= 1 for row in results)
    assert len(is_correct) > len(results) / 4 and sum(is_correct) > 0.98 * len(
        is_correct
    )
