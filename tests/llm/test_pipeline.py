"""Test each corpus pipeline stage on the previous stage's output, using a synthetic corpus."""

import pytest

import corpus_pipeline
from tallyloom.workspace import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    SYLLABLES,
    documents,
    replace_words,
    generate_words,
    with_conflicting_columns,
    tokenize,
)

PASSAGE = generate_words("passage", 70)
CLEAN_DOCUMENTS = [
    (100 * lang_index + n, generate_words(n, 100, lang), lang, f"src{n % 9}")
    for lang_index, lang in enumerate(SYLLABLES, start=1)
    for n in range(30)
]
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, "404 -- 500"),
    (4, generate_words("copied", 300)),
    (5, generate_words("copied", 300)),
    (6, replace_words(generate_words("copied", 300), 150)),
    (7, generate_words("first", 100) + PASSAGE),
    (8, PASSAGE + generate_words("second", 100)),
    (9, PASSAGE),
    (10, generate_words("twice", 80)),
    (10, generate_words("twice", 80)),
    (11, generate_words("long", 5_000), None, None),
    (None, generate_words("nameless", 80)),
]


@pytest.fixture(scope="module")
def steps(spark):
    """Return the input rows followed by the output rows of each stage."""
    stage_dfs = [
        with_conflicting_columns(
            documents(spark, CLEAN_DOCUMENTS + EDGE_CASE_DOCUMENTS)
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "unused")))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def get_dropped_ids(before, after):
    return {row.doc_id for row in before} - {row.doc_id for row in after}


def test_language_filter_drops_only_undetermined_texts(steps):
    assert get_dropped_ids(steps[0], steps[1]) == {1, 2, 3} and set(steps[1]) < set(
        steps[0]
    )


def test_language_filter_keeps_texts_with_letters_when_unlabeled(spark):
    docs = documents(spark, [(1, "words", None), (2, "42", None), (3, None, None)])
    assert [
        row[0] for row in corpus_pipeline.STAGES[0][1](spark, docs, "unused").collect()
    ] == [1]


def test_deduplication_keeps_one_document_per_cluster(steps):
    assert get_dropped_ids(steps[1], steps[2]) == {5, 6} and set(steps[2]) < set(
        steps[1]
    )
    assert len(steps[2]) == len(set(steps[2]))


def test_removes_repeated_passages_and_preserves_clean_documents(steps):
    (changed,) = set(steps[3]) - set(steps[2])
    assert get_dropped_ids(steps[2], steps[3]) == {9}
    assert (changed.doc_id, changed.text) == (
        8,
        " ".join(generate_words("second", 100)),
    )
    assert changed.n_chars == len(changed.text) and changed[5:] == ("mine",) * len(
        CONFLICTING_COLUMNS
    )


def test_mixing_meets_token_budget_with_whole_documents(steps):
    tokens_before, tokens_after = (
        sum(len(tokenize(row.text)) for row in rows) for rows in steps[3:5]
    )
    assert set(steps[4]) < set(steps[3]) and len(steps[4]) == len(set(steps[4]))
    assert corpus_pipeline.MIXTURE_SHARE * tokens_before <= tokens_after


def test_packs_all_remaining_documents(steps):
    assert {row.doc_id for row in steps[5]} == {row.doc_id for row in steps[4]}
    assert max(row.offset + row.length for row in steps[5]) <= 2048
