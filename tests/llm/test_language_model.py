"""Test the hidden Markov model against brute-force path enumeration and on held-out texts."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tallyloom.llm import language_model, queries
from tallyloom.llm.language_model import HmmParameters, train_language_model
from tests.llm.corpus import documents, with_conflicting_columns, tokenize
from tests.support import assert_rows, read_table_rows

END_TOKEN = "\n"


def generate_sentences(seed, count):
    """Return the words of `count` synthetic sentences that follow a fixed word-class order."""
    rng = random.Random(seed)
    word_classes = ["the a", "cat dog fox", "sees hears", "us them"]
    return [rng.choice(words.split()) for _ in range(count) for words in word_classes]


@pytest.fixture(scope="module")
def training(spark):
    return documents(
        spark, [(n, [*generate_sentences(n, 1 + n), f"rare{n}"]) for n in range(90)]
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, states=4, iterations=8)


def test_forward_backward_matches_path_enumeration():
    rng = np.random.default_rng(1)
    hmm = HmmParameters(
        *(rng.dirichlet(np.ones(n), rows) for n, rows in ((3, None), (3, 3), (4, 3)))
    )
    sequences = [[2], [0, 3, 3, 1, 2], [1, 1, 0]]
    reference_counts = HmmParameters(*map(np.zeros_like, hmm))
    likelihoods = []
    for symbols in sequences:
        path_probabilities = {
            path: hmm.start[path[0]]
            * math.prod(hmm.transitions[transition] for transition in pairwise(path))
            * hmm.emissions[path, symbols].prod()
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probabilities.values()))
        for path, probability in path_probabilities.items():
            posterior = probability / likelihoods[-1]
            reference_counts.start[path[0]] += posterior
            np.add.at(
                reference_counts.transitions,
                (list(path[:-1]), list(path[1:])),
                posterior,
            )
            np.add.at(reference_counts.emissions, (path, symbols), posterior)

    batch = np.concatenate(sequences), np.array([0, 1, 6, 9])
    assert language_model.compute_log_likelihoods(hmm, *batch) == pytest.approx(
        np.log10(likelihoods)
    )
    counts, log_likelihood = language_model.compute_expected_counts(hmm, *batch)
    assert log_likelihood == pytest.approx(np.log10(likelihoods).sum())
    for actual, expected in zip(counts, reference_counts, strict=True):
        assert actual == pytest.approx(expected)


def test_training_increases_likelihood_and_learns_word_order(spark, model):
    assert all(before < after for before, after in pairwise(model.history))
    assert all(
        probabilities.sum(axis=-1) == pytest.approx(1) for probabilities in model.chain
    )
    words = generate_sentences(-1, 30)
    docs = documents(
        spark, [(1, words), (2, random.Random(1).sample(words, len(words)))]
    )
    ordered, shuffled = model.score(docs).orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > ordered.base_score > shuffled.score


def test_training_is_independent_of_partitioning(training, model):
    single_partition_model = train_language_model(
        training.coalesce(1), states=4, iterations=2
    )
    assert single_partition_model.history == pytest.approx(model.history[:2], rel=1e-5)


def test_handles_edge_case_rows(spark, model):
    rows = [(1, None), (2, " "), (None, "THE rare1 unseen"), (None, "the rare2 other")]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (3, generate_sentences(0, 20_000))])
    )
    first, second, null_text, blank_text, long_text = (
        model.score(docs).orderBy("doc_id").collect()
    )
    assert first == second and first[:3] == (None, 4, 3)
    assert (
        null_text[1:] == blank_text[1:] and null_text.n_tokens == null_text.n_known == 1
    )
    assert long_text.n_known == 80_001 and long_text.base_score < long_text.score < 0


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    empty_model = train_language_model(documents(spark, []))
    assert_rows(
        empty_model.score(documents(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0)]
    )


def test_counts_are_exact_and_hmm_beats_unigram_baseline_on_held_out_texts(
    spark, tables
):
    rows = read_table_rows(tables, "documents")
    tokens_by_doc = {row["doc_id"]: [*tokenize(row["text"]), END_TOKEN] for row in rows}
    held_out = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out
        for token in tokens_by_doc[doc_id]
    )
    total, expected = counts.total(), []
    for doc_id, tokens in tokens_by_doc.items():
        base_score = sum(
            math.log10((counts[t] + 0.5) / (total + (len(counts) + 1) / 2))
            for t in tokens
        )
        n_known = sum(token in counts for token in tokens)
        expected.append(
            (doc_id, doc_id in held_out, len(tokens), n_known, total, base_score)
        )

    result_df = queries.document_likelihoods(spark, tables)
    assert_rows(result_df.drop("score"), expected)
    assert result_df.filter("held_out AND score > base_score").count() > 0.9 * len(
        held_out
    )
