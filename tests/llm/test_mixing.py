"""Test quota allocation against hand-computed values, and sampling against a per-leaf sort."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tallyloom.llm import queries
from tallyloom.llm.mixing import MixtureLevel, allocate_quotas, sample_mixture
from tallyloom.sources.memory import from_rows
from tests.llm.corpus import documents, with_conflicting_columns, tokenize
from tests.support import assert_rows, read_table_rows

LEVELS = [MixtureLevel("lang", {"a": 3, "off": 0}), MixtureLevel("source", {"x": 2})]
AVAILABLE_BY_GROUP = {
    ("a", "x"): 100,
    ("a", "y"): 400,
    ("a", None): 400,
    (None, "x"): 900,
    ("off", "x"): 50,
}


@pytest.mark.parametrize(
    ("budget", "max_epochs", "quotas"),
    [
        pytest.param(160, 1, [60, 30, 30, 40, 0], id="by weight"),
        pytest.param(800, 1, [100, 250, 250, 200, 0], id="siblings make up a shortage"),
        pytest.param(1600, 1, [100, 400, 400, 700, 0], id="then the parent's siblings"),
        pytest.param(1600, 1.5, [150, 525, 525, 400, 0], id="epochs put that off"),
        pytest.param(9000, 1, [100, 400, 400, 900, 0], id="too little supply"),
        pytest.param(7, 1, [3, 1, 1, 2, 0], id="rounding"),
    ],
)
def test_allocates_quotas(spark, budget, max_epochs, quotas):
    leaves = from_rows(
        spark, AVAILABLE_BY_GROUP.items(), "path array<string>, supply long"
    )
    result_df = allocate_quotas(leaves, LEVELS, budget, max_epochs).select(
        "path", "quota"
    )
    assert_rows(result_df, zip(AVAILABLE_BY_GROUP, quotas, strict=True))


@pytest.mark.usefixtures("tight_limits")
def test_fills_each_leaf_quota_in_epoch_and_shuffle_order(spark):
    rng = random.Random(1)
    paths = [("a", "x")] + [("a", "y"), (None, None)] * 6
    rows = [(n, ["w"] * rng.randint(1, 40), *rng.choice(paths)) for n in range(400)]
    docs = documents(spark, rows)
    mixture = sample_mixture(docs, LEVELS, budget=9_001, max_epochs=3, seed=7)
    quotas = {tuple(row.path): row.quota for row in mixture.leaves.collect()}

    all_epochs_df = sample_mixture(
        docs.repartition(5), LEVELS, share=3, max_epochs=3, seed=7
    ).documents
    expected = []
    remaining = dict(quotas)
    ids_by_epoch = defaultdict(list)
    for row in all_epochs_df.orderBy("epoch", "order_key").collect():
        ids_by_epoch[row.epoch].append(row.doc_id)
        if tokens_taken := min(row.n_tokens, remaining[row.lang, row.source]):
            expected.append((row.doc_id, row.epoch, tokens_taken))
            remaining[row.lang, row.source] -= tokens_taken
    assert sum(quotas.values()) == 9_001 and not any(remaining.values())
    assert ids_by_epoch[0] != ids_by_epoch[1] and sorted(ids_by_epoch[0]) == sorted(
        ids_by_epoch[1]
    ) == list(range(400))
    assert_rows(mixture.documents.select("doc_id", "epoch", "tokens_taken"), expected)


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, " "), (None, "a b", None, None), (3, "a b c"), (3, "a b c")]
    docs = with_conflicting_columns(documents(spark, [*rows, (4, ["w"] * 300_000)]))
    sampled_df = sample_mixture(docs, LEVELS).documents.select(
        "doc_id", "epoch", "tokens_taken", "path"
    )
    token_counts = [(None, 2), (3, 3), (3, 3), (4, 300_000)]
    assert_rows(
        sampled_df, [(doc_id, 0, n_tokens, "mine") for doc_id, n_tokens in token_counts]
    )


def test_accepts_custom_token_count_column(spark):
    docs = documents(spark, [(1, "abcdefgh")])
    sampled_df = sample_mixture(
        docs, LEVELS, budget=11, max_epochs=2, tokens=col("n_chars")
    ).documents
    assert_rows(sampled_df.select("epoch", "tokens_taken"), [(0, 8), (1, 3)])


def test_corpus_mixture_matches_domain_weights(spark, tables):
    total = sum(
        len(tokenize(row["text"])) for row in read_table_rows(tables, "documents")
    )
    sampled_df = queries.source_mixture(spark, tables)
    tokens_by_domain = dict(sampled_df.groupBy("domain").sum("tokens_taken").collect())
    assert sum(tokens_by_domain.values()) == total
    assert tokens_by_domain == pytest.approx(
        {k: w * total for k, w in queries.DOMAIN_WEIGHTS.items()}, abs=1
    )
