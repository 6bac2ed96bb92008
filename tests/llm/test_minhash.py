"""Test MinHash near-duplicate clusters against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from tallyloom.llm import minhash
from tallyloom.llm.minhash import SHINGLES_PER_BLOCK, MinHashConfig, near_duplicates
from tallyloom.llm.tables import BROADCAST_VALUES
from tests.llm.corpus import (
    documents,
    replace_words,
    generate_words,
    reference_components,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_rows


def brute_force_duplicates(texts, threshold_percent):
    shingles = {}
    for doc_id, text in texts.items():
        words = tokenize(" ".join(text))
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        } - {()}
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingles.items(), 2)
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]
    roots = reference_components(texts, edges)
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def make_near_duplicate_texts():
    """Generate near-duplicates around the threshold, a sliding-window chain and boundary cases."""
    rng = random.Random(2)
    base = generate_words(1, 150)
    long_text = generate_words(2, 400)
    texts = [
        replace_words(base, *rng.sample(range(150), rng.randint(1, 4)))
        for _ in range(80)
    ]
    texts += [long_text[start : start + 200] for start in range(0, 200, 10)]
    texts += [
        generate_words(3, 104),
        generate_words(3, 89),
        generate_words(4, 104),
        generate_words(4, 88),
    ]
    texts += [
        ["Two", "WORDS"],
        ["two\t", "words"],
        ["two", "words", "more"],
        ["É"],
        ["é"],
        [],
    ]
    texts += [generate_words(seed, 30) for seed in range(10, 30)] * 2
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize("block", [SHINGLES_PER_BLOCK.default, 1_500])
def test_components_match_brute_force(spark, configure, block):
    configure(
        {
            SHINGLES_PER_BLOCK.setting: block,
            BROADCAST_VALUES.setting: block // 10_000 * 100,
        }
    )
    texts = make_near_duplicate_texts()
    result_df = near_duplicates(
        documents(spark, texts.items()), MinHashConfig(percent=85)
    )
    assert_rows(result_df, brute_force_duplicates(texts, 85))


def test_deduplicates_large_cluster_without_cross_block_comparisons(
    spark, configure, monkeypatch
):
    configure({SHINGLES_PER_BLOCK.setting: 10_000})
    original_search = minhash._search
    input_counts = []

    def search_spy(cells, *args):
        input_counts.append(cells.count())
        return original_search(cells, *args)

    monkeypatch.setattr(minhash, "_search", search_spy)
    duplicates = [(n, [*generate_words(1, 200), f"end{n}"]) for n in range(300)]
    assert_rows(
        near_duplicates(documents(spark, duplicates)).filter("kept"),
        [(0, 197, 0, True)],
    )
    assert input_counts[0] < 350 and input_counts[1] == 0


def test_handles_edge_case_rows(spark):
    text = generate_words(1, 30)
    long_text = generate_words(2, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, text),
        (5, text),
        (4, text),
        (4, text),
    ]
    rows += [(7, long_text, None, None), (8, replace_words(long_text, 199_000))]
    result_df = near_duplicates(with_conflicting_columns(documents(spark, rows)))
    blanks = [(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)]
    duplicates = [
        (None, 26, None, True),
        (4, 26, 4, True),
        (4, 26, 4, True),
        (5, 26, 4, False),
    ]
    assert_rows(
        result_df, [*blanks, *duplicates, (7, 199_996, 7, True), (8, 199_996, 7, False)]
    )


@pytest.mark.parametrize("percent", [70, 80, 85, 100])
def test_lsh_false_negative_rate_is_bounded_at_threshold(percent):
    config = MinHashConfig(percent)
    assert (
        1 - (percent / 100) ** config.band_rows
    ) ** config.bands <= config.miss_chance
    assert 0.7 * percent < 100 * config.least_agreement / config.hashes <= percent
