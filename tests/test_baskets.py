"""Test itemsets, rules and suggestions against MLlib's FP-Growth and small known cases."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.fpm import FPGrowth

from tallyloom.jobs.groceries import suggest_products
from tallyloom.kernels.bitmaps import ItemsetFinder, RuleMatcher
from tallyloom.operators.baskets import RuleRecommender, mine_itemsets
from tests.support import assert_rows, write_lines

ITEMS = st.integers(0, 6)
ITEMSETS = st.lists(ITEMS, min_size=1, max_size=3, unique=True)
BASKETS = st.lists(st.none() | st.lists(st.none() | ITEMS, max_size=8), max_size=12)
INT64_LIST_TYPE = pa.list_(pa.int64())


def make_baskets_df(spark, baskets):
    return spark.createDataFrame(
        list(enumerate(baskets)), "basket_id long, basket array<string>"
    )


@pytest.mark.usefixtures("any_limits")
def test_results_match_fp_growth(spark):
    rng = random.Random(5)
    baskets = [sorted(rng.sample("abcdefg", rng.randint(1, 6))) for _ in range(150)]
    baskets_df = make_baskets_df(spark, baskets)
    model = FPGrowth(itemsCol="basket", minSupport=0.11, minConfidence=0.645).fit(
        baskets_df
    )

    frequent = mine_itemsets(baskets_df, 0.11)
    mllib_itemsets = [
        (sorted(items), freq) for items, freq in model.freqItemsets.collect()
    ]
    assert max(len(items) for items, _ in mllib_itemsets) >= 4
    assert_rows(frequent.itemsets, mllib_itemsets)

    rules_df = frequent.rules(0.645).drop("freq")
    mllib_rules = model.associationRules.collect()
    assert_rows(
        rules_df,
        [(sorted(items), item, *metrics) for items, (item,), *metrics in mllib_rules],
    )

    suggestions_df = RuleRecommender(rules_df).suggest(baskets_df, "basket_id")
    expected = [
        (row[0], sorted(row.prediction))
        for row in model.transform(baskets_df).collect()
    ]
    assert_rows(
        suggestions_df.selectExpr("basket_id", "sort_array(suggestions.item)"), expected
    )


def test_support_and_confidence_thresholds_are_inclusive(spark):
    # In floating point, 0.07 * 100 is slightly more than 7.
    frequent = mine_itemsets(
        make_baskets_df(spark, [["a", "b"]] * 7 + [["a"]] * 93), 0.07
    )
    assert_rows(frequent.rules(0.07).select("consequent", "freq"), [("a", 7), ("b", 7)])


def test_job_reads_csv_and_outputs_itemsets_and_rules(spark, tmp_path):
    lines = ["1,a", "1,b", "1,b", "2,a", "2,b", "2,c", "3,a", ",c"]
    purchases_path = write_lines(
        tmp_path / "p.csv", "Member_number,itemDescription", *lines
    )
    make_baskets_df(spark, [["a"], ["b", "a"], None]).write.parquet(
        str(tmp_path / "new")
    )
    outputs = suggest_products(
        spark,
        purchases_path,
        str(tmp_path / "new"),
        str(tmp_path / "out"),
        min_support=0.5,
    )
    assert_rows(outputs["itemsets"], [(["a"], 3), (["b"], 2), (["a", "b"], 2)])
    expected_rules = [
        (["a"], "b", 2 / 3, 1.0, 2 / 3, 2),
        (["b"], "a", 1.0, 1.0, 2 / 3, 2),
    ]
    assert_rows(outputs["rules"], expected_rules)
    assert_rows(outputs["suggestions"], [(0, ["b"]), (1, []), (2, [])])


@settings(deadline=None, database=None)
@given(st.lists(ITEMSETS, min_size=1), BASKETS)
def test_bitmap_counts_match_set_based_counts(itemsets, baskets):
    baskets = baskets * 13
    counts = ItemsetFinder(pa.array(itemsets, INT64_LIST_TYPE)).counts(
        pa.array(baskets, INT64_LIST_TYPE)
    )
    expected = [
        sum(set(items) <= set(basket or ()) for basket in baskets) for items in itemsets
    ]
    assert counts.tolist() == expected


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(ITEMSETS, ITEMS)), BASKETS, st.sampled_from([None, 1, 3]))
def test_each_suggestion_uses_top_ranked_matching_rule(rules, baskets, limit):
    def reference_suggestions(basket):
        best_by_item = {}
        for rank, (antecedent, item) in enumerate(rules):
            if set(antecedent) <= set(basket) and item not in basket:
                best_by_item.setdefault(item, {"item": item, "confidence": -rank})
        return list(best_by_item.values())[:limit]

    baskets = baskets * 13
    matcher = RuleMatcher(
        pa.array([antecedent for antecedent, _ in rules], INT64_LIST_TYPE),
        pa.array([item for _, item in rules], pa.int64()),
        pa.array(range(0, -len(rules), -1), pa.float64()),
    )
    actual = matcher.suggestions(pa.array(baskets, INT64_LIST_TYPE), limit).to_pylist()
    assert actual == [reference_suggestions(basket or ()) for basket in baskets]
