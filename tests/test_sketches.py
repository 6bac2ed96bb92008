"""Test that sketch estimates stay within their documented error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyloom.operators.sketches import (
    estimate_distinct_counts,
    estimate_frequent_values,
)
from tallyloom.plans import chat, groceries, post_models
from tallyloom.sources.schemas import COUNTER_COLUMNS
from tests.support import read_table_rows


@pytest.fixture(params=["tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_buyers(spark, data_dir):
    members_by_item = defaultdict(list)
    for row in read_table_rows(data_dir, "grocery_purchases"):
        members_by_item[row["item_description"]].append(row["member_number"])
    result_rows = groceries.approx_distinct_buyers(spark, data_dir).collect()
    assert {row.item_description for row in result_rows} == set(members_by_item) - {
        None
    }
    for item, purchase_count, estimate in result_rows:
        buyer_count = len(set(members_by_item[item]) - {None})
        assert purchase_count == len(members_by_item[item])
        assert abs(estimate - buyer_count) <= max(2, 0.05 * buyer_count)


def test_distinct_estimates_ignore_duplicates_order_and_nulls(spark):
    df = spark.range(200_000).selectExpr(
        "id % 2 AS half", "if(id % 2 = 0, id, NULL) AS member"
    )
    estimates, estimates_with_duplicates = (
        dict(
            estimate_distinct_counts(input_df, "half", "member")
            .drop("row_count")
            .collect()
        )
        for input_df in (df.coalesce(1), df.union(df).repartition(5))
    )
    assert estimates == estimates_with_duplicates
    assert estimates == {0: pytest.approx(100_000, rel=0.05), 1: 0}


def test_approx_counter_bins(spark, data_dir):
    posts = read_table_rows(data_dir, "page_posts")
    result_rows = sorted(post_models.approx_counter_bins(spark, data_dir).collect())
    for name in COUNTER_COLUMNS:
        values = np.array([post[name] or 0 for post in posts])
        cuts = [row for row in result_rows if row.counter_name == name]
        assert [cut.cut_no for cut in cuts] == list(range(1, 32))
        assert cuts == sorted(cuts, key=lambda cut: cut.cut_value)
        for _, cut_no, cut_value, count in cuts:
            assert count == len(values) and cut_value in values
            assert (values < cut_value).sum() <= (cut_no / 32 + 0.005) * count + 1
            assert (values <= cut_value).sum() >= (cut_no / 32 - 0.005) * count - 1


def assert_heavy_hitters(result_rows, exact_counts):
    total = exact_counts.total()
    heavy_hitters = {
        value for value in exact_counts if exact_counts[value] >= 0.002 * total
    }
    assert heavy_hitters <= {row[0] for row in result_rows}
    for value, estimate, reported_total in result_rows:
        assert reported_total == total
        assert (
            exact_counts[value] >= 0.001 * total >= abs(estimate - exact_counts[value])
        )


def test_approx_frequent_words(spark, data_dir):
    lines = read_table_rows(data_dir, "chat_lines")
    exact_counts = Counter(
        word for line in lines for word in line["line_text"].split(" ") if word
    )
    assert_heavy_hitters(
        chat.approx_frequent_words(spark, data_dir).collect(), exact_counts
    )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1001 = 1 THEN -2 ELSE id END"
    df = spark.range(200_000).selectExpr(f"string({value_expr}) AS value")
    exact_counts = Counter(df.toArrow()["value"].to_pylist())
    assert_heavy_hitters(
        estimate_frequent_values(df, "value", 0.002).collect(), exact_counts
    )
