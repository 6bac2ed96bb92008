"""Test predicate pushdown, column pruning and shuffle counts in physical plans."""

import re

import pytest

from tallyloom.plans import exports, pairs, people, posts, reviews, sales
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def whole_plan_texts(configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (pairs.pair_lookup, "EqualTo(user_id,53)"),
        (exports.link_post_lines, "StringContains(line_text,link)"),
        (posts.extract_left_join, "EqualTo(extract_name,shares)"),
    ],
)
def test_filters_are_pushed_down(spark, small_tables, query, pushed):
    plan = get_physical_plan(query(spark, small_tables))
    assert any(
        pushed in filters for filters in re.findall(r"PushedFilters: \[(.*?)]", plan)
    )


def test_unused_columns_are_pruned(spark, small_tables):
    plan = get_physical_plan(posts.top_posts_per_type(spark, small_tables))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert (
        read_schema
        == "row_no:bigint,status_id:string,status_type:string,num_reactions:int"
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (posts.post_train_test_split, 0),
        (reviews.review_hashed_terms, 0),
        (posts.latest_post_snapshot, 1),
        (people.mutual_relations, 1),
        (sales.sales_differences, 1),
        (sales.sales_baseline_forecast, 1),
        (sales.sales_stationarity_test, 1),
    ],
)
def test_shuffle_count(spark, small_tables, query, shuffles):
    assert (
        len(re.findall(r"\bExchange ", get_physical_plan(query(spark, small_tables))))
        == shuffles
    )


def test_text_is_tokenized_only_once(spark, small_tables):
    assert (
        get_physical_plan(reviews.top_words_per_rating(spark, small_tables)).count(
            "split("
        )
        == 1
    )
