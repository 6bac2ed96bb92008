"""Test named queries on small synthetic tables against hand-computed results."""

from datetime import date

import pytest

from tallyloom.plans import (
    books,
    exports,
    groceries,
    pairs,
    people,
    posts,
    reviews,
    routes,
    sales,
)
from tallyloom.sources import schemas
from tallyloom.sources.memory import from_rows
from tests.support import assert_rows, get_split_bucket


@pytest.fixture
def given(spark, tmp_path):
    """Provide a table writer that returns the data directory. Omitted columns are read as null."""

    def write_table(table, columns, rows):
        fields = (
            f"{name} {table.schema[name].dataType.simpleString()}" for name in columns
        )
        from_rows(spark, rows, ", ".join(fields)).coalesce(1).write.parquet(
            table.path(tmp_path)
        )
        return str(tmp_path)

    return write_table


@pytest.fixture
def circle(given):
    """Write a graph with three mutually linked people, a fourth in another cycle, and two in none."""
    ages = {"a": 20, "B": None, "c": 40, "d": 65, "e": 70, "f": 24}
    given(schemas.PEOPLE, ["id", "age"], ages.items())
    edges = [
        ("a", "B", "friend"),
        ("a", "B", None),
        ("B", "a", "friend"),
        ("a", "c", "friend"),
    ]
    edges += [
        ("c", "a", None),
        ("B", "c", "friend"),
        ("c", "B", "Friend"),
        ("a", "a", "friend"),
    ]
    edges += [("B", "d", "friend"), ("d", "a", "friend"), ("d", "e", "friend")]
    edges += [("a", "?", "friend"), ("?", "a", "friend"), (None, "a", "friend")]
    return given(schemas.RELATIONS, ["src", "dst", "relation"], edges)


def test_cycle_counts_include_both_directions_and_ignore_parallel_edges(spark, circle):
    expected = {"a": 3, "B": 3, "c": 2, "d": 1, "e": 0, "f": 0}
    assert_rows(people.relation_cycle_counts(spark, circle), expected.items())


def test_mutual_pairs_are_ordered_by_code_point_and_count_parallel_edges(spark, circle):
    expected = [("B", "a", 1, 2), ("B", "c", 1, 1), ("a", "c", 1, 1)]
    assert_rows(people.mutual_relations(spark, circle), expected)


def test_shortest_paths_prefer_direct_edges_and_include_each_parallel_edge(
    spark, circle
):
    direct_edges = [("B", "friend"), ("B", None), ("c", "friend")]
    expected = [("a", dst, 1, relation, None, None) for dst, relation in direct_edges]
    expected += [
        ("a", "d", 2, relation, "B", "friend") for relation in ("friend", None)
    ]
    assert_rows(people.person_shortest_paths(spark, circle), expected)


def test_bridge_paths_allow_intermediate_vertex_with_null_age(spark, circle):
    expected = [
        ("a", 20, "d", 65, 2, relation, "B", None, "friend")
        for relation in ("friend", None)
    ]
    assert_rows(people.generation_bridge_paths(spark, circle), expected)


def test_friend_suggestions_exclude_only_outgoing_neighbors(spark, circle):
    expected = [("a", 1, "d", 65, 1), ("B", 1, "e", 70, 1)]
    expected += [("d", 1, "B", None, 1), ("d", 2, "c", 40, 1)]
    assert_rows(people.friend_suggestions(spark, circle), expected)


def test_one_stop_alternatives_count_distinct_airports_excluding_endpoints(
    spark, given
):
    lanes = [*["AB", "AX", "XB"] * 2, "Ax", "xB", "AA", "BB", ("A", None), (None, "B")]
    data_dir = given(
        schemas.AIRLINE_ROUTES, ["source_airport", "destination_airport"], lanes
    )
    expected = [("A", "B", 2, 2), ("A", "X", 2, 0), ("X", "B", 2, 0), ("A", "x", 1, 0)]
    assert_rows(
        routes.lane_one_stop_alternatives(spark, data_dir),
        [*expected, ("x", "B", 1, 0)],
    )


def test_engagement_uses_latest_post_versions_and_null_month_for_invalid_dates(
    spark, given
):
    rows = [
        (1, "p_1", "link", "1/1/2020 0:00", 900),
        (2, "p_1", "photo", "2/29/2020 0:00", 10),
        (3, "p_2_x", "Photo", "02/01/2020 23:59", -1),
        (4, "p", None, "2/29/2021 0:00", None),
        (5, None, "photo", "2/1/2020 0:00", 7),
    ]
    data_dir = given(schemas.PAGE_POSTS, schemas.PAGE_POSTS.schema.names[:5], rows)
    expected = [
        ("p", "2020-02", 2, 2, 9, None, None, 10, 4.5),
        ("p", None, 1, 0, *[None] * 5),
    ]
    assert_rows(posts.page_monthly_engagement(spark, data_dir), expected)


def test_profile_distinguishes_numeric_and_lexicographic_order(spark, given):
    data_dir = given(
        schemas.PAGE_POSTS, ["num_likes"], [(9,), (9,), (4000,), (None,), (10,)]
    )
    profile_df = posts.post_counter_profile(spark, data_dir).filter(
        "column_name LIKE 'num_l%'"
    )
    expected_likes = "num_likes", 4, 1, 3, 9, 4000, 4028, 4019, 1007.0, "10", "9"
    assert_rows(profile_df, [expected_likes, ("num_loves", 0, 5, 0, *[None] * 7)])


def test_schema_inference_picks_narrowest_type_that_fits_all_values(spark, given):
    texts = [
        "a,b,c,d,e",
        "+2147483647,2147483648,1e3,1.,",
        "  ",
        "-007,1,1,1,,surplus",
        "0",
    ]
    lines = [("f", n, text) for n, text in enumerate(texts, start=1)] + [
        ("headless", 2, "1")
    ]
    data_dir = given(schemas.POST_LINES, schemas.POST_LINES.schema.names, lines)
    column_stats = [
        (3, "int"),
        (2, "bigint"),
        (2, "double"),
        (2, "string"),
        (0, "string"),
    ]
    expected = [
        ("f", n + 1, "abcde"[n], *stats) for n, stats in enumerate(column_stats)
    ]
    assert_rows(exports.post_csv_schema_inference(spark, data_dir), expected)


def test_demand_forecast_uses_thirteen_months_and_zero_fills_gaps(spark, given):
    rows = [(date(2023, 1, 31), "tea")] * 3 + [
        (date(2023, 3, 1), "tea"),
        (date(2024, 1, 1), "Tea"),
    ]
    rows += [(None, "tea"), (date(2030, 1, 1), None)]
    data_dir = given(
        schemas.GROCERY_PURCHASES, ["purchase_date", "item_description"], rows
    )
    forecasts = {"tea": [-3, -2, *[-3] * 10], "Tea": [*[1] * 11, 2]}
    expected = [
        (item, horizon, date(2024 + horizon // 12, horizon % 12 + 1, 1), value)
        for item, values in forecasts.items()
        for horizon, value in enumerate(values, start=1)
    ]
    assert_rows(groceries.item_demand_forecast(spark, data_dir), expected)


def test_baseline_requires_thirteen_training_points_and_does_not_leak_test_data(
    spark, given
):
    rows = [
        (1, n, "2020-01", value) for n, value in enumerate([*range(13), 13, 14, 15, 20])
    ]
    rows += [(2, n, "2020-01", n) for n in range(16)]
    rows += [(2, 20, "2020-13", 1), (2, 21, "2020-01", None)]
    data_dir = given(schemas.MONTHLY_SALES, schemas.MONTHLY_SALES.schema.names, rows)
    held_out = enumerate([13, 14, 15, 20], start=13)
    expected = [(1, n, n - 12, "2020-01", actual, n, 2.0) for n, actual in held_out]
    assert_rows(sales.sales_baseline_forecast(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("level", "step", "errors"),
    [
        (0, 1, (4.0, 2.0, 0.0)),
        (10**9, 1, (4.0, 2.0, 0.0)),
        (123_456_789, 0, (0.0, 0.0, None)),
    ],
)
def test_baseline_errors_are_numerically_stable_at_any_offset(
    spark, given, level, step, errors
):
    def find_user(book, is_train):
        return next(
            user for user in range(99) if (get_split_bucket(user, book) < 8) == is_train
        )

    # Book 1 has a prediction of 3 and test ratings of 1 and 5. Book 2 has no training rating.
    ratings = [(1, True, 2), (1, True, 4), (1, False, 1), (1, False, 5), (2, False, 3)]
    rows = [
        (book, find_user(book, is_train), level + step * n)
        for book, is_train, n in ratings
    ]
    data_dir = given(
        schemas.BOOK_RATINGS, schemas.BOOK_RATINGS.schema.names, [*rows, (1, 1, None)]
    )
    assert_rows(books.rating_baseline_errors(spark, data_dir), [(2, 1, *errors)])


def test_book_association_rule_thresholds_are_inclusive(spark, given):
    users_by_book = {1: range(10), 2: range(9, 20), 3: range(20, 100)}
    rows = [(book, user, 4) for book, users in users_by_book.items() for user in users]
    rows += [(1, 9, 1), (1, 9, 5), (3, 0, 3), (3, 500, 3), (None, 501, 5)]
    data_dir = given(schemas.BOOK_RATINGS, schemas.BOOK_RATINGS.schema.names, rows)
    assert_rows(
        books.books_liked_together(spark, data_dir), [(1, 2, 1, 0.1, 0.1 / 0.11)]
    )


@pytest.mark.usefixtures("any_limits")
def test_pagination_keeps_duplicates_and_partial_last_page(spark, given):
    rows = [(5, 1)] * 101 + [(2, 1), (9, 1), (None, 1), (3, 2)]
    data_dir = given(schemas.BOOK_RATINGS, ["book_id", "user_id"], rows)
    expected = [(1, 1, [2] + [5] * 99), (1, 2, [5, 5, 9]), (2, 1, [3])]
    assert_rows(pairs.pair_value_pages(spark, data_dir), expected)


def test_top_words_break_ties_by_code_point_and_skip_stop_words(spark, given):
    # The reviews are synthetic test data.
    rows = [
        ("Zest zest  THE é", " 5"),
        ("zest\tthe, é a", "5.0"),
        ("the,", "5"),
        ("lost", "10"),
    ]
    data_dir = given(
        schemas.RATED_REVIEWS, ["review_text", "rating"], [*rows, (None, "4")]
    )
    expected = [(5, 1, "zest", 3, 2), (5, 2, "the,", 2, 2)]
    assert_rows(reviews.top_words_per_rating(spark, data_dir, count=2), expected)
