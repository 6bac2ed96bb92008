"""Test recommender factors and test error, and check top-k results against brute-force search."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyloom import limits
from tallyloom.jobs import books as jobs
from tallyloom.kernels.scoring import Shard
from tallyloom.operators.best_matches import best_matches
from tallyloom.operators.recommend import Factorization, FactorModel
from tallyloom.plans import books as plans
from tests.support import export_csv, assert_rows, read_table_rows, get_split_bucket


def split_ratings(data_dir):
    valid_rows = [
        row
        for row in read_table_rows(data_dir, "book_ratings")
        if None not in row.values()
    ]
    train_mask = np.array(
        [get_split_bucket(row["user_id"], row["book_id"]) < 8 for row in valid_rows]
    )
    return pd.DataFrame(valid_rows)[train_mask], pd.DataFrame(valid_rows)[~train_mask]


def get_factor_vectors(rows, side):
    return {row[1]: np.array(row.factors) for row in rows if row.side == side}


def assert_top_k_recommendations(
    result_df, queries, targets, k=5, excluded=frozenset()
):
    rows = result_df.collect()
    assert len(
        {(query_id, target_id) for query_id, _, target_id, _ in rows} - excluded
    ) == len(rows)
    scores = [
        queries[query_id] @ targets[target_id] for query_id, _, target_id, _ in rows
    ]
    assert [row.score for row in rows] == pytest.approx(scores)
    expected = {}
    for query_id, vector in queries.items():
        candidate_scores = [
            vector @ targets[id_] for id_ in targets if (query_id, id_) not in excluded
        ]
        top_scores = sorted(candidate_scores, reverse=True)[:k]
        expected |= {
            (query_id, rank): score for rank, score in enumerate(top_scores, start=1)
        }
    assert {row[:2]: row.score for row in rows} == pytest.approx(expected)


@pytest.fixture(scope="module")
def model_rows(spark, tables):
    return plans.book_factor_model(spark, tables).collect()


@pytest.fixture(scope="module")
def users(model_rows):
    return get_factor_vectors(model_rows, "user")


@pytest.fixture(scope="module")
def books(model_rows):
    return get_factor_vectors(model_rows, "book")


def test_factors_solve_regularized_least_squares(tables, model_rows, users, books):
    train_pdf, _ = split_ratings(tables)
    for side in ("user", "book"):
        counts = {
            row.entity_id: row.rating_count for row in model_rows if row.side == side
        }
        assert counts == train_pdf[f"{side}_id"].value_counts().to_dict()

    residuals = []
    for user, user_ratings in train_pdf.groupby("user_id"):
        book_factors = np.array([books[book] for book in user_ratings["book_id"]])
        penalty = 0.1 * len(user_ratings) * np.eye(10)
        solution = np.linalg.solve(
            book_factors.T @ book_factors + penalty,
            book_factors.T @ user_ratings["rating"],
        )
        assert np.linalg.norm(users[user] - solution) <= 0.01 * np.linalg.norm(solution)
        residuals.extend(book_factors @ users[user] - user_ratings["rating"])
    assert np.sqrt(np.mean(np.square(residuals))) <= 0.7 * train_pdf["rating"].std()


def test_job_beats_book_mean_baseline_and_recommends_books_and_users(
    spark, tables, users, books, tmp_path
):
    train_pdf, test_pdf = split_ratings(tables)
    ratings_path = export_csv(tables, "book_ratings", tmp_path)
    outputs = jobs.recommend_books(spark, ratings_path, str(tmp_path / "out"))

    known_pdf = test_pdf[
        test_pdf["user_id"].isin(users) & test_pdf["book_id"].isin(books)
    ]
    expected = [
        (u, b, rating, users[u] @ books[b])
        for b, u, rating in known_pdf.to_numpy().tolist()
    ]
    assert_rows(outputs["predictions"], expected)
    rmse = np.sqrt(
        np.mean([(rating - predicted) ** 2 for _, _, rating, predicted in expected])
    )
    assert outputs["scores"].first().rmse == pytest.approx(rmse)
    book_means = known_pdf["book_id"].map(train_pdf.groupby("book_id")["rating"].mean())
    assert rmse <= 0.9 * np.sqrt(((book_means - known_pdf["rating"]) ** 2).mean())

    assert_top_k_recommendations(outputs["books_for_users"], users, books)
    assert_top_k_recommendations(outputs["users_for_books"], books, users)


def test_unread_recommendations_exclude_rated_books(spark, tables, users, books):
    rated_pairs = {
        (row["user_id"], row["book_id"])
        for row in read_table_rows(tables, "book_ratings")
    }
    assert_top_k_recommendations(
        plans.unread_books_for_each_user(spark, tables),
        users,
        books,
        excluded=rated_pairs,
    )


def test_single_user_predictions_are_ranked(spark, tables, users, books):
    _, test_pdf = split_ratings(tables)
    user_ratings = (
        test_pdf[(test_pdf["user_id"] == 53) & test_pdf["book_id"].isin(books)]
        .to_numpy()
        .tolist()
    )
    ranked = sorted(
        (-(users[53] @ books[book]), book, rating) for book, _, rating in user_ratings
    )
    expected = [
        (book, 53, rating, -neg_score, n + 1)
        for n, (neg_score, book, rating) in enumerate(ranked)
    ]
    assert expected
    assert_rows(plans.single_user_predictions(spark, tables), expected)


@pytest.mark.usefixtures("tight_limits")
def test_saved_model_preserves_64_bit_ids_of_hot_keys(spark, awkward_tables, tmp_path):
    jobs.train_book_model(
        spark, f"{awkward_tables}/book_ratings.parquet", str(tmp_path)
    )
    model = FactorModel.load(spark, str(tmp_path / "model"))
    users, books = (
        get_factor_vectors(model.vectors.collect(), side) for side in ("user", "item")
    )
    train_pdf, _ = split_ratings(awkward_tables)
    assert (set(users), set(books)) == (
        set(train_pdf["user_id"]),
        set(train_pdf["book_id"]),
    )

    user, book = max(users), min(books)
    pairs_df = spark.createDataFrame(
        [(user, book), (user, -12345)], "user bigint, item bigint"
    )
    assert_rows(model.predict(pairs_df), [(user, book, users[user] @ books[book])])


def test_hot_key_factors_are_exact_under_default_and_tight_limits(spark, request):
    user_expr = "if(id % 3 = 1, 0, id div 9) AS user"
    pairs_df = spark.range(9_000).selectExpr(
        user_expr, "if(id % 3 = 0, 0, pmod(hash(id), 20)) AS item"
    )
    ratings_df = pairs_df.selectExpr("*", "1 + (user + item) % 5 AS rating")
    baseline_rows = (
        Factorization(rank=3, iterations=3).fit(ratings_df).vectors.collect()
    )
    request.getfixturevalue("tight_limits")
    salted_rows = Factorization(rank=3, iterations=3).fit(ratings_df).vectors.collect()

    for side in ("user", "item"):
        expected = get_factor_vectors(baseline_rows, side)
        for id_, vector in get_factor_vectors(salted_rows, side).items():
            assert vector == pytest.approx(expected[id_], abs=1e-6)
    user_ratings = ratings_df.where("user = 0").toPandas()
    books = get_factor_vectors(salted_rows, "item")
    book_factors = np.array([books[book] for book in user_ratings["item"]])
    penalty = 0.1 * len(user_ratings) * np.eye(3)
    solution = np.linalg.solve(
        book_factors.T @ book_factors + penalty, book_factors.T @ user_ratings["rating"]
    )
    assert len(user_ratings) > 3_000 and get_factor_vectors(salted_rows, "user")[
        0
    ] == pytest.approx(solution, abs=1e-5)


def test_query_reports_prediction_rmse_on_every_row(spark, small_tables):
    result_pdf = plans.book_recommender_job(spark, small_tables).toPandas()
    rmse = np.sqrt(((result_pdf["prediction"] - result_pdf["rating"]) ** 2).mean())
    assert len(result_pdf) > 100 and result_pdf["rmse"].tolist() == pytest.approx(
        [rmse] * len(result_pdf)
    )


@pytest.mark.usefixtures("any_limits")
@pytest.mark.parametrize("target_count", [2, 300])
def test_best_matches_are_exact(spark, target_count):
    rng = np.random.default_rng(4)

    def make_random_vectors(count, id_col):
        scales = rng.exponential(size=(count, 1))
        factors = (rng.normal(size=(count, 4)) * scales).astype(np.float32)
        factors[0] = 0
        rows = list(enumerate(factors.tolist()))
        df = spark.createDataFrame(rows, f"{id_col} bigint, factors array<float>")
        return dict(enumerate(factors.astype(float))), df

    queries, queries_df = make_random_vectors(40, "seeker")
    targets, targets_df = make_random_vectors(target_count, "target")
    excluded = {(q, t) for q in queries for t in targets if q == 1 or (q + t) % 5 == 0}
    excluded_df = spark.createDataFrame(
        [*excluded, (2, None)], "seeker bigint, target bigint"
    )
    result_df = best_matches(queries_df, targets_df, 3, excluded_df)
    assert_top_k_recommendations(result_df, queries, targets, 3, excluded)


def test_shard_search_has_bounded_peak_memory():
    vectors = np.random.default_rng(1).normal(size=(20_000, 4))
    ids = np.arange(20_000)
    shard = Shard(pa.table({"target": ids[:256], "factors": vectors[:256].tolist()}))
    queries = pa.table(
        {
            "seeker": ids,
            "factors": vectors.tolist(),
            "floor": np.full(len(ids), -np.inf),
            "excluded": pa.nulls(len(ids), pa.list_(pa.int64())),
        }
    )
    tracemalloc.start()
    matches = shard.best(queries, 1)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        matches["target"].to_pylist()
        == (vectors @ vectors[:256].T).argmax(axis=1).tolist()
    )
    assert peak_bytes < 20 * 2**20


@pytest.mark.parametrize("sides", [("user", "item"), ("item", "user")])
def test_larger_factor_matrix_is_not_shuffled(spark, configure, sides):
    pairs_df = (
        spark.range(40_000).selectExpr("id div 20", "pmod(hash(id), 60)").toDF(*sides)
    )
    ratings_df = pairs_df.selectExpr("*", "1 + (user + item) % 5 AS rating")
    jvm_sc = spark.sparkContext._jsc.sc()

    def get_shuffle_bytes():
        jvm_sc.listenerBus().waitUntilEmpty()
        return jvm_sc.statusStore().executorSummary("driver").totalShuffleWrite()

    def fit():
        bytes_before = get_shuffle_bytes()
        vectors = Factorization(iterations=4).fit(ratings_df).vectors.collect()
        return sorted(vectors), get_shuffle_bytes() - bytes_before

    in_place_rows, in_place_bytes = fit()
    configure({limits.SUMS_PER_TASK.setting: 0})
    blocked_rows, blocked_bytes = fit()
    assert in_place_bytes < blocked_bytes / 2
    assert [row[:3] for row in in_place_rows] == [row[:3] for row in blocked_rows]
    factors = [
        np.array([row.factors for row in rows])
        for rows in (in_place_rows, blocked_rows)
    ]
    assert factors[0] == pytest.approx(factors[1], abs=1e-6)


def fit_and_measure_shuffle(ratings_df):
    """Fit a model and return its IDs and counts, its factors, and the shuffle bytes written."""
    jvm_sc = ratings_df.sparkSession.sparkContext._jsc.sc()

    def get_shuffle_bytes():
        jvm_sc.listenerBus().waitUntilEmpty()
        return jvm_sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_bytes()
    rows = sorted(Factorization(iterations=4).fit(ratings_df).vectors.collect())
    factors = np.array([row.factors for row in rows])
    return [row[:3] for row in rows], factors, get_shuffle_bytes() - bytes_before


def test_partitioning_normal_equations_adds_little_shuffle_overhead(spark, configure):
    pairs_df = spark.range(40_000).selectExpr(
        "id div 20 AS user", "pmod(hash(id), 61) AS item"
    )
    ratings_df = pairs_df.selectExpr("*", "1 + (user + item) % 5 AS rating")
    ids, factors, shuffle_bytes = fit_and_measure_shuffle(ratings_df)
    configure({limits.SUMS_PER_TASK.setting: 1_600})
    partitioned_ids, partitioned_factors, partitioned_bytes = fit_and_measure_shuffle(
        ratings_df
    )
    assert partitioned_ids == ids and partitioned_factors == pytest.approx(
        factors, abs=1e-6
    )
    assert partitioned_bytes < 1.2 * shuffle_bytes


def test_partial_sums_of_rarely_rated_books_are_not_shuffled_per_core(spark):
    pairs_df = spark.range(330_000).selectExpr(
        "id div 20 AS user", "pmod(hash(id), 8000) AS item"
    )
    *_, shuffle_bytes = fit_and_measure_shuffle(
        pairs_df.selectExpr("*", "1 + (user + item) % 5 AS rating")
    )
    single_copy_bytes = 4 * 8_000 * 65 * 8
    assert shuffle_bytes < 3 * single_copy_bytes


def test_shard_replication_does_not_grow_with_query_count(
    spark, configure, monkeypatch
):
    sc = spark.sparkContext
    query_count = 12 * sc.defaultParallelism
    copied_rows = sc.accumulator(0)
    configure({limits.TARGETS_PER_SHARD.setting: 50})
    monkeypatch.setattr("tallyloom.operators.best_matches.SEEKERS_PER_PARTY", 3)
    monkeypatch.setattr(
        "tallyloom.operators.best_matches.Shard",
        lambda rows: copied_rows.add(len(rows)) or Shard(rows),
    )

    def make_unit_vectors(count, id_col):
        """Generate random unit vectors, whose equal norms prevent shard pruning."""
        vectors = np.random.default_rng(count).normal(size=(count, 6))
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        rows = list(enumerate(vectors.tolist()))
        return vectors, spark.createDataFrame(
            rows, f"{id_col} long, factors array<double>"
        )

    def count_copied_rows(count):
        (queries, queries_df), (targets, targets_df) = make_unit_vectors(
            count, "seeker"
        ), make_unit_vectors(100, "target")
        rows_before = copied_rows.value
        result_df = best_matches(queries_df, targets_df, 1).select("seeker", "target")
        assert_rows(
            result_df, list(enumerate((queries @ targets.T).argmax(axis=1).tolist()))
        )
        return copied_rows.value - rows_before

    assert count_copied_rows(10 * query_count) < 1.5 * count_copied_rows(query_count)
