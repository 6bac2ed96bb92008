"""Test features, models and metrics against MLlib, and check the jobs' model quality."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, evaluation, feature, regression
from pyspark.sql.functions import col, when

from tallyloom.functions.holdout import is_training
from tallyloom.jobs import post_models as jobs
from tallyloom.operators import clustering, metrics
from tallyloom.operators.classification import fit_logistic, fit_tree
from tallyloom.operators.clustering import WeightedPoints
from tallyloom.operators.features import FrequencyIndex
from tallyloom.operators.regression import ElasticNet, Moments, OneHotTree
from tallyloom.plans import post_models as plans
from tallyloom.sources.schemas import COUNTER_COLUMNS
from tests.support import (
    export_csv,
    assert_rows,
    read_table_rows,
    get_split_bucket,
    write_lines,
)


@pytest.fixture(scope="module")
def noisy_line(spark):
    rng = random.Random(2)
    xs = [int(rng.expovariate(0.3)) % 12 for _ in range(400)]
    df = spark.createDataFrame(
        [(x, 3 * x + rng.randrange(9)) for x in xs], "x int, y int"
    )
    return (
        feature.VectorAssembler(inputCols=["x"], outputCol="features")
        .transform(df)
        .cache()
    )


def test_unseen_values_get_fallback_index_or_raise_in_strict_mode(spark):
    index = FrequencyIndex.fit(
        spark.createDataFrame([9, 7, 7, 10, None], "int"), "value"
    )
    df = spark.createDataFrame([7, 9, 10, 4, None], "int")
    assert_rows(index.apply(df, "index"), [(7, 0), (10, 1), (9, 2), (4, 3), (None, 3)])
    assert index.apply(df.where("value > 4"), "index", strict=True).count() == 3
    with pytest.raises(PySparkException, match="unseen value in value: 4"):
        index.apply(df.dropna(), "index", strict=True).collect()


def test_indexing_and_one_hot_encoding_match_mllib(noisy_line):
    stages = [
        feature.StringIndexer(inputCol="y", outputCol="index"),
        feature.OneHotEncoder(inputCol="index", outputCol="code"),
    ]
    encoded = Pipeline(stages=stages).fit(noisy_line).transform(noisy_line).collect()
    index = FrequencyIndex.fit(noisy_line, "y")
    result_df = index.apply(noisy_line, "index").select(
        "y", "index", index.one_hot(col("index"))
    )
    assert_rows(
        result_df,
        [(row.y, int(row["index"]), row.code.toArray().tolist()) for row in encoded],
    )


@pytest.mark.parametrize(("penalty", "l1_share"), [(0.3, 0.8), (2.0, 0.0), (50.0, 1.0)])
def test_elastic_net_matches_mllib(noisy_line, penalty, l1_share):
    estimator = regression.LinearRegression(
        labelCol="y", regParam=penalty, elasticNetParam=l1_share
    )
    model = estimator.fit(noisy_line)
    line = Moments.of(noisy_line, "x", "y").elastic_net(penalty, l1_share)
    expected = model.coefficients[0], model.intercept
    assert (line.slope, line.intercept) == pytest.approx(expected, abs=1e-4)


def test_one_hot_tree_and_regression_metrics_match_mllib(noisy_line):
    stages = [
        feature.OneHotEncoder(inputCol="x", outputCol="code"),
        regression.DecisionTreeRegressor(featuresCol="code", labelCol="y"),
    ]
    expected_df = Pipeline(stages=stages).fit(noisy_line).transform(noisy_line)
    tree = OneHotTree.fit(noisy_line, "x", "y", categories=12)
    result_df = noisy_line.select("x", "y", tree.predict(col("x")).alias("prediction"))
    assert_rows(
        result_df, [(row.x, row.y, row.prediction) for row in expected_df.collect()]
    )

    scores = metrics.compute_regression_metrics(result_df, "y", "prediction").first()
    for name in ("mse", "rmse", "r2"):
        evaluator = evaluation.RegressionEvaluator(labelCol="y", metricName=name)
        assert scores[name] == pytest.approx(evaluator.evaluate(expected_df))


def test_classification_metrics_match_mllib(noisy_line):
    df = noisy_line.selectExpr(
        "double(x % 4) AS label", "double(y % 4 + 1) AS prediction"
    )
    scores = metrics.compute_classification_metrics(df, "label", "prediction").first()
    names = "accuracy", "hammingLoss", "weightedPrecision", "weightedRecall", "f1"
    evaluators = [
        evaluation.MulticlassClassificationEvaluator(metricName=name) for name in names
    ]
    assert list(scores) == pytest.approx(
        [evaluator.evaluate(df) for evaluator in evaluators]
    )


def test_silhouette_matches_mllib(noisy_line):
    df = noisy_line.selectExpr("x", "y", "int(y > 9) + int(y > 25) AS prediction")
    stages = [
        feature.VectorAssembler(inputCols=["x", "y"], outputCol="raw"),
        feature.StandardScaler(inputCol="raw", outputCol="features"),
    ]
    scaled_df = Pipeline(stages=stages).fit(df).transform(df)
    per_cluster = clustering.compute_silhouettes(
        WeightedPoints.of(df, ["x", "y"], "prediction"), "prediction"
    )
    expected = evaluation.ClusteringEvaluator().evaluate(scaled_df)
    assert_rows(clustering.overall_silhouette(per_cluster), [(expected,)])


def test_kmeans_sweep_finds_three_clusters(spark):
    coordinates = "id % 3 * 100 + id % 5 AS x", "id % 3 % 2 * 90 + id % 7 AS y"
    blobs_df = spark.range(300).selectExpr(*coordinates)
    candidates = clustering.sweep_kmeans(
        WeightedPoints.of(blobs_df, ["x", "y"]), [2, 3, 4]
    )
    assert list(clustering.select_best_clustering(candidates).sizes) == [100, 100, 100]


def test_identical_points_form_one_cluster_without_silhouette(spark):
    points = WeightedPoints.of(
        spark.range(5).selectExpr("1 AS x", "2 AS y"), ["x", "y"]
    )
    best = clustering.select_best_clustering(clustering.sweep_kmeans(points, [2, 3]))
    assert (best.k, list(best.sizes), best.silhouette) == (2, [5], None)


def assert_valid_clustering(posts_pdf):
    """Verify cluster assignments and the silhouette score with NumPy, and return the score."""
    points, labels = (
        posts_pdf[jobs.SEGMENT_FEATURES].to_numpy(float),
        posts_pdf["cluster"].to_numpy(),
    )
    points /= points.std(axis=0, ddof=1)
    membership = np.eye(labels.max() + 1)[labels]
    indices = np.arange(len(points))
    sizes = membership.sum(axis=0)
    centroids = membership.T @ points / sizes[:, None]
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.99

    dist_sums = np.array(
        [((points - point) ** 2).sum(axis=1) @ membership for point in points]
    )
    intra_dist = dist_sums[indices, labels] / np.maximum(sizes[labels] - 1, 1)
    inter_dist = np.where(membership, np.inf, dist_sums / sizes).min(axis=1)
    silhouette = np.mean(
        (sizes[labels] > 1)
        * (inter_dist - intra_dist)
        / np.maximum(intra_dist, inter_dist)
    )
    assert posts_pdf["silhouette"].to_numpy() == pytest.approx(silhouette)
    return silhouette


def test_clustering_posts_from_csv(spark, tables, tmp_path):
    outputs = jobs.cluster_posts(
        spark, export_csv(tables, "page_posts", tmp_path), str(tmp_path / "o")
    )
    posts_pdf = outputs["posts"].toPandas()
    sweep_pdf = outputs["sweep"].toPandas()
    assert assert_valid_clustering(posts_pdf) == pytest.approx(
        sweep_pdf["silhouette"].max()
    )
    assert sweep_pdf["silhouette"].max() > 0.85
    assert sweep_pdf.groupby("k")["point_count"].sum().to_dict() == dict.fromkeys(
        [2, 3, 4], len(posts_pdf)
    )
    best_pdf = sweep_pdf[sweep_pdf["is_best"]]
    assert dict(
        zip(best_pdf["cluster"], best_pdf["point_count"], strict=True)
    ) == Counter(posts_pdf["cluster"])

    point_counts = posts_pdf.groupby(["num_reactions", "num_sads", "cluster"]).size()
    expected = [
        (x, y, count, cluster) for (x, y, cluster), count in point_counts.items()
    ]
    assert_rows(outputs["scatter"], expected)
    assert_rows(plans.cluster_scatter_points(spark, tables), expected)


def test_clustering_edge_case_posts(spark, awkward_tables):
    assert_valid_clustering(plans.post_clustering_job(spark, awkward_tables).toPandas())


def test_kmeans_sweep_centroids_converge(spark, tables):
    raw_points = [
        [post[name] for name in jobs.SEGMENT_FEATURES]
        for post in read_table_rows(tables, "page_posts")
    ]
    points = np.array([point for point in raw_points if None not in point], float)
    points /= points.std(axis=0, ddof=1)

    def assign_clusters(centroids):
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2).argmin(axis=1)

    sweep_pdf = (
        plans.cluster_count_sweep(spark, tables).toPandas().sort_values("cluster")
    )
    for _, clusters in sweep_pdf.groupby("k"):
        labels = assign_clusters(clusters[["centre_sads", "centre_reactions"]])
        assert np.bincount(labels).tolist() == clusters["point_count"].tolist()
        next_labels = assign_clusters(
            [points[labels == cluster].mean(axis=0) for cluster in clusters["cluster"]]
        )
        assert (next_labels != labels).mean() <= 0.01


@pytest.mark.parametrize(
    ("query", "margin"),
    [(plans.post_type_logistic_job, 0.25), (plans.post_type_tree_job, 0.2)],
)
def test_classifiers_beat_majority_baseline_on_test_set(spark, tables, query, margin):
    posts = [
        post
        for post in read_table_rows(tables, "page_posts")
        if post["status_type"] is not None
    ]
    train_counts = Counter(
        post["status_type"] for post in posts if get_split_bucket(post["row_no"]) < 8
    )
    result_pdf = query(spark, tables).toPandas()
    assert set(result_pdf["row_no"]) == {
        post["row_no"] for post in posts if get_split_bucket(post["row_no"]) >= 8
    }
    assert set(result_pdf["predicted_type"]) <= set(train_counts)
    accuracy = (result_pdf["predicted_type"] == result_pdf["status_type"]).mean()
    assert result_pdf["accuracy"].to_numpy() == pytest.approx(accuracy)
    assert (
        accuracy
        >= (result_pdf["status_type"] == train_counts.most_common(1)[0][0]).mean()
        + margin
    )


@pytest.mark.parametrize(
    "query", [plans.post_type_logistic_job, plans.post_type_tree_job]
)
def test_classifiers_predict_known_labels_for_edge_case_posts(
    spark, awkward_tables, query
):
    posts = read_table_rows(awkward_tables, "page_posts")
    labels = {post["row_no"]: post["status_type"] for post in posts}
    test_rows = [
        (n, label)
        for n, label in labels.items()
        if label is not None and get_split_bucket(n) >= 8
    ]
    result_df = query(spark, awkward_tables)
    assert_rows(result_df.select("row_no", "status_type"), test_rows)
    train_labels = {label for n, label in labels.items() if get_split_bucket(n) < 8} - {
        None
    }
    assert {row.predicted_type for row in result_df.collect()} <= train_labels


@pytest.mark.parametrize("fit", [fit_logistic, fit_tree])
def test_single_class_is_always_predicted(spark, fit):
    df = spark.range(3).selectExpr("id", "2 * id AS size", "'only' AS kind")
    model = fit(df, "id", "kind", ["size"])
    assert_rows(model.predict(df, "guess").select("guess"), [("only",)] * 3)


@pytest.mark.parametrize("fit", [fit_logistic, fit_tree])
def test_constant_features_predict_majority_class(spark, fit):
    df = spark.range(5).selectExpr(
        "id", "0 AS size", "if(id < 2, 'rare', 'common') AS kind"
    )
    model = fit(df, "id", "kind", ["size"])
    assert_rows(model.predict(df, "guess").select("guess"), [("common",)] * 5)


def test_held_out_labels_do_not_leak_into_training(spark, small_tables, tmp_path):
    posts_df = spark.read.parquet(f"{small_tables}/page_posts.parquet").dropna(
        subset="status_type"
    )
    label = when(is_training("row_no", tenths=8), col("status_type")).otherwise(
        "changed"
    )
    relabeled_df = posts_df.withColumn("status_type", label).repartition(3)
    relabeled_df.write.parquet(str(tmp_path / "page_posts.parquet"))
    before_df, after_df = (
        plans.post_type_tree_job(spark, data_dir).select("row_no", "predicted_type")
        for data_dir in (small_tables, str(tmp_path))
    )
    assert_rows(after_df, before_df.collect())


def test_exact_moments_reject_non_integer_columns(noisy_line):
    with pytest.raises(ValueError, match="whole numbers"):
        Moments.of(noisy_line.withColumn("x", col("x") / 2), "x", "y")


def test_elastic_net_with_multiple_float_features_matches_mllib(noisy_line):
    df = noisy_line.selectExpr(
        "x / 3 AS a", "sin(y) AS b", "sqrt(x + y) AS c", "ln(2) AS d", "y"
    )
    model = ElasticNet.fit(df, "y", list("abcd"), 0.3, 0.8)
    assembled_df = feature.VectorAssembler(
        inputCols=list("abc"), outputCol="features"
    ).transform(df)
    estimator = regression.LinearRegression(
        labelCol="y", regParam=0.3, elasticNetParam=0.8, tol=1e-12
    )
    mllib_model = estimator.fit(assembled_df)
    expected = [mllib_model.intercept, *mllib_model.coefficients, 0]
    assert [model.intercept, *model.coefficients.values()] == pytest.approx(
        expected, abs=1e-4
    )
    assert not any(ElasticNet.fit(df, "d", list("abc"), 0.3, 0.8).coefficients.values())


def read_log_scaled_counters(data_dir):
    return {
        row["row_no"]: np.log1p([max(row[name] or 0, 0) for name in COUNTER_COLUMNS])
        for row in read_table_rows(data_dir, "page_posts")
        if row["num_comments"] is not None
    }


def test_comment_predictions_match_reported_coefficients(spark, tables):
    posts = read_log_scaled_counters(tables)
    result_df = plans.comments_linear_regression_job(spark, tables)
    _, _, _, intercept, coefficients, mse, r2 = result_df.first()
    expected = [
        (row_no, log_counts[1], intercept + np.delete(log_counts, 1) @ coefficients)
        for row_no, log_counts in posts.items()
        if get_split_bucket(row_no) >= 7
    ]
    assert_rows(result_df.select("row_no", "actual", "prediction"), expected)
    _, actual, predicted = np.array(expected).T
    assert (mse, r2) == pytest.approx(
        (np.mean((actual - predicted) ** 2), 1 - mse / actual.var())
    )


def test_each_leaf_predicts_mean_of_training_labels(spark, tables):
    result_pdf = plans.comments_tree_regression_job(spark, tables).toPandas()
    leaf_means = (
        result_pdf[result_pdf["split_name"] == "train"].groupby("leaf")["actual"].mean()
    )
    assert (
        sorted(result_pdf["row_no"]) == sorted(read_log_scaled_counters(tables))
        and len(leaf_means) <= 32
    )
    assert result_pdf["prediction"].tolist() == pytest.approx(
        result_pdf["leaf"].map(leaf_means).tolist()
    )
    assert result_pdf["r2"].min() > 0.73


@pytest.mark.parametrize(
    ("job", "settings"),
    [(jobs.regress_by_elastic_net, {"penalty": 0}), (jobs.regress_by_tree, {})],
)
def test_regression_jobs_accept_arbitrary_float_csv_columns(
    spark, tmp_path, job, settings
):
    lines = [f"{n % 4 / 4},{n % 2 / 10},{n % 4 / 2 - 1.5}" for n in range(80)]
    path = write_lines(tmp_path / "rooms.csv", "Width,Noise,Price", *lines)
    settings |= {"label": "price", "features": ["width", "noise"], "log_scale": False}
    scores_df = job(spark, path, str(tmp_path / "out"), **settings)["scores"]
    assert scores_df.first().r2 == pytest.approx(1)
