"""Queries for feature engineering, model training and evaluation on posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyloom.jobs import post_models
from tallyloom.jobs.post_models import CLUSTER_COUNTS, SEGMENT_FEATURES
from tallyloom.operators import charts, clustering, features, metrics
from tallyloom.operators.clustering import WeightedPoints
from tallyloom.operators.features import FrequencyIndex
from tallyloom.operators.relational import holdout_split, with_summary
from tallyloom.operators.sketches import estimate_quantile_cuts
from tallyloom.sources.readers import load
from tallyloom.sources.schemas import COUNTER_COLUMNS, PAGE_POSTS
from tallyloom.workspace import frees_scratch, materialize, scratch_path

CLASSIFICATION_METRICS = [
    "accuracy",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
]


def _job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return PAGE_POSTS.path(data_dir), scratch_path(spark, "post-model")


def _load_imputed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.fill_missing(load(spark, data_dir, PAGE_POSTS), COUNTER_COLUMNS)


@frees_scratch
def reaction_value_index(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Index reaction counts by training-set frequency; ``strict`` fails on unseen values."""
    posts = load(spark, data_dir, PAGE_POSTS).select("row_no", "num_reactions")
    training, _ = holdout_split(posts, "row_no", tenths=7)
    index = FrequencyIndex.fit(training, "num_reactions")
    indexed = index.apply(posts, "reactions_index", strict)
    return indexed.withColumn("unseen", col("reactions_index") == index.size)


@frees_scratch
def post_type_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each post's type as a frequency index and a one-hot array."""
    posts = load(spark, data_dir, PAGE_POSTS).select("row_no", "status_type").dropna()
    index = FrequencyIndex.fit(posts, "status_type")
    indexed = index.apply(posts, "type_index")
    return indexed.withColumn("one_hot", index.one_hot(col("type_index")))


def post_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the nine counters, scale to unit standard deviation and build one array per post."""
    posts = _load_imputed_posts(spark, data_dir)
    scaled = features.scaled_features(
        features.sample_deviations(posts, COUNTER_COLUMNS)
    )
    return posts.select("row_no", scaled.alias("scaled_features"))


def approx_counter_bins(
    spark: SparkSession, data_dir: str, *, bins: int = 32
) -> DataFrame:
    """Estimate the quantile boundaries that split each counter into equal-frequency bins."""
    splits = estimate_quantile_cuts(
        _load_imputed_posts(spark, data_dir), COUNTER_COLUMNS, bins
    )
    return splits.withColumnRenamed("column_name", "counter_name")


def post_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each post to a cluster using the model with the best silhouette score."""
    return post_models.cluster_posts(spark, *_job_paths(spark, data_dir))["posts"]


@frees_scratch
def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return k-means centroids, cluster sizes and silhouette scores for k from 2 to 4."""
    points = WeightedPoints.of(load(spark, data_dir, PAGE_POSTS), SEGMENT_FEATURES)
    return post_models.build_sweep_summary(
        spark, clustering.sweep_kmeans(points, CLUSTER_COUNTS)
    )


@frees_scratch
def cluster_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted points for a scatter plot of the best clustering."""
    points = WeightedPoints.of(load(spark, data_dir, PAGE_POSTS), SEGMENT_FEATURES)
    best_model = clustering.select_best_clustering(
        clustering.sweep_kmeans(points, CLUSTER_COUNTS)
    )
    return charts.cluster_scatter(points, best_model, "num_reactions", "num_sads")


@frees_scratch
def post_type_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores on sad and total reactions, using post types as clusters."""
    posts = load(spark, data_dir, PAGE_POSTS).dropna(subset="status_type")
    points = WeightedPoints.of(posts, SEGMENT_FEATURES, "status_type")
    type_scores = materialize(clustering.compute_silhouettes(points, "status_type"))
    return with_summary(type_scores, clustering.overall_silhouette(type_scores))


def post_type_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression predictions of post type on the test set, with metrics."""
    outputs = post_models.classify_post_types(
        spark, *_job_paths(spark, data_dir), method="logistic"
    )
    return with_summary(
        outputs["predictions"], outputs["scores"].select(*CLASSIFICATION_METRICS)
    )


def post_type_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decision tree predictions of post type on the test set, with metrics."""
    outputs = post_models.classify_post_types(
        spark, *_job_paths(spark, data_dir), method="tree"
    )
    scores = outputs["scores"].select(*CLASSIFICATION_METRICS, "test_error")
    return with_summary(outputs["predictions"], scores)


@frees_scratch
def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and overall metrics for a rule-based post type baseline."""
    baseline_prediction = (
        when(col("num_shares") > col("num_comments"), "link")
        .when(col("num_comments") > 10, "video")
        .otherwise("photo")
    )
    posts = _load_imputed_posts(spark, data_dir).dropna(subset="status_type")
    predictions = posts.withColumn("guess", baseline_prediction)
    class_metrics = materialize(
        metrics.compute_class_metrics(predictions, "status_type", "guess")
    )
    return with_summary(class_metrics, metrics.aggregate_class_metrics(class_metrics))


def loves_linear_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return elastic net predictions of the loves index on the test set, with MSE and R2."""
    outputs = post_models.regress_loves_by_line(spark, *_job_paths(spark, data_dir))
    return with_summary(outputs["predictions"], outputs["scores"].select("mse", "r2"))


def loves_tree_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regression tree predictions of the loves index on the test set, with R2."""
    outputs = post_models.regress_loves_by_tree(spark, *_job_paths(spark, data_dir))
    return with_summary(outputs["predictions"], outputs["scores"].select("r2"))


def comments_linear_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test-set comment counts from the other eight counters with an elastic net."""
    outputs = post_models.regress_by_elastic_net(spark, *_job_paths(spark, data_dir))
    predictions_with_model = with_summary(outputs["predictions"], outputs["model"])
    return with_summary(predictions_with_model, outputs["scores"].select("mse", "r2"))


def comments_tree_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict comment counts from the other eight counters with a regression tree."""
    outputs = post_models.regress_by_tree(spark, *_job_paths(spark, data_dir))
    return with_summary(outputs["predictions"], outputs["scores"].select("r2"))


@frees_scratch
def regression_fit_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted points and a trend line for elastic net predictions vs. actual values."""
    predictions = post_models.predict_loves_with_elastic_net(
        load(spark, data_dir, PAGE_POSTS)
    )
    return charts.regression_scatter(predictions, "loves_index", "prediction")
