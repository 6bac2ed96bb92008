"""Clustering, classification and regression jobs on post engagement counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, lit, log1p
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyloom.functions.holdout import split_name
from tallyloom.operators.charts import cluster_scatter, regression_scatter
from tallyloom.operators.classification import fit_logistic, fit_tree
from tallyloom.operators.clustering import (
    WeightedPoints,
    KMeansResult,
    select_best_clustering,
    sweep_kmeans,
)
from tallyloom.operators.features import FrequencyIndex, fill_missing
from tallyloom.operators.metrics import (
    compute_classification_metrics,
    compute_regression_metrics,
)
from tallyloom.operators.regression import (
    ElasticNet,
    Moments,
    OneHotTree,
    RegressionTree,
)
from tallyloom.operators.relational import holdout_split
from tallyloom.sources.memory import from_rows
from tallyloom.sources.readers import read_table
from tallyloom.sources.schemas import COUNTER_COLUMNS, PAGE_POSTS
from tallyloom.sources.sinks import Outputs, publish_tables
from tallyloom.workspace import run_concurrently, frees_scratch

SEGMENT_FEATURES = ["num_sads", "num_reactions"]
CLUSTER_COUNTS = (2, 3, 4)
LOVES_COLUMNS = ["row_no", "num_reactions", "num_loves"]
OTHER_COUNTERS = tuple(name for name in COUNTER_COLUMNS if name != "num_comments")
INDEX_COLUMNS = ["reactions_index", "loves_index"]


def build_sweep_summary(
    spark: SparkSession, results: Sequence[KMeansResult]
) -> DataFrame:
    """Return one row per k and cluster, with the scaled centre, size and silhouette score."""
    best = select_best_clustering(results)
    rows = [
        (result.k, cluster, *centre, size, result.silhouette, result is best)
        for result in results
        for cluster, (centre, size) in enumerate(
            zip(result.centres, result.sizes, strict=True)
        )
    ]
    schema = (
        "k int, cluster int, centre_sads double, centre_reactions double, point_count bigint, "
        "silhouette double, is_best boolean"
    )
    return from_rows(spark, rows, schema)


@frees_scratch
def cluster_posts(
    spark: SparkSession,
    posts_path: str,
    output_dir: str,
    *,
    input_format: str | None = None,
    cluster_counts: Sequence[int] = CLUSTER_COUNTS,
    max_iterations: int = 20,
    seed: int = 42,
) -> Outputs:
    """Cluster posts by sad and total reactions with k-means, selecting k by silhouette score.

    Outputs cluster assignments in ``posts``, per-k results in ``sweep``, and a ``scatter`` chart.
    """
    posts = read_table(
        spark, posts_path, PAGE_POSTS, input_format, ["row_no", *SEGMENT_FEATURES]
    )
    points = WeightedPoints.of(posts, SEGMENT_FEATURES)
    results = sweep_kmeans(points, cluster_counts, max_iterations, seed)
    best = select_best_clustering(results)
    clustered = posts.dropna(subset=SEGMENT_FEATURES).withColumns(
        {
            "cluster": best.cluster(),
            "k": lit(best.k),
            "silhouette": lit(best.silhouette).cast("double"),
        }
    )
    scatter = cluster_scatter(points, best, "num_reactions", "num_sads")
    return publish_tables(
        output_dir,
        posts=clustered,
        sweep=build_sweep_summary(spark, results),
        scatter=scatter,
    )


@frees_scratch
def classify_post_types(
    spark: SparkSession,
    posts_path: str,
    output_dir: str,
    *,
    input_format: str | None = None,
    method: str = "logistic",
    training_tenths: int = 8,
    max_iterations: int = 50,
    max_depth: int = 5,
    max_bins: int = 32,
) -> Outputs:
    """Predict a post's type from its nine counters with a ``logistic`` or ``tree`` classifier.

    Outputs test set ``predictions`` and evaluation metrics in ``scores``.
    """
    columns = ["row_no", "status_type", *COUNTER_COLUMNS]
    posts = read_table(spark, posts_path, PAGE_POSTS, input_format, columns)
    labelled = fill_missing(posts.dropna(subset="status_type"), COUNTER_COLUMNS)
    train, test = holdout_split(labelled, "row_no", tenths=training_tenths)
    if method == "logistic":
        model = fit_logistic(
            train, "row_no", "status_type", COUNTER_COLUMNS, max_iterations
        )
    elif method == "tree":
        model = fit_tree(
            train, "row_no", "status_type", COUNTER_COLUMNS, max_depth, max_bins
        )
    else:
        raise ValueError(f"the method is either 'logistic' or 'tree', not {method!r}")
    outputs = publish_tables(
        output_dir,
        predictions=model.predict(test, "predicted_type").drop(*COUNTER_COLUMNS),
    )
    metrics = compute_classification_metrics(
        outputs["predictions"], "status_type", "predicted_type"
    )
    return outputs | publish_tables(output_dir, scores=metrics)


def _index_reaction_counts(
    posts: DataFrame, fit_df: DataFrame
) -> tuple[DataFrame, int]:
    """Return the posts' ``INDEX_COLUMNS`` and the number of distinct reaction counts indexed."""
    reactions_indexer, loves_indexer = run_concurrently(
        posts.sparkSession,
        lambda: FrequencyIndex.fit(fit_df, "num_reactions"),
        lambda: FrequencyIndex.fit(fit_df, "num_loves"),
    )
    indexed = loves_indexer.apply(
        reactions_indexer.apply(posts, "reactions_index"), "loves_index"
    )
    return indexed.select("row_no", *INDEX_COLUMNS), reactions_indexer.size


def _build_empty_predictions(test: DataFrame) -> DataFrame:
    return test.withColumn("prediction", lit(None).cast("double")).limit(0)


def predict_loves_with_elastic_net(
    posts: DataFrame,
    training_tenths: int = 7,
    penalty: float = 0.3,
    l1_share: float = 0.8,
) -> DataFrame:
    """Fit an elastic net and return the test set with ``INDEX_COLUMNS`` and ``prediction``."""
    valid_posts = posts.select(*LOVES_COLUMNS).dropna()
    indexed, _ = _index_reaction_counts(
        valid_posts, holdout_split(valid_posts, "row_no", tenths=training_tenths)[0]
    )
    train, test = holdout_split(indexed, "row_no", tenths=training_tenths)
    moments = Moments.of(train, *INDEX_COLUMNS)
    if moments is None:
        return _build_empty_predictions(test)
    model = moments.elastic_net(penalty, l1_share)
    return test.withColumn("prediction", model.predict(col("reactions_index")))


@frees_scratch
def regress_loves_by_line(
    spark: SparkSession,
    posts_path: str,
    output_dir: str,
    *,
    input_format: str | None = None,
    training_tenths: int = 7,
    penalty: float = 0.3,
    l1_share: float = 0.8,
) -> Outputs:
    """Predict frequency-indexed loves from frequency-indexed reactions with an elastic net.

    Outputs test set ``predictions``, evaluation metrics in ``scores`` and a ``chart`` of the fit.
    """
    posts = read_table(spark, posts_path, PAGE_POSTS, input_format, LOVES_COLUMNS)
    predictions = predict_loves_with_elastic_net(
        posts, training_tenths, penalty, l1_share
    )
    outputs = publish_tables(output_dir, predictions=predictions)
    eval_args = outputs["predictions"], "loves_index", "prediction"
    metrics = compute_regression_metrics(*eval_args)
    chart = regression_scatter(*eval_args)
    return outputs | publish_tables(output_dir, scores=metrics, chart=chart)


@frees_scratch
def regress_loves_by_tree(
    spark: SparkSession,
    posts_path: str,
    output_dir: str,
    *,
    input_format: str | None = None,
    training_tenths: int = 7,
    max_depth: int = 5,
) -> Outputs:
    """Predict frequency-indexed loves from one-hot encoded reaction counts with a regression tree.

    Outputs test set ``predictions`` and evaluation metrics in ``scores``. The indexers are fitted
    on all posts so that the one-hot encoding covers every reaction count.
    """
    valid_posts = read_table(
        spark, posts_path, PAGE_POSTS, input_format, LOVES_COLUMNS
    ).dropna()
    indexed, num_categories = _index_reaction_counts(valid_posts, valid_posts)
    train, test = holdout_split(indexed, "row_no", tenths=training_tenths)
    tree = OneHotTree.fit(train, *INDEX_COLUMNS, num_categories, max_depth)
    if tree is None:
        predictions = _build_empty_predictions(test)
    else:
        predictions = test.withColumn(
            "prediction", tree.predict(col("reactions_index"))
        )
    outputs = publish_tables(output_dir, predictions=predictions)
    metrics = compute_regression_metrics(
        outputs["predictions"], "loves_index", "prediction"
    )
    return outputs | publish_tables(output_dir, scores=metrics)


def _read_examples(
    spark: SparkSession,
    path: str,
    input_format: str | None,
    columns: Sequence[str],
    log_scale: bool,
    training_tenths: int,
) -> DataFrame:
    """Read labelled rows as ``row_no``, ``split_name``, ``actual`` and the feature columns.

    ``columns`` lists the label first, then the features. Null features are filled with 0.
    """

    def fill_and_scale(name: str) -> Column:
        value = coalesce(name, lit(0.0))
        return log1p(greatest(value, lit(0.0))) if log_scale else value

    fields = [StructField(name, DoubleType()) for name in columns]
    table = replace(
        PAGE_POSTS, schema=StructType([PAGE_POSTS.schema["row_no"], *fields])
    )
    labelled = read_table(spark, path, table, input_format).dropna(subset=columns[0])
    split_col = split_name("row_no", tenths=training_tenths)
    examples = labelled.select("row_no", split_col, *map(fill_and_scale, columns))
    return examples.toDF("row_no", "split_name", "actual", *columns[1:])


@frees_scratch
def regress_by_elastic_net(
    spark: SparkSession,
    posts_path: str,
    output_dir: str,
    *,
    input_format: str | None = None,
    label: str = "num_comments",
    features: Sequence[str] = OTHER_COUNTERS,
    log_scale: bool = True,
    training_tenths: int = 7,
    penalty: float = 0.3,
    l1_share: float = 0.8,
) -> Outputs:
    """Predict a numeric ``label`` from ``features`` with an elastic net, log-scaled by default.

    Outputs test set ``predictions``, evaluation metrics in ``scores`` and a single-row ``model``
    table. Log scaling clips negative values to 0 and applies ``log1p``.
    """
    columns = [label, *features]
    examples = _read_examples(
        spark, posts_path, input_format, columns, log_scale, training_tenths
    )
    train, test = (
        examples.filter(col("split_name") == name) for name in ("train", "test")
    )
    if model := ElasticNet.fit(train, "actual", features, penalty, l1_share):
        predictions = test.withColumn("prediction", model.predict())
        model_row = model.intercept, list(model.coefficients.values())
    else:
        predictions = _build_empty_predictions(test)
        model_row = (None, None)
    outputs = publish_tables(
        output_dir,
        predictions=predictions.select("row_no", "actual", "prediction"),
        model=from_rows(
            spark, [model_row], "intercept double, coefficients array<double>"
        ),
    )
    metrics = compute_regression_metrics(outputs["predictions"], "actual", "prediction")
    return outputs | publish_tables(output_dir, scores=metrics)


@frees_scratch
def regress_by_tree(
    spark: SparkSession,
    posts_path: str,
    output_dir: str,
    *,
    input_format: str | None = None,
    label: str = "num_comments",
    features: Sequence[str] = OTHER_COUNTERS,
    log_scale: bool = True,
    training_tenths: int = 7,
    max_depth: int = 5,
    max_bins: int = 32,
) -> Outputs:
    """Predict a numeric ``label`` from ``features`` with a regression tree, log-scaled by default.

    Outputs ``predictions`` with leaf IDs for all rows, and test set metrics in ``scores``.
    """
    columns = [label, *features]
    examples = _read_examples(
        spark, posts_path, input_format, columns, log_scale, training_tenths
    )
    train = examples.filter("split_name = 'train'")
    if tree := RegressionTree.fit(
        train, "row_no", "actual", features, max_depth, max_bins
    ):
        predictions = tree.predict(examples)
    else:
        predictions = _build_empty_predictions(examples.withColumn("leaf", lit(0)))
    outputs = publish_tables(output_dir, predictions=predictions.drop(*features))
    test = outputs["predictions"].filter("split_name = 'test'")
    return outputs | publish_tables(
        output_dir, scores=compute_regression_metrics(test, "actual", "prediction")
    )
