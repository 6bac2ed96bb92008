"""K-means clustering and silhouette scores for any cluster assignment.

Both operate on distinct points weighted by ``point_count``. Count features contain many
duplicates, so this reduces the input of every iteration without changing any result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    greatest,
    least,
    lit,
    transform,
    try_divide,
    when,
)

from tallyloom import limits
from tallyloom.functions.arithmetic import array_literal, total
from tallyloom.operators.features import sample_deviations, scaled_features
from tallyloom.operators.relational import count_by
from tallyloom.operators.skew import lookup_join
from tallyloom.workspace import (
    MaterializedTable,
    run_concurrently,
    materialize,
    choose_partition_count,
)

MIN_POINTS_PER_TASK = 50_000
MAX_POINTS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class WeightedPoints:
    """Distinct points with their ``point_count``, and per-feature standard deviations for scaling."""

    rows: DataFrame
    distinct_count: int
    deviations: Mapping[str, float]

    @classmethod
    def of(
        cls, df: DataFrame, feature_cols: Sequence[str], *label_cols: str
    ) -> WeightedPoints:
        """Drop rows with missing features and count the rest by features and labels."""
        complete_df = df.dropna(subset=list(feature_cols))
        distinct_points, stddevs = run_concurrently(
            df.sparkSession,
            lambda: MaterializedTable(
                count_by(complete_df, [*feature_cols, *label_cols], "point_count")
            ),
            lambda: sample_deviations(complete_df, feature_cols),
        )
        return cls(distinct_points.rows, distinct_points.count, stddevs)

    def labelled(self, name: str, label: Column) -> WeightedPoints:
        """Return a copy with ``label`` added as the column ``name``."""
        return WeightedPoints(
            self.rows.withColumn(name, label), self.distinct_count, self.deviations
        )

    def squared_distance(self, unscaled_centroid: Column) -> Column:
        """Return the squared distance, in scaled units, to an array of unscaled coordinates."""
        diffs = [
            (col(name) - unscaled_centroid[axis]) / stddev
            for axis, (name, stddev) in enumerate(self.deviations.items())
            if stddev
        ]
        return total([lit(0.0), *(diff * diff for diff in diffs)])


def _weighted_mean(value: Column) -> Column:
    return F.sum(value.cast("double") * col("point_count")) / F.sum("point_count")


def compute_silhouettes(points: WeightedPoints, cluster_col: str) -> DataFrame:
    """Compute each cluster's ``point_count`` and mean ``cluster_silhouette``.

    A point scores (b - a) / max(a, b), where a is its mean squared distance to the rest of its
    cluster and b is the lowest such mean to another cluster. The score is 0 in a singleton cluster
    or if a equals b, and null if there is no other cluster. Each mean is derived from the squared
    distance to the centroid plus the within-cluster variance, which avoids pairwise comparisons.
    """
    centroid = array(*(_weighted_mean(col(name)) for name in points.deviations))
    centroids = points.rows.groupBy(cluster_col).agg(centroid.alias("centre"))
    cluster_stats = (
        lookup_join(points.rows, centroids, cluster_col)
        .groupBy(col(cluster_col).cast("string").alias("label"), "centre")
        .agg(
            F.sum("point_count").alias("size"),
            _weighted_mean(points.squared_distance(col("centre"))).alias("scatter"),
        )
    )

    def is_own_cluster(stats: Column) -> Column:
        return stats["label"] == col(cluster_col).cast("string")

    def mean_distance(stats: Column) -> Column:
        return points.squared_distance(stats["centre"]) + stats["scatter"]

    def mean_intra_distance(stats: Column) -> Column:
        return try_divide(mean_distance(stats) * stats["size"], stats["size"] - 1)

    a = col("a")
    b = col("b")
    null_double = lit(None).cast("double")
    distances_df = initial_df = points.rows.withColumns(
        {"a": null_double, "b": null_double}
    )
    stats_iter = (row.asDict() for row in cluster_stats.toLocalIterator())
    while batch := list(islice(stats_iter, limits.CLUSTERS_PER_PASS.of(cluster_stats))):
        clusters = array_literal(batch, f"array<{cluster_stats.schema.simpleString()}>")
        intra = transform(
            clusters,
            lambda stats: when(is_own_cluster(stats), mean_intra_distance(stats)),
        )
        inter = transform(
            clusters, lambda stats: when(~is_own_cluster(stats), mean_distance(stats))
        )
        distances_df = (
            distances_df if distances_df is initial_df else materialize(distances_df)
        ).withColumns(
            {"a": least(a, array_min(intra)), "b": least(b, array_min(inter))}
        )

    score = when(b.isNotNull(), coalesce(try_divide(b - a, greatest(a, b)), lit(0.0)))
    return distances_df.groupBy(cluster_col).agg(
        F.sum("point_count").alias("point_count"),
        _weighted_mean(score).alias("cluster_silhouette"),
    )


def overall_silhouette(cluster_scores: DataFrame) -> DataFrame:
    """Aggregate ``compute_silhouettes`` output to one row: the ``overall_silhouette`` of all points."""
    return cluster_scores.agg(
        _weighted_mean(col("cluster_silhouette")).alias("overall_silhouette")
    )


@dataclass(frozen=True)
class KMeansResult:
    """The result of one k-means run: the scaled centroids and sizes of its non-empty clusters."""

    k: int
    deviations: Mapping[str, float]
    centres: Sequence[Sequence[float]]
    sizes: Sequence[int]
    silhouette: float | None

    def cluster(self) -> Column:
        """Return the index of each row's nearest centroid, breaking ties by lowest index."""
        return _nearest_centroid(self.deviations, self.centres)


def _nearest_centroid(
    stddevs: Mapping[str, float], centroids: Sequence[Sequence[float]]
) -> Column:
    point = scaled_features(stddevs)
    distances = array(
        *(
            total((point[axis] - coord) ** 2 for axis, coord in enumerate(centroid))
            for centroid in centroids
        )
    ).cast("array<double>")
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def sweep_kmeans(
    points: WeightedPoints,
    k_values: Sequence[int],
    max_iterations: int = 20,
    seed: int = 42,
) -> list[KMeansResult]:
    """Fit and score k-means on the scaled points for each of ``k_values`` concurrently."""
    if not points.distinct_count:
        return [KMeansResult(k, points.deviations, [], [], None) for k in k_values]
    spark = points.rows.sparkSession
    num_points = points.distinct_count
    num_partitions = choose_partition_count(
        spark, num_points, MIN_POINTS_PER_TASK, MAX_POINTS_PER_TASK
    )
    # Deterministic partitioning and ordering make the seeded centroid initialization reproducible.
    feature_cols = list(points.deviations)
    partitioned_df = points.rows.repartition(
        num_partitions, *feature_cols
    ).sortWithinPartitions(*feature_cols)
    vectors = partitioned_df.select(
        array_to_vector(scaled_features(points.deviations)).alias("features"),
        "point_count",
    ).persist()

    def fit_centroids(k: int) -> list[np.ndarray]:
        if num_points <= k:
            return [row["features"].toArray() for row in vectors.take(k)]
        estimator = KMeans(
            k=k, maxIter=max_iterations, seed=seed, weightCol="point_count"
        )
        return estimator.fit(vectors).clusterCenters()

    def fit_and_score(k: int) -> KMeansResult:
        centroids = sorted(centroid.tolist() for centroid in fit_centroids(k))
        assigned = points.labelled(
            "cluster", _nearest_centroid(points.deviations, centroids)
        )
        cluster_ids, sizes, scores = zip(
            *sorted(compute_silhouettes(assigned, "cluster").collect()), strict=True
        )
        mean_score = None
        if len(cluster_ids) > 1:
            mean_score = sum(
                size * score for size, score in zip(sizes, scores, strict=True)
            ) / sum(sizes)
        return KMeansResult(
            k, points.deviations, [centroids[i] for i in cluster_ids], sizes, mean_score
        )

    try:
        return run_concurrently(spark, *(partial(fit_and_score, k) for k in k_values))
    finally:
        vectors.unpersist()


def select_best_clustering(results: Sequence[KMeansResult]) -> KMeansResult:
    """Return the result with the highest silhouette score, breaking ties by smallest k."""
    return max(
        results, key=lambda r: (r.silhouette is not None, r.silhouette or 0.0, -r.k)
    )
