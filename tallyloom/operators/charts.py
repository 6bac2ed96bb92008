"""Build plot-ready DataFrames. Duplicate points are aggregated into counts, never sampled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyloom.operators.clustering import WeightedPoints, KMeansResult
from tallyloom.operators.regression import Moments
from tallyloom.operators.relational import count_by
from tallyloom.workspace import materialize


def cluster_scatter(
    points: WeightedPoints, model: KMeansResult, x: str, y: str
) -> DataFrame:
    """Return each distinct point with its ``point_count`` and assigned ``cluster``."""
    return points.rows.select(x, y, "point_count", model.cluster().alias("cluster"))


def regression_scatter(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Return the ``point_count`` of each ``actual``, ``predicted`` pair, truncated to integers.

    Every row also has the ``line_slope`` and ``line_intercept`` of the least-squares fit over
    all points. Both are null if the actual values are constant.
    """
    truncated = df.select(
        col(actual).cast("int").alias("actual"),
        col(predicted).cast("int").alias("predicted"),
    )
    points = materialize(count_by(truncated, truncated.columns, "point_count"))
    moments = Moments.of(points, "actual", "predicted", "point_count")
    line = moments and moments.least_squares()
    return points.withColumns(
        {
            "line_slope": lit(line and line.slope).cast("double"),
            "line_intercept": lit(line and line.intercept).cast("double"),
        }
    )
