"""Regression models for numeric features, and models fitted from exact sums on one integer feature."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    covar_pop,
    expr,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from tallyloom.operators.classification import materialize_training_data
from tallyloom.workspace import MaterializedTable

EXACT_DECIMAL_TYPE = "decimal(38, 0)"
MAX_SWEEPS = 100_000


@dataclass(frozen=True)
class ElasticNet:
    """A linear model with a coefficient for each feature column."""

    intercept: float
    coefficients: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label_col: str,
        feature_cols: Sequence[str],
        penalty: float,
        l1_ratio: float,
    ) -> ElasticNet | None:
        """Minimize MLlib's objective on standardized features. Return None for empty input.

        Coordinate descent needs only the covariance matrix, which is computed in one pass.
        Constant features get a coefficient of 0, and all coefficients are 0 if the label is constant.
        """
        columns = [*feature_cols, label_col]
        row_indices, col_indices = np.triu_indices(len(columns))
        covariance_exprs = (
            covar_pop(columns[i], columns[j])
            for i, j in zip(row_indices, col_indices, strict=True)
        )
        means, upper_triangle = df.agg(
            array(*map(avg, columns)), array(*covariance_exprs)
        ).first()
        if means[0] is None:
            return None
        covariances = np.empty((len(columns), len(columns)))
        covariances[row_indices, col_indices] = covariances[
            col_indices, row_indices
        ] = upper_triangle
        coefficients = _run_coordinate_descent(covariances, penalty, l1_ratio)
        intercept = float(means[-1] - coefficients @ means[:-1])
        return cls(
            intercept, dict(zip(feature_cols, coefficients.tolist(), strict=True))
        )

    def predict(self) -> Column:
        """Return the prediction as an expression over the feature columns."""
        terms = (
            coefficient * col(name) for name, coefficient in self.coefficients.items()
        )
        return sum(terms, lit(self.intercept))


def _run_coordinate_descent(
    covariances: np.ndarray, penalty: float, l1_ratio: float
) -> np.ndarray:
    """Compute elastic net coefficients from a covariance matrix of the features followed by the label."""
    *feature_stds, label_std = np.sqrt(covariances.diagonal())
    coefficients = np.zeros(len(feature_stds))
    for _ in range(MAX_SWEEPS):
        previous_coefficients = coefficients.copy()
        for j in np.flatnonzero(np.multiply(feature_stds, label_std)):
            coefficients[j] = 0.0
            residual_cov = (
                covariances[j, -1] - covariances[j, :-1] @ coefficients
            ) / feature_stds[j]
            soft_thresholded = residual_cov - np.clip(
                residual_cov, -penalty * l1_ratio, penalty * l1_ratio
            )
            coefficients[j] = (
                soft_thresholded
                / (1 + penalty * (1 - l1_ratio) / label_std)
                / feature_stds[j]
            )
        if (
            np.abs(coefficients - previous_coefficients) * feature_stds
            <= 1e-10 * label_std
        ).all():
            return coefficients
    raise ArithmeticError("the features are too collinear for so small a penalty")


@dataclass(frozen=True)
class RegressionTree:
    """A decision tree that minimizes squared error with threshold splits on numeric features."""

    model: DecisionTreeRegressionModel
    features: Sequence[str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key_col: str,
        label_col: str,
        feature_cols: Sequence[str],
        max_depth: int = 5,
        max_bins: int = 32,
    ) -> RegressionTree | None:
        """Fit the tree on rows with a unique ``key_col``. Return None for empty input."""
        if not (row_count := df.count()):
            return None
        training_data = materialize_training_data(
            df.select(key_col, label_col, _assemble_features(feature_cols)),
            key_col,
            row_count,
        )
        estimator = DecisionTreeRegressor(maxDepth=max_depth, maxBins=max_bins, seed=42)
        estimator.setParams(featuresCol="_features", labelCol=label_col, leafCol="leaf")
        model = estimator.fit(training_data.rows)
        training_data.discard()
        return cls(model, feature_cols)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add each row's ``leaf`` index and ``prediction``, the mean training label of that leaf."""
        predictions = self.model.transform(
            df.select("*", _assemble_features(self.features))
        )
        return predictions.select(*df.columns, col("leaf").cast("int"), "prediction")


def _assemble_features(feature_cols: Sequence[str]) -> Column:
    return array_to_vector(array(*feature_cols).cast("array<double>")).alias(
        "_features"
    )


@dataclass(frozen=True)
class RegressionLine:
    """A regression line defined by its slope and a centre point."""

    slope: float
    centre_x: float
    centre_y: float

    @property
    def intercept(self) -> float:
        """The predicted value at x = 0."""
        return self.centre_y - self.slope * self.centre_x

    def predict(self, x: Column) -> Column:
        """Return the predicted value at ``x``."""
        return self.centre_y + self.slope * (x - self.centre_x)


@dataclass(frozen=True)
class Moments:
    """Means, population variances and the covariance of two columns, as exact fractions.

    Exact arithmetic makes them independent of partitioning, and a variance is never rounded to 0.
    """

    mean_x: Fraction
    mean_y: Fraction
    variance_x: Fraction
    variance_y: Fraction
    covariance: Fraction

    @classmethod
    def of(
        cls, df: DataFrame, x_col: str, y_col: str, weight_col: str | None = None
    ) -> Moments | None:
        """Compute the moments of two 32-bit integer columns in one pass. Return None for empty input."""
        if not all(
            isinstance(df.schema[name].dataType, IntegralType)
            for name in (x_col, y_col)
        ):
            raise ValueError("exact moments need whole numbers; ElasticNet takes any")
        x = col(x_col).cast("bigint")
        y = col(y_col).cast("bigint")
        terms = [
            term.cast(EXACT_DECIMAL_TYPE)
            for term in (lit(1), x, y, x * x, y * y, x * y)
        ]
        count, *sums = df.agg(
            *(F.sum(term * col(weight_col) if weight_col else term) for term in terms)
        ).first()
        if not count:
            return None
        mean_x, mean_y, mean_xx, mean_yy, mean_xy = (
            Fraction(int(value), int(count)) for value in sums
        )
        return cls(
            mean_x,
            mean_y,
            mean_xx - mean_x**2,
            mean_yy - mean_y**2,
            mean_xy - mean_x * mean_y,
        )

    def least_squares(self) -> RegressionLine | None:
        """Return the ordinary least squares fit of y on x, or None if x has zero variance."""
        if not self.variance_x:
            return None
        slope = float(self.covariance / self.variance_x)
        return RegressionLine(slope, float(self.mean_x), float(self.mean_y))

    def elastic_net(self, penalty: float, l1_ratio: float) -> RegressionLine:
        """Return the line that MLlib's elastic net converges to on a standardized feature.

        The single-feature case has a closed-form solution, so no extra pass over the data is needed.
        """
        slope = 0.0
        if self.variance_x and self.variance_y:
            std_x = math.sqrt(self.variance_x)
            std_y = math.sqrt(self.variance_y)
            soft_thresholded = max(
                abs(self.covariance) / std_x - penalty * l1_ratio, 0.0
            )
            ridge_factor = 1 + penalty * (1 - l1_ratio) / std_y
            slope = math.copysign(soft_thresholded, self.covariance) / (
                std_x * ridge_factor
            )
        return RegressionLine(slope, float(self.mean_x), float(self.mean_y))


@dataclass(frozen=True)
class OneHotTree:
    """A regression tree on a one-hot encoded feature. Categories without their own leaf share one."""

    leaves: Mapping[int, float]
    shared_leaf: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        category_col: str,
        label_col: str,
        categories: int,
        max_depth: int = 5,
    ) -> OneHotTree | None:
        """Fit the tree on category indices below ``categories``. Return None for empty input.

        Splits on one-hot features are one-vs-rest, so a count and sum per category determine every
        split. The encoding drops the last category, so it is never split off. Each level picks the
        category that reduces the squared error most, breaking ties by lowest index.
        """
        category_stats = MaterializedTable(
            df.groupBy(col(category_col).alias("category")).agg(
                F.count("*").alias("size"),
                F.sum(col(label_col).cast(EXACT_DECIMAL_TYPE)).alias("total"),
            ),
            size=F.sum("size"),
            total=F.sum("total"),
        )
        if not category_stats.count:
            return None
        row_count = category_stats.figures["size"]
        label_sum = int(category_stats.figures["total"])
        leaves = {}
        while len(leaves) < max_depth:
            # Gain is the squared error reduction times the remaining row count, exact until the squaring.
            scaled_mean_diff = expr(
                f"double(total * {row_count}BD - size * {label_sum}BD)"
            )
            gain = try_divide(
                scaled_mean_diff * scaled_mean_diff,
                expr(f"double(size) * ({row_count} - size)"),
            )
            is_splittable = (col("category") < categories - 1) & ~col("category").isin(
                list(leaves)
            )
            candidate_splits = category_stats.rows.filter(is_splittable & (gain > 0))
            best_split = candidate_splits.orderBy(gain.desc(), "category").first()
            if best_split is None:
                break
            leaves[best_split["category"]] = (
                int(best_split["total"]) / best_split["size"]
            )
            row_count = row_count - best_split["size"]
            label_sum = label_sum - int(best_split["total"])
        return cls(leaves, label_sum / row_count)

    def predict(self, category: Column) -> Column:
        """Return the mean training label of the category's leaf."""
        leaf_predictions = (
            when(category == index, mean) for index, mean in self.leaves.items()
        )
        return coalesce(*leaf_predictions, lit(self.shared_leaf))
