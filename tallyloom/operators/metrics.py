"""Model evaluation metrics. Each function computes all its metrics in one pass over the input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    lit,
    posexplode,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tallyloom.functions.arithmetic import sum_counts
from tallyloom.operators.relational import count_by


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def compute_class_metrics(
    df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute counts, precision, recall and F1 for each actual or predicted ``class_name``.

    Undefined metrics default to 0.
    """
    side, count = col("side"), col("count")
    confusion_counts = count_by(df, [label_col, prediction_col]).select(
        posexplode(array(label_col, prediction_col)).alias("side", "class_name"),
        (col(label_col) == col(prediction_col)).alias("correct"),
        "count",
    )
    class_counts = confusion_counts.groupBy("class_name").agg(
        sum_counts(when(side == 0, count)).alias("actual_count"),
        sum_counts(when(side == 1, count)).alias("predicted_count"),
        sum_counts(when((side == 0) & col("correct"), count)).alias("correct_count"),
    )
    actual_count, predicted_count, true_positives = (
        col(name) for name in class_counts.columns[1:]
    )
    return class_counts.withColumns(
        {
            "class_precision": _safe_divide(true_positives, predicted_count),
            "class_recall": _safe_divide(true_positives, actual_count),
            "class_f1": _safe_divide(
                2 * true_positives, actual_count + predicted_count
            ),
        }
    )


def aggregate_class_metrics(class_metrics: DataFrame) -> DataFrame:
    """Aggregate ``compute_class_metrics`` output into one row of accuracy, error and support-weighted metrics."""
    support = col("actual_count")
    accuracy = try_divide(F.sum("correct_count"), F.sum(support))
    weighted_metrics = [
        try_divide(F.sum(support * col(f"class_{name}")), F.sum(support)).alias(
            f"weighted_{name}"
        )
        for name in ("precision", "recall", "f1")
    ]
    return class_metrics.agg(
        accuracy.alias("accuracy"),
        (1 - accuracy).alias("test_error"),
        *weighted_metrics,
    )


def compute_classification_metrics(
    df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute overall classification metrics from predictions. See ``aggregate_class_metrics``."""
    return aggregate_class_metrics(compute_class_metrics(df, label_col, prediction_col))


def compute_regression_metrics(
    df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return one row with ``mse``, ``rmse`` and ``r2``, computed over non-null predictions.

    ``scored_rows`` and ``dropped_rows`` count the rows with and without a prediction. ``r2`` is
    null if the labels of the scored rows have zero variance.
    """
    has_prediction = col(prediction_col).isNotNull()
    error = col(prediction_col).cast("double") - col(label_col)
    mse = avg(error * error)
    return df.agg(
        count_if(has_prediction).alias("scored_rows"),
        count_if(~has_prediction).alias("dropped_rows"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        (1 - try_divide(mse, var_pop(when(has_prediction, col(label_col))))).alias(
            "r2"
        ),
    )
