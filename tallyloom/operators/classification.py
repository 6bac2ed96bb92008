"""MLlib classification pipelines over numeric columns that handle label encoding and decoding."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import (
    IndexToString,
    SQLTransformer,
    StandardScaler,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, desc

from tallyloom.functions.arithmetic import array_literal
from tallyloom.operators.relational import count_by
from tallyloom.workspace import MaterializedTable, choose_partition_count

# Every task holds parameters for every class, so reject high-cardinality labels such as ids.
MAX_CLASSES = 10_000
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Classifier:
    """A fitted pipeline that maps raw columns to a predicted label."""

    pipeline: PipelineModel

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted label as a string. A model fitted on no rows returns no rows."""
        return self.pipeline.transform(df).select(
            *df.columns, col("_answer").alias(output_col)
        )

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.pipeline.save(path)

    @classmethod
    def load(cls, path: str) -> Classifier:
        """Load a saved model."""
        return cls(PipelineModel.load(path))


def fit_classifier(
    training: DataFrame,
    key: str,
    label: str,
    feature_stages: Sequence[Estimator | Transformer],
    estimator: LogisticRegression | DecisionTreeClassifier,
) -> Classifier:
    """Fit ``feature_stages``, the last of which must output ``_features``, then ``estimator``."""
    labelled = training.dropna(subset=label).withColumn(
        label, col(label).cast("string")
    )
    table = MaterializedTable(labelled)
    class_counts = _class_sizes(table.rows, label)
    decoder = IndexToString(
        inputCol="_class", outputCol="_answer", labels=list(class_counts) or [""]
    )
    if len(class_counts) < 2:
        constant_class_sql = (
            f"SELECT *, 0D AS _class FROM __THIS__ WHERE {bool(class_counts)}"
        )
        return Classifier(
            PipelineModel([SQLTransformer(statement=constant_class_sql), decoder])
        )

    feature_model = Pipeline(stages=list(feature_stages)).fit(table.rows)
    label_index = (
        array_position(array_literal(list(class_counts), "array<string>"), col(label))
        - 1.0
    )
    features = (
        feature_model.transform(table.rows)
        .select(key, label_index.alias("_label"), "_features")
        # Drop per-feature metadata, which would be serialized with every task of every iteration.
        .withMetadata("_features", {})
        .withMetadata(
            "_label", {"ml_attr": {"type": "nominal", "num_vals": len(class_counts)}}
        )
    )
    examples = materialize_training_data(features, key, sum(class_counts.values()))
    table.discard()
    estimator = estimator.copy().setParams(
        featuresCol="_features",
        labelCol="_label",
        predictionCol="_class",
        rawPredictionCol="",
        probabilityCol="",
    )
    model = estimator.fit(examples.rows)
    examples.discard()
    return Classifier(PipelineModel([*feature_model.stages, model, decoder]))


def materialize_training_data(
    df: DataFrame, key: str, num_rows: int
) -> MaterializedTable:
    """Materialize a training set of ``num_rows`` rows for iterative fitting.

    Rows are partitioned and sorted by their unique ``key``, so models don't depend on input order.
    """
    num_partitions = choose_partition_count(
        df.sparkSession, num_rows, MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK
    )
    return MaterializedTable(
        df.repartition(num_partitions, key).sortWithinPartitions(key)
    )


def _class_sizes(df: DataFrame, label: str) -> dict[str, int]:
    """Return the row count per class, most frequent first."""
    class_counts = (
        count_by(df, [label]).orderBy(desc("count"), label).take(MAX_CLASSES + 1)
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} classes")
    return dict(class_counts)


def fit_logistic(
    training: DataFrame,
    key: str,
    label: str,
    features: Sequence[str],
    max_iterations: int = 50,
) -> Classifier:
    """Fit unregularized multinomial logistic regression on features scaled to unit variance."""
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="_unscaled"),
        StandardScaler(inputCol="_unscaled", outputCol="_features"),
    ]
    estimator = LogisticRegression(family="multinomial", maxIter=max_iterations)
    return fit_classifier(
        training.select(key, label, *features), key, label, stages, estimator
    )


def fit_tree(
    training: DataFrame,
    key: str,
    label: str,
    features: Sequence[str],
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = 42,
) -> Classifier:
    """Fit a single decision tree on unscaled features, splitting by Gini impurity."""
    stages = [VectorAssembler(inputCols=list(features), outputCol="_features")]
    estimator = DecisionTreeClassifier(maxDepth=max_depth, maxBins=max_bins, seed=seed)
    return fit_classifier(
        training.select(key, label, *features), key, label, stages, estimator
    )
