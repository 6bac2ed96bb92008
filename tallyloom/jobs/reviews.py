"""Batch and streaming jobs that predict star ratings from review text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from tallyloom.functions.holdout import is_training
from tallyloom.functions.parsing import is_blank, parse_star_rating
from tallyloom.operators.classification import Classifier
from tallyloom.operators.metrics import compute_classification_metrics
from tallyloom.operators.relational import holdout_split, cast_columns
from tallyloom.operators.text import fit_text_classifier, with_hashed_terms, with_words
from tallyloom.sources.readers import read_table
from tallyloom.sources.schemas import RATED_REVIEWS
from tallyloom.sources.sinks import Outputs, publish_tables, write_once
from tallyloom.streaming.runner import FILE_BY_FILE, TriggerConfig, run_stream
from tallyloom.streaming.sources import read_table_stream
from tallyloom.streaming.tables import StreamTable
from tallyloom.workspace import frees_scratch, repartition_small_input


def get_reviews_with_text(reviews: DataFrame) -> DataFrame:
    """Return non-blank reviews, trimmed, with the rating as ``label`` (null if unparseable)."""
    return reviews.filter(~is_blank(col("review_text"))).select(
        "review_id",
        trim("review_text").alias("review_text"),
        parse_star_rating(col("rating")).alias("label"),
    )


def get_labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Return the rows from ``get_reviews_with_text`` that have a valid rating."""
    return get_reviews_with_text(reviews).filter(col("label").isNotNull())


def _read_reviews(
    spark: SparkSession, path: str, input_format: str | None
) -> DataFrame:
    return repartition_small_input(read_table(spark, path, RATED_REVIEWS, input_format))


def _with_term_features(reviews: DataFrame) -> DataFrame:
    return with_hashed_terms(with_words(reviews, "review_text"))


def _train_classifier(reviews: DataFrame, max_iterations: int) -> Classifier:
    return fit_text_classifier(
        _with_term_features(reviews), "review_id", "label", max_iterations
    )


def _predict_ratings(model: Classifier, reviews: DataFrame) -> DataFrame:
    scored = cast_columns(
        model.predict(_with_term_features(reviews), "prediction"), {"prediction": "int"}
    )
    return scored.select("review_id", "label", "prediction", "meaningful_words")


@frees_scratch
def classify_reviews(
    spark: SparkSession,
    reviews_path: str,
    output_dir: str,
    *,
    input_format: str | None = None,
    training_tenths: int = 7,
    max_iterations: int = 100,
) -> Outputs:
    """Train a text classifier to predict star ratings and evaluate it on the test set.

    Outputs test set ``predictions`` with their filtered tokens, and metrics in ``scores``.
    """
    reviews = get_labelled_reviews(_read_reviews(spark, reviews_path, input_format))
    train, test = holdout_split(reviews, "review_id", tenths=training_tenths)
    model = _train_classifier(train, max_iterations)
    outputs = publish_tables(output_dir, predictions=_predict_ratings(model, test))
    metrics = compute_classification_metrics(
        outputs["predictions"], "label", "prediction"
    )
    return outputs | publish_tables(output_dir, scores=metrics)


@frees_scratch
def score_arriving_reviews(
    spark: SparkSession,
    reviews_path: str,
    source: str,
    output_dir: str,
    *,
    input_format: str | None = None,
    source_format: str = "parquet",
    training_tenths: int = 7,
    max_iterations: int = 100,
    skip_training_reviews: bool = False,
    pace: TriggerConfig = FILE_BY_FILE,
) -> Outputs:
    """Predict star ratings for a stream of reviews, including unrated ones.

    Outputs ``predictions``. The model is trained only on the first run and saved under ``model``.
    Set ``skip_training_reviews`` if the stream replays the training data.
    """
    is_train_row = col("label").isNotNull() & is_training(
        "review_id", tenths=training_tenths
    )

    def train_and_save(path: str) -> None:
        reviews = get_reviews_with_text(
            _read_reviews(spark, reviews_path, input_format)
        )
        _train_classifier(reviews.filter(is_train_row), max_iterations).save(path)

    model = Classifier.load(write_once(spark, f"{output_dir}/model", train_and_save))
    stream = get_reviews_with_text(
        read_table_stream(spark, source, RATED_REVIEWS, source_format, pace)
    )
    reviews_to_score = stream.filter(~is_train_row) if skip_training_reviews else stream
    scored = _predict_ratings(model, reviews_to_score).drop("meaningful_words")
    predictions = StreamTable(spark, f"{output_dir}/predictions", scored.schema)
    run_stream(scored, output_dir, predictions.add, pace)
    return {"predictions": predictions.finish()}
