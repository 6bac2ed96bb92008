"""Queries on product reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tallyloom.jobs import reviews
from tallyloom.operators.ranking import top_n_per_group
from tallyloom.operators.relational import with_summary
from tallyloom.operators.text import (
    explode_terms,
    with_hashed_terms,
    with_words,
    count_word_usage,
)
from tallyloom.sources.readers import load
from tallyloom.sources.schemas import RATED_REVIEWS
from tallyloom.streaming.runner import ALL_AT_ONCE
from tallyloom.workspace import scratch_path, repartition_small_input


def _load_repartitioned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(load(spark, data_dir, RATED_REVIEWS))


def _load_tokenized_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_words(
        reviews.get_reviews_with_text(_load_repartitioned_reviews(spark, data_dir)),
        "review_text",
    )


def review_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid reviews with trimmed text and an integer label."""
    return reviews.get_labelled_reviews(load(spark, data_dir, RATED_REVIEWS))


def review_meaningful_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's lowercase tokens, with and without English stop words."""
    words = col("words").alias("review_words")
    return _load_tokenized_reviews(spark, data_dir).select(
        "review_id", words, "meaningful_words"
    )


def review_hashed_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hashed term frequencies per review, excluding stop words; needs no vocabulary."""
    return explode_terms(
        with_hashed_terms(_load_tokenized_reviews(spark, data_dir)), "review_id"
    )


def top_words_per_rating(
    spark: SparkSession, data_dir: str, *, count: int = 20
) -> DataFrame:
    """Return the most frequent words per star rating, excluding stop words."""
    labelled = reviews.get_labelled_reviews(
        _load_repartitioned_reviews(spark, data_dir)
    )
    word_counts = count_word_usage(labelled, "review_text", "label")
    top_words = top_n_per_group(
        word_counts, "label", [desc("occurrences"), "word"], count
    )
    return top_words.withColumnRenamed("text_count", "review_count")


def review_rating_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted star ratings for the test set, with overall accuracy."""
    paths = RATED_REVIEWS.path(data_dir), scratch_path(spark, "reviews")
    outputs = reviews.classify_reviews(spark, *paths)
    predictions = outputs["predictions"].drop("meaningful_words")
    return with_summary(predictions, outputs["scores"].select("accuracy"))


def stream_review_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reviews and predict star ratings for those outside the training set."""
    reviews_path = RATED_REVIEWS.path(data_dir)
    output_dir = scratch_path(spark, "reviews")
    return reviews.score_arriving_reviews(
        spark,
        reviews_path,
        reviews_path,
        output_dir,
        skip_training_reviews=True,
        pace=ALL_AT_ONCE,
    )["predictions"]
