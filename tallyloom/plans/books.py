"""Queries on book ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, get

from tallyloom.functions.holdout import is_training
from tallyloom.jobs import books
from tallyloom.jobs.books import (
    BOOK_COLUMN_MAPPING,
    NUM_RECOMMENDATIONS,
    DEFAULT_FACTORIZATION,
    TRAINING_TENTHS,
)
from tallyloom.operators.baskets import build_frequent_item_baskets, mine_itemsets
from tallyloom.operators.ranking import with_row_number
from tallyloom.operators.recommend import (
    SIDES,
    FactorModel,
    evaluate_item_mean_baseline,
)
from tallyloom.operators.relational import with_summary
from tallyloom.sources.readers import load
from tallyloom.sources.schemas import BOOK_RATINGS
from tallyloom.workspace import frees_scratch, scratch_path

MIN_LIKED_RATING = 4


def _load_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return books.split_ratings(load(spark, data_dir, BOOK_RATINGS))


def _model(spark: SparkSession, data_dir: str) -> FactorModel:
    train_df, _ = _load_train_test(spark, data_dir)
    return DEFAULT_FACTORIZATION.fit(train_df)


def _job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return BOOK_RATINGS.path(data_dir), scratch_path(spark, "books")


def book_recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recommender job and return its test set predictions with the overall RMSE."""
    outputs = books.recommend_books(spark, *_job_paths(spark, data_dir))
    return with_summary(outputs["predictions"], outputs["scores"].select("rmse"))


def book_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and return the saved latent factors for every user and book."""
    factors = books.train_book_model(spark, *_job_paths(spark, data_dir))["model"]
    return factors.replace("item", "book", "side").withColumnRenamed("id", "entity_id")


@frees_scratch
def books_for_each_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five books for each user by predicted rating."""
    return (
        _model(spark, data_dir)
        .top_items(NUM_RECOMMENDATIONS)
        .withColumnsRenamed(BOOK_COLUMN_MAPPING)
    )


@frees_scratch
def users_for_each_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five users for each book by predicted rating."""
    return (
        _model(spark, data_dir)
        .top_users(NUM_RECOMMENDATIONS)
        .withColumnsRenamed(BOOK_COLUMN_MAPPING)
    )


@frees_scratch
def unread_books_for_each_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five books for each user, excluding those they have already rated."""
    ratings = books.to_recommender_schema(load(spark, data_dir, BOOK_RATINGS))
    return (
        _model(spark, data_dir)
        .top_items(NUM_RECOMMENDATIONS, ratings)
        .withColumnsRenamed(BOOK_COLUMN_MAPPING)
    )


@frees_scratch
def single_user_predictions(
    spark: SparkSession, data_dir: str, *, user_id: int = 53
) -> DataFrame:
    """Return one user's held-out ratings and predictions, ranked by descending prediction."""
    train_df, test_df = _load_train_test(spark, data_dir)
    predictions = DEFAULT_FACTORIZATION.fit(train_df).predict(
        test_df.filter(col("user") == user_id)
    )
    ranked = with_row_number(
        predictions, [desc("prediction"), "item", "rating"], "place"
    )
    result = ranked.select(
        "item", "user", "rating", "prediction", col("place").cast("int")
    )
    return result.withColumnsRenamed(BOOK_COLUMN_MAPPING)


def rating_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for the per-book mean rating baseline that a recommender must beat."""
    ratings = books.to_recommender_schema(load(spark, data_dir, BOOK_RATINGS)).dropna()
    return evaluate_item_mean_baseline(
        ratings, is_training(*SIDES, tenths=TRAINING_TENTHS)
    )


@frees_scratch
def books_liked_together(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.01,
    min_confidence: float = 0.1,
) -> DataFrame:
    """Mine association rules of the form "users who liked book A also liked book B"."""
    likes = load(spark, data_dir, BOOK_RATINGS).filter(
        col("rating") >= MIN_LIKED_RATING
    )
    baskets = build_frequent_item_baskets(likes, "user_id", "book_id", min_support)
    rules = mine_itemsets(baskets, min_support, max_size=2).rules(min_confidence)
    return rules.select(
        get("antecedent", 0), "consequent", "freq", "confidence", "lift"
    ).toDF("book_id", "other_book_id", "both_count", "confidence", "lift")
