"""Jobs that train a book recommender and generate recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.metrics import compute_regression_metrics
from tallyloom.operators.recommend import SIDES, Factorization
from tallyloom.operators.relational import holdout_split
from tallyloom.sources.readers import read_table
from tallyloom.sources.schemas import BOOK_RATINGS
from tallyloom.sources.sinks import Outputs, publish_tables
from tallyloom.workspace import frees_scratch

# Maps the recommender's user and item columns to their names in the book ratings table.
BOOK_COLUMN_MAPPING = {"user": "user_id", "item": "book_id"}
NUM_RECOMMENDATIONS = 5
TRAINING_TENTHS = 8
DEFAULT_FACTORIZATION = Factorization()


def to_recommender_schema(book_ratings: DataFrame) -> DataFrame:
    """Select and rename the book rating columns to match the recommender's schema."""
    return book_ratings.select(*BOOK_COLUMN_MAPPING.values(), "rating").toDF(
        *BOOK_COLUMN_MAPPING, "rating"
    )


def split_ratings(
    book_ratings: DataFrame, training_tenths: int = TRAINING_TENTHS
) -> tuple[DataFrame, DataFrame]:
    """Drop ratings with nulls and split the rest into training and test sets by (user, book)."""
    return holdout_split(
        to_recommender_schema(book_ratings).dropna(), *SIDES, tenths=training_tenths
    )


@frees_scratch
def train_book_model(
    spark: SparkSession,
    ratings_path: str,
    output_dir: str,
    *,
    input_format: str | None = None,
    training_tenths: int = TRAINING_TENTHS,
    factorization: Factorization = DEFAULT_FACTORIZATION,
) -> Outputs:
    """Train and save a latent factor vector for every user and book.

    Writes ``model``, which ``FactorModel.load`` can load to score any pair without retraining.
    """
    ratings = read_table(spark, ratings_path, BOOK_RATINGS, input_format)
    train_df, _ = split_ratings(ratings, training_tenths)
    return publish_tables(output_dir, model=factorization.fit(train_df).vectors)


@frees_scratch
def recommend_books(
    spark: SparkSession,
    ratings_path: str,
    output_dir: str,
    *,
    input_format: str | None = None,
    training_tenths: int = TRAINING_TENTHS,
    list_length: int = NUM_RECOMMENDATIONS,
    factorization: Factorization = DEFAULT_FACTORIZATION,
) -> Outputs:
    """Train a recommender, evaluate it on held-out ratings and recommend books and users.

    Writes ``predictions``, their metrics in ``scores``, ``books_for_users`` and
    ``users_for_books``.
    """
    ratings = read_table(spark, ratings_path, BOOK_RATINGS, input_format)
    train_df, test_df = split_ratings(ratings, training_tenths)
    model = factorization.fit(train_df)
    outputs = publish_tables(
        output_dir,
        predictions=model.predict(test_df).withColumnsRenamed(BOOK_COLUMN_MAPPING),
        books_for_users=model.top_items(list_length).withColumnsRenamed(
            BOOK_COLUMN_MAPPING
        ),
        users_for_books=model.top_users(list_length).withColumnsRenamed(
            BOOK_COLUMN_MAPPING
        ),
    )
    metrics = compute_regression_metrics(outputs["predictions"], "rating", "prediction")
    return outputs | publish_tables(output_dir, scores=metrics)
