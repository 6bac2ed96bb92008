"""Queries that treat two columns of a table as key-value pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tallyloom.jobs.pairs import sort_ratings, summarize_pairs
from tallyloom.operators import pairs
from tallyloom.operators.pairs import to_pairs
from tallyloom.sources.readers import load
from tallyloom.sources.schemas import (
    BOOK_RATINGS,
    GROCERY_PURCHASES,
    PAGE_POSTS,
    PEOPLE,
    RELATIONS,
)
from tallyloom.workspace import frees_scratch, scratch_path


def _load_user_book_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_pairs(load(spark, data_dir, BOOK_RATINGS), "user_id", "book_id").dropna()


def pair_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's rating sum, rating count and number of pairs written as text."""
    output_dir = scratch_path(spark, "pairs")
    return summarize_pairs(spark, BOOK_RATINGS.path(data_dir), output_dir)["summary"]


def pair_global_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort (book, rating) pairs globally in descending order and add row numbers."""
    outputs = sort_ratings(
        spark, BOOK_RATINGS.path(data_dir), scratch_path(spark, "pairs")
    )
    return outputs["sorted"].drop("range_no")


@frees_scratch
def pair_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's rated books into a sorted array."""
    grouped = pairs.group_values_by_key(_load_user_book_pairs(spark, data_dir)).toDF(
        "user_id", "book_ids"
    )
    return grouped.withColumn("list_size", size("book_ids").cast("bigint"))


@frees_scratch
def pair_value_pages(
    spark: SparkSession, data_dir: str, *, page_size: int = 100
) -> DataFrame:
    """Paginate each user's rated books in sorted order to keep row size bounded."""
    pages = pairs.paginate_values(_load_user_book_pairs(spark, data_dir), page_size)
    return pages.toDF("user_id", "page_no", "book_ids")


@frees_scratch
def pair_occurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per (member, product) pair and in total per member."""
    pair_columns = ["member_number", "item_description"]
    purchase_pairs = to_pairs(load(spark, data_dir, GROCERY_PURCHASES), *pair_columns)
    return pairs.count_occurrences(purchase_pairs).toDF(
        *pair_columns, "pair_count", "key_count"
    )


def pair_lookup(spark: SparkSession, data_dir: str, *, user_id: int = 53) -> DataFrame:
    """Look up all ratings by the given user."""
    rating_pairs = to_pairs(
        load(spark, data_dir, BOOK_RATINGS), "user_id", "book_id", "rating"
    )
    return pairs.lookup(rating_pairs, user_id).toDF("book_id", "rating")


def pair_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first, minimum and maximum (post type, reaction count) pairs."""
    posts = to_pairs(
        load(spark, data_dir, PAGE_POSTS), "status_type", "num_reactions", "row_no"
    )
    return pairs.find_extremes(posts.dropna(), "row_no")


@frees_scratch
def pair_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join people's ages to their incoming relations with inner, left and right joins."""
    ages = to_pairs(load(spark, data_dir, PEOPLE), "id", "age")
    incoming = to_pairs(load(spark, data_dir, RELATIONS), "dst", "relation")
    joined = pairs.join_pairs(ages, incoming, "inner", "left", "right")
    return joined.toDF("join_type", "person_id", "age", "relation", "matched")
