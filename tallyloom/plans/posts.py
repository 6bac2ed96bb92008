"""Queries on the post table and its two extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    desc,
    substring_index,
)

from tallyloom.functions.holdout import split_name
from tallyloom.functions.parsing import parse_publish_month
from tallyloom.jobs.posts import POPULARITY_THRESHOLD, export_posts, report_posts
from tallyloom.operators.ranking import top_n_per_group, with_row_number
from tallyloom.operators.relational import (
    join_tables,
    get_latest_records,
    profile_numbers,
)
from tallyloom.sources.readers import load
from tallyloom.sources.schemas import COUNTER_COLUMNS, PAGE_POSTS, POST_EXTRACTS
from tallyloom.workspace import frees_scratch, scratch_path

# Columns common to the comments and shares views of a post.
POST_SUMMARY_COLUMNS = ["status_id", "status_type", "status_published", "num_reactions"]


def _load_latest_posts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    posts = load(spark, data_dir, PAGE_POSTS).dropna(subset="status_id")
    projected = posts.select("row_no", "status_id", *columns) if columns else posts
    return get_latest_records(
        projected, ["status_id"], ["row_no"], count_as="version_count"
    )


def post_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics from the report job, which also exports and splits the post table."""
    return report_posts(
        spark, PAGE_POSTS.path(data_dir), scratch_path(spark, "report")
    )["report"]


def post_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the post table to headerless CSV and read it back."""
    return export_posts(
        spark, PAGE_POSTS.path(data_dir), scratch_path(spark, "export")
    )["export"]


def post_counter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, min, max, sum and mean for each of the nine counters."""
    return profile_numbers(load(spark, data_dir, PAGE_POSTS), COUNTER_COLUMNS)


@frees_scratch
def high_reaction_posts(
    spark: SparkSession, data_dir: str, *, above: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Return posts above the reaction threshold, numbered by ascending reaction count."""
    posts = load(spark, data_dir, PAGE_POSTS).filter(col("num_reactions") > above)
    popular_posts = posts.select(
        "row_no", "status_id", col("num_reactions").alias("reactions")
    )
    return with_row_number(popular_posts, ["reactions", "row_no"], "sort_position")


def latest_post_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest exported version of each post, with its version count."""
    return _load_latest_posts(spark, data_dir)


def top_posts_per_type(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the top posts per type, ranked by the reaction count of their latest version."""
    posts = _load_latest_posts(spark, data_dir, "status_type", "num_reactions")
    order = [desc("num_reactions"), "row_no"]
    top_posts = top_n_per_group(
        posts.dropna(subset="num_reactions"), "status_type", order, count
    )
    return top_posts.select("status_type", "place", "status_id", "num_reactions")


def page_monthly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated posts and their reactions, comments and shares by page and month."""
    posts = _load_latest_posts(
        spark, data_dir, *POST_SUMMARY_COLUMNS[1:], "num_comments", "num_shares"
    )
    return posts.groupBy(
        substring_index("status_id", "_", 1).alias("page_id"),
        parse_publish_month(col("status_published")).alias("publish_month"),
    ).agg(
        F.count("*").alias("post_count"),
        count_distinct("status_type").alias("type_count"),
        F.sum("num_reactions").alias("total_reactions"),
        F.sum("num_comments").alias("total_comments"),
        F.sum("num_shares").alias("total_shares"),
        F.max("num_reactions").alias("max_reactions"),
        avg("num_reactions").alias("avg_reactions"),
    )


def post_train_test_split(
    spark: SparkSession, data_dir: str, *, tenths: int = 8
) -> DataFrame:
    """Assign each row to the training or test set deterministically."""
    split_column = split_name("row_no", tenths=tenths).alias("split_name")
    return load(spark, data_dir, PAGE_POSTS).select("row_no", "status_id", split_column)


@frees_scratch
def post_self_join(
    spark: SparkSession, data_dir: str, *, how: str = "inner"
) -> DataFrame:
    """Join the comments and shares views on ``status_id``, pairing all versions of each post."""
    posts = load(spark, data_dir, PAGE_POSTS)
    comments = posts.select("row_no", *POST_SUMMARY_COLUMNS, "num_comments")
    shares = posts.select("row_no", *POST_SUMMARY_COLUMNS, "num_shares")
    joined = join_tables(comments, shares, "status_id", how)
    value_columns = [
        name for name in joined.columns if not name.startswith(("row_no", "status_id"))
    ]
    status_id = coalesce("status_id_l", "status_id_r").alias("status_id")
    return joined.select("row_no_l", "row_no_r", status_id, *value_columns)


def _join_extracts(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    extracts = load(spark, data_dir, POST_EXTRACTS)
    comments, shares = (
        extracts.filter(col("extract_name") == name).select(
            *POST_SUMMARY_COLUMNS, f"num_{name}"
        )
        for name in ("comments", "shares")
    )
    return join_tables(comments, shares, "status_id", how)


@frees_scratch
def extract_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the comments extract to the shares extract on ``status_id``."""
    return _join_extracts(spark, data_dir, "inner")


@frees_scratch
def extract_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the comments extract to the shares extract on ``status_id``."""
    return _join_extracts(spark, data_dir, "left")


@frees_scratch
def extract_right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join the comments extract to the shares extract on ``status_id``."""
    return _join_extracts(spark, data_dir, "right")
