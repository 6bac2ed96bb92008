"""Reporting and export jobs for the posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    min_by,
    sum_distinct,
)

from tallyloom.operators.relational import (
    register_view,
    holdout_split,
    combine_summaries,
)
from tallyloom.sources.readers import read_csv, read_table
from tallyloom.sources.schemas import PAGE_POSTS
from tallyloom.sources.sinks import Outputs, publish_tables, write_csv
from tallyloom.workspace import run_concurrently, frees_scratch

POPULARITY_THRESHOLD = 3000


def compute_summary_stats(posts: DataFrame, popular_above: int) -> DataFrame:
    """Return one row with counts, first and last publish times by row order, and reaction stats."""
    basic_stats = posts.agg(
        count("*").alias("row_count"),
        count("status_published").alias("published_count"),
        min_by("status_published", "row_no").alias("first_published"),
        max_by("status_published", "row_no").alias("last_published"),
        F.min("num_reactions").alias("min_reactions"),
        F.max("num_reactions").alias("max_reactions"),
        F.sum("num_reactions").alias("sum_reactions"),
        avg("num_reactions").alias("avg_reactions"),
        count_if(col("num_reactions") > popular_above).alias("popular_count"),
    )
    # Combining these with the string aggregates above makes Spark sort three copies of each row.
    distinct_stats = posts.agg(
        count_distinct("status_type").alias("type_count"),
        sum_distinct("num_reactions").alias("sum_distinct_reactions"),
    )
    return combine_summaries(basic_stats, distinct_stats).select(
        "row_count",
        "published_count",
        "type_count",
        "first_published",
        "last_published",
        "min_reactions",
        "max_reactions",
        "sum_reactions",
        "sum_distinct_reactions",
        "avg_reactions",
        "popular_count",
    )


def report_posts(
    spark: SparkSession,
    posts_path: str,
    output_dir: str,
    *,
    input_format: str | None = None,
    view_name: str = "posts",
    popular_above: int = POPULARITY_THRESHOLD,
    training_tenths: int = 8,
) -> Outputs:
    """Register the posts as a SQL view, then profile, split and export them.

    Outputs ``report``, ``train`` and ``test``, and writes the view to ``export`` as headerless CSV.
    """
    posts = register_view(
        read_table(spark, posts_path, PAGE_POSTS, input_format), view_name
    )
    train, test = holdout_split(posts, "row_no", tenths=training_tenths)
    report = compute_summary_stats(posts, popular_above)
    outputs, _ = run_concurrently(
        spark,
        lambda: publish_tables(output_dir, report=report, train=train, test=test),
        lambda: write_csv(posts, f"{output_dir}/export"),
    )
    return outputs


@frees_scratch
def export_posts(
    spark: SparkSession,
    posts_path: str,
    output_dir: str,
    *,
    input_format: str | None = None,
) -> Outputs:
    """Export the posts as headerless CSV, overwriting any previous export.

    Outputs ``export``, a DataFrame read back from the written files.
    """
    path = f"{output_dir}/export"
    write_csv(read_table(spark, posts_path, PAGE_POSTS, input_format), path)
    exported = read_csv(
        spark, path, PAGE_POSTS.schema, header=False, multi_line=True, line_end="\n"
    )
    return {"export": exported}
