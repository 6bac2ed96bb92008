"""Jobs that process book ratings as (book, rating) key-value pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, ltrim, substring_index

from tallyloom.operators.pairs import to_pairs, format_pair, reduce_by_key, sort_pairs
from tallyloom.operators.relational import count_by
from tallyloom.sources.readers import read_line_texts, read_table
from tallyloom.sources.schemas import BOOK_RATINGS
from tallyloom.sources.sinks import Outputs, deliver, publish_tables, write_text
from tallyloom.workspace import frees_scratch

PAIR_COLUMN_MAPPING = {"key": "book_id", "value": "rating"}


def _read_rating_pairs(
    spark: SparkSession, path: str, input_format: str | None
) -> DataFrame:
    ratings = read_table(
        spark, path, BOOK_RATINGS, input_format, list(PAIR_COLUMN_MAPPING.values())
    )
    return to_pairs(ratings, **PAIR_COLUMN_MAPPING).dropna()


@frees_scratch
def summarize_pairs(
    spark: SparkSession,
    ratings_path: str,
    output_dir: str,
    *,
    input_format: str | None = None,
) -> Outputs:
    """Save all pairs as text files and compute the sum and count of ratings per book.

    Overwrites the text files in ``pairs`` and writes ``summary``, which also includes the number
    of lines read back from those files.
    """
    pairs = _read_rating_pairs(spark, ratings_path, input_format)
    pairs_dir = f"{output_dir}/pairs"
    write_text(pairs, format_pair(pairs), pairs_dir)
    parsed_key = ltrim(substring_index("line_text", ",", 1), lit("(")).cast("bigint")
    line_counts = count_by(
        read_line_texts(spark, pairs_dir), [parsed_key.alias("key")], "saved_lines"
    )
    totals = reduce_by_key(pairs, rating_sum=F.sum, rating_count=count)
    return publish_tables(
        output_dir,
        summary=totals.join(line_counts, "key", "left").withColumnsRenamed(
            PAIR_COLUMN_MAPPING
        ),
    )


@frees_scratch
def sort_ratings(
    spark: SparkSession,
    ratings_path: str,
    output_dir: str,
    *,
    input_format: str | None = None,
    descending: bool = True,
    ranges: int = 5,
) -> Outputs:
    """Sort all pairs by book and then by rating, and split them into equal-sized ranges.

    Writes ``sorted``, partitioned by ``range_no``.
    """
    pairs = _read_rating_pairs(spark, ratings_path, input_format)
    sorted_pairs = sort_pairs(
        pairs, descending=descending, ranges=ranges
    ).withColumnsRenamed(PAIR_COLUMN_MAPPING)
    return {
        "sorted": deliver(sorted_pairs, output_dir, "sorted", partition_by="range_no")
    }
