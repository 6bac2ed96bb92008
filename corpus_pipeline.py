"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve their input
columns, regardless of column names. Texts of any length are processed without truncation, and
empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, length, lit, max_by, when

from tallyloom.llm.language_id import LETTER, UNDETERMINED, train_language_profiles
from tallyloom.llm.minhash import MinHashConfig, near_duplicates
from tallyloom.llm.mixing import sample_mixture
from tallyloom.llm.queries import (
    build_packed_pieces,
    read_documents,
    build_default_mixture,
)
from tallyloom.llm.substrings import deduplicate_passages
from tallyloom.llm.tables import join_annotations, store, unpack_row, pack_row
from tallyloom.llm.words import WORD_PATTERN
from tallyloom.workspace import frees_scratch

MIN_LANGUAGE_SCORE = 0.02
MIXTURE_SHARE = 0.8


def _select_with_original_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns plus a copy of the row that its output can't overwrite."""
    return docs.select(*columns, pack_row())


@frees_scratch
def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language can't be clearly identified.

    Null and empty texts are dropped. The filter ignores a row's own label, null or not, and treats
    duplicate rows identically. If no row is labeled, no profiles are trained and every text that
    contains a letter is kept.
    """
    profiles = train_language_profiles(docs)
    if not profiles.automata:
        return docs.filter(col("text").rlike(LETTER))
    predictions = profiles.identify(_select_with_original_row(docs, "text"))
    is_confident = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return unpack_row(predictions.filter(is_confident))


@frees_scratch
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster and deduplicate rows by id.

    Each cluster keeps its smallest id. Rows with a null id or no words are all kept.
    """
    duplicate_ids = store(
        near_duplicates(docs, MinHashConfig(percent=80))
        .groupBy("doc_id")
        .agg(bool_and("kept").alias("kept"), count("doc_id").alias("rows"))
        .filter("NOT kept OR rows > 1")
        .select("doc_id", "kept")
    )
    rows = _select_with_original_row(docs, "doc_id")
    unique_rows = join_annotations(
        rows, duplicate_ids.rows, duplicate_ids.count, "left_anti"
    )
    retained_ids = duplicate_ids.rows.filter("kept")
    if retained_ids.isEmpty():
        return unpack_row(unique_rows)
    duplicate_groups = join_annotations(
        rows, retained_ids, duplicate_ids.count, "left_semi"
    ).groupBy("doc_id")
    return unpack_row(
        unique_rows.union(duplicate_groups.agg(max_by("row", F.hash("row.text"))))
    )


@frees_scratch
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that lose every word.

    ``n_chars`` is recomputed for modified texts. Null and empty texts and rows with a null id pass
    through unchanged, and duplicate rows are treated identically.
    """
    rows = _select_with_original_row(docs, "doc_id", "text")
    deduplicated = deduplicate_passages(
        rows.withColumn("row", rows.row.withField("text", lit("")))
    )
    is_modified = col("removed_words") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("row.n_chars"))
    remaining = deduplicated.filter(~is_modified | col("text").rlike(WORD_PATTERN))
    return unpack_row(remaining, text=col("text"), n_chars=n_chars)


@frees_scratch
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the words using the default mixture, as whole documents without replacement.

    Texts with no words are dropped. A null language or source forms its own group, and duplicate
    rows are kept or dropped together.
    """
    rows = _select_with_original_row(docs, "doc_id", "text", "lang", "source")
    return unpack_row(
        sample_mixture(rows, build_default_mixture(), share=MIXTURE_SHARE).documents
    )


@frees_scratch
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence.

    Every row is packed. A null or empty text becomes a single end token, and a very long text is
    split into multiple chunks.
    """
    return build_packed_pieces(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result for the next stage."""
    docs = read_documents(spark, sf_dir)
    stage_output = None
    for _, stage in STAGES:
        previous_output = stage_output
        stage_output = store(stage(spark, docs, sf_dir))
        docs = stage_output.rows
        if previous_output:
            previous_output.discard()
    return docs
