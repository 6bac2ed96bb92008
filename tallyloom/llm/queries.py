"""Queries that run the corpus operators with default settings on a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, when

from tallyloom.llm import warc
from tallyloom.llm.capture_index import capture_histories
from tallyloom.llm.embeddings import SimilaritySearchConfig, near_duplicate_vectors
from tallyloom.llm.language_id import train_language_profiles
from tallyloom.llm.language_model import train_language_model
from tallyloom.llm.licenses import train_license_classifier
from tallyloom.llm.minhash import MinHashConfig, near_duplicates
from tallyloom.llm.mixing import MixtureLevel, sample_mixture
from tallyloom.llm.packing import pack
from tallyloom.llm.substrings import deduplicate_passages
from tallyloom.llm.tables import store
from tallyloom.llm.tokens import tokenize_into_pieces
from tallyloom.workspace import frees_scratch, scratch_path

SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 0
TOKENIZER_NAME = "byte_bpe_50k.json"
# The pages table has no fetch timestamp, so every page is assigned the same crawl time.
CRAWL_TIME = "2024-01-01T00:00:00Z"

# The default mixture. Sources that aren't listed here belong to the "web" domain.
CURATED_SOURCES = {
    "books": ("src1", "src2", "src3", "src4", "src5"),
    "academic": ("src6", "src7", "src8"),
}
DOMAIN_WEIGHTS = {"web": 0.55, "books": 0.3, "academic": 0.15}
LANGUAGE_WEIGHTS = {"en": 3.0}


def build_default_mixture() -> list[MixtureLevel]:
    """Build the default hierarchy: weighted domains, weighted languages, then uniform sources."""
    curated_cases = (
        when(col("source").isin(*sources), name)
        for name, sources in CURATED_SOURCES.items()
    )
    domain = coalesce(*curated_cases, lit("web"))
    return [
        MixtureLevel(domain, DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS),
        MixtureLevel("source"),
    ]


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token IDs with their checksum."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = tokenize_into_pieces(docs, tokenizer_file, SEQUENCE_TOKENS, EOS_TOKEN_ID)
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    ).pieces


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _is_holdout(num_folds: int) -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 1, lit(False))


@frees_scratch
def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, returning the cleaned text and those passages."""
    deduplicated = deduplicate_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    has_repeat = (col("removed_words") > 0).alias("has_repeat")
    return deduplicated.select(
        "doc_id", has_repeat, "removed_words", "passages", "text"
    )


@frees_scratch
def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family and the supporting licence notices."""
    docs = read_documents(spark, data_dir)
    return train_license_classifier(docs).scan(docs)


@frees_scratch
def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate links and components within each label, at cosine similarity >= 0.93."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return near_duplicate_vectors(embeddings, SimilaritySearchConfig(threshold=0.93))


@frees_scratch
def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the default mixture for up to three epochs, with the corpus word count as budget."""
    levels = build_default_mixture()
    sampled = sample_mixture(
        read_documents(spark, data_dir), levels, max_epochs=3
    ).documents
    level_cols = levels[0].column.alias("domain"), "lang", "source"
    return sampled.select(
        "doc_id", *level_cols, "epoch", "order_key", "n_tokens", "tokens_taken"
    )


@frees_scratch
def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents that share at least 85% of five-word shingles."""
    return near_duplicates(read_documents(spark, data_dir), MinHashConfig(percent=85))


@frees_scratch
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus from training."""
    docs = read_documents(spark, data_dir)
    predictions = train_language_profiles(docs.filter(~_is_holdout(3))).identify(
        docs.select("doc_id", "text")
    )
    held_out = _is_holdout(3).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")


@frees_scratch
def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's placement."""
    return build_packed_pieces(read_documents(spark, data_dir))


@frees_scratch
def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC archives and add their positions in the merged index."""
    archive_dir = scratch_path(spark, "archives")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    warc.write_archives(pages, archive_dir, lit(CRAWL_TIME).cast("timestamp"))

    summary_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = store(
        warc.read_archives(spark, archive_dir).withColumns(summary_cols).drop("payload")
    )
    index = capture_histories(warc.resolve_revisits(records.rows, *summary_cols))
    index_cols = "url_key", "capture_no", "position"
    return index.select(
        "page_id", *summary_cols, "record_type", "refers_to", *index_cols
    )


@frees_scratch
def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood, holding out a fifth of the corpus from training."""
    docs = read_documents(spark, data_dir)
    model = train_language_model(docs.filter(~_is_holdout(5)))
    return model.score(docs).select(
        "doc_id",
        _is_holdout(5).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
