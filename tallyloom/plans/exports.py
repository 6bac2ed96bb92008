"""Queries on the raw lines of post exports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs import exports
from tallyloom.operators.csv_lines import field_frequencies, infer_column_types
from tallyloom.operators.relational import union_by_name
from tallyloom.sources.readers import load
from tallyloom.sources.schemas import POST_EXPORT_SCHEMA, POST_LINES
from tallyloom.sources.sinks import Outputs
from tallyloom.streaming.replay import Replay, restore_exports
from tallyloom.workspace import frees_scratch, scratch_path


def _job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return POST_LINES.path(data_dir), scratch_path(spark, "exports")


def post_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, distinct lines, link posts and fields across all exports."""
    outputs = exports.profile_lines(
        spark, *_job_paths(spark, data_dir), input_format="parquet"
    )
    return outputs["summary"].drop("input_partitions")


def link_post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw lines to link posts without parsing them."""
    return load(spark, data_dir, POST_LINES).filter(exports.is_link_line())


def post_field_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw field value across all exports."""
    return field_frequencies(load(spark, data_dir, POST_LINES))


def post_csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per export to reveal schema drift."""
    return infer_column_types(load(spark, data_dir, POST_LINES))


def post_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ingested data line with its typed values or rejection reason."""
    outputs = exports.ingest_posts(
        spark, *_job_paths(spark, data_dir), input_format="parquet"
    )
    ingested = union_by_name([outputs["posts"], outputs["quarantine"]])
    return ingested.select(
        *exports.LINEAGE_COLUMNS, "reject_reason", *POST_EXPORT_SCHEMA.names
    )


def _replay_exports(
    job: Callable[..., Outputs], spark: SparkSession, data_dir: str
) -> tuple[Replay, Outputs]:
    """Restore the archived exports as files and process them one at a time with ``job``."""
    replay = restore_exports(load(spark, data_dir, POST_LINES))
    return replay, job(spark, replay.folder, scratch_path(spark, "exports"))


@frees_scratch
def stream_posts_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all exports and return the post count per publish date."""
    _, outputs = _replay_exports(exports.count_posts_per_date, spark, data_dir)
    return outputs["counts"]


@frees_scratch
def stream_post_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all exports and return the latest valid version of each post."""
    replay, outputs = _replay_exports(exports.upsert_posts, spark, data_dir)
    return replay.with_archived_places(outputs["posts"])


@frees_scratch
def stream_export_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all exports and count the lines, new posts and re-sent posts in each."""
    replay, outputs = _replay_exports(exports.keep_export_ledger, spark, data_dir)
    return replay.with_archived_names(outputs["ledger"])
