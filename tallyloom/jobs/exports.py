"""Batch and streaming jobs over the landing directory of raw CSV exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, nullif, when

from tallyloom import limits
from tallyloom.functions.parsing import extract_date_string, field, is_blank
from tallyloom.operators import csv_lines
from tallyloom.operators.relational import get_latest_records, union_by_name
from tallyloom.sources.positions import FILE_NAME_EXPR, with_line_order
from tallyloom.sources.readers import (
    ensure_min_partitions,
    partition_count,
    read_line_texts,
    read_lines,
)
from tallyloom.sources.schemas import POST_EXPORT_SCHEMA, POST_LINES
from tallyloom.sources.sinks import Outputs, publish_tables
from tallyloom.streaming.counts import summed_counts
from tallyloom.streaming.replay import export_name
from tallyloom.streaming.runner import (
    FILE_BY_FILE,
    TriggerConfig,
    incremental_state_settings,
    run_stream,
)
from tallyloom.streaming.sources import read_export_stream, numbered, drop_headers
from tallyloom.streaming.tables import StreamTable
from tallyloom.workspace import run_concurrently, estimated_bytes, frees_scratch

LINEAGE_COLUMNS = ["file_name", "line_no"]
LEDGER_COUNT_COLUMNS = ["data_lines", "valid_lines", "new_posts", "known_posts"]
LEDGER_SUM_EXPRS = [
    f"coalesce(sum({name}), 0) AS {name}" for name in LEDGER_COUNT_COLUMNS
]


def is_link_line() -> Column:
    """Return whether a raw line represents a link post."""
    return csv_lines.field_equals(POST_EXPORT_SCHEMA.names.index("status_type"), "link")


@frees_scratch
def profile_lines(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    *,
    input_format: str = "text",
    min_partitions: int = 1,
) -> Outputs:
    """Count the lines, distinct lines, link posts and fields in a directory of raw exports.

    Writes a single-row ``summary`` with these counts and the number of ``input_partitions``.
    """
    lines = ensure_min_partitions(
        read_line_texts(spark, lines_path, input_format), min_partitions
    )
    summary = csv_lines.summarize_lines(lines, link_lines=is_link_line())
    num_partitions = lit(partition_count(lines))
    return publish_tables(
        output_dir, summary=summary.withColumn("input_partitions", num_partitions)
    )


def _get_valid_records(validated_df: DataFrame) -> DataFrame:
    valid_df = validated_df.filter(col("reject_reason").isNull())
    return csv_lines.with_typed_fields(valid_df, POST_EXPORT_SCHEMA).select(
        *POST_EXPORT_SCHEMA.names, *LINEAGE_COLUMNS
    )


def _get_rejected_records(validated_df: DataFrame) -> DataFrame:
    rejected_df = validated_df.filter(col("reject_reason").isNotNull())
    return rejected_df.select(*LINEAGE_COLUMNS, "reject_reason", "line_text")


@frees_scratch
def ingest_posts(
    spark: SparkSession, lines_path: str, output_dir: str, *, input_format: str = "text"
) -> Outputs:
    """Load raw exports into a typed table and quarantine lines that fail schema validation.

    Writes ``posts`` and ``quarantine``. Both are overwritten, so reruns are idempotent.
    """
    validated_df = csv_lines.validate_lines(
        read_lines(spark, lines_path, input_format), POST_EXPORT_SCHEMA
    )
    return publish_tables(
        output_dir,
        posts=_get_valid_records(validated_df),
        quarantine=_get_rejected_records(validated_df),
    )


@frees_scratch
def count_posts_per_date(
    spark: SparkSession,
    source: str,
    output_dir: str,
    *,
    output_mode: str = "complete",
    shown_rows: int = 0,
    pace: TriggerConfig = FILE_BY_FILE,
) -> Outputs:
    """Maintain a running count of posts per publish date as exports arrive in a directory.

    Writes ``counts``. Dates are kept as raw strings, and malformed lines are also counted.
    Each batch writes the full result in ``complete`` mode and only its own counts in ``update``
    mode. The first ``shown_rows`` rows of the table are printed after each batch.
    """
    schema = "post_date string, post_count bigint"
    table = StreamTable(spark, f"{output_dir}/counts", schema, summed_counts)
    published = field(
        col("line_text"), POST_EXPORT_SCHEMA.names.index("status_published")
    )
    post_date = extract_date_string(nullif(published, lit(""))).alias("post_date")
    increment_cols = post_date, lit(1).cast("long").alias("post_count")
    has_text = ~is_blank(col("line_text"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = (
            drop_headers(batch_df, pace).filter(has_text).select(*increment_cols)
        )
        if output_mode == "complete":
            counts = increments.union(table.read())
            # For small inputs, a shuffle would take longer than the aggregation itself.
            is_small_input = estimated_bytes(counts) <= limits.SMALL_INPUT_BYTES.of(
                counts
            )
            # AQE only helps plans with a shuffle. This affects only the stream's cloned session.
            batch_df.sparkSession.conf.set(
                "spark.sql.adaptive.enabled", not is_small_input
            )
            table.replace(
                summed_counts(counts.coalesce(1) if is_small_input else counts),
                batch_id,
            )
        else:
            table.add(summed_counts(increments), batch_id)
        if shown_rows:
            table.read().show(shown_rows, truncate=False)

    run_stream(read_export_stream(spark, source, pace), output_dir, process_batch, pace)
    return {"counts": table.finish()}


def _validate_lines_with_ids(lines: DataFrame) -> DataFrame:
    reason = expr(
        "coalesce(reject_reason, if(startswith(line_text, ','), 'missing_id', NULL))"
    )
    return csv_lines.validate_lines(lines, POST_EXPORT_SCHEMA).withColumn(
        "reject_reason", reason
    )


def _get_latest_posts(versions: DataFrame) -> DataFrame:
    return get_latest_records(versions, ["status_id"], LINEAGE_COLUMNS)


@frees_scratch
def upsert_posts(
    spark: SparkSession,
    source: str,
    output_dir: str,
    *,
    pace: TriggerConfig = FILE_BY_FILE,
) -> Outputs:
    """Upsert the latest valid version of each post as exports arrive in a directory.

    Writes ``posts`` and ``quarantine``. Versions are ordered by file name and line number, not by
    arrival time, so a late-arriving older file never overwrites newer data.
    """
    empty_df = _validate_lines_with_ids(spark.createDataFrame([], POST_LINES.schema))
    posts = StreamTable(
        spark,
        f"{output_dir}/posts",
        _get_valid_records(empty_df).schema,
        _get_latest_posts,
    )
    quarantine = StreamTable(
        spark, f"{output_dir}/quarantine", _get_rejected_records(empty_df).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = _validate_lines_with_ids(numbered(batch_df))
        run_concurrently(
            batch_df.sparkSession,
            lambda: posts.add(
                _get_latest_posts(_get_valid_records(validated_df)), batch_id
            ),
            lambda: quarantine.add(_get_rejected_records(validated_df), batch_id),
        )

    run_stream(read_export_stream(spark, source, pace), output_dir, process_batch, pace)
    return {"posts": posts.finish(), "quarantine": quarantine.finish()}


@frees_scratch
def keep_export_ledger(
    spark: SparkSession, source: str, output_dir: str, *, interval: str | None = None
) -> Outputs:
    """Maintain a ledger counting the lines, new posts and previously seen posts in each export.

    Writes ``ledger``, with one row per export in arrival order. Each batch processes one file.
    A large export may arrive as ``NAME.part1``, ``NAME.part2`` and so on, and counts as one export.

    Previously seen ids are kept in the state store, so each batch looks up only its own ids.
    """
    numeric_ddl = ", ".join(
        f"{name} long" for name in ["batch_no", *LEDGER_COUNT_COLUMNS, "total_posts"]
    )
    ledger = StreamTable(
        spark, f"{output_dir}/ledger", f"file_name string, {numeric_ddl}"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        entry = batch_df.selectExpr("max(file_name) AS file_name", *LEDGER_SUM_EXPRS)
        ledger.replace(
            _aggregate_ledger(union_by_name([ledger.read(), entry.dropna()])), batch_id
        )

    trigger_config = TriggerConfig(files_per_batch=1, interval=interval)
    entries = _build_ledger_entries(read_export_stream(spark, source, trigger_config))
    run_stream(
        entries,
        output_dir,
        process_batch,
        trigger_config,
        settings=incremental_state_settings(spark),
    )
    return {"ledger": ledger.finish()}


def _build_ledger_entries(lines: DataFrame) -> DataFrame:
    """Build a stream of per-export count deltas for each line and each post's first occurrence."""
    export_col = export_name("file_name").alias("file_name")
    post_id = when(isnull("reject_reason"), field(col("line_text"), 0)).alias("id")
    data_lines = _validate_lines_with_ids(with_line_order(lines)).select(
        export_col, post_id
    )
    occurrences = data_lines.dropna().selectExpr(
        "*", "explode(array(file_name, NULL)) AS within"
    )
    # A post counts as known once per export; its first occurrence overall reclassifies it as new.
    post_deltas = occurrences.dropDuplicates(["id", "within"]).selectExpr(
        "file_name",
        "nvl2(within, 0, 1) AS new_posts",
        "nvl2(within, 1, -1) AS known_posts",
    )
    line_deltas = data_lines.selectExpr(
        "file_name", "1 AS data_lines", "nvl2(id, 1, 0) AS valid_lines"
    )
    return union_by_name(
        [line_deltas, post_deltas, lines.selectExpr(FILE_NAME_EXPR).select(export_col)]
    )


def _aggregate_ledger(entries: DataFrame) -> DataFrame:
    """Aggregate entries into one row per export. An export with no ``batch_no`` yet sorts last."""
    agg_exprs = map(expr, ["min(batch_no) AS place", *LEDGER_SUM_EXPRS])
    export_totals = entries.coalesce(1).groupBy("file_name").agg(*agg_exprs)
    cumulative_window = "OVER (ORDER BY place NULLS LAST)"
    return export_totals.selectExpr(
        "file_name",
        f"count(*) {cumulative_window} AS batch_no",
        *LEDGER_COUNT_COLUMNS,
        f"sum(new_posts) {cumulative_window} AS total_posts",
    )
