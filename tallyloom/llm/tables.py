"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, struct

from tallyloom.limits import IntSetting
from tallyloom.operators.skew import lookup_join
from tallyloom.workspace import MaterializedTable, repartition_small_input

# Maximum number of 8-byte values to broadcast in order to avoid shuffling the corpus text.
BROADCAST_VALUES = IntSetting("spark.tallyloom.broadcastValues", 2_000_000)
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 4 * 2**20
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_for_python_tasks(texts: DataFrame) -> DataFrame:
    """Repartition small inputs across all cores and limit Arrow batches to a few megabytes.

    Spark's default batch size costs each task several hundred megabytes of off-heap memory, so
    this sets a session-wide limit unless the user has already configured one.
    """
    if texts.sparkSession.conf.get(ARROW_BATCH_BYTES, None) is None:
        texts.sparkSession.conf.set(ARROW_BATCH_BYTES, TEXT_BATCH_BYTES)
    return repartition_small_input(texts)


@contextmanager
def passing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of shuffle files as soon as each action finishes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def store(rows: DataFrame, **figures: Column) -> MaterializedTable:
    """Materialize a DataFrame to shared storage so that it survives executor loss."""
    with passing_shuffles(rows.sparkSession):
        return MaterializedTable(rows, **figures)


def discard(*tables: MaterializedTable) -> None:
    """Free the storage of materialized tables that are no longer needed."""
    for table in tables:
        table.discard()


def join_annotations(
    docs: DataFrame, doc_annotations: DataFrame, num_values: int, how: str = "inner"
) -> DataFrame:
    """Join documents on ``doc_id`` to ``doc_annotations``, which hold ``num_values`` values in total.

    Small annotation tables are broadcast to avoid shuffling the texts. Otherwise both sides are
    shuffled.
    """
    if num_values <= BROADCAST_VALUES.of(docs):
        return docs.join(broadcast(doc_annotations), "doc_id", how)
    return lookup_join(docs, doc_annotations, "doc_id", how)


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with internal columns."""
    return struct("*").alias("row")


def unpack_row(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Unpack the ``pack_row`` struct and add ``result_cols``, replacing columns of the same name."""
    columns = {}
    for name in rows.schema["row"].dataType.names:
        columns[name.lower() if name.lower() in result_cols else name] = col("row")[
            name
        ]
    return rows.select(
        *(column.alias(name) for name, column in (columns | result_cols).items())
    )
