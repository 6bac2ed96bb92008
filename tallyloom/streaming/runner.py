"""Run checkpointed streaming queries that can be stopped and resumed at any time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyloom.filesystem import is_local
from tallyloom.session import LOCAL_CHECKPOINT_SETTINGS
from tallyloom.workspace import frees_scratch, shuffle_partitions

# Batches between file source log compactions. Each one rewrites the list of all files ever read.
FILE_LOG_SETTINGS = {"spark.sql.streaming.fileSource.log.compactInterval": 500}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    A micro-batch reads up to ``files_per_batch`` new files, or all of them if that is 0. With an
    ``interval`` such as ``10 seconds`` the query runs until it is stopped; without one it
    processes the available input and terminates.
    """

    files_per_batch: int = 1
    interval: str | None = None


FILE_BY_FILE = TriggerConfig()
ALL_AT_ONCE = TriggerConfig(files_per_batch=0)


def incremental_state_settings(spark: SparkSession) -> dict[str, Any]:
    """Return RocksDB settings that let each batch read and write only the state it touches."""
    prefix = "spark.sql.streaming.stateStore"
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    # Each state partition costs a task and a file in every batch.
    num_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return {
        f"{prefix}.providerClass": provider,
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": True,
        f"{prefix}.rocksdb.trackTotalNumberOfRows": False,
        "spark.sql.shuffle.partitions": num_partitions,
    }


def run_stream(
    df: DataFrame,
    output_dir: str,
    on_batch: Callable[[DataFrame, int], None],
    trigger: TriggerConfig,
    output_mode: str = "append",
    settings: Mapping[str, Any] | None = None,
) -> None:
    """Call ``on_batch`` for each micro-batch, resuming from the checkpoint in ``output_dir``.

    After a failure Spark replays the same batch with the same id, so ``on_batch`` must be
    idempotent. The Spark ``settings`` apply to this query only.
    """
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .foreachBatch(frees_scratch(on_batch))
        .trigger(**trigger_options)
    )
    spark = df.sparkSession
    defaults = FILE_LOG_SETTINGS | (
        LOCAL_CHECKPOINT_SETTINGS if is_local(spark, output_dir) else {}
    )
    unset_defaults = {
        key: value for key, value in defaults.items() if not spark.conf.get(key, None)
    }
    with _override_conf(spark, unset_defaults):
        # A streaming query copies its session's configuration when it starts.
        with _override_conf(spark, settings or {}):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, Any]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
