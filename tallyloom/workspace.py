"""Materialized intermediate results that survive executor loss.

Lineage is truncated by writing Parquet to the shared directory set in ``spark.checkpoint.dir``. A
materialized table has a known size, so Spark broadcasts it only when it really is small.
"""

from __future__ import annotations

import atexit
import copy
import math
import shutil
import tempfile
import threading
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from functools import cached_property, wraps
from typing import Any, ParamSpec, TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom import limits
from tallyloom.filesystem import ManagedDirectory

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MIN_BYTES_PER_TASK = 256 * 2**10
# Approximate minimum split size for Parquet, which can be split only at row group boundaries.
SPLIT_BYTES = 8 * 2**20
LARGE_FILE_BYTES = 2**20
# In-memory size of each field in a row. The row's null bitmap counts as one extra field.
FIELD_BYTES = 8
LOOP_SETTINGS = {
    # Sizes and skewed keys are known up front, so there is nothing to re-plan after each step.
    "spark.sql.adaptive.enabled": False,
    "spark.sql.constraintPropagation.enabled": False,
    # Lets identical stages share one generated class, which is compiled only once.
    "spark.sql.codegen.useIdInClassName": False,
}

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")

_lock = threading.RLock()
_materialized_in_call: ContextVar[list[MaterializedTable]] = ContextVar(
    "stored_in_call"
)
_run_folders: dict[tuple[str, str], ManagedDirectory] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, which also holds Spark's own checkpoints.

    Falls back to a temporary directory only if the setting is missing and Spark is in local mode.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _temporary_folder(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _temporary_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch directory, which is deleted on exit."""
    shared_dir = get_shared_folder(spark).rstrip("/")
    run_key = (spark.sparkContext.applicationId, shared_dir)
    with _lock:
        if run_key not in _run_folders:
            _run_folders[run_key] = ManagedDirectory(
                spark, f"{shared_dir}/tallyloom-{uuid4().hex}"
            )
            _run_folders[run_key].remove_on_exit()
    return f"{_run_folders[run_key].path}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame that reads it back."""
    return MaterializedTable(df).rows


def frees_scratch(function: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Wrap ``function`` to delete its materialized tables on exit, unless its result reads them.

    The result must be a DataFrame, a mapping of DataFrames, or None.
    """

    @wraps(function)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        token, result = _materialized_in_call.set(materialized := []), None
        try:
            result = function(*args, **kwargs)
            return result
        finally:
            _materialized_in_call.reset(token)
            result_dfs = (
                [result] if isinstance(result, DataFrame) else (result or {}).values()
            )
            referenced = {
                file.split("/")[-2]
                for df in result_dfs
                if materialized
                for file in df.inputFiles()
            }
            for table in materialized:
                if table.name in referenced:
                    _materialized_in_call.get([]).append(table)
                else:
                    table.discard()

    return wrapper


class MaterializedTable:
    """A temporary Parquet table whose ``count`` and ``figures`` are computed in a single pass."""

    def __init__(self, df: DataFrame, **aggregates: Column):
        spark = df.sparkSession
        self._folder = ManagedDirectory(spark, path := scratch_path(spark, "table"))
        self._figures = [expr.alias(name) for name, expr in aggregates.items()]
        self.name = path.rpartition("/")[2]
        _materialized_in_call.get([]).append(self)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(path, "append")
        self.rows = spark.read.schema(df.schema).parquet(path)

    @cached_property
    def figures(self) -> dict[str, Any]:
        """The row count and the values of the aggregates passed to the constructor."""
        # An Observation would save this pass, but in Spark 4.1 it leaves the session
        # unserializable, which breaks MLlib's binary classifiers.
        return (
            self.rows.agg(F.expr("count(*) AS count"), *self._figures).first().asDict()
        )

    @property
    def count(self) -> int:
        """The number of rows."""
        return self.figures["count"]

    def read_by(self, spark: SparkSession) -> MaterializedTable:
        """Return a handle to the same table, bound to another session of this application."""
        clone = copy.copy(self)
        clone.rows = spark.read.schema(self.rows.schema).parquet(self._folder.path)
        return clone

    def discard(self) -> None:
        """Delete the table's files. The table must not be read afterwards."""
        self._folder.remove()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which is based on its file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast or to process in a single task.

    Repeated values compress very well, so if the files are small the uncompressed size is checked.
    """
    if estimated_bytes(df) > limits.SMALL_INPUT_BYTES.of(df):
        return False
    length_exprs = [
        f"coalesce(octet_length(CAST(`{name}` AS string)), 0)"
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    row_bytes_expr = " + ".join(
        [f"{FIELD_BYTES * (1 + len(df.columns))}L", *length_exprs]
    )
    ((uncompressed_bytes,),) = df.selectExpr(
        f"coalesce(sum({row_bytes_expr}), 0)"
    ).collect()
    return uncompressed_bytes <= limits.SMALL_UNPACKED_BYTES.of(df)


def clone_session(spark: SparkSession, settings: Mapping[str, Any]) -> SparkSession:
    """Clone a session and apply ``settings`` to the clone, leaving the original unchanged."""
    clone = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        clone.conf.set(key, value)
    return clone


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(
    spark: SparkSession, num_rows: int, min_rows: int, max_rows: int
) -> int:
    """Choose a partition count that uses all cores, subject to the bounds on rows per task."""
    parallelism = min(spark.sparkContext.defaultParallelism, num_rows // min_rows)
    return max(1, parallelism, math.ceil(num_rows / max_rows))


def repartition_small_input(
    df: DataFrame, fewest_bytes: int = MIN_BYTES_PER_TASK
) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    Inputs that are large, or have a sizeable file per core, already have enough parallelism.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_partitions = min(cores, size_bytes // fewest_bytes)
    if num_partitions < 2 or size_bytes >= cores * SPLIT_BYTES:
        return df
    has_enough_files = (
        size_bytes >= cores * LARGE_FILE_BYTES and len(df.inputFiles()) >= cores
    )
    return df if has_enough_files else df.repartition(num_partitions)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that short stages can use otherwise idle cores."""
    with ThreadPoolExecutor(len(steps)) as pool:
        thread_targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]
