"""Intermediate results are stored in the shared checkpoint directory and survive executor loss."""

import threading
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tallyloom import workspace
from tallyloom.filesystem import ManagedDirectory
from tallyloom.plans.people import people_graph_job
from tallyloom.plans.statements import sql_statements
from tallyloom.workspace import MaterializedTable
from tests.support import assert_matches_sql


def test_materialized_table_scans_files_in_checkpoint_dir(spark):
    table = MaterializedTable(spark.range(10), total=F.sum("id"))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files = [Path(file.removeprefix("file://")) for file in table.rows.inputFiles()]
    assert (table.count, table.figures["total"]) == (10, 45)
    assert files and all(file.is_relative_to(checkpoint_dir) for file in files)
    table.discard()
    assert checkpoint_dir.exists() and not any(file.exists() for file in files)


def test_scratch_cleanup_deletes_new_tables_not_referenced_by_result(spark):
    files = {}

    def create_table(name):
        df = workspace.materialize(spark.range(0, 3, 1, 1))
        files[name] = Path(df.inputFiles()[0].removeprefix("file://"))
        return df

    @workspace.frees_scratch
    def run_job():
        workspace.run_concurrently(spark, lambda: create_table("in a thread"))
        workspace.frees_scratch(create_table)("from an inner call")
        return {"result": create_table("read").filter("id > 0")}

    create_table("before")
    assert run_job()["result"].count() == 2
    assert {name for name, file in files.items() if file.exists()} == {"before", "read"}


@pytest.mark.parametrize("file_for_each_core", [False, True])
def test_input_is_repartitioned_only_when_scan_parallelism_is_low(
    spark, file_for_each_core
):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(0, 200_000 * cores, 1, cores if file_for_each_core else 1)
    scan_df = workspace.materialize(df.select(xxhash64("id").alias("noise")))
    assert (workspace.repartition_small_input(scan_df) is scan_df) == (
        file_for_each_core or cores == 1
    )


def test_iterative_job_survives_repeated_cache_eviction(spark, small_tables):
    jsc = spark.sparkContext._jsc
    finished = threading.Event()
    evicted_ids = set()

    def evict_cached_blocks():
        while not finished.wait(0.1):
            for rdd_id in jsc.getPersistentRDDs():
                jsc.env().blockManager().master().removeRdd(rdd_id, True)
                evicted_ids.add(rdd_id)

    def run_job():
        try:
            return people_graph_job(spark, small_tables)
        finally:
            finished.set()

    initial_cached_ids = set(jsc.getPersistentRDDs())
    actual_df, _ = workspace.run_concurrently(spark, run_job, evict_cached_blocks)
    assert evicted_ids - initial_cached_ids
    assert_matches_sql(actual_df, small_tables, sql_statements()["people_graph_job"])


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace._temporary_folder("yarn")


def test_managed_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedDirectory(spark, str(tmp_path))


def test_cloned_session_overrides_do_not_affect_original_session(spark, configure):
    configure({"spark.tallyloom.example": "kept"})
    cloned_session = workspace.clone_session(
        spark, {"spark.sql.adaptive.enabled": False}
    )
    assert cloned_session.conf.get("spark.tallyloom.example") == "kept"
    assert cloned_session.range(3).count() == 3
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert SparkSession.active().conf.get("spark.sql.adaptive.enabled") == "true"


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert workspace.run_concurrently(spark, spark.range(3).count, lambda: "b") == [
        3,
        "b",
    ]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, lambda: 1, lambda: 1 / 0)
