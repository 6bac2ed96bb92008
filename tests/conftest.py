"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tallyloom import limits
from tallyloom.functions.text import stop_words
from tallyloom.plans.statements import sql_statements
from tallyloom.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables

# Tests run many short queries, for which the optimising JIT compiler costs more than it saves.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms2g -XX:MetaspaceSize=512m "
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)

# Thresholds low enough that a few hundred rows trigger the code paths for large and skewed tables.
TIGHT_LIMITS = {
    limits.SMALL_INPUT_BYTES.setting: 0,
    limits.ROWS_PER_SLICE.setting: 40,
    limits.JOIN_ROWS_PER_SLICE.setting: 10,
    limits.ROWS_PER_RARE_KEY.setting: 5,
    limits.SORTED_PAIRS_PER_TASK.setting: 400,
    limits.EDGES_PER_TASK.setting: 300,
    limits.PIECE_EDGES.setting: 10,
    limits.CANDIDATES_PER_PASS.setting: 3_000,
    limits.BROADCAST_RULES.setting: 1,
    limits.CLUSTERS_PER_PASS.setting: 4,
    limits.RATINGS_PER_BLOCK.setting: 1_500,
    limits.SUMS_PER_TASK.setting: 100,
    limits.SUM_PARTS.setting: 1,
    limits.TARGETS_PER_SHARD.setting: 16,
    limits.POINTS_PER_BLOCK.setting: 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def statements(spark):
    return sql_statements(stop_words())


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings, and restore them after the test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tight_limits(configure):
    configure(TIGHT_LIMITS | {"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.fixture(params=["usual limits", "tight limits"])
def any_limits(request):
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture(scope="session")
def table_sets():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(table_sets):
    return str(table_sets / "sf0.001")


@pytest.fixture(scope="session")
def tables(table_sets):
    return str(table_sets / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(small_tables, tmp_path_factory):
    return write_edge_case_tables(small_tables, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(small_tables, tmp_path_factory):
    return write_empty_tables(small_tables, tmp_path_factory.mktemp("empty"))
