"""Test the Spark settings and joins shared by the corpus operators."""

import pytest

from tallyloom.llm import tables
from tests.llm.corpus import documents
from tests.support import assert_rows, get_physical_plan


def test_reduces_arrow_batch_size_unless_user_configured(spark, configure):
    configure({tables.ARROW_BATCH_BYTES: "1000"})
    tables.prepare_for_python_tasks(documents(spark, []))
    assert spark.conf.get(tables.ARROW_BATCH_BYTES) == "1000"
    spark.conf.unset(tables.ARROW_BATCH_BYTES)
    tables.prepare_for_python_tasks(documents(spark, []))
    assert spark.conf.get(tables.ARROW_BATCH_BYTES) == str(tables.TEXT_BATCH_BYTES)


def test_store_preserves_shuffle_cleanup_setting(spark):
    before = spark.conf.get(tables.SHUFFLE_CLEANUP_KEY)
    assert tables.store(spark.range(9).repartition(2)).count == 9
    assert spark.conf.get(tables.SHUFFLE_CLEANUP_KEY) == before


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("excess", [0, 1])
def test_annotations_are_broadcast_only_within_threshold(spark, excess):
    docs_df = documents(spark, [(1, "a"), (5, "b")])
    annotations_df = spark.range(3).toDF("doc_id")
    joined_df = tables.join_annotations(
        docs_df, annotations_df, tables.BROADCAST_VALUES.default + excess
    )
    assert ("Broadcast" in get_physical_plan(joined_df)) == (excess == 0)
    assert_rows(joined_df.select("text"), [("a",)])
