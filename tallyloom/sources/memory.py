"""DataFrame creation from in-memory rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def from_rows(
    spark: SparkSession,
    rows: Iterable[Sequence[Any]],
    schema: str,
    partitions: int | None = None,
) -> DataFrame:
    """Create a small DataFrame with an optional partition count, preserving row order."""
    if partitions is not None:
        return spark.createDataFrame(
            spark.sparkContext.parallelize(list(rows), partitions), schema
        )
    # Passing an Arrow table embeds the rows in the query plan, so no Python workers are needed.
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)
