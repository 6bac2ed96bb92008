"""Feature engineering: frequency indexing, one-hot encoding and scaling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    desc,
    lit,
    raise_error,
    stddev_samp,
)

from tallyloom.operators.ranking import numbered
from tallyloom.operators.relational import count_by
from tallyloom.operators.skew import lookup_join


@dataclass(frozen=True)
class FrequencyIndex:
    """A zero-based index of a column's distinct values, by descending frequency, then string value.

    The mapping is a DataFrame applied with a join, so it supports columns of any cardinality.
    """

    column: str
    numbering: DataFrame
    size: int

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> FrequencyIndex:
        """Build an index of the non-null values of ``column``."""
        values = df.select(col(column).alias("_value")).filter("_value IS NOT NULL")
        sort_keys = [desc("count"), col("_value").cast("string")]
        ranked_df, size = numbered(count_by(values, ["_value"]), sort_keys, "position")
        index = (col("position") - 1).cast("int")
        return cls(column, ranked_df.select("_value", index.alias("_index")), size)

    def apply(self, df: DataFrame, output_col: str, strict: bool = False) -> DataFrame:
        """Add each row's index as ``output_col``.

        Null and unseen values map to the fallback index ``size``, or fail the job if ``strict``.
        """
        fallback = lit(self.size)
        if strict:
            value_text = coalesce(col(self.column).cast("string"), lit("null"))
            fallback = raise_error(
                concat(lit(f"unseen value in {self.column}: "), value_text)
            )
        keyed_df = df.withColumn("_value", col(self.column))
        indexed_df = lookup_join(keyed_df, self.numbering, "_value", "left")
        return indexed_df.select(
            *df.columns, coalesce("_index", fallback).alias(output_col)
        )

    def one_hot(self, index: Column) -> Column:
        """One-hot encode an index as an array. The last category is encoded as all zeros."""
        width = max(self.size - 1, 0)
        left_pad = array_repeat(lit(0.0), index)
        right_pad = array_repeat(lit(0.0), width)
        return F.slice(concat(left_pad, array(lit(1.0)), right_pad), 1, width)


def fill_missing(
    df: DataFrame, columns: Sequence[str], value: int | float = 0
) -> DataFrame:
    """Replace nulls in the given numeric columns with ``value``."""
    return df.fillna(value, list(columns))


def sample_deviations(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's sample standard deviation, or 0 where it is undefined."""
    stddevs = df.agg(*(stddev_samp(name) for name in columns)).first()
    return {name: value or 0.0 for name, value in zip(columns, stddevs, strict=True)}


def scaled_features(stddevs: Mapping[str, float]) -> Column:
    """Build an array of the columns, each divided by its standard deviation, or 0 if that is 0."""
    return array(
        *(
            col(name) / stddev if stddev else lit(0.0)
            for name, stddev in stddevs.items()
        )
    )
