"""Monthly resampling and gap filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lead, sequence, when

from tallyloom.functions.parsing import month_index_to_date


def gapless_months(df: DataFrame, value_col: str) -> DataFrame:
    """Resample each ``series_id`` to one row per month, from its first ``month`` index to its last.

    Returns ``month_start``, ``report_count`` (0 for a missing month) and the ``total`` of the
    month's values. Aggregating first means the window processes only one row per month.
    """
    month = col("month")
    monthly_totals = df.groupBy("series_id", "month").agg(
        count("*").alias("reports"), F.sum(value_col).alias("total")
    )
    next_reported_month = lead("month").over(
        Window.partitionBy("series_id").orderBy("month")
    )
    is_reported = col("filled") == month
    return (
        monthly_totals.withColumn("gap_end", coalesce(next_reported_month - 1, month))
        .withColumn("filled", explode(sequence("month", "gap_end")))
        .select(
            "series_id",
            month_index_to_date(col("filled")).alias("month_start"),
            when(is_reported, col("reports")).otherwise(0).alias("report_count"),
            when(is_reported, col("total")).alias("total"),
        )
    )
