"""Conversions between TIMESTAMP and UTC TIMESTAMP_NTZ, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_add, timestamp_seconds, unix_micros

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def ntz_to_timestamp(utc_time: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to a TIMESTAMP, as required for watermarks."""
    # Unlike a cast or timestampdiff, subtraction doesn't depend on the session time zone.
    return timestamp_seconds((utc_time - expr(EPOCH)).cast("decimal(20, 6)"))


def timestamp_to_ntz(timestamp: Column) -> Column:
    """Convert a TIMESTAMP to a UTC TIMESTAMP_NTZ, the type in which the tables store times."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(EPOCH))
