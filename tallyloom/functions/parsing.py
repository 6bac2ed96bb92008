"""Strict parsers for raw text. Malformed input yields null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    floor,
    get,
    lit,
    make_date,
    pmod,
    split,
    substring,
    substring_index,
    trim,
    when,
)

# Patterns end in \z because $ would also accept a trailing line terminator.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
STAR_RATING_PATTERN = r"^[0-9](\.[0-9]+)?\z"
YEAR_MONTH_PATTERN = r"^(?!0000)[0-9]{4}-(0[1-9]|1[0-2])\z"
POST_TIME_PATTERN = (
    r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} ([01]?[0-9]|2[0-3]):[0-5][0-9]\z"
)

# Ordered from narrowest to widest: each type can hold all values of the preceding ones.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def split_fields(line: Column) -> Column:
    """Split a line on commas, keeping empty fields. Quotes are treated as ordinary characters."""
    return split(line, ",")


def field(line: Column, index: int) -> Column:
    """Return the field at zero-based ``index``, or null, without splitting the rest of the line."""
    return get(split(line, ",", index + 2), index)


def is_blank(text: Column) -> Column:
    """Return whether a string is empty or contains only spaces."""
    return trim(text) == ""


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse ASCII digits with an optional sign, provided the value fits ``data_type``."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def infer_type_index(text: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that can hold the value."""
    integer_type_index = (
        when(text.try_cast("int").isNotNull(), 0)
        .when(text.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    return (
        when(text.rlike(INTEGER_PATTERN), integer_type_index)
        .when(text.rlike(DECIMAL_PATTERN), 2)
        .otherwise(3)
    )


def parse_star_rating(rating: Column) -> Column:
    """Parse the integer part of a rating such as ``4``, ``3.5`` or a space-padded ``5``."""
    trimmed = trim(rating)
    return when(
        trimmed.rlike(STAR_RATING_PATTERN), substring(trimmed, 1, 1).try_cast("int")
    )


def extract_date_string(published: Column) -> Column:
    """Return the raw text before the first space of a publish timestamp."""
    return substring_index(published, " ", 1)


def parse_publish_month(published: Column) -> Column:
    """Extract ``yyyy-MM`` from a valid timestamp in ``M/d/yyyy H:mm`` format."""
    parts = split(extract_date_string(published), "/")
    month, day, year = (get(parts, index) for index in range(3))
    date = concat_ws("-", year, month, day).try_cast("date")
    return when(
        published.rlike(POST_TIME_PATTERN), substring(date.cast("string"), 1, 7)
    )


def parse_month_index(text: Column) -> Column:
    """Parse a valid ``yyyy-MM`` into months since the start of year 0, for month arithmetic."""
    year = substring(text, 1, 4).try_cast("int")
    month = substring(text, 6, 2).try_cast("int")
    return when(text.rlike(YEAR_MONTH_PATTERN), year * 12 + month - 1)


def date_to_month_index(date: Column) -> Column:
    """Convert a date to its month index."""
    return F.year(date) * 12 + F.month(date) - 1


def month_index_to_date(month_index: Column) -> Column:
    """Convert a month index to the first day of that month."""
    return make_date(
        floor(month_index / 12).cast("int"), pmod(month_index, lit(12)) + 1, lit(1)
    )
