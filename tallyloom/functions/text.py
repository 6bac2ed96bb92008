"""Text tokenization and stop word filtering."""

from __future__ import annotations

from functools import cache

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql.functions import array, collate, expr, lit, lower, rtrim, split, when

WHITESPACE = " \t\n\v\f\r"


@cache
def stop_words() -> tuple[str, ...]:
    """Return Spark's default English stop words."""
    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def to_lowercase(text: Column | str) -> Column:
    """Lowercase text using only Unicode rules. Plain ``lower`` depends on the JVM locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def tokenize_lowercase(text: Column) -> Column:
    """Lowercase text and split on each whitespace character, dropping trailing empty tokens."""
    trimmed = rtrim(text, lit(WHITESPACE))
    return when(trimmed != "", split(to_lowercase(trimmed), r"\s")).otherwise(array())


def split_on_spaces(text: Column) -> Column:
    """Split text on single spaces without normalizing it, keeping empty tokens."""
    return split(text, " ")


def _build_stop_words_sql() -> str:
    return (
        "("
        + ", ".join("'" + word.replace("'", r"\'") + "'" for word in stop_words())
        + ")"
    )


def remove_stop_words(tokens_col: str) -> Column:
    """Remove stop words from an array of lowercase tokens, keeping duplicates and empty tokens."""
    return expr(
        f"filter(`{tokens_col}`, word -> word NOT IN {_build_stop_words_sql()})"
    )


def is_content_word(token_col: str) -> Column:
    """Return whether a lowercase token is eligible for ranking: neither empty nor a stop word."""
    return expr(
        f"`{token_col}` != '' AND `{token_col}` NOT IN {_build_stop_words_sql()}"
    )
