"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A fingerprint is an array of (hash, position) entries: the minimum of each sliding window of
k-gram hashes, taking the rightmost on ties. Two texts that share a sequence of
``WinnowingConfig.guarantee`` tokens always share a selected hash within that sequence.

Only built-in, row-level expressions are used, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallyloom.functions.text import to_lowercase

# Kana and CJK ideographs are written without spaces, so each character is a token.
CJK_RANGE = r"\x{3040}-\x{9FFF}"
TOKEN_PATTERN = rf"[^\s{CJK_RANGE}]+|[{CJK_RANGE}]"
# Appending to an array copies it, so the rolling hash restarts after this many k-grams.
ROLL_LENGTH = 16


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters: ``gram_tokens`` tokens per k-gram and ``window`` hashes per window."""

    gram_tokens: int = 3
    window: int = 6

    def __post_init__(self) -> None:
        if not 0 < self.gram_tokens < 64 or self.window < 1:
            raise ValueError(
                "gram_tokens must lie between 1 and 63, and window be positive"
            )

    @property
    def guarantee(self) -> int:
        """The minimum match length, in tokens, that is guaranteed to be detected."""
        return self.gram_tokens + self.window - 1


def fingerprint(
    text: Column | str, settings: WinnowingConfig = WinnowingConfig()
) -> Column:
    """Fingerprint a text as an ordered array of ``hash`` and zero-based token ``position``.

    Case and whitespace differences are ignored. Null or blank text yields an empty array. Any
    other text yields at least one entry, even if shorter than a k-gram. Text is never truncated.
    """
    tokens = regexp_extract_all(to_lowercase(text), lit(TOKEN_PATTERN), 0)

    def winnow(hashes: Column) -> Column:
        minima = _window_minima(
            _rolling_hashes(hashes, settings.gram_tokens), settings.window
        )
        return when(size(hashes) > 0, minima).otherwise(array())

    return _let(transform(tokens, lambda token: xxhash64(token)), winnow)


def with_fingerprints(
    docs: DataFrame,
    text_col: str = "text",
    marks: str = "marks",
    settings: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Add each row's ``fingerprint`` as the ``marks`` column, replacing it if it exists.

    Other columns are preserved, duplicate rows get identical fingerprints, and empty input
    produces empty output.
    """
    return docs.withColumn(marks, fingerprint(text_col, settings))


def jaccard_similarity(marks: Column, other: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1.0 if both are empty."""
    intersection_size = size(array_intersect(marks["hash"], other["hash"]))
    union_size = size(array_union(marks["hash"], other["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def shared_positions(marks: Column, other: Column) -> Column:
    """Return one ``position`` and ``other_position`` pair per hash found in both fingerprints."""

    def tag_side(entries: Column, is_other: bool) -> Column:
        return transform(
            entries, lambda x: _named_struct(hash=x.hash, other=is_other, mark=x)
        )

    def match_adjacent(entry: Column, next_entry: Column) -> Column:
        pair = _named_struct(
            position=entry.mark.position, other_position=next_entry.mark.position
        )
        return when(
            (entry.hash == next_entry.hash) & (entry.other != next_entry.other), pair
        )

    merged = sort_array(concat(tag_side(marks, False), tag_side(other, True)))
    return sort_array(array_compact(_zip_with_offset(merged, 1, match_adjacent)))


def format_fingerprint(marks: Column) -> Column:
    """Format a fingerprint as space-separated ``position:HASH`` entries."""
    entries = transform(marks, lambda x: concat_ws(":", x.position, F.hex(x.hash)))
    return array_join(entries, " ")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` or its nested lambdas reference it."""
    return transform(array(value), body)[0]


def _named_struct(**fields: object) -> Column:
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def _zip_with_offset(
    items: Column, offset: int, func: Callable[[Column, Column], Column]
) -> Column:
    """Combine each element with the one ``offset`` positions ahead, or with null past the end."""
    return _let(
        items, lambda arr: zip_with(arr, F.slice(arr, offset + 1, size(arr)), func)
    )


def _rotate_left(bits: Column, n: int) -> Column:
    return shiftleft(bits, n).bitwiseOR(shiftrightunsigned(bits, 64 - n)) if n else bits


def _rolling_hashes(tokens: Column, k: int) -> Column:
    """Compute a cyclic polynomial rolling hash (Buzhash) of each k-gram.

    Each step rotates the hash, removes the oldest token and adds the next one.
    """
    last_start = greatest(size(tokens) - k, lit(0))

    def append_next_hash(acc: Column, i: Column) -> Column:
        partial_hash = _rotate_left(element_at(acc, -1), 1).bitwiseXOR(
            _rotate_left(tokens[i], k)
        )
        return array_append(acc, partial_hash.bitwiseXOR(tokens[i + k]))

    def hash_chunk(start: Column) -> Column:
        gram = (coalesce(get(tokens, start + i), lit(0)) for i in range(k))
        terms = (_rotate_left(token, k - 1 - i) for i, token in enumerate(gram))
        indices = F.slice(
            sequence(start, start + ROLL_LENGTH - 2), 1, last_start - start
        )
        return aggregate(
            indices,
            array(reduce(lambda a, b: a.bitwiseXOR(b), terms)),
            append_next_hash,
        )

    return flatten(
        transform(sequence(lit(0), last_start, lit(ROLL_LENGTH)), hash_chunk)
    )


def _window_minima(hashes: Column, window: int) -> Column:
    """Select the minimum hash of each sliding window, dropping consecutive duplicate selections.

    Windows grow by doubling. Positions are temporarily negated so that ties go to the rightmost.
    """
    minima = transform(hashes, lambda x, i: _named_struct(hash=x, back=-i))
    width = 1
    while width < window:
        step = min(width, window - width)
        minima = _zip_with_offset(minima, step, lambda a, b: least(a, b))
        width = width + step

    def deduplicate(entries: Column) -> Column:
        last_start = size(entries) - window
        return F.filter(
            entries,
            lambda x, i: (i == 0)
            | ((x.back != entries[i - 1].back) & (i <= last_start)),
        )

    return transform(
        _let(minima, deduplicate),
        lambda x: _named_struct(hash=x.hash, position=-x.back),
    )
