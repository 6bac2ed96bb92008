"""Operators for key-value pairs: DataFrames with the columns ``key`` and ``value``."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    replace,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from tallyloom import limits
from tallyloom.functions.arithmetic import sum_counts, integer_divide, widen_integer
from tallyloom.operators.ranking import with_running_total
from tallyloom.operators.relational import count_by
from tallyloom.operators.skew import find_hot_keys, salted_join, with_group_aggregates
from tallyloom.workspace import MaterializedTable, is_small, materialize

PAIR_COLUMNS = ["key", "value"]


def to_pairs(df: DataFrame, key: str, value: str, *extra_cols: str) -> DataFrame:
    """Select two columns as ``key`` and ``value``, along with any ``extra_cols``."""
    return df.select(col(key).alias("key"), col(value).alias("value"), *extra_cols)


def map_values(pairs: DataFrame, transform: Callable[[Column], Column]) -> DataFrame:
    """Apply ``transform`` to the ``value`` column."""
    return pairs.withColumn("value", transform(col("value")))


def reduce_by_key(
    pairs: DataFrame, **reducers: Callable[[Column], Column]
) -> DataFrame:
    """Aggregate values by key with named reducers, e.g. ``total=F.sum, size=F.count``."""
    value = col("value")
    return pairs.groupBy("key").agg(
        *(reducer(value).alias(name) for name, reducer in reducers.items())
    )


def count_occurrences(pairs: DataFrame) -> DataFrame:
    """Return each distinct pair with its ``pair_count`` and its key's ``key_count``."""
    counts = count_by(pairs, PAIR_COLUMNS, "pair_count")
    counts = counts if is_small(counts) else materialize(counts)
    return with_group_aggregates(counts, ["key"], key_count=F.sum("pair_count"))


def group_values_by_key(pairs: DataFrame) -> DataFrame:
    """Collect each key's non-null values into an ascending ``values`` array, keeping duplicates.

    If there are hot keys, duplicates are shuffled as counts and expanded only in the final array.
    Each array must fit in one row; use ``paginate_values`` for keys with too many values.
    """
    pairs = pairs.dropna(subset="value")
    if not find_hot_keys(pairs, "key"):
        return _collect_sorted_values(pairs, ["key"])
    return _expand_runs(count_by(pairs, PAIR_COLUMNS), ["key"])


def paginate_values(pairs: DataFrame, page_size: int) -> DataFrame:
    """Group values like ``group_values_by_key``, in pages of ``page_size`` numbered by ``page_no``.

    A hot key's values are numbered across multiple tasks, so it can have any number of them.
    """
    pairs = pairs.dropna(subset="value")
    if not find_hot_keys(pairs, "key"):
        row_index = row_number().over(Window.partitionBy("key").orderBy("value")) - 1
        paged = pairs.withColumn("page_no", integer_divide(row_index, page_size) + 1)
        return _collect_sorted_values(paged, ["key", "page_no"])

    runs = with_running_total(
        count_by(pairs, PAIR_COLUMNS), PAIR_COLUMNS, "count", "stop"
    )
    runs = runs.withColumn("start", col("stop") - col("count"))
    runs = with_group_aggregates(runs, ["key"], base=F.min("start"))
    key_relative_runs = runs.withColumns(
        {bound: col(bound) - col("base") for bound in ("start", "stop")}
    )
    page_runs = _split_runs(key_relative_runs, page_size).withColumns(
        {"page_no": col("part") + 1, "count": col("stop") - col("start")}
    )
    return _expand_runs(page_runs, ["key", "page_no"])


def _collect_sorted_values(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return pairs.groupBy(*group_cols).agg(
        sort_array(collect_list("value")).alias("values")
    )


def _expand_runs(runs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    sorted_runs = sort_array(collect_list(struct("value", "count")))
    expanded_runs = F.transform(
        sorted_runs, lambda run: array_repeat(run.value, run["count"].cast("int"))
    )
    return runs.groupBy(*group_cols).agg(flatten(expanded_runs).alias("values"))


def _split_runs(runs: DataFrame, chunk_size: Fraction | int) -> DataFrame:
    """Split each ``[start, stop)`` run at multiples of ``chunk_size``."""

    def get_chunk_index(position: Column) -> Column:
        return integer_divide(
            widen_integer(position) * chunk_size.denominator, chunk_size.numerator
        )

    def get_chunk_start(chunk: Column) -> Column:
        return integer_divide(
            widen_integer(chunk) * chunk_size.numerator + (chunk_size.denominator - 1),
            chunk_size.denominator,
        )

    start = col("start")
    stop = col("stop")
    chunk = col("part")
    chunks = sequence(get_chunk_index(start), get_chunk_index(stop - 1))
    return runs.withColumn("part", explode(chunks)).withColumns(
        {
            "start": greatest(start, get_chunk_start(chunk)),
            "stop": least(stop, get_chunk_start(chunk + 1)),
        }
    )


def sort_pairs(
    pairs: DataFrame, *, descending: bool = False, ranges: int = 5
) -> DataFrame:
    """Sort pairs globally by key and then value, adding ``sort_position`` and ``range_no``.

    Only distinct pairs are sorted; duplicates are expanded in the output tasks. Ranges are evenly
    sized even if one pair's duplicates span several. Each range maps to one output partition, or
    to several consecutive partitions if it is too large for one task.
    """
    if ranges < 1:
        raise ValueError("there must be at least one range")
    order_by = [desc(name) if descending else asc(name) for name in PAIR_COLUMNS]
    counts = MaterializedTable(count_by(pairs, PAIR_COLUMNS), pairs=sum_counts("count"))
    num_pairs = max(1, counts.figures["pairs"])
    tasks_per_range = math.ceil(
        num_pairs / ranges / limits.SORTED_PAIRS_PER_TASK.of(pairs)
    )
    num_tasks = ranges * tasks_per_range

    runs = with_running_total(counts.rows, order_by, "count", "stop")
    runs = runs.withColumn("start", col("stop") - col("count"))
    return (
        _split_runs(runs, max(1, Fraction(num_pairs, num_tasks)))
        .repartitionById(num_tasks, col("part").cast("int"))
        .sortWithinPartitions("start")
        .select(
            explode(sequence(col("start") + 1, "stop")).alias("sort_position"),
            *PAIR_COLUMNS,
            (integer_divide(col("part"), tasks_per_range) + 1)
            .cast("int")
            .alias("range_no"),
        )
    )


def last_value_by_key(pairs: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate by key, keeping the value with the highest ``order_col``."""
    return pairs.groupBy("key").agg(max_by("value", order_col).alias("value"))


def lookup(pairs: DataFrame, key: Any) -> DataFrame:
    """Return the rows for ``key`` without the key column. The filter is pushed down to the scan."""
    return pairs.filter(col("key") == lit(key)).drop("key")


def find_extremes(pairs: DataFrame, order_col: str) -> DataFrame:
    """Return one row with the first pair by ``order_col`` and the minimum and maximum pairs."""
    pair = struct(*PAIR_COLUMNS)
    aggregates = {
        "first": min_by(pair, order_col),
        "min": F.min(pair),
        "max": F.max(pair),
    }
    return pairs.agg(
        *(
            agg[field].alias(f"{name}_{field}")
            for name, agg in aggregates.items()
            for field in PAIR_COLUMNS
        )
    )


def join_pairs(left: DataFrame, right: DataFrame, *modes: str) -> DataFrame:
    """Join two DataFrames on ``key`` for each join type in ``modes``: ``inner``, ``left`` or ``right``.

    The output columns are ``join_type``, ``key``, ``left_value``, ``right_value`` and ``matched``.
    All join types are derived from a single join, so requesting several adds no extra shuffle.
    """
    in_left = col("in_left").isNotNull()
    in_right = col("in_right").isNotNull()
    mode_filters = {"inner": in_left & in_right, "left": in_left, "right": in_right}
    if not modes or not set(modes) <= set(mode_filters):
        raise ValueError(f"modes must be among {sorted(mode_filters)}, not {modes}")
    outer_modes = set(modes) - {"inner"}
    how = "full" if len(outer_modes) == 2 else next(iter(outer_modes), "inner")

    def with_presence_flag(df: DataFrame, side: str) -> DataFrame:
        return df.select(*PAIR_COLUMNS, lit(True)).toDF(
            "key", f"{side}_value", f"in_{side}"
        )

    joined = salted_join(
        with_presence_flag(left, "left"), with_presence_flag(right, "right"), "key", how
    )
    join_types = array(*(when(mode_filters[mode], mode) for mode in modes))
    return joined.select(
        explode(join_types).alias("join_type"),
        "key",
        "left_value",
        "right_value",
        mode_filters["inner"].alias("matched"),
    ).filter(col("join_type").isNotNull())


def format_pair(pairs: DataFrame) -> Column:
    """Format each pair as a Python tuple string, such as ``(17, 4)`` or ``('a', None)``."""

    def format_column(name: str) -> Column:
        text = col(name).cast("string")
        if dict(pairs.dtypes)[name] == "string":
            for char, escaped in (
                ("\\", "\\\\"),
                ("'", "\\'"),
                ("\n", "\\n"),
                ("\r", "\\r"),
            ):
                text = replace(text, lit(char), lit(escaped))
            text = concat(lit("'"), text, lit("'"))
        return coalesce(text, lit("None"))

    return concat(
        lit("("), format_column("key"), lit(", "), format_column("value"), lit(")")
    )
