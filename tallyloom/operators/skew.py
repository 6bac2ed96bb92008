"""Joins and group aggregates that keep tasks balanced when keys are skewed.

Hot keys are detected by sampling. The sample only affects how work is distributed: results are
the same whichever keys it selects.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyloom import limits
from tallyloom.workspace import (
    MaterializedTable,
    is_small,
    shuffle_partitions,
    repartition_small_input,
)

SLICE, SLICES = "_slice", "_slices"
# A hot key accounts for over a millionth of its table, which bounds the size of the broadcast.
MAX_HOT_KEYS = 1_000_000
SAMPLED_ROWS_PER_SLICE = 50


@dataclass(frozen=True)
class HotKeys:
    """A table of each hot ``key`` and its number of salt buckets (``slices``)."""

    table: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.table is not None

    def deal(self, rows: DataFrame, key: str, count_as: str | None = None) -> DataFrame:
        """Add the salt column ``SLICE``: uniformly distributed for hot keys, and 0 otherwise.

        The salt is a hash of the row and its input partition, never random or order-dependent, so
        a retried task assigns the same salts and duplicate rows are still spread across buckets.
        """
        hashable_columns = [
            f"`{name}`" for name, dtype in rows.dtypes if "map<" not in dtype
        ]
        bucket = pmod(xxhash64(spark_partition_id(), *hashable_columns), SLICES).cast(
            "int"
        )
        salt = when(col(SLICES) > 1, bucket).otherwise(0)
        salted = self._with_slice_counts(rows, key).withColumn(SLICE, salt)
        return (
            salted.withColumnRenamed(SLICES, count_as)
            if count_as
            else salted.drop(SLICES)
        )

    def copy(self, rows: DataFrame, key: str, count_as: str | None = None) -> DataFrame:
        """Replicate each row for every salt of its key, except null keys, which can't match."""
        num_replicas = when(isnotnull(key), col(SLICES)).otherwise(1)
        with_counts = self._with_slice_counts(rows, key)
        replicated = with_counts.withColumn(
            SLICE, explode(sequence(lit(0), num_replicas - 1))
        )
        return (
            replicated.withColumn(count_as, num_replicas) if count_as else replicated
        ).drop(SLICES)

    def _with_slice_counts(self, rows: DataFrame, key: str) -> DataFrame:
        if self.table is None:
            return rows.withColumn(SLICES, lit(1))
        hot = broadcast(self.table.select("key", "slices").toDF("_hot_key", SLICES))
        joined = rows.join(hot, col(key).eqNullSafe(col("_hot_key")), "left")
        return joined.withColumn(SLICES, coalesce(SLICES, lit(1))).drop("_hot_key")


def find_hot_keys(rows: DataFrame, *columns: str) -> HotKeys:
    """Find the values of ``columns`` that have more rows than a single task should process."""
    keys = rows.select(*columns)
    if is_small(keys):
        return HotKeys()
    values = keys.select(explode(array(*columns)).alias("key"))
    return HotKeys(_estimate_frequent_rows(values, limits.ROWS_PER_SLICE.of(rows)))


def _estimate_frequent_rows(rows: DataFrame, rows_per_slice: int) -> DataFrame | None:
    """Find rows estimated to occur over ``rows_per_slice`` times, with ``count`` and ``slices``."""
    fraction = min(1.0, SAMPLED_ROWS_PER_SLICE / rows_per_slice)
    count = col("count")
    sample_threshold = rows_per_slice * fraction
    sample_counts = rows.sample(fraction, seed=0).groupBy(*rows.columns).count()
    frequent = MaterializedTable(
        sample_counts.filter(count > sample_threshold), total=F.sum(count)
    )
    if not frequent.count:
        frequent.discard()
        return None
    # Salt buckets are hash-partitioned, so several small ones balance better than one full one.
    num_partitions = lit(shuffle_partitions(rows.sparkSession))
    num_buckets = 4 * least(ceil(count / sample_threshold), num_partitions)
    heavy_hitters = frequent.rows.filter(
        count > frequent.figures["total"] / MAX_HOT_KEYS
    )
    return heavy_hitters.withColumn("slices", num_buckets.cast("int"))


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup ``table`` with few rows per ``key``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Pass ``hot`` if the hot keys
    of ``rows`` are already known. Otherwise, ``table`` is broadcast if its measured size is small.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup can't be a {how!r} join")
    if hot is None and is_small(table):
        return rows.join(broadcast(table), key, how)
    hot = find_hot_keys(rows, key) if hot is None else hot
    if not hot:
        return rows.join(table, key, how)
    return hot.deal(rows, key).join(hot.copy(table, key), [key, SLICE], how).drop(SLICE)


def salted_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or outer equi-join where either side may have duplicate or hot keys.

    A small side is broadcast. Otherwise, for each hot key the side with more rows is salted and
    the other is replicated to every salt bucket. Many-to-many matches multiply rows, so buckets
    are kept small and even the smallest input is repartitioned across all cores.
    """
    if how in ("inner", "left") and is_small(right):
        return repartition_small_input(left, fewest_bytes=1).join(
            broadcast(right), key, how
        )
    if how in ("inner", "right") and is_small(left):
        return broadcast(left).join(
            repartition_small_input(right, fewest_bytes=1), key, how
        )
    return salted_shuffle_join(left, right, key, how)


def salted_shuffle_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a ``salted_join`` without checking for a small side to broadcast."""
    keys = left.select(key, lit(True)).union(right.select(key, lit(False)))
    frequent = _estimate_frequent_rows(
        keys.toDF("key", "is_left"), limits.JOIN_ROWS_PER_SLICE.of(left)
    )
    if frequent is None:
        return left.join(right, key, how)

    side_rank = row_number().over(
        Window.partitionBy("key").orderBy(desc("count"), "is_left")
    )
    keys_to_salt = frequent.withColumn("place", side_rank).filter(
        "place = 1 OR key IS NULL"
    )

    def add_salt(df: DataFrame, is_left: bool, replica_count_col: str) -> DataFrame:
        own_hot, other_hot = (
            HotKeys(keys_to_salt.filter(keys_to_salt.is_left == side))
            for side in (is_left, not is_left)
        )
        return (
            other_hot.copy(
                own_hot.deal(df, key).withColumnRenamed(SLICE, "_dealt"),
                key,
                replica_count_col,
            )
            .withColumn(SLICE, col(SLICE) + col("_dealt"))
            .drop("_dealt")
            # An explicit partition count stops AQE from coalescing small buckets with large output.
            .repartition(shuffle_partitions(df.sparkSession), key, SLICE)
        )

    joined = add_salt(left, True, "_left").join(
        add_salt(right, False, "_right"), [key, SLICE], how
    )
    # A replicated row has a match in some bucket, so drop its unmatched replicas from outer joins.
    return joined.filter("_left = 1 OR _right = 1").drop(SLICE, "_left", "_right")


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    small_groups: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Add group-level aggregates to each row. Null keys are grouped like any other value.

    Uses a single window if ``small_groups`` is set or no hot group is found. Otherwise a group
    may be too large for one task, so the values are computed by partial aggregation and added
    back with a salted join.
    """
    # Structs compare equal even when their fields are null.
    keyed = rows.withColumns({"_group": struct(*keys), "_hash": xxhash64(*keys)})
    hot = HotKeys() if small_groups else find_hot_keys(keyed, "_hash")
    if not hot:
        window = Window.partitionBy(*keys)
        return rows.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )

    aggregated = keyed.groupBy("_group", "_hash").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    joined = hot.deal(keyed, "_hash").join(
        hot.copy(aggregated, "_hash"), ["_hash", SLICE, "_group"]
    )
    return joined.drop("_hash", SLICE, "_group")


def with_key_aggregates(rows: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add fixed-width aggregates per ``key`` to each row, for data where most keys are rare.

    Aggregating and joining back would shuffle nearly every row twice. Instead, rows with rare keys
    are shuffled once, for a window. Rows with hot keys are not shuffled: their values are computed
    by partial aggregation and broadcast. Null keys are grouped like any other value.
    """
    window_exprs = {
        name: expr.over(Window.partitionBy(key)) for name, expr in aggregates.items()
    }
    frequent = _estimate_frequent_rows(
        rows.select(key), limits.ROWS_PER_RARE_KEY.of(rows)
    )
    if frequent is None:
        return rows.withColumns(window_exprs)

    hot = broadcast(frequent.select(col(key).alias("_hot_key")))
    is_hot = col(key).eqNullSafe(col("_hot_key"))
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    hot_aggregates = MaterializedTable(
        rows.join(hot, is_hot).groupBy("_hot_key").agg(*agg_exprs)
    ).rows
    rare_rows = rows.join(hot, is_hot, "left_anti").withColumns(window_exprs)
    return rare_rows.unionByName(
        rows.join(broadcast(hot_aggregates), is_hot).drop("_hot_key")
    )
