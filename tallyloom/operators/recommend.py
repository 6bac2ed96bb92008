"""A latent-factor recommender for explicit ratings, trained with alternating least squares (ALS).

Ratings are DataFrames with ``user``, ``item`` and ``rating`` columns; ids may use all 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyloom import limits
from tallyloom.functions.arithmetic import sum_counts, dot_product
from tallyloom.kernels.least_squares import (
    opposite_sums,
    solve_block,
    solve_lists,
    solve_ridge,
    count_normal_equation_terms,
)
from tallyloom.operators.best_matches import best_matches
from tallyloom.operators.relational import union_by_name
from tallyloom.operators.skew import SLICE, find_hot_keys, lookup_join
from tallyloom.workspace import (
    LOOP_SETTINGS,
    MaterializedTable,
    materialize,
    choose_partition_count,
    clone_session,
)

SIDES = ("user", "item")
FACTOR_SCHEMA = "side string, id bigint, rating_count bigint, factors array<float>"
VECTOR_SCHEMA = "id long, rating_count long, factors array<double>"
SOLUTION_SCHEMA = f"{VECTOR_SCHEMA}, blocks array<long>, sums array<double>"
PARTIAL_SUM_SCHEMA = "id long, rating_count long, sums array<double>"
MIN_RATINGS_PER_BLOCK = 40_000
# Capacity, in blocks, of a task that streams its ratings.
BLOCKS_PER_STREAM = 40
# Such a task emits partial sums for every id on the smaller side, so it needs this many ratings per id.
MIN_RATINGS_PER_PARTIAL_SUM = 32
# Number of iterations to run in one query plan before materializing the result.
ITERATIONS_PER_PLAN = 4


@dataclass(frozen=True)
class FactorModel:
    """User and item factor vectors of length ``rank``, in a DataFrame with ``FACTOR_SCHEMA``."""

    vectors: DataFrame
    rank: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Read a model whose ``vectors`` were stored as Parquet."""
        vectors = spark.read.schema(FACTOR_SCHEMA).parquet(path)
        rank_row = vectors.select(size("factors")).first()
        return cls(vectors, rank_row[0] if rank_row else 1)

    def _side(self, side: str, id_col: str, factors_col: str = "factors") -> DataFrame:
        side_vectors = self.vectors.filter(col("side") == side)
        return side_vectors.select("id", "factors").toDF(id_col, factors_col)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` for each ``user`` and ``item`` pair, dropping rows with unknown ids."""
        joined = pairs
        hot_keys = find_hot_keys(pairs, *SIDES)
        for side in SIDES:
            joined = lookup_join(
                joined, self._side(side, side, f"_{side}"), side, hot=hot_keys
            )
        prediction = dot_product(col("_user"), col("_item"), self.rank)
        return joined.select(*pairs.columns, prediction.alias("prediction"))

    def top_items(self, n: int, excluded: DataFrame | None = None) -> DataFrame:
        """Return each user's top ``n`` items with ``score`` and ``place``, omitting ``excluded`` pairs."""
        if excluded is not None:
            excluded = excluded.select(*SIDES).toDF("seeker", "target")
        users = self._side("user", "seeker")
        items = self._side("item", "target")
        return best_matches(users, items, n, excluded).toDF(
            "user", "place", "item", "score"
        )

    def top_users(self, n: int) -> DataFrame:
        """Return each item's top ``n`` users with ``score`` and ``place``."""
        items = self._side("item", "seeker")
        users = self._side("user", "target")
        return best_matches(items, users, n).toDF("item", "place", "user", "score")


@dataclass(frozen=True)
class Factorization:
    """An ALS estimator. The regularization ``penalty`` is scaled by each vector's rating count."""

    rank: int = 10
    penalty: float = 0.1
    iterations: int = 10
    seed: int = 42

    def fit(self, ratings: DataFrame) -> FactorModel:
        """Fit a factor vector for every user and item. ``ratings`` must not contain nulls.

        If the smaller side's normal equations fit in a few tasks, the larger side's vectors are
        never shuffled. Otherwise both sides are shuffled between blocks. Both strategies solve
        the same equations, so the model does not depend on which one is used.
        """
        if self.iterations < 1:
            raise ValueError("a factorisation needs at least one iteration")
        pairs = MaterializedTable(
            ratings.groupBy(*(col(side).cast("bigint") for side in SIDES))
            .agg(F.count("*"), F.sum("rating").cast("double"))
            .toDF(*SIDES, "count", "total"),
            **{side: approx_count_distinct(side) for side in SIDES},
        )
        large_side, small_side = sorted(SIDES, key=pairs.figures.get, reverse=True)
        num_sums = pairs.figures[small_side] * count_normal_equation_terms(self.rank)
        sums_per_task = limits.SUMS_PER_TASK.of(ratings)
        if 0 < num_sums <= limits.SUM_PARTS.of(ratings) * sums_per_task:
            vectors = self._fit_in_place(
                pairs, large_side, small_side, math.ceil(num_sums / sums_per_task)
            )
        else:
            vectors = self._fit_in_blocks(pairs)
        return FactorModel(vectors.read_by(ratings.sparkSession).rows, self.rank)

    def _fit_in_place(
        self,
        pairs: MaterializedTable,
        large_side: str,
        small_side: str,
        num_shards: int,
    ) -> MaterializedTable:
        """Fit by partitioning ratings on ``large_side`` and broadcasting the ``small_side`` vectors.

        Each task solves for its ids and immediately accumulates partial sums of the small side's
        normal equations. Only these sums are shuffled, and they don't grow with the task's ratings.
        ``num_shards`` tasks read the same ratings, each accumulating one shard of the equations.
        """
        spark = clone_session(pairs.rows.sparkSession, LOOP_SETTINGS)
        min_ratings = MIN_RATINGS_PER_PARTIAL_SUM * pairs.figures[small_side]
        max_ratings = max(
            BLOCKS_PER_STREAM * limits.RATINGS_PER_BLOCK.of(pairs.rows), 2 * min_ratings
        )
        num_partitions = choose_partition_count(
            spark, pairs.count, max(MIN_RATINGS_PER_BLOCK, min_ratings), max_ratings
        )
        # Pairs are distinct, so even a hot id's list is bounded by the number of small-side ids.
        grouped = (
            pairs.read_by(spark)
            .rows.repartition(num_partitions, large_side)
            .groupBy(large_side)
        )
        rating_lists = grouped.agg(
            collect_list(struct(small_side, "count", "total"))
        ).toDF("id", "ratings")
        rating_lists = materialize(rating_lists).coalesce(num_partitions)

        small_factors = pairs.rows.select(col(small_side).alias("id")).distinct()
        small_factors, broadcast = (
            small_factors.withColumn("factors", self._guess()),
            None,
        )
        for iteration in range(self.iterations):
            broadcast = _shared(small_factors, broadcast)
            needs_init = iteration == 0 and large_side == "user"
            input_df = (
                rating_lists.withColumn("factors", self._guess())
                if needs_init
                else rating_lists
            )
            sum_kernels = (
                self._given(opposite_sums, broadcast, shard, num_shards)
                for shard in range(num_shards)
            )
            partial_sums = union_by_name(
                [
                    input_df.mapInArrow(kernel, PARTIAL_SUM_SCHEMA)
                    for kernel in sum_kernels
                ]
            )
            small_factors = self._solved(partial_sums.repartition(num_partitions, "id"))
        if large_side == "user":
            small_factors = materialize(small_factors)
            broadcast = _shared(small_factors, broadcast)
        large_factors = rating_lists.mapInArrow(
            self._given(solve_lists, broadcast), VECTOR_SCHEMA
        )
        vectors = MaterializedTable(
            _to_factor_rows(large_factors, large_side).union(
                _to_factor_rows(small_factors, small_side)
            )
        )
        broadcast.destroy()
        return vectors

    def _given(
        self, kernel: Callable, fixed_factors: Broadcast, *kernel_args: int
    ) -> Callable:
        penalty = self.penalty
        return lambda batches: kernel(
            batches, fixed_factors.value, penalty, *kernel_args
        )

    def _fit_in_blocks(self, pairs: MaterializedTable) -> MaterializedTable:
        """Fit on user and item rating blocks, shuffling each vector to the blocks that need it.

        A hot id's ratings are salted across blocks. The partial sums of its normal equations are
        then aggregated and solved once.
        """
        spark = pairs.rows.sparkSession
        max_ratings = limits.RATINGS_PER_BLOCK.of(pairs.rows)
        num_blocks = choose_partition_count(
            spark, pairs.count, MIN_RATINGS_PER_BLOCK, max_ratings
        )
        hot_keys = find_hot_keys(pairs.rows, *SIDES)
        ratings = pairs.read_by(clone_session(spark, LOOP_SETTINGS)).rows
        for side in SIDES:
            block_id = pmod(xxhash64(side, SLICE), lit(num_blocks)).cast("int")
            ratings = hot_keys.deal(ratings, side, f"{side}_slices").withColumn(
                f"{side}_block", block_id
            )
        ratings = materialize(ratings) if hot_keys else ratings
        user_blocks, item_blocks = (
            _build_rating_blocks(ratings, *sides, num_blocks)
            for sides in (SIDES, SIDES[::-1])
        )

        user_factors = self._first_guess(item_blocks)
        checkpoint = None
        for remaining_iterations in reversed(range(self.iterations)):
            item_factors = self._half_step(
                item_blocks, user_factors, num_blocks, bool(hot_keys)
            )
            if remaining_iterations % ITERATIONS_PER_PLAN == 0:
                previous_checkpoint = checkpoint
                checkpoint = MaterializedTable(item_factors)
                item_factors = checkpoint.rows
                if previous_checkpoint:
                    previous_checkpoint.discard()
            user_factors = self._half_step(
                user_blocks, item_factors, num_blocks, bool(hot_keys)
            )
        vectors = MaterializedTable(
            _to_factor_rows(user_factors, "user").union(
                _to_factor_rows(item_factors, "item")
            )
        )
        user_blocks.unpersist()
        item_blocks.unpersist()
        return vectors

    def _guess(self) -> Column:
        """Build a deterministic initial vector of roughly unit norm from the seed and ``id``."""
        components = [
            xxhash64(lit(self.seed), lit(dim), "id") / 2.0**63 * (3 / self.rank) ** 0.5
            for dim in range(self.rank)
        ]
        return array(components)

    def _first_guess(self, item_blocks: DataFrame) -> DataFrame:
        """Initialize each user's ``factors`` for the item ``blocks`` that need them."""
        block_users = item_blocks.select("block", "other").distinct()
        routing_table = block_users.selectExpr("other AS id", "array(block) AS blocks")
        return routing_table.withColumn("factors", self._guess())

    def _half_step(
        self,
        rating_blocks: DataFrame,
        fixed_factors: DataFrame,
        num_blocks: int,
        has_hot_keys: bool,
    ) -> DataFrame:
        """Solve for one side's ``factors`` and list the opposite side's ``blocks`` that need them."""
        penalty = self.penalty
        replicated_factors = fixed_factors.selectExpr(
            "explode(CAST(blocks AS array<int>)) AS target", "id", "factors"
        )
        factors_by_block = replicated_factors.repartitionById(
            num_blocks, col("target")
        ).groupBy("target")
        cogrouped = rating_blocks.groupBy("block").cogroup(factors_by_block)
        solutions = cogrouped.applyInArrow(
            lambda ratings, factors: solve_block(ratings, factors, penalty),
            SOLUTION_SCHEMA,
        )
        if not has_hot_keys:
            return solutions.drop("sums")

        solutions = materialize(solutions)
        all_blocks = expr(f"sequence(0L, {num_blocks - 1})")
        hot_key_factors = self._solved(solutions.filter("sums IS NOT NULL")).withColumn(
            "blocks", all_blocks
        )
        return solutions.filter("sums IS NULL").drop("sums").union(hot_key_factors)

    def _solved(self, partial_sums: DataFrame) -> DataFrame:
        """Sum and solve each id's normal equations, mapping ``PARTIAL_SUM_SCHEMA`` to ``VECTOR_SCHEMA``."""
        sums_sql = ", ".join(
            f"sum(sums[{index}])"
            for index in range(count_normal_equation_terms(self.rank))
        )
        solve_udf = arrow_udf(solve_ridge, "array<double>")
        rating_count = F.sum("rating_count")
        factors = solve_udf(expr(f"array({sums_sql})"), self.penalty * rating_count)
        return partial_sums.groupBy("id").agg(
            rating_count.alias("rating_count"), factors.alias("factors")
        )


def _shared(vectors: DataFrame, previous_broadcast: Broadcast | None) -> Broadcast:
    """Broadcast the vectors sorted by id, and destroy the broadcast they were computed from."""
    table = vectors.select("id", "factors").toArrow().sort_by("id")
    if previous_broadcast:
        previous_broadcast.destroy()
    return vectors.sparkSession.sparkContext.broadcast(table)


def _build_rating_blocks(
    ratings: DataFrame, side: str, other_side: str, num_blocks: int
) -> DataFrame:
    """Partition ratings into one side's blocks and cache them. Blocks lost from the cache are reread."""
    return (
        ratings.selectExpr(
            f"{side}_block AS block",
            f"{side} AS id",
            f"{side}_slices > 1 AS is_split",
            f"{other_side} AS other",
            f"{other_side}_block AS other_block",
            "count",
            "total",
        )
        .repartitionById(num_blocks, col("block"))
        .sortWithinPartitions("block")
        .persist()
    )


def _to_factor_rows(vectors: DataFrame, side: str) -> DataFrame:
    factors = col("factors").cast("array<float>")
    return vectors.select(lit(side).alias("side"), "id", "rating_count", factors)


def evaluate_item_mean_baseline(ratings: DataFrame, is_train: Column) -> DataFrame:
    """Evaluate a baseline that predicts each test rating as its item's mean training rating.

    The output matches ``compute_regression_metrics``. ``is_train`` selects the training rows, and
    ratings must be integers. Per-item squared errors are derived from exact sums, so the ratings
    are scanned once with no join, and large rating values cause no loss of precision.
    """
    decimal_rating = col("rating").cast("decimal(19, 0)")
    train_rating, test_rating = (
        when(col("trains") == flag, decimal_rating) for flag in (True, False)
    )
    item_stats = (
        ratings.withColumn("trains", is_train)
        .groupBy("item")
        .agg(
            F.count(train_rating),
            F.sum(train_rating),
            F.count(test_rating),
            F.sum(test_rating),
            F.sum(test_rating * decimal_rating),
        )
        .toDF("item", "taught", "taught_total", "tested", "total", "squares")
    )
    train_count = col("taught")
    train_sum = col("taught_total")
    test_count, test_sum, test_sum_squares = (
        when(expr("taught > 0 AND tested > 0"), col(name))
        for name in item_stats.columns[3:]
    )

    def sum_squared_deviations(
        count: Column, total: Column, sum_squares: Column
    ) -> Column:
        return (count * sum_squares - total * total).cast("double") / count

    bias = (
        (test_sum * train_count - train_sum * test_count).cast("double")
        / test_count
        / train_count
    )
    ss_residual = F.sum(
        sum_squared_deviations(test_count, test_sum, test_sum_squares)
        + test_count * bias**2
    )
    ss_total = sum_squared_deviations(
        F.sum(test_count), F.sum(test_sum), F.sum(test_sum_squares)
    )
    return item_stats.agg(
        sum_counts(test_count).alias("scored_rows"),
        (sum_counts("tested") - sum_counts(test_count)).alias("dropped_rows"),
        (ss_residual / F.sum(test_count)).alias("mse"),
        sqrt(ss_residual / F.sum(test_count)).alias("rmse"),
        (1 - try_divide(ss_residual, ss_total)).alias("r2"),
    )
