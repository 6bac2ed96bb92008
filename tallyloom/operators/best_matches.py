"""Exact top-k maximum inner product search without a cross join.

Targets are sharded by descending L2 norm. The first shard, which is bounded in size and holds the
most likely matches, is broadcast to all queries. A dot product can't exceed the product of the two
norms, so each query then probes only the shards that could still improve its top k
(Teflioudi, Gemulla and Mykytiuk, 2015). Tasks emit only the top k targets of each probe.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    get,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from tallyloom import limits
from tallyloom.functions.arithmetic import array_literal, integer_divide
from tallyloom.kernels.scoring import Shard
from tallyloom.operators.ranking import top_n_per_group, with_row_number
from tallyloom.operators.skew import lookup_join
from tallyloom.workspace import MaterializedTable, materialize, shuffle_partitions

SEEKERS_PER_PARTY = 20_000
# Query groups grow beyond the size above once there are this many groups per core.
QUERY_GROUPS_PER_CORE = 4
MATCH_SCHEMA = "seeker bigint, place int, target bigint, score double"


def best_matches(
    queries: DataFrame, targets: DataFrame, k: int, excluded: DataFrame | None = None
) -> DataFrame:
    """Return the top ``k`` targets by dot product for each query, with schema ``MATCH_SCHEMA``.

    Both inputs have ``factors`` and a 64-bit id, named ``seeker`` for queries and ``target`` for
    targets. ``excluded`` lists pairs of those ids that must not match.
    """
    shard_size = limits.TARGETS_PER_SHARD.of(targets)
    first_shard = targets.limit(shard_size + 1).toArrow()
    if len(first_shard) <= shard_size:
        exclusions = _exclusion_lists(excluded, targets.withColumn("shard", lit(0)))
        return _match_first_shard(queries, first_shard, exclusions, k)

    with_norms = targets.withColumn("length", _l2_norm())
    ranked = with_row_number(with_norms, [desc("length"), "target"], "rank")
    sharded = ranked.withColumn(
        "shard", integer_divide(col("rank") - 1, shard_size).cast("int")
    )
    exclusions = _exclusion_lists(excluded, sharded)
    first_shard = sharded.filter("shard = 0").toArrow()
    initial = materialize(_match_first_shard(queries, first_shard, exclusions, k))
    thresholds = initial.filter(col("place") == k).select(
        "seeker", col("score").alias("floor")
    )
    probes = _select_candidate_shards(queries, thresholds, sharded)
    matches = initial.union(
        _match_candidate_shards(probes, sharded, exclusions, k)
    ).drop("place")
    return top_n_per_group(matches, "seeker", [desc("score"), "target"], k)


def _l2_norm() -> Column:
    return sqrt(aggregate("factors", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))


def _exclusion_lists(
    excluded: DataFrame | None, sharded: DataFrame
) -> DataFrame | None:
    """Group ``excluded`` targets by query and shard, so each list is bounded by the shard size."""
    if excluded is None:
        return None
    with_shard = lookup_join(
        excluded.dropna(), sharded.select("target", "shard"), "target"
    )
    return with_shard.groupBy("seeker", "shard").agg(
        collect_set("target").alias("excluded")
    )


def _with_exclusions(probes: DataFrame, exclusions: DataFrame | None) -> DataFrame:
    if exclusions is None:
        return probes.withColumn("excluded", lit(None).cast("array<bigint>"))
    return probes.join(exclusions, ["seeker", "shard"], "left")


def _match_first_shard(
    queries: DataFrame, first_shard: pa.Table, exclusions: DataFrame | None, k: int
) -> DataFrame:
    if not len(first_shard):
        return queries.sparkSession.createDataFrame([], MATCH_SCHEMA)
    broadcast_shard = queries.sparkSession.sparkContext.broadcast(first_shard)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(broadcast_shard.value)
        for batch in filter(len, batches):
            yield from shard.best(batch, k).to_batches()

    probes = queries.withColumns({"shard": lit(0), "floor": lit(-math.inf)})
    return _with_exclusions(probes, exclusions).mapInArrow(
        match_partition, MATCH_SCHEMA
    )


def _select_candidate_shards(
    queries: DataFrame, thresholds: DataFrame, sharded: DataFrame
) -> DataFrame:
    """Pair each query with every remaining ``shard`` whose score bound exceeds its ``floor``.

    These always form a prefix of the shards, so only one row per query is materialized, holding
    the index of its last candidate shard.
    """
    shard_norms = sorted(sharded.groupBy("shard").agg(F.max("length")).collect())
    max_norms = array_literal([norm for _, norm in shard_norms], "array<double>")
    strides = lit([2**bit for bit in reversed(range(len(shard_norms).bit_length()))])

    def bisect_step(last_shard: Column, stride: Column) -> Column:
        can_improve = col("length") * get(max_norms, last_shard + stride) > col("floor")
        return when(can_improve, last_shard + stride).otherwise(last_shard)

    active_queries = materialize(
        queries.join(thresholds, "seeker", "left")
        .withColumns({"floor": coalesce("floor", lit(-math.inf)), "length": _l2_norm()})
        .withColumn("last", aggregate(strides, lit(0), bisect_step))
        .filter("last > 0")
    )
    shard = explode(sequence(lit(1), "last"))
    return active_queries.withColumn("shard", shard).drop("length", "last")


def _match_candidate_shards(
    probes: DataFrame, sharded: DataFrame, exclusions: DataFrame | None, k: int
) -> DataFrame:
    """Split each shard's queries into bounded groups and score each against a shard replica.

    As queries increase, groups grow instead of adding replicas, until they reach the shard size.
    """
    probe_counts = MaterializedTable(
        probes.groupBy("shard").count(), visits=F.sum("count")
    )
    desired_groups = (
        QUERY_GROUPS_PER_CORE * probes.sparkSession.sparkContext.defaultParallelism
    )
    group_size = min(
        (probe_counts.figures["visits"] or 0) // desired_groups,
        limits.TARGETS_PER_SHARD.of(probes),
    )
    num_groups = ceil(col("count") / max(SEEKERS_PER_PARTY, group_size))
    group_counts = probe_counts.rows.select("shard", num_groups.alias("parties"))
    queries = lookup_join(
        _with_exclusions(probes, exclusions), group_counts, "shard"
    ).withColumn("party", pmod(xxhash64("seeker"), "parties"))
    replicas = sharded.join(group_counts, "shard").selectExpr(
        "shard AS copy_of",
        "explode(sequence(0, parties - 1)) AS copy_for",
        "target",
        "factors",
    )

    def match_group(query_group: pa.Table, shard: pa.Table) -> pa.Table:
        return Shard(shard).best(query_group, k)

    # This stage is compute-heavy on little data, so partitions must not be coalesced by size.
    num_partitions = shuffle_partitions(probes.sparkSession)
    left, right = (
        df.repartition(num_partitions, *keys).groupBy(*keys)
        for df, keys in (
            (queries, ["shard", "party"]),
            (replicas, ["copy_of", "copy_for"]),
        )
    )
    return left.cogroup(right).applyInArrow(match_group, MATCH_SCHEMA)
