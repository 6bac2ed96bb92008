"""Edge partitioning and message passing shared by the iterative graph algorithms."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode

from tallyloom import limits
from tallyloom.operators import skew
from tallyloom.operators.relational import union_by_name
from tallyloom.workspace import (
    LOOP_SETTINGS,
    MaterializedTable,
    choose_partition_count,
    clone_session,
)

MIN_EDGES_PER_TASK = 15_000


class PartitionedEdges:
    """Materialized edges, after an optional ``transform``, for repeated joins with vertex state.

    Edges are partitioned by source and cached once, with hub edges salted to avoid skew. Each
    iteration then shuffles only pre-aggregated messages, which end up co-partitioned for the next.
    Cached blocks lost with an executor are recomputed from the materialized table.
    """

    def __init__(
        self,
        edges: MaterializedTable,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        hubs: skew.HotKeys | None = None,
    ):
        self._caller = edges.rows.sparkSession
        max_edges = limits.EDGES_PER_TASK.of(edges.rows)
        num_partitions = choose_partition_count(
            self._caller, edges.count, MIN_EDGES_PER_TASK, max_edges
        )
        settings = LOOP_SETTINGS | {"spark.sql.shuffle.partitions": num_partitions}
        df = edges.read_by(clone_session(self._caller, settings)).rows
        df = transform(df) if transform else df
        self._hubs = skew.find_hot_keys(edges.rows, "src") if hubs is None else hubs
        self._keys = ["src"]
        if self._hubs:
            df = self._hubs.deal(df, "src")
            self._keys.append(skew.SLICE)
        self.rows = df.repartition(*self._keys).persist()

    def __enter__(self) -> PartitionedEdges:
        return self

    def __exit__(self, *_: object) -> None:
        self.rows.unpersist()

    def leaving(self, state: DataFrame) -> DataFrame:
        """Inner join each edge to its source vertex's ``state``, matching ``src`` to ``id``."""
        state = state.withColumnRenamed("id", "src")
        if self._hubs:
            state = self._hubs.copy(state, "src")
        return self.rows.join(state.hint("shuffle_hash"), self._keys)

    def store(self, state: DataFrame, **metrics: Column) -> MaterializedTable:
        """Materialize the vertex state to truncate its lineage."""
        return MaterializedTable(state, **metrics).read_by(self._caller)


def build_self_loops(edges: DataFrame) -> DataFrame:
    """Build a self-loop per vertex of loop-free edges, to carry state in ``propagate_minimum``."""
    vertices = edges.select(explode(array("src", "dst")).alias("src")).distinct()
    return vertices.selectExpr("src", "src AS dst")


def with_self_loops(edges: DataFrame) -> DataFrame:
    """Return the edges plus one self-loop per vertex."""
    return union_by_name([edges, build_self_loops(edges)])


def both_ways(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, flagged by ``forward``, plus one self-loop per vertex."""
    bidirectional = edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, forward)"
    )
    return union_by_name([bidirectional, build_self_loops(edges)])


def propagate_minimum(
    links: PartitionedEdges, state: DataFrame, hops: int, **messages: str
) -> MaterializedTable:
    """Propagate values for ``hops`` iterations, keeping the minimum seen at each vertex.

    ``state`` has ``id``, ``fresh`` and the value columns. ``messages`` maps each value column to
    the SQL expression sent along an edge. Only active (``fresh``) vertices send messages, so the
    values have converged when the result's ``fresh`` metric is 0.
    """
    min_exprs = {
        name: f"min(if(src = dst, {name}, {message}))"
        for name, message in messages.items()
    }
    unchanged_exprs = [
        f"{min_exprs[name]} <=> min(if(src = dst, {name}, NULL))" for name in messages
    ]
    aggregates = [F.expr(f"{expr} AS {name}") for name, expr in min_exprs.items()]
    aggregates.append(F.expr(f"NOT ({' AND '.join(unchanged_exprs)}) AS fresh"))
    should_send = F.expr("src = dst OR fresh")
    receiver = col("dst").alias("id")
    for _ in range(hops):
        state = (
            links.leaving(state).filter(should_send).groupBy(receiver).agg(*aggregates)
        )
    return links.store(state, fresh=count_if("fresh"))
