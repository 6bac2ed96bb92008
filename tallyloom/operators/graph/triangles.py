"""Triangle counting for graphs with high-degree vertices (hubs).

A self-join on edges would produce every pair of a hub's neighbours. Instead, vertices are ranked by
degree and each adjacency list holds only higher-ranked neighbours. With m edges, each list has at
most sqrt(2m) entries, and hubs have the shortest. Each triangle is found exactly once, by
intersecting two lists on the edge opposite its highest-ranked vertex (Schank and Wagner, 2005).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    posexplode,
    struct,
    when,
)

from tallyloom.operators.graph.model import ENDPOINT_COLUMNS, Graph, join_endpoints
from tallyloom.operators.relational import count_by
from tallyloom.operators.skew import find_hot_keys
from tallyloom.workspace import MaterializedTable, materialize


def cycle_counts(graph: Graph) -> DataFrame:
    """Count the directed 3-cycles of distinct vertices through each vertex, as ``cycle_count``.

    Parallel edges are deduplicated, but the two directions around a triangle count separately.
    """
    edges = _with_higher_neighbours(_materialize_pair_counts(graph))
    cycles = edges.select(
        *ENDPOINT_COLUMNS, explode(array_intersect("dst_out", "src_in")).alias("top")
    )
    cycle_vertices = cycles.select(explode(array(*cycles.columns)), lit(1))
    all_vertices = graph.vertices.select("id", lit(0).alias("cycles"))
    return (
        all_vertices.union(cycle_vertices)
        .groupBy("id")
        .agg(F.sum("cycles").alias("cycle_count"))
    )


def detour_counts(graph: Graph) -> DataFrame:
    """Return ``edge_count`` and ``via_count`` for each adjacent pair of distinct vertices.

    ``via_count`` is the number of other vertices with an edge from ``src`` and an edge to ``dst``.
    """
    pair_counts = _materialize_pair_counts(graph)
    src = col("src")
    dst = col("dst")
    top_vertex = col("top")
    role = col("role")
    # A triangle's highest-ranked vertex is the middle (role 0), end (1) or start (2) of the two-hop path.
    top_vertices_by_role = array(
        array_intersect("src_out", "dst_in"),
        array_intersect("src_out", "dst_out"),
        array_intersect("src_in", "dst_in"),
    )
    start = when(role == 2, top_vertex).otherwise(src)
    end = when(role == 1, top_vertex).otherwise(dst)
    two_hop_pairs = (
        _with_higher_neighbours(pair_counts)
        .select(
            *ENDPOINT_COLUMNS, posexplode(top_vertices_by_role).alias("role", "tops")
        )
        .select(*ENDPOINT_COLUMNS, "role", explode("tops").alias("top"))
        .select(start, end, lit(0))
    )
    return (
        pair_counts.rows.union(two_hop_pairs)
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(
            F.sum("edge_count").alias("edge_count"),
            count_if(col("edge_count") == 0).alias("via_count"),
        )
    )


def _materialize_pair_counts(graph: Graph) -> MaterializedTable:
    return MaterializedTable(
        graph.without_loose_edges().keep_edges("src != dst").pair_counts()
    )


def _with_higher_neighbours(pair_counts: MaterializedTable) -> DataFrame:
    """Return distinct edges with each endpoint's higher-ranked successors (``*_out``) and predecessors (``*_in``)."""
    edges = pair_counts.rows.select(*ENDPOINT_COLUMNS)
    hot_keys = find_hot_keys(pair_counts.rows, *ENDPOINT_COLUMNS)
    endpoints = edges.select(explode(array(*ENDPOINT_COLUMNS)).alias("id"))
    degrees = materialize(count_by(endpoints, ["id"], "degree"))

    def build_rank_key(endpoint: str) -> Column:
        return struct(
            col(f"{endpoint}_degree").alias("degree"), col(endpoint).alias("id")
        )

    dst_ranks_higher = build_rank_key("src") < build_rank_key("dst")
    adjacency_lists = (
        join_endpoints(edges, degrees, hot_keys)
        .groupBy(when(dst_ranks_higher, col("src")).otherwise(col("dst")).alias("id"))
        .agg(
            collect_list(when(dst_ranks_higher, col("dst"))).alias("out"),
            collect_list(when(~dst_ranks_higher, col("src"))).alias("in"),
        )
    )
    return join_endpoints(edges, materialize(adjacency_lists), hot_keys)
