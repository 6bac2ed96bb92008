"""Breadth-first search (BFS) for unbounded hop distances and shortest paths."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, get, lit, size, struct, when

from tallyloom import limits
from tallyloom.kernels.small_graphs import compute_frontier_distances
from tallyloom.operators.graph.links import (
    PartitionedEdges,
    propagate_minimum,
    with_self_loops,
)
from tallyloom.operators.graph.model import ENDPOINT_COLUMNS, Graph
from tallyloom.operators.relational import union_by_name
from tallyloom.operators.skew import lookup_join, salted_join
from tallyloom.workspace import MaterializedTable

# Number of hops to run in one query plan before materializing the result.
HOPS_PER_STEP = 8


def hop_distances(graph: Graph, source_id: Any) -> DataFrame:
    """Return each vertex's minimum directed ``hops`` from ``source_id``, or null if unreachable.

    Edges into visited vertices are pruned every few levels, so later iterations scan less data.
    Once few enough edges remain, the search finishes in a single task.
    """
    edges = MaterializedTable(
        graph.without_loose_edges()
        .edges.where("src != dst")
        .select(*ENDPOINT_COLUMNS)
        .distinct()
    )
    is_source = col("id") == lit(source_id)
    sources = edges.rows.selectExpr("src AS id", "0 AS value", "true AS fresh")
    frontier = sources.where(is_source).distinct()
    distance_dfs: list[DataFrame] = []
    while True:
        with PartitionedEdges(edges, with_self_loops) as partitioned_edges:
            state = propagate_minimum(
                partitioned_edges, frontier, HOPS_PER_STEP, value="value + 1"
            )
        depth = len(distance_dfs) * HOPS_PER_STEP
        distance_dfs.append(state.rows.where(col("value") > depth).drop("fresh"))
        if not state.figures["fresh"]:
            break
        frontier = state.rows.where("fresh")
        visited = state.rows.selectExpr("id AS dst")
        previous_edges = edges
        edges = MaterializedTable(lookup_join(edges.rows, visited, "dst", "left_anti"))
        previous_edges.discard()
        if edges.count <= limits.PIECE_EDGES.of(edges.rows):
            distance_dfs.append(
                _search_in_single_task(edges.rows, frontier, depth + HOPS_PER_STEP)
            )
            break

    distances = graph.vertices.select("id").join(
        union_by_name(distance_dfs), "id", "left"
    )
    return distances.select(
        "id", when(is_source, 0).otherwise(col("value")).alias("hops")
    )


def _search_in_single_task(
    edges: DataFrame, frontier: DataFrame, depth: int
) -> DataFrame:
    """Finish the BFS in one task with no depth limit. The caller must check that the edges fit."""

    def compute_distances(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        frontier_ids = edges_pdf.dropna(subset="fresh")["src"]
        distances = compute_frontier_distances(
            zip(edges_pdf["src"], edges_pdf["dst"], strict=True), frontier_ids
        )
        return pd.DataFrame(
            [(vertex, depth + hops) for vertex, hops in distances.items()]
        )

    flagged_edges = edges.join(frontier.selectExpr("id AS src", "fresh"), "src", "left")
    return flagged_edges.groupBy().applyInPandas(
        compute_distances, frontier.drop("fresh").schema
    )


def shortest_paths(graph: Graph, source_id: Any, max_hops: int) -> DataFrame:
    """Return all shortest paths from ``source_id`` to every other vertex within ``max_hops``.

    The output columns are ``from_id``, ``to_id``, ``hops`` and ``path``, an array of structs with
    all edge columns. Parallel edges produce separate paths.
    """
    paths_by_length: list[DataFrame] = []
    for level in _iter_bfs_levels(graph, col("id") == lit(source_id), max_hops):
        one_hop_paths = _edges_to_paths(level)
        paths_by_length.append(
            _concat_paths(paths_by_length[-1], one_hop_paths)
            if paths_by_length
            else one_hop_paths
        )
    return _with_hops(union_by_name(paths_by_length))


def nearest_paths(
    graph: Graph,
    source_filter: Column | str,
    target_filter: Column | str,
    max_hops: int,
) -> DataFrame:
    """Return all paths of the minimum length from any source vertex to any target vertex.

    The result is empty if that length exceeds ``max_hops``. The length is 0 if a vertex matches
    both filters. The output has the ``shortest_paths`` columns plus ``vertices``, an array of the
    full vertex structs along the path. The search itself moves only vertex ids, and paths are
    reconstructed backwards from the targets reached, so dead-end paths are never built.
    """
    targets = graph.vertices.where(target_filter)
    empty_path = array().cast(_edges_to_paths(graph.edges).schema["path"].dataType)
    paths = (
        targets.where(source_filter)
        .select("id", "id", empty_path)
        .toDF("from_id", "to_id", "path")
    )
    if not paths.isEmpty():
        return _with_vertices(_with_hops(paths), graph, 0)

    target_ids = targets.selectExpr("id AS dst")
    levels = []
    for level in _iter_bfs_levels(graph, source_filter, max_hops):
        target_edges = lookup_join(
            level, target_ids, "dst", "left_semi", graph.hubs
        ).select(*level.columns)
        if not target_edges.isEmpty():
            paths = _edges_to_paths(target_edges)
            for previous_level in reversed(levels):
                paths = _concat_paths(_edges_to_paths(previous_level), paths)
            break
        levels.append(level)
    return _with_vertices(_with_hops(paths), graph, len(levels) + 1)


def _with_vertices(paths: DataFrame, graph: Graph, num_hops: int) -> DataFrame:
    """Add the ``vertices`` array to each path. All paths must have ``num_hops`` edges."""
    vertex_ids = [col("from_id"), *(get("path", hop)["dst"] for hop in range(num_hops))]
    vertex_cols = [f"_vertex_{index}" for index in range(len(vertex_ids))]
    joined = paths
    for name, vertex_id in zip(vertex_cols, vertex_ids, strict=True):
        vertex_structs = graph.vertices.select(
            col("id").alias("_id"), struct("*").alias(name)
        )
        joined = lookup_join(
            joined.withColumn("_id", vertex_id), vertex_structs, "_id", hot=graph.hubs
        )
    return joined.select(*paths.columns, array(*vertex_cols).alias("vertices"))


def _iter_bfs_levels(
    graph: Graph, source_filter: Column | str, max_hops: int
) -> Iterator[DataFrame]:
    """Yield the edges from the frontier to unvisited vertices at each BFS level."""
    if max_hops < 1:
        raise ValueError("a search needs at least one hop")
    graph = graph.without_loose_edges()
    frontier = visited = graph.vertices.where(source_filter).select("id")
    for _ in range(max_hops):
        outgoing_edges = lookup_join(
            graph.edges, frontier.toDF("src"), "src", "left_semi", graph.hubs
        )
        edges_to_unvisited = lookup_join(
            outgoing_edges, visited.toDF("dst"), "dst", "left_anti", graph.hubs
        )
        level = MaterializedTable(edges_to_unvisited.select(*graph.edges.columns))
        yield level.rows
        if not level.count:
            return
        frontier = level.rows.select("dst").distinct()
        visited = visited.union(frontier)


def _edges_to_paths(edges: DataFrame) -> DataFrame:
    path = array(struct(*edges.columns))
    return edges.select(*ENDPOINT_COLUMNS, path).toDF("from_id", "to_id", "path")


def _concat_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    prefixes = prefixes.toDF("from_id", "via", "head")
    suffixes = suffixes.toDF("via", "to_id", "tail")
    joined = salted_join(prefixes, suffixes, "via")
    return joined.select("from_id", "to_id", concat("head", "tail").alias("path"))


def _with_hops(paths: DataFrame) -> DataFrame:
    return paths.select("from_id", "to_id", size("path").alias("hops"), "path")
