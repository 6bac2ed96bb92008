"""Strongly and weakly connected components by iterative graph contraction.

Each phase propagates the minimum vertex code as a label, forwards and backwards along the edges.
A vertex that receives the same label in both directions shares a cycle with that vertex and is
merged into it. Once labels converge, edges between differently labelled vertices lie on no cycle
and are dropped. The graph shrinks and splits into disjoint subgraphs, which are solved in parallel
tasks once all of them are small. There is no limit on path length or the number of phases.
"""

from __future__ import annotations

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from tallyloom import limits
from tallyloom.kernels.small_graphs import find_scc_roots
from tallyloom.operators.graph.codes import CodedGraph
from tallyloom.operators.graph.links import (
    PartitionedEdges,
    both_ways,
    propagate_minimum,
)
from tallyloom.operators.graph.model import ENDPOINT_COLUMNS, Graph, join_endpoints
from tallyloom.operators.relational import count_by
from tallyloom.operators.skew import find_hot_keys, lookup_join, with_group_aggregates
from tallyloom.workspace import MaterializedTable, materialize, choose_partition_count

# Hops per query plan. In an undirected graph, even a few hops merge most vertices.
DIRECTED_HOPS = 6
UNDIRECTED_HOPS = 3
MIN_EDGES_PER_BUCKET = 20_000
DIRECTED_MESSAGES = {
    "ancestor": "if(forward, ancestor, NULL)",
    "descendant": "if(forward, NULL, descendant)",
}


def strong_components(graph: Graph) -> DataFrame:
    """Return each vertex's ``component_id`` and ``component_size``, respecting edge direction.

    A component is a maximal set of mutually reachable vertices, identified by its smallest
    vertex id. A vertex on no cycle forms a singleton component.
    """
    encoded = CodedGraph.of(graph)
    candidates = _find_cycle_candidates(encoded)
    trimmed = replace(
        encoded,
        edges=join_endpoints(encoded.edges, candidates.select("id"), encoded.hubs),
    )
    # Give the lowest code to the vertex best connected both ways, so a giant component merges into it.
    pivot = candidates.orderBy(desc("degree"), "id").first()
    return _compute_components(
        trimmed.with_lowest(pivot["id"]) if pivot else trimmed, directed=True
    )


def connected_components(graph: Graph) -> DataFrame:
    """Return each vertex's ``component_id`` and ``component_size``, ignoring edge direction."""
    return _compute_components(CodedGraph.of(graph), directed=False)


def component_edge_counts(graph: Graph, components: DataFrame) -> DataFrame:
    """Count ``inner_edges``, ``outgoing_edges`` and ``incoming_edges`` per component with edges."""
    labelled_edges = join_endpoints(
        graph.edges, components.select("id", "component_id"), graph.hubs
    )
    is_internal = col("src_component_id") == col("dst_component_id")
    endpoint_index = col("end")
    endpoints = posexplode(array("src_component_id", "dst_component_id"))
    return (
        labelled_edges.select(
            is_internal.alias("inside"), endpoints.alias("end", "component_id")
        )
        .groupBy("component_id")
        .agg(
            count_if(col("inside") & (endpoint_index == 0)).alias("inner_edges"),
            count_if(~col("inside") & (endpoint_index == 0)).alias("outgoing_edges"),
            count_if(~col("inside") & (endpoint_index == 1)).alias("incoming_edges"),
        )
    )


def _find_cycle_candidates(graph: Graph) -> DataFrame:
    """Return vertices with non-loop edges both in and out; ``degree`` is the smaller count."""
    endpoints = graph.edges.filter("src != dst").select(
        posexplode(array(*ENDPOINT_COLUMNS)).alias("end", "id")
    )
    min_degree = least(F.sum("end"), F.sum(1 - col("end"))).alias("degree")
    return materialize(endpoints.groupBy("id").agg(min_degree).filter("degree > 0"))


def _compute_components(graph: CodedGraph, directed: bool) -> DataFrame:
    roots = _find_roots(
        _deduplicate_edges(graph.edges.select(*ENDPOINT_COLUMNS, lit(0))), directed
    )
    vertex_roots = graph.vertices.join(roots, "id", "left")
    members = materialize(
        vertex_roots.selectExpr("name AS id", "coalesce(root, id) AS root")
    )
    aggregates = {"component_id": F.min("id"), "component_size": count("*")}
    return with_group_aggregates(members, ["root"], **aggregates).drop("root")


def _deduplicate_edges(edges: DataFrame) -> MaterializedTable:
    """Materialize encoded edges without duplicates or self-loops. ``piece`` is the subgraph id."""
    return MaterializedTable(
        edges.toDF(*ENDPOINT_COLUMNS, "piece").filter("src != dst").distinct()
    )


def _find_roots(
    edges: MaterializedTable, directed: bool, settle: bool = False
) -> DataFrame:
    """Map each endpoint ``id`` to the ``root`` code that represents its component."""
    hubs = find_hot_keys(edges.rows, *ENDPOINT_COLUMNS)
    with PartitionedEdges(edges, both_ways, hubs) as links:
        labels, converged = (
            _propagate_directed_labels(links, settle)
            if directed
            else _propagate_undirected_labels(links)
        )
    labels = labels.withColumn("root", expr("if(ancestor = descendant, ancestor, id)"))

    labelled_edges = join_endpoints(edges.rows, labels, hubs)
    if converged:
        labelled_edges = labelled_edges.filter(
            "src_ancestor = dst_ancestor AND src_descendant = dst_descendant"
        )
        labelled_edges = labelled_edges.withColumn(
            "piece", xxhash64("src_ancestor", "src_descendant")
        )
    contracted_edges = _deduplicate_edges(
        labelled_edges.select("src_root", "dst_root", "piece")
    )
    edges.discard()

    if not contracted_edges.count:
        return labels.select("id", "root")
    if _subgraphs_are_small(contracted_edges):
        final_roots = _find_subgraph_roots(contracted_edges, directed)
    else:
        # A short first phase contracts any giant component. Pruning acyclic parts needs convergence.
        final_roots = materialize(_find_roots(contracted_edges, directed, settle=True))
    resolved = lookup_join(labels, final_roots.toDF("root", "final"), "root", "left")
    return resolved.select("id", coalesce("final", "root").alias("root"))


def _propagate_undirected_labels(links: PartitionedEdges) -> tuple[DataFrame, bool]:
    """Like ``_propagate_directed_labels``, but ``ancestor`` and ``descendant`` are always equal."""
    state = propagate_minimum(
        links, _init_labels(links), UNDIRECTED_HOPS, ancestor="ancestor"
    )
    labels = state.rows.selectExpr("id", "ancestor", "ancestor AS descendant")
    return labels, not state.figures["fresh"]


def _propagate_directed_labels(
    links: PartitionedEdges, settle: bool
) -> tuple[DataFrame, bool]:
    """Return each vertex's lowest known ``ancestor`` and ``descendant``, and a convergence flag."""
    state = propagate_minimum(
        links, _init_labels(links), DIRECTED_HOPS, **DIRECTED_MESSAGES
    )
    while settle and state.figures["fresh"]:
        previous = state
        state = propagate_minimum(
            links, _jump_pointers(previous.rows), DIRECTED_HOPS, **DIRECTED_MESSAGES
        )
        previous.discard()
    return state.rows.drop("fresh"), not state.figures["fresh"]


def _init_labels(links: PartitionedEdges) -> DataFrame:
    initial_exprs = "src AS id", "dst AS ancestor", "dst AS descendant", "true AS fresh"
    return links.rows.filter("src = dst").selectExpr(*initial_exprs)


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Jump to the ancestor's ancestor and the descendant's descendant to shortcut long paths."""
    new_state = state
    hot_keys = find_hot_keys(state, *DIRECTED_MESSAGES)
    for label in DIRECTED_MESSAGES:
        pointers = state.select("id", label).toDF(label, "further")
        updates = {label: col("further"), "fresh": expr(f"fresh OR further < {label}")}
        new_state = (
            lookup_join(new_state, pointers, label, hot=hot_keys)
            .withColumns(updates)
            .drop("further")
        )
    return new_state


def _subgraphs_are_small(edges: MaterializedTable) -> bool:
    max_edges = limits.PIECE_EDGES.of(edges.rows)
    oversized = count_by(edges.rows, ["piece"]).filter(col("count") > max_edges)
    return edges.count <= max_edges or oversized.isEmpty()


def _find_subgraph_roots(edges: MaterializedTable, directed: bool) -> DataFrame:
    """Find roots in memory per bucket. Subgraphs must be vertex-disjoint and within the size limit."""

    def find_bucket_roots(bucket: pa.Table) -> pa.Table:
        pairs = list(
            zip(bucket["src"].to_pylist(), bucket["dst"].to_pylist(), strict=True)
        )
        roots = find_scc_roots(
            pairs if directed else pairs + [pair[::-1] for pair in pairs]
        )
        return pa.table({"id": list(roots), "root": list(roots.values())})

    max_edges = limits.PIECE_EDGES.of(edges.rows)
    num_buckets = choose_partition_count(
        edges.rows.sparkSession, edges.count, MIN_EDGES_PER_BUCKET, max_edges
    )
    bucketed = edges.rows.withColumn("piece", pmod("piece", lit(num_buckets)))
    return bucketed.groupBy("piece").applyInArrow(
        find_bucket_roots, "id bigint, root bigint"
    )
