"""Motif finding: matching small edge patterns in a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, least, struct

from tallyloom.operators.graph.model import ENDPOINT_COLUMNS, Graph
from tallyloom.operators.skew import lookup_join, salted_join

# The names of a source vertex, an edge (None to omit it from the result) and a target vertex.
MotifStep = tuple[str, str | None, str]


def find_motif(graph: Graph, *steps: MotifStep) -> DataFrame:
    """Find all matches of a connected pattern, returning one struct column per name.

    ``find_motif(graph, ("a", "ab", "b"), ("b", None, "c"))`` finds all two-hop paths. A repeated
    vertex name refers to the same vertex; different names may also match the same vertex.
    Each step must share a vertex with an earlier one, so that every join has a join key.
    """
    edge_names = [edge for _, edge, _ in steps if edge]
    vertex_names = list(
        dict.fromkeys(name for src, _, dst in steps for name in (src, dst))
    )
    if not steps or len({*edge_names, *vertex_names}) < len(edge_names) + len(
        vertex_names
    ):
        raise ValueError(
            "a pattern needs at least one step and a name of its own for each edge"
        )

    matches = _match_step(graph, steps[0])
    for step in steps[1:]:
        step_matches = _match_step(graph, step)
        join_keys = [name for name in step_matches.columns if name in matches.columns]
        if not join_keys:
            raise ValueError(f"step {step} touches no vertex of the steps before it")
        if len(join_keys) == 1:
            matches = salted_join(matches, step_matches, join_keys[0])
        else:
            matches = matches.join(step_matches, join_keys)

    for name in vertex_names:
        vertices = graph.vertices.select(
            col("id").alias(_id(name)), struct("*").alias(name)
        )
        matches = lookup_join(matches, vertices, _id(name), hot=graph.hubs)
    return matches.select(
        *dict.fromkeys(name for step in steps for name in step if name)
    )


def _id(vertex_name: str) -> str:
    return f"_{vertex_name}_id"


def _match_step(graph: Graph, step: MotifStep) -> DataFrame:
    src, edge, dst = step
    edges = graph.edges.filter("src = dst") if src == dst else graph.edges
    columns = {_id(src): col("src"), _id(dst): col("dst")}
    if edge:
        columns[edge] = struct("*")
    return edges.select(*(column.alias(name) for name, column in columns.items()))


def mutual_pairs(graph: Graph) -> DataFrame:
    """Find pairs ``a_id < b_id`` with reciprocal edges, counted in ``a_to_b`` and ``b_to_a``.

    Both directions are counted in one aggregation on the unordered pair, which avoids a self-join.
    """
    is_a_to_b = col("src") < col("dst")
    edges = graph.without_loose_edges().edges
    return (
        edges.filter("src != dst")
        .groupBy(
            least("src", "dst").alias("a_id"), greatest("src", "dst").alias("b_id")
        )
        .agg(count_if(is_a_to_b).alias("a_to_b"), count_if(~is_a_to_b).alias("b_to_a"))
        .filter("a_to_b > 0 AND b_to_a > 0")
    )


def open_triads(graph: Graph, edge_filter: Column | str) -> DataFrame:
    """Find pairs linked by two hops that match ``edge_filter``, but by no direct edge of any kind.

    ``via_count`` counts distinct intermediate vertices. Duplicate edges and self-loops are ignored.
    """
    graph = graph.without_loose_edges()
    edges = (
        graph.edges.filter(edge_filter)
        .filter("src != dst")
        .select(*ENDPOINT_COLUMNS)
        .distinct()
    )
    return (
        salted_join(edges.toDF("src", "via"), edges.toDF("via", "dst"), "via")
        .filter("src != dst")
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(count("*").alias("via_count"))
        .join(graph.pair_counts(), list(ENDPOINT_COLUMNS), "left_anti")
    )
