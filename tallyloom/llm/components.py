"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Both steps rewire edges without changing connectivity or increasing the edge count. The algorithm
converges when every component is a star around its smallest vertex. Each step is one aggregation
and one lookup join, so no task has to hold a vertex's adjacency list in memory.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull

from tallyloom.llm.tables import discard, store
from tallyloom.operators.skew import lookup_join
from tallyloom.workspace import frees_scratch


@frees_scratch
def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``id`` in a two-column edge list to ``component_id``, its smallest reachable id.

    The smallest vertex of a component has no row. Self-loops and null endpoints are ignored.
    """
    edges = store(
        links.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    steps = cycle((_large_star, _small_star))
    while (non_star_vertices := store(_find_non_star_vertices(edges.rows))).count:
        prev_edges = edges
        edges = store(next(steps)(edges.rows, non_star_vertices.rows).distinct())
        discard(prev_edges, non_star_vertices)
    return edges.rows.toDF("id", "component_id")


def with_components(df: DataFrame, id_col: str, links: DataFrame) -> DataFrame:
    """Add ``component_id`` and a ``kept`` flag that marks the smallest id in each component."""
    labelled_df = lookup_join(
        df, connected_components(links).toDF(id_col, "component_id"), id_col, "left"
    )
    return labelled_df.withColumns(
        {
            "component_id": coalesce("component_id", id_col),
            "kept": isnull("component_id"),
        }
    )


def _find_non_star_vertices(edges: DataFrame) -> DataFrame:
    """Return vertices that are neither a star's centre nor a leaf, with their smallest neighbour."""
    return (
        edges.selectExpr("stack(2, high, low, low, high) AS (vertex, neighbour)")
        .groupBy("vertex")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
        .filter("least < vertex AND degree > 1")
        .select("vertex", "least")
    )


def _large_star(edges: DataFrame, knots: DataFrame) -> DataFrame:
    """Reconnect each vertex's larger neighbours to its smallest neighbour."""
    joined_df = lookup_join(edges, knots.toDF("low", "least"), "low", "left")
    return joined_df.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame, knots: DataFrame) -> DataFrame:
    """Connect each vertex and its other smaller neighbours to its smallest neighbour."""
    joined_df = lookup_join(edges, knots.toDF("high", "least"), "high", "left")
    return joined_df.selectExpr(
        "if(least < low, low, high) AS high", "coalesce(least, low) AS low"
    )
