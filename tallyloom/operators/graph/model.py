"""The graph data model: construction, subgraph filtering and basic statistics."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    when,
)

from tallyloom.functions.arithmetic import sum_counts
from tallyloom.operators.relational import count_by, combine_summaries
from tallyloom.operators.skew import HotKeys, find_hot_keys, lookup_join
from tallyloom.workspace import materialize, repartition_small_input

ENDPOINT_COLUMNS = ("src", "dst")


def join_endpoints(edges: DataFrame, vertices: DataFrame, hubs: HotKeys) -> DataFrame:
    """Inner join both endpoints to ``vertices``, adding its properties as ``src_*`` and ``dst_*``."""
    properties = [name for name in vertices.columns if name != "id"]
    for endpoint in ENDPOINT_COLUMNS:
        renamed = vertices.withColumnsRenamed(
            {"id": endpoint} | {name: f"{endpoint}_{name}" for name in properties}
        )
        joined = lookup_join(
            edges, renamed, endpoint, "inner" if properties else "left_semi", hubs
        )
        edges = joined.select(
            *edges.columns, *(f"{endpoint}_{name}" for name in properties)
        )
    return edges


@dataclass
class Graph:
    """Vertices with a unique ``id`` and directed edges from ``src`` to ``dst``.

    Other columns are preserved as properties. Parallel edges and self-loops count. An edge is
    dangling if either endpoint is not a vertex; a graph known to have none is ``closed``.
    """

    vertices: DataFrame
    edges: DataFrame
    closed: bool = False
    known_hubs: HotKeys | None = None

    def __post_init__(self) -> None:
        for attr, required in (("vertices", ("id",)), ("edges", ENDPOINT_COLUMNS)):
            columns = getattr(self, attr).columns
            if missing := [name for name in required if name not in columns]:
                raise ValueError(
                    f"{attr} lack the columns {missing}; they have {columns}"
                )

    @classmethod
    def from_edges(cls, edges: DataFrame, both_ends: bool = True) -> Graph:
        """Build a graph from the edges with two non-null endpoints, which become its vertices.

        If ``both_ends`` is false, only sources become vertices.
        """
        edges = edges.dropna(subset=list(ENDPOINT_COLUMNS))
        ids = explode(array(*ENDPOINT_COLUMNS)) if both_ends else col("src")
        return cls(edges.select(ids.alias("id")).distinct(), edges, closed=both_ends)

    @property
    def hubs(self) -> HotKeys:
        """The high-degree vertices that need skew handling in joins."""
        if self.known_hubs is None:
            self.known_hubs = find_hot_keys(self.edges, *ENDPOINT_COLUMNS)
        return self.known_hubs

    def without_loose_edges(self) -> Graph:
        """Return the graph with dangling edges removed."""
        if self.closed:
            return self
        valid_edges = join_endpoints(self.edges, self.vertices.select("id"), self.hubs)
        return replace(self, edges=valid_edges, closed=True)

    def materialized(self, *properties: str) -> Graph:
        """Return the graph with its edges and the given edge properties materialized for reuse."""
        return replace(
            self,
            edges=materialize(
                repartition_small_input(
                    self.edges.select(*ENDPOINT_COLUMNS, *properties)
                )
            ),
        )

    def keep_edges(self, condition: Column | str) -> Graph:
        """Filter the edges by ``condition``, keeping all vertices."""
        return replace(self, edges=self.edges.filter(condition))

    def keep_vertices(self, condition: Column | str) -> Graph:
        """Return the subgraph induced by the vertices that match ``condition``."""
        subgraph = replace(self, vertices=self.vertices.filter(condition), closed=False)
        return subgraph.without_loose_edges()

    def around(self, vertex: Any) -> Graph:
        """Return the subgraph of edges incident to ``vertex``, keeping all vertices."""
        return self.keep_edges(
            (col("src") == lit(vertex)) | (col("dst") == lit(vertex))
        )

    def size(self, weight: str | None = None) -> DataFrame:
        """Return one row with ``vertex_count`` and ``edge_count`` (the sum of ``weight``, if given)."""
        edge_count_df = self.edges.agg(
            (sum_counts(weight) if weight else count("*")).alias("edge_count")
        )
        return combine_summaries(
            count_by(self.vertices, [], "vertex_count"), edge_count_df
        )

    def pair_counts(self) -> DataFrame:
        """Return the ``edge_count`` of each distinct (``src``, ``dst``) pair."""
        return count_by(self.edges, ENDPOINT_COLUMNS, "edge_count")

    def degrees(self) -> DataFrame:
        """Return ``out_degree``, ``in_degree`` and ``successor_count`` per non-isolated vertex."""
        endpoints = posexplode(array(*ENDPOINT_COLUMNS)).alias("end", "id")
        is_source = col("end") == 0
        edge_count = col("edge_count")
        return (
            self.pair_counts()
            .select(endpoints, edge_count)
            .groupBy("id")
            .agg(
                sum_counts(when(is_source, edge_count)).alias("out_degree"),
                sum_counts(when(~is_source, edge_count)).alias("in_degree"),
                count_if(is_source).alias("successor_count"),
            )
        )

    def in_degrees(self) -> DataFrame:
        """Return the ``in_degree`` of each vertex that has incoming edges."""
        return count_by(self.edges, [col("dst").alias("id")], "in_degree")

    def busiest(self, *endpoints: str) -> Any:
        """Return the vertex with the most edges at ``endpoints`` (smallest id on ties), or None."""
        ids = (
            col(*endpoints)
            if len(endpoints) == 1
            else explode(array_distinct(array(*endpoints)))
        )
        endpoint_ids = self.edges.select(ids.alias("id"))
        top_row = count_by(endpoint_ids, ["id"]).orderBy(desc("count"), "id").first()
        return top_row["id"] if top_row else None
