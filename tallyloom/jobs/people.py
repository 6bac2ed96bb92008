"""Graph analytics jobs over the people and relations tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, lit

from tallyloom.operators.graph import (
    CodedGraph,
    Graph,
    nearest_paths,
    page_rank,
    strong_components,
)
from tallyloom.operators.ranking import top_n
from tallyloom.operators.skew import with_group_aggregates
from tallyloom.sources.readers import read_table
from tallyloom.sources.schemas import PEOPLE, RELATIONS
from tallyloom.sources.sinks import Outputs, publish_tables
from tallyloom.workspace import run_concurrently, frees_scratch


def build_social_graph(people: DataFrame, relations: DataFrame) -> Graph:
    """Build a graph of all people, dropping edges that reference an unknown person."""
    return Graph(people, relations).without_loose_edges()


def _read_graph(
    spark: SparkSession, people_path: str, relations_path: str, input_format: str | None
) -> Graph:
    return build_social_graph(
        read_table(spark, people_path, PEOPLE, input_format),
        read_table(spark, relations_path, RELATIONS, input_format),
    )


@frees_scratch
def analyze_people(
    spark: SparkSession,
    people_path: str,
    relations_path: str,
    output_dir: str,
    *,
    input_format: str | None = None,
    reset: float = 0.15,
    iterations: int = 5,
    top: int = 5,
) -> Outputs:
    """Compute each person's in-degree, PageRank and strongly connected component.

    Outputs ``people``, ``top_by_pagerank`` and ``top_by_in_degree``.
    """
    graph = _read_graph(spark, people_path, relations_path, input_format)
    encoded = CodedGraph.of(graph).materialized()
    ranks, components = run_concurrently(
        spark,
        lambda: page_rank(encoded, reset, iterations),
        lambda: strong_components(encoded),
    )
    metrics = (
        encoded.vertices.join(encoded.in_degrees(), "id", "left")
        .join(ranks, "id")
        .drop("id")
    )
    people = (
        graph.vertices.join(metrics.withColumnRenamed("name", "id"), "id")
        .fillna(0, "in_degree")
        .join(components.select("id", "component_id"), "id")
    )
    outputs = publish_tables(output_dir, people=people)
    top_tables = {
        f"top_by_{metric}": top_n(outputs["people"], [desc(metric), "id"], top)
        for metric in ("pagerank", "in_degree")
    }
    return outputs | publish_tables(output_dir, **top_tables)


@frees_scratch
def cut_out_person(
    spark: SparkSession,
    people_path: str,
    relations_path: str,
    output_dir: str,
    *,
    input_format: str | None = None,
    person: str | None = None,
) -> Outputs:
    """Extract the subgraph of edges incident to ``person`` (default: the highest-degree vertex).

    Outputs all ``vertices`` and the incident ``edges``, with an edge count per (src, dst) pair.
    """
    graph = _read_graph(spark, people_path, relations_path, input_format)
    focus_id = graph.busiest("src", "dst") if person is None else person
    subgraph = graph.around(focus_id)
    edges = with_group_aggregates(subgraph.edges, ["src", "dst"], pair_count=count("*"))
    tagged_edges = edges.select(lit(focus_id).cast("string").alias("focus_id"), "*")
    return publish_tables(output_dir, vertices=subgraph.vertices, edges=tagged_edges)


@frees_scratch
def connect_people(
    spark: SparkSession,
    people_path: str,
    relations_path: str,
    output_dir: str,
    *,
    sources: str,
    targets: str,
    input_format: str | None = None,
    max_hops: int = 2,
) -> Outputs:
    """Find the shortest paths from one set of people to another.

    ``sources`` and ``targets`` are SQL predicates such as ``age < 18``. Outputs ``paths``.
    """
    graph = _read_graph(spark, people_path, relations_path, input_format).materialized(
        "relation"
    )
    return publish_tables(
        output_dir, paths=nearest_paths(graph, sources, targets, max_hops)
    )
