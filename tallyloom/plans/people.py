"""Queries on the social graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, element_at, get, when

from tallyloom.jobs.people import analyze_people, cut_out_person, build_social_graph
from tallyloom.operators import graph as graphs
from tallyloom.operators.graph import Graph
from tallyloom.operators.ranking import top_n_per_group, top_n
from tallyloom.operators.skew import lookup_join
from tallyloom.sources.readers import load
from tallyloom.sources.schemas import PEOPLE, RELATIONS
from tallyloom.workspace import frees_scratch, materialize, scratch_path

FAMILY_RELATIONS = ("spouse", "parent", "sibling", "cousin")


def _load_graph(spark: SparkSession, data_dir: str) -> Graph:
    return build_social_graph(
        load(spark, data_dir, PEOPLE), load(spark, data_dir, RELATIONS)
    )


def _job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    return (
        PEOPLE.path(data_dir),
        RELATIONS.path(data_dir),
        scratch_path(spark, "people"),
    )


def people_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's in-degree, five-iteration PageRank and strongly connected component."""
    return analyze_people(spark, *_job_paths(spark, data_dir))["people"]


def busiest_relation_pairs(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the top (src, dst) pairs by edge count."""
    pair_counts = Graph.from_edges(load(spark, data_dir, RELATIONS)).pair_counts()
    return top_n(pair_counts, [desc("edge_count"), "src", "dst"], count)


def person_subgraph(
    spark: SparkSession, data_dir: str, *, person: str | None = None
) -> DataFrame:
    """Return the edges incident to ``person`` (default: highest degree)."""
    return cut_out_person(spark, *_job_paths(spark, data_dir), person=person)["edges"]


@frees_scratch
def relation_motif_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all matches of the motif ``(a)-[ab]->(b)``, with both ages and the relation."""
    graph = Graph(load(spark, data_dir, PEOPLE), load(spark, data_dir, RELATIONS))
    matches = graphs.find_motif(graph, ("a", "ab", "b"))
    flattened = matches.select("a.id", "a.age", "ab.relation", "b.id", "b.age")
    return flattened.toDF("a_id", "a_age", "relation", "b_id", "b_age")


@frees_scratch
def mutual_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of people with reciprocal edges and count the edges in each direction."""
    return graphs.mutual_pairs(_load_graph(spark, data_dir))


@frees_scratch
def friend_suggestions(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Recommend friends of friends each person has no edge to, ranked by mutual friend count."""
    graph = _load_graph(spark, data_dir).materialized("relation")
    candidates = graphs.open_triads(graph, col("relation") == "friend")
    top_candidates = top_n_per_group(
        candidates, "src", [desc("via_count"), "dst"], count
    )
    with_ages = lookup_join(
        top_candidates, graph.vertices.withColumnRenamed("id", "dst"), "dst"
    )
    return with_ages.selectExpr(
        "src AS id", "place", "dst AS suggested_id", "age AS suggested_age", "via_count"
    )


@frees_scratch
def relation_cycle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the directed 3-cycles (a -> b -> c -> a) that contain each person."""
    return graphs.cycle_counts(_load_graph(spark, data_dir))


@frees_scratch
def strong_component_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each strongly connected component's size, mean age and internal/out/in edge counts."""
    graph = _load_graph(spark, data_dir).materialized()
    members = materialize(graph.vertices.join(graphs.strong_components(graph), "id"))
    component_stats = members.groupBy("component_id").agg(
        F.count("*").alias("member_count"), avg("age").alias("avg_age")
    )
    edge_counts = graphs.component_edge_counts(graph, members)
    return component_stats.join(edge_counts, "component_id", "left").fillna(
        0, edge_counts.columns
    )


@frees_scratch
def family_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group people into families using weakly connected components over family relations."""
    family_graph = _load_graph(spark, data_dir).keep_edges(
        col("relation").isin(*FAMILY_RELATIONS)
    )
    return graphs.connected_components(family_graph).toDF(
        "id", "family_id", "family_size"
    )


def _two_hop_columns() -> tuple[Column, Column, Column]:
    first_edge = get("path", 0)
    second_edge = get("path", 1)
    return (
        first_edge["relation"].alias("first_relation"),
        second_edge["src"].alias("via_id"),
        second_edge["relation"].alias("second_relation"),
    )


@frees_scratch
def person_shortest_paths(
    spark: SparkSession, data_dir: str, *, person: str | None = None
) -> DataFrame:
    """Find all shortest paths of up to two hops from ``person`` (default: highest out-degree)."""
    graph = _load_graph(spark, data_dir).materialized("relation")
    source_id = graph.busiest("src") if person is None else person
    paths = graphs.shortest_paths(graph, source_id, max_hops=2)
    return paths.select("from_id", "to_id", "hops", *_two_hop_columns())


@frees_scratch
def generation_bridge_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    sources: str = "age < 25",
    targets: str = "age >= 65",
    max_hops: int = 2,
) -> DataFrame:
    """Find the shortest paths from any young person to any senior, with the age of each vertex.

    The output shows only the first two edges. Use the ``connect_people`` job for full paths.
    """
    graph = _load_graph(spark, data_dir).materialized("relation")
    first_relation, via_id, second_relation = _two_hop_columns()
    ages = col("vertices.age")
    return graphs.nearest_paths(graph, sources, targets, max_hops).select(
        "from_id",
        ages[0].alias("from_age"),
        "to_id",
        element_at(ages, -1).alias("to_age"),
        "hops",
        first_relation,
        via_id,
        when(col("hops") > 1, get(ages, 1)).alias("via_age"),
        second_relation,
    )
