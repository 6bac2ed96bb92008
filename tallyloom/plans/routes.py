"""Queries on the graph of airline routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyloom.jobs.routes import EDGE_COLUMN_MAPPING, export_lanes, track_lanes
from tallyloom.operators.graph import (
    Graph,
    detour_counts,
    hop_distances,
    settled_page_rank,
)
from tallyloom.sources.readers import load
from tallyloom.sources.schemas import AIRLINE_ROUTES
from tallyloom.streaming.runner import ALL_AT_ONCE
from tallyloom.workspace import frees_scratch, scratch_path


def _load_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.from_edges(
        load(spark, data_dir, AIRLINE_ROUTES).withColumnsRenamed(EDGE_COLUMN_MAPPING)
    )


def route_lane_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lanes (origin-destination pairs) with more than five routes for a dashboard."""
    return export_lanes(
        spark, AIRLINE_ROUTES.path(data_dir), scratch_path(spark, "lanes")
    )["lanes"]


def stream_lane_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all routes and return the frequent lanes with their airline counts."""
    paths = AIRLINE_ROUTES.path(data_dir), scratch_path(spark, "lanes")
    return track_lanes(spark, *paths, source_format="parquet", pace=ALL_AT_ONCE)[
        "lanes"
    ]


def route_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's degrees and distinct destination count."""
    degrees = _load_graph(spark, data_dir).degrees()
    return degrees.withColumnsRenamed(
        {"id": "airport", "successor_count": "destination_count"}
    )


@frees_scratch
def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank to within 0.1%, weighting lanes by route count."""
    return settled_page_rank(_load_graph(spark, data_dir)).withColumnRenamed(
        "id", "airport"
    )


@frees_scratch
def airport_hop_distances(
    spark: SparkSession, data_dir: str, *, start: str | None = None
) -> DataFrame:
    """Compute the minimum hops to each airport from ``start`` (default: highest out-degree)."""
    graph = _load_graph(spark, data_dir)
    start = graph.busiest("src") if start is None else start
    return hop_distances(graph, start).select(
        col("id").alias("airport"),
        lit(start).cast("string").alias("start_airport"),
        "hops",
    )


@frees_scratch
def lane_one_stop_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the connecting airports that offer a one-stop alternative to each direct lane."""
    return detour_counts(_load_graph(spark, data_dir)).withColumnRenamed(
        "edge_count", "route_count"
    )
