"""Property graphs backed by vertex and edge DataFrames, and algorithms on them."""

from tallyloom.operators.graph.codes import CodedGraph
from tallyloom.operators.graph.components import (
    component_edge_counts,
    connected_components,
    strong_components,
)
from tallyloom.operators.graph.model import Graph
from tallyloom.operators.graph.motifs import find_motif, mutual_pairs, open_triads
from tallyloom.operators.graph.pagerank import page_rank, settled_page_rank
from tallyloom.operators.graph.paths import hop_distances, nearest_paths, shortest_paths
from tallyloom.operators.graph.triangles import cycle_counts, detour_counts

__all__ = [
    "CodedGraph",
    "Graph",
    "component_edge_counts",
    "connected_components",
    "cycle_counts",
    "detour_counts",
    "find_motif",
    "hop_distances",
    "mutual_pairs",
    "nearest_paths",
    "open_triads",
    "page_rank",
    "settled_page_rank",
    "shortest_paths",
    "strong_components",
]
