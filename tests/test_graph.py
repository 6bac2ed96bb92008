"""Test graph algorithms against simple reference implementations on small graphs."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tallyloom import limits
from tallyloom.operators import graph as graphs
from tallyloom.operators.graph import Graph, codes
from tallyloom.plans import routes
from tests.support import assert_rows, read_table_rows

# Synthetic ferry stops and berth counts: a cycle with a chord, two sinks and an isolated vertex.
VERTEX_BERTHS = {
    "pier": 8,
    "reef": 1,
    "cove": 3,
    "isle": 5,
    "dune": 2,
    "marsh": 1,
    "lagoon": 6,
}
EDGES = [
    ("pier", "reef"),
    ("reef", "cove"),
    ("cove", "isle"),
    ("isle", "pier"),
    ("pier", "cove"),
    ("isle", "dune"),
    ("isle", "dune"),
    ("reef", "marsh"),
]


def make_graph(spark, ids, edges):
    vertices_df = spark.createDataFrame(
        [(id_, VERTEX_BERTHS.get(id_)) for id_ in ids], "id string, berths int"
    )
    return Graph(vertices_df, spark.createDataFrame(edges, "src string, dst string"))


@pytest.fixture
def ferries(spark):
    return make_graph(spark, VERTEX_BERTHS, EDGES)


def make_edge_case_graph():
    """Return the vertex IDs and edges of a sparse random graph with added edge cases.

    Includes a long cycle with a long tail, a hub, duplicate edges, self-loops and an
    isolated vertex.
    """
    rng = random.Random(3)
    ids = [f"v{n}" for n in range(161)]
    rng.shuffle(ids)
    edges = [tuple(rng.choices(ids[:60], k=2)) for _ in range(75)]
    edges += [
        *pairwise(ids[60:160]),
        (ids[130], ids[60]),
        (ids[0], ids[60]),
        (ids[1], ids[1]),
    ]
    return ids, edges + [(src, ids[2]) for src in ids[:30]] * 3


def compute_shortest_distances(edges, start):
    distances, frontier = {}, {start}
    for hops in range(len(edges) + 1):
        distances |= dict.fromkeys(frontier, hops)
        frontier = {
            dst for src, dst in edges if src in frontier and dst not in distances
        }
    return distances


def transitions(ids, edges):
    index = {id_: n for n, id_ in enumerate(ids)}
    out_degrees = Counter(src for src, _ in edges)
    matrix = np.zeros((len(ids), len(ids)))
    for src, dst in edges:
        matrix[index[dst], index[src]] += 1 / out_degrees[src]
    return matrix


def test_graph_requires_id_and_endpoint_columns(ferries):
    with pytest.raises(ValueError, match="vertices lack"):
        Graph(ferries.vertices.drop("id"), ferries.edges)
    with pytest.raises(ValueError, match="edges lack.*dst"):
        Graph(ferries.vertices, ferries.edges.drop("dst"))


def test_sizes_degrees_and_subgraphs(ferries):
    expected_in_degrees = {
        "pier": 1,
        "reef": 1,
        "cove": 2,
        "isle": 1,
        "dune": 2,
        "marsh": 1,
    }
    assert_rows(ferries.in_degrees(), expected_in_degrees.items())
    assert_rows(ferries.around("isle").size(), [(7, 4)])
    assert_rows(ferries.keep_edges("src = 'pier' OR dst = 'cove'").size(), [(7, 3)])
    assert_rows(ferries.keep_vertices("berths > 1").size(), [(5, 5)])
    assert_rows(Graph.from_edges(ferries.edges, both_ends=False).size(), [(4, 8)])


def test_motifs_match_chains_and_closed_patterns(ferries):
    chains_df = graphs.find_motif(ferries, ("a", "ab", "b"), ("b", None, "c"))
    assert chains_df.columns == ["a", "ab", "b", "c"]
    expected = [
        (a, b, VERTEX_BERTHS[c]) for a, b in EDGES for via, c in EDGES if via == b
    ]
    assert_rows(chains_df.select("a.id", "ab.dst", "c.berths"), expected)

    triangles_df = graphs.find_motif(
        ferries, ("a", None, "b"), ("b", None, "c"), ("a", None, "c")
    )
    assert_rows(triangles_df.select("a.id", "b.id", "c.id"), [("pier", "reef", "cove")])


def test_disconnected_motif_raises(ferries):
    with pytest.raises(ValueError, match="touches no vertex"):
        graphs.find_motif(ferries, ("a", None, "b"), ("c", None, "d"))


def test_cycle_is_only_nontrivial_strong_component(ferries):
    cycle = [(id_, "cove", 4) for id_ in ("pier", "reef", "cove", "isle")]
    singletons = [(id_, id_, 1) for id_ in ("dune", "marsh", "lagoon")]
    assert_rows(graphs.strong_components(ferries), cycle + singletons)


@pytest.mark.parametrize(
    ("sources", "targets", "max_hops", "trips"),
    [
        ("id = 'pier'", "id = 'cove'", 2, [["pier", "cove"]]),
        ("id = 'pier'", "id = 'dune'", 3, [["pier", "cove", "isle", "dune"]] * 2),
        ("id = 'pier'", "id = 'dune'", 2, []),
        ("id = 'marsh'", "id = 'pier'", 5, []),
        ("berths > 4", "berths < 6", 2, [["isle"]]),
    ],
)
def test_nearest_paths_stop_at_first_matching_depth(
    ferries, sources, targets, max_hops, trips
):
    expected = [
        (
            path[0],
            path[-1],
            len(path) - 1,
            list(pairwise(path)),
            [(id_, VERTEX_BERTHS[id_]) for id_ in path],
        )
        for path in trips
    ]
    assert_rows(graphs.nearest_paths(ferries, sources, targets, max_hops), expected)


@pytest.mark.parametrize("iterations", [0, 11])
def test_page_rank_runs_exact_number_of_iterations(spark, iterations):
    ids, edges = make_edge_case_graph()
    scores = np.ones(len(ids))
    matrix = transitions(ids, edges)
    for _ in range(iterations):
        scores = 0.2 + 0.8 * matrix @ scores
    ranks_df = graphs.page_rank(
        make_graph(spark, ids, [*edges, (ids[0], "?")]), 0.2, iterations
    )
    assert_rows(ranks_df, zip(ids, scores, scores / scores.mean(), strict=True))


def assert_airport_ranks_are_close(spark, data_dir):
    rows = read_table_rows(data_dir, "airline_routes")
    endpoints = [(row["source_airport"], row["destination_airport"]) for row in rows]
    edges = [edge for edge in endpoints if None not in edge]
    ids = sorted({id_ for edge in edges for id_ in edge})
    exact = np.linalg.solve(
        np.eye(len(ids)) - 0.85 * transitions(ids, edges), [0.15] * len(ids)
    )
    actual = dict(routes.airport_pagerank(spark, data_dir).collect())
    assert actual == pytest.approx(dict(zip(ids, exact, strict=True)), rel=0.001)


def test_converged_page_rank_approximates_exact_solution(spark, tables):
    assert_airport_ranks_are_close(spark, tables)


@pytest.mark.usefixtures("tight_limits")
def test_converged_page_rank_with_hub_split_across_partitions(spark, awkward_tables):
    assert_airport_ranks_are_close(spark, awkward_tables)


@pytest.mark.parametrize("piece_edges", [limits.PIECE_EDGES.default, 20])
def test_strong_components_with_vertex_code_collisions(
    spark, configure, monkeypatch, piece_edges
):
    configure({limits.PIECE_EDGES.setting: piece_edges})
    monkeypatch.setattr(codes, "CODE_BITS", 9)
    ids, edges = make_edge_case_graph()
    reachable = {id_: compute_shortest_distances(edges, id_) for id_ in ids}
    components = {
        id_: [dst for dst in reachable[id_] if id_ in reachable[dst]] for id_ in ids
    }
    graph = make_graph(spark, ids, edges)
    assert codes.VertexEncoder.of(graph.vertices).exceptions
    expected = [
        (id_, min(members), len(members)) for id_, members in components.items()
    ]
    assert_rows(graphs.strong_components(graph), expected)


def test_connected_components_ignore_direction_and_unknown_vertices(spark):
    ids, edges = make_edge_case_graph()
    components = {
        id_: compute_shortest_distances(edges + [edge[::-1] for edge in edges], id_)
        for id_ in ids
    }
    graph = make_graph(spark, ids, [*edges, (ids[-1], "?"), ("?", ids[0])])
    expected = [
        (id_, min(members), len(members)) for id_, members in components.items()
    ]
    assert_rows(graphs.connected_components(graph), expected)


def test_hop_distances_have_no_length_limit(spark):
    ids, edges = make_edge_case_graph()
    expected = compute_shortest_distances(edges, ids[0])
    assert max(expected.values()) == 100
    actual_df = graphs.hop_distances(make_graph(spark, ids, edges), ids[0])
    assert_rows(actual_df, [(id_, expected.get(id_)) for id_ in ids])


def test_hop_distances_when_search_ends_on_step_boundary(spark):
    ids = [f"v{n}" for n in range(graphs.paths.HOPS_PER_STEP + 1)]
    graph = make_graph(spark, [*ids, "x", "y"], [*pairwise(ids), ("x", "y")])
    expected = [
        *((id_, hops) for hops, id_ in enumerate(ids)),
        ("x", None),
        ("y", None),
    ]
    assert_rows(graphs.hop_distances(graph, "v0"), expected)
