"""PageRank, for a fixed number of iterations or until convergence within a guaranteed tolerance."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, try_divide

from tallyloom.operators.graph.links import PartitionedEdges
from tallyloom.operators.graph.model import Graph
from tallyloom.workspace import MaterializedTable

# Iterations per query plan before the result is materialized.
ITERATIONS_PER_STEP = 8
# The columns that hold the iterates of one step, oldest first.
SCORE_COLUMNS = [
    *(f"score_{iteration}" for iteration in range(ITERATIONS_PER_STEP)),
    "score",
]


def page_rank(graph: Graph, reset_prob: float = 0.15, iterations: int = 5) -> DataFrame:
    """Compute each vertex's ``pagerank`` after exactly ``iterations`` synchronous updates from 1.

    An update sets a score to ``reset_prob`` plus ``1 - reset_prob`` times the sum of incoming
    contributions. A vertex splits its score equally among its outgoing edges; sinks contribute
    nothing. ``pagerank_scaled`` is the score normalized to a mean of 1.
    """
    with PartitionedEdges(_build_weighted_edges(graph)) as links:
        state = _init_scores(links)
        for completed in range(0, iterations, ITERATIONS_PER_STEP):
            state = links.store(state).rows if completed else state
            state = _update_scores(
                links,
                state,
                reset_prob,
                min(ITERATIONS_PER_STEP, iterations - completed),
            )
        scores = links.store(state.select("id", "score"), mean=avg("score"))
    scaled = try_divide("score", lit(scores.figures["mean"]).cast("double"))
    return scores.rows.select("id", "score", scaled).toDF(
        "id", "pagerank", "pagerank_scaled"
    )


def settled_page_rank(
    graph: Graph, reset_prob: float = 0.15, tolerance: float = 0.001
) -> DataFrame:
    """Compute each vertex's ``pagerank`` to within a relative ``tolerance`` of the fixed point.

    If one more update would change no score by more than ``tolerance * reset_prob``, every score
    is within the tolerance, because the error propagates through the graph like the reset term.
    To converge in under half the passes over the edges, each step ends with the combination of
    its iterates that minimizes the residual (reduced rank extrapolation; Sidi, 2008).
    """
    if not (0 < reset_prob <= 1 and tolerance > 0):
        raise ValueError("reset must lie in (0, 1] and the tolerance must be positive")
    with PartitionedEdges(_build_weighted_edges(graph)) as links:
        state, previous, max_residual = _init_scores(links), None, np.inf
        while max_residual > tolerance * reset_prob:
            history = links.store(
                _update_scores(
                    links, state, reset_prob, ITERATIONS_PER_STEP, SCORE_COLUMNS
                )
            )
            if previous:
                previous.discard()
            previous = history
            score, max_residual = _extrapolate_scores(history.rows)
            state = history.rows.select("id", "out_degree", score.alias("score"))
    return state.select("id", col("score").alias("pagerank"))


def _build_weighted_edges(graph: Graph) -> MaterializedTable:
    """Collapse parallel edges into a ``weight`` and give each vertex a ``loop`` with its out-degree."""
    pairs = graph.without_loose_edges().pair_counts()
    edge_and_self_loop = "stack(2, dst, edge_count, 0L, src, 0L, edge_count)"
    return MaterializedTable(
        pairs.selectExpr("src", f"{edge_and_self_loop} AS (dst, weight, outgoing)")
        .union(graph.vertices.selectExpr("id", "id", "0L", "0L"))
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"), F.sum("outgoing").alias("outgoing"))
        .withColumn("loop", expr("src = dst"))
    )


def _init_scores(links: PartitionedEdges) -> DataFrame:
    return links.rows.filter("loop").selectExpr(
        "src AS id", "outgoing AS out_degree", "1D AS score"
    )


def _update_scores(
    links: PartitionedEdges,
    state: DataFrame,
    reset_prob: float,
    iterations: int,
    score_cols: Sequence[str] = ("score",),
) -> DataFrame:
    """Run ``iterations`` updates of ``score``, keeping its latest values in ``score_cols``.

    Vertex state is carried along each vertex's self-loop, which avoids a second join.
    """
    contributions = expr("sum(score * weight / greatest(out_degree, 1))")
    aggregates = [(reset_prob + (1 - reset_prob) * contributions).alias("score")]
    for older, newer in [("out_degree", "out_degree"), *pairwise(score_cols)]:
        aggregates.append(expr(f"max({newer}) FILTER (WHERE loop) AS {older}"))
    receiver = col("dst").alias("id")
    state = state.selectExpr(
        "id", "out_degree", *(f"score AS {name}" for name in score_cols)
    )
    for _ in range(iterations):
        state = links.leaving(state).groupBy(receiver).agg(*aggregates)
    return state


def _extrapolate_scores(history: DataFrame) -> tuple[Column, float]:
    """Return the best score estimate from the iterates, and a bound on its residual."""
    deltas = [f"({after} - {before})" for before, after in pairwise(SCORE_COLUMNS)]
    rows, columns = np.triu_indices(len(deltas))
    products = [
        f"sum({deltas[i]} * {deltas[j]})" for i, j in zip(rows, columns, strict=True)
    ]
    gram = np.zeros((len(deltas), len(deltas)))
    gram[rows, columns] = gram[columns, rows] = (
        history.selectExpr(*products).fillna(0).first()
    )
    if not gram.diagonal().all():
        return col("score"), 0.0
    weights = np.linalg.solve(
        gram + 1e-12 * np.diag(gram.diagonal()), np.ones(len(deltas))
    )
    weights /= weights.sum()

    def build_weighted_sum(terms: Sequence[str]) -> str:
        weighted = zip(weights, terms, strict=True)
        return terms[-1] + "".join(
            f" + {w:.17e} * ({term} - {terms[-1]})" for w, term in weighted
        )

    def build_norms(delta: str) -> str:
        # A delta below 1e-12 times its score is within double-precision rounding error.
        return f"struct(sum(abs({delta})) AS sum, max(abs({delta}) - 1e-12 * score) AS max)"

    baseline, extrapolated = history.selectExpr(
        build_norms(deltas[-1]), build_norms(build_weighted_sum(deltas))
    ).first()
    # Standard updates always reduce the residual's L1 norm, so this choice guarantees convergence.
    if extrapolated["sum"] <= baseline["sum"]:
        return expr(build_weighted_sum(SCORE_COLUMNS[1:])), extrapolated["max"]
    return col("score"), baseline["max"]
