"""Top-k inner product search for a batch of query vectors over one shard of target vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of targets scored at once.
TILE_SIZE = 256
# Number of queries scored at once, which bounds the memory used by a search.
QUERIES_PER_BATCH = 2_000
TOP_K_SCHEMA = pa.schema(
    {"seeker": "int64", "place": "int32", "target": "int64", "score": "double"}
)

ArrowRows = pa.Table | pa.RecordBatch


def _get_column_array(rows: ArrowRows, name: str) -> pa.Array:
    column = rows[name]
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _to_factor_matrix(rows: ArrowRows) -> np.ndarray:
    return (
        _get_column_array(rows, "factors")
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(rows), -1)
    )


class TopKAccumulator:
    """Tracks each query's top ``scores`` in descending order, along with their target indices."""

    def __init__(self, num_queries: int, count: int):
        self.scores = np.full((num_queries, count), -np.inf)
        self.targets = np.zeros((num_queries, count), np.int64)

    def offer(self, rows: np.ndarray, scores: np.ndarray, target_offset: int) -> None:
        """Merge the scores of consecutive targets into the top-k of the queries in ``rows``."""
        improves = scores.max(axis=1) > self.scores[rows, -1]
        rows, k = rows[improves], self.scores.shape[1]
        candidates = np.hstack([self.scores[rows], scores[improves]])
        previous = self.targets[rows]
        row_idx = np.arange(len(rows))
        for rank in range(k):
            best = candidates.argmax(axis=1)
            new_targets = target_offset + best - k
            self.scores[rows, rank] = candidates[row_idx, best]
            self.targets[rows, rank] = np.where(
                best < k, previous[row_idx, best % k], new_targets
            )
            candidates[row_idx, best] = -np.inf


class Shard:
    """A shard of ``target`` ids and their ``factors``, sorted by descending vector norm."""

    def __init__(self, targets: pa.Table):
        vectors = _to_factor_matrix(targets)
        norms = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((_get_column_array(targets, "target").to_numpy(), -norms))
        self._ids = _get_column_array(targets, "target").take(order)
        self._vectors = vectors[order]
        self._lengths = norms[order]

    def best(self, queries: ArrowRows, count: int) -> pa.Table:
        """Return each query's top targets that score above its ``floor`` and aren't ``excluded``.

        The ``seeker`` column holds the query id. A dot product can't exceed the product of the two
        norms, so a query stops at the first tile whose norms are too small to improve its top-k.
        """
        starts = range(0, len(queries), QUERIES_PER_BATCH)
        batches = (
            self._best(queries[start : start + QUERIES_PER_BATCH], count)
            for start in starts
        )
        return pa.Table.from_batches(batches, TOP_K_SCHEMA)

    def _best(self, queries: ArrowRows, count: int) -> pa.RecordBatch:
        vectors = _to_factor_matrix(queries)
        excluded = _get_column_array(queries, "excluded")
        norms = np.linalg.norm(vectors, axis=1)
        thresholds = _get_column_array(queries, "floor").to_numpy()
        mask_rows = np.repeat(
            np.arange(len(queries)), excluded.value_lengths().fill_null(0)
        )
        mask_cols = pc.index_in(excluded.flatten(), self._ids).to_numpy()

        top_k = TopKAccumulator(len(queries), count)
        for start in range(0, len(self._ids), TILE_SIZE):
            active = norms * self._lengths[start] > np.maximum(
                thresholds, top_k.scores[:, -1]
            )
            if not active.any():
                break
            scores = vectors[active] @ self._vectors[start : start + TILE_SIZE].T
            in_tile = (mask_cols // TILE_SIZE == start // TILE_SIZE) & active[mask_rows]
            scores[
                active.cumsum()[mask_rows[in_tile]] - 1, mask_cols[in_tile] - start
            ] = -np.inf
            top_k.offer(np.flatnonzero(active), scores, start)

        row, rank = np.nonzero(top_k.scores > thresholds[:, None])
        return pa.record_batch(
            {
                "seeker": _get_column_array(queries, "seeker").take(row),
                "place": pa.array(rank + 1, pa.int32()),
                "target": self._ids.take(top_k.targets[row, rank]),
                "score": top_k.scores[row, rank],
            }
        )
