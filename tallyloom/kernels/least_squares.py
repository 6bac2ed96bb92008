"""Batched solvers for many small ridge regression problems, using their normal equations.

Each problem is packed into one row of sums: the upper triangle of its Gram matrix, followed by
its right-hand side. Rows from different partitions of a problem's data are merged by addition.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate number of ratings that a task processes at once.
RATINGS_PER_BATCH = 30_000


class Ratings(NamedTuple):
    """Ratings aggregated per pair: the indices of both ids, the rating count and the rating sum."""

    own: np.ndarray
    other: np.ndarray
    counts: np.ndarray
    totals: np.ndarray


def count_normal_equation_terms(rank: int) -> int:
    """Return the number of sums in the packed normal equations for ``rank`` unknowns."""
    return rank * (rank + 3) // 2


def solve_ridge(sums: pa.Array, penalties: pa.Array) -> pa.Array:
    """Solve each row of packed normal equations, with its penalty added to the diagonal."""
    values = sums.flatten().to_numpy().reshape(len(sums), -1)
    rank = (math.isqrt(9 + 8 * values.shape[1]) - 3) // 2
    rows, columns = np.triu_indices(rank)
    matrices = np.empty((len(sums), rank, rank))
    matrices[:, rows, columns] = matrices[:, columns, rows] = values[:, :-rank]
    matrices += penalties.to_numpy()[:, None, None] * np.eye(rank)
    return _to_list_array(np.linalg.solve(matrices, values[:, -rank:, None])[:, :, 0])


def solve_block(ratings: pa.Table, known: pa.Table, penalty: float) -> pa.Table:
    """Solve for the ``factors`` of each ``id`` in a ratings block, holding ``known`` fixed.

    Ids that span several blocks (``is_split``) also get their partial ``sums``. ``blocks`` lists
    the opposite side's blocks that contain the id's ratings.
    """
    ids, first_rows, own = np.unique(
        ratings["id"].to_numpy(), return_index=True, return_inverse=True
    )
    fixed = _to_factor_matrix(known).take(
        pc.index_in(ratings["other"], known["id"]).to_numpy(), axis=1
    )
    counts = ratings["count"].to_numpy()
    totals = ratings["total"].to_numpy()
    sums = _compute_normal_equation_sums(own, fixed, counts, totals)
    rating_counts = np.bincount(own, counts)
    id_idx, blocks = np.divmod(
        np.unique(own << 32 | ratings["other_block"].to_numpy()), 1 << 32
    )
    return pa.table(
        {
            "id": ids,
            "rating_count": rating_counts.astype(np.int64),
            "factors": solve_ridge(sums, pa.array(penalty * rating_counts)),
            "blocks": pa.ListArray.from_arrays(
                np.append(0, np.bincount(id_idx).cumsum()), blocks
            ),
            "sums": pc.if_else(ratings["is_split"].take(first_rows), sums, None),
        }
    )


def solve_lists(
    batches: Iterable[pa.RecordBatch], known: pa.Table, penalty: float
) -> Iterator[pa.RecordBatch]:
    """Solve for each ``id``'s ``factors`` from its ``ratings``. ``known`` must be sorted by id."""
    return (solved for solved, _ in _iter_solved_batches(batches, known, penalty))


def opposite_sums(
    batches: Iterable[pa.RecordBatch],
    known: pa.Table,
    penalty: float,
    part: int = 0,
    parts: int = 1,
) -> Iterator[pa.RecordBatch]:
    """Yield the partial ``sums`` that the ``solve_lists`` results contribute to each ``known`` id.

    The ids are split into ``parts`` ranges. Only the sums for range ``part`` are held and returned.
    """
    start, end = (len(known) * boundary // parts for boundary in (part, part + 1))
    ids = known["id"].to_numpy()[start:end]
    sums = np.zeros((count_normal_equation_terms(len(known["factors"][0])), len(ids)))
    counts = np.zeros(len(ids))
    for solved, ratings in _iter_solved_batches(batches, known, penalty):
        if parts > 1:
            in_range = np.flatnonzero((start <= ratings.other) & (ratings.other < end))
            ratings = Ratings(*(column[in_range] for column in ratings))
            ratings = ratings._replace(other=ratings.other - start)
        fixed = _to_factor_matrix(solved).take(ratings.own, axis=1)
        for row, term in zip(
            sums, _terms(fixed, ratings.counts, ratings.totals), strict=True
        ):
            np.add.at(row, ratings.other, term)
        np.add.at(counts, ratings.other, ratings.counts)
    rated = np.flatnonzero(counts)
    for chunk in np.array_split(rated, 1 + len(rated) // RATINGS_PER_BATCH):
        columns = (
            ids[chunk],
            counts[chunk].astype(np.int64),
            _to_list_array(sums.T[chunk]),
        )
        yield pa.record_batch(list(columns), names=["id", "rating_count", "sums"])


def _iter_solved_batches(
    batches: Iterable[pa.RecordBatch], known: pa.Table, penalty: float
) -> Iterator[tuple[pa.RecordBatch, Ratings]]:
    """Yield small batches of solved ids with their ratings, reusing ``factors`` if present."""
    ids = known["id"].to_numpy()
    fixed = _to_factor_matrix(known)
    for batch in _split_batches(batches):
        other, counts, totals = (
            field.to_numpy() for field in batch["ratings"].flatten().flatten()
        )
        own = np.repeat(np.arange(len(batch)), batch["ratings"].value_lengths())
        ratings = Ratings(
            own, np.searchsorted(ids, other), counts.astype(float), totals
        )
        rating_counts = np.bincount(own, counts)
        if "factors" in batch.column_names:
            factors = batch["factors"]
        else:
            sums = _compute_normal_equation_sums(
                own, fixed.take(ratings.other, axis=1), ratings.counts, totals
            )
            factors = solve_ridge(sums, pa.array(penalty * rating_counts))
        columns = [batch["id"], pa.array(rating_counts.astype(np.int64)), factors]
        yield pa.record_batch(columns, names=["id", "rating_count", "factors"]), ratings


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = batch["ratings"].offsets.to_numpy()[:-1] // RATINGS_PER_BATCH
        for start, end in pairwise(
            [*np.unique(chunk_ids, return_index=True)[1], len(batch)]
        ):
            yield batch[start:end]


def _terms(
    fixed: np.ndarray, counts: np.ndarray, totals: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the rated pairs' contributions to each normal equation term, in packed order."""
    weighted = fixed * counts
    yield from (
        weighted[i] * fixed[j]
        for i, j in zip(*np.triu_indices(len(fixed)), strict=True)
    )
    yield from (totals * component for component in fixed)


def _compute_normal_equation_sums(
    own: np.ndarray, fixed: np.ndarray, counts: np.ndarray, totals: np.ndarray
) -> pa.Array:
    terms = _terms(fixed, counts, totals)
    return _to_list_array(np.column_stack([np.bincount(own, term) for term in terms]))


def _to_factor_matrix(vectors: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert ``factors`` to a matrix with one column per input row."""
    return (
        pc.list_flatten(vectors["factors"])
        .to_numpy()
        .reshape(len(vectors), -1)
        .T.copy()
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        matrix.shape[1] * np.arange(len(matrix) + 1), matrix.ravel()
    )
