"""Pack document pieces into training sequences using best-fit decreasing, with optimality bounds.

Pieces are hash-partitioned into groups of bounded size, and each partition is packed
independently. Dual-feasible functions give a lower bound on the number of sequences a partition
needs; a partition that meets its bound is optimal and final. In the other partitions, underfilled
sequences are reshuffled into new partitions and repacked. A repacking is accepted only if it
reduces the sequence count.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyloom.llm.arrays import lengths_to_offsets
from tallyloom.llm.tables import discard, store, unpack_row, pack_row
from tallyloom.operators.skew import SLICE, find_hot_keys
from tallyloom.workspace import MaterializedTable

# Step counts to try for the rounding functions of Fekete and Schepers (2001).
ROUNDING_STEPS = range(1, 21)
PLACEMENT_SCHEMA = """
    item long, lot long, length long, partition long,
    sequence_id long, sequence_lot long, offset long, is_open boolean, improved boolean, gap long"""


@dataclass(frozen=True)
class PackingResult:
    """The ``pieces`` with their placements, and optimality ``certificates`` per final partition.

    A certificate holds a partition's number of ``sequences`` and a ``lower_bound`` on that number.
    """

    pieces: DataFrame
    certificates: DataFrame


def pack(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = 10_000,
    max_repacks: int = 3,
) -> PackingResult:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``, aiming for few sequences.

    ``pieces`` must have a ``length`` column of at most ``capacity``; null is treated as 0. Input
    columns are preserved unless an output column overwrites them. Duplicate rows are separate
    pieces. Ties in length are broken by row hash. Empty input produces no sequences.
    """
    length = coalesce(col("length").cast("long"), lit(0)).alias("length")
    hashable_cols = [
        f"`{name}`" for name, dtype in pieces.dtypes if "map<" not in dtype
    ]
    items = store(
        pieces.select(
            pack_row(), length, xxhash64(*hashable_cols).alias("lot")
        ).withColumn("item", monotonically_increasing_id()),
        misfits=count_if(~col("length").between(0, capacity)),
    )
    if items.figures["misfits"]:
        raise ValueError(
            f"{items.figures['misfits']} pieces don't fit {capacity} tokens"
        )

    pass_ids = count()

    def repack(
        candidates: DataFrame, num_pieces: int, *partition_cols: Column | str
    ) -> MaterializedTable:
        num_partitions = lit(max(1, math.ceil(num_pieces / pieces_per_partition)))
        partition_id = pmod(xxhash64(*partition_cols), num_partitions) * (
            max_repacks + 1
        ) + next(pass_ids)
        groups = candidates.withColumn("partition", partition_id).groupBy("partition")
        packed = groups.applyInArrow(
            lambda group: _repack(group, capacity), PLACEMENT_SCHEMA
        )
        return store(packed, open=count_if("is_open"), improved=bool_or("improved"))

    # Start with one sequence per piece. Salt heavily duplicated pieces to avoid partition skew.
    singletons = items.rows.selectExpr(
        "item", "lot", "length", "item AS sequence_id", "0L AS offset"
    )
    last_pass = repack(
        find_hot_keys(singletons, "lot").deal(singletons, "lot"),
        items.count,
        "lot",
        SLICE,
    )
    passes = [last_pass]
    while (
        len(passes) <= max_repacks
        and last_pass.figures["open"]
        and last_pass.figures["improved"]
    ):
        candidates = last_pass.rows.filter("is_open")
        last_pass = repack(
            candidates, last_pass.figures["open"], "sequence_lot", lit(len(passes))
        )
        passes.append(last_pass)

    # After a reshuffle a partition retains only full sequences, so its optimality gap is zero.
    closed = [
        result.rows.filter("NOT is_open").withColumn("gap", lit(0))
        for result in passes[:-1]
    ]
    placements = reduce(DataFrame.unionByName, closed, last_pass.rows)
    placements = placements.select("item", "partition", "sequence_id", "offset", "gap")
    packed = store(items.rows.select("item", "row").join(placements, "item")).rows
    discard(items, *passes)
    num_sequences = count_distinct("sequence_id")
    return PackingResult(
        unpack_row(packed, sequence_id=col("sequence_id"), offset=col("offset")),
        packed.groupBy("partition").agg(
            num_sequences.alias("sequences"),
            (num_sequences - F.max("gap")).alias("lower_bound"),
        ),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and piece ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (done, ids) -> concat(done, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def pack_best_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Place each item in order in the fullest bin with room, returning (bin, offset) pairs."""
    bins_by_space: list[tuple[int, int]] = []
    placements, bin_ids = [], count()
    for length in lengths:
        best_index = bisect_left(bins_by_space, (length, 0))
        free_space, bin_id = (
            bins_by_space.pop(best_index)
            if best_index < len(bins_by_space)
            else (capacity, next(bin_ids))
        )
        placements.append((bin_id, capacity - free_space))
        insort(bins_by_space, (free_space - length, bin_id))
    return placements


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed for a non-empty array of lengths.

    A dual-feasible function transforms lengths so that items that fit in a bin together still do,
    which makes the transformed total a valid bound. Here, lengths below a threshold map to zero,
    lengths above ``capacity - threshold`` map to a full bin, and the rest are rounded to discrete
    steps. All thresholds are tried.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.append(0, np.minimum(sizes, (capacity + 1) // 2))
    low = np.searchsorted(sizes, thresholds)
    high = np.searchsorted(sizes, capacity - thresholds, "right")
    num_large = len(lengths) - lengths_to_offsets(counts)[high]

    transforms = [(sizes, capacity)]
    for steps in ROUNDING_STEPS:
        quotient, remainder = np.divmod((steps + 1) * sizes, capacity)
        transforms.append(
            (
                np.where(remainder == 0, steps * sizes, quotient * capacity),
                steps * capacity,
            )
        )
    bound = 1
    for scaled_sizes, scaled_capacity in transforms:
        prefix_sums = lengths_to_offsets(scaled_sizes * counts)
        bound = max(
            bound,
            int(
                np.max(
                    num_large
                    - (prefix_sums[low] - prefix_sums[high]) // scaled_capacity
                )
            ),
        )
    return bound


def _repack(pieces: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition if that uses fewer sequences, and flag pieces for the next pass."""
    pieces = pieces.sort_by("item").sort_by(
        [("length", "descending"), ("lot", "ascending")]
    )
    lengths = pieces["length"].to_numpy()
    row_hashes = pieces["lot"].to_numpy()
    sequence_ids, bins = np.unique(
        pieces["sequence_id"].to_numpy(), return_inverse=True
    )
    offsets = pieces["offset"].to_numpy()
    new_bins, new_offsets = np.array(pack_best_fit(lengths.tolist(), capacity)).T
    if improved := new_bins.max() < bins.max():
        bins, offsets = new_bins, new_offsets

    gap = bins.max() + 1 - lower_bound(lengths, capacity)
    sequence_hashes = np.zeros(len(sequence_ids), np.int64)
    np.add.at(sequence_hashes, bins, row_hashes)
    return pa.table(
        {name: pieces[name] for name in ("item", "lot", "length", "partition")}
        | {
            "sequence_id": sequence_ids[bins],
            "sequence_lot": sequence_hashes[bins],
            "offset": offsets,
            "is_open": (gap > 0) & (np.bincount(bins, lengths) < capacity)[bins],
            "improved": np.full(len(bins), improved),
            "gap": np.full(len(bins), gap),
        }
    )
