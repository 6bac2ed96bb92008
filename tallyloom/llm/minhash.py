"""Near-duplicate detection with MinHash, LSH banding and connected components.

Documents whose signatures match in a band share a bucket. Such a candidate pair is linked if
enough signature values match and the exact Jaccard similarity of their shingle sets confirms it.

Candidate pairs are never materialized, and bucket sizes are not capped. Instead:

1. Identical shingle sets are deduplicated, so exact duplicates need no further comparison.
2. Each document is grouped under its *anchor*, the most connected document it shares a bucket
   with. Anchor groups are split into bounded blocks, and each block is compared together with the
   anchor. This resolves a near-duplicate cluster of any size in linear time.
3. The remaining candidates are compared two blocks at a time: documents that share a bucket
   across anchor groups, and members of a large group that were not connected to its anchor.

A *cell* is a set of documents compared together: a block plus its anchor, or the candidates from
a pair of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    substring,
    xxhash64,
)

from tallyloom.limits import IntSetting
from tallyloom.llm import arrays
from tallyloom.llm.components import with_components
from tallyloom.llm.tables import (
    join_annotations,
    discard,
    prepare_for_python_tasks,
    store,
)
from tallyloom.llm.words import hash_ngrams, mix64, split_words
from tallyloom.operators.skew import lookup_join, with_key_aggregates
from tallyloom.workspace import MaterializedTable, frees_scratch

# Upper bounds on the average number of shingles and documents per block.
SHINGLES_PER_BLOCK = IntSetting("spark.tallyloom.shinglesPerBlock", 500_000)
DOCUMENTS_PER_BLOCK = 120
# Small enough that a slice's shingles stay in the CPU cache across all hash functions.
SLICE_BYTES = 256 * 2**10
SKETCH_SCHEMA = "doc_id long, n_shingles long, set_key binary, signature binary"


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for linking documents with a Jaccard similarity of at least ``percent`` percent.

    The number of bands and the minimum signature agreement are each chosen so that the false
    negative probability for a pair exactly at the threshold is at most ``miss_chance``.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss_chance: float = 1e-6
    seed: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must lie between 1 and 100")

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @property
    def hashes(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_rows

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching MinHash values required for an exact comparison."""
        n, p = self.hashes, self.percent / 100
        if p == 1:
            return n
        log_combs = (math.log(math.comb(n, k)) for k in range(n + 1))
        log_probs = (
            log_comb + k * math.log(p) + (n - k) * math.log1p(-p)
            for k, log_comb in enumerate(log_combs)
        )
        return sum(
            tail_prob <= self.miss_chance
            for tail_prob in accumulate(map(math.exp, log_probs))
        )


@frees_scratch
def near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Documents are compared by their distinct shingles; a text shorter than the shingle size is a
    single shingle. Each connected component is labelled with its smallest id, and that document
    is kept.

    A null or blank text has no shingles and no links. A row with a null id has no links either
    and is kept, with a null component. Rows with the same id are treated as one document and get
    the same component. Texts are not truncated, and the similarity threshold is inclusive. Other
    columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = store(
        prepare_for_python_tasks(texts).mapInArrow(
            partial(_compute_sketches, settings), SKETCH_SCHEMA
        )
    )
    valid_sketches = sketches.rows.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = store(
        valid_sketches.groupBy("set_key").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            F.max("n_shingles").alias("weight"),
            any_value("signature").alias("signature"),
        )
    )
    canonical_docs = distinct_sets.rows.filter("copies > 1").selectExpr(
        "set_key", "doc_id AS root"
    )
    exact_duplicates = lookup_join(
        valid_sketches.select("set_key", "doc_id"), canonical_docs, "set_key"
    )

    candidates = _assign_anchors(distinct_sets.rows, settings)
    candidate_ids = candidates.rows.select("doc_id")
    contents = store(
        join_annotations(texts, candidate_ids, candidates.count, "left_semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
        .join(
            join_annotations(
                distinct_sets.rows, candidate_ids, candidates.count, "left_semi"
            ),
            "doc_id",
        )
        .select("doc_id", "text", "signature")
    )
    anchor_groups = _assign_blocks(candidates.rows, "anchor")
    anchor_group_links = _search(
        _build_anchor_group_cells(anchor_groups), contents.rows, settings
    )
    remaining_cells = _build_remaining_cells(anchor_groups, anchor_group_links.rows)
    remaining_links = _search(remaining_cells.rows, contents.rows, settings)

    shingle_counts = store(sketches.rows.select("doc_id", "n_shingles"))
    links = (
        exact_duplicates.select("doc_id", "root")
        .union(anchor_group_links.rows)
        .union(remaining_links.rows)
    )
    return with_components(shingle_counts.rows, "doc_id", links)


def _assign_anchors(
    distinct_sets: DataFrame, settings: MinHashConfig
) -> MaterializedTable:
    """Return the documents that share LSH buckets, with those ``buckets`` and their ``anchor``."""
    band_bytes = 2 * settings.band_rows
    band_hashes = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(settings.bands)
    ]
    bucket_entries = distinct_sets.select(
        "doc_id", "weight", explode(array(*band_hashes)).alias("bucket")
    )
    ranked = store(
        with_key_aggregates(bucket_entries, "bucket", count=count("*"))
        .filter("count > 1")
        .groupBy("doc_id", "weight")
        .agg(F.sum("count").alias("company"), collect_list("bucket").alias("buckets"))
        .selectExpr(
            "doc_id",
            "weight",
            "struct(company, xxhash64(doc_id) AS lot, doc_id) AS rank",
            "explode(buckets) AS bucket",
        )
    )
    candidates = store(
        with_key_aggregates(ranked.rows, "bucket", leader=F.max("rank"))
        .groupBy("doc_id")
        .agg(
            F.max("weight").alias("weight"),
            F.max("leader")["doc_id"].alias("anchor"),
            collect_list("bucket").alias("buckets"),
        )
    )
    discard(ranked)
    return candidates


def _assign_blocks(candidates: DataFrame, key: str) -> DataFrame:
    """Hash-partition each ``key`` group into ``blocks``, based on shingle and document counts."""
    blocks_for_shingles = F.sum("weight") / SHINGLES_PER_BLOCK.of(candidates)
    required_blocks = ceil(
        greatest(blocks_for_shingles, count("*") / DOCUMENTS_PER_BLOCK)
    )
    block_counts = candidates.groupBy(key).agg(
        least(required_blocks, count("*")).alias("blocks")
    )
    return (
        lookup_join(
            candidates, store(block_counts.filter("blocks > 1")).rows, key, "left"
        )
        .fillna({"blocks": 1})
        .withColumn("block", expr("pmod(xxhash64(doc_id), blocks)"))
    )


def _build_anchor_group_cells(anchor_groups: DataFrame) -> DataFrame:
    """Build one cell per block, replicating the group's anchor into each."""
    cell_expr = "xxhash64(anchor, block) AS cell"
    non_anchors = anchor_groups.filter("doc_id != anchor").selectExpr(
        cell_expr, "doc_id", "false AS leads"
    )
    anchors = anchor_groups.selectExpr(cell_expr, "anchor", "true").distinct()
    return non_anchors.union(anchors).withColumn("known_root", col("doc_id"))


def _build_remaining_cells(
    anchor_groups: DataFrame, links: DataFrame
) -> MaterializedTable:
    """Build one cell per unresolved block pair, containing the documents that share buckets.

    Each anchor group is split into two subgroups (``party``). In the ``closed`` subgroup, every
    pair of members has already been compared or connected.
    """
    anchor_links = links.selectExpr(
        "doc_id", "root AS anchor", "true AS settled"
    ).distinct()
    subgroups = store(
        anchor_groups.join(anchor_links, ["doc_id", "anchor"], "left")
        .withColumn(
            "closed", expr("settled IS NOT NULL OR doc_id = anchor OR blocks = 1")
        )
        .selectExpr(
            "doc_id",
            "weight",
            "buckets",
            "closed",
            "xxhash64(anchor, closed) AS party",
            "if(settled, anchor, doc_id) AS known_root",
        )
    )
    bucket_entries = _assign_blocks(subgroups.rows, "party").withColumn(
        "bucket", explode("buckets")
    )
    bucket_subgroups = store(
        bucket_entries.selectExpr(
            "bucket", "party AS host", "blocks AS hosts"
        ).distinct()
    )
    cells = store(
        lookup_join(bucket_entries.drop("buckets"), bucket_subgroups.rows, "bucket")
        .filter("host != party OR NOT closed")
        .selectExpr(
            "doc_id", "known_root", "xxhash64(party, block) AS own", "host", "hosts"
        )
        .distinct()
        .withColumn("block", expr("explode(sequence(0L, hosts - 1))"))
        .withColumn("other", xxhash64("host", "block"))
        .selectExpr(
            "xxhash64(least(own, other), greatest(own, other)) AS cell",
            "doc_id",
            "false AS leads",
            "known_root",
        )
    )
    discard(subgroups, bucket_subgroups)
    return cells


def _search(
    cells: DataFrame, contents: DataFrame, settings: MinHashConfig
) -> MaterializedTable:
    """Return a spanning forest of each cell's near-duplicates as ``doc_id`` to ``root`` links."""
    docs_by_cell = lookup_join(cells, contents, "doc_id").groupBy("cell")
    return store(
        docs_by_cell.applyInArrow(
            lambda cell: _build_spanning_forest(cell, settings),
            "doc_id long, root long",
        )
    )


def _compute_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes and the per-text offsets."""
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that shingles never span texts and short texts still form one shingle.
    padded_offsets = words.offsets + size * np.arange(len(texts) + 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes
    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    shingles = hash_ngrams(padded, size)[
        arrays.concat_ranges(padded_offsets[:-1], shingle_counts)
    ]

    offsets = arrays.lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    distinct_mask = np.ones(len(shingles) + 1, bool)
    distinct_mask[1:-1] = shingles[1:] != shingles[:-1]
    distinct_mask[offsets] = True
    return (
        shingles[distinct_mask[:-1]],
        arrays.lengths_to_offsets(distinct_mask[:-1])[offsets],
    )


def _compute_sketches(
    settings: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each document's MinHash signature and a 128-bit fingerprint of its shingle set.

    Signatures use multiply-add-shift hashing and keep 16 bits of each minimum.
    """
    hash_params = np.random.default_rng(settings.seed).integers(
        0, 2**64, (settings.hashes, 2), np.uint64
    )
    for batch in arrays.split_batches_by_bytes(batches, "text", SLICE_BYTES):
        shingles, offsets = _compute_shingle_sets(batch["text"], settings.shingle_words)
        set_sizes = np.diff(offsets)
        nonempty_indices = np.flatnonzero(set_sizes)
        starts = offsets[nonempty_indices]
        inputs = shingles >> 32
        hashed = np.empty_like(shingles)
        min_hashes = np.empty((settings.hashes, len(nonempty_indices)), np.uint64)
        for (multiplier, addend), row in zip(hash_params, min_hashes, strict=True):
            np.multiply(inputs, multiplier, out=hashed)
            hashed += addend
            np.minimum.reduceat(hashed, starts, out=row)

        signatures = np.zeros((len(batch), settings.hashes), np.uint16)
        signatures[nonempty_indices] = min_hashes.T >> 32
        set_keys = np.zeros((len(batch), 2), np.uint64)
        set_keys[nonempty_indices] = np.add.reduceat(
            [shingles, mix64(shingles)], starts, axis=1
        ).T
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": set_sizes,
                "set_key": arrays.matrix_to_binary_array(set_keys),
                "signature": arrays.matrix_to_binary_array(signatures),
            }
        )


def _build_spanning_forest(cell: pa.Table, settings: MinHashConfig) -> pa.Table:
    """Link the near-duplicates in one cell, skipping pairs that are already connected."""
    sorted_cell = cell.sort_by([("leads", "descending"), ("doc_id", "ascending")])
    (docs,) = sorted_cell.combine_chunks().to_batches()
    signatures = arrays.flatten_binary_column(docs["signature"], np.uint16)[0].reshape(
        len(docs), -1
    )
    shingles, offsets = _compute_shingle_sets(docs["text"], settings.shingle_words)
    distinct_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
    set_sizes = np.diff(offsets)
    last_doc_by_shingle = np.full(len(distinct_shingles), -1, np.int32)
    known_roots = docs["known_root"].to_numpy()
    _, initial_roots, component_indices = np.unique(
        known_roots, return_index=True, return_inverse=True
    )
    roots = initial_roots[component_indices]

    for i in np.flatnonzero(set_sizes[:-1]):
        candidates = i + np.flatnonzero((roots[i:] != roots[i]) & (set_sizes[i:] > 0))
        hash_matches = signatures[candidates] == signatures[i]
        has_min_agreement = (
            hash_matches.sum(axis=1, dtype=np.int32) >= settings.least_agreement
        )
        matches_by_band = hash_matches[has_min_agreement].reshape(
            -1, settings.bands, settings.band_rows
        )
        candidates = candidates[has_min_agreement][
            matches_by_band.all(axis=2).any(axis=1)
        ]
        if not len(candidates):
            continue
        last_doc_by_shingle[shingle_ids[offsets[i] : offsets[i + 1]]] = i
        is_shared = (
            last_doc_by_shingle[
                shingle_ids[
                    arrays.concat_ranges(offsets[candidates], set_sizes[candidates])
                ]
            ]
            == i
        )
        intersection_sizes = np.add.reduceat(
            is_shared,
            arrays.lengths_to_offsets(set_sizes[candidates])[:-1],
            dtype=np.int64,
        )
        duplicates = candidates[
            100 * intersection_sizes
            >= settings.percent
            * (set_sizes[i] + set_sizes[candidates] - intersection_sizes)
        ]
        arrays.union_sets(roots, np.full(len(duplicates), i), duplicates)

    merged_roots = initial_roots[roots[initial_roots] != initial_roots]
    return pa.table(
        {"doc_id": known_roots[merged_roots], "root": known_roots[roots[merged_roots]]}
    )
