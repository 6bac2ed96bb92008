"""Near-duplicate embedding detection using a product-quantised (IVF-PQ) index and exact reranking.

For unit vectors, a cosine threshold corresponds to a Euclidean radius. If two vectors within that
radius fall in different inverted lists, their distances to the boundary between the lists sum to
at most the radius. Probing across every boundary within half the radius therefore ensures that one
of them probes the other's list. Within a list, lookup tables give the distance to each encoded
vector. Candidates that may be in range, allowing for quantisation error, are reranked by cosine
similarity in double precision, so no similar pair is missed.

Lists are packed into shards of bounded size, and large lists are split across shards. Each vector
is sent only to the shards it probes. Tasks return counts and a spanning forest instead of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    forall,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from tallyloom.limits import IntSetting
from tallyloom.llm import arrays
from tallyloom.llm.components import with_components
from tallyloom.llm.quantizer import Quantizer, pad_or_truncate, train_quantizer
from tallyloom.llm.tables import discard, store
from tallyloom.operators.skew import lookup_join
from tallyloom.workspace import (
    MaterializedTable,
    frees_scratch,
    repartition_small_input,
)

VECTORS_PER_SHARD = IntSetting("spark.tallyloom.vectorsPerShard", 4_000)
# A shard's queries are split into tiles, each with up to about this many times the shard size.
QUERIES_PER_INDEXED_VECTOR = 4
VECTORS_PER_BATCH = 1_024
# Allows for rounding error, so that distance bounds never exclude a pair exactly at the threshold.
TOLERANCE = 1e-6
SEARCH_RESULT_SCHEMA = "vec_id long, links long, root long"


@dataclass(frozen=True)
class SimilaritySearchConfig:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    The index is trained on at most ``sample_size`` vectors and has about ``sqrt(n)`` inverted lists,
    capped at one per 16 sampled vectors. ``reach`` is the fraction of the radius within which
    neighbouring lists are probed: 0.5 finds every link, and lower values trade recall for speed.
    """

    threshold: float = 0.93
    reach: float = 0.5
    sample_size: int = 16_384

    @property
    def radius(self) -> float:
        """The Euclidean distance between two unit vectors at the similarity threshold."""
        return math.sqrt(2 - 2 * self.threshold) + TOLERANCE


@frees_scratch
def near_duplicate_vectors(
    embeddings: DataFrame, settings: SimilaritySearchConfig = SimilaritySearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings``.

    Only vectors with the same ``label`` and dimension are compared. ``n_links`` counts the other
    rows that a row is linked to. Each component is identified by its smallest id, which is kept.

    A row has no links if its id or label is null, or if its ``embedding`` is null, empty, all zeros
    or contains a null or non-finite element. Duplicate rows link to each other. Other columns are
    ignored, and empty input produces an empty result.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)"
    )
    dedup_key = struct(
        *(xxhash64(lit(salt), "label", "embedding") for salt in range(2))
    )
    keyed_vectors = store(
        repartition_small_input(embeddings).select(
            col("vec_id").cast("long"),
            when(is_valid & is_finite, dedup_key).alias("key"),
            xxhash64("label", size(vector)).alias("scope"),
            "embedding",
        )
    )
    unique_vectors = store(
        keyed_vectors.rows.dropna(subset="key")
        .groupBy("key", "scope")
        .agg(
            F.min("vec_id").alias("vec_id"),
            count("*").alias("copies"),
            any_value("embedding").alias("embedding"),
        )
    )
    matches = _search(unique_vectors, settings)

    link_counts_df = matches.rows.groupBy("vec_id").agg(F.sum("links").alias("links"))
    counts_by_key = store(
        unique_vectors.rows.join(link_counts_df, "vec_id", "left").selectExpr(
            "key", "vec_id AS root", "coalesce(links, 0) + copies - 1 AS n_links"
        )
    )
    joined_df = store(
        lookup_join(
            keyed_vectors.rows.select("vec_id", "key"),
            counts_by_key.rows,
            "key",
            "left",
        )
    ).rows
    edges_df = joined_df.select("vec_id", "root").union(
        matches.rows.select("vec_id", "root")
    )
    result_df = with_components(
        joined_df.select("vec_id", "n_links"), "vec_id", edges_df
    )
    return result_df.fillna({"n_links": 0})


def _search(
    unique_vectors: MaterializedTable, settings: SimilaritySearchConfig
) -> MaterializedTable:
    """Index the deduplicated vectors and query each one against the shards it probes."""
    sc = unique_vectors.rows.sparkSession.sparkContext
    quantizer_bc = sc.broadcast(tuple(_train_index(unique_vectors, settings)))
    vectors_df = repartition_small_input(unique_vectors.rows.drop("key"))
    schema = f"{vectors_df.schema.toDDL()}, home int, code binary, error double, probes array<int>"
    indexed = store(
        vectors_df.mapInArrow(
            lambda batches: _index_vectors(batches, quantizer_bc, settings), schema
        )
    )

    assignments = _stops(indexed.rows)
    queries_per_tile = QUERIES_PER_INDEXED_VECTOR * VECTORS_PER_SHARD.of(vectors_df)
    tile_counts = store(
        assignments.rows.groupBy("shard").agg(
            ceil(count("*") / queries_per_tile).alias("turns")
        )
    )
    tiles = (
        lookup_join(assignments.rows, tile_counts.rows, "shard")
        .withColumn("own", expr("pmod(xxhash64(vec_id, shard), turns)"))
        .withColumn(
            "turn", expr("explode(if(member, sequence(0L, turns - 1), array(own)))")
        )
        .selectExpr(
            "vec_id", "scope", "shard", "turn", "member", "turn = own AS visitor"
        )
        .join(indexed.rows, ["vec_id", "scope"])
        .groupBy("shard", "turn")
    )
    matches = store(
        tiles.applyInArrow(
            lambda tile: _search_tile(tile, quantizer_bc, settings),
            SEARCH_RESULT_SCHEMA,
        )
    )
    discard(indexed, assignments, tile_counts)
    return matches


def _train_index(
    unique_vectors: MaterializedTable, settings: SimilaritySearchConfig
) -> Quantizer:
    sample_key = xxhash64("key") / 2.0**64 + 0.5
    oversampled_df = unique_vectors.rows.filter(
        sample_key * unique_vectors.count <= 2 * settings.sample_size
    )
    sample = (
        oversampled_df.orderBy(sample_key)
        .limit(settings.sample_size)
        .select("embedding")
        .toArrow()
    )
    chunks = [
        unit_vectors
        for batch in sample.to_batches()
        for _, unit_vectors in _iter_unit_vectors(batch)
    ]
    chunks = chunks or [np.ones((1, 1))]
    dim = max(chunks, key=len).shape[1]
    points = np.concatenate(
        [pad_or_truncate(unit_vectors, dim) for unit_vectors in chunks]
    )
    return train_quantizer(
        points, max(1, min(math.isqrt(unique_vectors.count), len(points) // 16))
    )


def _stops(indexed_df: DataFrame) -> MaterializedTable:
    """Assign each vector to the shards it probes, with ``member`` set where it is indexed."""
    shard_size = VECTORS_PER_SHARD.of(indexed_df)
    running_total = F.sum("count").over(Window.partitionBy("scope").orderBy("home"))
    shard_ranges = store(
        indexed_df.groupBy("scope", "home")
        .count()
        .select(
            xxhash64("scope", "home").alias("list"),
            floor((running_total - col("count")) / shard_size).alias("first"),
            ceil(col("count") / shard_size).alias("shards"),
        )
    )
    probes_df = indexed_df.selectExpr(
        "vec_id", "scope", "home", "explode(probes) AS probe"
    )
    assignments = store(
        lookup_join(
            probes_df.withColumn("list", xxhash64("scope", "probe")),
            shard_ranges.rows,
            "list",
        )
        .withColumn("part", expr("explode(sequence(0L, shards - 1))"))
        .groupBy("vec_id", "scope", expr("xxhash64(scope, first + part) AS shard"))
        .agg(
            expr(
                "bool_or(probe = home AND part = pmod(xxhash64(vec_id), shards)) AS member"
            )
        )
    )
    discard(shard_ranges)
    return assignments


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack vectors of equal dimension as float64, scaled exactly so that squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _iter_unit_vectors(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split a batch into small chunks of equal dimension, and yield each with its unit vectors."""
    dims = batch["embedding"].value_lengths().to_numpy()
    for dim in np.unique(dims):
        same_dim_rows = batch.filter(dims == dim)
        for start in range(0, len(same_dim_rows), VECTORS_PER_BATCH):
            chunk = same_dim_rows.slice(start, VECTORS_PER_BATCH)
            matrix = _to_scaled_matrix(chunk["embedding"])
            yield chunk, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _index_vectors(
    batches: Iterator[pa.RecordBatch],
    quantizer_bc: Broadcast,
    settings: SimilaritySearchConfig,
) -> Iterator[pa.RecordBatch]:
    quantizer = Quantizer(*quantizer_bc.value)
    for batch in batches:
        for chunk, unit_vectors in _iter_unit_vectors(batch):
            points = quantizer.project(unit_vectors)
            list_ids, probe_mask = quantizer.probe(
                points, settings.reach * settings.radius
            )
            codes, errors = quantizer.encode(points, list_ids)
            probe_ids = np.nonzero(probe_mask)[1].astype(np.int32)
            probes = pa.ListArray.from_arrays(
                arrays.lengths_to_offsets(probe_mask.sum(axis=1)), probe_ids
            )
            index_columns = (
                list_ids.astype(np.int32),
                arrays.matrix_to_binary_array(codes),
                errors,
                probes,
            )
            names = [*chunk.column_names, "home", "code", "error", "probes"]
            yield pa.record_batch([*chunk.columns, *index_columns], names)


def _search_tile(
    tile: pa.Table, quantizer_bc: Broadcast, settings: SimilaritySearchConfig
) -> pa.Table:
    """Count links between a tile's query and member vectors, and group them with union-find."""
    (batch,) = tile.sort_by("vec_id").combine_chunks().to_batches()
    ids = batch["vec_id"].to_numpy()
    copies = batch["copies"].to_numpy()
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for queries, members in _find_similar_pairs(
        batch, Quantizer(*quantizer_bc.value), settings
    ):
        np.add.at(link_counts, queries, copies[members])
        np.add.at(link_counts, members, copies[queries])
        arrays.union_sets(roots, queries, members)
    return pa.table({"vec_id": ids, "links": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )


def _find_similar_pairs(
    batch: pa.RecordBatch, quantizer: Quantizer, settings: SimilaritySearchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of similar (query, member) pairs, per query chunk and inverted list.

    If two vectors probe each other's lists, the pair counts only when the earlier row is the query.
    """
    list_ids = batch["home"].to_numpy()
    errors = batch["error"].to_numpy()
    vectors = _to_scaled_matrix(batch["embedding"])
    norms = np.linalg.norm(vectors, axis=1)
    codes = arrays.flatten_binary_column(batch["code"])[0].reshape(len(batch), -1)
    probe_mask = np.zeros((len(quantizer.centroids), len(batch)), bool)
    probe_mask[
        batch["probes"].flatten().to_numpy(), batch["probes"].value_parent_indices()
    ] = True
    member_rows = np.flatnonzero(batch["member"])
    query_rows = np.flatnonzero(batch["visitor"])
    inverted_lists = {
        list_id: member_rows[list_ids[member_rows] == list_id]
        for list_id in np.unique(list_ids[member_rows])
    }

    for start in range(0, len(query_rows), VECTORS_PER_BATCH):
        chunk = query_rows[start : start + VECTORS_PER_BATCH]
        points = quantizer.project(vectors[chunk] / norms[chunk, None])
        tables = quantizer.lookup_tables(points)
        for list_id, members in inverted_lists.items():
            probing = np.flatnonzero(probe_mask[list_id, chunk])
            distances = quantizer.asymmetric_distances(
                points, tables, probing, list_id, codes[members]
            )
            is_candidate = distances <= (settings.radius + errors[members]) ** 2
            if not (has_candidates := is_candidate.any(axis=1)).any():
                continue
            queries = chunk[probing[has_candidates]]
            cosines = vectors[queries] @ vectors[members].T
            cosines /= np.outer(norms[queries], norms[members])
            should_count = (queries[:, None] < members) | ~probe_mask[
                list_ids[queries, None], members
            ]
            left, right = np.nonzero(
                is_candidate[has_candidates]
                & should_count
                & (cosines >= settings.threshold)
            )
            yield queries[left], members[right]
