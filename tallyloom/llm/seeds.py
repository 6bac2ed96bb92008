"""Match every seed (word k-mer) in a corpus to its first occurrence.

There are as many seeds as words, so they are shuffled as binary payloads with many seeds per row:

1. Each corpus slice sends only its local first occurrence of a seed to that seed's bucket. A
   bucket therefore receives at most one candidate per seed and slice, however frequent the seed.
2. Each bucket finds the global first occurrence (the source) of each seed and returns it to the
   slices that sent the other candidates.
3. Each slice propagates that source to its local duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from tallyloom.limits import IntSetting
from tallyloom.llm import arrays
from tallyloom.llm.tables import discard, prepare_for_python_tasks, store
from tallyloom.llm.words import hash_ngrams, split_words
from tallyloom.workspace import MaterializedTable, is_small

SLICE_BYTES = 2**20
# The seeds are several times the size of the text, so they are matched one shard at a time.
SEED_SHARES = 4
# Each bucket holds roughly the number of seeds found in this many bytes of text.
TEXT_BYTES_PER_BUCKET = IntSetting("spark.tallyloom.textBytesPerBucket", 2 * 2**20)

# Each field gets its own column, which compresses much faster than interleaved fields.
PAYLOAD_DTYPES = {
    "seeds": np.int64,
    "doc_ids": np.int64,
    "starts": np.int32,
    "source_ids": np.int64,
    "source_starts": np.int32,
}
PAYLOAD_SCHEMA = "slice long, bucket long, " + ", ".join(
    f"{name} binary" for name in PAYLOAD_DTYPES
)
# ``matches`` is a flattened array of (``start``, ``source_id``, ``source_start``) triples.
MATCHES_SCHEMA = "doc_id long, matches array<long>"
LOCAL_REPEATS_BUCKET = -1
# A candidate (offer) has the first three fields; a link to a source has all five.
SEED, DOC_ID, START, SOURCE_ID, SOURCE_START = range(5)
OFFER_WIDTH, LINK_WIDTH = 3, 5


def match_to_first_occurrences(
    texts: DataFrame, seed_words: int
) -> list[MaterializedTable]:
    """Match duplicate seeds to their first occurrence, as one ``MATCHES_SCHEMA`` table per shard."""
    num_shards = 1 if is_small(texts) else SEED_SHARES
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    buckets = math.ceil(total_bytes / num_shards / TEXT_BYTES_PER_BUCKET.of(texts))
    tables = []
    for shard in range(num_shards):
        emit_candidates = partial(_offers, seed_words, shard, num_shards, buckets)
        payloads = store(
            prepare_for_python_tasks(texts).mapInArrow(emit_candidates, PAYLOAD_SCHEMA)
        )
        is_local = col("bucket") == LOCAL_REPEATS_BUCKET
        global_links = (
            payloads.rows.filter(~is_local)
            .groupBy("bucket")
            .applyInArrow(_resolve_bucket_duplicates, PAYLOAD_SCHEMA)
        )
        links = global_links.union(payloads.rows.filter(is_local))
        tables.append(
            store(
                links.groupBy("slice").applyInArrow(
                    _assemble_slice_matches, MATCHES_SCHEMA
                )
            )
        )
        discard(payloads)
    return tables


def _offers(
    seed_words: int,
    share: int,
    shares: int,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each slice's candidates and local duplicates for shard ``share`` of ``shares``."""
    slices = arrays.split_batches_by_bytes(batches, "text", SLICE_BYTES)
    for slice_id, batch in enumerate(
        slices, start=TaskContext.get().partitionId() << 32
    ):
        words = split_words(batch["text"])
        ngram_hashes = hash_ngrams(words.hashes, seed_words).view(np.int64)
        positions = np.flatnonzero(
            ngram_hashes - ngram_hashes // shares * shares == share
        )
        rows = np.repeat(
            np.arange(len(batch)), np.diff(np.searchsorted(positions, words.offsets))
        )
        within_doc = positions + seed_words <= words.offsets[rows + 1]
        positions = positions[within_doc]
        rows = rows[within_doc]
        starts = positions - words.offsets[rows]
        occurrences = np.stack(
            [ngram_hashes[positions], batch["doc_id"].to_numpy()[rows], starts]
        )
        is_first, local_links = _find_first_occurrences(occurrences)
        candidates = occurrences.compress(is_first, axis=1)
        bucketed_entries = (
            (candidates[SEED] // shares % buckets, candidates),
            (np.full_like(local_links[SEED], LOCAL_REPEATS_BUCKET), local_links),
        )
        for bucket_ids, payloads in (
            _serialize_payloads(*group) for group in bucketed_entries
        ):
            yield pa.record_batch(
                {"slice": np.full(len(bucket_ids), slice_id), "bucket": bucket_ids}
                | payloads
            )


def _resolve_bucket_duplicates(parcels: pa.Table) -> pa.Table:
    """Link a bucket's duplicate candidates to their global first occurrence, grouped by slice."""
    candidates, sizes = _deserialize_payloads(parcels, OFFER_WIDTH)
    is_first, links = _find_first_occurrences(candidates)
    slice_ids, payloads = _serialize_payloads(
        np.repeat(parcels["slice"].to_numpy(), sizes)[~is_first], links
    )
    bucket = pa.repeat(parcels["bucket"][0], len(slice_ids))
    return pa.table({"slice": slice_ids, "bucket": bucket} | payloads)


def _assemble_slice_matches(parcels: pa.Table) -> pa.Table:
    """Merge a slice's global links and local duplicates into per-document matches."""
    is_local = parcels["bucket"].to_numpy() == LOCAL_REPEATS_BUCKET
    global_links, _ = _deserialize_payloads(parcels.filter(~is_local), LINK_WIDTH)
    local_links, _ = _deserialize_payloads(parcels.filter(is_local), LINK_WIDTH)
    global_indices = (
        pc.index_in(local_links[SEED], pa.array(global_links[SEED]))
        .fill_null(-1)
        .to_numpy()
    )
    links = np.hstack([local_links, global_links])
    matched_indices = np.flatnonzero(global_indices >= 0)
    links[SOURCE_ID:, matched_indices] = global_links[
        SOURCE_ID:, global_indices[matched_indices]
    ]
    # Drop self-links: rows with the same doc_id can emit the same position twice.
    links = links.compress(
        (links[DOC_ID:SOURCE_ID] != links[SOURCE_ID:]).any(axis=0), axis=1
    )
    doc_ids, values, offsets = _group_by_key(links[DOC_ID], links[START:])
    matches = pa.ListArray.from_arrays(len(values) * offsets, values.T.ravel())
    return pa.table({"doc_id": doc_ids, "matches": matches})


def _find_first_occurrences(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of each seed's first occurrence, and links from later occurrences to it."""
    order = _find_duplicate_candidates(occurrences[SEED])
    seeds, doc_ids, starts = occurrences.take(order, axis=1)
    run_offsets = arrays.find_run_offsets(seeds)
    run_lengths = np.diff(run_offsets)
    is_min = np.ones(len(order), bool)
    for key in doc_ids, starts, order:
        masked_key = np.where(is_min, key, np.iinfo(np.int64).max)
        run_min = np.repeat(
            np.minimum.reduceat(masked_key, run_offsets[:-1]), run_lengths
        )
        is_min &= key == run_min
    source_indices = np.empty_like(occurrences[SEED])
    is_first = np.ones_like(occurrences[SEED], bool)
    source_indices[order], is_first[order] = run_min, is_min
    duplicate_indices = np.flatnonzero(~is_first)
    link_fields = occurrences.take(duplicate_indices, axis=1), occurrences[
        DOC_ID:
    ].take(source_indices[duplicate_indices], axis=1)
    return is_first, np.vstack(link_fields)


def _find_duplicate_candidates(seeds: np.ndarray) -> np.ndarray:
    """Return the positions of all duplicated seeds, plus a few false positives, sorted by seed.

    ``np.sort`` is much faster than ``np.argsort``, so positions are packed into the low bits.
    """
    index_bits = len(seeds).bit_length()
    packed = np.sort(seeds >> index_bits << index_bits | np.arange(len(seeds)))
    same_prefix = np.zeros(len(seeds) + 1, bool)
    same_prefix[1:-1] = (packed[1:] ^ packed[:-1]) >> index_bits == 0
    positions = packed[same_prefix[1:] | same_prefix[:-1]] & (2**index_bits - 1)
    return positions[np.argsort(seeds[positions], kind="stable")]


def _group_by_key(
    keys: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, the entries sorted by key, and the group offsets."""
    order = arrays.argsort_by_keys(keys)
    offsets = arrays.find_run_offsets(keys[order])
    return keys[order[offsets[:-1]]], entries.take(order, axis=1), offsets


def _serialize_payloads(
    keys: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    keys, values, offsets = _group_by_key(keys, entries)
    payloads = dict.fromkeys(PAYLOAD_DTYPES, pa.nulls(len(keys), pa.binary()))
    for (name, dtype), field_values in zip(
        PAYLOAD_DTYPES.items(), values, strict=False
    ):
        payloads[name] = arrays.to_binary_array(
            field_values.astype(dtype, copy=False), offsets
        )
    return keys, payloads


def _deserialize_payloads(
    parcels: pa.Table, num_fields: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the decoded entries, one per column, and the entry count of each payload row."""
    fields = list(PAYLOAD_DTYPES.items())[:num_fields]
    flattened = (
        arrays.flatten_binary_column(parcels[name].combine_chunks(), dtype)
        for name, dtype in fields
    )
    values, offsets = zip(*flattened, strict=True)
    return np.stack(values), np.diff(offsets[SEED])
