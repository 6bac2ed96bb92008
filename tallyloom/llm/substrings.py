"""Detect exact and near-duplicate passages across documents using collinear chaining.

1. Use every word k-mer of each document as a seed. Seeds are short enough that every passage
   shares several with its source, regardless of where its edits fall.
2. Match each seed to its first occurrence in the corpus. This keeps the match count linear,
   rather than quadratic, in the number of documents that share a passage.
3. Chain the matches of each document-source pair, then align the chains at the word level.
   Words are shuffled in pages, so a task receives only the parts of a source that it needs.
4. A seed's first occurrence may be in a partial copy of a passage, which would prevent the full
   copies from matching each other. Uncovered regions that are dense in matched seeds are therefore
   reseeded against each other, chained and aligned, with more candidates per pass, until none
   remain. Copies are covered by their first candidate and excluded from later passes.
5. If a long contiguous run of matched seeds is not fully covered, also compare all its windows
   exactly. This guarantees that no run of ``min_words`` words remains in two documents.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import compress, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    dense_rank,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tallyloom.llm import arrays
from tallyloom.llm.chaining import (
    Match,
    align,
    find_collinear_chains,
    can_extend_to_passage,
    find_passage_around_anchor,
)
from tallyloom.llm.seeds import SLICE_BYTES, match_to_first_occurrences
from tallyloom.llm.tables import join_annotations, discard, store, unpack_row, pack_row
from tallyloom.llm.words import hash_ngrams, split_words
from tallyloom.operators.relational import union_by_name
from tallyloom.operators.skew import (
    find_hot_keys,
    lookup_join,
    salted_shuffle_join,
    with_key_aggregates,
)
from tallyloom.workspace import MaterializedTable, frees_scratch

PAGE_WORDS = 128
PAGE_BITS = 64
# Broadcast size of an id and its page bitmask, including the row header and index entry.
VALUES_PER_REQUESTED_TEXT = 6
# Approximate number of matches, and of pages, that a task processes at a time.
MATCHES_AT_ONCE, PAGES_AT_ONCE = 2**16, 2**12
# A word's batch position is ROW_STRIDE * row index + its position in the document.
ROW_STRIDE = 2**32
# The number of candidates per seed grows by this factor with each pass.
CANDIDATE_GROWTH_FACTOR = 4

MATCH_SCHEMA = "start int, end int, source_start int, source_end int, edits int"
# The binary columns pack one fixed-width integer record per anchor or word range.
PLAN_SCHEMA = """
    doc_id long,
    anchors binary,
    stretches binary,
    unsettled binary,
    pages array<struct<doc_id long, number int>>"""
ALIGNMENT_RESULT_SCHEMA = f"""
    doc_id long,
    passages array<struct<source_id long, {MATCH_SCHEMA}>>,
    windows array<struct<seed long, start int>>,
    seeds array<struct<seed long, start int, stretch int>>"""


@dataclass(frozen=True)
class ChainingConfig:
    """Thresholds for chaining and aligning passages.

    A passage has at least ``min_words`` words and at least ``words_per_edit`` words per edit. Its
    first and last words match the source. Adjacent anchors in a chain are at most ``max_gap``
    words apart.
    """

    min_words: int = 50
    words_per_edit: int = 5
    max_gap: int = 100

    def __post_init__(self) -> None:
        if self.min_words < 1 or self.words_per_edit < 2:
            raise ValueError("a passage must have words, and more of them than edits")

    @cached_property
    def seed_words(self) -> int:
        """Seed length: the longest exact word match that every passage is guaranteed to contain."""
        return min(words // (edits + 1) for words, edits in self._hardest)

    @cached_property
    def chain_seeds(self) -> int:
        """Minimum seed count for aligning a chain: half the number guaranteed in any passage."""
        min_intact_seeds = min(
            words + 1 - self.seed_words * (edits + 1) for words, edits in self._hardest
        )
        return (min_intact_seeds + 1) // 2

    @cached_property
    def reach(self) -> int:
        """Maximum number of source words that a minimum-length passage can align to."""
        return self.min_words + self.min_words // self.words_per_edit

    def least_stretch(self, step: int) -> int:
        """Return the minimum word span of matched seeds to reseed after pass ``step`` (0-based).

        Edits near the ends of a passage shorten the span of its seeds, so early passes use a lower
        threshold. Keeping it low would compare all documents that share a common line pairwise.
        """
        return self.min_words - max(0, 2 - step) * (
            self.min_words // self.words_per_edit
        )

    @property
    def _hardest(self) -> list[tuple[int, int]]:
        """Worst-case (words, edits): the shortest passage, and the shortest with one more edit."""
        edits = self.min_words // self.words_per_edit
        return [(self.min_words, edits), (self.words_per_edit * (edits + 1), edits + 1)]


@frees_scratch
def repeated_passages(
    docs: DataFrame, settings: ChainingConfig = ChainingConfig()
) -> DataFrame:
    """Return one row per passage that a document repeats from a document with a smaller id.

    The columns are ``doc_id``, ``source_id``, the word positions ``start``, ``end``,
    ``source_start`` and ``source_end`` (0-based, end-exclusive), and the number of ``edits``.
    Passages may overlap. Matching ignores ASCII case and whitespace differences.

    Repetition within a single document is not reported. Null or short texts and rows with a null
    id produce no passages, and rows that share an id are treated as one document. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").dropna()
    matches = match_to_first_occurrences(texts, settings.seed_words)
    plans = _build_alignment_plans(
        union_by_name([table.rows for table in matches]), settings, 0
    )
    discard(*matches)
    alignments = _align_plans(plans, texts, settings, 0)
    windows = alignments.rows.select("doc_id", inline("windows"))
    exact_passages = _merge_consecutive_windows(
        _match_repeated_seeds(windows), settings
    )
    passages = alignments.rows.select("doc_id", inline("passages"))

    for step in count(1):
        pending_seeds = store(alignments.rows.select("doc_id", inline("seeds")))
        if pending_seeds.rows.isEmpty():
            break
        plans = _build_alignment_plans(
            _match_earlier_regions(pending_seeds.rows, CANDIDATE_GROWTH_FACTOR**step),
            settings,
            step,
        )
        discard(pending_seeds)
        if plans.rows.isEmpty():
            break
        alignments = _align_plans(plans, texts, settings, step, passages)
        passages = passages.union(alignments.rows.select("doc_id", inline("passages")))

    aligned_ranges = passages.selectExpr(
        "doc_id AS owner", "start AS first", "end AS last"
    )
    is_contained = expr("doc_id = owner AND first <= start AND end <= last")
    return store(
        passages.unionByName(
            exact_passages.join(
                _force_shuffle_join(aligned_ranges), is_contained, "left_anti"
            )
        )
    ).rows


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return every row of ``docs`` with the given passages removed from its ``text``.

    Each passage is removed with its trailing whitespace; all other bytes are preserved. Adds
    ``removed_words`` and the ``passages`` array, replacing any existing columns with those names.
    Null texts stay null, and a fully duplicated text is left with no words.
    """
    passage = struct("start", "end", "source_id", "source_start", "source_end", "edits")
    passages_by_doc = passages.groupBy("doc_id").agg(
        sort_array(collect_set(passage)).alias("passages")
    )
    # The passage count scales with the corpus, so always use a shuffle join.
    packed_docs = docs.select("doc_id", pack_row())
    passages_by_doc = _force_shuffle_join(store(passages_by_doc).rows)
    joined = lookup_join(
        packed_docs,
        passages_by_doc,
        "doc_id",
        "left",
        find_hot_keys(packed_docs, "doc_id"),
    )

    has_passages = isnotnull("passages")
    # Mark the UDF nondeterministic, or pushdown of a filter on its result would evaluate it twice.
    cleaned = arrow_udf(
        _remove_word_ranges, "text string, removed_words long"
    ).asNondeterministic()(
        when(has_passages, col("row.text")), "passages.start", "passages.end"
    )
    return unpack_row(
        joined.withColumn("cut", cleaned),
        text=when(has_passages, col("cut.text")).otherwise(col("row.text")),
        removed_words=col("cut.removed_words"),
        passages=coalesce("passages", array()),
    )


@frees_scratch
def deduplicate_passages(
    docs: DataFrame, settings: ChainingConfig = ChainingConfig()
) -> DataFrame:
    """Apply ``remove_passages`` to all ``repeated_passages``, keeping only first occurrences."""
    return remove_passages(docs, repeated_passages(docs, settings))


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that Spark does not auto-broadcast either side.

    Spark bases its estimate on file size, which for nested arrays is a small fraction of the
    memory they would need on the driver.
    """
    return df.hint("merge")


def _match_repeated_seeds(seeds: DataFrame) -> DataFrame:
    """Match every later occurrence of a seed to its first occurrence."""
    return (
        with_key_aggregates(seeds, "seed", first=F.min(struct("doc_id", "start")))
        .selectExpr(
            "doc_id",
            "start",
            "first.doc_id AS source_id",
            "first.start AS source_start",
        )
        .where("doc_id != source_id OR start != source_start")
    )


def _match_earlier_regions(seeds: DataFrame, max_candidates: int) -> DataFrame:
    """Match each seed occurrence to earlier regions among the seed's first ``max_candidates``."""
    region_rank = row_number().over(
        Window.partitionBy("seed").orderBy("doc_id", "stretch")
    )
    candidates = (
        seeds.groupBy("seed", "doc_id", "stretch")
        .agg(F.min("start").alias("source_start"))
        .withColumn("place", region_rank)
        .where(col("place") <= max_candidates)
        .selectExpr(
            "seed", "doc_id AS source_id", "stretch AS source_stretch", "source_start"
        )
    )
    return (
        salted_shuffle_join(seeds, _force_shuffle_join(candidates), "seed")
        .where("array(source_id, source_stretch) < array(doc_id, stretch)")
        .selectExpr("doc_id", "array(start, source_id, source_start) AS matches")
    )


def _build_alignment_plans(
    matches: DataFrame, settings: ChainingConfig, step: int
) -> MaterializedTable:
    """Group matches by document and chain them into alignment plans."""
    # Only the first pass can receive duplicate rows.
    collect_fn = collect_list if step else collect_set
    matches_by_doc = (
        matches.groupBy("doc_id")
        .agg(flatten(collect_fn("matches")).alias("matches"))
        .where(F.size("matches") >= 3 * settings.chain_seeds)
    )
    plan_fn = partial(_plan_batch, settings, step)
    return store(
        _map_in_batches(
            matches_by_doc, "matches", 3 * MATCHES_AT_ONCE, plan_fn, PLAN_SCHEMA
        )
    )


def _align_plans(
    plans: MaterializedTable,
    texts: DataFrame,
    settings: ChainingConfig,
    step: int,
    prior_passages: DataFrame | None = None,
) -> MaterializedTable:
    """Join plans to their pages and ``prior_passages``, align the chains, and discard the plans."""
    requests = plans.rows.select("doc_id", explode("pages").alias("page"))
    # One page bitmask per document. In long texts it selects extra pages, which the join drops.
    page_bit = expr(f"shiftleft(1L, page.number % {PAGE_BITS})")
    page_masks = store(
        requests.groupBy("page.doc_id").agg(bit_or(page_bit).alias("wanted"))
    )
    pages = (
        join_annotations(
            texts, page_masks.rows, VALUES_PER_REQUESTED_TEXT * page_masks.count
        )
        .mapInArrow(
            partial(_extract_pages, settings.reach),
            "doc_id long, number int, words binary",
        )
        .selectExpr(
            "xxhash64(doc_id, number) AS key", "struct(doc_id, number, words) AS page"
        )
    )
    # A hashed join key sorts much faster than a composite one. Collisions only add unused pages.
    requests = requests.selectExpr(
        "doc_id", "xxhash64(page.doc_id, page.number) AS key"
    )
    pages_by_doc = (
        lookup_join(
            requests,
            _force_shuffle_join(pages),
            "key",
            hot=find_hot_keys(requests, "key"),
        )
        .groupBy("doc_id")
        .agg(collect_set("page").alias("pages"))
    )
    alignment_input = plans.rows.drop("pages").join(
        _force_shuffle_join(pages_by_doc), "doc_id"
    )
    if prior_passages is not None:
        prior_ranges = prior_passages.groupBy("doc_id").agg(
            expr("collect_set(array(start, end)) AS earlier")
        )
        alignment_input = alignment_input.join(
            _force_shuffle_join(prior_ranges), "doc_id", "left"
        )
    align_fn = partial(_align_batch, settings, step)
    alignments = store(
        _map_in_batches(
            alignment_input, "pages", PAGES_AT_ONCE, align_fn, ALIGNMENT_RESULT_SCHEMA
        )
    )
    discard(page_masks, plans)
    return alignments


def _merge_consecutive_windows(
    matches: DataFrame, settings: ChainingConfig
) -> DataFrame:
    """Merge matching windows that are consecutive in both documents into passages."""
    partition_cols = "doc_id", "source_id", "diagonal"
    start_rank = dense_rank().over(Window.partitionBy(*partition_cols).orderBy("start"))
    return (
        matches.where("doc_id != source_id")
        .withColumn("diagonal", expr("source_start - start"))
        .withColumn("run", col("start") - start_rank)
        .groupBy(*partition_cols, "run")
        .agg(
            F.min("start").alias("start"),
            (F.max("start") + settings.min_words).alias("end"),
            F.min("source_start").alias("source_start"),
            (F.max("source_start") + settings.min_words).alias("source_end"),
            lit(0).alias("edits"),
        )
        .drop("diagonal", "run")
    )


def _map_in_batches(
    docs: DataFrame,
    list_col: str,
    entries_per_chunk: int,
    step: Callable[[pa.RecordBatch], tuple],
    schema: str,
) -> DataFrame:
    """Apply ``step`` to chunks of documents with about ``entries_per_chunk`` ``list_col`` entries.

    For each ``schema`` column after ``doc_id``, ``step`` must return the sorted row indices of its
    entries, followed by their field arrays. Documents with no output entries are dropped.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = batch[list_col].offsets.to_numpy()[:-1] // entries_per_chunk
            for start, end in pairwise(arrays.find_run_offsets(chunk_ids)):
                tables = step(batch[start:end])
                output_rows = np.unique(np.concatenate([rows for rows, *_ in tables]))
                columns = map(
                    partial(_encode_entries, output_rows),
                    arrow_schema.types[1:],
                    tables,
                )
                yield pa.record_batch(
                    [batch["doc_id"].take(start + output_rows), *columns], arrow_schema
                )

    return docs.mapInArrow(process_batches, schema)


def _encode_entries(
    kept: np.ndarray, kind: pa.DataType, table: tuple[np.ndarray, ...]
) -> pa.Array:
    """Encode the entries of each row in ``kept`` as a list of structs or as packed binary."""
    rows, *fields = table
    offsets = np.append(np.searchsorted(rows, kept), len(rows))
    if kind == pa.binary():
        return arrays.to_binary_array(
            np.column_stack(fields).ravel(), offsets * len(fields)
        )
    field_arrays = [
        pa.array(values, field.type)
        for values, field in zip(fields, kind.value_type, strict=True)
    ]
    structs = pa.StructArray.from_arrays(field_arrays, fields=list(kind.value_type))
    return pa.ListArray.from_arrays(offsets, structs, kind)


def _decode_entries(column: pa.Array, num_fields: int) -> tuple[np.ndarray, ...]:
    """Decode a binary column from ``_encode_entries`` into row indices and field arrays."""
    values, offsets = arrays.flatten_binary_column(column, np.int64)
    rows = np.repeat(np.arange(len(column)), np.diff(offsets) // num_fields)
    return rows, *values.reshape(-1, num_fields).T


def _extract_pages(
    reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's requested pages as 32-bit word hashes, up to ``reach`` past its end."""
    for batch in arrays.split_batches_by_bytes(batches, "text", SLICE_BYTES):
        words = split_words(batch["text"])
        page_counts = (np.diff(words.offsets) + reach) // PAGE_WORDS + 1
        rows = np.repeat(np.arange(len(batch)), page_counts)
        page_numbers = arrays.concat_ranges(0, page_counts)
        is_requested = (
            batch["wanted"].to_numpy()[rows] >> (page_numbers % PAGE_BITS)
        ) & 1 == 1
        rows = rows[is_requested]
        page_numbers = page_numbers[is_requested].astype(np.int32)
        starts = words.offsets[rows] + PAGE_WORDS * page_numbers
        lengths = np.clip(words.offsets[rows + 1] - starts, 0, PAGE_WORDS)
        word_hashes = words.hashes[arrays.concat_ranges(starts, lengths)].astype(
            np.uint32
        )
        content = arrays.to_binary_array(
            word_hashes, arrays.lengths_to_offsets(lengths)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "number": page_numbers,
                "words": content,
            }
        )


class _AnchorBatch(NamedTuple):
    """The anchors of a batch, grouped by chain. ``opens`` flags the first anchor of each chain."""

    rows: np.ndarray
    sources: np.ndarray
    starts: np.ndarray
    source_starts: np.ndarray
    sizes: np.ndarray
    opens: np.ndarray

    def matches(self, selection: slice) -> list[Match]:
        columns = (
            column[selection].tolist()
            for column in (self.starts, self.source_starts, self.sizes)
        )
        return [
            Match(start, start + size, source_start, source_start + size)
            for start, source_start, size in zip(*columns, strict=True)
        ]


def _mark_key_changes(*keys: np.ndarray) -> np.ndarray:
    """Flag entries where any key differs from the previous entry. The first is always flagged."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return changed


def _get_distinct_keys(*keys: np.ndarray) -> np.ndarray:
    """Return the distinct key combinations in ascending order."""
    sorted_keys = np.stack(keys).take(arrays.argsort_by_keys(*keys), axis=1)
    return sorted_keys.compress(_mark_key_changes(*sorted_keys), axis=1)


def _merge_kmer_ranges(starts: np.ndarray, size: int, *keys: np.ndarray) -> np.ndarray:
    """Merge sorted k-mers that overlap or are adjacent into contiguous ranges.

    A range also ends where any of ``keys`` changes. Returns the starts, ends and key values.
    """
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > starts[:-1] + size
    if keys:
        is_start |= _mark_key_changes(*keys)
    return np.stack(
        [
            starts[is_start],
            starts[np.roll(is_start, -1)] + size,
            *(key[is_start] for key in keys),
        ]
    )


def _is_in_ranges(
    batch_positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions that fall within any of the sorted ranges."""
    return np.searchsorted(starts, batch_positions, "right") > np.searchsorted(
        ends, batch_positions, "right"
    )


def _to_row_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert ranges of batch positions to row indices and row-relative starts and ends."""
    return starts // ROW_STRIDE, starts % ROW_STRIDE, ends % ROW_STRIDE


def _find_dense_regions(
    starts: np.ndarray, ends: np.ndarray, min_span: int
) -> np.ndarray:
    """Select the sorted ranges that together cover at least half a span of ``min_span`` or more words.

    Overlapping spans form one region. Each range is returned with the start of its region.
    """
    cumulative_gaps = np.cumsum(starts - np.append(starts[:1], ends[:-1]))
    max_scores = np.maximum.accumulate((ends - 2 * cumulative_gaps)[::-1])
    furthest_ends = ends[~np.searchsorted(max_scores, starts - 2 * cumulative_gaps)]
    region_ends = np.maximum.accumulate(
        np.where(furthest_ends - starts >= min_span, furthest_ends, 0)
    )
    region_starts = np.maximum.accumulate(
        np.where(starts >= np.append(0, region_ends[:-1]), starts, 0)
    )
    return np.stack([starts, ends, region_starts])[:, ends <= region_ends]


def _plan_batch(settings: ChainingConfig, step: int, batch: pa.RecordBatch) -> tuple:
    """Find the candidate chains in a batch of documents and the pages needed to align them.

    A seed that reaches this pass's candidate limit is unresolved (the ``unsettled`` column),
    because it may have more matches.
    """
    rows = np.repeat(
        np.arange(len(batch)), batch["matches"].value_lengths().to_numpy() // 3
    )
    starts, sources, source_starts = (
        batch["matches"].flatten().to_numpy().reshape(-1, 3).T
    )
    distinct_matches = _get_distinct_keys(rows, sources, source_starts - starts, starts)
    has_enough_seeds = (
        np.bincount(distinct_matches[0])[distinct_matches[0]] >= settings.chain_seeds
    )
    rows, sources, diagonals, starts = distinct_matches.compress(
        has_enough_seeds, axis=1
    )

    doc_ids = batch["doc_id"].to_numpy()
    size = settings.seed_words
    batch_positions = ROW_STRIDE * rows + starts
    seed_positions, match_counts = np.unique(batch_positions, return_counts=True)
    matched_ranges = _merge_kmer_ranges(seed_positions, size)
    long_runs = matched_ranges[
        :, matched_ranges[1] - matched_ranges[0] >= settings.min_words
    ]
    saturated_ranges = _merge_kmer_ranges(
        seed_positions[match_counts >= CANDIDATE_GROWTH_FACTOR**step], size
    )
    unresolved_ranges = _find_dense_regions(
        *saturated_ranges, settings.least_stretch(step)
    )[:2]

    pair_ids = np.cumsum(_mark_key_changes(rows, sources))
    is_candidate = (
        np.bincount(pair_ids)[pair_ids] >= settings.chain_seeds
    ) | _is_in_ranges(batch_positions, *long_runs)
    is_candidate &= sources != doc_ids[rows]
    diagonal_runs = _merge_kmer_ranges(
        batch_positions[is_candidate],
        size,
        sources[is_candidate],
        diagonals[is_candidate],
    )
    anchors = _build_candidate_chains(*diagonal_runs, long_runs, settings)

    heads = np.flatnonzero(anchors.opens)
    tails = np.flatnonzero(np.roll(anchors.opens, -1))
    rows, starts, ends = _to_row_ranges(*np.hstack([long_runs, unresolved_ranges]))
    ranges = [(rows, doc_ids[rows], starts, ends)]
    rows = anchors.rows[heads]
    sides = (doc_ids[rows], anchors.starts), (
        anchors.sources[heads],
        anchors.source_starts,
    )
    for page_doc_ids, starts in sides:
        ends = starts[tails] + anchors.sizes[tails]
        ranges.append(
            (rows, page_doc_ids, starts[heads] - settings.reach, ends + settings.reach)
        )
    return (
        anchors,
        _to_row_ranges(*long_runs),
        _to_row_ranges(*unresolved_ranges),
        _find_overlapping_pages(*np.hstack(ranges)),
    )


def _build_candidate_chains(
    starts: np.ndarray,
    ends: np.ndarray,
    sources: np.ndarray,
    diagonals: np.ndarray,
    long_runs: np.ndarray,
    settings: ChainingConfig,
) -> _AnchorBatch:
    """Build candidate chains from anchors sorted by row and source, longest first in each row."""
    (rows, doc_starts), sizes = np.divmod(starts, ROW_STRIDE), ends - starts
    anchors = _AnchorBatch(
        rows,
        sources,
        doc_starts,
        doc_starts + diagonals,
        sizes,
        _mark_key_changes(rows, sources),
    )
    pair_offsets = np.append(np.flatnonzero(anchors.opens), len(doc_starts))
    pair_ids = np.cumsum(anchors.opens) - 1
    # In most document pairs no anchor has a nearby predecessor, so each anchor is its own chain.
    may_have_predecessor = np.ones(len(doc_starts), bool)
    for side_starts in (
        ROW_STRIDE * pair_ids + doc_starts,
        ROW_STRIDE * pair_ids + anchors.source_starts,
    ):
        sorted_ends = np.sort(side_starts + sizes)
        may_have_predecessor &= _is_in_ranges(
            side_starts, sorted_ends, sorted_ends + settings.max_gap + 1
        )
    heads, tails = np.arange(len(doc_starts)), np.arange(len(doc_starts))
    for pair_id in np.unique(pair_ids[may_have_predecessor]):
        pair_start, pair_end = pair_offsets[pair_id : pair_id + 2].tolist()
        index_by_anchor = dict(
            zip(anchors.matches(slice(pair_start, pair_end)), count(pair_start))
        )
        for chain in find_collinear_chains(list(index_by_anchor), settings.max_gap):
            if len(chain) > 1:
                members = [index_by_anchor[anchor] for anchor in chain]
                heads[members], tails[members] = members[0], members[-1]

    seed_counts = np.bincount(heads, sizes - settings.seed_words + 1)[heads]
    selected = np.flatnonzero(
        (seed_counts >= settings.chain_seeds) | _is_in_ranges(starts[heads], *long_runs)
    )
    heads, tails = heads[selected], tails[selected]
    tiebreakers = (key[heads] for key in (sources, doc_starts, sizes, diagonals))
    order = arrays.argsort_by_keys(
        rows[heads], starts[heads] - ends[tails], *tiebreakers, doc_starts[selected]
    )
    return _AnchorBatch(
        *(column[selected[order]] for column in anchors[:-1]),
        _mark_key_changes(heads[order]),
    )


def _find_overlapping_pages(
    rows: np.ndarray, page_doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the distinct (row, document id, page number) keys of pages overlapping the ranges."""
    first_pages = np.maximum(starts, 0) // PAGE_WORDS
    page_counts = (ends - 1) // PAGE_WORDS + 1 - first_pages
    page_numbers = arrays.concat_ranges(first_pages, page_counts)
    return _get_distinct_keys(
        rows.repeat(page_counts), page_doc_ids.repeat(page_counts), page_numbers
    )


class _PageBuffer:
    """The pages of a batch, flattened into a single ``words`` array. Partial pages are padded.

    Consecutive pages of a document are contiguous in the buffer, and rows never share a page.
    """

    def __init__(self, pages: pa.Array):
        page_doc_ids, page_numbers, contents = pages.flatten().flatten()
        self._owners = np.unique(page_doc_ids)
        rows = np.repeat(np.arange(len(pages)), pages.value_lengths())
        keys = self._key(rows, page_doc_ids.to_numpy(), page_numbers.to_numpy())
        order = np.argsort(keys)
        run_offsets = arrays.find_run_offsets(keys[order])
        selected = order[run_offsets[:-1]]
        # If different texts share an id, keep the longest version of each page.
        for run in np.flatnonzero(np.diff(run_offsets) > 1):
            versions = {
                b64encode(contents[i].as_py()): i
                for i in order[run_offsets[run] : run_offsets[run + 1]]
            }
            selected[run] = versions[max(versions, key=lambda page: (len(page), page))]
        self._keys = np.append(keys[selected], np.iinfo(np.int64).max)

        word_hashes, offsets = arrays.flatten_binary_column(
            contents.take(selected), np.uint32
        )
        lengths = np.diff(offsets)
        self.is_word = (np.arange(PAGE_WORDS) < lengths[:, None]).ravel()
        self.words = np.zeros(len(self.is_word), np.uint32)
        self.words[self.is_word] = word_hashes
        partial_pages = np.flatnonzero(lengths < PAGE_WORDS)
        self._stops = np.append(
            PAGE_WORDS * partial_pages + lengths[partial_pages], len(self.words)
        )

    def _key(
        self, rows: np.ndarray, page_doc_ids: np.ndarray, page_numbers: np.ndarray
    ) -> np.ndarray:
        doc_keys = rows * len(self._owners) + np.searchsorted(
            self._owners, page_doc_ids
        )
        return doc_keys * (ROW_STRIDE // PAGE_WORDS) + page_numbers

    def find(
        self, rows: np.ndarray, page_doc_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return each word's buffer index, or the start of the next page if its page is missing."""
        keys = self._key(rows, page_doc_ids, positions // PAGE_WORDS)
        page_indices = np.searchsorted(self._keys, keys)
        return PAGE_WORDS * page_indices + (self._keys[page_indices] == keys) * (
            positions % PAGE_WORDS
        )

    def stops(self, buffer_indices: np.ndarray) -> np.ndarray:
        """Return the start of the next padding after each buffer index."""
        return self._stops[np.searchsorted(self._stops[:-1], buffer_indices, "right")]

    def grams(self, buffer_indices: np.ndarray, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words starting at each of the sorted buffer indices."""
        starts, ends = _merge_kmer_ranges(buffer_indices, size)
        word_indices = arrays.concat_ranges(starts, ends - starts)
        hashes = hash_ngrams(self.words[word_indices].astype(np.uint64), size)
        return hashes.view(np.int64)[np.searchsorted(word_indices, buffer_indices)]


@dataclass
class _PagedWords:
    """A view of a document's words around a chain. Word 0 maps to buffer index ``origin``."""

    words: np.ndarray
    origin: int
    stop: int

    def __getitem__(self, span: slice) -> list[int]:
        stop = min(self.origin + span.stop, self.stop)
        return self.words[self.origin + span.start : stop].tolist()


def _align_batch(settings: ChainingConfig, step: int, batch: pa.RecordBatch) -> tuple:
    """Return a batch's aligned passages, and the windows and unresolved seeds left uncovered."""
    page_buffer = _PageBuffer(batch["pages"])
    doc_ids = batch["doc_id"].to_numpy()
    coverage = bytearray(len(page_buffer.words))
    min_words = settings.min_words
    seed_words = settings.seed_words

    def to_buffer_indices(batch_positions: np.ndarray) -> np.ndarray:
        return page_buffer.find(
            batch_positions // ROW_STRIDE,
            doc_ids[batch_positions // ROW_STRIDE],
            batch_positions % ROW_STRIDE,
        )

    def expand_ranges(
        starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return arrays.concat_ranges(starts, counts), arrays.concat_ranges(
            to_buffer_indices(starts), counts
        )

    if "earlier" in batch.column_names:
        rows = np.repeat(
            np.arange(len(batch)), batch["earlier"].value_lengths().fill_null(0)
        )
        prior_ranges = batch["earlier"].flatten().flatten().to_numpy().reshape(-1, 2)
        for start, end in to_buffer_indices(
            ROW_STRIDE * rows[:, None] + prior_ranges
        ).tolist():
            coverage[start:end] = b"\1" * (end - start)
    anchors = _AnchorBatch(
        *_decode_entries(batch["anchors"], len(_AnchorBatch._fields) - 1)
    )
    passages = _align_chains(
        anchors, doc_ids[anchors.rows], page_buffer, coverage, settings
    )
    is_covered = np.frombuffer(coverage, bool)

    rows, starts, ends = _decode_entries(batch["stretches"], 2)
    batch_positions, buffer_indices = expand_ranges(
        ROW_STRIDE * rows + starts, ends - starts - min_words + 1
    )
    covered_prefix_sums = arrays.lengths_to_offsets(is_covered)
    has_gap = (
        covered_prefix_sums[buffer_indices + min_words]
        - covered_prefix_sums[buffer_indices]
        < min_words
    )
    windows = (
        batch_positions[has_gap] // ROW_STRIDE,
        page_buffer.grams(buffer_indices[has_gap], min_words),
        batch_positions[has_gap] % ROW_STRIDE,
    )

    rows, starts, ends = _decode_entries(batch["unsettled"], 2)
    batch_positions, buffer_indices = expand_ranges(
        ROW_STRIDE * rows + starts, ends - starts
    )
    batch_positions = batch_positions[~is_covered[buffer_indices]]
    uncovered_ranges = _merge_kmer_ranges(batch_positions, 1)
    uncovered_ranges = uncovered_ranges[
        :, uncovered_ranges[1] - uncovered_ranges[0] >= seed_words
    ]
    starts, ends, region_starts = _find_dense_regions(
        *uncovered_ranges, settings.least_stretch(step)
    )
    batch_positions, buffer_indices = expand_ranges(
        starts, counts := ends - starts - seed_words + 1
    )
    seeds = (
        batch_positions // ROW_STRIDE,
        page_buffer.grams(buffer_indices, seed_words),
        batch_positions % ROW_STRIDE,
        region_starts.repeat(counts) % ROW_STRIDE,
    )
    return passages, windows, seeds


def _align_chains(
    anchors: _AnchorBatch,
    doc_ids: np.ndarray,
    page_buffer: _PageBuffer,
    coverage: bytearray,
    settings: ChainingConfig,
) -> np.ndarray:
    """Align the chains and return the rows, sources and ``MATCH_SCHEMA`` fields of the passages.

    Aligned words are marked in ``coverage`` in place.

    A repeated word or line produces an isolated anchor at every occurrence. Anchors are therefore
    prefiltered in bulk, and only those that may extend to a passage are aligned individually.
    """
    thresholds = settings.words_per_edit, settings.min_words, settings.reach
    doc_indices = page_buffer.find(anchors.rows, doc_ids, anchors.starts)
    source_indices = page_buffer.find(
        anchors.rows, anchors.sources, anchors.source_starts
    )
    sides = (doc_indices, anchors.starts), (source_indices, anchors.source_starts)
    is_extendable = can_extend_to_passage(
        page_buffer.words, page_buffer.is_word, *sides, anchors.sizes, *thresholds
    )

    heads = np.flatnonzero(anchors.opens)
    chain_ends = np.flatnonzero(np.roll(anchors.opens, -1)) + 1
    heads, chain_ends = np.stack([heads, chain_ends])[
        :, is_extendable[heads] | (chain_ends - heads > 1)
    ]
    columns = [
        doc_indices[heads],
        (doc_indices + anchors.sizes)[chain_ends - 1],
        heads,
        chain_ends,
    ]
    for buffer_indices, starts in sides:
        columns += [
            (buffer_indices - starts)[heads],
            page_buffer.stops(buffer_indices[heads]),
        ]
    passages, fallback_anchors = [], []

    def record_passage(head: int, doc_words: _PagedWords, match: Match) -> None:
        passages.append((head, *match))
        start = doc_words.origin + match.start
        end = doc_words.origin + match.end
        coverage[start:end] = b"\1" * (end - start)

    for start, stop, head, chain_end, *bounds in np.column_stack(columns).tolist():
        if coverage.find(0, start, stop) >= 0:
            chain = anchors.matches(slice(head, chain_end))
            word_views = _PagedWords(page_buffer.words, *bounds[:2]), _PagedWords(
                page_buffer.words, *bounds[2:]
            )
            fallback_anchors += [
                (head, anchor, *word_views)
                for anchor in compress(chain, is_extendable[head:chain_end])
            ]
            for match in align(chain, *word_views, *thresholds):
                record_passage(head, word_views[0], match)

    for head, anchor, doc_words, source_words in fallback_anchors:
        uncovered_context = _measure_uncovered_context(
            doc_words.origin, anchor, coverage, settings.reach
        )
        if uncovered_context and (
            match := find_passage_around_anchor(
                anchor, doc_words, source_words, *thresholds, uncovered_context
            )
        ):
            record_passage(head, doc_words, match)
    heads, *match_fields = (
        np.array(sorted(passages), np.int64).reshape(-1, 1 + len(Match._fields)).T
    )
    return np.stack([anchors.rows[heads], anchors.sources[heads], *match_fields])


def _measure_uncovered_context(
    origin: int, anchor: Match, coverage: bytearray, reach: int
) -> tuple[int, int] | None:
    """Count the uncovered words on each side of an anchor. Return None if any of it is covered."""
    start = origin + anchor.start
    end = origin + anchor.end
    if coverage.find(1, start, end) >= 0:
        return None
    prev_covered = coverage.rfind(1, max(origin, start - reach), start)
    next_covered = coverage.find(1, end, end + reach)
    return reach if prev_covered < 0 else start - prev_covered - 1, (
        reach if next_covered < 0 else next_covered - end
    )


def _remove_word_ranges(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Remove word ranges (sorted by start) from each text and count the removed words."""
    slices = arrays.iter_row_ranges(texts, SLICE_BYTES)
    results = [
        row
        for row_slice in slices
        for row in _remove_word_ranges_from_slice(
            texts[row_slice], starts[row_slice], ends[row_slice]
        )
    ]
    return pa.array(
        results, pa.struct({"text": pa.string(), "removed_words": pa.int64()})
    )


def _remove_word_ranges_from_slice(
    texts: pa.Array, starts: pa.Array, ends: pa.Array
) -> Iterator[tuple]:
    (data, offsets), words = arrays.flatten_binary_column(texts), split_words(texts)
    columns = texts.is_valid().to_pylist(), starts.to_pylist(), ends.to_pylist()
    for row, (is_valid, range_starts, range_ends) in enumerate(
        zip(*columns, strict=True)
    ):
        if not is_valid:
            yield None, 0
            continue
        word_slice = slice(*words.offsets[row : row + 2])
        byte_offsets = np.append(words.starts[word_slice], offsets[row + 1])
        segments = []
        next_byte = offsets[row]
        next_word = 0
        removed_count = 0
        for range_start, range_end in zip(range_starts, range_ends, strict=True):
            start = max(range_start, next_word)
            end = min(range_end, len(byte_offsets) - 1)
            if start < end:
                segments.append(data[next_byte : byte_offsets[start]])
                next_byte = byte_offsets[end]
                next_word = end
                removed_count = removed_count + end - start
        yield b"".join([*segments, data[next_byte : byte_offsets[-1]]]).decode(
            errors="replace"
        ), removed_count
