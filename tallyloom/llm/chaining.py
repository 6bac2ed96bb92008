"""Collinear chaining of seed matches between two documents, and word-level chain alignment."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, compress, count, pairwise, product
from operator import ne
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Chain score penalty for each word skipped between two anchors, in either document.
GAP_COST = 0.1
# An alignment stops after this many edits without an improvement in its score.
MAX_CONSECUTIVE_EDITS = 4
# Anchors per batch, small enough for their edit distance tables to fit in the CPU cache.
ANCHORS_AT_ONCE = 2048


class Match(NamedTuple):
    """A document's word span from ``start`` to ``end``, aligned with a span of a source."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0


EMPTY_MATCH = Match(0, 0, 0, 0)
# The document and source words on one side of a match, ordered outward from the match.
SequencePair = tuple[Sequence[int], Sequence[int]]


class MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int, min_value: tuple):
        self._tree = [min_value] * (size + 1)

    def offer(self, place: int, value: tuple) -> None:
        """Update the entry at the zero-based index ``place`` if ``value`` is greater."""
        place += 1
        while place < len(self._tree):
            self._tree[place] = max(self._tree[place], value)
            place += place & -place

    def best_of_first(self, prefix_length: int) -> tuple:
        """Return the maximum of the first ``prefix_length`` entries."""
        best = self._tree[0]
        while prefix_length:
            best = max(best, self._tree[prefix_length])
            prefix_length -= prefix_length & -prefix_length
        return best


def compute_chain_scores(anchors: Sequence[Match]) -> list[tuple[float, int]]:
    """Return the score and predecessor index (or -1) of the best chain ending at each anchor.

    Anchors must be sorted by start. The gap cost splits into one term per anchor, so a sweep over
    the document with a Fenwick tree over the source finds each best predecessor in O(log n) time.
    """
    source_ends = sorted({anchor.source_end for anchor in anchors})
    if all(anchor.source_start < source_ends[0] for anchor in anchors):
        return [(anchor.end - anchor.start, -1) for anchor in anchors]
    tree = MaxFenwickTree(len(source_ends), (0.0, -1))
    pending = sorted(range(len(anchors)), key=lambda index: -anchors[index].end)
    scores: list[tuple[float, int]] = []
    for anchor in anchors:
        while anchors[pending[-1]].end <= anchor.start:
            candidate = anchors[index := pending.pop()]
            priority = scores[index][0] + GAP_COST * (
                candidate.end + candidate.source_end
            )
            tree.offer(
                bisect_left(source_ends, candidate.source_end), (priority, index)
            )
        priority, predecessor = tree.best_of_first(
            bisect_right(source_ends, anchor.source_start)
        )
        gain = priority - GAP_COST * (anchor.start + anchor.source_start)
        scores.append(
            (anchor.end - anchor.start + max(gain, 0), predecessor if gain > 0 else -1)
        )
    return scores


def find_collinear_chains(
    anchors: Sequence[Match], max_gap: int
) -> Iterator[list[Match]]:
    """Partition anchors into chains that ascend in both documents, highest score first."""
    anchors = sorted(anchors)
    scores = compute_chain_scores(anchors)
    unused = set(range(len(anchors)))
    for index in sorted(unused, key=scores.__getitem__, reverse=True):
        chain: list[Match] = []
        while index in unused and (
            not chain or _gap_length(anchors[index], chain[-1]) <= max_gap
        ):
            unused.remove(index)
            chain.append(anchors[index])
            index = scores[index][1]
        if chain:
            yield chain[::-1]


def _gap_length(earlier: Match, later: Match) -> int:
    return max(later.start - earlier.end, later.source_start - earlier.source_end)


def _common_prefix_length(own: Sequence[int], source: Sequence[int]) -> int:
    return next(compress(count(), map(ne, own, source)), min(len(own), len(source)))


def _iter_wavefronts(
    own: Sequence[int], source: Sequence[int]
) -> Iterator[dict[int, int]]:
    """Yield the furthest offset in ``own`` reached on each diagonal with 0, 1, 2, ... edits."""
    wavefront = {0: 0}
    while wavefront:
        for diagonal, offset in wavefront.items():
            max_offset = min(len(own), len(source) - diagonal)
            while offset < max_offset and own[offset] == source[offset + diagonal]:
                offset += 1
            wavefront[diagonal] = offset
        yield wavefront
        next_wavefront: dict[int, int] = {}
        for diagonal, offset in wavefront.items():
            for k, end in (
                (diagonal, offset + 1),
                (diagonal - 1, offset + 1),
                (diagonal + 1, offset),
            ):
                if next_wavefront.get(k, -1) < end <= len(own) and end + k <= len(
                    source
                ):
                    next_wavefront[k] = end
        wavefront = next_wavefront


def edit_distance(
    own: Sequence[int], source: Sequence[int], max_edits: int
) -> int | None:
    """Return the word-level Levenshtein distance, or ``None`` if it exceeds ``max_edits``."""
    for edits, wavefront in zip(
        range(max_edits + 1), _iter_wavefronts(own, source), strict=False
    ):
        if wavefront.get(len(source) - len(own)) == len(own):
            return edits
    return None


def _find_best_extension(
    own: Sequence[int], source: Sequence[int], words_per_edit: int
) -> Match:
    """Return the best-scoring prefix alignment, where each edit costs ``words_per_edit`` words."""
    matched = _common_prefix_length(own, source)
    best = Match(0, matched, 0, matched)
    best_score = matched
    # Edits only improve the score if enough matching words follow, so exit early on unrelated text.
    lookahead = slice(
        matched,
        matched + (MAX_CONSECUTIVE_EDITS + 1) * words_per_edit + MAX_CONSECUTIVE_EDITS,
    )
    if words_per_edit > 1 and set(pairwise(own[lookahead])).isdisjoint(
        pairwise(source[lookahead])
    ):
        return best
    for edits, wavefront in enumerate(_iter_wavefronts(own, source)):
        diagonal = max(wavefront, key=wavefront.get)
        if (score := wavefront[diagonal] - words_per_edit * edits) > best_score:
            best = Match(
                0, wavefront[diagonal], 0, wavefront[diagonal] + diagonal, edits
            )
            best_score = score
        if edits - best.edits == MAX_CONSECUTIVE_EDITS:
            break
    return best


def iter_longest_merged_passages(
    parts: Sequence[tuple[int, Match]], words_per_edit: int, min_words: int
) -> Iterator[Match]:
    """Yield the longest valid passage, if any, formed by merging each match with those after it.

    ``parts`` holds ``(edits in the preceding gap, match)`` pairs in ascending order. The edit rate
    limit applies to the passage as a whole, so later words can offset a poorly matching start.
    """
    if parts[-1][1].end - parts[0][1].start < min_words:
        return
    edit_totals = list(accumulate(gap_edits + part.edits for gap_edits, part in parts))
    ends = [
        part._replace(edits=total)
        for (_, part), total in zip(parts, edit_totals, strict=True)
    ]
    max_scores = list(
        accumulate((last.end - words_per_edit * last.edits for last in ends[::-1]), max)
    )
    for (_, first), total in zip(parts, edit_totals, strict=True):
        prior_edits = total - first.edits
        num_dropped = bisect_left(
            max_scores, first.start - words_per_edit * prior_edits
        )
        if (
            num_dropped < len(ends)
            and (last := ends[~num_dropped]).end - first.start >= min_words
        ):
            edits = last.edits - prior_edits
            yield Match(
                first.start, last.end, first.source_start, last.source_end, edits
            )


def align(
    chain: Sequence[Match],
    own: Sequence[int],
    source: Sequence[int],
    words_per_edit: int,
    min_words: int,
    reach: int,
) -> Iterator[Match]:
    """Yield a chain's passages with at least ``min_words`` words and ``words_per_edit`` per edit.

    Anchors are merged when the words between them align. A gap of unrelated text splits the chain
    into separate segments. Each segment is then extended by up to ``reach`` words at both ends.
    """
    segments: list[list[tuple[int, Match]]] = []
    for start, end, source_start, source_end, _ in chain:
        edits = sum(map(ne, own[start:end], source[source_start:source_end]))
        anchor = Match(start, end, source_start, source_end, edits)
        gap_edits = (
            _count_gap_edits(segments[-1][-1][1], anchor, own, source, words_per_edit)
            if segments
            else None
        )
        if gap_edits is None:
            segments.append([])
        segments[-1].append((gap_edits or 0, anchor))

    for parts in segments:
        gap_edits, first = parts[0]
        left = _find_best_extension(
            *_get_left_context(first, own, source, reach), words_per_edit
        )
        parts[0] = gap_edits, _extend_match(first, left, EMPTY_MATCH)
        gap_edits, last = parts[-1]
        right = _find_best_extension(
            *_get_right_context(last, own, source, reach), words_per_edit
        )
        parts[-1] = gap_edits, _extend_match(last, EMPTY_MATCH, right)
        prev_end = 0
        for passage in iter_longest_merged_passages(parts, words_per_edit, min_words):
            if passage.start >= prev_end:
                prev_end = passage.end
                yield passage


def find_passage_around_anchor(
    anchor: Match,
    own: Sequence[int],
    source: Sequence[int],
    words_per_edit: int,
    min_words: int,
    reach: int,
    max_extension: tuple[int, int],
) -> Match | None:
    """Return the best passage around an anchor, if any, within ``max_extension`` words per side.

    Unlike ``align``, this also accepts extensions that lower the score. Otherwise, passages close
    to the minimum length or the maximum edit rate would be missed.
    """
    size = anchor.end - anchor.start
    if size + sum(max_extension) < min_words:
        return None
    (before, source_before), (after, source_after) = (
        get_context(anchor, own, source, reach)
        for get_context in (_get_left_context, _get_right_context)
    )
    contexts = (before[: max_extension[0]], source_before), (
        after[: max_extension[1]],
        source_after,
    )
    # A word with no unused occurrence in the source must be an edit. This cheaply prunes most anchors.
    left_bounds, right_bounds = (
        _compute_alignment_bounds(*context) for context in contexts
    )
    budget = size + max(
        bound - words_per_edit * edits for edits, bound in enumerate(right_bounds)
    )
    edit_limits = [
        (size + left + right_bounds[right_edits]) // words_per_edit
        for left_edits, left in enumerate(left_bounds)
        if budget + left >= words_per_edit * left_edits
        for right_edits in range(
            bisect_left(right_bounds, min_words - size - left), len(right_bounds)
        )
        if size + left + right_bounds[right_edits]
        >= words_per_edit * (left_edits + right_edits)
    ]
    words = own[anchor.start : anchor.end]
    if not edit_limits or words != source[anchor.source_start : anchor.source_end]:
        return None
    extensions = (_equal_ends(*context, max(edit_limits)) for context in contexts)
    candidates = [
        (score, length, left, right)
        for left, right in product(*extensions)
        if (length := size + left.end + right.end) >= min_words
        and (score := length - words_per_edit * (left.edits + right.edits)) >= 0
    ]
    return _extend_match(anchor, *max(candidates)[2:]) if candidates else None


def can_extend_to_passage(
    words: np.ndarray,
    is_word: np.ndarray,
    own: tuple[np.ndarray, np.ndarray],
    source: tuple[np.ndarray, np.ndarray],
    sizes: np.ndarray,
    words_per_edit: int,
    min_words: int,
    reach: int,
) -> np.ndarray:
    """Return a mask of anchors that may form a passage with up to ``reach`` more words per side.

    ``own`` and ``source`` each hold the anchors' start indices in ``words`` and their word offsets
    within their texts. Each text must be followed by enough padding to cover its anchors' reach.
    Words are compared by a one-byte code, which allows false positives but no false negatives.
    """
    codes = np.pad(np.maximum(words.astype(np.uint8), 2) * is_word, reach)
    windows = sliding_window_view(codes, reach)
    lengths = np.arange(reach + 1, dtype=np.int32)[:, None]

    def get_contexts(
        starts: np.ndarray, offsets: np.ndarray, batch: np.ndarray
    ) -> np.ndarray:
        contexts = np.empty((reach, 2, len(batch)), np.uint8)
        contexts[:, 0] = windows[starts[batch]].T[::-1]
        contexts[:, 0] *= lengths[:-1] < offsets[batch].astype(np.int32)
        contexts[:, 1] = windows[starts[batch] + sizes[batch] + reach].T
        return contexts.reshape(reach, -1)

    is_candidate = sizes >= min_words
    short_anchors = np.argsort(sizes)[: np.count_nonzero(~is_candidate)]
    for batch_start in range(0, len(short_anchors), ANCHORS_AT_ONCE):
        anchor_sizes = sizes[
            batch := short_anchors[batch_start : batch_start + ANCHORS_AT_ONCE]
        ]
        # Pad the source with 1 so that it matches neither a word nor the document's padding.
        contexts = get_contexts(*own, batch), np.maximum(
            get_contexts(*source, batch), 1
        )
        edits = _compute_min_prefix_edits(
            *contexts, int(anchor_sizes[-1]) + reach, words_per_edit
        )
        left_scores, right_scores = np.hsplit(
            lengths - words_per_edit * edits.astype(np.int32), 2
        )
        for length in reversed(range(reach)):
            np.maximum(
                right_scores[length], right_scores[length + 1], out=right_scores[length]
            )
        for start, end in pairwise(
            [*np.unique(anchor_sizes, return_index=True)[1], len(anchor_sizes)]
        ):
            words_needed = np.maximum(
                min_words - anchor_sizes[start] - lengths[:, 0], 0
            )
            gains = left_scores[:, start:end] + right_scores[words_needed, start:end]
            is_candidate[batch[start:end]] = (
                anchor_sizes[start] + gains.max(axis=0) >= 0
            )
    return is_candidate


def _compute_min_prefix_edits(
    own: np.ndarray, source: np.ndarray, extra_words: int, words_per_edit: int
) -> np.ndarray:
    """Return the minimum edits to align each prefix of each ``own`` column, ending on a match.

    The edit distance tables of all columns are filled together, one antidiagonal at a time. Banding
    skips cells whose edits exceed the budget for the prefix length plus ``extra_words``.
    """
    reach, num_columns = own.shape
    dtype = np.min_scalar_type(2 * reach + 1)
    prev2, prev, min_edits = np.zeros((3, reach + 2, num_columns), dtype)
    prev[:2], min_edits[1:], reversed_source = (
        1,
        np.iinfo(dtype).max,
        source[::-1].copy(),
    )
    for antidiagonal in range(2, 2 * reach + 1):
        band = (2 * extra_words + antidiagonal) // (2 * words_per_edit - 1)
        low = max(1, antidiagonal - reach, (antidiagonal - band) // 2)
        high = min(reach, antidiagonal - 1, (antidiagonal + band + 1) // 2)
        above = slice(low - 1, high)
        cells = slice(low, high + 1)
        source_words = reversed_source[
            reach - antidiagonal + low : reach - antidiagonal + high + 1
        ]
        mismatch = (own[above] != source_words).view(np.uint8).astype(dtype, copy=False)
        diagonal_cost = prev2[above] + mismatch
        np.minimum(min_edits[cells], diagonal_cost | -mismatch, out=min_edits[cells])
        np.minimum(
            diagonal_cost, np.minimum(prev[above], prev[cells]) + 1, out=prev2[cells]
        )
        prev2[low - 1] = prev2[high + 1] = antidiagonal
        prev2, prev = prev, prev2
    return min_edits[:-1]


def _compute_alignment_bounds(own: Sequence[int], source: Sequence[int]) -> list[int]:
    """Return upper bounds on how many words of ``own`` can be aligned with 0, 1, 2, ... edits."""
    remaining, bounds = dict(Counter(source)), []
    for position, word in enumerate(own):
        if remaining.get(word):
            remaining[word] -= 1
        else:
            bounds.append(position)
    return [*bounds, len(own)]


def _equal_ends(
    own: Sequence[int], source: Sequence[int], max_edits: int
) -> list[Match]:
    """Return the longest prefixes ending on a matching word, per edit count up to ``max_edits``.

    Uses the bit-parallel algorithm of Myers (1999), which stores a row of the edit distance table
    as two bit vectors of positive and negative deltas (``vp`` and ``vn``). Distances are evaluated
    only at matching words, which are rare in unrelated text.
    """
    word_masks = defaultdict(int)
    full_mask = (1 << len(source)) - 1
    for position, word in enumerate(source):
        word_masks[word] |= 1 << position
    vp = full_mask
    vn = 0
    ends = {0: (0, 0)}
    max_end = max_edits + 1
    for end, word in enumerate(own, start=1):
        if end > max_end:
            break
        match_mask = word_masks[word]
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp = (vn | ~(d0 | vp)) << 1 | 1
        hn = (vp & d0) << 1
        vp = (hn | ~(d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
        # The edit distance between two prefixes is at least the difference in their lengths.
        match_mask &= (1 << (end + max_edits)) - (1 << max(0, end - max_edits - 1))
        while match_mask:
            prefix_mask = match_mask ^ (match_mask - 1)
            match_mask &= ~prefix_mask
            edits = (
                end + (vp & prefix_mask).bit_count() - (vn & prefix_mask).bit_count()
            )
            if edits <= max_edits:
                ends[edits] = end, prefix_mask.bit_length()
                max_end = max(max_end, end + max_edits - edits + 1)
    return [
        Match(0, end, 0, source_end, edits) for edits, (end, source_end) in ends.items()
    ]


def _get_left_context(
    match: Match, own: Sequence[int], source: Sequence[int], reach: int
) -> SequencePair:
    return (
        own[max(0, match.start - reach) : match.start][::-1],
        source[max(0, match.source_start - reach) : match.source_start][::-1],
    )


def _get_right_context(
    match: Match, own: Sequence[int], source: Sequence[int], reach: int
) -> SequencePair:
    return (
        own[match.end : match.end + reach],
        source[match.source_end : match.source_end + reach],
    )


def _extend_match(match: Match, left: Match, right: Match) -> Match:
    return Match(
        match.start - left.end,
        match.end + right.end,
        match.source_start - left.source_end,
        match.source_end + right.source_end,
        match.edits + left.edits + right.edits,
    )


def _count_gap_edits(
    earlier: Match,
    later: Match,
    own: Sequence[int],
    source: Sequence[int],
    words_per_edit: int,
) -> int | None:
    """Count the edits in the gap between two anchors, or return ``None`` for unrelated text."""
    gaps = [
        own[earlier.end : later.start],
        source[earlier.source_end : later.source_start],
    ]
    for _ in ("front", "back"):
        matched = _common_prefix_length(*gaps)
        gaps = [words[matched:][::-1] for words in gaps]
    # Edits can cluster. Shared words distinguish a heavily edited gap from unrelated text.
    num_shared = sum(map(set(gaps[1]).__contains__, gaps[0]))
    max_edits = MAX_CONSECUTIVE_EDITS + len(gaps[0]) // words_per_edit + num_shared
    return (
        edit_distance(*gaps, max_edits)
        if max(map(len, gaps)) - num_shared <= max_edits
        else None
    )
