"""Test chaining, alignment and passage deduplication against brute-force references."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tallyloom.llm import chaining, substrings
from tallyloom.llm.chaining import Match
from tallyloom.llm.seeds import TEXT_BYTES_PER_BUCKET, match_to_first_occurrences
from tallyloom.llm.substrings import deduplicate_passages, repeated_passages
from tallyloom.llm.tables import BROADCAST_VALUES
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    replace_words,
    generate_words,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_rows

POSITIONS = st.integers(0, 200)
WORDS = st.lists(st.integers(0, 3), max_size=9)
PASSAGE = generate_words("passage", 80)


@given(
    st.lists(
        st.tuples(POSITIONS, POSITIONS, st.integers(1, 30)), min_size=1, max_size=25
    )
)
@settings(deadline=None, database=None)
def test_chain_scores_match_quadratic_reference(seeds):
    anchors = sorted(Match(x, x + size, y, y + size) for x, y, size in seeds)
    best_scores = []
    for anchor in anchors:
        gains = [
            score
            - chaining.GAP_COST
            * (anchor.start - a.end + anchor.source_start - a.source_end)
            for a, score in zip(anchors, best_scores, strict=False)
            if a.end <= anchor.start and a.source_end <= anchor.source_start
        ]
        best_scores.append(anchor.end - anchor.start + max([0, *gains]))
    assert [
        score for score, _ in chaining.compute_chain_scores(anchors)
    ] == pytest.approx(best_scores)
    assert sorted(sum(chaining.find_collinear_chains(anchors, 40), [])) == anchors


@given(WORDS, WORDS, st.integers(0, 9))
@settings(deadline=None, database=None)
def test_edit_distance_matches_full_dp_table(target, source, max_edits):
    row = list(range(len(source) + 1))
    for i, word in enumerate(target, start=1):
        prev_row, row = row, [i]
        for j, source_word in enumerate(source):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (word != source_word),
                )
            )
    assert chaining.edit_distance(target, source, max_edits) == (
        row[-1] if row[-1] <= max_edits else None
    )


@given(WORDS, WORDS)
@settings(deadline=None, database=None)
def test_passage_around_anchor_has_optimal_score(target, source):
    target, source = [7, 8, 9, *target], [7, 8, 9, *source]
    scores = [
        end - 3 * chaining.edit_distance(target[:end], source[:source_end], 12)
        for end, source_end in product(
            range(6, len(target) + 1), range(4, len(source) + 1)
        )
        if target[end - 1] == source[source_end - 1]
    ]
    actual = chaining.find_passage_around_anchor(
        Match(0, 3, 0, 3), target, source, 3, 6, 9, (9, 9)
    )
    assert (actual.end - 3 * actual.edits if actual else -1) == max([-1, *scores])


def test_passages_have_exact_bounds_and_edit_counts(spark):
    edited = [
        *replace_words(PASSAGE, 20)[:40],
        "inserted",
        *PASSAGE[40:60],
        *PASSAGE[61:],
    ]
    rows = [
        (1, generate_words(1, 30) + PASSAGE + generate_words(2, 30)),
        (
            2,
            generate_words(3, 7)
            + [word.upper() for word in PASSAGE]
            + generate_words(4, 9),
        ),
        (3, generate_words(5, 200) + edited),
        (4, PASSAGE[:50] + generate_words(6, 40)),
        (5, PASSAGE[:49] + generate_words(7, 40)),
        (6, PASSAGE[:40] + generate_words(8, 30) + PASSAGE[40:]),
        (7, generate_words(9, 60) * 3),
    ]
    expected = [
        (2, 1, 7, 87, 30, 110, 0),
        (3, 1, 200, 280, 30, 110, 3),
        (4, 1, 0, 50, 30, 80, 0),
    ]
    assert_rows(repeated_passages(documents(spark, rows)), expected)


def corrupt_words(words, positions, edit_types, rng):
    """Apply a random synthetic edit (substitution, deletion or insertion) at each position."""
    edit_fns = {"replace": lambda word: [f"not{word}"], "drop": lambda word: []}
    edit_fns["insert"] = lambda word: [f"not{word}", word]
    parts = (
        edit_fns[rng.choice(edit_types)](word) if pos in positions else [word]
        for pos, word in enumerate(words)
    )
    return sum(parts, [])


def make_edited_pairs(num_trials):
    """Yield synthetic (edited, original) passages of 50 to 100 words with 5, 10 or 20% edits."""
    rng = random.Random(1)
    edit_mixes = (["replace"], ["replace", "drop", "insert"])
    cases = product((50, 60, 75, 100), (5, 10, 20), edit_mixes, range(num_trials))
    for pair_id, (size, percent, edit_types, trial) in enumerate(cases):
        passage = generate_words(f"pair{pair_id}", size)
        num_edits = size * percent // 100
        evenly_spaced = range(3, size - 1, 100 // percent)[:num_edits]
        positions = (
            rng.sample(range(1, size - 1), num_edits) if trial else evenly_spaced
        )
        yield corrupt_words(passage, positions, edit_types, rng), passage


def make_padded_row(doc_id, words):
    """Return a row with the words padded by 20 document-specific words on each side."""
    padding = [f"own{doc_id}x{n}" for n in range(40)]
    return doc_id, padding[:20] + words + padding[20:]


def test_finds_passages_regardless_of_edit_positions(spark):
    versions = [words for pair in make_edited_pairs(25) for words in pair]
    texts = dict(make_padded_row(*version) for version in enumerate(versions))
    actual = repeated_passages(documents(spark, texts.items())).collect()
    expected_pairs = {(doc_id + 1, doc_id) for doc_id in range(0, len(texts), 2)}
    assert {(row.doc_id, row.source_id) for row in actual} == expected_pairs
    for row in actual:
        target = texts[row.doc_id][row.start : row.end]
        source = texts[row.source_id][row.source_start : row.source_end]
        assert len(target) >= max(50, 5 * row.edits) and not any(
            word[:3] == "own" for word in target
        )
        assert chaining.edit_distance(target, source, row.edits) is not None


def test_earlier_fragments_do_not_mask_passage(spark):
    fragments = [(start, PASSAGE[start : start + 45]) for start in (0, 18, 35)]
    rows = [
        *fragments,
        (50, generate_words(1, 9) + PASSAGE),
        (51, PASSAGE + generate_words(2, 9)),
    ]
    deduped_df = deduplicate_passages(documents(spark, rows)).filter(
        "removed_words > 0"
    )
    assert_rows(
        deduped_df.select("doc_id", "text"), [(51, " ".join(generate_words(2, 9)))]
    )


def test_earlier_fragments_do_not_mask_edited_passage(spark):
    fragments = [(start, PASSAGE[start : start + 45]) for start in (0, 18, 35)]
    # The synthetic edit falls inside every 50-word window.
    rows = [
        *fragments,
        (50, generate_words(1, 9) + PASSAGE),
        (51, replace_words(PASSAGE, 40) + generate_words(2, 9)),
    ]
    assert_rows(repeated_passages(documents(spark, rows)), [(51, 50, 0, 80, 9, 89, 1)])


def test_search_continues_after_passes_with_no_matches(spark):
    fragments = [PASSAGE[start : start + 45] for start in (0, 18, 35)] * 20
    # The edits are synthetic.
    texts = [*fragments, PASSAGE, replace_words(PASSAGE, *range(5, 75, 10)), PASSAGE]
    rows = [make_padded_row(*text) for text in enumerate(texts)]
    expected = [(61, 60, 20, 100, 20, 100, 7), (62, 60, 20, 100, 20, 100, 0)]
    assert_rows(repeated_passages(documents(spark, rows)), expected)


@pytest.mark.usefixtures("tight_limits")
def test_removes_duplicate_windows_and_keeps_unique_words(spark, configure):
    configure({BROADCAST_VALUES.setting: 0})
    rng = random.Random(5)
    pool = generate_words("pool", 300)
    texts = {
        100: ["la"] * 300,
        101: ["la"] * 200,
        102: generate_words(1, 9) * 30,
        103: generate_words(1, 9) * 30,
    }
    for doc_id in range(70):
        start = rng.randrange(220)
        unique_words = [f"own{doc_id}x{n}" for n in range(12)]
        shared_words = pool[start : start + rng.randint(20, 30 + doc_id)]
        texts[doc_id] = (
            unique_words[:6] + shared_words + unique_words[6:] + PASSAGE * (doc_id % 3)
        )
    deduped_rows = (
        deduplicate_passages(documents(spark, texts.items()))
        .orderBy("doc_id")
        .collect()
    )

    doc_by_window = {}
    for row in deduped_rows:
        words = texts[row.doc_id]
        removed = {
            i for passage in row.passages for i in range(passage.start, passage.end)
        }
        assert tokenize(row.text) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert row.removed_words == len(removed) and not any(
            words[i][:3] == "own" for i in removed
        )
        assert all(passage.source_id < row.doc_id for passage in row.passages)
        for i in range(len(words) - 49):
            if removed.isdisjoint(range(i, i + 50)):
                assert (
                    doc_by_window.setdefault(tuple(words[i : i + 50]), row.doc_id)
                    == row.doc_id
                )
    assert doc_by_window[tuple(PASSAGE[:50])] == 1
    assert [row.text for row in deduped_rows if row.doc_id in (101, 103)] == ["", ""]


def test_handles_edge_case_rows(spark):
    long_text = generate_words(1, 200_000)
    duplicate = "Ünique\n " + " ".join(PASSAGE) + "\n\nend "
    rows = [(1, None), (2, ""), (3, long_text + PASSAGE, None, None), (None, PASSAGE)]
    rows += [
        (4, duplicate),
        (4, duplicate),
        (5, long_text[100_000:]),
        (5, "shares the id"),
    ]
    deduped_df = deduplicate_passages(with_conflicting_columns(documents(spark, rows)))
    assert_rows(
        deduped_df.filter("doc_id IS NOT NULL AND doc_id != 3").select(
            "doc_id", "text"
        ),
        [
            (1, None),
            (2, ""),
            (4, "Ünique\n end "),
            (4, "Ünique\n end "),
            (5, ""),
            (5, ""),
        ],
    )
    unchanged_df = deduped_df.filter("removed_words = 0").select(
        "doc_id", *(f"`{c}`" for c in CONFLICTING_COLUMNS)
    )
    assert_rows(
        unchanged_df,
        [(doc_id, *["mine"] * len(CONFLICTING_COLUMNS)) for doc_id in (None, 1, 2, 3)],
    )


@pytest.mark.usefixtures("any_limits")
def test_packed_seeds_are_matched_to_first_occurrence(spark, configure):
    configure({TEXT_BYTES_PER_BUCKET.setting: 100})
    rng = random.Random(3)
    rows = [
        (rng.randint(-9, 9) << 59, rng.choices("abc", k=size)) for size in range(40)
    ]
    rows += rows[-3:]
    occurrences = [
        (id_, i, tuple(words[i : i + 4])) for id_, words in rows for i in range(37)
    ]
    first_seen, expected = {}, set()
    for doc_id, pos, seed in sorted(occurrences):
        if len(seed) == 4 and first_seen.setdefault(seed, (doc_id, pos)) != (
            doc_id,
            pos,
        ):
            expected.add((doc_id, pos, *first_seen[seed]))
    tables = match_to_first_occurrences(
        documents(spark, rows).select("doc_id", "text").repartition(5), 4
    )
    packed_rows = [row for table in tables for row in table.rows.collect()]
    actual = {
        (id_, *flat[i : i + 3])
        for id_, flat in packed_rows
        for i in range(0, len(flat), 3)
    }
    assert actual == expected


def test_skips_alignment_when_source_has_too_few_word_occurrences(monkeypatch):
    target = [1] * 200
    anchor = Match(70, 74, 0, 4)
    params = (5, 50, 60, (60, 60))
    actual = chaining.find_passage_around_anchor(
        anchor, target, [1] * 40 + [2] * 30, *params
    )
    assert actual == Match(70, 120, 0, 40, 10)
    monkeypatch.setattr(
        chaining, "_equal_ends", lambda *_: pytest.fail("aligned in vain")
    )
    assert (
        chaining.find_passage_around_anchor(
            anchor, target, [1] * 39 + [2] * 30, *params
        )
        is None
    )


def test_chain_and_passage_lists_are_never_broadcast(spark, monkeypatch):
    plans, original_store = [], substrings.store

    def get_spark_plan(df):
        return df._jdf.queryExecution().sparkPlan().toString()

    def recording_store(df, **kwargs):
        plans.append(get_spark_plan(df))
        return original_store(df, **kwargs)

    monkeypatch.setattr(substrings, "store", recording_store)
    deduped_df = deduplicate_passages(documents(spark, [(1, PASSAGE), (2, PASSAGE)]))
    lines = [
        line
        for plan in [*plans, get_spark_plan(deduped_df)]
        for line in plan.splitlines()
    ]
    doc_id_broadcast_joins = [
        line for line in lines if "BroadcastHashJoin [doc_id" in line
    ]
    # The only remaining broadcast holds page numbers, which are counted beforehand.
    assert len(doc_id_broadcast_joins) == 1
    assert_rows(deduped_df.select("doc_id", "removed_words"), [(1, 0), (2, 80)])


def test_broadcasts_only_an_id_and_one_bigint_per_document(spark, monkeypatch):
    broadcast_dtypes = set()
    original_broadcast = broadcast

    def recording_broadcast(df):
        broadcast_dtypes.add(tuple(dtype for _, dtype in df.dtypes))
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", recording_broadcast)
    fragments = [(start, PASSAGE[start : start + 45]) for start in (0, 18, 35)]
    # The edit is synthetic. The source passage crosses the boundary at the last page bit.
    offset = substrings.PAGE_WORDS * 64 - 30
    rows = [
        *fragments,
        (50, generate_words(1, offset) + PASSAGE),
        (51, replace_words(PASSAGE, 40)),
    ]
    assert_rows(
        repeated_passages(documents(spark, rows)),
        [(51, 50, 0, 80, offset, offset + 80, 1)],
    )
    assert broadcast_dtypes == {("bigint", "bigint")}


@pytest.mark.parametrize("rules", [(3, 6, 8), (2, 9, 13), (5, 50, 60), (5, 120, 144)])
def test_batched_anchor_filter_matches_per_anchor_extension(rules, monkeypatch):
    monkeypatch.setattr(chaining, "ANCHORS_AT_ONCE", 64)
    rng, (_, min_length, max_extension) = random.Random(2), rules
    words, columns, expected = [], [], []
    for _ in range(300):
        # The words and edits are synthetic. 0 is padding.
        run = rng.choices(range(2, 9), k=rng.randint(1, min_length))
        flanks = [
            rng.choices(range(2, 9), k=rng.randrange(max_extension + 9))
            for _ in range(2)
        ]
        weights = rng.uniform(0, 9), 1, 1
        edited_flanks = [
            sum(
                (rng.choices(([word], [], [9, word]), weights)[0] for word in flank), []
            )
            for flank in flanks
        ]
        target, source = (
            before + run + after for before, after in (flanks, edited_flanks)
        )
        pos = len(flanks[0])
        source_pos = len(edited_flanks[0])
        size = len(run)
        columns.append(
            (
                len(words) + pos,
                pos,
                len(words) + len(target) + max_extension + source_pos,
                source_pos,
                size,
            )
        )
        words += target + [0] * max_extension + source + [0] * max_extension
        anchor = Match(pos, pos + size, source_pos, source_pos + size)
        expected.append(
            bool(
                chaining.find_passage_around_anchor(
                    anchor, target, source, *rules, (max_extension, max_extension)
                )
            )
        )
    words = np.array(words, np.uint32)
    table = np.array(columns).T
    can_extend = chaining.can_extend_to_passage(
        words, words > 0, table[:2], table[2:4], table[4], *rules
    )
    assert can_extend.tolist() == expected and 0 < sum(expected) < len(expected)
