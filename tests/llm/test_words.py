"""Test the batch helpers against pure-Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import arrays
from tallyloom.llm.words import split_words, word_count
from tests.llm.corpus import documents, reference_components, tokenize
from tests.support import assert_rows

TEXTS = st.lists(
    st.none() | st.text("aAzZ@[É\0\xa0 \t\n\x0b\x0e😀", max_size=30), max_size=8
)


@given(TEXTS, st.integers(0, 2))
@settings(deadline=None, database=None)
def test_hashes_match_iff_words_match(texts, offset):
    actual = split_words(pa.array(texts, pa.string())[offset:])
    expected = [tokenize(text) for text in texts[offset:]]
    assert np.diff(actual.offsets).tolist() == [len(words) for words in expected]
    all_words = sum(expected, [])
    pairs = set(zip(all_words, actual.hashes.tolist(), strict=True))
    assert len(pairs) == len(set(all_words)) == len(set(actual.hashes.tolist()))


@given(TEXTS, st.integers(1, 40))
@settings(deadline=None, database=None)
def test_row_ranges_respect_byte_limit_and_cover_all_rows(texts, max_bytes):
    batches = [
        texts[rows]
        for rows in arrays.iter_row_ranges(pa.array(texts, pa.string()), max_bytes)
    ]
    assert sum(batches, []) == texts
    for batch in batches:
        assert (
            len(batch) == 1 or len("".join(filter(None, batch)).encode()) <= max_bytes
        )


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
@settings(deadline=None, database=None)
def test_union_find_root_is_smallest_id_in_component(pairs):
    roots = np.arange(20)
    arrays.union_sets(roots, *np.array(pairs).T)
    assert dict(enumerate(roots)) == reference_components(range(20), pairs)


def test_spark_word_count_matches_tokenizer(spark):
    texts = [None, "", " \t", "a\x0bb\xa0c  d\n"]
    counts_df = documents(spark, enumerate(texts)).select("doc_id", word_count("text"))
    assert_rows(counts_df, [(0, 0), (1, 0), (2, 0), (3, 3)])
