"""A globally sorted index of the captures in all archives, built with an external merge sort.

Tasks sort their captures into runs and split them at sampled range boundaries. Each key range
then merges its segment of every run with a loser tree. Keys end with the timestamp and row id,
so the history of a frequently captured URL can span several ranges.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    concat,
    concat_ws,
    lit,
    lpad,
    max_by,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    trim,
    unhex,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallyloom.functions.text import to_lowercase
from tallyloom.limits import IntSetting
from tallyloom.llm.tables import store, unpack_row, pack_row
from tallyloom.operators.ranking import with_row_number
from tallyloom.sources.memory import from_rows
from tallyloom.workspace import MaterializedTable, frees_scratch, choose_partition_count

CAPTURES_PER_RANGE = IntSetting("spark.tallyloom.capturesPerRange", 100_000)
MIN_CAPTURES_PER_RANGE = 1_000
# These limit the size of the broadcast range boundaries. A truncated boundary is still valid.
MAX_RANGES = 500_000
RANGE_BOUNDARY_BYTES = 1_024
SAMPLES_PER_RANGE = 32


def to_surt_key(url: Column | str) -> Column:
    """A URL in the form that sorts the pages of a site together, like ``org,example)/a?x=1&y=2``.

    Case, scheme, user, ``www``, a standard port, the fragment and the order of arguments are
    dropped. Null gives the empty key.
    """
    lowered = to_lowercase(trim(url))
    stripped = regexp_replace(lowered, r"(?s)^[a-z][a-z0-9+.-]*://([^/?#]*@)?|#.*", "")
    netloc = regexp_extract(
        stripped, r"^(?:www\d*\.)?([^/?]*?)(?::(?:80|443))?(?:[/?]|$)", 1
    )
    host = array_join(reverse(split(substring_index(netloc, ":", 1), r"\.")), ",")
    port = regexp_extract(netloc, ":.*", 0)
    path = regexp_extract(stripped, r"^[^/?]*/?([^?]*)", 1)
    params = array_join(
        sort_array(split(regexp_extract(stripped, r"\?(.*)", 1), "&")), "&"
    )
    query = concat(lit("?"), nullif(params, lit("")))
    return concat_ws("", concat(host, port, lit(")/"), path), query)


@frees_scratch
def capture_histories(captures: DataFrame) -> DataFrame:
    """Rank all rows by the SURT key of their ``url``, then ``captured_at``, then ``page_id``.

    Adds ``url_key``, the global ``position`` and the ``capture_no`` within the URL's history
    (both 1-based), replacing any columns with these names. Nulls sort first, and duplicate rows
    get consecutive positions. Other columns are preserved, and empty input gives empty output.
    """
    micros = unix_micros(F.col("captured_at").cast("timestamp"))
    suffixes = map(
        _to_sortable_bytes, (micros, F.col("page_id"), monotonically_increasing_id())
    )
    entries = captures.select(
        struct(pack_row(), to_surt_key("url").alias("url_key")).alias("entry"),
        concat(*suffixes).alias("numbers"),
    )
    # Escape NUL bytes and terminate the URL key with two NULs, so that a prefix always sorts first.
    escaped = concat(replace("entry.url_key", lit("\0"), lit("\0\1")), lit("\0\0"))
    keyed = store(
        entries.select(concat(escaped.cast("binary"), "numbers").alias("key"), "entry")
    )
    boundaries = captures.sparkSession.sparkContext.broadcast(
        _sample_range_boundaries(keyed)
    )

    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run = batch.sort_by("key")
            range_ids = [
                bisect_left(boundaries.value, key) for key in run["key"].to_pylist()
            ]
            ranges, starts = np.unique(range_ids, return_index=True)
            segments = [
                pa.ListArray.from_arrays([*starts, len(run)], col)
                for col in run.columns
            ]
            yield pa.record_batch([ranges, *segments], ["range", "keys", "entries"])

    runs_template = keyed.rows.selectExpr(
        "0L AS range", "array(key) AS keys", "array(entry) entries"
    )
    index_template = keyed.rows.selectExpr(
        "0L AS range", "0L AS rank", "0L AS number", "entry"
    )
    # Timestamps reach Python in the session time zone, but Spark only accepts them back in UTC.
    arrow_schema = to_arrow_schema(index_template.schema)
    merged = store(
        keyed.rows.mapInArrow(build_sorted_runs, runs_template.schema)
        .groupBy("range")
        .applyInArrow(
            lambda runs: _merge_range(runs).cast(arrow_schema), index_template.schema
        )
    ).rows

    is_first_url = F.col("rank") == F.col("number")
    return unpack_row(
        merged.join(broadcast(_compute_range_offsets(merged)), "range").select(
            "*", "entry.*"
        ),
        url_key=F.col("url_key"),
        position=F.col("before") + F.col("rank"),
        capture_no=F.col("number") + when(is_first_url, F.col("carried")).otherwise(0),
    )


def merge_with_loser_tree(keys: Sequence, offsets: Sequence[int]) -> Iterator[int]:
    """Merge the sorted runs delimited by ``offsets``, yielding indices in ascending key order.

    Each internal node stores the run that lost the comparison there. When the winning run
    advances, only the comparisons on its path to the root are repeated.
    """
    heads, ends = list(offsets[:-1]), offsets[1:]

    def sorts_before(run: int, other: int) -> bool:
        if heads[run] == ends[run] or heads[other] == ends[other]:
            return heads[run] < ends[run]
        return keys[heads[run]] < keys[heads[other]]

    num_runs = len(heads)
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] < ends[winner]:
        yield heads[winner]
        heads[winner] += 1
        node = num_runs + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]


def _to_sortable_bytes(number: Column) -> Column:
    """Encode a signed integer as eight order-preserving bytes, treating null as the minimum."""
    unsigned = coalesce(number.cast("long").bitwiseXOR(-(2**63)), lit(0))
    return unhex(lpad(F.hex(unsigned), 16, "0"))


def _sample_range_boundaries(keyed: MaterializedTable) -> list[bytes]:
    max_rows = CAPTURES_PER_RANGE.of(keyed.rows)
    num_ranges = choose_partition_count(
        keyed.rows.sparkSession, keyed.count, MIN_CAPTURES_PER_RANGE, max_rows
    )
    if num_ranges == 1:
        return []
    fraction = min(1.0, SAMPLES_PER_RANGE * min(num_ranges, MAX_RANGES) / keyed.count)
    sample = with_row_number(
        keyed.rows.select("key").sample(fraction, seed=0), ["key"], "place"
    )
    boundaries = sample.where(F.col("place") % SAMPLES_PER_RANGE == 0)
    truncated = boundaries.select(substring("key", 1, RANGE_BOUNDARY_BYTES))
    return sorted(bytes(key) for (key,) in truncated.collect())


def _merge_range(runs: pa.Table) -> pa.Table:
    """Merge a range's runs, adding each entry's ``rank`` in the range and per-URL ``number``."""
    keys = runs["keys"].combine_chunks()
    offsets = np.append(0, keys.value_lengths().to_numpy().cumsum()).tolist()
    order = list(merge_with_loser_tree(keys.flatten().to_pylist(), offsets))
    entries = runs["entries"].combine_chunks().flatten().take(order)

    ranks = np.arange(1, len(order) + 1)
    is_new_url = [
        True,
        *(a != b for a, b in pairwise(entries.field("url_key").to_pylist())),
    ]
    capture_nos = ranks - np.maximum.accumulate(ranks * is_new_url) + 1
    range_ids = np.full(len(order), runs["range"][0].as_py())
    return pa.table(
        {"range": range_ids, "rank": ranks, "number": capture_nos, "entry": entries}
    )


def _compute_range_offsets(merged: DataFrame) -> DataFrame:
    """Count captures preceding each range, overall (``before``) and for its first URL (``carried``)."""
    url = xxhash64("entry.url_key")
    aggs = (
        min_by(url, "rank"),
        max_by(url, "rank"),
        max_by("number", "rank"),
        F.max("rank"),
    )
    offsets = []
    offset = 0
    prev_url = None
    prev_count = 0
    for range_id, first, last, tail, size in sorted(
        merged.groupBy("range").agg(*aggs).collect()
    ):
        carried = prev_count if first == prev_url else 0
        offsets.append((range_id, offset, carried))
        offset = offset + size
        prev_url = last
        prev_count = tail + carried * (tail == size)
    return from_rows(
        merged.sparkSession, offsets, "range long, before long, carried long"
    )
