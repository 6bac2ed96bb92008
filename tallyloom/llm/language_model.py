"""A hidden Markov language model, trained with Baum-Welch and scored with the forward algorithm.

A text is tokenized into its words plus an end-of-text token. Every word in the training data has
its own probability. Frequent words have an emission probability per state. Rare words occur too
seldom to distinguish states, so they share a single symbol and split its emission probability in
proportion to their counts. Those counts stay in a DataFrame, so only fixed-size parameters are
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    log10,
    monotonically_increasing_id,
)

from tallyloom.llm import arrays
from tallyloom.llm.tables import (
    discard,
    prepare_for_python_tasks,
    passing_shuffles,
    store,
)
from tallyloom.llm.words import split_words
from tallyloom.operators.skew import lookup_join

# The symbol shared by all rare and unseen tokens, and the hash of the end-of-text token.
RARE, END = 0, 0
SYMBOL = np.uint16
# Additive smoothing for every token's count, and for one placeholder covering all unseen tokens.
PSEUDO_COUNT = 0.5
# Interpolation weight of the unigram distribution in each state's emission probabilities.
BACKOFF = 0.01
TEXT_SLICE_BYTES = 2**20
TRAINING_SLICE_BYTES = 2**20
WORDS_PER_FLUSH = 1_000_000


class HmmParameters(NamedTuple):
    """Initial state, transition and emission probabilities of a hidden Markov model."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Trained HMM parameters (``chain``) and the ``counts`` of all training tokens, keyed by hash.

    Symbol ``i + 1`` is the token ``frequent[i]``. ``masses`` holds the smoothed count of each
    symbol, and ``history`` the training log10 likelihood before each Baum-Welch iteration.
    """

    chain: HmmParameters
    frequent: np.ndarray
    masses: np.ndarray
    counts: DataFrame
    train_tokens: int
    history: tuple[float, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the exact log10 probability of the full text, regardless of length, and
        ``base_score`` is its log10 probability under the smoothed unigram model. A null or empty
        text has only the end-of-text token. Rows are scored independently, even with null or
        duplicate ids. Other columns are ignored, and empty input returns no rows.
        """
        unigram_log_probs = np.log10(self.masses / self.masses.sum())
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.frequent, unigram_log_probs, *self.chain)
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            frequent_tokens, unigram_log_probs, *params = broadcast_model.value
            for batch in batches:
                yield _score_symbols(
                    batch, frequent_tokens, unigram_log_probs, HmmParameters(*params)
                )

        texts = prepare_for_python_tasks(
            docs.select(col("doc_id").cast("long"), "text")
        )
        schema = (
            "doc_id long, n_tokens long, base double, score double, rare array<long>"
        )
        scored = store(
            texts.mapInArrow(score_batches, schema).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        rare_tokens = scored.rows.select("row", explode("rare").alias("token"))
        smoothed_count = coalesce("count", lit(0)) + PSEUDO_COUNT
        rare_adjustments = (
            lookup_join(rare_tokens, self.counts, "token", "left")
            .groupBy("row")
            .agg(
                count_if(isnull("count")).alias("unseen"),
                F.sum(log10(smoothed_count / float(self.masses[RARE]))).alias("share"),
            )
        )
        result = store(
            scored.rows.join(rare_adjustments, "row", "left").selectExpr(
                "doc_id",
                "n_tokens",
                "n_tokens - coalesce(unseen, 0) AS n_known",
                "base + coalesce(share, 0) AS base_score",
                "score + coalesce(share, 0) AS score",
            )
        )
        discard(scored)
        return result.rows


def train_language_model(
    docs: DataFrame,
    states: int = 12,
    iterations: int = 6,
    symbols: int = 2**15,
    min_count: int = 3,
    segment_tokens: int = 256,
    seed: int = 0,
) -> LanguageModel:
    """Count the tokens in ``text``, then run ``iterations`` Baum-Welch steps over all of them.

    The most frequent tokens with at least ``min_count`` occurrences get their own symbol, up to a
    vocabulary size of ``symbols``; ties are broken by hash. Training texts are split into segments
    of ``segment_tokens``, which bounds the forward table regardless of text length.

    A null or empty text has only the end-of-text token, and duplicate rows are all counted. Empty
    input produces a model that treats every token as unseen.
    """
    if not 0 < symbols <= np.iinfo(SYMBOL).max + 1:
        raise ValueError("symbols must lie between 1 and 65,536")
    texts = prepare_for_python_tasks(docs.select("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token long, count long")
    counts = store(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        all=F.sum("count"),
    )
    total_tokens = counts.figures["all"] or 0

    # At most 100 tokens per symbol can pass this filter, which keeps the sort small.
    candidates = counts.rows.filter(
        col("count") >= max(min_count, total_tokens / (100 * symbols))
    )
    top_tokens = candidates.orderBy(desc("count"), "token").limit(symbols - 1).toArrow()
    frequent_tokens = top_tokens["token"].to_numpy()
    smoothed_counts = top_tokens["count"].to_numpy() + PSEUDO_COUNT
    smoothed_counts = np.append(
        total_tokens + PSEUDO_COUNT * (counts.count + 1) - smoothed_counts.sum(),
        smoothed_counts,
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_bytes(batches, "text", TEXT_SLICE_BYTES):
            yield _encode(batch["text"], frequent_tokens).select(["symbols"])

    encoded = store(texts.mapInArrow(encode_batches, "symbols binary"))
    params = _first_guess(smoothed_counts, states, seed)
    history = []
    for _ in range(iterations if total_tokens else 0):
        expected_counts, log_likelihood = _aggregate_expected_counts(
            encoded.rows, params, segment_tokens
        )
        params = _reestimate(expected_counts, smoothed_counts)
        history.append(log_likelihood)
    discard(encoded)
    return LanguageModel(
        params,
        frequent_tokens,
        smoothed_counts,
        counts.rows,
        total_tokens,
        tuple(history),
    )


def _aggregate_expected_counts(
    encoded: DataFrame, params: HmmParameters, segment_tokens: int
) -> tuple[HmmParameters, float]:
    """Run the E-step: sum expected counts and log10 likelihood within, then across, partitions."""
    spark = encoded.sparkSession
    states = len(params.start)
    broadcast_params = spark.sparkContext.broadcast(
        [param.astype(np.float32) for param in params]
    )
    state_columns = [f"state_{state}" for state in range(states)]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_params = HmmParameters(*broadcast_params.value)
        sums = np.zeros((states, 2 + states + current_params.emissions.shape[1]))
        for batch in arrays.split_batches_by_bytes(
            batches, "symbols", TRAINING_SLICE_BYTES
        ):
            symbols, offsets = arrays.flatten_binary_column(batch["symbols"], SYMBOL)
            expected_counts, log_likelihood = compute_expected_counts(
                current_params, symbols, _split_long_sequences(offsets, segment_tokens)
            )
            sums[:, 1:] += np.column_stack(expected_counts)
            sums[0, 0] += log_likelihood
        nonzero_entries = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_entries, *sums[:, nonzero_entries]], ["entry", *state_columns]
        )

    schema = ", ".join(["entry long", *(f"{name} double" for name in state_columns)])
    with passing_shuffles(spark):
        totals = (
            encoded.mapInArrow(aggregate_partition, schema)
            .groupBy("entry")
            .sum(*state_columns)
            .toArrow()
        )
    broadcast_params.destroy()
    sums = np.zeros((states, 2 + states + params.emissions.shape[1]))
    sums[:, totals["entry"].to_numpy()] = [
        column.to_numpy() for column in totals.columns[1:]
    ]
    return HmmParameters(
        sums[:, 1], sums[:, 2 : 2 + states], sums[:, 2 + states :]
    ), float(sums[0, 0])


def _normalize(weights: np.ndarray, axis: int = -1) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)


def _first_guess(smoothed_counts: np.ndarray, states: int, seed: int) -> HmmParameters:
    """Randomly initialize the HMM with paired states and unlikely transitions between pairs.

    This lets each pair learn a topic while its two states learn word order.
    """
    rng = np.random.default_rng(seed)
    pair_ids = np.arange(states) // 2
    transition_weights = np.where(pair_ids[:, None] == pair_ids, 1, 0.01 / states)
    return HmmParameters(
        np.full(states, 1 / states),
        _normalize(transition_weights * rng.uniform(0.2, 1, (states, states))),
        _normalize(
            smoothed_counts * rng.exponential(size=(states, len(smoothed_counts)))
        ),
    )


def _reestimate(
    expected_counts: HmmParameters, smoothed_counts: np.ndarray
) -> HmmParameters:
    """Run the M-step: normalize expected counts, splitting pseudo-counts by state occupancy."""
    occupancy = _normalize(expected_counts.emissions.sum(axis=1) + 1)
    pseudo_counts = np.maximum(
        smoothed_counts - expected_counts.emissions.sum(axis=0), PSEUDO_COUNT
    )
    emissions = _normalize(
        expected_counts.emissions + np.outer(occupancy, pseudo_counts)
    )
    return HmmParameters(
        _normalize(expected_counts.start + occupancy),
        _normalize(expected_counts.transitions + occupancy),
        (1 - BACKOFF) * emissions + BACKOFF * _normalize(smoothed_counts),
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and each text's offset into it."""
    words = split_words(texts)
    tokens = np.insert(words.hashes.view(np.int64), words.offsets[1:], END)
    return tokens, words.offsets + np.arange(len(words.offsets))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate token counts within a partition, flushing as needed to bound memory use."""

    def merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(partial_counts).group_by("token", use_threads=False)
        return grouped.aggregate([("count", "sum")]).rename_columns(["token", "count"])

    partial_counts: list[pa.Table] = []
    for batch in arrays.split_batches_by_bytes(batches, "text", TEXT_SLICE_BYTES):
        batch_counts = np.unique(_hash_tokens(batch["text"])[0], return_counts=True)
        partial_counts.append(pa.table(list(batch_counts), ["token", "count"]))
        if sum(map(len, partial_counts)) > WORDS_PER_FLUSH:
            partial_counts = [merge_counts(partial_counts)]
            if len(partial_counts[0]) > WORDS_PER_FLUSH // 2:
                yield from partial_counts.pop().to_batches()
    if partial_counts:
        yield from merge_counts(partial_counts).to_batches()


def _encode(texts: pa.Array, frequent_tokens: np.ndarray) -> pa.RecordBatch:
    """Encode each text as ``symbols`` and list the hashes of its rare tokens in ``rare``."""
    tokens, offsets = _hash_tokens(texts)
    symbols = (
        pc.index_in(tokens, pa.array(frequent_tokens)).fill_null(-1).to_numpy() + 1
    ).astype(SYMBOL)
    rare_indices = np.flatnonzero(symbols == RARE)
    rare_tokens = pa.ListArray.from_arrays(
        np.searchsorted(rare_indices, offsets), tokens[rare_indices]
    )
    return pa.record_batch(
        {"symbols": arrays.to_binary_array(symbols, offsets), "rare": rare_tokens}
    )


def _score_symbols(
    batch: pa.RecordBatch,
    frequent_tokens: np.ndarray,
    unigram_log_probs: np.ndarray,
    params: HmmParameters,
) -> pa.RecordBatch:
    chunks = arrays.split_batches_by_bytes([batch], "text", TEXT_SLICE_BYTES)
    encoded = pa.concat_batches(
        [_encode(chunk["text"], frequent_tokens) for chunk in chunks]
    )
    symbols, offsets = arrays.flatten_binary_column(encoded["symbols"], SYMBOL)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "base": np.add.reduceat(unigram_log_probs[symbols], offsets[:-1]),
            "score": compute_log_likelihoods(params, symbols, offsets),
            "rare": encoded["rare"],
        }
    )


def _split_long_sequences(offsets: np.ndarray, max_length: int) -> np.ndarray:
    """Return offsets that split the sequences into segments of at most ``max_length``."""
    segment_counts = -(-np.diff(offsets) // max_length)
    starts = np.repeat(
        offsets[:-1], segment_counts
    ) + max_length * arrays.concat_ranges(0, segment_counts)
    return np.append(starts, offsets[-1])


def _order_by_length_desc(offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return the longest-first order for batching and the number of active sequences per step."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    return order, np.searchsorted(-lengths[order], -np.arange(lengths.max())).tolist()


def _forward(
    params: HmmParameters, symbols_by_step: Iterator[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the filtered state probabilities, scaling factors and scaled emissions per step."""
    predicted = params.start[:, None]
    for symbols in symbols_by_step:
        emissions = params.emissions.take(symbols, axis=1)
        predicted = predicted[:, : len(symbols)]
        scale = np.einsum("sn,sn->n", emissions, predicted)
        emissions /= scale
        filtered = emissions * predicted
        predicted = params.transitions.T @ filtered
        yield filtered, scale, emissions


def compute_log_likelihoods(
    params: HmmParameters, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute the log10 probability of each sequence with the scaled forward algorithm."""
    order, active_counts = _order_by_length_desc(offsets)
    starts = offsets[order]
    log_likelihoods = np.zeros(len(order))
    symbols_by_step = (
        symbols[starts[:count] + step] for step, count in enumerate(active_counts)
    )
    for _, scale, _ in _forward(params, symbols_by_step):
        log_likelihoods[: len(scale)] += np.log10(scale)
    return log_likelihoods[np.argsort(order)]


def compute_expected_counts(
    params: HmmParameters, symbols: np.ndarray, offsets: np.ndarray
) -> tuple[HmmParameters, float]:
    """Compute expected counts and total log10 likelihood with the forward-backward algorithm."""
    order, active_counts = _order_by_length_desc(offsets)
    starts = offsets[order]
    symbols_by_step = [
        symbols[starts[:count] + step] for step, count in enumerate(active_counts)
    ]
    forward_table = list(_forward(params, iter(symbols_by_step)))

    transition_sums = np.zeros(params.transitions.shape)
    log_likelihood = 0.0
    next_message = params.emissions[:, :0]
    for posterior, scale, emissions in reversed(forward_table):
        n_continuing = next_message.shape[1]
        backward = params.transitions @ next_message
        transition_sums += posterior[:, :n_continuing] @ next_message.T
        posterior[:, :n_continuing] *= backward
        emissions[:, :n_continuing] *= backward
        next_message = emissions
        log_likelihood += np.log10(scale).sum(dtype=float)

    observations = np.concatenate(symbols_by_step).astype(np.intp)
    n_symbols = params.emissions.shape[1]
    emission_counts = [
        np.bincount(
            observations,
            np.concatenate([step[0][state] for step in forward_table]),
            n_symbols,
        )
        for state in range(len(params.start))
    ]
    start_counts = forward_table[0][0].sum(axis=1, dtype=float)
    return (
        HmmParameters(
            start_counts,
            transition_sums * params.transitions,
            np.array(emission_counts),
        ),
        log_likelihood,
    )
