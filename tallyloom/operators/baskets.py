"""Market-basket analysis: baskets, frequent itemsets, association rules and recommendations."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    element_at,
    explode,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tallyloom import limits
from tallyloom.functions.arithmetic import widen_integer
from tallyloom.kernels.bitmaps import ItemsetFinder, RuleMatcher
from tallyloom.operators.relational import count_by, union_by_name
from tallyloom.operators.skew import lookup_join, salted_join
from tallyloom.workspace import MaterializedTable, materialize


def build_baskets(purchases: DataFrame, key: str, item_col: str) -> DataFrame:
    """Collect the distinct items per ``key`` into a sorted ``basket``, skipping nulls in either.

    Items are deduplicated before the shuffle, so even a hot key is bounded by the catalogue size.
    """
    return (
        purchases.filter(col(key).isNotNull() & col(item_col).isNotNull())
        .groupBy(key)
        .agg(sort_array(collect_set(item_col)).alias("basket"))
    )


def build_frequent_item_baskets(
    purchases: DataFrame, key: str, item_col: str, min_support: float
) -> DataFrame:
    """Like ``build_baskets``, but prune items with too few rows to reach ``min_support``.

    This bounds basket size regardless of catalogue size. Baskets may end up empty.
    """
    non_null = purchases.select(key, item_col).dropna()
    min_count = _min_support_count(min_support, non_null.select(key).distinct().count())
    frequent_items = materialize(
        count_by(non_null, [item_col]).filter(col("count") >= min_count)
    )
    item_if_frequent = when(col("count").isNotNull(), col(item_col))
    joined = lookup_join(non_null, frequent_items, item_col, "left")
    return joined.groupBy(key).agg(
        sort_array(collect_set(item_if_frequent)).alias("basket")
    )


def _min_support_count(min_support: float, basket_count: int) -> int:
    if not 0 < min_support <= 1:
        raise ValueError(f"min_support must lie in (0, 1], not {min_support}")
    return math.ceil(Fraction(str(min_support)) * basket_count)


@dataclass(frozen=True)
class FrequentItemsets:
    """Sorted ``itemset`` arrays with their ``freq``, and the materialized source baskets."""

    itemsets: DataFrame
    baskets: DataFrame
    basket_count: int

    def rules(self, min_confidence: float) -> DataFrame:
        """Generate the association rules that meet ``min_confidence``.

        Each rule has an ``antecedent`` set, a single ``consequent``, and its ``confidence``,
        ``lift``, ``support`` and ``freq``. The threshold is inclusive and is compared using exact
        integer arithmetic.
        """
        itemsets = self.itemsets
        threshold = Fraction(str(min_confidence))
        candidates = (
            itemsets.filter(F.size("itemset") > 1)
            .withColumn("consequent", explode("itemset"))
            .withColumn("antecedent", array_remove("itemset", col("consequent")))
        )
        singletons = itemsets.filter(F.size("itemset") == 1).select(
            get("itemset", 0), "freq"
        )
        freq = col("freq")
        antecedent_freq = col("antecedent_freq")
        return (
            candidates.join(
                itemsets.toDF("antecedent", "antecedent_freq"), "antecedent"
            )
            .filter(
                widen_integer(freq) * threshold.denominator
                >= widen_integer(antecedent_freq) * threshold.numerator
            )
            .join(singletons.toDF("consequent", "consequent_freq"), "consequent")
            .select(
                "antecedent",
                "consequent",
                (freq / antecedent_freq).alias("confidence"),
                (
                    freq
                    / antecedent_freq
                    / (col("consequent_freq") / self.basket_count)
                ).alias("lift"),
                (freq / self.basket_count).alias("support"),
                "freq",
            )
        )


def mine_itemsets(
    baskets: DataFrame, min_support: float, max_size: int | None = None
) -> FrequentItemsets:
    """Find all itemsets that occur in at least a ``min_support`` fraction of the baskets.

    Each itemset size takes one pass over the baskets, in which all tasks count the same candidates
    (count distribution; Agrawal and Shafer, 1996). Only counts are shuffled, large baskets are
    never expanded into their subsets, and each task holds at most one batch of baskets.
    """
    table = MaterializedTable(baskets)
    is_frequent = col("freq") >= _min_support_count(min_support, table.count)
    item_counts = count_by(
        table.rows.select(explode("basket").alias("item")), ["item"], "freq"
    )
    levels = [
        MaterializedTable(
            item_counts.filter(is_frequent).select(
                array("item").alias("itemset"), "freq"
            )
        ).rows
    ]
    while len(levels) != max_size:
        chunks = _iter_candidate_chunks(_generate_candidates(levels[-1], len(levels)))
        if not (
            results := [
                _count_candidates(table.rows, chunk, is_frequent) for chunk in chunks
            ]
        ):
            break
        levels.append(union_by_name(results))
    return FrequentItemsets(union_by_name(levels), table.rows, table.count)


def _generate_candidates(itemsets: DataFrame, size: int) -> DataFrame:
    """Self-join frequent itemsets on their prefix and prune candidates with infrequent subsets."""
    split = itemsets.select(
        F.slice("itemset", 1, size - 1), element_at("itemset", size)
    )
    candidates = (
        salted_join(split.toDF("stem", "first"), split.toDF("stem", "second"), "stem")
        .filter("first < second")
        .selectExpr("concat(stem, array(first, second)) AS candidate")
    )
    for i in range(size - 1):
        subset = array_remove("candidate", get("candidate", i))
        candidates = candidates.join(itemsets, subset == col("itemset"), "left_semi")
    return candidates


def _iter_candidate_chunks(candidates: DataFrame) -> Iterator[pa.Array]:
    """Collect the candidates in chunks of roughly the per-pass broadcast limit."""
    chunk_size = limits.CANDIDATES_PER_PASS.of(candidates)
    chunks = [candidates.limit(chunk_size + 1).toArrow()]
    if len(chunks[0]) > chunk_size:
        table = MaterializedTable(candidates)
        num_chunks = math.ceil(table.count / chunk_size)
        chunk_id = pmod(xxhash64("candidate"), lit(num_chunks))
        chunks = (table.rows.filter(chunk_id == i).toArrow() for i in range(num_chunks))
    return (chunk["candidate"].combine_chunks() for chunk in chunks if len(chunk))


def _count_candidates(
    baskets: DataFrame, candidates: pa.Array, is_frequent: Column
) -> DataFrame:
    broadcast_candidates = baskets.sparkSession.sparkContext.broadcast(candidates)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ItemsetFinder(broadcast_candidates.value)
        counts = np.zeros(len(finder.itemsets), np.int64)
        list_type = None
        for batch in batches:
            counts += finder.counts(batch["basket"])
            list_type = batch["basket"].type
        if len(nonzero_indices := np.flatnonzero(counts)):
            itemsets = finder.itemsets.take(nonzero_indices).cast(list_type)
            yield pa.record_batch(
                {"itemset": itemsets, "freq": counts[nonzero_indices]}
            )

    schema = (
        StructType()
        .add("itemset", baskets.schema["basket"].dataType)
        .add("freq", "long")
    )
    partial_counts = baskets.select("basket").mapInArrow(count_partition, schema)
    frequent = MaterializedTable(
        partial_counts.groupBy("itemset")
        .agg(F.sum("freq").alias("freq"))
        .filter(is_frequent)
    )
    broadcast_candidates.destroy()
    return frequent.rows


class RuleRecommender:
    """An association rule recommender that can be reused across basket DataFrames or batches.

    Rule sets within the broadcast limit are broadcast and matched map-side, without a shuffle.
    Larger rule sets are joined to the baskets instead.
    """

    def __init__(self, rules: DataFrame):
        self._rules = rules.select("antecedent", "consequent", "confidence")
        self._shared = None
        max_rules = limits.BROADCAST_RULES.of(rules)
        top_rules = self._rules.orderBy(desc("confidence"), "consequent").limit(
            max_rules + 1
        )
        if len(collected := top_rules.toArrow()) <= max_rules:
            columns = [column.combine_chunks() for column in collected.columns]
            self._shared = rules.sparkSession.sparkContext.broadcast(columns)
        else:
            self._rules = materialize(self._rules)

    def suggest(
        self, baskets: DataFrame, key: str, limit: int | None = None
    ) -> DataFrame:
        """Return ``suggestions`` for each ``basket`` in a DataFrame with a unique ``key``.

        An ``item`` is suggested if it is not in the basket and is the consequent of a rule whose
        antecedent is. Its ``confidence`` is the maximum over all such rules. The top ``limit`` are
        returned, ordered by descending confidence and then by item. The array may be empty but is
        never null.
        """
        if self._shared is None:
            return self._suggest_by_join(baskets, key, limit)
        broadcast_rules = self._shared

        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matcher = RuleMatcher(*broadcast_rules.value)
            for batch in batches:
                suggestions = matcher.suggestions(batch["basket"], limit)
                yield pa.record_batch({key: batch[key], "suggestions": suggestions})

        element_type = self._rules.selectExpr(
            "consequent AS item", "confidence"
        ).schema.toNullable()
        schema = StructType([baskets.schema[key]]).add(
            "suggestions", ArrayType(element_type)
        )
        return baskets.select(key, "basket").mapInArrow(match_partition, schema)

    def _suggest_by_join(
        self, baskets: DataFrame, key: str, limit: int | None
    ) -> DataFrame:
        item = explode(array_distinct("basket"))
        basket_items = baskets.select(key, "basket", item.alias("entry"))
        rules = self._rules.withColumn("entry", get("antecedent", 0))
        candidates = (
            salted_join(basket_items, rules, "entry")
            .filter(F.size(array_except("antecedent", "basket")) == 0)
            .filter(array_position("basket", col("consequent")) == 0)
            .groupBy(key, col("consequent").alias("item"))
            .agg((-F.max("confidence")).alias("rank"))
        )

        def to_suggestion(entry: Column) -> Column:
            return struct(
                entry["item"].alias("item"), (-entry["rank"]).alias("confidence")
            )

        ranked = sort_array(collect_list(struct("rank", "item")))
        top_k = ranked if limit is None else F.slice(ranked, 1, limit)
        suggestions = candidates.groupBy(key).agg(
            transform(top_k, to_suggestion).alias("found")
        )
        joined = baskets.select(key).join(suggestions, key, "left")
        return joined.select(key, coalesce("found", array()).alias("suggestions"))
