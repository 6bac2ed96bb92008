"""Sample a corpus to target mixture weights using hierarchical token budgets.

The token budget is allocated top-down over a hierarchy such as domain, language and source.
Siblings split their parent's quota by weight. A node's shortfall is redistributed among its
siblings first, and only moves to the parent's siblings once they are all at capacity. Each leaf
then selects documents in a seeded order, one epoch at a time, until it reaches its quota.

To avoid sorting an entire leaf, token counts are summed over ranges of the order key to locate
the cutoff document. Each document then compares its own order key with the cutoff key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sqrt,
    try_element_at,
    when,
    xxhash64,
)

from tallyloom.llm.tables import discard, store, unpack_row, pack_row
from tallyloom.llm.words import word_count
from tallyloom.operators.skew import lookup_join
from tallyloom.workspace import repartition_small_input


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: a grouping column and the relative weights of its values.

    Null is treated as a regular value. Values missing from ``weights`` get ``default_weight``.
    """

    column: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self) -> None:
        if min([self.default_weight, *self.weights.values()]) < 0:
            raise ValueError("weights can't be negative")

    @property
    def name(self) -> Column:
        """The document's node name at this level, as a string column."""
        return (col(self.column) if isinstance(self.column, str) else self.column).cast(
            "string"
        )

    def weight_of(self, name: Column) -> Column:
        """Look up a node's weight, falling back to ``default_weight``."""
        map_args = [lit(part) for entry in self.weights.items() for part in entry]
        weight = try_element_at(create_map(*map_args).cast("map<string, double>"), name)
        return coalesce(weight, lit(float(self.default_weight)))


@dataclass(frozen=True)
class Mixture:
    """The sampled ``documents``, and each leaf's ``path``, ``supply`` and ``quota`` in tokens."""

    documents: DataFrame
    leaves: DataFrame


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    *,
    budget: int | None = None,
    share: float = 1.0,
    max_epochs: float = 1.0,
    tokens: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Sample ``budget`` tokens, using at most ``max_epochs`` epochs of each leaf.

    ``budget`` defaults to the fraction ``share`` of all tokens. ``tokens`` is the per-document
    token count and defaults to the word count.

    The result has one row per document and ``epoch`` (zero-based) in which it is selected, with
    ``n_tokens``, ``order_key`` (its sort key within the epoch) and ``tokens_taken``.
    ``tokens_taken`` is below ``n_tokens`` only at a quota cutoff, and sums to exactly the budget
    unless the corpus is too small. The text itself is never truncated.

    Documents with no tokens, including null texts, are never selected, and empty input returns
    no rows. Duplicate rows are counted separately, share an order key and are selected together;
    at a cutoff they split the remaining quota, rounded up. Output columns overwrite input columns
    of the same name; all other columns are preserved.
    """
    token_count = coalesce(
        (word_count("text") if tokens is None else tokens).cast("long"), lit(0)
    )
    annotated_docs = repartition_small_input(docs).select(
        pack_row(),
        array(*(level.name for level in levels)).alias("path"),
        xxhash64("doc_id", "text").alias("identity"),
        greatest(token_count, lit(0)).alias("n_tokens"),
    )
    doc_sizes = store(annotated_docs.drop("row"), total=F.sum("n_tokens"))
    leaf_totals = doc_sizes.rows.groupBy("path").agg(
        F.sum("n_tokens").alias("supply"), ceil(sqrt(count("*"))).alias("ranges")
    )
    target_tokens = (
        round(share * (doc_sizes.figures["total"] or 0)) if budget is None else budget
    )
    quotas = store(
        allocate_quotas(leaf_totals, levels, target_tokens, max_epochs).withColumns(
            {
                "full_epochs": expr("quota DIV greatest(supply, 1)"),
                "rest": expr("quota % greatest(supply, 1)"),
            }
        )
    )
    leaves = store(
        quotas.rows.join(
            _compute_epoch_cutoffs(doc_sizes.rows, quotas.rows, seed), "path", "left"
        )
    ).rows
    discard(doc_sizes, quotas)

    partial_epoch_key = _order_key(seed, col("full_epochs"))
    within_cutoff = coalesce(partial_epoch_key <= col("cut_key"), lit(False)).cast(
        "long"
    )
    num_epochs = when(
        col("n_tokens") > 0, col("full_epochs") + within_cutoff
    ).otherwise(0)
    selected = lookup_join(annotated_docs, leaves, "path").select(
        "*",
        posexplode(array_repeat(lit(0), num_epochs.cast("int"))).alias(
            "epoch", "reading"
        ),
    )
    order_key = _order_key(seed, col("epoch"))
    is_cutoff = (col("epoch") == col("full_epochs")) & (order_key == col("cut_key"))
    documents = unpack_row(
        selected,
        epoch=col("epoch"),
        order_key=order_key,
        n_tokens=col("n_tokens"),
        tokens_taken=when(is_cutoff, col("cut_tokens")).otherwise(col("n_tokens")),
    )
    return Mixture(documents, leaves.select("path", "supply", "quota"))


def allocate_quotas(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int,
    max_epochs: float = 1.0,
) -> DataFrame:
    """Add an integer ``quota`` column to ``leaves``, which must have ``path`` and ``supply``."""
    weights = [
        level.weight_of(col("path")[depth]) for depth, level in enumerate(levels)
    ]
    has_positive_weights = reduce(and_, (weight > 0 for weight in weights))
    capacity = when(has_positive_weights, floor(col("supply") * max_epochs)).otherwise(
        0
    )

    quotas = None
    for depth, weight in enumerate(weights):
        nodes = (
            leaves.withColumn("capacity", capacity)
            .groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg(F.sum("capacity").alias("capacity"))
            .withColumns({"parent": F.slice("path", 1, depth), "weight": weight})
        )
        if quotas is None:
            nodes = nodes.withColumn("budget", lit(budget).cast("long"))
        else:
            nodes = nodes.join(quotas.toDF("parent", "budget"), "parent")
        quotas = _allocate_sibling_quotas(nodes.filter("capacity > 0"))
    return leaves.join(quotas, "path", "left").fillna({"quota": 0})


def _allocate_sibling_quotas(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by weighted water-filling, up to capacity.

    Siblings saturate in order of capacity per unit weight. Each node computes a fill level by
    assuming that all earlier siblings are saturated. This never overestimates the true level and
    is exact for one node, so the maximum is used. Rounding uses the largest remainder method.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_window = sibling_window.orderBy(col("capacity") / col("weight"), "path")
    reverse_window = sibling_window.orderBy(
        (col("capacity") / col("weight")).desc(), desc("path")
    )
    remaining_budget = (
        col("budget") - F.sum("capacity").over(saturation_window) + col("capacity")
    )
    remainder_window = sibling_window.orderBy(
        expr("exact = capacity"), expr("floor(exact) - exact"), "path"
    )
    unallocated = col("budget") - F.sum(floor("exact")).over(sibling_window)
    rounded_quota = floor("exact") + (
        row_number().over(remainder_window) <= unallocated
    ).cast("long")
    return (
        nodes.withColumn(
            "level", remaining_budget / F.sum("weight").over(reverse_window)
        )
        .withColumn(
            "exact",
            least("capacity", F.max("level").over(sibling_window) * col("weight")),
        )
        .select("path", least("capacity", rounded_quota).alias("quota"))
    )


def _order_key(seed: int, epoch: Column) -> Column:
    return xxhash64(lit(seed), epoch.cast("long"), "identity")


def _compute_epoch_cutoffs(
    doc_sizes: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Return the cutoff key and the tokens taken at that key for each leaf with a partial epoch."""
    keyed_docs = (
        lookup_join(doc_sizes, quotas.filter("rest > 0"), "path")
        .withColumn("key", _order_key(seed, col("full_epochs")))
        .withColumn("range", floor(col("key") / 2.0**64 * col("ranges")))
    )
    cutoff_ranges = _find_cutoff_step(keyed_docs, "range").select(
        "path", "range", "rest"
    )
    cutoff_keys = _find_cutoff_step(
        keyed_docs.drop("rest").join(cutoff_ranges, ["path", "range"]), "key"
    )
    return cutoff_keys.selectExpr(
        "path", "key AS cut_key", "ceil(rest / rows) AS cut_tokens"
    )


def _find_cutoff_step(keyed_docs: DataFrame, step_col: str) -> DataFrame:
    """Find the ``step_col`` value that exhausts each leaf's quota, and the quota left for it."""
    running_total = F.sum("tokens").over(Window.partitionBy("path").orderBy(step_col))
    return (
        keyed_docs.groupBy("path", "rest", step_col)
        .agg(F.sum("n_tokens").alias("tokens"), count("*").alias("rows"))
        .withColumn("rest", col("rest") - running_total + col("tokens"))
        .filter("rest BETWEEN 1 AND tokens")
    )
