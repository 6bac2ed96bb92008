"""Queries on grocery purchases and open baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, size

from tallyloom.jobs.groceries import (
    MIN_CONFIDENCE,
    MIN_SUPPORT,
    PURCHASE_COLUMNS,
    suggest_at_checkout,
    suggest_products,
)
from tallyloom.operators.baskets import (
    FrequentItemsets,
    RuleRecommender,
    build_baskets,
    mine_itemsets,
)
from tallyloom.operators.sketches import estimate_distinct_counts
from tallyloom.operators.timeseries import extend_monthly_counts
from tallyloom.sources.readers import load
from tallyloom.sources.schemas import GROCERY_PURCHASES, NEW_BASKETS
from tallyloom.streaming.runner import ALL_AT_ONCE
from tallyloom.workspace import frees_scratch, scratch_path


def _job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    output_dir = scratch_path(spark, "groceries")
    return GROCERY_PURCHASES.path(data_dir), NEW_BASKETS.path(data_dir), output_dir


def _mine_member_itemsets(spark: SparkSession, data_dir: str) -> FrequentItemsets:
    return mine_itemsets(member_baskets(spark, data_dir), MIN_SUPPORT)


def member_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each member's purchases into one basket of distinct products."""
    baskets = build_baskets(load(spark, data_dir, GROCERY_PURCHASES), *PURCHASE_COLUMNS)
    return baskets.withColumn("basket_size", size("basket"))


@frees_scratch
def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the itemsets with at least 1% support across member baskets."""
    return _mine_member_itemsets(spark, data_dir).itemsets


@frees_scratch
def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the association rules mined from member baskets, with their metrics."""
    return _mine_member_itemsets(spark, data_dir).rules(MIN_CONFIDENCE).drop("freq")


@frees_scratch
def member_cross_sell(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Recommend the top products each member has not yet bought, ranked by confidence."""
    itemsets = _mine_member_itemsets(spark, data_dir)
    return (
        RuleRecommender(itemsets.rules(MIN_CONFIDENCE))
        .suggest(itemsets.baskets, "member_number", limit=count)
        .select("member_number", posexplode("suggestions").alias("index", "offer"))
        .select("member_number", col("index") + 1, "offer.item", "offer.confidence")
        .toDF("member_number", "place", "item_description", "confidence")
    )


def basket_suggestion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products the association rules recommend for each new basket."""
    return suggest_products(spark, *_job_paths(spark, data_dir))["suggestions"]


def stream_basket_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all new baskets and return the top recommendation for each."""
    return suggest_at_checkout(spark, *_job_paths(spark, data_dir), pace=ALL_AT_ONCE)[
        "suggestions"
    ]


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase count and approximate distinct buyer count per product."""
    purchases = load(spark, data_dir, GROCERY_PURCHASES).dropna(
        subset="item_description"
    )
    estimates = estimate_distinct_counts(purchases, "item_description", "member_number")
    return estimates.toDF("item_description", "purchase_count", "buyer_estimate")


@frees_scratch
def item_demand_forecast(
    spark: SparkSession, data_dir: str, *, months: int = 12
) -> DataFrame:
    """Forecast monthly purchases per product from trend and yearly seasonality."""
    purchases = load(spark, data_dir, GROCERY_PURCHASES)
    return extend_monthly_counts(purchases, "item_description", "purchase_date", months)
