"""Product recommendation jobs based on association rules mined from member purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, sort_array

from tallyloom.operators.baskets import RuleRecommender, build_baskets, mine_itemsets
from tallyloom.sources.readers import read_table
from tallyloom.sources.schemas import GROCERY_PURCHASES, NEW_BASKETS
from tallyloom.sources.sinks import Outputs, publish_tables, write_once
from tallyloom.streaming.runner import FILE_BY_FILE, TriggerConfig, run_stream
from tallyloom.streaming.sources import read_table_stream
from tallyloom.streaming.tables import StreamTable
from tallyloom.workspace import frees_scratch

PURCHASE_COLUMNS = ["member_number", "item_description"]
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.1


def _read_baskets(
    spark: SparkSession, path: str, input_format: str | None
) -> DataFrame:
    purchases = read_table(
        spark, path, GROCERY_PURCHASES, input_format, PURCHASE_COLUMNS
    )
    return build_baskets(purchases, *PURCHASE_COLUMNS)


@frees_scratch
def suggest_products(
    spark: SparkSession,
    purchases_path: str,
    baskets_path: str,
    output_dir: str,
    *,
    input_format: str | None = None,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> Outputs:
    """Mine association rules from member purchases and recommend products for each new basket.

    Writes ``itemsets``, ``rules`` and ``suggestions``.
    """
    frequent_itemsets = mine_itemsets(
        _read_baskets(spark, purchases_path, input_format), min_support
    )
    outputs = publish_tables(
        output_dir,
        itemsets=frequent_itemsets.itemsets,
        rules=frequent_itemsets.rules(min_confidence),
    )
    new_baskets = read_table(spark, baskets_path, NEW_BASKETS)
    suggestions = RuleRecommender(outputs["rules"]).suggest(new_baskets, "basket_id")
    sorted_suggestions = suggestions.withColumn(
        "suggestions", sort_array("suggestions.item")
    )
    return outputs | publish_tables(output_dir, suggestions=sorted_suggestions)


@frees_scratch
def suggest_at_checkout(
    spark: SparkSession,
    purchases_path: str,
    source: str,
    output_dir: str,
    *,
    input_format: str | None = None,
    source_format: str = "parquet",
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    pace: TriggerConfig = FILE_BY_FILE,
) -> Outputs:
    """Recommend the top product for each basket in a checkout stream.

    Writes ``suggestions`` and ``rules``. Rules are mined on the first run and reused on restart.
    """

    def mine_and_write_rules(path: str) -> None:
        frequent_itemsets = mine_itemsets(
            _read_baskets(spark, purchases_path, input_format), min_support
        )
        frequent_itemsets.rules(min_confidence).write.parquet(path)

    rules = spark.read.parquet(
        write_once(spark, f"{output_dir}/rules", mine_and_write_rules)
    )
    recommender = RuleRecommender(rules)
    top_suggestion = get("suggestions", 0)
    schema = "basket_id bigint, suggestion string, confidence double"
    suggestions_table = StreamTable(spark, f"{output_dir}/suggestions", schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        suggestions = recommender.suggest(batch_df, "basket_id", limit=1).select(
            "basket_id",
            top_suggestion["item"].alias("suggestion"),
            top_suggestion["confidence"].alias("confidence"),
        )
        suggestions_table.add(suggestions, batch_id)

    basket_stream = read_table_stream(spark, source, NEW_BASKETS, source_format, pace)
    run_stream(basket_stream, output_dir, process_batch, pace)
    return {"rules": rules, "suggestions": suggestions_table.finish()}
