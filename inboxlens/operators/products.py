"""Products in site events and orders, listed in the JSON text of an event's properties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.config import ReportConfig
from inboxlens.functions.rates import rate
from inboxlens.operators.catalog import type_flags
from inboxlens.operators.events import first_copies_of_types
from inboxlens.sources.versioned import written_once


def item_names(properties: str = "properties") -> Column:
    """The distinct strings of the list ``ItemNames``; null when the text is no JSON object with such a list."""
    items = F.try_variant_get(F.try_parse_json(F.col(properties)), "$.ItemNames", "array<variant>")
    strings = F.filter(items, lambda x: F.schema_of_variant(x) == "STRING")
    return F.array_distinct(F.transform(strings, lambda x: x.cast("string")))


def product_performance(events: DataFrame, catalog: DataFrame, config: ReportConfig) -> DataFrame:
    """Per product of the period's product views and orders: both counts, their people, and viewers who bought.

    A product's people are counted from one row for each product and person,
    built inside the tasks first, so neither a product that everybody views nor
    a person with a large share of the events lands in one task.
    """
    names = config.names
    flags = type_flags(catalog, {"is_view": [names.viewed_product], "is_order": [names.placed_order]})
    columns = ["event_id", "metric_id", "profile_id", "occurred_at", "properties"]
    found = first_copies_of_types(events, flags, columns, config.start, config.end)
    listed = found.select("profile_id", "is_view", "is_order", F.explode(item_names()).alias("product"))
    people = listed.groupBy("product", "profile_id").agg(
        F.count_if("is_view").alias("views"), F.count_if("is_order").alias("orders")
    )
    known = F.col("profile_id").isNotNull()
    viewed, bought = known & (F.col("views") > 0), known & (F.col("orders") > 0)
    per_product = people.groupBy("product").agg(
        F.sum("views").alias("views"),
        F.count_if(viewed).alias("viewers"),
        F.sum("orders").alias("orders"),
        F.count_if(bought).alias("buyers"),
        F.count_if(viewed & bought).alias("viewers_who_bought"),
    )
    return per_product.withColumn("purchase_rate", rate(F.col("viewers_who_bought"), F.col("viewers")))


def bought_together(events: DataFrame, catalog: DataFrame, config: ReportConfig, min_orders: int = 2) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders list together, with their lift over chance.

    A pair can't be in more orders than either of its products, so products in
    fewer orders are dropped before pairs are formed. Each order is then paired
    item by item, holding no more than its own list in memory.
    """
    flags = type_flags(catalog, {"is_order": [config.names.placed_order]})
    found = first_copies_of_types(events, flags, ["event_id", "metric_id", "occurred_at", "properties"])
    orders = found.select(F.sort_array(item_names()).alias("items")).where(F.size("items") > 0)
    orders = written_once(orders.withColumn("order_id", F.monotonically_increasing_id()), "ordered-products")
    listed = orders.select("order_id", F.explode("items").alias("product"))
    counts = listed.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    often = written_once(counts.where(F.col("orders") >= min_orders), "products-ordered-often")
    baskets = (
        listed.join(often, "product", "left_semi")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list("product")).alias("items"))
        .where(F.size("items") > 1)
    )
    first = baskets.select("items", F.posexplode("items").alias("at", "product_a"))
    pairs = first.select("product_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    together = together.where(F.col("orders_together") >= min_orders)
    side = lambda s: often.select(F.col("product").alias(f"product_{s}"), F.col("orders").alias(f"orders_{s}"))
    total = orders.agg(F.count(F.lit(1)).alias("n")).scalar()
    lift = F.col("orders_together") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        together.join(side("a"), "product_a")
        .join(side("b"), "product_b")
        .withColumn("n", total)
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )
