"""Sales models: enriched items, order revenue, product performance, dimensions and facts.

Join order matters for the shuffle plan. Items meet products first (a fixed
catalogue that Spark broadcasts when its measured size allows), then users on
the item's user_id, and last the order headers on order_id. The result is hash
partitioned by order_id, which already satisfies the (order_id, user_id)
grouping of the revenue model, so that aggregation adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import flag_count, ratio9
from shopflow.operators.joins import left_join_nonnull

ENRICHED_COLUMNS = (
    "order_item_id", "order_id", "product_id", "user_id", "product_name", "product_brand",
    "product_category", "department", "order_status", "order_created_at", "order_returned_at",
    "order_shipped_at", "order_delivered_at", "sale_price", "product_cost", "item_margin",
    "item_margin_pct", "is_returned", "is_delivered", "is_cancelled", "is_processing",
    "is_shipped", "user_country", "traffic_source",
)


def item_margins(df: DataFrame) -> DataFrame:
    """Add item_margin = sale_price - product_cost and the markup margin / cost."""
    margin = F.col("sale_price") - F.col("product_cost")
    return df.withColumn("item_margin", margin).withColumn(
        "item_margin_pct", ratio9(F.col("item_margin"), F.col("product_cost")))


def order_status_flags(df: DataFrame) -> DataFrame:
    """Five never-NULL flags taken from the order header, not the item."""
    status = F.col("order_status")
    return df.select(
        "*",
        (F.col("order_returned_at").isNotNull() | status.eqNullSafe("returned")).alias("is_returned"),
        (F.col("order_delivered_at").isNotNull() & status.eqNullSafe("complete")).alias("is_delivered"),
        status.eqNullSafe("cancelled").alias("is_cancelled"),
        status.eqNullSafe("processing").alias("is_processing"),
        status.eqNullSafe("shipped").alias("is_shipped"),
    )


def int_order_items_enriched(items: DataFrame, orders: DataFrame, products: DataFrame,
                             users: DataFrame) -> DataFrame:
    """Each staged item with its order header, product and customer (all left joins).

    Inputs are the staging models. Repeated rows on any side multiply, and an
    unmatched side contributes NULLs, exactly as the left joins define.
    """
    it = items.select("order_item_id", "order_id", "product_id", "user_id", "sale_price")
    pr = products.select("product_id", "product_name", "product_brand", "product_category",
                         "department", "product_cost")
    us = users.select("user_id", F.col("country").alias("user_country"), "traffic_source")
    od = orders.select(
        "order_id", "order_status",
        F.col("created_at").alias("order_created_at"),
        F.col("returned_at").alias("order_returned_at"),
        F.col("shipped_at").alias("order_shipped_at"),
        F.col("delivered_at").alias("order_delivered_at"),
    )
    joined = left_join_nonnull(it.join(pr, "product_id", "left"), us, "user_id", "order_item_id") \
        .join(od, "order_id", "left")
    return order_status_flags(item_margins(joined)).select(*ENRICHED_COLUMNS)


def int_order_revenue(enriched: DataFrame) -> DataFrame:
    """Cost, revenue, margin, item counts and return/cancel flags per (order, user)."""
    return enriched.groupBy("order_id", "user_id").agg(
        F.min("order_created_at").alias("order_created_at"),
        F.min("order_status").alias("order_status"),
        F.sum("product_cost").alias("total_order_cost"),
        F.sum("sale_price").alias("total_order_revenue"),
        F.sum("item_margin").alias("total_order_margin"),
        F.count(F.lit(1)).cast("long").alias("order_items_count"),
        flag_count("is_returned").alias("returned_items_count"),
        F.bool_or("is_returned").alias("is_returned_order"),
        F.bool_or("is_cancelled").alias("is_cancelled_order"),
        F.min("user_country").alias("user_country"),
        F.min("traffic_source").alias("traffic_source"),
    )


def product_attributes(products: DataFrame) -> DataFrame:
    """One row of descriptive columns per product id (smallest value of each)."""
    return products.groupBy("product_id").agg(
        F.min("product_name").alias("product_name"),
        F.min("product_brand").alias("product_brand"),
        F.min("product_category").alias("product_category"),
        F.min("department").alias("department"),
    )


def int_product_performance(enriched: DataFrame, products: DataFrame) -> DataFrame:
    """Margin, revenue, units, returns, return rate and mean price per sold product.

    The numeric measures are aggregated from the item rows with fixed-width
    buffers (hash aggregation with a map-side partial step, so a product holding
    a large share of all items is combined before the shuffle). Descriptive
    columns depend on product_id alone, so they are joined afterwards from the
    catalogue instead of being carried through the aggregation.
    """
    measures = enriched.groupBy("product_id").agg(
        F.sum("item_margin").alias("total_profit_margin"),
        F.sum("sale_price").alias("total_revenue"),
        flag_count("is_returned").alias("returned_items"),
        F.count(F.lit(1)).cast("long").alias("items_sold"),
        F.avg("sale_price").alias("_avg_price"),
    )
    return measures.join(product_attributes(products), "product_id", "left").select(
        "product_id", "product_name", "product_brand", "product_category", "department",
        "total_profit_margin", "total_revenue", "returned_items", "items_sold",
        (F.col("returned_items") / F.col("items_sold")).alias("return_rate"),
        F.round("_avg_price", 9).cast("double").alias("avg_sale_price"),
    )


def dim_customer(users: DataFrame) -> DataFrame:
    """Customer dimension without street, postal code or coordinates; no deduplication."""
    return users.select("user_id", "first_name", "last_name", "email", "age", "gender", "state",
                        "city", "country", "traffic_source", "created_at")


def dim_product(products: DataFrame) -> DataFrame:
    """Product dimension: every staged product column in dimension order."""
    return products.select("product_id", "product_name", "product_brand", "product_category",
                           "department", "product_cost", "retail_price", "sku",
                           "distribution_center_id")


def fct_orders(revenue: DataFrame) -> DataFrame:
    """Order fact: the revenue model without country and traffic source."""
    return revenue.select("order_id", "user_id", "order_status", "order_created_at",
                          "total_order_cost", "total_order_revenue", "total_order_margin",
                          "order_items_count", "returned_items_count", "is_returned_order",
                          "is_cancelled_order")


def fct_returns(enriched: DataFrame) -> DataFrame:
    """Returned-item fact: every enriched item of a returned order, one unit each."""
    return enriched.where(F.col("is_returned")).select(
        "order_item_id", "order_id", "product_id",
        F.lit(1).cast("long").alias("quantity"),
        F.col("product_cost").alias("item_cost"),
        F.col("sale_price").alias("item_revenue"),
        "item_margin", "item_margin_pct", "order_returned_at", "is_returned",
    )
