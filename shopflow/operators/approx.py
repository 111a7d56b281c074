"""Approximate aggregates for dashboards at scale: sketches instead of exact distincts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.text import utc_month

# HLL sketch size: 2^12 buckets, about 1.6% relative standard error.
HLL_LG_K = 12


def approx_distinct_customers_by_country(revenue: DataFrame) -> DataFrame:
    """Estimated distinct ordering customers and exact order rows per country and month.

    Uses mergeable HLL sketches (partial sketches are combined map-side), which
    count small groups exactly and keep the relative error near 1.6% for large
    ones, so no (group, user) pairs are shuffled.
    """
    return revenue.where(F.col("user_id").isNotNull()).groupBy(
        "user_country", utc_month("order_created_at").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).cast("long").alias("customers"),
        F.count(F.lit(1)).alias("orders"))


def approx_sale_price_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile sale price per product category.

    ``percentile_approx`` returns values present in the data with a rank error
    of at most n / accuracy, from mergeable per-partition summaries.
    """
    q = F.percentile_approx(F.col("sale_price").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return enriched.where(F.col("sale_price").isNotNull()).groupBy("product_category").agg(
        F.count(F.lit(1)).alias("items"), q.alias("_q")).select(
        "product_category", "items", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def approx_top_products_by_units(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products sold in more than ``share`` of all item rows, with their unit counts.

    The per-product count is a combinable aggregation (a hot product is reduced
    map-side before the shuffle) whose output is bounded by the number of
    distinct products, so counting exactly costs no more than a sketch here and
    the error is zero. The total is taken over that small aggregate.
    """
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("units"))
    total = F.sum("units").over(Window.partitionBy())
    return counts.withColumn("_n", total).where(F.col("units") > F.col("_n") * F.lit(share)) \
                 .select("product_id", F.col("units").cast("long"))
