"""Products that are bought together, for recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.plans.workspace import checkpoint_root

#: Products of one order that a task pairs with as many others at a time.
BLOCK = 500


def products_bought_together(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every pair of products found in one order, with its orders and how far they exceed chance.

    An order holds a product once, however many rows name it; rows without order or product
    don't count. lift is the share of orders with both products, divided by what it would be if
    the two were bought independently.

    An order of n products has n * (n - 1) / 2 pairs, so the products of a large order are dealt
    to blocks and each pair of blocks is joined on its own: no task gets all pairs of an order.
    """
    checkpoint_root(items.sparkSession)
    held = items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()) \
                .select("order_id", "product_id").distinct()
    held = held.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("order_id"))).checkpoint()
    orders = held.select("order_id").distinct().count()

    shared = held.where("size > 1").withColumn("blocks", F.ceil(F.col("size") / block).cast("int"))
    own = F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = shared.select("order_id", F.col("product_id").alias("product_a"), own.alias("i"), every.alias("j"))
    second = shared.select("order_id", F.col("product_id").alias("product_b"), own.alias("j"), every.alias("i"))
    pairs = (first.join(second, ["order_id", "i", "j"]).where("product_a < product_b")
                  .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))

    alone = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(alone.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")),
                           f"product_{side}")
    lift = F.col("orders_together") * F.lit(float(orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM raw_order_items
              WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
     alone AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       count(*) * (SELECT CAST(count(DISTINCT order_id) AS DOUBLE) FROM held) / (any_value(x.n) * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN alone x ON x.product_id = a.product_id JOIN alone y ON y.product_id = b.product_id
GROUP BY 1, 2"""
