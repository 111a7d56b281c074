"""How fast orders are shipped, and how far reported revenue exceeds what was sold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import utc_month
from shopflow.operators.medians import grouped_report
from shopflow.operators.support_desk import hours_between

DELIVERY_ISSUES = ("delivery_delay", "tracking_issue")


def delivery_times_by_center(items: DataFrame, products: DataFrame, tickets: DataFrame, extractions: DataFrame) -> DataFrame:
    """Hours to ship and to deliver per distribution center and month, and orders with complaints about delivery.

    Takes raw items, products and tickets, and the latest classifications. Repeated item rows count once.
    """
    columns = ("order_id", "product_id", "created_at", "shipped_at", "delivered_at")
    one = items.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(F.struct(*columns)).alias("i")).select("i.*")
    asked = tickets.join(extractions.where(F.col("issue_type").isin(*DELIVERY_ISSUES)), "ticket_id", "left_semi")
    asked = asked.where(F.col("order_id").isNotNull()).select("order_id", F.lit(True).alias("complained")).distinct()
    rows = (one.join(products.select(F.col("id").alias("product_id"), "distribution_center_id"), "product_id", "left").join(asked, "order_id", "left")
            .select("distribution_center_id", utc_month("created_at").alias("month"), "order_id", "complained",
                    hours_between("created_at", "shipped_at").alias("to_ship"), hours_between("shipped_at", "delivered_at").alias("to_deliver")))
    measures = [F.count(F.lit(1)).alias("items"), F.count_distinct("order_id").alias("orders"),
                F.count_distinct(F.when(F.col("complained"), F.col("order_id"))).alias("complained_orders")]
    report = grouped_report(rows, ["distribution_center_id", "month"], measures, {"median_hours_to_ship": "to_ship", "median_hours_to_deliver": "to_deliver"})
    return report.select("distribution_center_id", "month", "items", "median_hours_to_ship", "median_hours_to_deliver", "orders", "complained_orders")


def revenue_reconciliation(items: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """Per month of the order: revenue sold, what repeated rows of each raw table add in the joins, and revenue reported.

    A repeated item, order header or customer row multiplies the joined rows; each is counted
    before the tables meet, so the joins themselves multiply nothing.
    """
    n = F.count(F.lit(1))
    sold = items.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(F.struct("order_id", "user_id", "sale_price")).alias("r"), n.alias("i")).select("r.*", "i")
    headers = orders.groupBy("order_id").agg(F.min("created_at").alias("created_at"), n.alias("o"))
    people = users.groupBy(F.col("id").alias("user_id")).agg(n.alias("u"))
    rows = sold.join(headers, "order_id", "left").join(people, "user_id", "left").select(
        utc_month("created_at").alias("month"), F.coalesce("sale_price", F.lit(0)).cast("decimal(18,9)").alias("p"),
        "i", F.coalesce("o", F.lit(1)).alias("o"), F.coalesce("u", F.lit(1)).alias("u"))
    times = {"sold": "1", "repeated_items": "i - 1", "repeated_orders": "i * (o - 1)", "repeated_users": "i * o * (u - 1)", "reported": "i * o * u"}
    return rows.groupBy("month").agg(*[F.sum(F.col("p") * F.expr(t).cast("int")).cast("decimal(38,9)").alias(c) for c, t in times.items()])
