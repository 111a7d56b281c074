"""Support models: tickets joined to their latest classification and order revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.joins import left_join_keyed

TICKET_ENRICHED_COLUMNS = (
    "ticket_id", "user_id", "order_id", "ticket_created_at", "issue_type", "priority",
    "refund_risk", "root_cause", "sentiment", "confidence_score", "order_created_at",
    "order_status", "total_order_revenue", "total_profit_margin", "is_returned_order",
    "is_cancelled_order", "requires_human_review",
)

SUPPORT_ISSUE_COLUMNS = (
    "ticket_id", "user_id", "order_id", "ticket_created_at", "order_created_at", "sentiment",
    "refund_risk", "priority", "issue_type", "root_cause", "requires_human_review",
    "is_negative_sentiment", "is_high_refund_risk", "is_high_priority", "issue_count",
    "order_status", "total_order_revenue", "total_order_margin", "is_returned_order",
    "is_cancelled_order",
)


def _revenue_side(revenue: DataFrame) -> DataFrame:
    return revenue.select(
        "order_id", "order_created_at", "order_status", "total_order_revenue",
        "total_order_margin", "is_returned_order", "is_cancelled_order",
    )


def int_ticket_enriched_orders(tickets: DataFrame, extractions: DataFrame,
                               revenue: DataFrame) -> DataFrame:
    """Each staged ticket with its latest successful classification and its order revenue.

    Revenue rows are keyed by (order, user) but joined on order alone, so an
    order whose items name k users gives k rows per ticket.
    """
    t = tickets.select("ticket_id", "user_id", "order_id",
                       F.col("created_at").alias("ticket_created_at"))
    x = extractions.select("ticket_id", "issue_type", "priority", "refund_risk", "root_cause",
                           "sentiment", "confidence_score", "requires_human_review")
    r = _revenue_side(revenue).withColumnRenamed("total_order_margin", "total_profit_margin")
    return left_join_keyed(t.join(x, "ticket_id", "left"), r, "order_id") \
        .select(*TICKET_ENRICHED_COLUMNS)


def issue_indicators(df: DataFrame) -> DataFrame:
    """0/1 measures for negative sentiment, high refund risk and high priority; NULL gives 0."""
    return df.select(
        "*",
        F.col("sentiment").eqNullSafe("negative").cast("long").alias("is_negative_sentiment"),
        F.col("refund_risk").eqNullSafe("high").cast("long").alias("is_high_refund_risk"),
        F.col("priority").eqNullSafe("high").cast("long").alias("is_high_priority"),
        F.lit(1).cast("long").alias("issue_count"),
    )


def fct_support_issues(ticket_orders: DataFrame, revenue: DataFrame) -> DataFrame:
    """Support issue fact: ticket side plus order columns from a second revenue join."""
    t = ticket_orders.select("ticket_id", "user_id", "order_id", "ticket_created_at", "sentiment",
                             "refund_risk", "priority", "issue_type", "root_cause",
                             "requires_human_review")
    joined = left_join_keyed(t, _revenue_side(revenue), "order_id")
    return issue_indicators(joined).select(*SUPPORT_ISSUE_COLUMNS)
