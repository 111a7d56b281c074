"""Staging models: type and normalise each raw table, one output row per input row.

Repeated raw rows stay repeated here; the models downstream decide what a
repeat means. All cleaning is native column expressions inside one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.text import (
    MONEY,
    clean_label,
    clean_text,
    normalise_status,
    review_flag,
    safe_cast,
    strict_cast,
)


def stg_orders(raw: DataFrame) -> DataFrame:
    """Order headers: typed ids and times, status and gender trimmed and lower-cased."""
    return raw.select(
        strict_cast("order_id", "bigint").alias("order_id"),
        strict_cast("user_id", "bigint").alias("user_id"),
        clean_label("status").alias("order_status"),
        clean_label("gender").alias("gender"),
        strict_cast("created_at", "timestamp").alias("created_at"),
        strict_cast("returned_at", "timestamp").alias("returned_at"),
        strict_cast("shipped_at", "timestamp").alias("shipped_at"),
        strict_cast("delivered_at", "timestamp").alias("delivered_at"),
        strict_cast("num_of_item", "bigint").alias("order_items_count"),
    )


def stg_order_items(raw: DataFrame) -> DataFrame:
    """Order items: five typed ids, the sale price, item status and four times."""
    return raw.select(
        strict_cast("id", "bigint").alias("order_item_id"),
        strict_cast("product_id", "bigint").alias("product_id"),
        strict_cast("order_id", "bigint").alias("order_id"),
        strict_cast("user_id", "bigint").alias("user_id"),
        strict_cast("inventory_item_id", "bigint").alias("inventory_item_id"),
        clean_label("status").alias("order_status"),
        strict_cast("sale_price", MONEY).alias("sale_price"),
        strict_cast("created_at", "timestamp").alias("created_at"),
        strict_cast("returned_at", "timestamp").alias("returned_at"),
        strict_cast("shipped_at", "timestamp").alias("shipped_at"),
        strict_cast("delivered_at", "timestamp").alias("delivered_at"),
    )


def stg_products(raw: DataFrame) -> DataFrame:
    """Catalogue: prices typed; category, brand, department lower-cased; name, SKU trimmed."""
    return raw.select(
        strict_cast("id", "bigint").alias("product_id"),
        strict_cast("cost", MONEY).alias("product_cost"),
        strict_cast("retail_price", MONEY).alias("retail_price"),
        clean_label("category").alias("product_category"),
        clean_text("name").alias("product_name"),
        clean_label("brand").alias("product_brand"),
        clean_label("department").alias("department"),
        clean_text("sku").alias("sku"),
        strict_cast("distribution_center_id", "bigint").alias("distribution_center_id"),
    )


def stg_users(raw: DataFrame) -> DataFrame:
    """Customers: text trimmed with blanks as NULL, only gender lower-cased."""
    return raw.select(
        strict_cast("id", "bigint").alias("user_id"),
        clean_text("first_name").alias("first_name"),
        clean_text("last_name").alias("last_name"),
        clean_text("email").alias("email"),
        strict_cast("age", "bigint").alias("age"),
        clean_label("gender").alias("gender"),
        clean_text("state").alias("state"),
        clean_text("street_address").alias("street_address"),
        clean_text("postal_code").alias("postal_code"),
        clean_text("city").alias("city"),
        clean_text("country").alias("country"),
        strict_cast("latitude", MONEY).alias("latitude"),
        strict_cast("longitude", MONEY).alias("longitude"),
        clean_text("traffic_source").alias("traffic_source"),
        strict_cast("created_at", "timestamp").alias("created_at"),
    )


def stg_support_tickets(raw: DataFrame) -> DataFrame:
    """Tickets: text ids kept, channel normalised, ticket text trimmed with blanks as NULL."""
    return raw.select(
        strict_cast("ticket_id", "string").alias("ticket_id"),
        strict_cast("user_id", "bigint").alias("user_id"),
        strict_cast("order_id", "bigint").alias("order_id"),
        strict_cast("created_at", "timestamp").alias("created_at"),
        clean_label("ticket_channel").alias("channel"),
        clean_text("ticket_text").alias("ticket_description"),
    )


def attempts_typed(log: DataFrame) -> DataFrame:
    """Every logged attempt: labels trimmed and lower-cased, confidence and time safely cast."""
    return log.select(
        F.col("run_id").cast("string").alias("run_id"),
        F.col("ticket_id").cast("string").alias("ticket_id"),
        F.col("extraction_model").cast("string").alias("extraction_model"),
        clean_label("issue_type").alias("issue_type"),
        clean_label("priority").alias("priority"),
        clean_label("refund_risk").alias("refund_risk"),
        clean_label("root_cause").alias("root_cause"),
        clean_label("sentiment").alias("sentiment"),
        safe_cast("confidence_score", "double").alias("confidence_score"),
        normalise_status("status").alias("extraction_status"),
        F.col("error_message").cast("string").alias("error_message"),
        safe_cast("extracted_at", "timestamp").alias("extracted_at"),
    )


def attempts_successful(typed: DataFrame) -> DataFrame:
    """Typed attempts whose normalised status is 'success'."""
    return typed.where(F.col("extraction_status") == F.lit("success"))


def latest_attempt_order() -> tuple:
    """Order that decides which successful attempt is the latest one for a ticket."""
    return (
        F.col("extracted_at").desc_nulls_last(),
        F.col("run_id").desc_nulls_last(),
        F.col("confidence_score").desc_nulls_last(),
        F.col("issue_type").desc_nulls_last(),
        F.col("priority").desc_nulls_last(),
        F.col("refund_risk").desc_nulls_last(),
        F.col("root_cause").desc_nulls_last(),
        F.col("sentiment").desc_nulls_last(),
        F.col("extraction_model").desc_nulls_last(),
    )

STG_TICKET_EXTRACTION_COLUMNS = (
    "ticket_id", "issue_type", "priority", "refund_risk", "root_cause", "sentiment",
    "confidence_score", "run_id", "extraction_model", "extracted_at",
)


def with_review_flag(latest: DataFrame, threshold: float = 0.70) -> DataFrame:
    return latest.select(
        *STG_TICKET_EXTRACTION_COLUMNS,
        review_flag("confidence_score", threshold).alias("requires_human_review"),
    )


def stg_ticket_extractions(log: DataFrame, threshold: float = 0.70) -> DataFrame:
    """Latest successful attempt per ticket with the low-confidence review flag.

    Only successful attempts compete, so a later failure never hides a success.
    Top-1-per-key with row_number lets Spark cut each group to one row on both
    sides of the shuffle (a window group limit), so hot tickets stay cheap.
    """
    ok = attempts_successful(attempts_typed(log))
    w = Window.partitionBy("ticket_id").orderBy(*latest_attempt_order())
    latest = ok.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return with_review_flag(latest, threshold)
