"""Declared schemas of the raw tables and the label vocabularies.

Every raw column is nullable. Money is decimal(18,9); timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shopflow.functions.text import MONEY

S, L, TS, D = StringType(), LongType(), TimestampType(), DoubleType()


def _schema(*fields) -> StructType:
    return StructType([StructField(name, t, True) for name, t in fields])


RAW_USERS = _schema(
    ("id", L), ("first_name", S), ("last_name", S), ("email", S), ("age", L), ("gender", S),
    ("state", S), ("street_address", S), ("postal_code", S), ("city", S), ("country", S),
    ("latitude", MONEY), ("longitude", MONEY), ("traffic_source", S), ("created_at", TS),
)

RAW_PRODUCTS = _schema(
    ("id", L), ("cost", MONEY), ("retail_price", MONEY), ("category", S), ("name", S),
    ("brand", S), ("department", S), ("sku", S), ("distribution_center_id", L),
)

RAW_ORDERS = _schema(
    ("order_id", L), ("user_id", L), ("status", S), ("gender", S), ("created_at", TS),
    ("returned_at", TS), ("shipped_at", TS), ("delivered_at", TS), ("num_of_item", L),
)

RAW_ORDER_ITEMS = _schema(
    ("id", L), ("product_id", L), ("order_id", L), ("user_id", L), ("inventory_item_id", L),
    ("status", S), ("sale_price", MONEY), ("created_at", TS), ("returned_at", TS),
    ("shipped_at", TS), ("delivered_at", TS),
)

SUPPORT_TICKETS = _schema(
    ("ticket_id", S), ("order_id", L), ("user_id", L), ("created_at", TS),
    ("ticket_channel", S), ("ticket_text", S),
)

# The append-only classification attempt log (without its partition column).
EXTRACTION_ATTEMPTS = _schema(
    ("run_id", S), ("ticket_id", S), ("extraction_model", S), ("issue_type", S),
    ("priority", S), ("refund_risk", S), ("root_cause", S), ("sentiment", S),
    ("confidence_score", D), ("status", S), ("error_message", S), ("extracted_at", TS),
)

# The stored log adds the UTC day of extracted_at as its partition column.
ATTEMPT_LOG = StructType(EXTRACTION_ATTEMPTS.fields + [StructField("extracted_date", DateType(), True)])

MODEL_REPLIES = _schema(
    ("run_id", S), ("ticket_id", S), ("reply", S), ("error", S), ("replied_at", TS),
)

# The support desk's log: one row each time a ticket's status was set.
TICKET_STATUS_CHANGES = _schema(("change_id", L), ("ticket_id", S), ("status", S), ("changed_at", TS))

RAW_SCHEMAS: dict[str, StructType] = {
    "raw_users": RAW_USERS,
    "raw_products": RAW_PRODUCTS,
    "raw_orders": RAW_ORDERS,
    "raw_order_items": RAW_ORDER_ITEMS,
    "support_tickets": SUPPORT_TICKETS,
    "extraction_attempts": EXTRACTION_ATTEMPTS,
    "model_replies": MODEL_REPLIES,
    "ticket_status_changes": TICKET_STATUS_CHANGES,
}

# The six tables the marts are built from, in load order.
MART_SOURCES = (
    "raw_users", "raw_products", "raw_orders", "raw_order_items",
    "support_tickets", "extraction_attempts",
)

# Label vocabularies the classifier must answer with (case-sensitive).
ISSUE_TYPES = (
    "delivery_delay", "tracking_issue", "damaged_package", "missing_item", "wrong_item",
    "wrong_size", "poor_quality", "not_as_described", "return_request", "refund_request",
    "payment_issue", "customer_service", "cancellation_request", "other",
)
PRIORITIES = ("low", "medium", "high")
REFUND_RISKS = ("low", "medium", "high")
ROOT_CAUSES = (
    "logistics", "product_quality", "sizing", "payment", "warehouse_error",
    "support_process", "unclear",
)
SENTIMENTS = ("positive", "neutral", "negative")

LABEL_VOCABULARIES: dict[str, tuple[str, ...]] = {
    "issue_type": ISSUE_TYPES,
    "priority": PRIORITIES,
    "refund_risk": REFUND_RISKS,
    "root_cause": ROOT_CAUSES,
    "sentiment": SENTIMENTS,
}
LABEL_FIELDS = tuple(LABEL_VOCABULARIES)

ORDER_STATUSES = ("complete", "shipped", "processing", "cancelled", "returned")
TICKET_CHANNELS = ("email", "chat", "web_form", "phone")
