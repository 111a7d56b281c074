"""Spark SQL text of the staging and intermediate models, published as views.

A view keeps its text, not its files: every read resolves the raw tables anew, so it shows
rows that arrived after it was published. The same models exist as DataFrame functions for
jobs that need one snapshot.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shopflow.functions.text import UNICODE_WHITESPACE
from shopflow.plans.models import RawTables
from shopflow.sources.raw import table_path

_WHITE_SPACE = "".join(f"\\u{ord(c):04X}" for c in UNICODE_WHITESPACE)


def _text(column: str, name: str | None = None) -> str:
    return f"nullif(btrim({column}, '{_WHITE_SPACE}'), '') AS {name or column}"


def _label(column: str, name: str | None = None) -> str:
    return f"lower(nullif(btrim({column}, '{_WHITE_SPACE}'), '')) AS {name or column}"


def _typed(kind: str, *columns: str) -> str:
    """Casts of ``column`` or ``column=new_name`` to one type."""
    pairs = (c.split("=") for c in columns)
    return ", ".join(f"CAST({p[0]} AS {kind}) AS {p[-1]}" for p in pairs)


#: The raw table that each staging view reads, and what it selects.
STAGING = {
    "stg_orders": ("raw_orders", f"""
        SELECT {_typed('BIGINT', 'order_id', 'user_id')}, {_label('status', 'order_status')}, {_label('gender')},
               {_typed('TIMESTAMP', 'created_at', 'returned_at', 'shipped_at', 'delivered_at')}, {_typed('BIGINT', 'num_of_item=order_items_count')}
        FROM {{raw}}"""),
    "stg_order_items": ("raw_order_items", f"""
        SELECT {_typed('BIGINT', 'id=order_item_id', 'product_id', 'order_id', 'user_id', 'inventory_item_id')}, {_label('status', 'order_status')},
               {_typed('DECIMAL(18,9)', 'sale_price')}, {_typed('TIMESTAMP', 'created_at', 'returned_at', 'shipped_at', 'delivered_at')}
        FROM {{raw}}"""),
    "stg_products": ("raw_products", f"""
        SELECT {_typed('BIGINT', 'id=product_id')}, {_typed('DECIMAL(18,9)', 'cost=product_cost', 'retail_price')}, {_label('category', 'product_category')},
               {_text('name', 'product_name')}, {_label('brand', 'product_brand')}, {_label('department')}, {_text('sku')}, {_typed('BIGINT', 'distribution_center_id')}
        FROM {{raw}}"""),
    "stg_users": ("raw_users", f"""
        SELECT {_typed('BIGINT', 'id=user_id')}, {', '.join(map(_text, ('first_name', 'last_name', 'email')))}, {_typed('BIGINT', 'age')}, {_label('gender')},
               {', '.join(map(_text, ('state', 'street_address', 'postal_code', 'city', 'country')))}, {_typed('DECIMAL(18,9)', 'latitude', 'longitude')},
               {_text('traffic_source')}, {_typed('TIMESTAMP', 'created_at')}
        FROM {{raw}}"""),
    "stg_support_tickets": ("support_tickets", f"""
        SELECT {_typed('STRING', 'ticket_id')}, {_typed('BIGINT', 'user_id', 'order_id')}, {_typed('TIMESTAMP', 'created_at')},
               {_label('ticket_channel', 'channel')}, {_text('ticket_text', 'ticket_description')}
        FROM {{raw}}"""),
    "stg_ticket_extractions": ("extraction_attempts", f"""
        SELECT ticket_id, issue_type, priority, refund_risk, root_cause, sentiment, confidence_score, run_id, extraction_model, extracted_at,
               coalesce(confidence_score < 0.70D, false) AS requires_human_review
        FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY extracted_at DESC, run_id DESC, confidence_score DESC, issue_type DESC,
                                           priority DESC, refund_risk DESC, root_cause DESC, sentiment DESC, extraction_model DESC) AS place
              FROM (SELECT {_typed('STRING', 'ticket_id', 'run_id', 'extraction_model')},
                           {', '.join(map(_label, ('issue_type', 'priority', 'refund_risk', 'root_cause', 'sentiment')))},
                           try_cast(confidence_score AS DOUBLE) AS confidence_score, try_cast(extracted_at AS TIMESTAMP) AS extracted_at
                    FROM {{raw}} WHERE lower(btrim(status, '{_WHITE_SPACE}')) = 'success'))
        WHERE place = 1"""),
}

#: Models over the staging views, in an order in which each only reads earlier ones.
INTERMEDIATE = {
    "int_order_items_enriched": """
        SELECT order_item_id, order_id, product_id, user_id, product_name, product_brand, product_category, department, order_status,
               order_created_at, order_returned_at, order_shipped_at, order_delivered_at, sale_price, product_cost, item_margin,
               CAST(round(try_divide(item_margin, product_cost), 9) AS DOUBLE) AS item_margin_pct,
               order_returned_at IS NOT NULL OR order_status <=> 'returned' AS is_returned,
               order_delivered_at IS NOT NULL AND order_status <=> 'complete' AS is_delivered,
               order_status <=> 'cancelled' AS is_cancelled, order_status <=> 'processing' AS is_processing,
               order_status <=> 'shipped' AS is_shipped, user_country, traffic_source
        FROM (SELECT i.order_item_id, i.order_id, i.product_id, i.user_id, p.product_name, p.product_brand, p.product_category, p.department,
                     o.order_status, o.created_at AS order_created_at, o.returned_at AS order_returned_at, o.shipped_at AS order_shipped_at,
                     o.delivered_at AS order_delivered_at, i.sale_price, p.product_cost, i.sale_price - p.product_cost AS item_margin,
                     u.country AS user_country, u.traffic_source
              FROM {staging}.stg_order_items i LEFT JOIN {staging}.stg_products p ON i.product_id = p.product_id
              LEFT JOIN {staging}.stg_users u ON i.user_id = u.user_id LEFT JOIN {staging}.stg_orders o ON i.order_id = o.order_id)""",
    "int_order_revenue": """
        SELECT order_id, user_id, min(order_created_at) AS order_created_at, min(order_status) AS order_status, sum(product_cost) AS total_order_cost,
               sum(sale_price) AS total_order_revenue, sum(item_margin) AS total_order_margin, count(*) AS order_items_count,
               count_if(is_returned) AS returned_items_count, bool_or(is_returned) AS is_returned_order, bool_or(is_cancelled) AS is_cancelled_order,
               min(user_country) AS user_country, min(traffic_source) AS traffic_source
        FROM {intermediate}.int_order_items_enriched GROUP BY order_id, user_id""",
    "int_product_performance": """
        SELECT product_id, min(product_name) AS product_name, min(product_brand) AS product_brand, min(product_category) AS product_category,
               min(department) AS department, sum(item_margin) AS total_profit_margin, sum(sale_price) AS total_revenue,
               count_if(is_returned) AS returned_items, count(*) AS items_sold, count_if(is_returned) / count(*) AS return_rate,
               CAST(round(avg(sale_price), 9) AS DOUBLE) AS avg_sale_price
        FROM {intermediate}.int_order_items_enriched GROUP BY product_id""",
    "int_ticket_enriched_orders": """
        SELECT t.ticket_id, t.user_id, t.order_id, t.created_at AS ticket_created_at, x.issue_type, x.priority, x.refund_risk, x.root_cause,
               x.sentiment, x.confidence_score, r.order_created_at, r.order_status, r.total_order_revenue, r.total_order_margin AS total_profit_margin,
               r.is_returned_order, r.is_cancelled_order, x.requires_human_review
        FROM {staging}.stg_support_tickets t LEFT JOIN {staging}.stg_ticket_extractions x ON t.ticket_id = x.ticket_id
        LEFT JOIN {intermediate}.int_order_revenue r ON t.order_id = r.order_id""",
}


def _relation(models: RawTables, table: str) -> str:
    """A raw table in SQL: its catalog name, or its files, which every read lists anew."""
    place = models.locations.get(table) or table_path(models.base_dir, table)
    return f"parquet.`{place.replace('`', '``')}`" if "/" in place else place


def staging_sql(models: RawTables, name: str) -> str:
    table, text = STAGING[name]
    return text.format(raw=_relation(models, table))


def publish_staging_view(spark: SparkSession, models: RawTables, name: str):
    """Publish one staging model as a view of the session and return it."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {staging_sql(models, name)}")
    return spark.table(name)
