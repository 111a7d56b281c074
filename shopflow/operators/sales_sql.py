"""DuckDB SQL for the sales models, used by the tests as an independent statement."""

from __future__ import annotations

from shopflow.operators.staging_sql import (
    STG_ORDER_ITEMS_CTE,
    STG_ORDERS_CTE,
    STG_PRODUCTS_CTE,
    STG_USERS_CTE,
    with_ctes,
)

ENRICHED_CTE = """enriched AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.user_id, p.product_name, p.product_brand,
         p.product_category, p.department, o.order_status, o.created_at AS order_created_at,
         o.returned_at AS order_returned_at, o.shipped_at AS order_shipped_at,
         o.delivered_at AS order_delivered_at, i.sale_price, p.product_cost,
         i.sale_price - p.product_cost AS item_margin,
         CAST(round(CASE WHEN p.product_cost <> 0
                         THEN CAST(i.sale_price - p.product_cost AS DECIMAL(38,19)) / p.product_cost END, 9)
              AS DOUBLE) AS item_margin_pct,
         (o.returned_at IS NOT NULL OR coalesce(o.order_status = 'returned', false)) AS is_returned,
         (o.delivered_at IS NOT NULL AND coalesce(o.order_status = 'complete', false)) AS is_delivered,
         coalesce(o.order_status = 'cancelled', false) AS is_cancelled,
         coalesce(o.order_status = 'processing', false) AS is_processing,
         coalesce(o.order_status = 'shipped', false) AS is_shipped,
         u.country AS user_country, u.traffic_source
  FROM stg_order_items i
  LEFT JOIN stg_orders o ON i.order_id = o.order_id
  LEFT JOIN stg_products p ON i.product_id = p.product_id
  LEFT JOIN stg_users u ON i.user_id = u.user_id)"""

ORDER_REVENUE_CTE = """order_revenue AS (
  SELECT order_id, user_id, min(order_created_at) AS order_created_at,
         min(order_status) AS order_status,
         sum(product_cost) AS total_order_cost, sum(sale_price) AS total_order_revenue,
         sum(item_margin) AS total_order_margin, CAST(count(*) AS BIGINT) AS order_items_count,
         CAST(count_if(is_returned) AS BIGINT) AS returned_items_count,
         bool_or(is_returned) AS is_returned_order, bool_or(is_cancelled) AS is_cancelled_order,
         min(user_country) AS user_country, min(traffic_source) AS traffic_source
  FROM enriched GROUP BY order_id, user_id)"""

PRODUCT_PERFORMANCE_CTE = """product_performance AS (
  SELECT product_id, min(product_name) AS product_name, min(product_brand) AS product_brand,
         min(product_category) AS product_category, min(department) AS department,
         sum(item_margin) AS total_profit_margin, sum(sale_price) AS total_revenue,
         CAST(count_if(is_returned) AS BIGINT) AS returned_items, CAST(count(*) AS BIGINT) AS items_sold,
         CAST(count_if(is_returned) AS DOUBLE) / count(*) AS return_rate,
         CAST(round(avg(sale_price), 9) AS DOUBLE) AS avg_sale_price
  FROM enriched GROUP BY product_id)"""

SALES_CTES = (STG_ORDERS_CTE, STG_ORDER_ITEMS_CTE, STG_PRODUCTS_CTE, STG_USERS_CTE, ENRICHED_CTE)

INT_ORDER_ITEMS_ENRICHED_SQL = with_ctes(*SALES_CTES, body="SELECT * FROM enriched")
INT_ORDER_REVENUE_SQL = with_ctes(*SALES_CTES, ORDER_REVENUE_CTE, body="SELECT * FROM order_revenue")
INT_PRODUCT_PERFORMANCE_SQL = with_ctes(*SALES_CTES, PRODUCT_PERFORMANCE_CTE,
                                        body="SELECT * FROM product_performance")

FCT_ORDERS_SQL = with_ctes(*SALES_CTES, ORDER_REVENUE_CTE, body="""
SELECT order_id, user_id, order_status, order_created_at, total_order_cost, total_order_revenue,
       total_order_margin, order_items_count, returned_items_count, is_returned_order,
       is_cancelled_order
FROM order_revenue""")

FCT_RETURNS_SQL = with_ctes(*SALES_CTES, body="""
SELECT order_item_id, order_id, product_id, CAST(1 AS BIGINT) AS quantity, product_cost AS item_cost,
       sale_price AS item_revenue, item_margin, item_margin_pct, order_returned_at, is_returned
FROM enriched WHERE is_returned""")

DIM_CUSTOMER_SQL = with_ctes(STG_USERS_CTE, body="""
SELECT user_id, first_name, last_name, email, age, gender, state, city, country, traffic_source,
       created_at
FROM stg_users""")

DIM_PRODUCT_SQL = with_ctes(STG_PRODUCTS_CTE, body="""
SELECT product_id, product_name, product_brand, product_category, department, product_cost,
       retail_price, sku, distribution_center_id
FROM stg_products""")
