"""DuckDB SQL for the reports and data-quality profiles, used by the tests."""

from __future__ import annotations

from shopflow.operators.sales_sql import ORDER_REVENUE_CTE, PRODUCT_PERFORMANCE_CTE, SALES_CTES
from shopflow.operators.staging_sql import (
    ATTEMPTS_SUCCESSFUL_CTE,
    ATTEMPTS_TYPED_CTE,
    STG_SUPPORT_TICKETS_CTE,
    WS,
    label,
    with_ctes,
)

REVENUE_BY_MONTH_SQL = with_ctes(*SALES_CTES, ORDER_REVENUE_CTE, body="""
SELECT CAST(date_trunc('month', timezone('UTC', order_created_at)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS orders, sum(total_order_cost) AS cost,
       sum(total_order_revenue) AS revenue, sum(total_order_margin) AS margin,
       CAST(sum(order_items_count) AS BIGINT) AS items,
       CAST(count_if(is_returned_order) AS BIGINT) AS returned_orders,
       CAST(count_if(is_cancelled_order) AS BIGINT) AS cancelled_orders
FROM order_revenue GROUP BY 1""")

REVENUE_BY_COUNTRY_SOURCE_SQL = with_ctes(*SALES_CTES, ORDER_REVENUE_CTE, body="""
SELECT user_country, traffic_source, CAST(count(*) AS BIGINT) AS orders,
       sum(total_order_revenue) AS revenue, sum(total_order_margin) AS margin,
       CAST(count_if(is_returned_order) AS BIGINT) AS returned_orders
FROM order_revenue GROUP BY 1, 2""")

RETURN_RATE_BY_CATEGORY_SQL = with_ctes(*SALES_CTES, body="""
SELECT department, product_category, CAST(count(*) AS BIGINT) AS items_sold,
       CAST(count_if(is_returned) AS BIGINT) AS returned_items,
       count_if(is_returned) / count(*) AS return_rate, sum(sale_price) AS revenue
FROM enriched GROUP BY 1, 2""")

BRAND_PERFORMANCE_SQL = with_ctes(*SALES_CTES, PRODUCT_PERFORMANCE_CTE, body="""
SELECT product_brand, CAST(count(*) AS BIGINT) AS products, sum(total_revenue) AS revenue,
       sum(total_profit_margin) AS margin, CAST(sum(items_sold) AS BIGINT) AS items_sold,
       CAST(sum(returned_items) AS BIGINT) AS returned_items,
       sum(returned_items) / sum(items_sold) AS return_rate
FROM product_performance GROUP BY 1""")

TOP_PRODUCTS_BY_REVENUE_SQL = with_ctes(*SALES_CTES, PRODUCT_PERFORMANCE_CTE, body="""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_id) AS BIGINT) AS rank,
         product_id, product_name, total_revenue, items_sold
  FROM product_performance WHERE product_id IS NOT NULL AND total_revenue IS NOT NULL)
WHERE rank <= 100""")

CUSTOMER_ORDER_SUMMARY_SQL = with_ctes(*SALES_CTES, ORDER_REVENUE_CTE, body="""
SELECT o.user_id, c.country, c.traffic_source, o.orders, o.revenue, o.margin, o.returned_orders,
       o.first_order_at, o.last_order_at
FROM (SELECT user_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
             sum(total_order_revenue) AS revenue, sum(total_order_margin) AS margin,
             CAST(count(DISTINCT CASE WHEN is_returned_order THEN order_id END) AS BIGINT) AS returned_orders,
             min(order_created_at) AS first_order_at, max(order_created_at) AS last_order_at
      FROM order_revenue WHERE user_id IS NOT NULL GROUP BY user_id) o
LEFT JOIN (SELECT user_id, min(country) AS country, min(traffic_source) AS traffic_source
           FROM stg_users GROUP BY user_id) c ON o.user_id = c.user_id""")

CUSTOMER_RETENTION_SQL = with_ctes(*SALES_CTES, ORDER_REVENUE_CTE, """orders AS (
  SELECT user_id, CAST(date_trunc('month', timezone('UTC', order_created_at)) AS DATE) AS month, total_order_revenue
  FROM order_revenue WHERE user_id IS NOT NULL AND order_created_at IS NOT NULL)""", """cohorts AS (
  SELECT user_id, min(month) AS cohort_month FROM orders GROUP BY 1)""", body="""
SELECT c.cohort_month, date_diff('month', c.cohort_month, o.month) AS months_after,
       any_value(s.cohort_size) AS cohort_size, count(DISTINCT o.user_id) AS customers,
       count(DISTINCT o.user_id) / any_value(s.cohort_size) AS retention, sum(o.total_order_revenue) AS revenue
FROM orders o JOIN cohorts c ON o.user_id = c.user_id
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1) s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2""")

EXTRACTION_RUN_SUMMARY_SQL = with_ctes(ATTEMPTS_TYPED_CTE, body="""
SELECT run_id, min(extraction_model) AS extraction_model, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count_if(extraction_status = 'success') AS BIGINT) AS successes,
       CAST(count_if(extraction_status = 'failed') AS BIGINT) AS failures,
       CAST(count(DISTINCT ticket_id) AS BIGINT) AS distinct_tickets,
       min(extracted_at) AS first_at, max(extracted_at) AS last_at
FROM attempts_typed GROUP BY run_id""")

CONFIDENCE_DISTRIBUTION_SQL = with_ctes(ATTEMPTS_TYPED_CTE, ATTEMPTS_SUCCESSFUL_CTE, body="""
SELECT extraction_model,
       CAST(CASE WHEN confidence_score = 1.0 THEN 9 ELSE floor(confidence_score * 10) END AS BIGINT) AS bucket,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(sum(CASE WHEN confidence_score < 0.70 THEN 1 ELSE 0 END) AS BIGINT) AS below_threshold
FROM attempts_successful GROUP BY 1, 2""")

CLASSIFICATION_COVERAGE_SQL = with_ctes(STG_SUPPORT_TICKETS_CTE, ATTEMPTS_TYPED_CTE, body="""
SELECT channel, CAST(count(*) AS BIGINT) AS tickets,
       CAST(count_if(ok IS TRUE) AS BIGINT) AS classified,
       CAST(count_if(ok IS FALSE) AS BIGINT) AS failed_only,
       CAST(count_if(ok IS NULL) AS BIGINT) AS never_attempted
FROM (SELECT t.ticket_id, t.channel, a.ok
      FROM (SELECT ticket_id, min(channel) AS channel FROM stg_support_tickets
            WHERE ticket_id IS NOT NULL GROUP BY ticket_id) t
      LEFT JOIN (SELECT ticket_id, bool_or(extraction_status = 'success') AS ok
                 FROM attempts_typed GROUP BY ticket_id) a ON t.ticket_id = a.ticket_id)
GROUP BY channel""")

ITEM_COUNT_MISMATCH_SQL = """
SELECT o.order_id, o.stated, CAST(coalesce(i.actual, 0) AS BIGINT) AS actual
FROM (SELECT order_id, min(num_of_item) AS stated FROM raw_orders
      WHERE order_id IS NOT NULL GROUP BY order_id) o
LEFT JOIN (SELECT order_id, count(DISTINCT id) AS actual FROM raw_order_items GROUP BY order_id) i
  ON o.order_id = i.order_id
WHERE o.stated IS NULL OR o.stated <> coalesce(i.actual, 0)"""

ORPHAN_ORDER_ITEMS_SQL = """
SELECT order_item_id, order_id, product_id, missing_order, missing_product FROM (
  SELECT DISTINCT i.id AS order_item_id, i.order_id, i.product_id,
         i.order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)
           OR i.order_id IS NULL AS missing_order,
         i.product_id IS NOT NULL
           AND i.product_id NOT IN (SELECT id FROM raw_products WHERE id IS NOT NULL) AS missing_product
  FROM raw_order_items i)
WHERE missing_order OR missing_product"""

STATUS_VALUE_PROFILE_SQL = f"""
SELECT source, raw_status, rows, normalised,
       coalesce(normalised IN ('complete', 'shipped', 'processing', 'cancelled', 'returned'), false) AS known
FROM (SELECT source, raw_status, CAST(count(*) AS BIGINT) AS rows, {label('raw_status')} AS normalised
      FROM (SELECT 'raw_orders' AS source, status AS raw_status FROM raw_orders
            UNION ALL SELECT 'raw_order_items', status FROM raw_order_items)
      GROUP BY source, raw_status)"""

REQUIRE_NOT_NULL_ORDERS_SQL = """
SELECT * FROM raw_orders
WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL"""

PENDING_TICKETS_SQL = """
SELECT ticket_id, min(ticket_text) AS ticket_description FROM support_tickets t
WHERE ticket_id IS NOT NULL AND ticket_text IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM extraction_attempts a
                  WHERE a.ticket_id = t.ticket_id AND a.status = 'success')
GROUP BY ticket_id"""

TICKET_BEFORE_ORDER_SQL = """
SELECT t.ticket_id, t.order_id, t.ticket_created_at, o.order_created_at,
       (epoch_us(o.order_created_at) - epoch_us(t.ticket_created_at)) / 3600000000.0 AS hours_before
FROM (SELECT ticket_id, min(created_at) AS ticket_created_at, min(order_id) AS order_id
      FROM support_tickets WHERE ticket_id IS NOT NULL GROUP BY ticket_id) t
JOIN (SELECT order_id, min(created_at) AS order_created_at FROM raw_orders
      WHERE order_id IS NOT NULL GROUP BY order_id) o ON t.order_id = o.order_id
WHERE t.ticket_created_at < o.order_created_at"""

MULTI_USER_ORDERS_SQL = """
SELECT i.order_id, h.header_user_id, i.item_users, i.items
FROM (SELECT order_id, CAST(count(DISTINCT user_id) AS BIGINT) AS item_users,
             CAST(count(DISTINCT id) AS BIGINT) AS items
      FROM raw_order_items WHERE order_id IS NOT NULL GROUP BY order_id
      HAVING count(DISTINCT user_id) >= 2) i
LEFT JOIN (SELECT order_id, min(user_id) AS header_user_id FROM raw_orders GROUP BY order_id) h
  ON i.order_id = h.order_id"""
