"""DuckDB SQL for the fulfilment reports, used by the tests as an independent statement."""

from __future__ import annotations

from shopflow.operators.sales_sql import ORDER_REVENUE_CTE, SALES_CTES
from shopflow.operators.staging_sql import with_ctes
from shopflow.operators.support_desk_sql import LABELLED_CTES

DELIVERY_TIMES_BY_CENTER_SQL = with_ctes(*LABELLED_CTES, """items AS (
  SELECT DISTINCT id, order_id, product_id, created_at, shipped_at, delivered_at FROM raw_order_items)""", """complained AS (
  SELECT DISTINCT t.order_id FROM support_tickets t JOIN stg_ticket_extractions x ON t.ticket_id = x.ticket_id
  WHERE x.issue_type IN ('delivery_delay', 'tracking_issue'))""", body="""
SELECT p.distribution_center_id, CAST(date_trunc('month', timezone('UTC', i.created_at)) AS DATE) AS month, count(*) AS items,
       median((epoch_us(i.shipped_at) - epoch_us(i.created_at)) / 3.6e9) AS median_hours_to_ship,
       median((epoch_us(i.delivered_at) - epoch_us(i.shipped_at)) / 3.6e9) AS median_hours_to_deliver,
       count(DISTINCT i.order_id) AS orders, count(DISTINCT c.order_id) AS complained_orders
FROM items i LEFT JOIN raw_products p ON i.product_id = p.id LEFT JOIN complained c ON i.order_id = c.order_id
GROUP BY 1, 2""")

#: What was sold comes from distinct items, what is reported from the order revenue itself.
REVENUE_RECONCILIATION_TOTALS_SQL = with_ctes(*SALES_CTES, ORDER_REVENUE_CTE, """headers AS (
  SELECT DISTINCT order_id, created_at FROM raw_orders)""", """sold AS (
  SELECT CAST(date_trunc('month', timezone('UTC', h.created_at)) AS DATE) AS month, sum(coalesce(i.sale_price, 0)) AS sold
  FROM (SELECT DISTINCT id, order_id, sale_price FROM raw_order_items) i LEFT JOIN headers h ON i.order_id = h.order_id GROUP BY 1)""", """reported AS (
  SELECT CAST(date_trunc('month', timezone('UTC', order_created_at)) AS DATE) AS month, sum(total_order_revenue) AS reported
  FROM order_revenue GROUP BY 1)""", body="""
SELECT s.month, s.sold, coalesce(r.reported, 0) AS reported FROM sold s JOIN reported r ON s.month IS NOT DISTINCT FROM r.month""")
