"""DuckDB SQL for the reports on the support desk, used by the tests as an independent statement."""

from __future__ import annotations

from shopflow.operators.sales_sql import PRODUCT_PERFORMANCE_CTE, SALES_CTES
from shopflow.operators.staging_sql import (
    ATTEMPTS_SUCCESSFUL_CTE,
    ATTEMPTS_TYPED_CTE,
    STG_SUPPORT_TICKETS_CTE,
    STG_TICKET_EXTRACTIONS_CTE,
    WS,
    with_ctes,
)

LABELLED_CTES = (STG_SUPPORT_TICKETS_CTE, ATTEMPTS_TYPED_CTE, ATTEMPTS_SUCCESSFUL_CTE, STG_TICKET_EXTRACTIONS_CTE,
                 "tickets AS (SELECT DISTINCT ticket_id, order_id, channel, created_at FROM stg_support_tickets)")

SUPPORT_HANDLING_TIMES_SQL = with_ctes(*LABELLED_CTES, f"""changes AS (
  SELECT *, coalesce(lower(trim(status, {WS})) = 'solved', false) AS done,
         row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at, change_id) AS n
  FROM (SELECT DISTINCT * FROM ticket_status_changes WHERE changed_at IS NOT NULL))""", """history AS (
  SELECT c.ticket_id, arg_max(done, n) AS solved,
         coalesce(max(CASE WHEN NOT done THEN n END) > min(CASE WHEN done THEN n END), false) AS reopened,
         min(CASE WHEN n > o.last_other THEN changed_at END) AS solved_at
  FROM changes c JOIN (SELECT ticket_id, coalesce(max(CASE WHEN NOT done THEN n END), 0) AS last_other
                       FROM changes GROUP BY 1) o ON c.ticket_id = o.ticket_id
  GROUP BY 1)""", body="""
SELECT channel, priority, count(*) AS tickets, count_if(solved) AS solved, count_if(reopened) AS reopened,
       avg(hours) AS mean_hours, median(hours) AS median_hours
FROM (SELECT t.channel, x.priority, h.solved, h.reopened, (epoch_us(h.solved_at) - epoch_us(t.created_at)) / 3.6e9 AS hours
      FROM tickets t LEFT JOIN history h ON t.ticket_id = h.ticket_id
      LEFT JOIN stg_ticket_extractions x ON t.ticket_id = x.ticket_id)
GROUP BY 1, 2""")

TICKET_RESOLUTION_TIMES_SQL = with_ctes(*LABELLED_CTES, body="""
SELECT channel, issue_type, count(*) AS tickets, count(hours) AS timed_tickets, avg(hours) AS mean_hours,
       median(hours) AS median_hours, max(hours) AS max_hours
FROM (SELECT t.channel, x.issue_type, (epoch_us(x.extracted_at) - epoch_us(t.created_at)) / 3.6e9 AS hours
      FROM tickets t JOIN stg_ticket_extractions x ON t.ticket_id = x.ticket_id)
GROUP BY 1, 2""")

COMPLAINTS_BY_PRODUCT_SQL = with_ctes(*SALES_CTES, PRODUCT_PERFORMANCE_CTE, *LABELLED_CTES, """belongs AS (
  SELECT DISTINCT i.product_id, t.ticket_id, x.issue_type
  FROM stg_order_items i JOIN tickets t ON i.order_id = t.order_id
  LEFT JOIN stg_ticket_extractions x ON t.ticket_id = x.ticket_id)""", """ranked AS (
  SELECT product_id, issue_type, count(*) AS n, row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, issue_type) AS r
  FROM belongs WHERE issue_type IS NOT NULL GROUP BY 1, 2)""", body="""
SELECT p.product_id, p.product_name, p.items_sold, p.returned_items,
       (SELECT count(*) FROM belongs b WHERE b.product_id = p.product_id) AS tickets,
       r.issue_type AS top_issue_type, coalesce(r.n, 0) AS top_issue_tickets
FROM product_performance p LEFT JOIN ranked r ON r.product_id = p.product_id AND r.r = 1
WHERE p.product_id IS NOT NULL""")
