"""DuckDB SQL for customer histories and the ticket backlog, used by the tests as an independent statement."""

from __future__ import annotations

from shopflow.operators.staging_sql import STG_SUPPORT_TICKETS_CTE, WS, with_ctes

TICKET_CUSTOMER_HISTORY_SQL = """
WITH t AS (SELECT DISTINCT ticket_id, user_id, created_at FROM support_tickets),
     o AS (SELECT DISTINCT order_id, user_id, created_at, returned_at FROM raw_orders),
     i AS (SELECT DISTINCT id, user_id, created_at, sale_price FROM raw_order_items),
     orders AS (SELECT t.ticket_id, count(*) AS n, count_if(o.returned_at < t.created_at) AS returns, max(o.created_at) AS last_at
                FROM t JOIN o ON o.user_id = t.user_id AND o.created_at < t.created_at GROUP BY 1),
     spend AS (SELECT t.ticket_id, sum(i.sale_price) AS total FROM t JOIN i ON i.user_id = t.user_id AND i.created_at < t.created_at GROUP BY 1),
     asked AS (SELECT t.ticket_id, count(*) AS n FROM t JOIN t AS e ON e.user_id = t.user_id AND e.created_at < t.created_at GROUP BY 1)
SELECT t.ticket_id, t.user_id, t.created_at, coalesce(orders.n, 0), coalesce(orders.returns, 0), orders.last_at, spend.total, coalesce(asked.n, 0)
FROM t LEFT JOIN orders USING (ticket_id) LEFT JOIN spend USING (ticket_id) LEFT JOIN asked USING (ticket_id)"""

#: Looks at every ticket on every day.
SUPPORT_BACKLOG_BY_DAY_SQL = with_ctes(STG_SUPPORT_TICKETS_CTE, f"""changes AS (
  SELECT ticket_id, change_id, changed_at, CAST(timezone('UTC', changed_at) AS DATE) AS day,
         coalesce(lower(trim(status, {WS})) <> 'solved', true) AS is_open
  FROM (SELECT DISTINCT * FROM ticket_status_changes WHERE changed_at IS NOT NULL))""", """days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM changes)""", """evenings AS (
  SELECT ticket_id, day, arg_max(is_open, (changed_at, change_id)) AS is_open FROM changes GROUP BY 1, 2)""", """states AS (
  SELECT k.ticket_id, d.day, coalesce(last_value(e.is_open IGNORE NULLS) OVER (PARTITION BY k.ticket_id ORDER BY d.day), false) AS is_open
  FROM (SELECT DISTINCT ticket_id FROM changes) k CROSS JOIN days d LEFT JOIN evenings e ON e.ticket_id = k.ticket_id AND e.day = d.day)""", """moves AS (
  SELECT *, lag(is_open, 1, false) OVER (PARTITION BY ticket_id ORDER BY day) AS was_open FROM states)""", body="""
SELECT m.day, t.channel, count_if(is_open) AS open_tickets, count_if(is_open AND NOT was_open) AS joined, count_if(was_open AND NOT is_open) AS left_backlog
FROM moves m LEFT JOIN (SELECT DISTINCT ticket_id, channel FROM stg_support_tickets) t ON t.ticket_id = m.ticket_id
GROUP BY 1, 2""")
