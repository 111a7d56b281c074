"""DuckDB SQL for the staging models, used by the tests as an independent statement.

The raw tables are expected as views under their own names. Each ``*_CTE`` is a
common table expression the other SQL statements build on.
"""

from __future__ import annotations

from shopflow.functions.text import UNICODE_WHITESPACE

# The Unicode white-space set written as a DuckDB string expression.
WS = "(" + " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE) + ")"


def text(c: str) -> str:
    return f"NULLIF(trim({c}, {WS}), '')"


def label(c: str) -> str:
    return f"lower({text(c)})"


STG_ORDERS_CTE = f"""stg_orders AS (
  SELECT CAST(order_id AS BIGINT) AS order_id, CAST(user_id AS BIGINT) AS user_id,
         {label('status')} AS order_status, {label('gender')} AS gender,
         CAST(created_at AS TIMESTAMPTZ) AS created_at, CAST(returned_at AS TIMESTAMPTZ) AS returned_at,
         CAST(shipped_at AS TIMESTAMPTZ) AS shipped_at, CAST(delivered_at AS TIMESTAMPTZ) AS delivered_at,
         CAST(num_of_item AS BIGINT) AS order_items_count
  FROM raw_orders)"""

STG_ORDER_ITEMS_CTE = f"""stg_order_items AS (
  SELECT CAST(id AS BIGINT) AS order_item_id, CAST(product_id AS BIGINT) AS product_id,
         CAST(order_id AS BIGINT) AS order_id, CAST(user_id AS BIGINT) AS user_id,
         CAST(inventory_item_id AS BIGINT) AS inventory_item_id, {label('status')} AS order_status,
         CAST(sale_price AS DECIMAL(18,9)) AS sale_price, CAST(created_at AS TIMESTAMPTZ) AS created_at,
         CAST(returned_at AS TIMESTAMPTZ) AS returned_at, CAST(shipped_at AS TIMESTAMPTZ) AS shipped_at,
         CAST(delivered_at AS TIMESTAMPTZ) AS delivered_at
  FROM raw_order_items)"""

STG_PRODUCTS_CTE = f"""stg_products AS (
  SELECT CAST(id AS BIGINT) AS product_id, CAST(cost AS DECIMAL(18,9)) AS product_cost,
         CAST(retail_price AS DECIMAL(18,9)) AS retail_price, {label('category')} AS product_category,
         {text('name')} AS product_name, {label('brand')} AS product_brand,
         {label('department')} AS department, {text('sku')} AS sku,
         CAST(distribution_center_id AS BIGINT) AS distribution_center_id
  FROM raw_products)"""

STG_USERS_CTE = f"""stg_users AS (
  SELECT CAST(id AS BIGINT) AS user_id, {text('first_name')} AS first_name, {text('last_name')} AS last_name,
         {text('email')} AS email, CAST(age AS BIGINT) AS age, {label('gender')} AS gender,
         {text('state')} AS state, {text('street_address')} AS street_address,
         {text('postal_code')} AS postal_code, {text('city')} AS city, {text('country')} AS country,
         CAST(latitude AS DECIMAL(18,9)) AS latitude, CAST(longitude AS DECIMAL(18,9)) AS longitude,
         {text('traffic_source')} AS traffic_source, CAST(created_at AS TIMESTAMPTZ) AS created_at
  FROM raw_users)"""

STG_SUPPORT_TICKETS_CTE = f"""stg_support_tickets AS (
  SELECT CAST(ticket_id AS VARCHAR) AS ticket_id, CAST(user_id AS BIGINT) AS user_id,
         CAST(order_id AS BIGINT) AS order_id, CAST(created_at AS TIMESTAMPTZ) AS created_at,
         {label('ticket_channel')} AS channel, {text('ticket_text')} AS ticket_description
  FROM support_tickets)"""

ATTEMPTS_TYPED_CTE = f"""attempts_typed AS (
  SELECT CAST(run_id AS VARCHAR) AS run_id, CAST(ticket_id AS VARCHAR) AS ticket_id,
         CAST(extraction_model AS VARCHAR) AS extraction_model,
         {label('issue_type')} AS issue_type, {label('priority')} AS priority,
         {label('refund_risk')} AS refund_risk, {label('root_cause')} AS root_cause,
         {label('sentiment')} AS sentiment, TRY_CAST(confidence_score AS DOUBLE) AS confidence_score,
         lower(trim(status, {WS})) AS extraction_status, CAST(error_message AS VARCHAR) AS error_message,
         TRY_CAST(extracted_at AS TIMESTAMPTZ) AS extracted_at
  FROM extraction_attempts)"""

ATTEMPTS_SUCCESSFUL_CTE = """attempts_successful AS (
  SELECT * FROM attempts_typed WHERE extraction_status = 'success')"""

STG_TICKET_EXTRACTIONS_CTE = """stg_ticket_extractions AS (
  SELECT ticket_id, issue_type, priority, refund_risk, root_cause, sentiment, confidence_score,
         run_id, extraction_model, extracted_at,
         coalesce(confidence_score < 0.70, false) AS requires_human_review
  FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY
          extracted_at DESC NULLS LAST, run_id DESC NULLS LAST, confidence_score DESC NULLS LAST,
          issue_type DESC NULLS LAST, priority DESC NULLS LAST, refund_risk DESC NULLS LAST,
          root_cause DESC NULLS LAST, sentiment DESC NULLS LAST,
          extraction_model DESC NULLS LAST) AS rn
        FROM attempts_successful) WHERE rn = 1)"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


STG_ORDERS_SQL = with_ctes(STG_ORDERS_CTE, body="SELECT * FROM stg_orders")
STG_ORDER_ITEMS_SQL = with_ctes(STG_ORDER_ITEMS_CTE, body="SELECT * FROM stg_order_items")
STG_PRODUCTS_SQL = with_ctes(STG_PRODUCTS_CTE, body="SELECT * FROM stg_products")
STG_USERS_SQL = with_ctes(STG_USERS_CTE, body="SELECT * FROM stg_users")
STG_SUPPORT_TICKETS_SQL = with_ctes(STG_SUPPORT_TICKETS_CTE, body="SELECT * FROM stg_support_tickets")
ATTEMPTS_TYPED_SQL = with_ctes(ATTEMPTS_TYPED_CTE, body="SELECT * FROM attempts_typed")
ATTEMPTS_SUCCESSFUL_SQL = with_ctes(ATTEMPTS_TYPED_CTE, ATTEMPTS_SUCCESSFUL_CTE,
                                    body="SELECT * FROM attempts_successful")
STG_TICKET_EXTRACTIONS_SQL = with_ctes(ATTEMPTS_TYPED_CTE, ATTEMPTS_SUCCESSFUL_CTE,
                                       STG_TICKET_EXTRACTIONS_CTE,
                                       body="SELECT * FROM stg_ticket_extractions")
