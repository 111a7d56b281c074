"""Each model against an independent DuckDB statement over the same raw tables."""

import pytest

from shopflow.operators import baskets, reports_sql, sales_sql, staging_sql, support_desk_sql
from shopflow.plans import runs
from tests.compare import assert_same, duck

CASES = [
    (runs.run_stg_orders, staging_sql.STG_ORDERS_SQL),
    (runs.run_stg_order_items, staging_sql.STG_ORDER_ITEMS_SQL),
    (runs.run_stg_products, staging_sql.STG_PRODUCTS_SQL),
    (runs.run_stg_users, staging_sql.STG_USERS_SQL),
    (runs.run_stg_support_tickets, staging_sql.STG_SUPPORT_TICKETS_SQL),
    (runs.run_attempts_typed, staging_sql.ATTEMPTS_TYPED_SQL),
    (runs.run_attempts_successful, staging_sql.ATTEMPTS_SUCCESSFUL_SQL),
    (runs.run_stg_ticket_extractions, staging_sql.STG_TICKET_EXTRACTIONS_SQL),
    (runs.run_int_order_items_enriched, sales_sql.INT_ORDER_ITEMS_ENRICHED_SQL),
    (runs.run_int_order_revenue, sales_sql.INT_ORDER_REVENUE_SQL),
    (runs.run_int_product_performance, sales_sql.INT_PRODUCT_PERFORMANCE_SQL),
    (runs.run_dim_customer, sales_sql.DIM_CUSTOMER_SQL),
    (runs.run_dim_product, sales_sql.DIM_PRODUCT_SQL),
    (runs.run_fct_orders, sales_sql.FCT_ORDERS_SQL),
    (runs.run_fct_returns, sales_sql.FCT_RETURNS_SQL),
    (runs.run_revenue_by_month, reports_sql.REVENUE_BY_MONTH_SQL),
    (runs.run_revenue_by_country_source, reports_sql.REVENUE_BY_COUNTRY_SOURCE_SQL),
    (runs.run_return_rate_by_category, reports_sql.RETURN_RATE_BY_CATEGORY_SQL),
    (runs.run_brand_performance, reports_sql.BRAND_PERFORMANCE_SQL),
    (runs.run_top_products_by_revenue, reports_sql.TOP_PRODUCTS_BY_REVENUE_SQL),
    (runs.run_customer_order_summary, reports_sql.CUSTOMER_ORDER_SUMMARY_SQL),
    (runs.run_extraction_run_summary, reports_sql.EXTRACTION_RUN_SUMMARY_SQL),
    (runs.run_confidence_distribution, reports_sql.CONFIDENCE_DISTRIBUTION_SQL),
    (runs.run_classification_coverage, reports_sql.CLASSIFICATION_COVERAGE_SQL),
    (runs.run_item_count_mismatch, reports_sql.ITEM_COUNT_MISMATCH_SQL),
    (runs.run_orphan_order_items, reports_sql.ORPHAN_ORDER_ITEMS_SQL),
    (runs.run_status_value_profile, reports_sql.STATUS_VALUE_PROFILE_SQL),
    (runs.run_require_not_null_orders, reports_sql.REQUIRE_NOT_NULL_ORDERS_SQL),
    (runs.run_pending_tickets, reports_sql.PENDING_TICKETS_SQL),
    (runs.run_ticket_before_order, reports_sql.TICKET_BEFORE_ORDER_SQL),
    (runs.run_customer_retention, reports_sql.CUSTOMER_RETENTION_SQL),
    (runs.run_products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (runs.run_support_handling_times, support_desk_sql.SUPPORT_HANDLING_TIMES_SQL),
    (runs.run_ticket_resolution_times, support_desk_sql.TICKET_RESOLUTION_TIMES_SQL),
    (runs.run_complaints_by_product, support_desk_sql.COMPLAINTS_BY_PRODUCT_SQL),
    (runs.run_multi_user_orders, reports_sql.MULTI_USER_ORDERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, run, sql):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(run(spark, base), duck(base), sql)
