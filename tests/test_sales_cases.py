"""Hand-computed cases for the sales models (rows made up for the test)."""

from decimal import Decimal

from shopflow.operators import sales, staging
from tests import rawdata as R


def models(spark):
    it = staging.stg_order_items(R.items(spark))
    od = staging.stg_orders(R.orders(spark))
    pr = staging.stg_products(R.products(spark))
    us = staging.stg_users(R.users(spark))
    enriched = sales.int_order_items_enriched(it, od, pr, us)
    return enriched, pr, us


def as_float(v):
    return None if v is None else float(v)


def test_enriched_margins_and_flags(spark):
    enriched, _, _ = models(spark)
    got = {r.order_item_id: r for r in enriched.collect()}
    assert as_float(got[1].item_margin) == 60 and got[1].item_margin_pct == 1.5
    assert as_float(got[2].item_margin) == 100 and got[2].item_margin_pct is None
    assert as_float(got[3].item_margin) == -10 and got[3].item_margin_pct == -0.25
    assert got[4].item_margin is None
    assert got[5].is_delivered and got[5].is_returned and got[5].item_margin_pct == 0.25
    assert got[6].is_cancelled and got[6].product_name is None
    assert got[3].is_returned and got[4].is_returned and not got[3].is_delivered
    assert not any([got[8].is_returned, got[8].is_cancelled, got[8].is_delivered])
    assert got[8].order_status is None
    assert got[1].user_country == "Kesmark" and got[1].traffic_source == "Search"


def test_order_revenue(spark):
    enriched, _, _ = models(spark)
    rev = {(r.order_id, r.user_id): r for r in sales.int_order_revenue(enriched).collect()}
    assert set(rev) == {(100, 1), (101, 2), (102, 1), (103, 1), (103, 2), (999, 1)}
    expect = {
        (100, 1): (40, 200, 160, 2, 0), (101, 2): (40, 50, -10, 2, 2), (102, 1): (40, 50, 10, 1, 1),
        (103, 1): (None, 10, None, 1, 0), (103, 2): (0, 5, 5, 1, 0), (999, 1): (40, 60, 20, 1, 0),
    }
    for k, (cost, revenue, margin, n, ret) in expect.items():
        r = rev[k]
        assert (as_float(r.total_order_cost), as_float(r.total_order_revenue),
                as_float(r.total_order_margin), r.order_items_count, r.returned_items_count) == \
               (as_float(cost), revenue, as_float(margin), n, ret)
    assert rev[(101, 2)].is_returned_order and rev[(103, 1)].is_cancelled_order


def test_product_performance(spark):
    enriched, products, _ = models(spark)
    perf = {r.product_id: r for r in sales.int_product_performance(enriched, products).collect()}
    assert (as_float(perf[10].total_profit_margin), as_float(perf[10].total_revenue),
            perf[10].returned_items, perf[10].items_sold, perf[10].return_rate,
            perf[10].avg_sale_price) == (80, 240, 2, 4, 0.5, 60)
    assert perf[11].avg_sale_price == 52.5 and perf[11].return_rate == 0
    assert perf[12].total_profit_margin is None and perf[12].return_rate == 1
    assert perf[99].product_name is None and as_float(perf[99].total_revenue) == 10
    assert perf[10].product_brand == "acme" and perf[10].product_category == "jeans"


def test_returns_fact(spark):
    enriched, _, _ = models(spark)
    ret = sales.fct_returns(enriched).collect()
    assert sorted(r.order_item_id for r in ret) == [3, 4, 5]
    assert all(r.quantity == 1 for r in ret)
    assert {r.order_item_id: r.item_revenue for r in ret}[3] == Decimal("30.000000000")


def test_staging_cleaning_is_idempotent(spark):
    once = staging.stg_users(R.users(spark))
    twice = staging.stg_users(once.withColumnRenamed("user_id", "id"))
    assert sorted(once.collect()) == sorted(twice.collect())
    u = {r.user_id: r for r in once.collect()}
    assert u[1].gender == "f" and u[1].city == "City" and u[2].email is None
    assert u[1].traffic_source == "Search" and u[2].traffic_source == "search"
