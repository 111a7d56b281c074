"""Delivery times and reconciled revenue against DuckDB statements over the same tables."""

import pytest

from shopflow.operators import fulfilment_sql
from shopflow.plans import runs
from tests.compare import assert_same, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_times(spark, folder):
    assert_same(runs.run_delivery_times_by_center(spark, data_dir(folder)), duck(data_dir(folder)), fulfilment_sql.DELIVERY_TIMES_BY_CENTER_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconciled_revenue(spark, folder):
    got = runs.run_revenue_reconciliation(spark, data_dir(folder)).checkpoint()
    assert_same(got.select("month", "sold", "reported"), duck(data_dir(folder)), fulfilment_sql.REVENUE_RECONCILIATION_TOTALS_SQL)
    assert got.where("sold + repeated_items + repeated_orders + repeated_users != reported").count() == 0
