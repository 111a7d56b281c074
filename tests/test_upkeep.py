"""Refreshed facts, erased customers and the compacted log; all rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shopflow.plans.models import RawTables
from shopflow.plans.upkeep import compact_attempt_log, erase_customers, refresh_order_fact
from shopflow.sources.raw import table_path
from shopflow.sources.schemas import ATTEMPT_LOG
from shopflow.sources.sinks import attempt_log_append, read_attempt_log, sink_replace_table
from tests import rawdata
from tests.compare import data_dir, rows_of_spark

T0 = dt.datetime(2024, 1, 10, 12)


def test_refreshed_fact_equals_one_built_at_once(spark, tmp_dir):
    orders, items = rawdata.orders(spark), rawdata.items(spark)
    late_orders, late_items = orders.where("order_id = 104"), items.where("id in (2, 7, 8)")
    orders.exceptAll(late_orders).write.parquet(f"{tmp_dir}/raw_orders.parquet")
    items.exceptAll(late_items).write.parquet(f"{tmp_dir}/raw_order_items.parquet")
    rawdata.users(spark).write.parquet(f"{tmp_dir}/raw_users.parquet")
    rawdata.products(spark).write.parquet(f"{tmp_dir}/raw_products.parquet")
    sink_replace_table(RawTables(spark, tmp_dir).fct_orders, "refreshed_fact", f"{tmp_dir}/fact-1")
    late_orders.write.mode("append").parquet(f"{tmp_dir}/raw_orders.parquet")
    late_items.write.mode("append").parquet(f"{tmp_dir}/raw_order_items.parquet")
    got = refresh_order_fact(spark, "refreshed_fact", RawTables(spark, tmp_dir), late_orders, late_items, f"{tmp_dir}/fact-2")
    assert {(r.order_id, r.user_id): (r.change, r.old_revenue, r.new_revenue) for r in got.collect()} == {
        (100, 1): ("changed", 100, 200), (103, 2): ("added", None, 5), (999, 1): ("added", None, 60)}
    assert rows_of_spark(spark.table("refreshed_fact")) == rows_of_spark(RawTables(spark, tmp_dir).fct_orders)
    again = refresh_order_fact(spark, "refreshed_fact", RawTables(spark, tmp_dir), late_orders, late_items, f"{tmp_dir}/fact-3")
    assert again.count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_erased_customers_leave_only_sales(spark, tmp_dir, folder):
    base, erased = data_dir(folder), spark.range(0, 100_000, 7).select(F.col("id").alias("user_id"))
    report = {r.table_name: tuple(r)[1:] for r in erase_customers(spark, base, erased, f"{tmp_dir}/raw", f"{tmp_dir}/marts").collect()}
    before, after = ({n: spark.read.parquet(table_path(d, n)) for n in report} for d in (base, f"{tmp_dir}/raw"))
    asked = before["support_tickets"].where("user_id % 7 = 0").select("ticket_id").distinct()
    gone = {"raw_users": before["raw_users"].where("id % 7 = 0"), "support_tickets": before["support_tickets"].where("user_id % 7 = 0"),
            **{n: before[n].join(asked, "ticket_id", "left_semi") for n in ("extraction_attempts", "model_replies", "ticket_status_changes")}}
    expected = {n: (before[n].count(), rows.count(), 0) for n, rows in gone.items()}
    expected |= {n: (before[n].count(), 0, before[n].where("user_id % 7 = 0").count()) for n in ("raw_orders", "raw_order_items")}
    assert report == expected and len(report) == 7
    assert all(after[n].columns == before[n].columns for n in report)
    sums = [side["raw_order_items"].agg(F.sum("sale_price"), F.sum("id")).first() for side in (before, after)]
    assert sums[0] == sums[1]
    for mart in ("dim_customer", "fct_orders"):
        assert spark.read.parquet(f"{tmp_dir}/marts/{mart}").where("user_id % 7 = 0").count() == 0
    again = {r.table_name: r for r in erase_customers(spark, f"{tmp_dir}/raw", erased, f"{tmp_dir}/raw-2", f"{tmp_dir}/marts-2").collect()}
    assert all((r.removed_rows, r.changed_rows) == (0, 0) for r in again.values())


def test_compacted_log_keeps_every_different_attempt(spark, tmp_dir):
    def attempt(ticket, status, at, error=None):
        return ("r1", ticket, "m", None, None, None, None, None, 0.5, status, error, at, at and at.date())
    rows = [attempt("a", "failed", T0), attempt("a", "failed", T0, ""), attempt("a", "success", T0), attempt("b", "Success", None)]
    for batch in (rows, rows[:2], rows[3:], rows[:1]):
        attempt_log_append(spark.createDataFrame(batch, ATTEMPT_LOG), f"{tmp_dir}/log")
    got = compact_attempt_log(spark, f"{tmp_dir}/log", f"{tmp_dir}/log-2", "small_log")
    assert {tuple(r) for r in got.collect()} == {(T0.date(), 6, 3), (None, 2, 1)}
    assert rows_of_spark(spark.table("small_log")) == rows_of_spark(read_attempt_log(spark, f"{tmp_dir}/log").distinct())
    assert all(len([f for f in files if f.endswith(".parquet")]) <= 8 for _, _, files in os.walk(f"{tmp_dir}/log-2"))
    again = compact_attempt_log(spark, f"{tmp_dir}/log-2", f"{tmp_dir}/log-3", "small_log")
    assert again.where("rows_before != rows_after").count() == 0
    models = [RawTables(spark, tmp_dir, {"extraction_attempts": place}) for place in (f"{tmp_dir}/log", "small_log")]
    assert rows_of_spark(models[0].stg_ticket_extractions) == rows_of_spark(models[1].stg_ticket_extractions)
