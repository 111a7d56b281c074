"""Sources, classification, support marts and job chains, over small made-up tables."""

import datetime as dt
import json
import os

import pytest

from shopflow.functions.tickets import COMPLAINTS, ticket_text
from shopflow.operators import extraction as X
from shopflow.operators import sales
from shopflow.operators.support import fct_support_issues, int_ticket_enriched_orders
from shopflow.plans import jobs
from shopflow.plans.models import RawTables
from shopflow.sources import raw as raw_io
from shopflow.streaming.jobs import extract_microbatches
from tests import rawdata

GOOD = {"issue_type": "wrong_size", "priority": "high", "refund_risk": "low", "root_cause": "sizing", "sentiment": "neutral", "confidence_score": 0.5}


def write_shop(spark, folder):
    for name in ("users", "products", "orders", "items"):
        getattr(rawdata, name)(spark).write.parquet(f"{folder}/raw_{'order_items' if name == 'items' else name}.parquet")
    return folder


def test_missing_column_raises(spark, tmp_dir):
    rawdata.orders(spark).drop("status").write.parquet(f"{tmp_dir}/raw_orders.parquet")
    with pytest.raises(ValueError, match="status"):
        raw_io.source_scan(spark, tmp_dir, "raw_orders")
    assert raw_io.source_scan(spark, tmp_dir, "raw_orders", allow_missing=True).where("status is null").count() == 5


def test_folder_table_streams_all_rows_under_any_scheme(spark, tmp_dir):
    rawdata.orders(spark).repartition(3).write.parquet(f"{tmp_dir}/raw_orders.parquet")
    for number, base in enumerate((tmp_dir, f"file://{tmp_dir}")):
        out = os.path.join(tmp_dir, f"out{number}")
        query = (raw_io.stream_source(spark, base, "raw_orders").writeStream.format("parquet").trigger(availableNow=True)
                 .option("checkpointLocation", out + "-state").start(out))
        query.awaitTermination()
        assert spark.read.parquet(out).count() == 5


def test_every_complaint_names_its_order(spark):
    rows = spark.createDataFrame([(i, 70001, None) for i in [*COMPLAINTS, "unknown"]], "issue string, oid long, cat string")
    texts = [r[0] for r in rows.select(ticket_text("issue", "oid", "cat")).collect()]
    assert len(set(texts)) == 10 and all("70001" in t and "{" not in t for t in texts)


def test_bad_replies_fail(spark):
    good = json.dumps(GOOD)
    bad = [good + good, good + " ok }", good.replace('"', "'"), good.replace("0.5", '"0.5d"')]
    rows = spark.createDataFrame([(str(i), r, None) for i, r in enumerate([good, *bad])], "ticket_id string, reply string, error string")
    got = {r.ticket_id: r.status for r in X.validate_extractions(rows).collect()}
    assert got == {"0": "success", "1": "failed", "2": "failed", "3": "failed", "4": "failed"}


def test_attempt_time_is_utc_in_any_session_zone(spark):
    tickets = spark.createDataFrame([("T1", "late")], "ticket_id string, ticket_description string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = X.classify_tickets(tickets, X.OfflineRulesBackend()).selectExpr("unix_micros(replied_at)").first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert abs(micros / 1e6 - dt.datetime.now(dt.timezone.utc).timestamp()) < 60


def test_calls_are_spread_over_tasks(spark):
    tickets = spark.range(60).selectExpr("cast(id as string) ticket_id", "'late' ticket_description").coalesce(1)
    replies = X.classify_tickets(tickets, X.OfflineRulesBackend(), partitions=6, in_flight=2)
    assert replies.selectExpr("spark_partition_id() p").distinct().count() == 6


class CountingBackend(X.OfflineRulesBackend):
    """Leaves one file for every call."""

    def __init__(self, folder):
        self.folder = folder

    def reply(self, text):
        open(os.path.join(self.folder, os.urandom(8).hex()), "w").close()
        return super().reply(text)


def test_stream_calls_the_backend_once_per_ticket(spark, tmp_dir):
    calls = os.path.join(tmp_dir, "calls")
    os.mkdir(calls)
    rows = [(f"T{i}", i, i, rawdata.T0, "email", "it came late") for i in range(7)]
    rawdata.tickets(spark, rows).write.parquet(f"{tmp_dir}/support_tickets.parquet")
    for _ in range(2):
        extract_microbatches(spark, raw_io.stream_source(spark, tmp_dir, "support_tickets"), f"{tmp_dir}/log", f"{tmp_dir}/state",
                             backend=CountingBackend(calls), work_dir=f"{tmp_dir}/replies")
    assert len(os.listdir(calls)) == 7 and spark.read.parquet(f"{tmp_dir}/log").where("status = 'success'").count() == 7


def test_support_mart_rows(spark):
    t0 = rawdata.T0
    tickets = spark.createDataFrame([("A", 1, 100, t0), ("B", 1, None, t0), ("C", 2, 200, t0)], "ticket_id string, user_id long, order_id long, created_at timestamp")
    labels = spark.createDataFrame([("A", "other", "high", "high", "unclear", "negative", 0.9, False)],
                                   "ticket_id string, issue_type string, priority string, refund_risk string, root_cause string, sentiment string, "
                                   "confidence_score double, requires_human_review boolean")
    revenue = spark.createDataFrame([(100, t0, "complete", 10.0, 4.0, 0, 0), (200, t0, "complete", 5.0, 1.0, 0, 0), (200, t0, "complete", 7.0, 2.0, 0, 0)],
                                    "order_id long, order_created_at timestamp, order_status string, total_order_revenue double, total_order_margin double, "
                                    "is_returned_order long, is_cancelled_order long")
    enriched = int_ticket_enriched_orders(tickets, labels, revenue)
    assert sorted((r.ticket_id, r.total_order_revenue or 0, r.issue_type or "") for r in enriched.collect()) == [
        ("A", 10.0, "other"), ("B", 0, ""), ("C", 5.0, ""), ("C", 7.0, "")]
    fact = fct_support_issues(enriched, revenue)
    assert sorted((r.ticket_id, r.is_negative_sentiment, r.is_high_priority) for r in fact.collect()) == [("A", 1, 1), ("B", 0, 0), *[("C", 0, 0)] * 4]


def test_jobs_feed_each_other(spark, tmp_dir):
    shop = write_shop(spark, tmp_dir)
    rawdata.tickets(spark, [("T1", 100, 1, rawdata.T0, "email", "please refund me"), ("T2", None, 1, rawdata.T0, "chat", "hello")]).write.parquet(f"{tmp_dir}/derived")
    log = f"{tmp_dir}/log"
    jobs.extract_incremental(spark, spark.read.parquet(f"{tmp_dir}/derived"), log, X.OfflineRulesBackend(), f"{tmp_dir}/work")
    models = RawTables(spark, shop, {"support_tickets": f"{tmp_dir}/derived", "extraction_attempts": log})
    report = {r.mart: r.row_count for r in jobs.build_marts(spark, models, f"{tmp_dir}/marts").collect()}
    assert report["fct_support_issues"] == 2 and report["dim_customer"] == 2
    assert {r.ticket_id: r.issue_type for r in spark.table("fct_support_issues").collect()} == {"T1": "refund_request", "T2": "other"}


def test_revenue_behind_tickets_joins_only_orders_that_have_one(spark, tmp_dir, monkeypatch):
    joined, enrich = [], sales.int_order_items_enriched
    monkeypatch.setattr(sales, "int_order_items_enriched", lambda *tables: joined.extend(tables[:2]) or enrich(*tables))
    rawdata.tickets(spark, [("T1", 103, 1, rawdata.T0, "email", "late"), ("T2", None, 1, rawdata.T0, "chat", "hello")]).write.parquet(f"{tmp_dir}/support_tickets.parquet")
    revenue = RawTables(spark, write_shop(spark, tmp_dir)).ticket_order_revenue.collect()
    assert sorted((r.order_id, r.user_id, r.total_order_revenue) for r in revenue) == [(103, 1, 10), (103, 2, 5)]
    assert [{r.order_id for r in rows.collect()} for rows in joined] == [{103}, {103}]
