"""Each streaming job's final result equals the batch model over the same rows."""

from pyspark.sql import functions as F

from shopflow.functions.text import normalise_status, utc_date
from shopflow.plans import runs
from shopflow.plans.models import RawTables
from tests.compare import rows_of_spark


def test_stream_order_revenue_equals_batch(spark, sf001):
    got = runs.run_stream_order_revenue(spark, sf001)
    want = RawTables(spark, sf001).order_revenue
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_stream_latest_extraction_equals_batch(spark, odd):
    got = runs.run_stream_latest_extraction(spark, odd)
    want = RawTables(spark, odd).stg_ticket_extractions
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_stream_ticket_ingest_once_per_id(spark, odd):
    got = runs.run_stream_ticket_ingest(spark, odd)
    staged = RawTables(spark, odd).stg_support_tickets
    assert got.count() == got.select("ticket_id").distinct().count()
    assert got.select("ticket_id").distinct().count() == \
        staged.where(F.col("ticket_id").isNotNull()).select("ticket_id").distinct().count()
    assert rows_of_spark(got.distinct()) == rows_of_spark(
        staged.join(got.select("ticket_id"), "ticket_id", "left_semi").distinct())


def test_stream_daily_counts_equal_batch(spark, odd):
    got = runs.run_stream_daily_attempt_counts(spark, odd)
    log = RawTables(spark, odd).raw("extraction_attempts")
    want = log.groupBy(utc_date("extracted_at").alias("day"),
                       normalise_status("status").alias("extraction_status")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("ticket_id").alias("tickets"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_microbatch_extraction_covers_pending_once(spark, sf001):
    got = runs.run_extract_microbatches(spark, sf001)
    pending = runs.run_pending_tickets(spark, sf001)
    assert got.count() == pending.count() == got.select("ticket_id").distinct().count()
    assert got.where("status <> 'success'").count() == 0
