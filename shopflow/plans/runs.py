"""Runners: each reads the raw tables under a folder and returns one model or report.

Every function here takes ``(spark, base_dir)`` where ``base_dir`` holds the raw
tables as ``<name>.parquet``. Runners for jobs that write (marts, the attempt
log, streams) put their output in a fresh folder under the shared checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import approx, baskets, fulfilment, history, mart_tests, quality, reports, support_desk, tickets
from shopflow.operators import extraction as X
from shopflow.plans import jobs
from shopflow.plans.models import RawTables
from shopflow.plans.upkeep import compact_attempt_log
from shopflow.plans.views import publish_staging_view
from shopflow.plans.warehouse import build_layered_warehouse
from shopflow.plans.workspace import new_work_dir
from shopflow.sources import raw as raw_io
from shopflow.sources.schemas import MART_SOURCES
from shopflow.sources.sinks import (
    attempt_log_append,
    attempt_log_create,
    read_attempt_log,
    sink_replace_table,
)
from shopflow.streaming import jobs as streams

REPLY_MODEL = "chat-model-m-2025-09"


def _replace(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    location = os.path.join(new_work_dir(spark, name), name)
    return sink_replace_table(df, name, location)


# ---- staging -------------------------------------------------------------------

def run_stg_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_staging_view(spark, RawTables(spark, base_dir), "stg_orders")


def run_stg_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_staging_view(spark, RawTables(spark, base_dir), "stg_order_items")


def run_stg_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_staging_view(spark, RawTables(spark, base_dir), "stg_products")


def run_stg_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_staging_view(spark, RawTables(spark, base_dir), "stg_users")


def run_stg_support_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_staging_view(spark, RawTables(spark, base_dir), "stg_support_tickets")


def run_attempts_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    return RawTables(spark, base_dir).attempts_typed


def run_attempts_successful(spark: SparkSession, base_dir: str) -> DataFrame:
    return RawTables(spark, base_dir).attempts_successful


def run_stg_ticket_extractions(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_staging_view(spark, RawTables(spark, base_dir), "stg_ticket_extractions")


# ---- intermediate models and marts -----------------------------------------------

def run_int_order_items_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return RawTables(spark, base_dir).enriched


def run_int_order_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return RawTables(spark, base_dir).order_revenue


def run_int_product_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return RawTables(spark, base_dir).product_performance


def run_int_ticket_enriched_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return RawTables(spark, base_dir).ticket_enriched_orders


def run_dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return _replace(spark, RawTables(spark, base_dir).dim_customer, "dim_customer")


def run_dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return _replace(spark, RawTables(spark, base_dir).dim_product, "dim_product")


def run_fct_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return _replace(spark, RawTables(spark, base_dir).fct_orders, "fct_orders")


def run_fct_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return _replace(spark, RawTables(spark, base_dir).fct_returns, "fct_returns")


def run_fct_support_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    return _replace(spark, RawTables(spark, base_dir).fct_support_issues, "fct_support_issues")



# ---- reports ------------------------------------------------------------------------

def run_revenue_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_by_month(RawTables(spark, base_dir).fct_orders)


def run_revenue_by_country_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_by_country_source(RawTables(spark, base_dir).order_revenue)


def run_return_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.return_rate_by_category(RawTables(spark, base_dir).enriched)


def run_brand_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.brand_performance(RawTables(spark, base_dir).product_performance)


def run_top_products_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_products_by_revenue(RawTables(spark, base_dir).product_performance)


def run_customer_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    m = RawTables(spark, base_dir)
    return reports.customer_order_summary(m.fct_orders, m.dim_customer)


def run_customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_retention(RawTables(spark, base_dir).fct_orders)


def run_products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.products_bought_together(RawTables(spark, base_dir).raw("raw_order_items"))


def run_support_handling_times(spark: SparkSession, base_dir: str) -> DataFrame:
    m = RawTables(spark, base_dir)
    return support_desk.support_handling_times(m.stg_support_tickets, m.raw("ticket_status_changes"), m.stg_ticket_extractions)


def run_ticket_resolution_times(spark: SparkSession, base_dir: str) -> DataFrame:
    m = RawTables(spark, base_dir)
    return support_desk.ticket_resolution_times(m.stg_support_tickets, m.stg_ticket_extractions)


def run_delivery_times_by_center(spark: SparkSession, base_dir: str) -> DataFrame:
    m = RawTables(spark, base_dir)
    return fulfilment.delivery_times_by_center(m.raw("raw_order_items"), m.raw("raw_products"), m.raw("support_tickets"), m.stg_ticket_extractions)


def run_revenue_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    m = RawTables(spark, base_dir)
    return fulfilment.revenue_reconciliation(m.raw("raw_order_items"), m.raw("raw_orders"), m.raw("raw_users"))


def run_complaints_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    m = RawTables(spark, base_dir)
    return support_desk.complaints_by_product(m.product_performance, m.stg_order_items, m.stg_support_tickets, m.stg_ticket_extractions)


def run_issue_mix_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.issue_mix_by_type(RawTables(spark, base_dir).fct_support_issues)


def run_support_issues_by_order_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.support_issues_by_order_status(RawTables(spark, base_dir).fct_support_issues)


def run_ticket_volume_by_day_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.ticket_volume_by_day_channel(RawTables(spark, base_dir).stg_support_tickets)


def run_revenue_at_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_at_risk(RawTables(spark, base_dir).ticket_enriched_orders)


def run_review_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.review_queue(RawTables(spark, base_dir).ticket_enriched_orders)


def run_extraction_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.extraction_run_summary(RawTables(spark, base_dir).attempts_typed)


def run_failed_ticket_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    m = RawTables(spark, base_dir)
    return reports.failed_ticket_backlog(m.attempts_typed, m.raw("support_tickets"))


def run_extraction_run_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.extraction_run_agreement(RawTables(spark, base_dir).attempts_successful)


def run_confidence_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.confidence_distribution(RawTables(spark, base_dir).attempts_successful)


def run_reply_failure_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    replies = RawTables(spark, base_dir).raw("model_replies")
    return reports.reply_failure_rates(X.validate_extractions(replies, with_call_error=True))


def run_classification_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    m = RawTables(spark, base_dir)
    return reports.classification_coverage(m.stg_support_tickets, m.attempts_typed)


# ---- data quality -----------------------------------------------------------------

def run_orphan_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    m = RawTables(spark, base_dir)
    return quality.orphan_order_items(m.raw("raw_order_items"), m.raw("raw_orders"),
                                      m.raw("raw_products"))


def run_duplicate_raw_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    m = RawTables(spark, base_dir)
    return quality.duplicate_raw_rows({n: m.raw(n) for n in quality.FIRST_COLUMNS})


def run_item_count_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    m = RawTables(spark, base_dir)
    return quality.item_count_mismatch(m.raw("raw_orders"), m.raw("raw_order_items"))


def run_multi_user_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    m = RawTables(spark, base_dir)
    return quality.multi_user_orders(m.raw("raw_orders"), m.raw("raw_order_items"))


def run_ticket_before_order(spark: SparkSession, base_dir: str) -> DataFrame:
    m = RawTables(spark, base_dir)
    return quality.ticket_before_order(m.raw("support_tickets"), m.raw("raw_orders"))


def run_status_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    m = RawTables(spark, base_dir)
    return quality.status_value_profile(m.raw("raw_orders"), m.raw("raw_order_items"))


def run_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    m = RawTables(spark, base_dir)
    return quality.null_profile({n: m.raw(n) for n in quality.FIRST_COLUMNS})


def run_load_raw_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and missing required columns of each of the six raw tables."""
    frames = []
    for name in MART_SOURCES:
        missing = raw_io.missing_columns(spark, base_dir, name)
        df = raw_io.source_scan(spark, base_dir, name, allow_missing=True)
        frames.append(df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---- approximate aggregates -----------------------------------------------------------

def run_approx_distinct_customers_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_country(RawTables(spark, base_dir).order_revenue)


def run_approx_sale_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_sale_price_quantiles(RawTables(spark, base_dir).enriched)


def run_approx_top_products_by_units(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_top_products_by_units(RawTables(spark, base_dir).raw("raw_order_items"))


# ---- ticket derivation ------------------------------------------------------------------

def _ticket_inputs(spark: SparkSession, base_dir: str):
    m = RawTables(spark, base_dir)
    return m.raw("raw_orders"), m.raw("raw_order_items"), m.raw("raw_products")


def run_require_not_null_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return tickets.require_not_null_orders(RawTables(spark, base_dir).raw("raw_orders"))


def run_order_item_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return tickets.order_item_candidates(*_ticket_inputs(spark, base_dir))


def run_top_item_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return tickets.top_item_per_order(tickets.order_item_candidates(*_ticket_inputs(spark, base_dir)))


def run_hash_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return tickets.hash_sample(RawTables(spark, base_dir).raw("raw_orders"))


def run_ticket_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return tickets.ticket_attributes(RawTables(spark, base_dir).raw("raw_orders"))


def run_recent_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    top = tickets.sampled_top_items(*_ticket_inputs(spark, base_dir))
    return tickets.recent_orders(top).select("order_id", "user_id", "order_created_at")


def run_ticket_numbering(spark: SparkSession, base_dir: str) -> DataFrame:
    return tickets.ticket_numbering(tickets.sampled_top_items(*_ticket_inputs(spark, base_dir)))


def run_ticket_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return tickets.ticket_texts(tickets.sampled_top_items(*_ticket_inputs(spark, base_dir)))


def run_derive_support_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    derived = tickets.derive_support_tickets(*_ticket_inputs(spark, base_dir), limit=2000)
    return _replace(spark, derived, "raw_support_tickets")


def run_derive_support_tickets_uncapped(spark: SparkSession, base_dir: str) -> DataFrame:
    derived = tickets.derive_support_tickets(*_ticket_inputs(spark, base_dir), limit=None)
    return _replace(spark, derived, "raw_support_tickets")


# ---- classification -------------------------------------------------------------------------

def _working_log(spark: SparkSession, base_dir: str, work_dir: str) -> str:
    """A writable attempt log in the work folder holding the rows of extraction_attempts."""
    location = os.path.join(work_dir, "attempt_log")
    attempt_log_create(spark, location)
    attempt_log_append(RawTables(spark, base_dir).raw("extraction_attempts"), location)
    return location


def run_pending_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    m = RawTables(spark, base_dir)
    return X.pending_tickets(m.raw("support_tickets"), m.raw("extraction_attempts"))


def run_pending_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.pending_batch(run_pending_tickets(spark, base_dir), 50)


def run_classify_tickets_offline(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.classify_tickets_offline(RawTables(spark, base_dir).raw("support_tickets"))


def run_classify_tickets(spark: SparkSession, base_dir: str,
                         backend: X.ModelBackend | None = None) -> DataFrame:
    """Send every distinct ticket with text to the model once; replies are staged, then read."""
    backend = backend or X.OfflineRulesBackend()
    t = RawTables(spark, base_dir).raw("support_tickets")
    todo = (t.where(F.col("ticket_id").isNotNull() & F.col("ticket_text").isNotNull())
             .select("ticket_id", F.col("ticket_text").alias("ticket_description"))
             .dropDuplicates(["ticket_id"]))
    work = new_work_dir(spark, "classify")
    staged = X.stage_replies(X.classify_tickets(todo, backend), os.path.join(work, "replies"))
    return staged.select("ticket_id", "reply", "error")


def run_validate_extractions(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.validate_extractions(RawTables(spark, base_dir).raw("model_replies"))


def run_attempt_records(spark: SparkSession, base_dir: str) -> DataFrame:
    replies = RawTables(spark, base_dir).raw("model_replies")
    return X.attempt_records(X.validate_extractions(replies), REPLY_MODEL)


def run_extract_incremental(spark: SparkSession, base_dir: str,
                            backend: X.ModelBackend | None = None,
                            limit: int | None = 50) -> DataFrame:
    work = new_work_dir(spark, "extract")
    log = _working_log(spark, base_dir, work)
    return jobs.extract_incremental(spark, RawTables(spark, base_dir).raw("support_tickets"), log,
                                    backend or X.OfflineRulesBackend(), work, limit=limit)


def run_extract_incremental_uncapped(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_extract_incremental(spark, base_dir, limit=None)


def run_model_backend_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify every pending ticket once, with the stored replies as the model's answers."""
    return run_extract_incremental(spark, base_dir, X.StoredReplies(RawTables(spark, base_dir).raw("model_replies")), limit=None)


def run_distil_ticket_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending tickets labelled by a classifier that learnt the offline rules' issue types."""
    m = RawTables(spark, base_dir)
    tickets = m.raw("support_tickets")
    return jobs.distil_ticket_classifier(spark, tickets, m.raw("extraction_attempts"), X.classify_tickets_offline(tickets),
                                         new_work_dir(spark, "classifier"))


def run_extract_until_drained(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the pending tickets, 50 a run; the offline rules answer at once, so one task makes a run's calls."""
    work = new_work_dir(spark, "drain")
    log = _working_log(spark, base_dir, work)
    return jobs.extract_until_drained(spark, RawTables(spark, base_dir).raw("support_tickets"),
                                      log, X.OfflineRulesBackend(), work, limit=50, partitions=1)


def run_attempt_log_create(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create-if-absent on a log that already holds extraction_attempts: rows are kept."""
    work = new_work_dir(spark, "log")
    location = _working_log(spark, base_dir, work)
    attempt_log_create(spark, location)
    return read_attempt_log(spark, location)


def run_extract_microbatches(spark: SparkSession, base_dir: str) -> DataFrame:
    work = new_work_dir(spark, "microbatch")
    log = _working_log(spark, base_dir, work)
    stream = raw_io.stream_source(spark, base_dir, "support_tickets")
    prefix = streams.extract_microbatches(spark, stream, log, os.path.join(work, "checkpoint"))
    return streams.stream_appended_rows(spark, log, prefix)


def run_stream_model_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify the ticket stream with the stored replies as the model's answers, retrying failures."""
    work = new_work_dir(spark, "stream-model")
    log = _working_log(spark, base_dir, work)
    replies = X.StoredReplies(RawTables(spark, base_dir).raw("model_replies"))
    stream = raw_io.stream_source(spark, base_dir, "support_tickets")
    prefix = streams.classify_with_retries(spark, stream, log, replies, os.path.join(work, "checkpoint"), os.path.join(work, "calls"))
    return streams.numbered_attempts(spark, log, prefix)


def run_compact_attempt_log(spark: SparkSession, base_dir: str) -> DataFrame:
    log = raw_io.table_path(base_dir, "extraction_attempts")
    return compact_attempt_log(spark, log, os.path.join(new_work_dir(spark, "compact"), "attempt_log"))


def run_ticket_customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    t = raw_io.read_tables(spark, base_dir, "support_tickets", "raw_orders", "raw_order_items")
    return history.ticket_customer_history(*t.values())


def run_support_backlog_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    m = RawTables(spark, base_dir)
    return history.support_backlog_by_day(m.stg_support_tickets, m.raw("ticket_status_changes"))


# ---- jobs ----------------------------------------------------------------------------------

def run_build_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    work = new_work_dir(spark, "marts")
    return jobs.build_marts(spark, RawTables(spark, base_dir), work)


def run_test_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the marts and run their tests."""
    return mart_tests.run_tests(jobs.write_marts(spark, RawTables(spark, base_dir), new_work_dir(spark, "tested-marts")))


def run_build_layered_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_layered_warehouse(spark, RawTables(spark, base_dir), new_work_dir(spark, "warehouse"))


def run_orders_to_support_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.orders_to_support_issues(spark, base_dir, new_work_dir(spark, "issues"), X.OfflineRulesBackend())


def run_publish_staging_views(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.publish_staging_views(spark, RawTables(spark, base_dir))


def run_sink_replace_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace a dim_product table twice in a row; the second write leaves one copy."""
    df = RawTables(spark, base_dir).dim_product
    location = os.path.join(new_work_dir(spark, "replace"), "dim_product")
    sink_replace_table(df, "dim_product", location)
    return sink_replace_table(df, "dim_product", location)


# ---- streams -------------------------------------------------------------------------------

def run_stream_order_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    m = RawTables(spark, base_dir)
    items = raw_io.stream_source(spark, base_dir, "raw_order_items")
    return streams.stream_order_revenue(spark, items, m.stg_orders, m.stg_products, m.stg_users,
                                        new_work_dir(spark, "stream-revenue"))


def run_stream_latest_extraction(spark: SparkSession, base_dir: str) -> DataFrame:
    log = raw_io.stream_source(spark, base_dir, "extraction_attempts")
    return streams.stream_latest_extraction(spark, log, new_work_dir(spark, "stream-latest"))


def run_stream_ticket_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-ingest")
    t = raw_io.stream_source(spark, base_dir, "support_tickets")
    return streams.stream_ticket_ingest(spark, t, os.path.join(work, "tickets"),
                                        os.path.join(work, "checkpoint"))


def run_stream_daily_attempt_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    log = raw_io.stream_source(spark, base_dir, "extraction_attempts")
    return streams.stream_daily_attempt_counts(spark, log, new_work_dir(spark, "stream-counts"))
