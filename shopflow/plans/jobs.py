"""End-to-end jobs: incremental classification, draining the queue, mart builds."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import extraction as X
from shopflow.operators import ticket_classifier
from shopflow.operators.tickets import derive_support_tickets, number_rows
from shopflow.plans.models import RawTables
from shopflow.plans.views import STAGING, publish_staging_view
from shopflow.plans.workspace import new_work_dir
from shopflow.sources.sinks import (
    attempt_log_append,
    attempt_log_create,
    read_attempt_log,
    sink_replace_table,
)


def extract_incremental(spark: SparkSession, tickets: DataFrame, log_location: str,
                        backend: X.ModelBackend, work_dir: str, limit: int | None = 50,
                        run_id: str | None = None, partitions: int | None = None, in_flight: int = 1) -> DataFrame:
    """Classify pending tickets and append one logged attempt per ticket.

    Pending means text present and no log row with status exactly 'success', so
    a rerun skips successes and retries failures. With ``limit`` the smallest
    ticket ids go first; ``None`` classifies every pending ticket in one run.
    Replies are written once to the run's staging folder before validation, so
    each ticket's model call happens once per run however the result is used.
    Returns the appended rows.
    """
    log = attempt_log_create(spark, log_location)
    batch = X.pending_batch(X.pending_tickets(tickets, log), limit)
    return _log_attempts(batch, log_location, backend, work_dir, run_id or str(uuid.uuid4()), partitions, in_flight)


def _log_attempts(batch: DataFrame, log_location: str, backend: X.ModelBackend, work_dir: str, run_id: str,
                  partitions: int | None, in_flight: int, deal: bool = True) -> DataFrame:
    """Classify the tickets of one run, append their attempts to the log and return them."""
    staged = X.stage_replies(X.classify_tickets(batch, backend, partitions=partitions, in_flight=in_flight),
                             os.path.join(work_dir, "replies", f"run_id={run_id}"))
    records = X.attempt_records(X.validate_extractions(staged), backend.name, run_id)
    attempt_log_append(records, log_location, deal)
    return records


#: Runs whose tickets lie in one folder of the queue; a run reads only its folder.
RUNS_PER_FOLDER = 20


def _write_queue(pending: DataFrame, limit: int, location: str) -> int:
    """Write pending tickets with the number of the run that takes them, ``limit`` each by ascending id; return the number of runs."""
    numbered = number_rows(pending, ("ticket_id",), "place")
    waiting = numbered.count()
    if waiting:
        queue = numbered.withColumn("run", F.floor((F.col("place") - 1) / limit)).withColumn("folder", F.floor(F.col("run") / RUNS_PER_FOLDER))
        queue.write.partitionBy("folder").parquet(location)
    return -(-waiting // limit)


def extract_until_drained(spark: SparkSession, tickets: DataFrame, log_location: str,
                          backend: X.ModelBackend, work_dir: str, limit: int = 50,
                          max_runs: int | None = None, partitions: int | None = None, in_flight: int = 1) -> DataFrame:
    """Repeat the capped incremental run until every pending ticket was tried once.

    Pending tickets are queued in the order in which runs take them, so that a run costs
    the same however many tickets wait and however long the log is. Each run is appended to the log before
    the next one starts. Once the queue is empty, the log is read again, and what is still
    pending and was not tried is queued anew. A ticket that fails is not tried
    again in the same drain, so a ticket that always fails cannot keep it going; it shows as a
    failure and stays pending for the next one. Returns one row per run
    that appended rows: iteration, appended, successes, failures, computed from
    the log itself.
    """
    runs: list[tuple[int, str]] = []
    queues: list[DataFrame] = []
    while max_runs is None or len(runs) < max_runs:
        pending = X.pending_tickets(tickets, attempt_log_create(spark, log_location))
        for tried in queues:
            pending = pending.join(tried.select("ticket_id"), "ticket_id", "left_anti")
        location = os.path.join(work_dir, f"queue-{uuid.uuid4().hex[:12]}")
        waiting = _write_queue(pending, limit, location)
        if not waiting:
            break
        queues.append(spark.read.parquet(location))
        for run in range(waiting if max_runs is None else min(waiting, max_runs - len(runs))):
            batch = queues[-1].where((F.col("folder") == run // RUNS_PER_FOLDER) & (F.col("run") == run))
            runs.append((len(runs) + 1, str(uuid.uuid4())))
            _log_attempts(batch, log_location, backend, work_dir, runs[-1][1], partitions, in_flight, deal=False)
    ids = spark.createDataFrame(runs, "iteration long, run_id string")
    log = read_attempt_log(spark, log_location)
    per_run = log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("appended"),
        F.count_if(F.col("status") == "success").cast("long").alias("successes"),
        F.count_if(F.col("status") == "failed").cast("long").alias("failures"),
    )
    return (ids.join(per_run, "run_id", "inner")
               .select("iteration", "appended", "successes", "failures"))


def publish_staging_views(spark: SparkSession, models: RawTables) -> DataFrame:
    """Publish the six staging models as named views and report each view's row count.

    Views store no rows: a read after the raw table changes reflects the change.
    Counts come from reading each view by name through SQL, in one job.
    """
    for name in STAGING:
        publish_staging_view(spark, models, name)
    return spark.sql(" UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in STAGING))


MARTS = ("dim_customer", "dim_product", "fct_orders", "fct_returns", "fct_support_issues")


def write_marts(spark: SparkSession, models: RawTables, target_dir: str, database: str | None = None) -> dict[str, DataFrame]:
    """Replace the five mart tables from one snapshot of the raw tables and return them.

    The enriched items and the order revenue feed several marts, so each is written once as
    Parquet to the shared folder before the marts are written in overwrite mode. Any failed
    write fails the job.
    """
    work = new_work_dir(spark, "marts")
    for name in ("enriched", "order_revenue", "stg_ticket_extractions"):
        getattr(models, name).write.parquet(f"{work}/{name}")
        setattr(models, name, spark.read.parquet(f"{work}/{name}"))
    models.ticket_order_revenue = models.order_revenue
    return {name: sink_replace_table(getattr(models, name), f"{database}.{name}" if database else name, os.path.join(target_dir, name))
            for name in MARTS}


def build_marts(spark: SparkSession, models: RawTables, target_dir: str) -> DataFrame:
    """Publish the staging views, refresh the five marts and report the rows written per mart."""
    publish_staging_views(spark, models)
    written = [table.select(F.lit(name).alias("mart"), F.count(F.lit(1)).cast("long").alias("row_count"))
               for name, table in write_marts(spark, models, target_dir).items()]
    out = written[0]
    for w in written[1:]:
        out = out.unionByName(w)
    return out


def orders_to_support_issues(spark: SparkSession, base_dir: str, work_dir: str, backend: X.ModelBackend) -> DataFrame:
    """Derive tickets from the orders, classify them all, and build the marts from both.

    Each stage reads what the one before it wrote: the replaced ticket table, the attempt log
    that starts empty with it, and the mart tables. Returns the support issue fact.
    """
    raw = RawTables(spark, base_dir)
    derived = derive_support_tickets(raw.raw("raw_orders"), raw.raw("raw_order_items"), raw.raw("raw_products"), limit=None)
    tickets = os.path.join(work_dir, "raw_support_tickets")
    log = os.path.join(work_dir, "attempt_log")
    extract_incremental(spark, sink_replace_table(derived, "raw_support_tickets", tickets), log, backend, work_dir, limit=None)
    build_marts(spark, RawTables(spark, base_dir, {"support_tickets": tickets, "extraction_attempts": log}), work_dir)
    return spark.table("fct_support_issues")


def distil_ticket_classifier(spark: SparkSession, tickets: DataFrame, log: DataFrame, labels: DataFrame, location: str) -> DataFrame:
    """Learn a classifier from the tickets with a logged success and label all pending ones with it.

    ``labels`` has the issue_type of each ticket_id to learn from. The classifier and its
    accuracy stay under ``location``. Without tickets to learn from the result is empty.
    """
    done = log.where(F.col("status") == "success").select("ticket_id")
    known = tickets.select("ticket_id", "ticket_text").dropDuplicates(["ticket_id"]).join(done, "ticket_id", "left_semi")
    ticket_classifier.train(known.join(labels.select("ticket_id", "issue_type"), "ticket_id"), location)
    if known.where(F.col("ticket_text").isNotNull()).isEmpty():
        return spark.createDataFrame([], "ticket_id string, issue_type string, probability double")
    return ticket_classifier.predict(X.pending_tickets(tickets, log), location)
