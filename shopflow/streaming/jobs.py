"""Structured Streaming versions of the incremental jobs.

Every query keeps its progress in a checkpoint folder, runs with
``trigger(availableNow=True)`` so it processes what is available in bounded
micro-batches and stops, and can be restarted from the same checkpoint.

Stateful aggregations emit changed rows in update mode to an append-only
change table (one file set per batch); the current result is the newest
version of each key in that table. This keeps the sink append-only, which
plain Parquet supports, and the compaction is an ordinary distributed query.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.text import normalise_status, utc_date
from shopflow.operators import extraction as X
from shopflow.operators import sales, staging
from shopflow.operators.staging import latest_attempt_order
from shopflow.sources.sinks import attempt_log_append, attempt_log_create, read_attempt_log


def _run(writer, checkpoint: str):
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _changes_writer(stream: DataFrame, changes: str):
    schema = stream.schema.add("_batch", "long")
    stream.sparkSession.createDataFrame([], schema).write.mode("append").parquet(changes)  # so that a stream without rows has a result

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")) \
             .write.mode("append").parquet(changes)
    return stream.writeStream.outputMode("update").foreachBatch(write)


def latest_versions(spark: SparkSession, changes: str, keys: list[str]) -> DataFrame:
    """Newest emitted version of every key in an update-mode change table."""
    df = spark.read.parquet(changes)
    w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_batch")


# ---- classification as tickets arrive ---------------------------------------------

def extract_microbatches(spark: SparkSession, ticket_stream: DataFrame, log_location: str,
                         checkpoint: str, run_prefix: str | None = None,
                         backend: X.ModelBackend | None = None, work_dir: str | None = None):
    """Classify newly arrived tickets per micro-batch and log them.

    With a ``backend`` its replies are written once under ``work_dir`` and then validated, as in
    the batch job; without one the offline rules label the tickets.

    Every batch rereads the log, so a ticket that already has a success is
    skipped, also when a batch is replayed after a crash. Each batch gets its
    own run id ``<prefix>-<batch id>``. Returns the run prefix.
    """
    attempt_log_create(spark, log_location)
    prefix = run_prefix or f"stream-{uuid.uuid4().hex[:12]}"

    def process(batch: DataFrame, batch_id: int) -> None:
        log = read_attempt_log(spark, log_location)
        pending = X.pending_tickets(batch, log)
        run_id = f"{prefix}-{batch_id:06d}"
        if backend is None:
            rows = X.offline_attempt_records(pending, run_id)
        else:
            replies = X.stage_replies(X.classify_tickets(pending, backend), os.path.join(work_dir, f"{run_id}-{uuid.uuid4().hex[:8]}"))
            rows = X.attempt_records(X.validate_extractions(replies), backend.name, run_id)
        attempt_log_append(rows, log_location)

    _run(ticket_stream.writeStream.foreachBatch(process), checkpoint)
    return prefix


def stream_appended_rows(spark: SparkSession, log_location: str, prefix: str) -> DataFrame:
    log = read_attempt_log(spark, log_location)
    return log.where(F.col("run_id").startswith(prefix + "-")).select(
        "ticket_id", "issue_type", "priority", "refund_risk", "root_cause", "sentiment",
        "confidence_score", "status", "error_message", "extraction_model", "run_id",
        "extracted_at")


def classify_with_retries(spark: SparkSession, ticket_stream: DataFrame, log_location: str, backend: X.ModelBackend | X.StoredReplies,
                          checkpoint: str, work_dir: str, run_prefix: str | None = None, max_attempts: int = 3) -> str:
    """Classify arriving tickets with a model that can fail, logging every attempt as it happens.

    A ticket is called until it succeeds, at most ``max_attempts`` times; with stored replies, while
    some are unused. Only tickets that were pending before this stream began are called. The log is
    the state: run ids are ``<prefix>-<batch>-<attempt>``, so a ticket that arrives again, or a batch
    that is replayed after a crash, goes on after the attempts already logged. A failed call is a
    row of the log; a failed write ends the stream. Restart with the prefix that is returned.
    """
    attempt_log_create(spark, log_location)
    prefix = run_prefix or f"stream-{uuid.uuid4().hex[:12]}"
    own = F.col("run_id").startswith(prefix + "-")

    def allowed(calls: DataFrame) -> DataFrame:
        if isinstance(backend, X.StoredReplies):
            return calls.where("attempt = 1").unionByName(backend.unused(calls.where("attempt > 1")).select(*calls.columns))
        return calls.where(F.col("attempt") <= max_attempts)

    def process(batch: DataFrame, batch_id: int) -> None:
        log = read_attempt_log(spark, log_location)
        made = log.where(own).groupBy("ticket_id").agg(F.count(F.lit(1)).alias("made"), F.bool_or(F.col("status") == "success").alias("done"))
        calls = X.pending_tickets(batch, log.where(~own)).join(made, "ticket_id", "left").where("done is null or not done")
        calls = calls.select("ticket_id", "ticket_description", (F.coalesce("made", F.lit(0)) + 1).cast("int").alias("attempt"))
        folder = os.path.join(work_dir, f"{prefix}-{batch_id:06d}-{uuid.uuid4().hex[:8]}")
        turn = 0
        while True:
            turn += 1
            allowed(calls).write.parquet(f"{folder}/calls-{turn}")
            calls = spark.read.parquet(f"{folder}/calls-{turn}")
            if calls.isEmpty():
                return
            replies = X.stage_replies(X.classify_tickets(calls, backend), f"{folder}/replies-{turn}")
            run_id = F.format_string(f"{prefix}-{batch_id:06d}-%04d", "attempt")
            replies = replies.join(calls.select("ticket_id", run_id.alias("run_id")), "ticket_id")
            records = X.attempt_records(X.validate_extractions(replies), backend.name)
            attempt_log_append(records, log_location)
            failed = records.where("status = 'failed'").select("ticket_id")
            calls = calls.join(failed, "ticket_id", "left_semi").withColumn("attempt", F.col("attempt") + 1)

    _run(ticket_stream.writeStream.foreachBatch(process), checkpoint)
    return prefix


def numbered_attempts(spark: SparkSession, log_location: str, prefix: str) -> DataFrame:
    """The attempts that ``classify_with_retries`` logged, numbered per ticket from 1."""
    log = read_attempt_log(spark, log_location).where(F.col("run_id").startswith(prefix + "-"))
    return log.select("ticket_id", F.substring_index("run_id", "-", -1).cast("long").alias("attempt"), "status", *X.REPLY_FIELDS)


# ---- per-order revenue as items arrive ----------------------------------------------

def stream_order_revenue(spark: SparkSession, item_stream: DataFrame, orders: DataFrame,
                         products: DataFrame, users: DataFrame, work_dir: str) -> DataFrame:
    """Maintain int_order_revenue while raw items arrive as a stream.

    Items are staged and joined to the staged static tables (stream-static
    joins), then aggregated per (order, user) with state in the checkpoint, so a
    restart continues without double counting. No watermark: late items are
    counted in their order like any other.
    """
    enriched = sales.int_order_items_enriched(staging.stg_order_items(item_stream), orders,
                                              products, users)
    revenue = sales.int_order_revenue(enriched)
    changes = os.path.join(work_dir, "changes")
    _run(_changes_writer(revenue, changes), os.path.join(work_dir, "checkpoint"))
    return latest_versions(spark, changes, ["order_id", "user_id"])


# ---- latest successful classification as the log grows -------------------------------

def stream_latest_extraction(spark: SparkSession, log_stream: DataFrame, work_dir: str,
                             threshold: float = 0.70) -> DataFrame:
    """Keep the latest successful attempt per ticket while the attempt log is appended to.

    The state per ticket is the best attempt so far under the same ordering as
    the batch model (max of a struct whose fields follow that ordering, with
    NULLs lowest), so late or replayed rows never displace a later success.
    """
    ok = staging.attempts_successful(staging.attempts_typed(log_stream))
    best = ok.groupBy("ticket_id").agg(F.max(F.struct(
        "extracted_at", "run_id", "confidence_score", "issue_type", "priority", "refund_risk",
        "root_cause", "sentiment", "extraction_model")).alias("_b"))
    changes = os.path.join(work_dir, "changes")
    _run(_changes_writer(best, changes), os.path.join(work_dir, "checkpoint"))
    latest = latest_versions(spark, changes, ["ticket_id"]).select("ticket_id", "_b.*")
    return staging.with_review_flag(latest, threshold)


# ---- staging new tickets once per id -------------------------------------------------

def stream_ticket_ingest(spark: SparkSession, ticket_stream: DataFrame, table_location: str,
                         checkpoint: str) -> DataFrame:
    """Stage arriving tickets into a ticket table, once per ticket id.

    Each batch is de-duplicated and anti-joined with the table itself, so the
    table is the state: a replayed or restarted batch adds nothing twice and no
    unbounded state store is kept.
    """
    staged_schema = staging.stg_support_tickets(ticket_stream).schema
    if not _exists(spark, table_location):
        spark.createDataFrame([], staged_schema).write.mode("append").parquet(table_location)

    def process(batch: DataFrame, batch_id: int) -> None:
        new = staging.stg_support_tickets(batch).dropDuplicates(["ticket_id"])
        have = spark.read.schema(staged_schema).parquet(table_location).select("ticket_id")
        new.join(have, "ticket_id", "left_anti").write.mode("append").parquet(table_location)

    _run(ticket_stream.writeStream.foreachBatch(process), checkpoint)
    return spark.read.schema(staged_schema).parquet(table_location)


def _exists(spark: SparkSession, location: str) -> bool:
    try:
        spark.read.parquet(location).limit(0).collect()
        return True
    except Exception:
        return False


# ---- running attempt counts per day and status ---------------------------------------

def stream_daily_attempt_counts(spark: SparkSession, log_stream: DataFrame,
                                work_dir: str) -> DataFrame:
    """Running attempts and distinct tickets per (UTC day, normalised status).

    The stateful stream counts attempts per (day, status, ticket); its state is
    spread over all tickets, so no single key holds a whole day. The day-level
    totals (attempts summed, tickets counted) are a small batch aggregation
    over the newest version of each key. Late rows update their own day.
    """
    keyed = log_stream.select(utc_date("extracted_at").alias("day"),
                              normalise_status("status").alias("extraction_status"),
                              "ticket_id")
    per_ticket = keyed.groupBy("day", "extraction_status", "ticket_id").agg(
        F.count(F.lit(1)).alias("attempts"))
    changes = os.path.join(work_dir, "changes")
    _run(_changes_writer(per_ticket, changes), os.path.join(work_dir, "checkpoint"))
    latest = latest_versions(spark, changes, ["day", "extraction_status", "ticket_id"])
    return latest.groupBy("day", "extraction_status").agg(
        F.sum("attempts").cast("long").alias("attempts"),
        F.count("ticket_id").cast("long").alias("tickets"))
