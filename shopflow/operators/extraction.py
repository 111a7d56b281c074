"""Ticket classification: pending work, model calls, reply validation, attempt rows.

Model calls run inside ``mapInPandas``: each task opens one client and sends
its tickets through it, so no row ever passes through the driver and no client
is built per row. Validation is native JSON and vocabulary checks.
"""

from __future__ import annotations

import json
import os
import time
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from typing import Iterator, Protocol

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.deploy import ship_to_workers
from shopflow.functions import rules
from shopflow.functions.text import trim_ws, utc_date
from shopflow.sources.schemas import LABEL_FIELDS, LABEL_VOCABULARIES

REPLY_SCHEMA = "ticket_id string, reply string, error string, replied_at timestamp"
MAX_ERROR_CHARS = 1000
REPLY_FIELDS = LABEL_FIELDS + ("confidence_score",)

LOG_COLUMNS = (
    "run_id", "ticket_id", "extraction_model", "issue_type", "priority", "refund_risk",
    "root_cause", "sentiment", "confidence_score", "status", "error_message", "extracted_at",
    "extracted_date",
)

# The instructions sent with every ticket: the labels and how to choose them.
RUBRIC = """You label customer support tickets for an online clothing shop.
Answer with one JSON object and nothing else, with exactly these keys:
issue_type, priority, refund_risk, root_cause, sentiment, confidence_score.
issue_type is one of: delivery_delay, tracking_issue, damaged_package, missing_item, wrong_item,
wrong_size, poor_quality, not_as_described, return_request, refund_request, payment_issue,
customer_service, cancellation_request, other. Use other only when nothing else fits.
root_cause is one of: logistics, product_quality, sizing, payment, warehouse_error,
support_process, unclear. Use unclear only when nothing else fits.
priority is high for a deadline, an unusable product, missing, wrong or damaged goods, a refund
or chargeback threat, anger, repeated failures or legal threats; medium when action is needed
without urgency; low for a simple question or status check.
refund_risk is high when the customer asks to refund, return or cancel, reports missing, wrong,
damaged, poor or misdescribed goods, a long delay or strong dissatisfaction; medium for milder
dissatisfaction; low when there is no refund signal.
sentiment is positive when satisfied or planning to order again, negative when dissatisfied,
neutral otherwise.
confidence_score is a number between 0 and 1."""


class ModelClient(Protocol):
    def reply(self, text: str) -> str:
        """Return the model's raw answer for one ticket text; raise when the call fails."""


class ModelBackend(Protocol):
    name: str

    def client(self) -> ModelClient:
        """Open a client; called once per task on the executor."""


class OfflineRulesBackend:
    """Deterministic stand-in model: answers with the offline keyword rules as JSON."""

    name = rules.OFFLINE_MODEL_NAME

    def client(self) -> "OfflineRulesBackend":
        return self

    def reply(self, text: str) -> str:
        return rules.offline_reply(text)


class ChatCompletionsBackend:
    """A hosted chat model behind an HTTP chat-completions endpoint.

    ``url`` is the full endpoint; the API key is read on the executor from the
    environment variable named by ``api_key_env``. Each call sends the rubric
    and the ticket text only.
    """

    def __init__(self, url: str, model: str, api_key_env: str = "MODEL_API_KEY",
                 timeout: float = 60.0, temperature: float = 0.0):
        self.url = url
        self.name = model
        self.api_key_env = api_key_env
        self.timeout = timeout
        self.temperature = temperature

    def client(self) -> "_ChatClient":
        return _ChatClient(self, os.environ.get(self.api_key_env, ""))


class _ChatClient:
    def __init__(self, backend: ChatCompletionsBackend, key: str):
        self.backend = backend
        self.headers = {"Content-Type": "application/json"}
        if key:
            self.headers["Authorization"] = f"Bearer {key}"

    def reply(self, text: str) -> str:
        body = json.dumps({
            "model": self.backend.name,
            "temperature": self.backend.temperature,
            "messages": [{"role": "system", "content": RUBRIC},
                         {"role": "user", "content": text}],
        }).encode("utf-8")
        req = urllib.request.Request(self.backend.url, data=body, headers=self.headers,
                                     method="POST")
        with urllib.request.urlopen(req, timeout=self.backend.timeout) as resp:
            payload = json.loads(resp.read().decode("utf-8"))
        return payload["choices"][0]["message"]["content"]


class StoredReplies:
    """A model whose answers are stored rows: a ticket's i-th call gets its i-th reply.

    ``replies`` has run_id, ticket_id, reply, error and replied_at. A ticket's replies are
    ordered by time, then run, reply and error, NULL first. A call beyond the last one
    fails. Calls are answered by a join, so no reply passes through Spark's driver.
    """

    name = "stored-replies"

    def __init__(self, replies: DataFrame):
        order = Window.partitionBy("ticket_id").orderBy("replied_at", "run_id", "reply", "error")
        self.replies = replies.select("ticket_id", "reply", "error", F.row_number().over(order).alias("attempt"))

    def answers(self, calls: DataFrame) -> DataFrame:
        """ticket_id, reply, error and time of every call; without ``attempt`` it is the first one."""
        calls = calls.select("ticket_id", F.col("attempt") if "attempt" in calls.columns else F.lit(1).alias("attempt"))
        found = calls.join(self.replies.withColumn("_stored", F.lit(True)), ["ticket_id", "attempt"], "left")
        error = F.when(F.col("_stored").isNull(), F.concat(F.lit("no stored reply for call "), "attempt")).otherwise(F.col("error"))
        return found.select("ticket_id", "reply", error.alias("error"), F.current_timestamp().alias("replied_at"))

    def unused(self, calls: DataFrame) -> DataFrame:
        """Those of ``calls`` that have a stored reply."""
        return calls.join(self.replies.select("ticket_id", "attempt"), ["ticket_id", "attempt"], "left_semi")


def pending_tickets(tickets: DataFrame, log: DataFrame) -> DataFrame:
    """Raw tickets with text and no logged attempt whose status is exactly 'success'.

    Empty or blank text counts as present. A ticket repeated in the input
    appears once. Both sides are keyed by ticket_id, so the de-duplication and
    the anti-join share one shuffle.
    """
    t = (tickets.where(F.col("ticket_id").isNotNull() & F.col("ticket_text").isNotNull())
                .select("ticket_id", F.col("ticket_text").alias("ticket_description"))
                .dropDuplicates(["ticket_id"]))
    done = log.where(F.col("status") == F.lit("success")).select("ticket_id")
    return t.join(done, "ticket_id", "left_anti")


def pending_batch(pending: DataFrame, limit: int | None = 50) -> DataFrame:
    """The ``limit`` pending tickets with the smallest ids (binary string order)."""
    if limit is None:
        return pending
    return pending.orderBy("ticket_id").limit(limit)


def classify_tickets_offline(tickets: DataFrame, text_col: str = "ticket_text") -> DataFrame:
    """Label each distinct ticket with text by the offline rules (native expression)."""
    t = (tickets.where(F.col("ticket_id").isNotNull() & F.col(text_col).isNotNull())
                .select("ticket_id", text_col).dropDuplicates(["ticket_id"]))
    return t.select("ticket_id", rules.offline_labels(text_col).alias("_l")).select(
        "ticket_id", "_l.issue_type", "_l.root_cause", "_l.priority", "_l.refund_risk",
        "_l.sentiment", "_l.confidence_score")


def _call_partition(backend: ModelBackend, text_col: str, in_flight: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = backend.client()

        def call(text: str) -> tuple[str | None, str | None, int]:
            try:
                answer = client.reply(text), None
            except Exception as exc:  # one failed call never stops the others
                answer = None, f"{type(exc).__name__}: {exc}"
            return *answer, time.time_ns() // 1000

        with ThreadPoolExecutor(in_flight) as pool:
            for pdf in batches:
                rows = list(pool.map(call, pdf[text_col]))
                yield pd.DataFrame({"ticket_id": pdf["ticket_id"].values, "reply": [r[0] for r in rows],
                                    "error": [r[1] for r in rows], "replied_us": [r[2] for r in rows]})
    return run


def classify_tickets(tickets: DataFrame, backend: ModelBackend | StoredReplies,
                     text_col: str = "ticket_description",
                     partitions: int | None = None, in_flight: int = 1) -> DataFrame:
    """One model call per ticket; returns ticket_id, reply, error and the reply time.

    Exactly one of reply and error is set. Calls are slow however small the texts are, so
    tickets are dealt to ``partitions`` tasks by number (by default twice the cores), each with
    up to ``in_flight`` calls at a time; more than one needs a client that allows it. The
    plan is lazy: write the result once (``stage_replies``) before using it twice, or every
    action calls the model again. ``StoredReplies`` answers all calls by one join instead.
    """
    if isinstance(backend, StoredReplies):
        return backend.answers(tickets)
    ship_to_workers(tickets.sparkSession)
    partitions = partitions or 2 * tickets.sparkSession.sparkContext.defaultParallelism
    calls = tickets.select("ticket_id", text_col).repartition(partitions).mapInPandas(
        _call_partition(backend, text_col, in_flight), "ticket_id string, reply string, error string, replied_us long")
    return calls.select("ticket_id", "reply", "error", F.timestamp_micros("replied_us").alias("replied_at"))


def stage_replies(replies: DataFrame, location: str) -> DataFrame:
    """Write model replies once to a run's staging folder and read them back."""
    replies.write.mode("errorifexists").parquet(location)
    return replies.sparkSession.read.schema(REPLY_SCHEMA).parquet(location)


NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_FENCE = r"(?s)^```(?:json|JSON)?[ \t]*\r?\n?(.*?)\s*```$"


def reply_body(reply) -> F.Column:
    """The reply without surrounding white space and an optional Markdown code fence."""
    body = trim_ws(reply)
    return F.when(body.rlike(r"(?s)^```.*```$"), trim_ws(F.regexp_extract(body, _FENCE, 1))) \
            .otherwise(body)


def validate_extractions(replies: DataFrame, with_call_error: bool = False) -> DataFrame:
    """Mark each reply success or failed and extract its six validated values.

    Valid: one JSON object holding all six keys (extra keys ignored), each label
    NULL or exactly one vocabulary value, confidence a number or numeric string
    in [0, 1]. A call error, NULL reply or any failed check gives status
    'failed', six NULLs and an error message of at most 1,000 characters.
    """
    body = F.col("_body")
    keys = F.col("_keys")
    df = replies.withColumn("_body", reply_body(F.col("reply"))).withColumn(
        "_keys", F.json_object_keys(body))
    listed = F.concat(F.lit("["), body, F.lit("]"))
    is_object = (body.startswith("{") & keys.isNotNull() & F.try_parse_json(listed).isNotNull()
                 & (F.json_array_length(listed) == 1))
    value = {k: F.get_json_object(body, f"$.{k}") for k in REPLY_FIELDS}
    missing = F.filter(F.array(*[F.lit(k) for k in REPLY_FIELDS]),
                       lambda k: ~F.array_contains(keys, k))
    bad_labels = F.filter(
        F.array(*[F.when(value[k].isNotNull() & ~value[k].isin(*LABEL_VOCABULARIES[k]), F.lit(k))
                  for k in LABEL_FIELDS]),
        lambda k: k.isNotNull())
    conf = F.when(value["confidence_score"].rlike(NUMBER), value["confidence_score"]).try_cast("double")
    conf_ok = conf.isNotNull() & ~F.isnan(conf) & conf.between(0.0, 1.0)
    problem = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("reply").isNull(), F.lit("empty reply: the model returned nothing"))
        .when(~is_object, F.lit("reply is not a single JSON object"))
        .when(F.size(missing) > 0, F.concat(F.lit("missing keys: "), F.array_join(missing, ", ")))
        .when(F.size(bad_labels) > 0,
              F.concat(F.lit("value outside the vocabulary for: "), F.array_join(bad_labels, ", ")))
        .when(~conf_ok, F.lit("confidence_score must be a number between 0 and 1"))
    )
    df = df.withColumn("_problem", F.substring(problem, 1, MAX_ERROR_CHARS))
    ok = F.col("_problem").isNull()
    keep = [c for c in ("run_id", "ticket_id", "replied_at") if c in replies.columns]
    return df.select(
        *keep,
        F.when(ok, F.lit("success")).otherwise(F.lit("failed")).alias("status"),
        *[F.when(ok, value[k]).alias(k) for k in LABEL_FIELDS],
        F.when(ok, conf).alias("confidence_score"),
        F.col("_problem").alias("error_message"),
        *([(F.col("error").isNotNull() | F.col("reply").isNull()).alias("call_error")]
          if with_call_error else []),
    )


def attempt_records(validated: DataFrame, model: str, run_id: str | None = None) -> DataFrame:
    """One attempt-log row per validated reply, stamped with run, model and reply time."""
    rid = F.lit(run_id) if run_id is not None else F.col("run_id")
    return validated.select(
        rid.cast("string").alias("run_id"), "ticket_id", F.lit(model).alias("extraction_model"),
        *LABEL_FIELDS, "confidence_score", "status", "error_message",
        F.col("replied_at").alias("extracted_at"),
        utc_date("replied_at").alias("extracted_date"),
    )


def offline_attempt_records(pending: DataFrame, run_id: str, text_col: str = "ticket_description",
                            stamp=None) -> DataFrame:
    """Successful attempt rows from the native offline rules (they never fail)."""
    ts = stamp if stamp is not None else F.current_timestamp()
    labelled = pending.select("ticket_id", rules.offline_labels(text_col).alias("_l"))
    return labelled.select(
        F.lit(run_id).alias("run_id"), "ticket_id",
        F.lit(rules.OFFLINE_MODEL_NAME).alias("extraction_model"),
        *[F.col(f"_l.{k}").alias(k) for k in LABEL_FIELDS],
        F.col("_l.confidence_score").alias("confidence_score"),
        F.lit("success").alias("status"), F.lit(None).cast("string").alias("error_message"),
        ts.alias("extracted_at"), utc_date(ts).alias("extracted_date"),
    )
