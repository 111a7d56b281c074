"""Stored replies, retries, distilled labels, mart tests and the layered databases; all rows are made up."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from shopflow.operators import extraction as X
from shopflow.operators import mart_tests, ticket_classifier
from shopflow.plans import jobs, runs
from shopflow.plans.models import RawTables
from shopflow.plans.views import publish_staging_view
from shopflow.plans.warehouse import build_layered_warehouse
from shopflow.sources.schemas import SUPPORT_TICKETS
from shopflow.sources.sinks import read_attempt_log
from shopflow.streaming.jobs import classify_with_retries, numbered_attempts
from tests.compare import rows_of_spark

T0 = dt.datetime(2024, 1, 1)
GOOD = json.dumps({"issue_type": "other", "priority": "low", "refund_risk": "low", "root_cause": "unclear", "sentiment": "neutral", "confidence_score": 0.5})

# Replies per ticket in call order; None stands for a failed call.
ANSWERS = {"once": [GOOD], "third": ["no idea", None, GOOD, GOOD], "never": ["{}", None], "none": []}
EXPECTED = {("once", 1, "success"), ("third", 1, "failed"), ("third", 2, "failed"), ("third", 3, "success"),
            ("never", 1, "failed"), ("never", 2, "failed"), ("none", 1, "failed")}


def stored_replies(spark):
    rows = [(f"r{i}", t, reply, None if reply else "timeout", T0 + dt.timedelta(hours=i)) for t, a in ANSWERS.items() for i, reply in enumerate(a)]
    return X.StoredReplies(spark.createDataFrame(rows, "run_id string, ticket_id string, reply string, error string, replied_at timestamp"))


def tickets(spark, *names):
    return spark.createDataFrame([(n, 1, 1, T0, "chat", f"text of {n}") for n in names], SUPPORT_TICKETS)


def test_replay_leaves_failed_tickets_pending(spark, tmp_dir):
    log, all_tickets = os.path.join(tmp_dir, "log"), tickets(spark, *ANSWERS, "once")
    got = jobs.extract_incremental(spark, all_tickets, log, stored_replies(spark), tmp_dir, limit=None)
    assert {(r.ticket_id, r.status) for r in got.collect()} == {(t, s) for t, n, s in EXPECTED if n == 1}
    assert got.where("status = 'failed' and (error_message is null or issue_type is not null)").count() == 0
    pending = X.pending_tickets(all_tickets, read_attempt_log(spark, log))
    assert {r.ticket_id for r in pending.collect()} == {"third", "never", "none"}


@pytest.mark.parametrize("parts", [[("once", "third", "never", "none", "third")], [("none", "third"), ("third",), ("never", "once", "none")]])
def test_retries_do_not_depend_on_batches_or_restarts(spark, tmp_dir, parts):
    log, inbox, prefix = os.path.join(tmp_dir, "log"), os.path.join(tmp_dir, "inbox"), None
    for part in parts:
        tickets(spark, *part).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(SUPPORT_TICKETS).parquet(inbox)
        prefix = classify_with_retries(spark, stream, log, stored_replies(spark), os.path.join(tmp_dir, "progress"), os.path.join(tmp_dir, "calls"), prefix)
    got = numbered_attempts(spark, log, prefix).collect()
    assert len(got) == len(EXPECTED) and {(r.ticket_id, r.attempt, r.status) for r in got} == EXPECTED


class Unavailable:
    name = "unavailable"

    def client(self):
        return self

    def reply(self, text):
        raise RuntimeError("model unavailable")


def test_a_hosted_model_is_retried_a_few_times(spark, tmp_dir):
    tickets(spark, "a", "b").write.parquet(f"{tmp_dir}/inbox")
    stream = spark.readStream.schema(SUPPORT_TICKETS).parquet(f"{tmp_dir}/inbox")
    prefix = classify_with_retries(spark, stream, f"{tmp_dir}/log", Unavailable(), f"{tmp_dir}/progress", f"{tmp_dir}/calls", max_attempts=2)
    assert sorted((r.ticket_id, r.attempt) for r in numbered_attempts(spark, f"{tmp_dir}/log", prefix).collect()) == [("a", 1), ("a", 2), ("b", 1), ("b", 2)]


def test_distilled_labels_agree_with_the_rules(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = runs.run_distil_ticket_classifier(spark, base).checkpoint()
    pending = runs.run_pending_tickets(spark, base)
    rules = X.classify_tickets_offline(pending, "ticket_description").select("ticket_id", F.col("issue_type").alias("rule"))
    both = got.join(rules, "ticket_id")
    assert both.count() == got.count() == pending.count()
    assert both.where("issue_type = rule").count() >= 0.85 * both.count()
    assert got.where("probability is null or probability not between 0 and 1").count() == 0


def test_distilling_with_few_or_no_labels(spark, tmp_dir):
    all_tickets = tickets(spark, "a", "b", "c")
    log = spark.createDataFrame([("a", "success"), ("b", "failed")], "ticket_id string, status string")
    labels = X.classify_tickets_offline(all_tickets)
    got = jobs.distil_ticket_classifier(spark, all_tickets, log, labels, f"{tmp_dir}/one").collect()
    assert {(r.ticket_id, r.issue_type) for r in got} == {("b", "other"), ("c", "other")}
    assert jobs.distil_ticket_classifier(spark, all_tickets, log.where("false"), labels, f"{tmp_dir}/none").count() == 0


def test_each_planted_fault_is_counted(spark):
    label = "issue_type string, root_cause string, priority string, refund_risk string, sentiment string"
    marts = {
        "dim_customer": spark.createDataFrame([(1,), (1,), (2,), (None,)], "user_id long"),
        "dim_product": spark.createDataFrame([(5,)], "product_id long"),
        "fct_orders": spark.createDataFrame([(10, 1, "complete"), (10, 3, "Complete"), (11, None, None)], "order_id long, user_id long, order_status string"),
        "fct_returns": spark.createDataFrame([(20, 5), (21, 6), (None, None)], "order_item_id long, product_id long"),
        "fct_support_issues": spark.createDataFrame([("t", 2, 10, "other", "unclear", "low", "urgent", None), ("t", 9, 12, "late", "Sizing", "HIGH", "low", "sad")],
                                                    f"ticket_id string, user_id long, order_id long, {label}"),
    }
    got = {(r.mart, r.column_name, r.test): r.failures for r in mart_tests.run_tests(marts).collect()}
    faults = {k: n for k, n in got.items() if n}
    assert len(got) == 20 and faults == {
        ("dim_customer", "user_id", "unique"): 1, ("dim_customer", "user_id", "not_null"): 1, ("fct_orders", "order_id", "unique"): 1,
        ("fct_returns", "order_item_id", "not_null"): 1, ("fct_support_issues", "ticket_id", "unique"): 1, ("fct_orders", "user_id", "relationships"): 1,
        ("fct_support_issues", "user_id", "relationships"): 1, ("fct_returns", "product_id", "relationships"): 1, ("fct_support_issues", "order_id", "relationships"): 1,
        ("fct_orders", "order_status", "accepted_values"): 1, **{("fct_support_issues", c, "accepted_values"): 1
                                                                 for c in ("issue_type", "root_cause", "priority", "refund_risk", "sentiment")}}


@pytest.fixture
def growing(spark, odd, tmp_dir):
    """Raw tables of which the products can grow."""
    for name in ("raw_users", "raw_products", "raw_orders", "raw_order_items", "support_tickets", "extraction_attempts"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{tmp_dir}/{name}.parquet")
    return tmp_dir


def test_views_follow_the_raw_tables(spark, growing):
    view = publish_staging_view(spark, RawTables(spark, growing), "stg_products")
    before = view.count()
    spark.read.parquet(f"{growing}/raw_products.parquet").limit(40).write.mode("append").parquet(f"{growing}/raw_products.parquet")
    assert spark.sql("SELECT * FROM stg_products").count() == before + 40


def test_layers_hold_the_models(spark, growing):
    models = RawTables(spark, growing)
    expected = {"stg_ticket_extractions": models.stg_ticket_extractions, "int_order_items_enriched": models.enriched, "int_order_revenue": models.order_revenue,
                "int_product_performance": models.product_performance, "int_ticket_enriched_orders": models.ticket_enriched_orders, "fct_orders": models.fct_orders}
    layers = {"staging": "st", "intermediate": "im", "marts": "ma"}
    first = {tuple(map(str, r)) for r in build_layered_warehouse(spark, RawTables(spark, growing), f"{growing}/marts", **layers).collect()}
    for name, frame in expected.items():
        table = spark.table(f"{layers[{'stg': 'staging', 'int': 'intermediate', 'fct': 'marts'}[name[:3]]]}.{name}")
        assert table.columns == frame.columns and [f.dataType for f in table.schema] == [f.dataType for f in frame.schema]
        assert rows_of_spark(table) == rows_of_spark(frame)
    assert len(first) == 15
    again = {tuple(map(str, r)) for r in build_layered_warehouse(spark, RawTables(spark, growing), f"{growing}/marts", **layers).collect()}
    assert again == first
    before = {n: spark.table(n).count() for n in ("st.stg_products", "ma.dim_product")}
    spark.read.parquet(f"{growing}/raw_products.parquet").limit(40).write.mode("append").parquet(f"{growing}/raw_products.parquet")
    assert spark.sql("SELECT * FROM st.stg_products").count() == before["st.stg_products"] + 40
    assert spark.sql("SELECT * FROM ma.dim_product").count() == before["ma.dim_product"]


def test_orders_become_support_issues(spark, odd):
    got = runs.run_orders_to_support_issues(spark, odd)
    derived = runs.run_derive_support_tickets_uncapped(spark, odd)
    assert {r.ticket_id for r in got.select("ticket_id").collect()} == {r.ticket_id for r in derived.select("ticket_id").collect()}
    labels = ["issue_type", "priority", "refund_risk", "root_cause", "sentiment", "requires_human_review"]
    assert got.dropna(subset=labels).count() == got.count()
    assert got.select("ticket_id", *labels).distinct().count() == derived.count()
    assert got.where("is_high_priority != cast(priority = 'high' as int)").count() == 0
    first = rows_of_spark(got)
    assert rows_of_spark(runs.run_orders_to_support_issues(spark, odd)) == first


def test_learning_makes_every_label_once(spark, tmp_dir):
    made = spark.sparkContext.accumulator(0)

    def label(text):
        made.add(1)
        return "wrong_size" if "small" in text else "delivery_delay"

    # 60 made-up tickets of two kinds.
    rows = [(f"T{i}", f"shirt {i} is too {'small' if i % 2 else 'late'}") for i in range(60)]
    tickets = spark.createDataFrame(rows, "ticket_id string, ticket_text string")
    labelled = tickets.withColumn("issue_type", F.udf(label).asNondeterministic()("ticket_text"))
    assert ticket_classifier.train(labelled, tmp_dir) == 1.0
    assert made.value == len(rows)
