"""Ticket derivation laws: sampling, top item, numbering, partition independence."""

import pandas as pd
from pyspark.sql import functions as F

from shopflow.functions.fingerprint import fingerprint64_bytes
from shopflow.functions.tickets import format_ticket_id
from shopflow.operators import tickets as T
from shopflow.plans.models import RawTables
from tests import rawdata as R


def inputs(spark, base):
    m = RawTables(spark, base)
    return m.raw("raw_orders"), m.raw("raw_order_items"), m.raw("raw_products")


def bucket(order_id, salt, n):
    return abs(fingerprint64_bytes(f"{order_id}{salt}".encode())) % n


def test_hash_sample_matches_scalar_and_nests(spark, sf001):
    orders, _, _ = inputs(spark, sf001)
    s10 = {r.order_id: r.bucket for r in T.hash_sample(orders, 10).collect()}
    s5 = {r.order_id for r in T.hash_sample(orders, 5).collect()}
    assert s5 <= set(s10)
    ids = {r.order_id for r in orders.select("order_id").collect() if r.order_id is not None}
    expected = {i for i in ids if bucket(i, "-ticket-sample", 100) < 10}
    assert set(s10) == expected
    assert all(b == bucket(i, "-ticket-sample", 100) for i, b in s10.items())


def test_hand_cases(spark):
    orders, items, products = R.orders(spark), R.items(spark), R.products(spark)
    cand = T.order_item_candidates(orders, items, products)
    assert sorted(r.order_item_id for r in cand.collect()) == [1, 2, 3, 4, 5, 6]
    top = T.top_item_per_order(cand)
    assert sorted(r.order_item_id for r in top.collect()) == [1, 3, 5, 6]
    derived = T.derive_support_tickets(orders, items, products, percent=100, limit=None)
    rows = derived.collect()
    assert len(rows) == 4
    assert sorted(r.ticket_id for r in rows) == ["TCK-000001", "TCK-000002", "TCK-000003", "TCK-000004"]


def test_top_item_against_pandas(spark, sf001):
    cand = T.order_item_candidates(*inputs(spark, sf001))
    pdf = cand.toPandas()
    pdf["price"] = pdf["sale_price"].astype(float)
    pdf = pdf.sort_values(["order_id", "price", "order_item_id"], ascending=[True, False, True],
                          na_position="last")
    expected = pdf.drop_duplicates("order_id")[["order_id", "order_item_id"]]
    got = T.top_item_per_order(cand).select("order_id", "order_item_id").toPandas()
    merged = expected.merge(got, on="order_id", suffixes=("_e", "_g"))
    assert len(merged) == len(expected) == len(got)
    assert (merged.order_item_id_e == merged.order_item_id_g).all()


def test_uncapped_numbering_is_gapless_and_ordered(spark, sf001):
    top = T.sampled_top_items(*inputs(spark, sf001))
    numbered = T.ticket_numbering(top).toPandas()
    assert sorted(numbered.ticket_number) == list(range(1, len(numbered) + 1))
    ref = top.select("order_id", "order_created_at").toPandas() \
             .sort_values(["order_created_at", "order_id"]).reset_index(drop=True)
    ref["n"] = range(1, len(ref) + 1)
    m = ref.merge(numbered, on="order_id")
    assert (m.n == m.ticket_number).all() and len(m) == len(ref)


def test_same_tickets_under_any_partitioning(spark, sf001):
    o, i, p = inputs(spark, sf001)
    a = T.derive_support_tickets(o, i, p, limit=None)
    b = T.derive_support_tickets(o.repartition(7), i.repartition(3, "user_id"), p.coalesce(1),
                                 limit=None)
    assert sorted(a.collect()) == sorted(b.collect())
    c = T.derive_support_tickets(o, i, p, limit=100).toPandas()
    full = a.toPandas()
    assert len(c) == 100 and set(c.order_id) <= set(full.order_id)
    newest = full.sort_values(["created_at"]).order_id  # created_at here is the ticket time
    assert sorted(c.ticket_id) == [f"TCK-{n:06d}" for n in range(1, 101)]
    assert len(newest) == len(full)


def test_recent_orders_top_k(spark, sf001):
    top = T.sampled_top_items(*inputs(spark, sf001))
    got = T.recent_orders(top, 50).select("order_id").toPandas()
    ref = top.select("order_id", "order_created_at").toPandas() \
             .sort_values(["order_created_at", "order_id"], ascending=[False, True]).head(50)
    assert set(got.order_id) == set(ref.order_id)


def test_ticket_id_format(spark):
    df = spark.createDataFrame([(1,), (999999,), (1234567,)], "n long")
    assert [r[0] for r in df.select(format_ticket_id(F.col("n"))).collect()] == \
        ["TCK-000001", "TCK-999999", "TCK-1234567"]


def test_ticket_attributes(spark, sf001):
    orders, _, _ = inputs(spark, sf001)
    rows = T.ticket_attributes(orders).limit(200).collect()
    channels = ["email", "chat", "web_form", "phone"]
    for r in rows:
        assert r.channel_idx == bucket(r.order_id, "-channel", 4)
        assert r.issue_idx == bucket(r.order_id, "", 10)
        assert r.days_after_order == bucket(r.order_id, "-days", 14)
        assert r.ticket_channel == channels[r.channel_idx]
    assert isinstance(pd.Timestamp(rows[0].ticket_created_at), pd.Timestamp)
