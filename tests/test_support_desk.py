"""Baskets, cohorts, handling times and complaints over small tables made up for the tests."""

import datetime as dt
import statistics
from itertools import combinations

from pyspark.sql import functions as F

from shopflow.operators.baskets import products_bought_together
from shopflow.operators.medians import grouped_report
from shopflow.operators.reports import customer_retention
from shopflow.operators.support_desk import complaints_by_product, solved_runs, support_handling_times

T0 = dt.datetime(2024, 1, 10, 12)


def hours(n):
    return T0 + dt.timedelta(hours=n)


def test_pairs_of_a_very_large_order_equal_brute_force(spark):
    orders = {1: set(range(1200)), 2: {3, 5, 7}, 3: {3, 5}, 4: {9}, 5: {3}}
    rows = [(o, p) for o, products in orders.items() for p in products] + [(2, 3), (2, 3), (2, None), (None, 5)]
    items = spark.createDataFrame(rows, "order_id long, product_id long")
    expected = {}
    for products in orders.values():
        for pair in combinations(sorted(products), 2):
            expected[pair] = expected.get(pair, 0) + 1
    alone = {p: sum(p in o for o in orders.values()) for p in range(1200)}
    got = products_bought_together(items, block=100).toPandas()
    assert len(got) == len(expected) and set(zip(got.product_a, got.product_b, got.orders_together)) == {(*k, n) for k, n in expected.items()}
    row = got[(got.product_a == 3) & (got.product_b == 5)].iloc[0]
    assert (row.orders_a, row.orders_b) == (alone[3], alone[5]) and abs(row.lift - 3 * 5 / (4 * 3)) < 1e-12
    assert products_bought_together(items.where("order_id = 4")).count() == 0


def test_medians_equal_the_library(spark):
    groups = {None: [5.0], "a": [1.0, 1.0, 1.0, 9.0], "b": [3.0, -2.5, 8.0, 4.0, 4.5], "c": [None], "d": [float(i % 97) for i in range(1000)]}
    rows = [(g, v) for g, values in groups.items() for v in values]
    got = grouped_report(spark.createDataFrame(rows, "g string, v double"), ["g"], [F.count(F.lit(1)).alias("n")], {"m": "v"}).collect()
    real = {g: [v for v in values if v is not None] for g, values in groups.items()}
    assert {r.g: (r.n, r.m) for r in got} == {g: (len(groups[g]), statistics.median(v) if v else None) for g, v in real.items()}


def test_solved_runs(spark):
    histories = {
        "never": ["open", "waiting"], "once": ["open", "solved"], "twice": ["open", " SOLVED", "solved\t"],
        "reopened": ["open", "solved", "open"], "again": ["solved", "open", "solved", "solved"], "null": ["solved", None, "solved"]}
    rows = [(i, t, s, hours(i)) for t, statuses in histories.items() for i, s in enumerate(statuses)]
    rows += [(9, "once", "open", None), (1, "twice", " SOLVED", hours(1))]
    # Changes at the same time are ordered by their number.
    rows += [(8, "tie", "solved", T0), (7, "tie", "open", T0)]
    changes = spark.createDataFrame(rows, "change_id long, ticket_id string, status string, changed_at timestamp")
    got = {r.ticket_id: (r.solved, r.reopened, r.solved_at) for r in solved_runs(changes).collect()}
    assert got == {"never": (False, False, None), "once": (True, False, hours(1)), "twice": (True, False, hours(1)),
                   "reopened": (False, True, None), "again": (True, True, hours(2)), "null": (True, True, hours(2)), "tie": (True, False, T0)}


def test_handling_times_without_changes(spark):
    tickets = spark.createDataFrame([("a", "chat", T0), ("a", "chat", T0), ("b", None, None)], "ticket_id string, channel string, created_at timestamp")
    changes = spark.createDataFrame([(1, "b", "solved", T0), (2, "x", "solved", T0)], "change_id long, ticket_id string, status string, changed_at timestamp")
    labels = spark.createDataFrame([("b", "high")], "ticket_id string, priority string")
    got = sorted((tuple(r) for r in support_handling_times(tickets, changes, labels).collect()), key=str)
    assert got == [("chat", None, 1, 0, 0, None, None), (None, "high", 1, 1, 0, None, None)]


def test_most_frequent_issue_of_a_product(spark):
    sold = spark.createDataFrame([(1, "one", 5, 0), (2, "two", 1, 1), (3, "three", 2, 0), (None, None, 1, 0)],
                                 "product_id long, product_name string, items_sold long, returned_items long")
    items = spark.createDataFrame([(10, 1), (10, 1), (11, 1), (12, 1), (12, 2), (None, 3)], "order_id long, product_id long")
    tickets = spark.createDataFrame([("a", 10), ("a", 10), ("b", 11), ("c", 12), ("d", None), ("e", 99)], "ticket_id string, order_id long")
    labels = spark.createDataFrame([("a", "wrong_size"), ("b", "other"), ("c", None)], "ticket_id string, issue_type string")
    got = {r.product_id: tuple(r)[4:] for r in complaints_by_product(sold, items, tickets, labels).collect()}
    assert got == {1: (3, "other", 1), 2: (1, None, 0), 3: (0, None, 0)}


def test_cohorts(spark):
    orders = [(1, dt.datetime(2023, 12, 31, 23), 10), (1, dt.datetime(2024, 2, 1), 5), (1, dt.datetime(2024, 2, 2), None), (2, dt.datetime(2023, 12, 1), None),
              (3, dt.datetime(2024, 2, 29), 7), (None, T0, 1), (4, None, 1)]
    fact = spark.createDataFrame(orders, "user_id long, order_created_at timestamp, total_order_revenue int")
    got = {(r.cohort_month.isoformat(), r.months_after): (r.cohort_size, r.customers, r.retention, r.revenue) for r in customer_retention(fact).collect()}
    assert got == {("2023-12-01", 0): (2, 2, 1.0, 10), ("2023-12-01", 2): (2, 1, 0.5, 5), ("2024-02-01", 0): (1, 1, 1.0, 7)}
