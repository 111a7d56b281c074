"""Customer histories and the ticket backlog, against DuckDB statements and small made-up rows."""

import datetime as dt

import pytest

from shopflow.operators import history, history_sql
from shopflow.plans import runs
from tests.compare import assert_same, data_dir, duck

T0 = dt.datetime(2024, 1, 10, 12)


def day(n):
    return T0 + dt.timedelta(days=n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_history(spark, folder):
    assert_same(runs.run_ticket_customer_history(spark, data_dir(folder)), duck(data_dir(folder)), history_sql.TICKET_CUSTOMER_HISTORY_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backlog(spark, folder):
    assert_same(runs.run_support_backlog_by_day(spark, data_dir(folder)), duck(data_dir(folder)), history_sql.SUPPORT_BACKLOG_BY_DAY_SQL)


def test_totals_of_one_very_busy_key(spark):
    rows = [(1, day(i // 2), i, i) for i in range(4000)] + [(2, T0, None, None), (2, day(1), 5, None), (2, day(2), None, 1), (None, T0, 1, 1), (3, None, 1, 1)]
    events = spark.createDataFrame(rows, "who long, at timestamp, n long, top long")
    got = {(r.who, r.at): (r.n, r.top) for r in history.totals_before(events, "who", "at", ["n"], ["top"]).collect()}
    busy = {(1, day(d)): (sum(range(2 * d)) if d else None, 2 * d - 1 if d else None) for d in range(2000)}
    assert got == busy | {(2, T0): (None, None), (2, day(1)): (None, None), (2, day(2)): (5, None)}


def test_backlog_of_a_reopened_ticket(spark):
    tickets = spark.createDataFrame([("a", "chat"), ("a", "chat"), ("b", None)], "ticket_id string, channel string")
    rows = [(1, "a", "open", day(0)), (2, "a", "solved", day(1)), (3, "a", None, day(3)), (4, "b", "open", day(1)), (5, "b", " Solved", day(1)), (6, "x", "new", None)]
    changes = spark.createDataFrame(rows, "change_id long, ticket_id string, status string, changed_at timestamp")
    got = {(r.day.day, r.channel): tuple(r)[2:] for r in history.support_backlog_by_day(tickets, changes).collect()}
    assert got == {(10, "chat"): (1, 1, 0), (11, "chat"): (0, 0, 1), (12, "chat"): (0, 0, 0), (13, "chat"): (1, 1, 0), **{(d, None): (0, 0, 0) for d in range(10, 14)}}
    assert history.support_backlog_by_day(tickets, changes.where("changed_at is null")).count() == 0
