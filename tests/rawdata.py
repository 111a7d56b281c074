"""Small raw tables built inside the tests (made-up rows with odd values)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shopflow.sources.schemas import (
    RAW_ORDER_ITEMS,
    RAW_ORDERS,
    RAW_PRODUCTS,
    RAW_USERS,
    SUPPORT_TICKETS,
)

T0 = dt.datetime(2024, 1, 10, 12, 0, 0)


def money(x):
    return None if x is None else Decimal(str(x))


def users(spark):
    rows = [(1, "Ann", "Lee", "a@x.test", 30, " F ", "S", "1 Rd", "00001", "\tCity", " Kesmark ",
             money(1.5), money(2.5), "Search ", T0),
            (2, "Bo", "Ng", " ", 40, "m", None, None, None, None, "Zerathi", None, None, "search", T0)]
    return spark.createDataFrame(rows, RAW_USERS)


def products(spark):
    rows = [(10, money(40), money(90), " Jeans ", "Blue Jean", "ACME", " women ", " S-10", 1),
            (11, money(0), money(5), "Gift", "Gift Card", "acme", "Men", "S-11", 2),
            (12, None, money(30), None, "Mystery", None, "", "S-12", 3)]
    return spark.createDataFrame(rows, RAW_PRODUCTS)


def orders(spark):
    d = dt.timedelta(days=1)
    rows = [(100, 1, " Complete ", "F", T0, None, T0 + d, T0 + 2 * d, 2),
            (101, 2, "Returned", "M", T0, None, T0 + d, T0 + 2 * d, 2),
            (102, 1, "Complete", "F", T0, T0 + 5 * d, T0 + d, T0 + 2 * d, 1),
            (103, 1, "Cancelled", "F", T0, None, None, None, 2),
            (104, 2, "Processing", "M", T0, None, None, None, 1)]
    return spark.createDataFrame(rows, RAW_ORDERS)


def items(spark):
    def it(i, order, user, product, price):
        return (i, product, order, user, 1000 + i, "Complete", money(price), T0, None, None, None)
    rows = [it(1, 100, 1, 10, 100), it(2, 100, 1, 11, 100), it(3, 101, 2, 10, 30),
            it(4, 101, 2, 12, 20), it(5, 102, 1, 10, 50), it(6, 103, 1, 99, 10),
            it(7, 103, 2, 11, 5), it(8, 999, 1, 10, 60)]
    return spark.createDataFrame(rows, RAW_ORDER_ITEMS)


def tickets(spark, rows):
    return spark.createDataFrame(rows, SUPPORT_TICKETS)
