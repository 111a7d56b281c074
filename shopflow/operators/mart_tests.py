"""Tests of the marts before their release, declared as data and counted by Spark.

Every test counts the rows or values that break it, so one that fails hides no other. All tests of
a mart that look at single rows share one scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.sources.schemas import LABEL_VOCABULARIES, ORDER_STATUSES

#: The key of each mart: present in every row, and in no two rows the same.
KEYS = {"dim_customer": "user_id", "dim_product": "product_id", "fct_orders": "order_id", "fct_returns": "order_item_id",
        "fct_support_issues": "ticket_id"}
#: Columns whose values must exist in the column of the same name of another mart.
REFERENCES = (("fct_orders", "user_id", "dim_customer"), ("fct_support_issues", "user_id", "dim_customer"),
              ("fct_returns", "product_id", "dim_product"), ("fct_support_issues", "order_id", "fct_orders"))
#: Allowed values by mart and column.
VOCABULARIES = {"fct_orders": {"order_status": ORDER_STATUSES}, "fct_support_issues": LABEL_VOCABULARIES}


def run_tests(marts: dict[str, DataFrame]) -> DataFrame:
    """mart, column_name, test and failures of every declared test; 0 failures is a pass.

    unique counts repeated values, the others rows. NULL only breaks not_null.
    """
    found = []
    for mart, key in KEYS.items():
        table = marts[mart]
        counts = {(key, "not_null"): F.count_if(F.col(key).isNull())}
        for column, allowed in VOCABULARIES.get(mart, {}).items():
            counts[column, "accepted_values"] = F.count_if(~F.col(column).isin(*allowed))
        names = [f"_{i}" for i in range(len(counts))]
        cells = [F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("test"), F.col(n).alias("failures"))
                 for (c, t), n in zip(counts, names, strict=True)]
        one_scan = table.agg(*[count.alias(n) for count, n in zip(counts.values(), names, strict=True)])
        found.append(one_scan.select(F.inline(F.array(*cells))).select(F.lit(mart).alias("mart"), "*"))
        repeated = table.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        found.append(_failures(repeated, mart, key, "unique"))
    for mart, column, other in REFERENCES:
        known = marts[other].select(column).where(F.col(column).isNotNull()).distinct()
        lost = marts[mart].where(F.col(column).isNotNull()).join(known, column, "left_anti")
        found.append(_failures(lost, mart, column, "relationships"))
    return reduce(DataFrame.unionByName, found)


def _failures(rows: DataFrame, mart: str, column: str, test: str) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(mart).alias("mart"), F.lit(column).alias("column_name"), F.lit(test).alias("test"), "failures")
