"""Upkeep of stored tables: bringing the order fact up to date, erasing customers, compacting the attempt log.

Every job writes its result beside what is there and only then switches names over to it,
so a run that fails part way leaves the old tables as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import sales
from shopflow.operators.joins import left_join_nonnull
from shopflow.plans.jobs import write_marts
from shopflow.plans.models import RawTables
from shopflow.plans.workspace import checkpoint_root
from shopflow.sources.raw import table_path
from shopflow.sources.sinks import read_attempt_log, write_log

FACT_KEY = ("order_id", "user_id")


def refresh_order_fact(spark: SparkSession, table: str, models: RawTables, new_orders: DataFrame, new_items: DataFrame, location: str) -> DataFrame:
    """Bring the order fact ``table`` up to date and return its new and changed rows.

    ``models`` reads the raw tables with the new rows in them; ``new_orders`` and ``new_items``
    are those rows alone. Only orders that they name are computed again. The table's files
    move to ``location``. Returned are the key, change ('added' or 'changed'), and status and revenue before and after.
    """
    checkpoint_root(spark)
    touched = new_orders.select("order_id").union(new_items.select("order_id")).where(F.col("order_id").isNotNull()).distinct().checkpoint()

    def of_touched(rows: DataFrame) -> DataFrame:
        return rows.join(touched, "order_id", "left_semi")

    enriched = sales.int_order_items_enriched(of_touched(models.stg_order_items), of_touched(models.stg_orders), models.stg_products, models.stg_users)
    after = sales.fct_orders(sales.int_order_revenue(enriched)).checkpoint()
    fact = spark.table(table)
    before = of_touched(fact).checkpoint()
    fact.join(touched, "order_id", "left_anti").select(*after.columns).unionByName(after).write.parquet(location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)

    old = before.select(F.struct(*after.columns).alias("old"))
    new = after.select(F.struct(*after.columns).alias("new"))
    same_key = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in FACT_KEY]
    changed = new.join(old, same_key, "left").where(~F.col("old").eqNullSafe(F.col("new")))
    return changed.select(*[f"new.{k}" for k in FACT_KEY], F.when(F.col("old").isNull(), "added").otherwise("changed").alias("change"),
                          F.col("old.order_status").alias("old_status"), F.col("new.order_status").alias("new_status"),
                          F.col("old.total_order_revenue").alias("old_revenue"), F.col("new.total_order_revenue").alias("new_revenue"))


# What a customer leaves behind: tables keyed by the customer, by their tickets, and sales that stay without a name.
SALES = {"raw_orders": "order_id", "raw_order_items": "id"}
TICKET_LOGS = ("extraction_attempts", "model_replies", "ticket_status_changes")


def _marked(table: DataFrame, key: str, gone: DataFrame, spread_by: str) -> DataFrame:
    """``table`` with a flag ``_gone`` on the rows whose ``key`` is among ``gone``."""
    flags = gone.select(F.col(gone.columns[0]).alias(key), F.lit(True).alias("_gone"))
    return left_join_nonnull(table, flags, key, spread_by).select(*table.columns, F.coalesce("_gone", F.lit(False)).alias("_gone"))


def erase_customers(spark: SparkSession, base_dir: str, customers: DataFrame, target: str, marts_dir: str) -> DataFrame:
    """Write the raw tables to ``target`` without ``customers`` (user_id), and build the marts from them.

    Customers, their tickets and all that was logged on these go. Orders and items stay, with
    NULL for the customer, so sales figures keep their sums. Products are copied as they are. Returns per table its rows
    before, rows removed, and rows that lost their customer, counted in what was written.
    """
    checkpoint_root(spark)
    people = customers.select("user_id").where(F.col("user_id").isNotNull()).distinct().checkpoint()
    names = ("raw_users", "support_tickets", *TICKET_LOGS, *SALES)
    tables = {n: spark.read.parquet(table_path(base_dir, n)) for n in names}
    tickets = _marked(tables["support_tickets"], "user_id", people, "ticket_id").checkpoint()
    asked = tickets.where(F.col("_gone") & F.col("ticket_id").isNotNull()).select("ticket_id").distinct().checkpoint()
    marked = {"raw_users": _marked(tables["raw_users"], "id", people, "created_at"), "support_tickets": tickets}
    marked |= {n: _marked(tables[n], "ticket_id", asked, "ticket_id") for n in TICKET_LOGS}
    kept = {n: rows.where(~F.col("_gone")).drop("_gone") for n, rows in marked.items()}
    for name, row_id in SALES.items():
        rows = _marked(tables[name], "user_id", people, row_id)
        kept[name] = rows.withColumn("user_id", F.when(~F.col("_gone"), F.col("user_id"))).drop("_gone")
    report = None
    for name, rows in kept.items():
        rows.write.parquet(table_path(target, name))
        unnamed = F.count_if(F.col("user_id").isNull()) if name in SALES else F.lit(0)
        sides = [side.agg(F.count(F.lit(1)).alias("n"), unnamed.alias("unnamed")).select(F.lit(sign).alias("sign"), "n", "unnamed")
                 for sign, side in ((1, tables[name]), (-1, spark.read.parquet(table_path(target, name))))]
        counts = sides[0].union(sides[1]).agg(
            F.lit(name).alias("table_name"), F.max(F.when(F.col("sign") == 1, F.col("n"))).alias("rows_before"),
            F.sum(F.col("sign") * F.col("n")).alias("removed_rows"), F.sum(-F.col("sign") * F.col("unnamed")).cast("long").alias("changed_rows"))
        report = counts if report is None else report.union(counts)
    spark.read.parquet(table_path(base_dir, "raw_products")).write.parquet(table_path(target, "raw_products"))
    write_marts(spark, RawTables(spark, target), marts_dir)
    return report


def compact_attempt_log(spark: SparkSession, location: str, target: str, view: str = "attempt_log") -> DataFrame:
    """Write the log at ``location`` to ``target`` with each distinct row once and few files per day.

    ``view`` then names the compacted log; later attempts are appended to ``target``. The old
    files stay. Returns the rows per extracted_date before and after.
    """
    log = read_attempt_log(spark, location)
    write_log(log.distinct(), target)
    columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in log.schema)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM parquet.`{target}`")
    sides = log.select("extracted_date", F.lit(1).alias("b"), F.lit(0).alias("a")).union(
        read_attempt_log(spark, target).select("extracted_date", F.lit(0), F.lit(1)))
    return sides.groupBy("extracted_date").agg(F.sum("b").alias("rows_before"), F.sum("a").alias("rows_after"))
