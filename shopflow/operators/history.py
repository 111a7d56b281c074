"""What was known at a moment: totals over everything that happened to the same customer before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.text import flag_count, normalise_status, utc_date
from shopflow.operators.support_desk import one_row_per_ticket
from shopflow.plans.workspace import checkpoint_root


def totals_before(events: DataFrame, key: str, at: str, sums: list[str], latest: list[str]) -> DataFrame:
    """Per ``key`` and moment ``at`` with events, sums and maxima over the key's events strictly before it.

    Events of one moment are combined first. The moments are then dealt to tasks in order, so a
    key with very many of them is spread; each task starts from the totals of the tasks before it,
    which are one row per task and key. NULL where no earlier event has a value; rows without key or moment are left out.
    """
    checkpoint_root(events.sparkSession)
    totals = [F.sum(c).alias(c) for c in sums] + [F.max(c).alias(c) for c in latest]
    moments = events.where(F.col(key).isNotNull() & F.col(at).isNotNull()).groupBy(key, at).agg(*totals)
    placed = moments.repartitionByRange(key, at).withColumn("_part", F.spark_partition_id()).checkpoint()

    def earlier(window):
        so_far = window.rowsBetween(Window.unboundedPreceding, -1)
        return [F.sum(c).over(so_far).alias(c) for c in sums] + [F.max(c).over(so_far).alias(c) for c in latest]

    parts = placed.groupBy(key, "_part").agg(*totals)
    carried = parts.select(key, "_part", F.lit(None).cast("timestamp").alias(at), *earlier(Window.partitionBy(key).orderBy("_part")))
    in_order = Window.partitionBy(key, "_part").orderBy(F.col(at).asc_nulls_first())
    return placed.unionByName(carried).select(key, at, *earlier(in_order)).where(F.col(at).isNotNull())


def ticket_customer_history(tickets: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per ticket, its customer's orders, returns, spending and tickets before it came in.

    Takes the raw tables; repeated rows count once. Whatever is dated at or after the ticket
    doesn't count. Tickets without customer or time have no history.
    """
    def once(table: DataFrame, key: str, *columns: str) -> DataFrame:
        return table.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct("user_id", "created_at", *columns)).alias("r")).select(key, "r.*")

    one = F.lit(1).cast("long")
    asked, placed = once(tickets, "ticket_id"), once(orders, "order_id", "returned_at")
    returned = placed.where("returned_at is not null and created_at is not null")
    events = [
        placed.select("user_id", F.col("created_at").alias("at"), one.alias("earlier_orders"), F.col("created_at").alias("last_order_at")),
        returned.select("user_id", F.greatest("created_at", "returned_at").alias("at"), one.alias("earlier_returns")),
        once(items, "id", "sale_price").select("user_id", F.col("created_at").alias("at"), F.col("sale_price").alias("earlier_spend")),
        asked.select("user_id", F.col("created_at").alias("at"), one.alias("earlier_tickets")),
    ]
    timeline = events[0]
    for more in events[1:]:
        timeline = timeline.unionByName(more, allowMissingColumns=True)
    counts = ["earlier_orders", "earlier_returns", "earlier_tickets"]
    # Only customers with tickets are asked for.
    timeline = timeline.join(asked.select("user_id").distinct(), "user_id", "left_semi")
    before = totals_before(timeline, "user_id", "at", [*counts, "earlier_spend"], ["last_order_at"]).withColumnRenamed("at", "created_at")
    known = asked.where("user_id is not null and created_at is not null").join(before, ["user_id", "created_at"], "left")
    rows = known.unionByName(asked.where("user_id is null or created_at is null"), allowMissingColumns=True).fillna(0, counts)
    return rows.select("ticket_id", "user_id", "created_at", "earlier_orders", "earlier_returns", "last_order_at",
                       F.col("earlier_spend").cast("decimal(38,9)").alias("earlier_spend"), "earlier_tickets")


def support_backlog_by_day(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Tickets open at the end of each UTC day per channel, and how many joined or left since the day before.

    Takes the staged tickets and the log of status changes. A ticket is open from its first
    change on, except while its last change says 'solved'. Every day between the first and the
    last change has a row for every channel. Changes without a time are left out.
    """
    checkpoint_root(changes.sparkSession)
    is_open = ~F.coalesce(normalise_status("status") == "solved", F.lit(False))
    timed = changes.where(F.col("changed_at").isNotNull() & F.col("ticket_id").isNotNull())
    # The last change of each day is all that counts, so busy tickets are combined before the shuffle.
    evenings = timed.groupBy("ticket_id", utc_date("changed_at").alias("day")).agg(
        F.max(F.struct("changed_at", "change_id", is_open.alias("open"))).getField("open").alias("open"))
    was_open = F.coalesce(F.lag("open").over(Window.partitionBy("ticket_id").orderBy("day")), F.lit(False))
    moves = evenings.withColumn("was_open", was_open).join(one_row_per_ticket(tickets, "channel"), "ticket_id", "left")
    daily = moves.groupBy("channel", "day").agg(
        flag_count(F.col("open") & ~F.col("was_open")).alias("joined"), flag_count(~F.col("open") & F.col("was_open")).alias("left_backlog")).checkpoint()
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day")
    none = F.lit(0).cast("long")
    calendar = daily.select("channel").distinct().select("channel", days, none.alias("joined"), none.alias("left_backlog"))
    filled = calendar.unionByName(daily).groupBy("channel", "day").agg(F.sum("joined").alias("joined"), F.sum("left_backlog").alias("left_backlog"))
    so_far = Window.partitionBy("channel").orderBy("day")
    return filled.select("day", "channel", F.sum(F.col("joined") - F.col("left_backlog")).over(so_far).alias("open_tickets"), "joined", "left_backlog")
