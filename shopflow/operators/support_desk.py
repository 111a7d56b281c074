"""Reports on the work of the support desk: how long tickets take and which products cause them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import flag_count, normalise_status
from shopflow.operators.medians import grouped_report


def one_row_per_ticket(tickets: DataFrame, *columns: str) -> DataFrame:
    """ticket_id and ``columns`` of the staged tickets, each ticket once."""
    one = tickets.where(F.col("ticket_id").isNotNull()).groupBy("ticket_id").agg(F.min(F.struct(*columns)).alias("_t"))
    return one.select("ticket_id", "_t.*")


def hours_between(start: str, end: str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3.6e9)


def solved_runs(changes: DataFrame) -> DataFrame:
    """Per ticket with changes: solved, reopened, and solved_at.

    Changes are ordered by time, then id; those without a time are left out. A ticket is solved if its last
    change says so, since the first change of the unbroken run of 'solved' that ends its history.
    It was reopened if any other status follows a 'solved' one. All of this follows from the
    first and last change of each kind, so a ticket with very many changes is combined before the shuffle.
    """
    at = F.struct("changed_at", "change_id")
    done = F.coalesce(normalise_status("status") == "solved", F.lit(False))
    events = changes.where(F.col("ticket_id").isNotNull() & F.col("changed_at").isNotNull()).select("ticket_id", at.alias("at"), done.alias("done"))
    history = events.groupBy("ticket_id").agg(
        F.max(F.when(~F.col("done"), F.col("at"))).alias("last_other"),
        F.max(F.when(F.col("done"), F.col("at"))).alias("last_solved"),
        F.min(F.when(F.col("done"), F.col("at"))).alias("first_solved"))
    solved = F.col("last_solved").isNotNull() & F.coalesce(F.col("last_solved") > F.col("last_other"), F.lit(True))
    history = history.select("ticket_id", "last_other", solved.alias("solved"),
                             F.coalesce(F.col("last_other") > F.col("first_solved"), F.lit(False)).alias("reopened"))
    final = events.where("done").join(history.where("solved"), "ticket_id").where("last_other is null or at > last_other")
    since = final.groupBy("ticket_id").agg(F.min("at.changed_at").alias("solved_at"))
    return history.drop("last_other").join(since, "ticket_id", "left")


def support_handling_times(tickets: DataFrame, changes: DataFrame, extractions: DataFrame) -> DataFrame:
    """Tickets, solved and reopened ones, and hours until they were solved, per channel and priority.

    Takes the staged tickets, the log of status changes and the latest classifications.
    Tickets without changes count as unsolved; hours are negative if a change is dated before its ticket.
    """
    rows = (one_row_per_ticket(tickets, "channel", "created_at").join(solved_runs(changes), "ticket_id", "left")
            .join(extractions.select("ticket_id", "priority"), "ticket_id", "left")
            .withColumn("hours", hours_between("created_at", "solved_at")))
    measures = [F.count(F.lit(1)).alias("tickets"), flag_count("solved").alias("solved"), flag_count("reopened").alias("reopened"),
                F.avg("hours").alias("mean_hours")]
    return grouped_report(rows, ["channel", "priority"], measures, {"median_hours": "hours"})


def ticket_resolution_times(tickets: DataFrame, extractions: DataFrame) -> DataFrame:
    """Hours from a ticket's creation to its latest successful classification, per channel and issue type."""
    rows = (one_row_per_ticket(tickets, "channel", "created_at").join(extractions.select("ticket_id", "issue_type", "extracted_at"), "ticket_id")
            .withColumn("hours", hours_between("created_at", "extracted_at")))
    measures = [F.count(F.lit(1)).alias("tickets"), F.count("hours").alias("timed_tickets"), F.avg("hours").alias("mean_hours"),
                F.max("hours").alias("max_hours")]
    report = grouped_report(rows, ["channel", "issue_type"], measures, {"median_hours": "hours"})
    return report.select("channel", "issue_type", "tickets", "timed_tickets", "mean_hours", "median_hours", "max_hours")


def complaints_by_product(performance: DataFrame, items: DataFrame, tickets: DataFrame, extractions: DataFrame) -> DataFrame:
    """Per sold product: units, returns, tickets on its orders, and the issue that most of them have.

    A ticket belongs to every product of its order and counts once for each. Of equally
    frequent issues the first in alphabetical order is named.
    """
    held = items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    asked = one_row_per_ticket(tickets, "order_id").where(F.col("order_id").isNotNull())
    labelled = asked.join(extractions.select("ticket_id", "issue_type"), "ticket_id", "left")
    issues = labelled.join(held, "order_id").groupBy("product_id", "issue_type").agg(F.count(F.lit(1)).alias("n"))
    per_product = issues.groupBy("product_id").agg(
        F.sum("n").alias("tickets"),
        F.min(F.when(F.col("issue_type").isNotNull(), F.struct((-F.col("n")).alias("n"), "issue_type"))).alias("top"))
    return performance.where(F.col("product_id").isNotNull()).join(per_product, "product_id", "left").select(
        "product_id", "product_name", "items_sold", "returned_items", F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets"),
        F.col("top.issue_type").alias("top_issue_type"), F.coalesce(-F.col("top.n"), F.lit(0)).cast("long").alias("top_issue_tickets"))
