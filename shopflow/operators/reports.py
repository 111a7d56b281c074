"""Reports over the marts, the support models and the classification log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.text import flag_count, utc_date, utc_month
from shopflow.operators.staging import latest_attempt_order
from shopflow.sources.schemas import LABEL_FIELDS


def _ratio(a, b):
    return F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))


def revenue_by_month(orders_fact: DataFrame) -> DataFrame:
    """Monthly order count, cost, revenue, margin, items, returns and cancellations."""
    return orders_fact.groupBy(utc_month("order_created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_order_cost").cast("decimal(38,9)").alias("cost"),
        F.sum("total_order_revenue").cast("decimal(38,9)").alias("revenue"),
        F.sum("total_order_margin").cast("decimal(38,9)").alias("margin"),
        F.sum("order_items_count").cast("long").alias("items"),
        flag_count("is_returned_order").alias("returned_orders"),
        flag_count("is_cancelled_order").alias("cancelled_orders"),
    )


def revenue_by_country_source(revenue: DataFrame) -> DataFrame:
    """Order count, revenue, margin and returns per customer country and traffic source."""
    return revenue.groupBy("user_country", "traffic_source").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_order_revenue").cast("decimal(38,9)").alias("revenue"),
        F.sum("total_order_margin").cast("decimal(38,9)").alias("margin"),
        flag_count("is_returned_order").alias("returned_orders"),
    )


def return_rate_by_category(enriched: DataFrame) -> DataFrame:
    """Items sold, returned, return rate and revenue per department and category."""
    return enriched.groupBy("department", "product_category").agg(
        F.count(F.lit(1)).alias("items_sold"),
        flag_count("is_returned").alias("returned_items"),
        F.sum("sale_price").alias("revenue"),
    ).select("department", "product_category", "items_sold", "returned_items",
             _ratio("returned_items", "items_sold").alias("return_rate"), "revenue")


def brand_performance(product_performance: DataFrame) -> DataFrame:
    """Revenue, margin, units, returns and product count per brand."""
    return product_performance.groupBy("product_brand").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("total_revenue").cast("decimal(38,9)").alias("revenue"),
        F.sum("total_profit_margin").cast("decimal(38,9)").alias("margin"),
        F.sum("items_sold").cast("long").alias("items_sold"),
        F.sum("returned_items").cast("long").alias("returned_items"),
    ).select("product_brand", "products", "revenue", "margin", "items_sold", "returned_items",
             _ratio("returned_items", "items_sold").alias("return_rate"))


def top_products_by_revenue(product_performance: DataFrame, n: int = 100) -> DataFrame:
    """The n products with the highest revenue, ranked 1..n (product id breaks ties)."""
    top = (product_performance
           .where(F.col("product_id").isNotNull() & F.col("total_revenue").isNotNull())
           .orderBy(F.col("total_revenue").desc(), F.col("product_id").asc())
           .limit(n))
    w = Window.orderBy(F.col("total_revenue").desc(), F.col("product_id").asc())
    return top.select(F.row_number().over(w).cast("long").alias("rank"), "product_id",
                      "product_name", "total_revenue", "items_sold")


def customer_order_summary(orders_fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer: orders, revenue, margin, returns, first and last order, country, source.

    The order fact has one row per (order, user), so per user every row is a
    distinct order and plain counts equal distinct counts.
    """
    per_user = orders_fact.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_order_revenue").cast("decimal(38,9)").alias("revenue"),
        F.sum("total_order_margin").cast("decimal(38,9)").alias("margin"),
        flag_count("is_returned_order").alias("returned_orders"),
        F.min("order_created_at").alias("first_order_at"),
        F.max("order_created_at").alias("last_order_at"),
    )
    who = customers.groupBy("user_id").agg(F.min("country").alias("country"),
                                           F.min("traffic_source").alias("traffic_source"))
    return per_user.join(who, "user_id", "left").select(
        "user_id", "country", "traffic_source", "orders", "revenue", "margin", "returned_orders",
        "first_order_at", "last_order_at")


def customer_retention(orders_fact: DataFrame) -> DataFrame:
    """Per month of first order and months since: customers who ordered again, their share and revenue.

    Orders are combined per customer and month first, so the first month is then looked up
    among at most as many rows as there are months, however many orders a customer has.
    """
    known = orders_fact.where(F.col("user_id").isNotNull() & F.col("order_created_at").isNotNull())
    months = known.groupBy("user_id", utc_month("order_created_at").alias("month")).agg(F.sum("total_order_revenue").alias("revenue"))
    joined = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    after = F.round(F.months_between("month", "cohort_month")).cast("long")
    cells = joined.groupBy("cohort_month", after.alias("months_after")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast("decimal(38,9)").alias("revenue"))
    sizes = cells.where("months_after = 0").select("cohort_month", F.col("customers").alias("cohort_size"))
    return cells.join(sizes, "cohort_month").select(
        "cohort_month", "months_after", "cohort_size", "customers", _ratio("customers", "cohort_size").alias("retention"), "revenue")


def issue_mix_by_type(support_issues: DataFrame) -> DataFrame:
    """Issue counts per issue type and root cause with negative, risk, priority, review counts."""
    return support_issues.groupBy("issue_type", "root_cause").agg(
        F.sum("issue_count").cast("long").alias("issues"),
        F.sum("is_negative_sentiment").cast("long").alias("negative"),
        F.sum("is_high_refund_risk").cast("long").alias("high_refund_risk"),
        F.sum("is_high_priority").cast("long").alias("high_priority"),
        flag_count("requires_human_review").alias("needs_review"),
    )


def support_issues_by_order_status(support_issues: DataFrame) -> DataFrame:
    """Issue counts, distinct tickets and linked order revenue per order status and issue type."""
    return support_issues.groupBy("order_status", "issue_type").agg(
        F.sum("issue_count").cast("long").alias("issues"),
        F.count_distinct("ticket_id").alias("distinct_tickets"),
        F.sum("total_order_revenue").cast("decimal(38,9)").alias("order_revenue"),
        flag_count("is_returned_order").alias("returned"),
        flag_count("is_cancelled_order").alias("cancelled"),
    )


def ticket_volume_by_day_channel(tickets: DataFrame) -> DataFrame:
    """Daily distinct tickets per channel, with the number lacking text.

    A repeated ticket counts once, from its row with the smallest created_at,
    then the smallest channel.
    """
    w = Window.partitionBy("ticket_id").orderBy(F.col("created_at").asc_nulls_last(),
                                                F.col("channel").asc_nulls_last(),
                                                F.col("ticket_description").asc_nulls_last())
    one = tickets.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return one.groupBy(utc_date("created_at").alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("ticket_description").isNull()).cast("long").alias("without_text"),
    )


def revenue_at_risk(ticket_orders: DataFrame) -> DataFrame:
    """Order revenue behind high refund-risk tickets, per issue type.

    Revenue is summed once per distinct (order, revenue) pair of the group, so an
    order named by several risky tickets counts once per revenue row.
    """
    risky = ticket_orders.where(F.col("refund_risk") == "high")
    counts = risky.groupBy("issue_type").agg(
        F.count_distinct("ticket_id").alias("tickets"),
        F.count_distinct("order_id").alias("orders"))
    money = (risky.select("issue_type", "order_id", "total_order_revenue").distinct()
                  .groupBy("issue_type")
                  .agg(F.sum("total_order_revenue").cast("decimal(38,9)").alias("revenue_at_risk")))
    return counts.join(money, counts["issue_type"].eqNullSafe(money["issue_type"]), "left").select(
        counts["issue_type"], "tickets", "orders", "revenue_at_risk")


def review_queue(ticket_orders: DataFrame) -> DataFrame:
    """Tickets whose latest successful classification is below the review threshold."""
    return ticket_orders.where(F.col("requires_human_review")).groupBy("ticket_id").agg(
        F.min("issue_type").alias("issue_type"),
        F.min("priority").alias("priority"),
        F.max("confidence_score").alias("confidence_score"),
        F.max("total_order_revenue").alias("order_revenue"),
    )


def extraction_run_summary(typed: DataFrame) -> DataFrame:
    """Per run: model, attempts, successes, failures, distinct tickets and time span."""
    status = F.col("extraction_status")
    return typed.groupBy("run_id").agg(
        F.min("extraction_model").alias("extraction_model"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(status == "success").cast("long").alias("successes"),
        F.count_if(status == "failed").cast("long").alias("failures"),
        F.count_distinct("ticket_id").alias("distinct_tickets"),
        F.min("extracted_at").alias("first_at"),
        F.max("extracted_at").alias("last_at"),
    )


def failed_ticket_backlog(typed: DataFrame, tickets: DataFrame) -> DataFrame:
    """Tickets with failed attempts and no success: counts, times, latest error, known ticket."""
    failed = F.col("extraction_status") == "failed"
    per = typed.groupBy("ticket_id").agg(
        F.count_if(F.col("extraction_status") == "success").alias("_ok"),
        F.count_if(failed).cast("long").alias("failed_attempts"),
        F.min(F.when(failed, F.col("extracted_at"))).alias("first_failed_at"),
        F.max(F.when(failed, F.col("extracted_at"))).alias("last_failed_at"),
        F.max(F.when(failed, F.struct("extracted_at", "error_message"))).alias("_last"),
    ).where((F.col("_ok") == 0) & (F.col("failed_attempts") > 0))
    known = tickets.select("ticket_id").where(F.col("ticket_id").isNotNull()).distinct() \
                   .withColumn("_known", F.lit(True))
    return per.join(known, "ticket_id", "left").select(
        "ticket_id", "failed_attempts", "first_failed_at", "last_failed_at",
        F.col("_last.error_message").alias("last_error"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("in_ticket_table"))


def extraction_run_agreement(successful: DataFrame) -> DataFrame:
    """Per label, the share of re-classified tickets whose latest two runs agree.

    A is a ticket's latest successful attempt; B is its latest attempt from a
    different run. Two NULLs count as equal.
    """
    w = Window.partitionBy("ticket_id").orderBy(*latest_attempt_order())
    ranked = successful.withColumn("_rn", F.row_number().over(w)) \
                       .withColumn("_a_run", F.first("run_id").over(w))
    a = ranked.where("_rn = 1").select("ticket_id", *[F.col(k).alias(f"a_{k}") for k in LABEL_FIELDS])
    others = ranked.where(~F.col("run_id").eqNullSafe(F.col("_a_run"))).drop("_rn")
    b = others.withColumn("_rn", F.row_number().over(w)).where("_rn = 1") \
              .select("ticket_id", *[F.col(k).alias(f"b_{k}") for k in LABEL_FIELDS])
    pairs = a.join(b, "ticket_id", "inner")
    sums = pairs.agg(F.count(F.lit(1)).alias("tickets"),
                     *[F.count_if(F.col(f"a_{k}").eqNullSafe(F.col(f"b_{k}"))).alias(k)
                       for k in LABEL_FIELDS])
    stacked = sums.select(
        "tickets",
        F.explode(F.array(*[F.struct(F.lit(k).alias("field"), F.col(k).alias("agreeing"))
                            for k in LABEL_FIELDS])).alias("_f"))
    return stacked.select(
        F.col("_f.field").alias("field"), F.col("tickets").cast("long").alias("tickets"),
        F.col("_f.agreeing").cast("long").alias("agreeing"),
        F.try_divide(F.col("_f.agreeing").cast("double"), F.col("tickets").cast("double"))
         .alias("agreement_rate"))


def confidence_distribution(successful: DataFrame, threshold: float = 0.70) -> DataFrame:
    """Histogram of success confidence per model in tenths (1.0 falls in bucket 9)."""
    c = F.col("confidence_score")
    bucket = F.when(c == 1.0, F.lit(9)).otherwise(F.floor(c * 10)).cast("long")
    return successful.groupBy("extraction_model", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(c < F.lit(threshold)).cast("long").alias("below_threshold"))


def reply_failure_rates(validated: DataFrame) -> DataFrame:
    """Per run: replies, call errors, invalid replies, valid replies and the valid share."""
    return validated.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("replies"),
        F.count_if(F.col("call_error")).cast("long").alias("call_errors"),
        F.count_if((F.col("status") == "failed") & ~F.col("call_error")).cast("long").alias("invalid"),
        F.count_if(F.col("status") == "success").cast("long").alias("valid"),
    ).select("run_id", "replies", "call_errors", "invalid", "valid",
             _ratio("valid", "replies").alias("valid_rate"))


def classification_coverage(tickets: DataFrame, typed: DataFrame) -> DataFrame:
    """Per channel: tickets classified, failed only, or never attempted."""
    per_ticket = tickets.where(F.col("ticket_id").isNotNull()).groupBy("ticket_id").agg(
        F.min("channel").alias("channel"))
    attempts = typed.groupBy("ticket_id").agg(
        F.bool_or(F.col("extraction_status") == "success").alias("_ok"))
    joined = per_ticket.join(attempts, "ticket_id", "left")
    return joined.groupBy("channel").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("_ok").eqNullSafe(True)).cast("long").alias("classified"),
        F.count_if(F.col("_ok").eqNullSafe(False)).cast("long").alias("failed_only"),
        F.count_if(F.col("_ok").isNull()).cast("long").alias("never_attempted"))
