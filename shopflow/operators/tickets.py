"""Ticket derivation: one repeatable support ticket per sampled order.

Every step is a pure function of the raw tables, so a rerun on any cluster and
under any partitioning gives the same tickets. Orders are sampled by a salted
fingerprint bucket of their id; the sample is applied to orders and items
before they are joined, so only about a tenth of the items are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import tickets as T
from shopflow.functions.fingerprint import hash_bucket
from shopflow.plans.workspace import checkpoint_root

CANDIDATE_COLUMNS = (
    "order_id", "user_id", "order_status", "order_created_at", "shipped_at", "delivered_at",
    "returned_at", "order_item_id", "product_id", "sale_price", "product_category",
    "product_department", "product_brand", "product_name",
)

TICKET_COLUMNS = ("ticket_id", "order_id", "user_id", "created_at", "ticket_channel", "ticket_text")


def require_not_null_orders(orders: DataFrame) -> DataFrame:
    """Raw orders usable for tickets: order id, user and creation time all present."""
    return orders.where(F.col("order_id").isNotNull() & F.col("user_id").isNotNull()
                        & F.col("created_at").isNotNull())


def sample_bucket(key: str = "order_id", salt: str = T.SAMPLE_SALT):
    return hash_bucket(key, salt, 100)


def hash_sample(orders: DataFrame, percent: int = 10, salt: str = T.SAMPLE_SALT) -> DataFrame:
    """Distinct non-null order ids whose fingerprint bucket out of 100 is below ``percent``.

    The bucket depends on the id alone, so the sample is the same on any cluster,
    and a smaller percent keeps a subset of a larger one.
    """
    ids = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return (ids.withColumn("bucket", sample_bucket("order_id", salt))
               .where(F.col("bucket") < F.lit(percent)))


def keep_sampled(df: DataFrame, percent: int | None, key: str = "order_id",
                 salt: str = T.SAMPLE_SALT) -> DataFrame:
    if percent is None:
        return df
    return df.where(sample_bucket(key, salt) < F.lit(percent))


def order_item_candidates(orders: DataFrame, items: DataFrame, products: DataFrame,
                          percent: int | None = None) -> DataFrame:
    """Complete raw orders joined to their items of the same user, plus the item's product.

    With ``percent`` set, orders and items are both cut to the keyed sample
    before the join (the bucket depends only on order_id, so this equals
    sampling afterwards).
    """
    o = keep_sampled(require_not_null_orders(orders), percent).select(
        "order_id", "user_id", F.col("status").alias("order_status"),
        F.col("created_at").alias("order_created_at"), "shipped_at", "delivered_at",
        "returned_at")
    i = keep_sampled(items.where(F.col("order_id").isNotNull() & F.col("user_id").isNotNull()),
                     percent).select(
        F.col("id").alias("order_item_id"), "order_id", "user_id", "product_id", "sale_price")
    p = products.select(
        F.col("id").alias("product_id"), F.col("category").alias("product_category"),
        F.col("department").alias("product_department"), F.col("brand").alias("product_brand"),
        F.col("name").alias("product_name"))
    return (o.join(i, ["order_id", "user_id"], "inner")
             .join(p, "product_id", "left")
             .select(*CANDIDATE_COLUMNS))


def top_item_per_order(candidates: DataFrame) -> DataFrame:
    """Each order's most expensive candidate item (NULL price last), lowest item id on ties."""
    w = Window.partitionBy("order_id").orderBy(F.col("sale_price").desc_nulls_last(),
                                               F.col("order_item_id").asc_nulls_last())
    return (candidates.withColumn("_rn", F.row_number().over(w))
                      .where(F.col("_rn") == 1).drop("_rn"))


def recent_orders(top_items: DataFrame, limit: int | None = 2000) -> DataFrame:
    """The ``limit`` newest candidates, newest first, lower order id first on equal times."""
    ordered = top_items.orderBy(F.col("order_created_at").desc_nulls_last(),
                                F.col("order_id").asc_nulls_last())
    return ordered.limit(limit) if limit is not None else ordered


def _number_small(df: DataFrame, order_cols) -> DataFrame:
    """Row numbers for an input already cut to a small fixed cap (one task is enough)."""
    return df.withColumn("ticket_number", F.row_number().over(Window.orderBy(*order_cols))
                         .cast("long"))


def number_rows(df: DataFrame, order_cols: tuple[str, ...] = ("order_created_at", "order_id"),
                column: str = "ticket_number") -> DataFrame:
    """Number all rows 1..n by ``order_cols`` without moving them into one task.

    Rows are range-partitioned and sorted on the (unique) ordering key, tagged
    with their partition and position, and written to the shared checkpoint
    folder so the tags are fixed. A per-partition count (one row per partition,
    a bound set by the shuffle width, not the data) gives each partition its
    starting offset, which is broadcast back.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    tagged = (ordered.withColumn("_part", F.spark_partition_id())
                     .withColumn("_pos", F.monotonically_increasing_id())
                     .checkpoint(eager=True))
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                           F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", "_first",
                              F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
                  .withColumn(column, (F.col("_offset") + F.col("_pos") - F.col("_first")
                                       + F.lit(1)).cast("long"))
                  .drop("_part", "_pos", "_first", "_offset"))


def sampled_top_items(orders: DataFrame, items: DataFrame, products: DataFrame,
                      percent: int = 10) -> DataFrame:
    """Top item of every order in the keyed sample."""
    return top_item_per_order(order_item_candidates(orders, items, products, percent))


def ticket_numbering(top_items: DataFrame) -> DataFrame:
    """Number sampled candidates 1..n by (order time, order id) and format ticket ids."""
    numbered = number_rows(top_items.select("order_id", "order_created_at"))
    return numbered.select("order_id", "ticket_number",
                           T.format_ticket_id("ticket_number").alias("ticket_id"))


def ticket_attributes(orders: DataFrame) -> DataFrame:
    """Issue, channel and delay buckets per order, decoded, with the ticket time.

    A repeated order id takes its row with the smallest created_at.
    """
    first = (orders.where(F.col("order_id").isNotNull() & F.col("created_at").isNotNull())
                   .groupBy("order_id")
                   .agg(F.min(F.struct("created_at", "delivered_at", "shipped_at")).alias("_r"))
                   .select("order_id", "_r.*"))
    attrs = first.select(
        "order_id", "created_at", "delivered_at", "shipped_at",
        hash_bucket("order_id", T.ISSUE_SALT, 10).alias("issue_idx"),
        hash_bucket("order_id", T.CHANNEL_SALT, 4).alias("channel_idx"),
        hash_bucket("order_id", T.DAYS_SALT, 14).alias("days_after_order"),
    )
    return attrs.select(
        "order_id", "issue_idx", "channel_idx", "days_after_order",
        T.ticket_channel("channel_idx").alias("ticket_channel"),
        T.ticket_issue("issue_idx").alias("issue"),
        T.ticket_timestamp("delivered_at", "shipped_at", "created_at", "days_after_order")
         .alias("ticket_created_at"),
    )


def ticket_fields(numbered: DataFrame) -> DataFrame:
    """Ticket columns for numbered top items: id, time, channel and complaint text."""
    b = numbered.select(
        "*",
        hash_bucket("order_id", T.ISSUE_SALT, 10).alias("_issue_idx"),
        hash_bucket("order_id", T.CHANNEL_SALT, 4).alias("_channel_idx"),
        hash_bucket("order_id", T.DAYS_SALT, 14).alias("_days"),
    )
    return b.select(
        T.format_ticket_id("ticket_number").alias("ticket_id"),
        "order_id", "user_id",
        T.ticket_timestamp("delivered_at", "shipped_at", "order_created_at", "_days")
         .alias("created_at"),
        T.ticket_channel("_channel_idx").alias("ticket_channel"),
        T.ticket_text(T.ticket_issue("_issue_idx"), F.col("order_id"), F.col("product_category"))
         .alias("ticket_text"),
    )


def ticket_texts(top_items: DataFrame) -> DataFrame:
    """Complaint text per sampled order from its issue bucket, id and top item's category."""
    b = top_items.select("order_id", "product_category",
                         T.ticket_issue(hash_bucket("order_id", T.ISSUE_SALT, 10)).alias("issue"))
    return b.select("order_id", "issue", "product_category",
                    T.ticket_text(F.col("issue"), F.col("order_id"), F.col("product_category"))
                     .alias("ticket_text"))


def derive_support_tickets(orders: DataFrame, items: DataFrame, products: DataFrame,
                           percent: int = 10, limit: int | None = 2000) -> DataFrame:
    """Support tickets for the newest ``limit`` sampled orders (all of them when None).

    Ticket numbers follow (order time, order id). With a cap, the newest rows are
    taken with a top-k and numbered in one small task; without one, numbering is
    distributed (``number_rows``).
    """
    top = sampled_top_items(orders, items, products, percent)
    order_cols = ("order_created_at", "order_id")
    if limit is not None:
        numbered = _number_small(recent_orders(top, limit), order_cols)
    else:
        numbered = number_rows(top, order_cols)
    return ticket_fields(numbered).select(*TICKET_COLUMNS)
