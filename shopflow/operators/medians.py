"""Exact medians per group that never gather a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.plans.workspace import checkpoint_root


def _medians(rows: DataFrame, value: str) -> DataFrame:
    """_group and the median of its non-NULL values.

    Equal values are counted first. The counted values are then dealt to tasks in order, and
    what lies before each task's share of a group follows from one number per task and group.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy("_group", F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    placed = counted.repartitionByRange("_group", "v").withColumn("part", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy("_group")
    before = F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = placed.groupBy("_group", "part").agg(F.sum("n").alias("n")).select(
        "_group", "part", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(group).alias("total"))
    so_far = F.sum("n").over(Window.partitionBy("_group", "part").orderBy("v"))
    ranked = placed.join(parts, ["_group", "part"]).withColumn("last", F.col("before") + so_far)

    def holds(rank: Column) -> Column:
        return ((F.col("last") - F.col("n") < rank) & (rank <= F.col("last"))).cast("int")

    times = holds(F.floor((F.col("total") + 1) / 2)) + holds(F.floor(F.col("total") / 2) + 1)
    return ranked.where(times > 0).groupBy("_group").agg((F.sum(F.col("v") * times) / 2).alias("median"))


def grouped_report(rows: DataFrame, keys: list[str], measures: list[Column], medians: dict[str, str]) -> DataFrame:
    """``measures`` per group of ``keys`` (NULL is a group), and medians named by output column.

    A median is the middle value, or the mean of the two middle ones; NULL without any value.
    """
    checkpoint_root(rows.sparkSession)
    grouped = rows.withColumn("_group", F.struct(*keys))
    report = grouped.groupBy("_group").agg(*measures)
    for name, value in medians.items():
        report = report.join(_medians(grouped, value).withColumnRenamed("median", name), "_group", "left")
    return report.select("_group.*", *[c for c in report.columns if c != "_group"])
