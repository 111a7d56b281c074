"""Mixing sources of documents to target weights.

Every source gets a share of all words. A source that owes more than it has is read in
complete epochs, and only the rest is sampled: each document draws an exponential key
divided by its quality weight, and the documents with the smallest keys are taken until
the next one would exceed the rest (weighted sampling without replacement). A long document
may leave a gap there, which shorter ones then fill. The drawing depends on doc_id and text
size alone, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.words import split_words
from shopflow.plans.workspace import checkpoint_root

GAP = r"[\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
BIN_ROWS = 2000
#: A gap is first filled with documents of at most this part of it, then with the longest that fit, at most so many.
GAP_PART, FILLERS = 8, 200
#: Tables with a row per source are broadcast up to so many sources (at most 2 kB each).
FEW_SOURCES = 10_000
#: Quality weights of documents labelled good, not labelled, and labelled bad.
GOOD, UNLABELLED, BAD = 2.0, 1.0, 0.5


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target words of every source from its size, one row per source.

    Sources in code point order, NULL last, weigh ``weights`` in turn and share all
    words. No target exceeds ``max_epochs`` times its source; what is cut off goes to the
    others by weight. With sources ordered by size per weight, a source is cut if it
    would still be at the level left after all before it were cut.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_epochs))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before, whole = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    rows = rows.withColumn("left", F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
    rows = rows.withColumn("open", F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    rows = rows.withColumn("level", F.when(F.col("left") / F.col("open") < F.col("limit") / F.col("weight"), F.col("left") / F.col("open")))
    level = F.max("level").over(whole)
    return rows.withColumn("level", level).select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))


def quality_weights(labels: DataFrame) -> DataFrame:
    """doc_id and sampling weight from 0/1 quality labels; by their mean where labels disagree."""
    weight = F.when(F.avg("quality") > 0.5, GOOD).when(F.avg("quality") < 0.5, BAD).otherwise(UNLABELLED)
    return labels.where("doc_id is not null").groupBy("doc_id").agg(weight.alias("_quality"))


def _with_source(rows: DataFrame, table: DataFrame, few: bool = False) -> DataFrame:
    """``rows`` with the columns that ``table`` has for their source, NULL included.

    With ``few`` sources the table is broadcast, so that no task gets all rows of a large source.
    """
    table = table.withColumnRenamed("source", "_s")
    return rows.join(F.broadcast(table) if few else table, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s")


def _filled(rows: DataFrame, name: str, few: bool) -> DataFrame:
    """How far each source's rows fit into its ``_room``, in the order of their keys.

    One row per source: the words taken (``name``_words) and the place of the last row taken (``name``_bin,
    ``name``_last); rows of earlier bins are taken whole, and all rows where the bin is NULL.

    Keys are dealt into narrow bins by value. Only the bin in which the room runs out is sorted, so no
    task sorts a whole source.
    """
    bins = rows.groupBy("source", "_bin", "_room").agg(F.sum("size").alias("_words"))
    before = F.sum("_words").over(Window.partitionBy("source").orderBy("_bin")) - F.col("_words")
    bins = bins.withColumn("_before", before)
    full = F.col("_before") + F.col("_words") <= F.col("_room")
    edge = bins.where(~full & (F.col("_before") <= F.col("_room"))).select("source", F.col("_bin").alias("_edge"), "_before")
    order = Window.partitionBy("source").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    cut = _with_source(rows, edge, few).where("_bin = _edge").withColumn("_upto", F.col("_before") + F.sum("size").over(order))
    cut = cut.where("_upto <= _room").groupBy("source").agg(F.max("_upto").alias("_upto"), F.max("_place").alias(f"{name}_last"))
    whole = bins.groupBy("source").agg(F.coalesce(F.sum(F.when(full, F.col("_words"))), F.lit(0)).alias("_whole"))
    out = _with_source(_with_source(whole, edge.withColumnRenamed("_edge", f"{name}_bin").drop("_before")), cut)
    return out.withColumn(f"{name}_words", F.coalesce("_upto", "_whole")).drop("_upto", "_whole")


def _taken(name: str, most: Column) -> Column:
    """Whether a row of at most ``most`` words is among those that ``_filled`` took."""
    edge = (F.col("_bin") == F.col(f"{name}_bin")) & F.coalesce(F.col("_place") <= F.col(f"{name}_last"), F.lit(False))
    return F.coalesce((F.col("size") > 0) & (F.col("size") <= most), F.lit(False)) & (
        F.col(f"{name}_bin").isNull() | (F.col("_bin") < F.col(f"{name}_bin")) | edge)


def _fillers(rows: DataFrame) -> DataFrame:
    """Rows of each source that fill its ``_room``, the longest first: source and their numbers.

    Last of all, a row that exceeds what is left is taken if the source comes nearer to its target by it.
    """
    over = F.col("size") > F.col("_room")
    order = Window.partitionBy("source").orderBy(over, F.when(over, F.col("size")).otherwise(-F.col("size")), "_place")
    some = rows.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= FILLERS)
    some = some.groupBy("source", "_room").agg(F.sort_array(F.collect_list(F.struct("_n", "size", "_row"))).alias("_some"))
    start = F.struct(F.col("_room").alias("room"), F.array().cast("array<bigint>").alias("rows"))
    picked = F.aggregate("_some", start, lambda s, x: F.when(
        (x["size"] <= s["room"]) | (x["size"] > F.col("_room")) & (x["size"] < 2 * s["room"]),
        F.struct((s["room"] - x["size"]).alias("room"), F.concat(s["rows"], F.array(x["_row"])).alias("rows"))).otherwise(s))
    return some.select("source", picked["rows"].alias("_picked"))


def mix_sources(docs: DataFrame, labels: DataFrame | None = None, text: str = "text") -> DataFrame:
    """doc_id, size, source_size, target, taken and the number of times each row is used.

    Size is the number of words between white space (NULL text: 0). Documents without
    words are never taken. Rows with equal doc_id and size have equal keys. ``labels``
    (doc_id, quality) sets the quality weights; without it all documents weigh the same.
    A small source with very long documents may miss its target by up to half of one.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    size = F.coalesce(F.size(split_words(F.col(text), GAP)), F.lit(0)).cast("long")
    drawn = docs.select("doc_id", "source", size.alias("size"))
    drawn = drawn.withColumn("_quality", F.lit(UNLABELLED)) if labels is None else drawn.join(quality_weights(labels), "doc_id", "left")
    uniform = (F.pmod(F.xxhash64("doc_id", "size", F.lit("mix")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = drawn.withColumn("_key", -F.log(uniform) / F.coalesce("_quality", F.lit(UNLABELLED))).drop("_quality")
    drawn = drawn.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    plan = _with_source(source_targets(sizes.select("source", "source_size")), sizes.select("source", "_rows"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    plan = plan.withColumn("_epochs", epochs).withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size")).checkpoint()
    few = plan.count() <= FEW_SOURCES

    def placed(plan: DataFrame) -> DataFrame:
        # exp(-key) is even for weight 1, which makes bins of about equal numbers of rows.
        number = F.floor((1 - F.exp(-F.col("_key"))) * F.ceil(F.col("_rows") / BIN_ROWS)).cast("long")
        return _with_source(drawn, plan, few).withColumn("_bin", number).withColumn("_place", F.struct("_key", "doc_id", "_row"))

    fits = (F.col("size") > 0) & (F.col("size") <= F.col("_room"))
    first = _taken("_first", F.col("_rest"))
    plan = _with_source(plan, _filled(placed(plan.withColumn("_room", F.col("_rest"))).where(fits), "_first", few))
    plan = plan.withColumn("_gap", F.col("_rest") - F.coalesce("_first_words", F.lit(0))).checkpoint()
    short = F.col("_gap") / GAP_PART
    second = _taken("_second", short)
    rows = placed(plan.withColumn("_room", F.col("_gap"))).where(fits & (F.col("size") <= short) & ~first)
    plan = _with_source(plan, _filled(rows, "_second", few))
    plan = plan.withColumn("_room", F.col("_gap") - F.coalesce("_second_words", F.lit(0))).checkpoint()
    near = (F.col("size") > 0) & (F.col("size") < 2 * F.col("_room"))
    plan = _with_source(plan, _fillers(placed(plan).where(near & ~first & ~second)))
    picked = F.coalesce(F.when(near, F.array_contains("_picked", F.col("_row"))), F.lit(False))
    times = F.when(F.col("size") > 0, F.col("_epochs") + (first | second | picked).cast("long")).otherwise(0)
    return placed(plan).withColumn("times", times).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "times")
