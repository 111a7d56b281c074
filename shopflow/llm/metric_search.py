"""Exact search for the highest inner products with a paged metric tree.

Vectors get one more coordinate that makes them all equally long; then the highest inner
product is the smallest distance, and the triangle inequality holds. Pivots are the routing
objects of the tree. Each vector goes to its nearest pivot and remembers the distance to it
(its parent distance); rings of such distances are cut into pages of bounded size.

The search is best first, for all queries at once: each takes the rings in the order of the least
distance that they allow, in a few batches of growing size. After each batch the best entries so far
tighten the query's bound; only rings that can hold something nearer are visited then, and in a page
only entries whose parent distance allows it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.deploy import ship_to_workers
from shopflow.plans.workspace import checkpoint_root

PAGE_ROWS = 2048
QUERY_ROWS = 256
MAX_PIVOTS = 256
MAX_RINGS = 64
#: Rings up to which each batch of the search goes, in the order of each query; the last one takes the rest.
BATCHES = (1, 8, None)
PIVOT_SAMPLE = 4096
SLACK = 1e-6


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of integers, shorter ones filled with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _distances(vectors: np.ndarray, pivots: np.ndarray, length2: float, query: bool) -> np.ndarray:
    """Distances in the space where all stored vectors have squared length ``length2``; a query's extra coordinate is 0."""
    x = vectors.astype(np.float64)
    own = (x * x).sum(1)
    p_extra = np.sqrt(np.maximum(length2 - (pivots * pivots).sum(1), 0))
    x_extra = np.zeros(len(x)) if query else np.sqrt(np.maximum(length2 - own, 0))
    total = (own if query else np.full(len(x), length2))[:, None] + length2
    return np.sqrt(np.maximum(total - 2 * (x @ pivots.T + x_extra[:, None] * p_extra), 0))


def spread_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Rows of the sample far from each other, chosen one after the other."""
    chosen, gap = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        gap = np.minimum(gap, ((sample - sample[chosen[-1]]) ** 2).sum(1))
        if not gap.max() > 0:
            break
        chosen.append(int(gap.argmax()))
    return sample[chosen]


def _place(pivots, length2, width):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            d = _distances(_matrix(batch.column("v"), width), pivots, length2, query=False)
            cell = d.argmin(1)
            yield pa.RecordBatch.from_arrays([batch.column("vid"), batch.column("ids"), batch.column("v"), pa.array(cell, pa.int32()), pa.array(d[np.arange(len(d)), cell])],
                                             names=["vid", "ids", "v", "cell", "parent"])
    return run


def _visits(pivots, length2, width, rings: dict[int, np.ndarray], start: int, stop: int | None):
    """The rings that each query visits in one batch: those from place ``start`` to ``stop`` in its order
    that can hold something near enough."""
    cell = np.concatenate([np.full(len(edges) - 1, c) for c, edges in rings.items()])
    number = np.concatenate([np.arange(len(edges) - 1) for edges in rings.values()])
    low, high = (np.concatenate([edges[cut] for edges in rings.values()]) for cut in (slice(None, -1), slice(1, None)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), QUERY_ROWS):
                batch = whole.slice(first, QUERY_ROWS)
                vectors = _matrix(batch.column("v"), width)
                own = (vectors.astype(np.float64) ** 2).sum(1)
                score = batch.column("bound").to_numpy(zero_copy_only=False).astype(np.float64)
                bound = np.where(np.isnan(score), np.inf, np.sqrt(np.maximum(own + length2 - 2 * score, 0)))
                reach = bound + SLACK * (1 + np.sqrt(own + length2))
                d = _distances(vectors, pivots, length2, query=True)[:, cell]
                gap = np.maximum(np.maximum(low - d, d - high), 0)
                # Among rings that allow the same distance, the one of the nearest pivot comes first.
                order = np.lexsort((d, gap), axis=1)[:, start:stop]
                row, place = np.nonzero(np.take_along_axis(gap, order, 1) <= reach[:, None])
                ring, take = order[row, place], pa.array(row)
                yield pa.RecordBatch.from_arrays([batch.column("vid").take(take), batch.column("v").take(take), pa.array(cell[ring], pa.int32()),
                                                  pa.array(number[ring], pa.int32()), pa.array(d[row, ring]), pa.array(reach[row])],
                                                 names=["qid", "q", "cell", "ring", "pivot_distance", "reach"])
    return run


def _search(width: int, best: int):
    """Best entries of a page for each query of a block; entries out of reach by parent distance are skipped."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                page, block = (batch.column(c)[i].values for c in ("page", "block"))
                parent = page.field("parent").to_numpy()
                order = np.argsort(parent, kind="stable")
                vectors, ids, parent = _matrix(page.field("v"), width)[order], page.field("vid").to_numpy()[order], parent[order]
                queries, qid = _matrix(block.field("q"), width), block.field("qid").to_numpy()
                at, reach = block.field("pivot_distance").to_numpy(), block.field("reach").to_numpy()
                a, b = np.searchsorted(parent, (at - reach).min()), np.searchsorted(parent, (at + reach).max(), side="right")
                if a == b:
                    continue
                exact = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * width < 2 ** 52
                kind = np.float64 if exact else np.int64
                scores = (queries.astype(kind) @ vectors[a:b].T.astype(kind)).astype(np.int64)
                rank = np.lexsort((np.broadcast_to(ids[a:b], scores.shape), -scores), axis=1)[:, :best]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(qid, rank.shape[1])), pa.array(ids[a:b][rank].ravel()), pa.array(np.take_along_axis(scores, rank, 1).ravel())],
                                                 names=["qid", "vid", "score"])
    return run


def scaled_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and v = floor(scale * x) per component; rows that are NULL or hold NULL or non-finite components are left out."""
    x = F.transform("embedding", lambda e: e.cast("double"))
    rows = table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x"))
    sound = F.forall("x", lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    return rows.where(F.coalesce(sound, F.lit(False))).select("vec_id", F.transform("x", lambda e: F.floor(e * scale).cast("long")).alias("v"))


def nearest_by_product(vectors: DataFrame, queries_every: int = 50, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` highest inner products for every query.

    ``vectors`` has vec_id and v (integers; missing components count as 0). Queries are the rows whose
    vec_id is divisible by ``queries_every``; a row is no candidate for its own vec_id. Ties go to the
    smaller vec_id, repeated rows count once, and with fewer candidates all are returned.

    Equal vectors are stored once with their k + 1 smallest ids, which is all that a result can need.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    ship_to_workers(spark)
    rows = vectors.distinct()
    copies = Window.partitionBy("v").orderBy("vec_id")
    points = (rows.withColumn("_n", F.row_number().over(copies)).where(F.col("_n") <= k + 1).groupBy("v")
              .agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("vid", F.get("ids", F.lit(0))).checkpoint())
    norm = F.aggregate("v", F.lit(0.0), lambda s, e: s + e.cast("double") * e)
    count, length2, width = points.agg(F.count(F.lit(1)), F.max(norm), F.max(F.size("v"))).first()
    result = "query_id long, rank int, vec_id long, score long"
    if not count or not width:
        return spark.createDataFrame([], result)
    sample = points.orderBy(F.xxhash64("vid")).limit(PIVOT_SAMPLE).select("v").toArrow().column("v").combine_chunks()
    pivots = spread_pivots(_matrix(sample, width).astype(np.float64), min(MAX_PIVOTS, -(-count // PAGE_ROWS)))
    placed = points.select("vid", "ids", "v").mapInArrow(_place(pivots, length2, width), "vid long, ids array<bigint>, v array<bigint>, cell int, parent double").checkpoint()
    rings = min(MAX_RINGS, -(-count // (PAGE_ROWS * len(pivots))))
    cuts = placed.groupBy("cell").agg(F.percentile_approx("parent", [i / rings for i in range(rings + 1)], 10_000).alias("cuts"), F.min("parent").alias("low"),
                                      F.max("parent").alias("high"), F.count(F.lit(1)).alias("n")).collect()
    edges = {r.cell: np.array([r.low, *r.cuts[1:-1], r.high]) for r in cuts}
    limits = spark.createDataFrame([(r.cell, [float(x) for x in edges[r.cell][1:-1]], -(-r.n // (rings * PAGE_ROWS))) for r in cuts], "cell int, inner array<double>, salts long")
    ring = F.size(F.filter("inner", lambda x: x < F.col("parent")))
    paged = placed.join(F.broadcast(limits), "cell").select("cell", ring.alias("ring"), F.pmod(F.xxhash64("vid"), F.col("salts")).alias("salt"), F.struct("vid", "v", "parent").alias("e"))
    pages = paged.groupBy("cell", "ring", "salt").agg(F.collect_list("e").alias("page"))
    asking = rows.where(F.col("vec_id") % queries_every == 0).select(F.col("vec_id").alias("query_id"), "v")
    queries = points.join(asking.select("v").distinct(), "v", "left_semi").select("vid", "v")

    best = Window.partitionBy("qid").orderBy(F.desc("score"), "vid")
    found, start = spark.createDataFrame([], "qid long, vid long, score long, _n int"), 0
    for stop in BATCHES:
        bounds = found.where(F.col("_n") == k + 1).select(F.col("qid").alias("vid"), F.col("score").alias("bound"))
        visits = queries.join(bounds, "vid", "left").mapInArrow(
            _visits(pivots, length2, width, edges, start, stop), "qid long, q array<bigint>, cell int, ring int, pivot_distance double, reach double")
        order = F.pmod(F.xxhash64("qid"), F.lit(max(1, count // (queries_every * QUERY_ROWS)) + 1))
        blocks = visits.groupBy("cell", "ring", order.alias("part")).agg(F.collect_list(F.struct("qid", "q", "pivot_distance", "reach")).alias("block"))
        met = pages.join(blocks, ["cell", "ring"]).select("page", "block").mapInArrow(_search(width, k + 1), "qid long, vid long, score long")
        met = met.union(found.drop("_n")).withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k + 1)
        found, start = met.checkpoint(), stop
    found = found.join(points.select("vid", "ids"), "vid")
    named = found.select("qid", "score", F.explode("ids").alias("vec_id"))
    answers = asking.join(points.select(F.col("vid").alias("qid"), "v"), "v").select("query_id", "qid").join(named, "qid").where("vec_id != query_id")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return answers.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
