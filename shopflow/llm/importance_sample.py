"""Sampling documents so that they resemble a target collection.

A document's weight is the mean logarithm of how much likelier its features are in the target than
in the corpus. Features are hashed to a fixed number of buckets, so both distributions are arrays and
a text is scored by looking its buckets up. Adding Gumbel noise to the weights and taking the
highest scores draws documents in proportion to their weights, without replacement.

The lowest score drawn is located without sorting the corpus: a quantile sketch gives a bracket, exact
counts outside it show whether the cutoff lies within, and only the bracket's rows are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.deploy import ship_to_workers
from shopflow.operators.tickets import number_rows
from shopflow.plans.workspace import checkpoint_root

BUCKETS = 10_000
#: Every byte that is no letter, digit or part of another script becomes a space; A-Z are lower-cased.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def text_buckets(text: bytes, longest: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``longest`` words."""
    words = text.translate(_WORDS).split()
    runs = list(words)
    for size in range(2, longest + 1):
        runs += [b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)]
    return len(words), np.fromiter(map(crc32, runs), np.uint32, len(runs)) % BUCKETS


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    return (value.as_py() or b"" for value in batch.column("_text").cast(pa.large_binary()))


def feature_counts(docs: DataFrame, longest: int = 1, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in _texts(batch):
                counts += np.bincount(text_buckets(value, longest)[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], names=["bucket", "n"])

    found = docs.select(F.col(text).alias("_text")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target, rounded down."""
    sums = float(target.sum() + BUCKETS), float(corpus.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * sums[1] / ((s + 1.0) * sums[0]))) for t, s in zip(target.tolist(), corpus.tolist(), strict=True)])


def scored_documents(docs: DataFrame, gains: np.ndarray, seed: int, longest: int = 1, text: str = "text") -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every row; the noise depends on seed and doc_id only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in _texts(batch):
                words, buckets = text_buckets(value, longest)
                rows.append((words, len(buckets), int(gains[buckets].sum()) // len(buckets) if len(buckets) else 0))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], names=["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("_text"))
    rows = rows.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))


def lowest_drawn(scores: DataFrame, number: int, total: int) -> tuple[int, int]:
    """Score and doc_id of the last of the ``number`` highest of ``total`` rows; the smaller doc_id is drawn first."""
    share, margin = 1 - number / total, 0.001
    while True:
        low, high = scores.agg(F.percentile_approx("score", [max(share - margin, 0.0), min(share + margin, 1.0)], 10_000)).first()[0]
        if margin >= 1:
            low, high = scores.agg(F.min("score"), F.max("score")).first()
        inside = F.col("score").between(low, high)
        above, within = scores.agg(F.count_if(F.col("score") > high), F.count_if(inside)).first()
        if above < number <= above + within:
            break
        margin *= 4
    bracket = number_rows(scores.where(inside).select((-F.col("score")).alias("_last"), "doc_id"), ("_last", "doc_id"), "_place")
    last = bracket.where(F.col("_place") == number - above).first()
    return -last["_last"], last["doc_id"]


def resembling_sample(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, min_words: int = 20, longest: int = 1) -> DataFrame:
    """Every row's doc_id, n_features, weight and score, and the rank of the ``percent`` % that are drawn.

    Only texts of at least ``min_words`` words can be drawn. NULL and empty texts have weight 0.
    Rows without doc_id have no score and are not drawn. Rows that repeat a doc_id count one by one.
    """
    checkpoint_root(docs.sparkSession)
    ship_to_workers(docs.sparkSession)
    gains = bucket_gains(feature_counts(target, longest), feature_counts(docs, longest))
    rows = scored_documents(docs, gains, seed, longest).checkpoint()
    able = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    total = rows.where(able).count()
    number = percent * total // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not number:
        return rows.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, doc_id = lowest_drawn(rows.where(able), number, total)
    drawn = F.coalesce(able & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= doc_id))), F.lit(False))
    ranked = number_rows(rows.where(drawn).withColumn("_last", -F.col("score")), ("_last", "doc_id"), "_place")
    rank = F.when(F.col("_place") <= number, F.col("_place")).alias("rank")
    return rows.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")).union(ranked.select(*columns, rank))
