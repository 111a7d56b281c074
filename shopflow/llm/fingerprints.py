"""Fingerprints of documents that add up from their paragraphs.

Every paragraph is hashed to a wide vector and a document's fingerprint is the sum
of its paragraphs' vectors, modulo 2**64 and 2**32. The order of paragraphs does not
matter, and a paragraph is inserted or deleted by adding or subtracting its vector.
The first lanes identify the multiset of paragraphs; the others hold small signed
counts of its word triples, so their cosine estimates how alike two documents are.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.deploy import ship_to_workers
from shopflow.llm.bpe_codec import flat_ranges
from shopflow.llm.textblocks import mixed, range_hashes, spaced_words, text_blocks

STRONG, SOFT, TRIPLE = 4, 256, 3
#: Buckets of ids are cut at quantiles, and each is cut again where it holds more than so many documents.
BUCKETS, BUCKET_ROWS = 1024, 8192


def paragraph_sums(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strong lanes (mod 2**64) and soft lanes (mod 2**32) of every text of a block."""
    texts = len(offsets) - 1
    breaks = np.flatnonzero(data == 0x0A)
    bounds = np.unique(np.concatenate([offsets, breaks, breaks + 1]))
    solid = np.ones(len(bounds) - 1, bool) if len(bounds) > 1 else np.zeros(0, bool)
    solid[np.searchsorted(bounds, breaks)] = False
    starts, ends = bounds[:-1][solid], bounds[1:][solid]
    owner = np.searchsorted(offsets, starts, side="right") - 1
    keys = range_hashes(data, starts, ends)
    cuts = np.searchsorted(owner, np.arange(texts + 1))
    strong = np.zeros((texts, STRONG), np.uint64)
    for lane in range(STRONG):
        sums = np.append(np.uint64(0), np.cumsum(mixed(keys + np.uint64((lane + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))))
        strong[:, lane] = sums[cuts[1:]] - sums[cuts[:-1]]
    words, begins, stops, first = spaced_words(data, bounds)
    counts = np.diff(first)
    shingles = np.where(counts == 0, 0, np.maximum(counts - TRIPLE + 1, 1))
    at = flat_ranges(first[:-1], shingles)
    last = np.minimum(at + TRIPLE, np.repeat(first[1:], shingles)) - 1
    found = range_hashes(words, begins[at], stops[last])
    text = np.repeat(np.searchsorted(offsets, bounds[:-1], side="right") - 1, shingles)
    lane = text * SOFT + (found >> np.uint64(56)).astype(np.int64)
    sign = (found & np.uint64(1)).astype(np.float64) * 2 - 1
    soft = np.bincount(lane, sign, texts * SOFT).astype(np.int64).reshape(texts, SOFT).astype(np.int32)
    return strong, soft


def fingerprints(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    parts = [paragraph_sums(data, offsets) for _, _, data, offsets in text_blocks(pa.array(texts, pa.large_string()))]
    if not parts:
        return np.zeros((0, STRONG), np.uint64), np.zeros((0, SOFT), np.int32)
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def written(strong: np.ndarray, soft: np.ndarray) -> list[str]:
    """Fingerprints as text: base64 of the little-endian lanes."""
    return [base64.b64encode(a.astype("<u8").tobytes() + b.astype("<i4").tobytes()).decode() for a, b in zip(strong, soft, strict=True)]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """1 for equal fingerprints, else the cosine of their soft lanes, at least 0."""
    x, y = a[1].astype(np.float64), b[1].astype(np.float64)
    size = np.sqrt((x * x).sum(1) * (y * y).sum(1))
    cosine = np.where(size > 0, (x * y).sum(1) / np.maximum(size, 1), 0.0)
    same = (a[0] == b[0]).all(1) & (a[1] == b[1]).all(1)
    return np.where(same, 1.0, np.clip(cosine, 0.0, 1.0))


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a bucket in order; a borrowed row only serves the one before it."""
    waiting: tuple | None = None
    for batch in batches:
        for a, b, _, _ in text_blocks(batch.column("_text")):
            part = batch.slice(a, b - a)
            rows = list(zip(*(part.column(c).to_pylist() for c in ("bucket", "doc_id", "borrowed", "_text")), strict=True))
            rows = [waiting, *rows] if waiting else rows
            waiting = rows[-1]
            own = [i for i in range(len(rows) - 1) if not rows[i][2]]
            texts = [r[3] for r in rows]
            edited = []
            for i in own:
                if rows[i + 1][0] != rows[i][0]:
                    raise ValueError("a bucket ended without the document that follows it")
                half = len(texts[i]) // 2
                edited.append(texts[i][:len(texts[i]) - half] + texts[i + 1][:half])
            if not own:
                continue
            at = np.array(own)
            all_of, changed = fingerprints(texts), fingerprints(edited)
            here = tuple(x[at] for x in all_of)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([rows[i][1] for i in own], pa.int64()), "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
                "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                "fingerprint": written(*here), "edited_fingerprint": written(*changed),
                "near_edited": likeness(here, changed), "near_next": likeness(here, tuple(x[at + 1] for x in all_of))})


def _quantiles(parts: int) -> Column:
    """At most ``parts - 1`` values that cut the keys into parts of about equal numbers of rows."""
    return F.percentile_approx("_key", [i / parts for i in range(1, parts)], 10_000)


def _place(limits: Column) -> Column:
    """How many of at most ``BUCKETS - 1`` ascending limits lie below the key."""
    steps = [BUCKETS >> n for n in range(1, BUCKETS.bit_length())]
    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0),
                       lambda low, step: F.when(F.get(limits, low + step - 1) < F.col("_key"), low + step).otherwise(low))


def edit_report(docs: DataFrame, text: str = "text", bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edit replaces the last half of a document (rounded down, in code points) by as
    much of the beginning of the next document by doc_id; the first follows the last.
    NULL texts count as empty. Rows with equal doc_id are ordered by text; rows without
    doc_id come first. A lone document follows itself.

    Documents are shuffled once, to buckets of neighbouring ids. The first document of a
    bucket is also lent to the bucket before, so no bucket needs another one's rows. The
    number of buckets grows with the table, up to about a million.
    """
    spark = docs.sparkSession
    ship_to_workers(spark)
    least = -(1 << 63)
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(least)).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    found = rows.agg(F.count(F.lit(1)).alias("n"), _quantiles(BUCKETS).alias("limits")).first()
    placed = rows.withColumn("bucket", _place(F.array(*[F.lit(int(b)) for b in found.limits or [least]])))
    parts = min(BUCKETS, -(-found.n // (BUCKETS * bucket_rows)))
    if parts > 1:
        finer = placed.groupBy("bucket").agg(_quantiles(parts).alias("limits"))
        placed = placed.join(F.broadcast(finer), "bucket").withColumn("bucket", F.col("bucket") * BUCKETS + _place(F.col("limits"))).drop("limits")
    # One row per bucket: the first key, and the bucket before it; the first bucket follows the last.
    firsts = placed.groupBy("bucket").agg(F.min("_key").alias("_key"))
    order = Window.orderBy("bucket")
    last = F.last("bucket").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    lent = firsts.select("_key", F.coalesce(F.lag("bucket").over(order), last).alias("before"))
    own = F.struct(F.col("bucket"), F.lit(False).alias("borrowed"))
    copy = F.struct(F.col("before").alias("bucket"), F.lit(True).alias("borrowed"))
    copies = placed.join(F.broadcast(lent), "_key", "left").select(
        "doc_id", "_key", "_text", F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, copy))).alias("to"))
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    return (copies.select("to.bucket", "to.borrowed", "doc_id", "_key", "_text")
            .repartition(partitions, "bucket").sortWithinPartitions("bucket", "borrowed", "_key", "_text").select("bucket", "doc_id", "borrowed", "_text")
            .mapInArrow(_edits, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"))
