"""Groups of near-duplicate documents by fingerprints that differ in a few bits (SimHash).

Pairs of near fingerprints are found by the general pigeonhole principle. Bits that tend to be equal
together are put in the same part of the fingerprint. Each part gets a threshold of its own, or
none, so that any two fingerprints within the distance asked for are within the threshold of at
least one part. The thresholds are those with the lowest estimated number of candidates, found
by dynamic programming over counts of the data itself. A fingerprint then probes each part for
all values within its threshold, and candidates are verified.

Where very many fingerprints share a value, they are not compared with each other. Two
fingerprints that differ in two bits or fewer also share a neighbour, one that is at most one bit from
both; grouping by neighbours finds the same links with a fixed number of rows each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.deploy import ship_to_workers
from shopflow.llm.bitmaps import marked
from shopflow.llm.bpe_codec import flat_ranges
from shopflow.llm.components import components
from shopflow.llm.textblocks import spaced_words, text_blocks
from shopflow.plans.workspace import checkpoint_root

BITS, SEED = 64, 42
#: Linked fingerprints differ in so many bits at most. Finding links by shared neighbours needs exactly two.
DISTANCE = 2
BLOCK_BYTES = 1 << 20
#: Numbers of parts to choose from.
PARTS = (2, 3)
#: From so many fingerprints with the same value on, pairs cost more than neighbours.
CROWD = 2 * (BITS + 1)
#: What a key costs, in candidates compared.
KEY_COST = 4.0


def simhashes(data: np.ndarray, offsets: np.ndarray, words: int) -> np.ndarray:
    """The fingerprint of every text: each bit is set if it is in over half its shingles' hashes.

    Repeated shingles count as often as they occur. A text with fewer words than a shingle has
    one of all its words; one without words has fingerprint 0.
    """
    text, starts, ends, first = spaced_words(data, offsets)
    count = np.diff(first)
    shingles = np.where(count == 0, 0, np.maximum(count - words + 1, 1))
    begin = flat_ranges(first[:-1], shingles)
    last = np.minimum(begin + words, np.repeat(first[1:], shingles)) - 1
    buffer, digest = text.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(buffer[a:b], SEED) for a, b in zip(starts[begin].tolist(), ends[last].tolist(), strict=True)), np.uint64, len(begin))
    found = np.zeros(len(count), np.uint64)
    full = np.flatnonzero(shingles)
    if len(full):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, (np.cumsum(shingles) - shingles)[full], axis=0, dtype=np.int64)
        found[full] = np.packbits(2 * ones > shingles[full, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return found


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_blocks(batch.column("_text"), BLOCK_BYTES):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), pa.array(simhashes(data, offsets, words).view(np.int64))],
                                                 names=["doc_id", "fp"])
    return run


def _bit_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each two bits are set together; those of a bit with itself are its own count."""
    table = np.zeros((BITS, BITS))
    for batch in batches:
        values = batch.column("fp").to_numpy(zero_copy_only=False)
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
        table += bits.T @ bits
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(table.ravel().astype(np.int64))], names=["cell", "n"])


def correlated_parts(together: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of about equal size, each grown from its most correlated bits."""
    share = np.diag(together) / total
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(together / total - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    left, groups = list(range(BITS)), []
    for number in range(parts):
        size = (BITS * (number + 1)) // parts - (BITS * number) // parts
        group = [max(left, key=lambda b: related[b, left].max())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: related[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(costs: list[list[float]]) -> tuple[float, list[int]]:
    """Cost and thresholds of the cheapest allocation.

    ``costs[part][k]`` is the cost of threshold k - 1, where -1 means not to probe the part. The
    thresholds plus one add up to the last k, which is one more than the distance.
    """
    best: list[tuple[float, list[int]] | None] = [(0.0, []), *[None] * (len(costs[0]) - 1)]
    for part in costs:
        best = [min(((old[0] + part[k], [*old[1], k - 1]) for k in range(units + 1) if (old := best[units - k])), default=None)
                for units in range(len(part))]
    return best[-1]


def _value(bits: list[int]) -> Column:
    mask = sum(1 << b for b in bits)
    return F.col("fp").bitwiseAND(F.lit(mask - (mask >> 63 << 64)))


def _flips(bits: list[int], most: int) -> list[int]:
    """Signed 64-bit masks that flip up to ``most`` of the bits."""
    masks = [sum(1 << b for b in chosen) for k in range(most + 1) for chosen in combinations(bits, k)]
    return [m - (m >> 63 << 64) for m in masks]


def probing_plan(distinct: DataFrame) -> list[tuple[list[int], int]]:
    """The parts to probe, as lists of bits, and their thresholds, chosen from counts over all fingerprints."""
    cells = distinct.select("fp").mapInArrow(_bit_table, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    together = np.zeros(BITS * BITS)
    for cell in cells:
        together[cell.cell] = cell.n
    together = together.reshape(BITS, BITS)
    total = distinct.count()
    groups = [g for parts in PARTS for g in correlated_parts(together, max(total, 1), parts)]
    values = distinct.select(F.posexplode(F.array(*[_value(g) for g in groups])).alias("part", "value"))
    shared = values.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n")).groupBy("part").agg(
        F.sum(F.least((F.col("n") - 1) / 2, F.lit(CROWD / 2)) * F.col("n")).alias("candidates"))
    met = {r.part: r.candidates for r in shared.collect()}
    share = np.diag(together) / max(total, 1)
    odds = 2 * share * (1 - share) / (1 - 2 * share * (1 - share))
    plans, at = [], 0
    for parts in PARTS:
        costs = []
        for number in range(at, at + parts):
            row, grown, ways = [0.0], 1.0, 1.0
            for k in range(DISTANCE + 1):
                row.append(met.get(number, 0.0) * grown + KEY_COST * total * len(_flips(groups[number], k)))
                ways *= odds[groups[number]].sum() / (k + 1)
                grown += ways
            costs.append(row)
        cost, thresholds = allocate(costs)
        plans.append((cost, [(g, t) for g, t in zip(groups[at:at + parts], thresholds, strict=True) if t >= 0]))
        at += parts
    return min(plans, key=lambda p: p[0])[1]


def _probe(number: int, bits: list[int]) -> Callable[[Column], Column]:
    """The key of a part's value after a flip, and whether it is the fingerprint's own."""
    return lambda flip: F.struct(F.xxhash64(F.lit(number), _value(bits).bitwiseXOR(flip)).alias("key"), (flip == 0).alias("own"))


def near_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links (a, b) between the nodes of ``distinct`` (fp, node) that connect all fingerprints within DISTANCE bits.

    Of a large group of fingerprints that are all near each other, each is linked to the first one only.
    """
    keys = [F.transform(F.array(*map(F.lit, _flips(bits, threshold))), _probe(number, bits)) for number, (bits, threshold) in enumerate(probing_plan(distinct))]
    probes = distinct.select("fp", "node", F.inline(F.concat(*keys)))
    crowded = probes.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWD)
    probes = marked(probes, "key", crowded.checkpoint())
    few = probes.where("not _maybe")
    own = few.where("own").select("key", F.col("fp").alias("other"), F.col("node").alias("b"))
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= DISTANCE
    pairs = few.join(own, "key").where((F.col("node") != F.col("b")) & near).select(F.col("node").alias("a"), "b")

    many = probes.where("_maybe").select("fp", "node").distinct()
    flips = F.array(*map(F.lit, _flips(list(range(BITS)), 1)))
    met = many.select("node", F.explode(F.transform(flips, lambda m: F.col("fp").bitwiseXOR(m))).alias("neighbour"))
    groups = met.groupBy("neighbour").agg(F.collect_list("node").alias("nodes")).where(F.size("nodes") > 1)
    stars = groups.select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")).where("a != b")
    return pairs.union(stars)


def simhash_groups(docs: DataFrame, words: int = 3, text: str = "text") -> DataFrame:
    """Per row its doc_id, fingerprint (16 hexadecimal digits) and component_id.

    Documents are linked if their fingerprints differ in at most DISTANCE bits; component_id is the smallest
    doc_id reachable through links, the document included. NULL and empty texts have fingerprint 0
    and are linked like others. Rows without doc_id have a fingerprint, but no links and no component_id.
    """
    checkpoint_root(docs.sparkSession)
    ship_to_workers(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("_text"))
    rows = texts.mapInArrow(_fingerprints(words), "doc_id long, fp long").checkpoint()
    distinct = rows.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("node")).checkpoint()
    groups = components(near_fingerprints(distinct), "a", "b")
    named = distinct.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    found = rows.join(named, "fp", "left")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
