"""Near-duplicate groups of documents by the Jaccard similarity of their word shingles.

Two sets of similar size can only reach the similarity asked for if they differ in
few shingles. The hash universe is cut into more segments than that, so at least
one segment of the two sets agrees; where such segments would hold too few
shingles, half as many are used and agree up to one shingle, found through the
neighbourhood of one-shingle deletions. Which of the two a size band uses follows
from their expected cost. Each segment's shingles make one key. Segments of a single
shingle make none as long as enough others are left, since texts that only quote the
same passage share many of those.

A few documents that share a key are compared with each other. Where many do, their shingles are
counted. A close pair shares one of the rarest shingles of either set, as many as it can lack and one more,
so texts made from one template, which differ in more than that, drop out. Those left that share a rare shingle are
compared if they are few. Many of them form a star
around the first one, so no large group is expanded into all its pairs. Links between two others follow exactly from their
differences to a common reference: the majority set of the star's members near its centre. Two sets are close
only if both are near it or if their few differences overlap.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.deploy import ship_to_workers
from shopflow.llm.bitmaps import marked, maybe_among
from shopflow.llm.bpe_codec import flat_ranges
from shopflow.llm.components import components
from shopflow.llm.textblocks import mixed, range_hashes, spaced_words, text_blocks
from shopflow.plans.workspace import checkpoint_root

BAND_GROWTH = 1.2
COLLISION_COST = 5.0
#: Keys that a close pair shares beyond the first, in bands of sets of LARGE shingles or more.
EXTRA_KEYS, LARGE = 3, 50
#: Up to so many rows with the same key are paired with each other; more form a star.
SMALL_GROUP = 16
_SEEN = 200_000
#: Text per step of a task; the keys of its shingles take many times as much memory.
BLOCK_BYTES = 1 << 19


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, text after text, and their number in each.

    A text with fewer words than a shingle has one shingle of all its words.
    """
    text, starts, ends, first = spaced_words(data, offsets)
    count = np.diff(first)
    shingles = np.where(count == 0, 0, np.maximum(count - words + 1, 1))
    begin = flat_ranges(first[:-1], shingles)
    doc = np.repeat(np.arange(len(count)), shingles)
    last = np.minimum(begin + words, first[1:][doc]) - 1
    found = range_hashes(text, starts[begin], ends[last])
    order = np.lexsort((found, doc))
    found, doc = found[order], doc[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])
    return found[new], np.bincount(doc[new], minlength=len(count))


@lru_cache(maxsize=256)
def band(number: int, percent: int) -> tuple[int, int, int, int, bool, int]:
    """A size band: its smallest and largest set, segments, spare segments, whether keys leave out one shingle, and thin.

    Segments of at most ``thin`` shingles would make keys that sets with little else in
    common share. Spare segments let a set leave those keys out: a close pair still
    agrees in others.
    """
    low = math.ceil(BAND_GROWTH ** number)
    high = max(low, math.ceil(BAND_GROWTH ** (number + 1)) - 1)
    most = (100 - percent) * 2 * high // (100 + percent)
    if not most:  # only equal sets are similar, and those share their id
        return low, high, 0, 0, False, 0
    best, extra = None, EXTRA_KEYS * (low >= LARGE)
    for deletions in (False, True):
        needed = (most // 2 if deletions else most) + 1 + extra
        for thin, spread in ((deletions + 1, 1.5), (int(deletions), 3.0)):
            spare, expected = 0, math.inf
            while spare < min(needed, expected + spread * math.sqrt(expected)):
                spare += 1
                mean = low / (needed + spare)
                expected = (needed + spare) * math.exp(-mean) * sum(mean ** k / math.factorial(k) for k in range(thin + 1))
            if spare < needed:
                break
        segments = needed + spare
        cost = segments * (1 + COLLISION_COST * math.exp(-low / segments)) + deletions * high
        if best is None or cost < best[0]:
            best = (cost, segments, spare, deletions, thin)
    return low, high, *best[1:]


def segment_keys(hashes: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys of every set, how many of their band a close pair shares at least, and the set of each.

    A set has the keys of its own size band, and those of every higher band in which
    a set can be similar.
    """
    numbers = np.zeros(len(sizes), np.int64)
    top = 1
    while percent * band(top, percent)[0] <= 100 * sizes.max(initial=0):
        numbers[sizes >= band(top, percent)[0]] = top
        top += 1
    lows, _, segments, spares, deletions, thin = (np.array(x) for x in zip(*(band(k, percent) for k in range(top + 1)), strict=True))
    begins = np.cumsum(sizes) - sizes
    entry = np.flatnonzero(sizes > 0)
    scheme = numbers[entry]
    entries, schemes = [entry], [scheme]
    while len(entry):
        near = 100 * sizes[entry] >= percent * lows[np.minimum(scheme + 1, top)]
        near &= scheme < top
        entry, scheme = entry[near], scheme[near] + 1
        entries.append(entry)
        schemes.append(scheme)
    entry, scheme = np.concatenate(entries), np.concatenate(schemes)
    entry, scheme = entry[segments[scheme] > 0], scheme[segments[scheme] > 0]
    if not len(entry):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    m = segments[scheme]
    base = np.cumsum(m) - m
    token = hashes[flat_ranges(begins[entry], sizes[entry])]
    row = np.repeat(np.arange(len(entry)), sizes[entry])
    value = mixed(token)
    place = base[row] + ((token >> np.uint64(32)) * m[row].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    total = int(m.sum())
    fill = np.bincount(place, minlength=total)
    halves = [np.bincount(place, (half).astype(np.float64), total).astype(np.uint64)
              for half in (value & np.uint64(0xFFFFFFFF), value >> np.uint64(32))]
    sums = halves[0] + (halves[1] << np.uint64(32))
    owner = np.repeat(np.arange(len(entry)), m)
    name = mixed((scheme[owner] << 32).astype(np.uint64) + (np.arange(total) - base[owner]).astype(np.uint64))
    # The most shingles that a segment left out can have: thin, or fewer if that would leave out too many.
    level = deletions[scheme].astype(np.int64) - 1
    for most in range(int(thin.max()) + 1):
        few = np.bincount(owner, fill <= most, len(entry)) <= spares[scheme]
        level[few & (most >= deletions[scheme]) & (most <= thin[scheme])] = most
    # A close set can have one shingle more or less in a segment: both then show what is left without it.
    keep = fill > (level - deletions[scheme])[owner]
    keys, rows = [mixed(sums[keep] + name[keep])], [owner[keep]]
    less = deletions[scheme][row] & (fill[place] > level[row])
    if less.any():
        keys.append(mixed(sums[place[less]] - value[less] + name[place[less]]))
        rows.append(row[less])
    rows = np.concatenate(rows)
    return np.concatenate(keys), 1 + EXTRA_KEYS * (lows[scheme[rows]] >= LARGE), entry[rows]


def _list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values.view(np.int64)))


def _set_ids(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number per set that does not depend on the order of its shingles."""
    sums = np.append(np.uint64(0), np.cumsum(mixed(hashes)))
    ends = np.cumsum(sizes)
    return mixed(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _profiles(words: int):
    """Size and id of every document's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_blocks(batch.column("_text"), BLOCK_BYTES):
                hashes, sizes = shingle_sets(data, offsets, words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array(sizes, pa.int64()), pa.array(_set_ids(hashes, sizes))],
                    names=["doc_id", "n_shingles", "set_id"])
    return run


def _keys(words: int, percent: int):
    """Every key of every set, with the number of keys that a close pair shares; a task gives those of equal sets once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("_text"), BLOCK_BYTES):
                hashes, sizes = shingle_sets(data, offsets, words)
                ids = _set_ids(hashes, sizes)
                fresh = np.zeros(len(ids), bool)
                for i, k in enumerate(ids.tolist()):
                    if k not in seen:
                        fresh[i] = True
                        seen.add(k)
                if len(seen) > _SEEN:
                    seen.clear()
                keys, least, owner = segment_keys(hashes[np.repeat(fresh, sizes)], np.where(fresh, sizes, 0), percent)
                yield pa.RecordBatch.from_arrays([pa.array(ids[owner]), pa.array(keys.view(np.int64)), pa.array(least, pa.int32())],
                                                 names=["set_id", "key", "least"])
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_blocks(batch.column("_text"), BLOCK_BYTES):
                hashes, sizes = shingle_sets(data, offsets, words)
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(a, b - a), _list_array(hashes, sizes)], names=["node", "set"])
    return run


def _usual_differences(stars: DataFrame, percent: int) -> DataFrame:
    """Per centre, ``usual``: the differences to it that most of the members near it have.

    Members far from the centre differ in most of their shingles, and listing those would tell little.
    """
    near = stars.where(F.lit(100 + percent) * F.size("diff") <= F.lit(2 * (100 - percent)) * F.col("size"))
    members = near.groupBy("centre").agg(F.count(F.lit(1)).alias("n"))
    differ = near.select("centre", F.explode("diff").alias("e")).groupBy("centre", "e").agg(F.count(F.lit(1)).alias("k"))
    return differ.join(members, "centre").where("2 * k > n").groupBy("centre").agg(F.collect_list("e").alias("usual"))


def _links(stars: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) among the members of every star, from their differences to its centre.

    ``stars`` has centre, node, size and diff, the shingles that only one of node and
    centre has; the centre is a member too. With d the number of differences to the
    reference and slack = (100 - percent) * size - (100 + percent) * d, two members
    with slack sum >= 0 are linked for sure, and the one with the largest slack is
    linked to both. Any other linked pair shares a difference. The reference is the
    majority set of the members near the centre.
    """
    rows = stars.join(_usual_differences(stars, percent), "centre", "left").withColumn("usual", F.coalesce("usual", F.array().cast("array<bigint>")))
    rows = rows.select("centre", "node", "size", F.array_union(F.array_except("diff", "usual"), F.array_except("usual", "diff")).alias("diff"))
    rows = rows.withColumn("slack", F.lit(100 - percent) * F.col("size") - F.lit(100 + percent) * F.size("diff")).checkpoint()
    hub = rows.groupBy("centre").agg(F.max(F.struct("slack", "node")).alias("hub"))
    rows = rows.join(hub, "centre")
    sure = rows.where("slack + hub.slack >= 0 and node != hub.node").select(F.col("hub.node").alias("a"), F.col("node").alias("b"))
    # A pair with an outsider shares at least `needed` differences, so among all but the last
    # needed - 1 differences of either one, rarest first, there is a common one.
    step = F.lit(2.0 * (100 + percent))
    outside = F.col("slack") + F.col("hub.slack") < 0
    needed_out = F.ceil(-(F.col("slack") + F.col("hub.slack")) / step)
    needed_any = F.floor((F.col("hub.slack") - F.col("slack")) / step) + 1
    unsure = rows.join(rows.where(outside).select("centre").distinct(), "centre", "left_semi")
    each = unsure.select("centre", "node", "slack", F.size("diff").alias("d"), F.when(outside, F.size("diff") - needed_out + 1).otherwise(0).alias("first_out"),
                       (F.size("diff") - needed_any + 1).alias("first_any"), F.explode("diff").alias("e"))
    each = each.withColumn("f", F.count(F.lit(1)).over(Window.partitionBy("centre", "e")))
    each = each.withColumn("r", F.row_number().over(Window.partitionBy("centre", "node").orderBy("f", "e")))
    each = each.where("f > 1 and r <= greatest(first_out, first_any)").withColumn("left", F.col("d") - F.col("r") + 1)
    out = each.where("r <= first_out").select("centre", "e", F.col("node").alias("a"), F.col("slack").alias("sa"), F.col("left").alias("la"))
    near = each.where("r <= first_any").select("centre", "e", F.col("node").alias("b"), F.col("slack").alias("sb"), F.col("left").alias("lb"))
    # From the first difference they have in common on, both must have enough left to make a link.
    enough = F.col("sa") + F.col("sb") + 2 * (100 + percent) * F.least("la", "lb") >= 0
    met = out.join(near, ["centre", "e"]).where((F.col("a") != F.col("b")) & enough).groupBy("a", "b").agg(F.min("centre").alias("centre"))
    sides = [rows.select("centre", F.col("node").alias(n), F.col("slack").alias("s" + n), F.col("diff").alias("d" + n)) for n in ("a", "b")]
    shared = F.size(F.array_intersect("da", "db"))
    close = met.join(sides[0], ["centre", "a"]).join(sides[1], ["centre", "b"]).where(F.col("sa") + F.col("sb") + 2 * (100 + percent) * shared >= 0)
    return sure.union(close.select("a", "b")).distinct()


def _crowded(met: DataFrame) -> DataFrame:
    """set_id of the sets that may be close to another one with which they meet in a large group.

    Such a pair has at least ``least`` keys in common. A set that shares fewer, whoever with, is in none.
    ``met`` has set_id, key, least and n, the number of rows with the key.
    """
    own = met.groupBy("set_id").agg(F.max("n").alias("n"), F.count(F.lit(1)).alias("k"), F.min("least").alias("least"))
    return own.where((F.col("n") > SMALL_GROUP) & (F.col("k") >= F.col("least"))).select("set_id")


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """set_id and those shingles ``e`` of which a close pair shares at least one, with n and the centre of all that have it so.

    Shingles are ranked from the rarest on. A close pair has so much in common that it cannot
    all lie beyond the first ones of either set. The centre is the set with the smallest part that no other
    set has, since edited copies are closer to their original than to each other. ``sets`` has set_id, size and set.
    """
    each = sets.select("set_id", "size", F.explode("set").alias("e"))
    shared = each.groupBy("e").agg(F.count(F.lit(1)).alias("f")).where("f > 1")
    own = Window.partitionBy("set_id")
    # Shingles of one set only are its rarest, but no other set has them.
    ranked = each.join(shared, "e").withColumn("alone", F.col("size") - F.count(F.lit(1)).over(own))
    ranked = ranked.withColumn("r", F.row_number().over(own.orderBy("f", "e")) + F.col("alone"))
    first = ranked.where(F.col("r") <= F.col("size") - F.ceil(F.lit(percent) * F.col("size") / 100) + 1)
    first = first.select("set_id", "e", (F.col("alone") / F.col("size")).alias("alone"), "size").checkpoint()
    centre = F.min(F.struct("alone", -F.col("size"), "set_id"))["set_id"]
    groups = first.groupBy("e").agg(F.count(F.lit(1)).alias("n"), centre.alias("centre")).where("n > 1")
    return first.select("set_id", "e").join(groups, "e")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """Per row its doc_id, number of distinct shingles, and component_id.

    Documents are linked when 100 * shared shingles >= ``percent`` * all shingles of the
    two. component_id is the smallest doc_id reachable through links, the document
    included. NULL and empty texts have no shingles and no links; rows with equal
    doc_id and text are copies of each other, and rows without doc_id stay alone.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_to_workers(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("_text"))
    profiles = texts.mapInArrow(_profiles(words), "doc_id long, n_shingles long, set_id long").checkpoint()
    sets = profiles.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"))
    met = (texts.where("doc_id is not null").select("_text").mapInArrow(_keys(words, percent), "set_id long, key long, least int")
           .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("n > 1").checkpoint())
    # A close pair that meets in no large group meets in `least` small ones.
    few = met.where(F.col("n") <= SMALL_GROUP).groupBy("key").agg(F.min("least").alias("least"), F.collect_set("set_id").alias("ids"))
    few = few.where(F.size("ids") > 1).select("least", "ids", F.explode("ids").alias("set_id"))
    few = few.select("least", "set_id", F.explode(F.filter("ids", lambda x: x > F.col("set_id"))).alias("other")).groupBy("set_id", "other").agg(
        F.count(F.lit(1)).alias("k"), F.min("least").alias("least")).where("k >= least").select("set_id", "other").checkpoint()
    many = _crowded(met).withColumn("many", F.lit(True))
    linked = few.select("set_id").union(few.select("other")).distinct().join(many, "set_id", "full")
    nodes = sets.join(linked, "set_id").checkpoint()
    wanted = maybe_among(texts.where("doc_id is not null").withColumnRenamed("doc_id", "node"), "node", nodes)
    shingles = wanted.mapInArrow(_sets(words), "node long, set array<bigint>").join(nodes, "node").dropDuplicates(["node"])
    shingles = shingles.select("set_id", "node", "size", "set", "many").checkpoint()
    rare = _rare_shingles(shingles.where("many"), percent).checkpoint()
    pairs = rare.where((F.col("n") > SMALL_GROUP) & (F.col("centre") != F.col("set_id"))).select("centre", "set_id").distinct().checkpoint()
    some = rare.where(F.col("n") <= SMALL_GROUP).select("e", "set_id")
    few = few.union(some.join(some.select("e", F.col("set_id").alias("other")), "e").where("set_id < other").select("set_id", "other")).distinct()
    # Sets are large: only those that are compared are shuffled.
    centres = maybe_among(shingles.select(F.col("set_id").alias("centre"), F.col("set").alias("other")), "centre", pairs)
    star = pairs.union(pairs.select("centre", F.col("centre").alias("set_id")).distinct())
    stars = star.join(maybe_among(shingles.drop("many"), "set_id", star), "set_id").join(centres, "centre").select(
        "centre", "node", "size", F.array_union(F.array_except("set", "other"), F.array_except("other", "set")).alias("diff"))
    other = shingles.select(F.col("set_id").alias("other"), F.col("node").alias("b"), F.col("size").alias("size_b"), F.col("set").alias("set_b"))
    common = F.size(F.array_intersect("set", "set_b"))
    sized = few.join(shingles.select("set_id", "node", "size"), "set_id").join(other.select("other", "size_b"), "other").where(
        (100 * F.col("size") >= percent * F.col("size_b")) & (100 * F.col("size_b") >= percent * F.col("size"))).select("set_id", "other").checkpoint()
    direct = sized.join(maybe_among(shingles.drop("many"), "set_id", sized), "set_id").join(maybe_among(other, "other", sized), "other").where(
        (100 + percent) * common >= percent * (F.col("size") + F.col("size_b"))).select(F.col("node").alias("a"), "b")
    groups = components(_links(stars.checkpoint(), percent).union(direct), "a", "b")
    named = sets.join(groups, "node").select("set_id", "component")
    named = sets.join(named, "set_id", "left").select("set_id", F.coalesce("component", "node").alias("component_id"))
    return profiles.join(named, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id.

    Of rows with equal doc_id one stays. Rows without doc_id all stay.
    """
    groups = near_duplicate_groups(docs, words, percent).where("doc_id is not null").groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("n")).checkpoint()
    # Only documents that may have a similar one are shuffled.
    found = marked(docs, "doc_id", groups.where("n > 1 or component_id != doc_id"))
    alone = found.where("not _maybe or doc_id is null").select(*docs.columns)
    first = found.where("_maybe").join(groups.where("component_id = doc_id").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return alone.union(first.select(*docs.columns))
