"""Removal of lines that repeat, exactly or nearly, earlier lines of the corpus.

Exact repeats are found by hash, whatever their length. Near ones are only looked for
among lines of MIN_CHARS characters or more, as a few edits turn a short line into another.

Two lines within EDITS edits of each other share one of EDITS + 1 equal parts of the
shorter one, shifted by a few characters at most. Every distinct long line is indexed by the
hashes of its own parts and probes for lines of its own length or slightly shorter ones
with the substrings that can still match. Lines that meet are compared by edit distance,
computed within the band that the limit leaves.

Very many lines can share a part, such as an indent or a set phrase. These are not compared with each other for it, but cut
into more parts, of which near lines share all but EDITS. So it is enough to index each line by its EDITS + 1 rarest ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.bitmaps import marked, maybe_among
from shopflow.plans.workspace import checkpoint_root

EDITS = 2
MIN_CHARS = 30


#: More lines than this with the same part are told apart by their rarest ones of FINE_PARTS.
CROWD, FINE_PARTS = 64, 6


def _part(length: Column, number: int, parts: int) -> tuple[Column, Column]:
    """Start (from 0) and length of one of ``parts`` parts; the last ones are longer if need be."""
    short = F.floor(length / parts).cast("int")
    long_ones = length % parts
    return short * number + F.greatest(F.lit(0), F.lit(number - parts) + long_ones), short + (F.lit(number) >= F.lit(parts) - long_ones).cast("int")


def _key(line: str, length: Column, number: int, parts: int, shift: int = 0) -> Column:
    start, size = _part(length, number, parts)
    return F.xxhash64(F.lit(number), length, F.substring(F.col(line), start + 1 + shift, size))


def part_keys(line: str, edits: int = EDITS) -> Column:
    """Hashes of the line's own ``edits`` + 1 parts, then of other substrings that match parts of lines at most ``edits`` shorter.

    Part i of the shorter line can only be shifted by the edits before it, and these
    and the edits after it together make up the difference in length.
    """
    own = [(0, i, 0) for i in range(edits + 1)]
    others = [(less, i, shift) for less in range(edits + 1) for i in range(edits + 1)
              for shift in range(max(-i, less - (edits - i)), min(i, less + (edits - i)) + 1) if (less, shift) != (0, 0)]
    return F.array(*[_key(line, F.length(line) - less, i, edits + 1, shift) for less, i, shift in own + others])


def _later(index: DataFrame, probes: DataFrame, edits: int) -> DataFrame:
    """``h`` of the lines near an earlier one that shares a key; the search for a line ends with the first one found.

    Both tables have key, h, line and first, the place where the line first stands.
    """
    other = [F.col(c).alias(f"other_{c}") for c in ("h", "line", "first")]
    near = (F.col("other_first") < F.col("first")) & (F.levenshtein("line", "other_line", edits) >= 0)

    def found(rows: DataFrame, earlier: DataFrame) -> DataFrame:
        return rows.join(earlier.select(F.col("key").alias("other_key"), *other), (F.col("key") == F.col("other_key")) & near, "left_semi").select("h")
    return found(probes, index).union(found(index, probes))


def _later_in_crowds(lines: DataFrame, edits: int) -> DataFrame:
    """``h`` of the lines near an earlier one, for lines (h, line, first) of which very many share a part."""
    length = F.length("line")
    own = F.array(*[_key("line", length, i, FINE_PARTS) for i in range(FINE_PARTS)])
    parts = lines.select("h", F.explode(own).alias("key"))
    common = parts.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("h").orderBy("n", "key"))
    rarest = parts.join(common, "key").withColumn("r", rank).where(F.col("r") <= edits + 1).select("h", "key")
    shifts = [(less, i, shift) for less in range(edits + 1) for i in range(FINE_PARTS)
              for shift in range(-edits, edits + 1) if abs(shift) + abs(less - shift) <= edits]
    probes = lines.select("h", F.explode(F.array_distinct(F.array(*[_key("line", length - less, i, FINE_PARTS, shift) for less, i, shift in shifts]))).alias("key"))
    index = rarest.checkpoint()
    met = probes.join(index.groupBy("key").agg(F.min("h").alias("a"), F.max("h").alias("b")), "key").where("h != a or h != b").select("h", "key")
    return _later(index.join(lines, "h").checkpoint(), met.join(lines, "h").checkpoint(), edits)


def repeated_lines(docs: DataFrame, text: str = "text", edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """doc_id, line number (from 0) and hash of every line that repeats an earlier one.

    Lines are in order of doc_id and number. A line repeats another if they are equal or, where
    both have at least ``min_chars`` characters, if at most ``edits`` insertions, deletions or
    replacements of characters turn one into the other. Blank lines never count, nor do rows
    without doc_id.
    """
    checkpoint_root(docs.sparkSession)
    lines = docs.where(F.col("doc_id").isNotNull() & F.col(text).isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("n", "line"))
    lines = lines.where(F.col("line").rlike(r"(?U)\S")).withColumn("h", F.xxhash64("line"))
    place = F.struct("doc_id", "n")
    places = lines.select("h", place.alias("place"), F.when(F.length("line") >= min_chars, part_keys("line", edits)).alias("keys"))
    distinct = places.groupBy("h").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.first("keys").alias("keys")).checkpoint()
    keys = distinct.select("h", F.posexplode("keys").alias("i", "key"))
    own = keys.where(F.col("i") <= edits).select("h", "key", F.lit(True).alias("own"))
    # Most substrings are nobody's part; they go before anything is shuffled.
    asking = own.union(maybe_among(keys.where(F.col("i") > edits).select("h", "key", F.lit(False).alias("own")), "key", own)).checkpoint()
    shared = asking.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("h").alias("a"), F.max("h").alias("b"), F.bool_or("own").alias("own"))
    shared = shared.where("own and a != b").select("key", "n").checkpoint()
    met = maybe_among(asking, "key", shared).join(shared, "key").checkpoint()
    # Only lines that share a part need their text.
    wanted = met.groupBy("h").agg((F.max("n") > CROWD).alias("crowded")).checkpoint()
    texts = maybe_among(lines.select("h", "line"), "h", wanted).dropDuplicates(["h"])
    texts = texts.join(wanted, "h").join(distinct.select("h", "first"), "h").checkpoint()
    few = met.where(F.col("n") <= CROWD).select("h", "key", "own").join(texts.drop("crowded"), "h")
    later = _later(few.where("own"), few, edits).union(_later_in_crowds(texts.where("crowded").drop("crowded"), edits)).distinct()
    known = (distinct.select("h", "first", "last").join(later.withColumn("near", F.lit(True)), "h", "left")
             .where(F.col("near") | (F.col("first") != F.col("last"))).select("h", "first", "near").checkpoint())
    again = maybe_among(lines.select("doc_id", "n", "h"), "h", known).join(known, "h")
    return again.where(F.col("near") | (place != F.col("first"))).select("doc_id", "n", "h").distinct()


def drop_repeated_lines(docs: DataFrame, text: str = "text", edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """All rows and columns of ``docs`` with repeated lines removed from the text, and n_dropped.

    The first of a group of repeated lines stays, so every passage remains once in the corpus.
    NULL and empty texts and rows without doc_id are returned as they are. Rows that are equal
    in doc_id and text are one document and lose the same lines.
    """
    names = docs.columns
    # Other columns go by their place, so their names cannot clash with those used here.
    docs = docs.toDF(*[c if c in ("doc_id", text) else f"_other{i}" for i, c in enumerate(names)])
    repeated = repeated_lines(docs, text, edits, min_chars)
    drops = repeated.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set(F.struct("n", "h")).alias("_drops")).checkpoint()
    # Only documents that may have repeated lines are shuffled.
    rows = marked(docs.withColumn("_doc", F.col("doc_id").cast("long")), "_doc", drops)
    whole = rows.where("not _maybe").select(*docs.columns, F.lit(0).cast("long").alias("n_dropped"))

    def others(lines: Column) -> Column:
        gone = F.transform(F.filter("_drops", lambda d: F.xxhash64(F.get(lines, d.n)) == d.h), lambda d: d.n)
        return F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i)), "\n")

    # As an element of an array, the lines are split once for each text.
    kept = F.get(F.transform(F.array(F.split(F.col(text), "\n")), others), F.lit(0))
    kept = F.when(F.col("_drops").isNull(), F.col(text)).otherwise(kept)
    dropped = F.coalesce(F.size("_drops"), F.lit(0)).cast("long")
    cut = rows.where("_maybe").join(drops, "_doc", "left")
    rows = whole.union(cut.select(*[kept.alias(c) if c == text else F.col(c) for c in docs.columns], dropped.alias("n_dropped")))
    return rows.toDF(*names, "n_dropped")
