"""License statements in documents, found by votes on alignment diagonals.

Every run of three words in a text is joined to the places where it stands in the
license templates. A hit at word p of the text and word t of a template votes for the
diagonal p - t, the place where the template would begin. Neighbouring diagonals are
merged, so inserted or missing words do not split a statement. A merged span that holds
most of the template's word triples is then compared with the template word by word, and
where statements of several templates overlap, only the best match counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.words import split_words

TRIPLE = 3
NEAR = 3
MIN_SHARE = 0.7
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
KELVIN = "K"  # the one other character whose lower-case form is an ASCII letter

#: Phrases that name a license outright; each place counts.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

#: Opening statements of common licenses, lower-cased, without punctuation.
STATEMENTS = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("reserved", "all rights reserved"),
)


def _template_triples(spark, phrases, statements) -> DataFrame:
    """One row per word triple of every template, and one marker that every text hits."""
    rows = [("", None, 0, 0, 0, False, [])]
    for number, (label, text, base) in enumerate([(*p, True) for p in phrases] + [(*s, False) for s in statements]):
        words = text.split()
        rows += [(" ".join(words[i:i + TRIPLE]), label, number, i, len(words) - TRIPLE + 1, base, words) for i in range(len(words) - TRIPLE + 1)]
    table = spark.createDataFrame(rows, "triple string, label string, template int, at int, triples int, base boolean, words array<string>")
    part = F.split("triple", " ")
    return table.withColumn("h", F.when(F.col("triple") == "", F.lit(0)).otherwise(F.xxhash64(part[0], part[1], part[2]))).drop("triple")


def _letters(words: Column, template: Column) -> Column:
    """Words as one character each: that of their place in the template, or one for all others."""
    return F.array_join(F.transform(words, lambda w: F.char(F.array_position(template, w) + 32)), "")


def license_spans(docs: DataFrame, text: str = "text", phrases=PHRASES, statements=STATEMENTS) -> DataFrame:
    """Per input row: its number of words, and the merged license spans found in it.

    Words are runs of letters, digits and non-ASCII characters after lower-casing A to Z.
    ``spans`` is an array of structs: template, label, base, start (its first possible word),
    share of the template's word triples found, and exact. Without any, and for NULL and empty
    texts, it is empty. ``row_id`` tells rows with equal doc_id apart.
    """
    lowered = F.lower(F.replace(F.coalesce(F.col(text), F.lit("")), F.lit(KELVIN), F.lit("ø")))
    words = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", split_words(lowered, GAP).alias("_w"))
    table = _template_triples(docs.sparkSession, phrases, statements)
    known = [r.h for r in table.select("h").distinct().collect()]
    reach = max(len(t.split()) for _, t in (*phrases, *statements))
    triples = F.transform("_w", lambda w, i: F.struct(F.xxhash64(w, F.get("_w", i + 1), F.get("_w", i + 2)).alias("h"), i.alias("p")))
    found = words.select("row_id", "doc_id", "_w", F.filter(triples, lambda t: t.h.isin(known)).alias("_t"))
    # Each hit takes the words along that a span beginning with it can hold, from word ``left`` on.
    near = F.transform("_t", lambda t: F.struct(
        t.h.alias("h"), t.p.alias("p"), F.greatest(t.p - reach, F.lit(0)).alias("left"),
        F.slice("_w", F.greatest(t.p - reach, F.lit(0)) + 1, F.lit(4 * reach)).alias("around")))
    own = F.array(F.struct(F.lit(0).cast("long").alias("h"), F.lit(0).alias("p"), F.lit(0).alias("left"), F.array().cast("array<string>").alias("around")))
    hits = found.select("row_id", "doc_id", F.size("_w").cast("long").alias("n_words"), F.inline(F.concat(own, near))).join(F.broadcast(table), "h")
    by = ["row_id", "doc_id", "n_words", "template", "label", "base", "triples", "words"]
    votes = hits.groupBy(*by, (F.col("p") - F.col("at")).cast("long").alias("start")).agg(
        F.count(F.lit(1)).alias("votes"), F.min(F.struct("p", "at", "left", "around")).alias("first"), F.max(F.struct("p", "at")).alias("last"))
    along = Window.partitionBy("row_id", "template").orderBy("start")
    far = F.col("base") | (F.col("start") - F.lag("start").over(along) > NEAR)
    merged = (votes.withColumn("_new", F.when(far, 1).otherwise(0)).withColumn("_span", F.sum("_new").over(along))
              .groupBy(*by, "_span").agg(F.min("start").alias("start"), F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last")))
    share = F.least(F.lit(1.0), F.col("votes") / F.col("triples"))
    likely = F.col("label").isNotNull() & (share >= F.when(F.col("base"), 1.0).otherwise(MIN_SHARE))
    size = F.size("words")
    begin = F.greatest(F.col("first.p") - F.col("first.at"), F.lit(0))
    finish = F.least(F.col("last.p") - F.col("last.at") + size, F.col("first.left") + F.size("first.around"))
    placed = merged.withColumn("share", F.when(likely, share)).withColumns({"begin": begin, "finish": finish})
    part = F.slice("first.around", F.col("begin") - F.col("first.left") + 1, F.greatest(F.col("finish") - F.col("begin"), F.lit(0)))
    edits = F.levenshtein(_letters(part, F.col("words")), _letters(F.col("words"), F.col("words")))
    # Words of the template that stand in the span in order; the rest of the span is extra.
    same = F.greatest(size, F.col("finish") - F.col("begin")) - edits
    checked = placed.withColumn("same", F.when(F.col("share").isNotNull(), same))
    rank = F.when(~F.col("base") & (F.col("same") >= MIN_SHARE * size), F.struct(
        (size - F.col("same")).alias("missing"), (F.col("finish") - F.col("begin") - F.col("same")).alias("extra")))
    # No span is longer than the words that its first hit took along.
    beside = Window.partitionBy("row_id").orderBy("begin").rangeBetween(-4 * reach, 4 * reach)
    rivals = F.collect_list(F.when(F.col("rank").isNotNull(), F.struct("begin", "finish", "rank"))).over(beside)
    ranked = checked.withColumn("rank", rank).withColumn("rivals", rivals)
    beaten = F.exists("rivals", lambda r: (r.begin < F.col("finish")) & (r.finish > F.col("begin")) & (r["rank"] < F.col("rank")))
    span = F.when(F.col("share").isNotNull() & (F.col("base") | (F.col("rank").isNotNull() & ~beaten)),
                  F.struct("template", "label", "base", "start", "share"))
    return ranked.groupBy("row_id", "doc_id", "n_words").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: words, places of outright phrases, their labels, all labels, and the best share."""
    base = F.filter("spans", lambda s: s.base)
    starts = F.transform(base, lambda s: s.start)

    def names(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s.label))), ",")

    return license_spans(docs).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        names(base).alias("base_labels"), names(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s.share)), F.lit(0.0)).alias("score"))
