"""Weights, scores and ranks against the formulas in plain Python, over made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from shopflow.llm.importance_sample import lowest_drawn, resembling_sample


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, target):
    buckets = [Counter(crc32(w.encode()) % 10000 for t in texts for w in words(t)) for texts in ([t for _, t in docs], target)]
    corpus, wanted = buckets
    sums = corpus.total() + 10000, wanted.total() + 10000
    rows = {}
    for i, text in docs:
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * sums[0] / ((corpus[b] + 1) * sums[1]))) for b in (crc32(w.encode()) % 10000 for w in words(text))]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    able = sorted((i for i, r in rows.items() if r[0] >= 20), key=lambda i: (-rows[i][2], i))
    ranks = {i: k + 1 for k, i in enumerate(able[:10 * len(able) // 100])}
    return {i: (*r, ranks.get(i)) for i, r in rows.items()}


def test_ranks_equal_the_formula(spark):
    pick = random.Random(6)
    docs = [(i, " ".join(pick.choice(["Wort", "word", "été", "x1", "a-b", f"n{pick.randrange(40)}"]) for _ in range(pick.choice([5, 19, 20, 60])))) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "?! 。"), (1003, "long " * 50_000)]
    target = ["word word x1 n3", None, "", "n3 n3 n4"]
    frames = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, score int"), spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.doc_id: tuple(r)[1:] for r in resembling_sample(*frames).collect()}
    assert got == expected(docs, target)


def test_odd_tables(spark):
    text = "one of twenty words " * 5
    docs = spark.createDataFrame([(7, text)] * 25 + [(None, text), (8, None)], "doc_id long, text string")
    target = spark.createDataFrame([], "text string")
    got = resembling_sample(docs, target).collect()
    assert len(got) == 27 and sorted(r.rank for r in got if r.rank) == [1, 2] and all(r.doc_id == 7 for r in got if r.rank)
    assert resembling_sample(docs.where("false"), target).count() == 0
    assert {r.rank for r in resembling_sample(docs.limit(5), target).collect()} == {None}


def test_cutoff_among_many_equal_scores(spark):
    scores = spark.createDataFrame([(i, 5 if i % 3 else i) for i in range(3000)], "doc_id long, score long")
    rows = sorted(((5 if i % 3 else i), -i) for i in range(3000))[::-1]
    for number in (1, 900, 1500, 2999, 3000):
        score, doc_id = rows[number - 1]
        assert lowest_drawn(scores, number, 3000) == (score, -doc_id)
