"""Fingerprints and their groups against brute force, over made-up texts and fingerprints."""

import random

import xxhash

from shopflow.llm.components import components
from shopflow.llm.simhash import BITS, allocate, near_fingerprints, simhash_groups


def expected_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(BITS) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_groups(values):
    """The smallest key reachable from every key of ``values`` through values that differ in two bits or fewer."""
    group = {}
    for key in sorted(values):
        if key in group:
            continue
        group[key], todo = key, [key]
        while todo:
            at = todo.pop()
            for other in values:
                if other not in group and (values[at] ^ values[other]).bit_count() <= 2:
                    group[other] = key
                    todo.append(other)
    return group


def test_groups_of_texts_equal_brute_force(spark):
    pick, rows = random.Random(4), []
    for size in (1, 2, 3, 4, 30, 200):
        base = [f"w{pick.randrange(900)}" for _ in range(size)]
        for _ in range(12):
            words = list(base)
            words[pick.randrange(size)] = pick.choice(words + ["é", "X"])
            rows.append((len(rows) * 37 % 211, " ".join(words)))
    rows += [(500, None), (501, ""), (502, "\t \n"), (503, "a b c " * 300), (504, "A  B\tC " * 300)]
    docs = spark.createDataFrame([(i, t, i) for i, t in rows] + [(None, "a b c", 0)], "doc_id long, text string, fp long")
    values = {i: expected_fingerprint(t) for i, t in rows}
    group = expected_groups(values)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(docs).collect()}
    assert got.pop(None)[1] is None
    assert got == {i: (f"{values[i]:016x}", group[i]) for i in values}
    assert simhash_groups(docs.where("false")).count() == 0


def test_crowds_of_near_fingerprints_equal_brute_force(spark):
    pick = random.Random(8)
    values = {0, (1 << 64) - 1}
    for changes in (3, 8):  # over three hundred fingerprints around each centre
        centre = pick.getrandbits(64)
        for _ in range(330):
            flips = sum(1 << b for b in pick.sample(range(BITS), pick.randrange(changes + 1)))
            values.add(centre ^ flips)
    values |= {pick.getrandbits(64) for _ in range(100)}
    nodes = dict(enumerate(pick.sample(sorted(values), len(values))))
    table = spark.createDataFrame([(v - (v >> 63 << 64), n) for n, v in nodes.items()], "fp long, node long")
    got = {r.node: r.component for r in components(near_fingerprints(table), "a", "b").collect()}
    group = expected_groups(nodes)
    assert {n: got.get(n, n) for n in nodes} == group and len(set(group.values())) > 100


def test_thresholds_follow_the_costs():
    assert allocate([[0, 1, 9, 99], [0, 1, 9, 99], [0, 1, 9, 99]]) == (3, [0, 0, 0])
    assert allocate([[0, 1, 2, 99], [0, 50, 60, 99], [0, 7, 80, 99]]) == (9, [1, -1, 0])
