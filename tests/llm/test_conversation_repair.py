"""Repairs against every possible edit of small conversations, all of them made up for the test."""

import hashlib
import random
import re
from itertools import product

from pyspark.sql import functions as F

from shopflow.llm.conversation_repair import END, FAULTS, piece_costs, piece_walks, repair, repair_report

NAMES = {"u": "user", "a": "assistant"}
INSERTS = ["", "u", "a", "ua", "au", "uu", "aa"]
TEXTS = ["Hi.", "Why?", "no end", "", " \n", "So. and so"]


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows):
    """Cost, edits and repaired text by trying all edits."""
    options = []
    for (role, text), fault in zip(rows, faults(rows), strict=True):
        extra = 3 * (fault == "truncated")
        kept = [] if fault in ("blank", "duplicate") else [("K", extra, role[:1], f"{role}:{text}")] + [("R", 3 + extra, r, f"{n}:{text}") for r, n in NAMES.items()]
        options.append([("D", 4, "", None), *kept])
    best = None
    for inserts in product(INSERTS, repeat=len(rows) + 1):
        price = 3 * sum(map(len, inserts))
        if best and price > best[0]:
            continue
        for edits in product(*options):
            cost = price + sum(e[1] for e in edits)
            if best and cost > best[0] or not re.fullmatch("(s?(ua)+)?", inserts[0] + "".join(e[2] + i for e, i in zip(edits, inserts[1:], strict=True))):
                continue
            audit = "I" * len(inserts[0]) + "".join(e[0] + "I" * len(i) for e, i in zip(edits, inserts[1:], strict=True))
            lines = [f"{NAMES[r]}:" for r in inserts[0]]
            for e, i in zip(edits, inserts[1:], strict=True):
                lines += [e[3]] * (e[3] is not None) + [f"{NAMES[r]}:" for r in i]
            best = min(best or (cost, audit, lines), (cost, audit, lines))
    return best


def test_repairs_equal_all_possible_edits(spark):
    pick, conversations = random.Random(12), {}
    for i in range(60):
        conversations[i] = [(pick.choice(["user", "assistant", "system", " ", "tool"]), pick.choice(TEXTS)) for _ in range(pick.randrange(1, 4))]
    rows = [(i, n, role, text, "x") for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece string")
    got = {r.conv_id: r for r in repair_report(turns, turns.union(spark.createDataFrame([(99, 0, "", "", "")], turns.schema))).collect()}
    for i, rows in conversations.items():
        cost, audit, lines = cheapest(rows)
        found = faults(rows)
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        assert tuple(got[i])[1:] == (0, found.count("blank"), found.count("duplicate"), found.count("truncated"), illegal, cost, audit, digest), rows
    assert tuple(got[99])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_pieces_give_the_same_repair():
    pick, letters = random.Random(2), "".join(FAULTS.values())
    for size in (1, 2, 7, 100, 1000):
        turns = "".join(pick.choice(letters) for _ in range(size))
        (_, edits, roles), cut = piece_walks(turns, END, True), pick.randrange(size)
        costs = piece_costs(turns[cut:])
        after = tuple(min(costs[4 * s + e] + END[e] for e in range(4)) for s in range(4))
        states, first, new = piece_walks(turns[:cut], after, False)
        _, rest, new_rest = piece_walks(turns[cut:], END, True)
        assert edits[0] == first[0] + rest[states[0]] and roles[0] == new[0] + new_rest[states[0]]


def test_a_long_conversation_is_dealt_to_several_tasks(spark):
    turns = spark.range(20_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 7 < 4, "user").otherwise("assistant").alias("role"),
                                       F.concat(F.lit("turn "), "id", F.lit(".")).alias("text"))
    joined = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(joined, "false")  # small tasks would be joined into one
    repaired, summary = repair(turns)
    spark.conf.unset(joined)
    assert repaired.select("piece").distinct().count() > 1
    letters = "".join("u" if i % 7 < 4 else "a" for i in range(20_000))
    rows = repaired.orderBy("piece", "place").collect()
    assert "".join(r.edit for r in rows) == piece_walks(letters, END, True)[1][0]
    kept = [r.role for r in rows if r.edit != "D"]
    assert kept == ["user", "assistant"] * (len(kept) // 2) and summary.first().cost == min(piece_costs(letters)[e] + END[e] for e in range(4))


def test_odd_turns(spark):
    rows = [(1, None, "user", "First?"), (1, 5, None, "No role."), (1, 5, "assistant", None), (1, 9, "assistant", "Last."), (2, None, "user", "A?"), (None, 1, "user", "Lost.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: tuple(r)[1:8] for r in repair_report(turns, turns.where("conv_id is not null")).collect()}
    # Turns are taken as user, no role, assistant without text, assistant.
    assert got == {1: (3, 1, 0, 0, 3, 8, "KDDK"), 2: (0, 0, 0, 0, 0, 3, "KI")}
    assert repair_report(turns.where("false"), turns.where("false")).count() == 0
