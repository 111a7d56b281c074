"""Cheapest repair of chat conversations whose turns are damaged or out of turn.

A repaired conversation is empty, or alternates between user and assistant, beginning with the user and
ending with the assistant, with at most one system turn before. Turns are kept, given another
role, deleted or inserted, each at a price; blank and repeated ones must go. Of equally cheap repairs
the one whose edits, as letters D, I, K and R, come first in the alphabet is taken.

Turns are dealt to tasks in order, so a very long conversation is cut into pieces. Costs flow backward: a
piece turns the cheapest cost after it, for each of four states, into that before it, and these small
tables are chained per conversation. Within a piece, cost vectors are stored at every square root of
its turns only. A second pass walks forward from each state that the piece can begin in, computes one
block's vectors again at a time, and follows the edits that keep the cost; the states are chained again
to choose among the four walks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.deploy import ship_to_workers
from shopflow.plans.workspace import checkpoint_root

SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Ends of a piece for which there is no cost yet.
NEVER = 1 << 40

# States: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
START, DONE = 0, (0, 3)
#: The state after a turn with the role that has to come next, and that role's initial.
NEXT = (2, 2, 3, 2)
WANTED = "uuau"
#: The state after a turn that keeps its role, by state and initial.
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: Pairs of initials that may follow each other.
LEGAL = ("su", "ua", "au")
#: The letter that stands for a turn, by its fault and initial (s, u, a or any other).
FAULTS = {"ok": "suax", "truncated": "SUAX", "deleted": "0123"}

Vector = tuple[int, int, int, int]


def _with_inserts(costs: list[int]) -> Vector:
    """Costs that allow turns to be inserted first."""
    user, assistant = min(costs[2], costs[3] + INSERT), min(costs[3], costs[2] + INSERT)
    return min(costs[0], user + INSERT), min(costs[1], user + INSERT), user, assistant


def _edits(turn: str, state: int) -> list[tuple[str, int, int]]:
    """Letter, price and next state of what can be done with a turn, in alphabetical order."""
    found = [("D", DELETE, state)]
    if turn not in FAULTS["deleted"]:
        extra = TRUNCATED * turn.isupper()
        if (state, turn.lower()) in KEPT:
            found.append(("K", extra, KEPT[state, turn.lower()]))
        found.append(("R", REROLE + extra, NEXT[state]))
    return found


EDITS = {(turn, state): _edits(turn, state) for turns in FAULTS.values() for turn in turns for state in range(4)}


def _before(turn: str, after: Vector) -> Vector:
    return _with_inserts([min(price + after[to] for _, price, to in EDITS[turn, state]) for state in range(4)])


#: What remains to be paid at the end of a conversation.
END = _with_inserts([0, NEVER, NEVER, 0])


def _backward(turns: str, after: Vector) -> Vector:
    for turn in reversed(turns):
        after = _before(turn, after)
    return after


@lru_cache(maxsize=1 << 16)
def piece_costs(turns: str) -> list[int]:
    """The cheapest cost from each state before a piece to each state after it, 16 numbers."""
    columns = [_backward(turns, tuple(0 if s == end else NEVER for s in range(4))) for end in range(4)]
    return [min(columns[end][state], NEVER) for state in range(4) for end in range(4)]


@lru_cache(maxsize=1 << 16)
def piece_walks(turns: str, after: Vector, last: bool) -> tuple[list[int], list[str], list[str]]:
    """For each state before a piece: the state after it, the edits, and the initials of new roles ('-' where none is new)."""
    size = max(1, math.isqrt(len(turns)))
    starts = list(range(0, len(turns), size))
    stored, costs = {}, after
    for start in reversed(starts):
        stored[start] = costs
        costs = _backward(turns[start:start + size], costs)
    states, edits, roles = list(range(4)), [[] for _ in range(4)], [[] for _ in range(4)]
    for start in starts:
        block = turns[start:start + size]
        vectors = [stored[start]]
        for turn in reversed(block):
            vectors.append(_before(turn, vectors[-1]))
        vectors.reverse()
        for walk in range(4):
            state = states[walk]
            for i, turn in enumerate(block):
                while True:
                    tight = [(letter, to) for letter, price, to in EDITS[turn, state] if price + vectors[i + 1][to] == vectors[i][state]]
                    if (not tight or tight[0][0] != "D") and vectors[i][NEXT[state]] + INSERT == vectors[i][state]:
                        edits[walk].append("I")
                        roles[walk].append(WANTED[state])
                        state = NEXT[state]
                        continue
                    letter, to = tight[0]
                    edits[walk].append(letter)
                    roles[walk].append(WANTED[state] if letter == "R" else "-")
                    state = to
                    break
            states[walk] = state
    for walk in range(4):
        while last and states[walk] not in DONE:
            edits[walk].append("I")
            roles[walk].append(WANTED[states[walk]])
            states[walk] = NEXT[states[walk]]
    return states, ["".join(e) for e in edits], ["".join(r) for r in roles]


def _mapped(rows: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``function`` of every row (a named tuple), as rows of ``schema``."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([function(row) for row in batch.itertuples(index=False)], columns=names)
    return rows.mapInPandas(run, schema)


def _chained_costs(row) -> tuple:
    """Walk a conversation's pieces backward: the costs after each, the whole cost, and illegal pairs of turns."""
    after, found = END, []
    for piece in reversed(row.pieces):
        found.append((piece["piece"], list(after), len(found) == 0))
        costs = piece["costs"]
        after = tuple(int(min(costs[4 * s + e] + after[e] for e in range(4))) for s in range(4))
    illegal = sum(p["illegal"] for p in row.pieces)
    illegal += sum(a["tail"] + b["head"] not in LEGAL for a, b in zip(row.pieces, row.pieces[1:]))
    return row.conv_id, int(illegal), after[START], [p[0] for p in found], [p[1] for p in found], [p[2] for p in found]


def _chained_states(row) -> tuple:
    """Walk a conversation's pieces forward: the state before each."""
    state, found = START, []
    for piece in row.pieces:
        found.append(state)
        state = int(piece["states"][state])
    return row.conv_id, [p["piece"] for p in row.pieces], found


def _steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each edit of a piece, with the turn it belongs to; an insertion has that of the turn before."""
    for batch in batches:
        sizes = batch["edits"].str.len().to_numpy(np.int64)
        edits, roles = (np.frombuffer("".join(batch[c]).encode(), "S1").astype(str) for c in ("edits", "roles"))
        begins = np.cumsum(sizes) - sizes
        taken = np.append(0, np.cumsum(edits != "I"))
        rows = np.repeat(np.arange(len(batch)), sizes)
        yield pd.DataFrame({"conv_id": batch["conv_id"].to_numpy()[rows], "piece": batch["piece"].to_numpy()[rows], "place": np.arange(len(edits)) - begins[rows],
                            "edit": edits, "new": roles, "pos": batch["first"].to_numpy()[rows] + taken[1:] - taken[begins[rows]] - 1})


def _faults(turns: DataFrame) -> DataFrame:
    """Turns in order with piece, pos and fault; the first fault counts."""
    body = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    end = F.right(body, F.lit(1))
    fault = F.when(body == "", "blank").when(~end.isin(".", "!", "?"), "truncated")
    # Only the beginning of a text decides which task a turn goes to; whole texts order those of a task.
    rows = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text", fault.alias("fault"), F.left("text", F.lit(64)).alias("_begin"))
    rows = rows.repartitionByRange("conv_id", "turn", "role", "_begin").sortWithinPartitions("conv_id", "turn", "role", "text")
    rows = rows.drop("_begin").withColumn("piece", F.spark_partition_id()).withColumn("pos", F.monotonically_increasing_id()).checkpoint()
    same = F.xxhash64("role", "text").alias("same")
    repeated = rows.where("fault is null or fault != 'blank'").groupBy("conv_id", same).agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("n"))
    again = rows.select("conv_id", "pos", same).join(repeated.where("n > 1"), ["conv_id", "same"]).where("pos > first").select("pos", F.lit(True).alias("_again"))
    return rows.join(again, "pos", "left").withColumn("fault", F.when(F.col("_again") & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault"))).drop("_again")


def _letter() -> Column:
    """A turn's letter of FAULTS."""
    place = F.greatest(F.instr(F.lit("sua"), F.left("role", F.lit(1))), F.lit(0))
    place = F.when(F.coalesce(F.col("role"), F.lit("")) == "", 4).when(place == 0, 4).otherwise(place)
    letters = F.when(F.col("fault").isin("blank", "duplicate"), FAULTS["deleted"]).when(F.col("fault") == "truncated", FAULTS["truncated"]).otherwise(FAULTS["ok"])
    return F.substring(letters, place, F.lit(1))


def _illegal_pairs(row) -> int:
    initials = row.initials
    return sum(initials[i:i + 2] not in LEGAL for i in range(len(initials) - 1))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired turns, and a summary of every conversation that has turns.

    ``turns`` has conv_id, turn, role and text; turns are taken by number, NULL first, then by role and text.
    Rows without conv_id are left out. NULL texts are blank and NULL roles fit nowhere.

    The first result has conv_id, piece and place (which order a conversation), edit, role and text, deleted
    turns included. The second has conv_id, gaps in the numbering, turns by fault, illegal pairs of
    neighbours, and the cost of the repair.
    """
    checkpoint_root(turns.sparkSession)
    ship_to_workers(turns.sparkSession)
    rows = _faults(turns.select("conv_id", "turn", "role", "text")).checkpoint()
    initial = F.rpad(F.coalesce(F.left("role", F.lit(1)), F.lit("")), 1, " ")
    turn = F.struct("pos", _letter().alias("letter"), initial.alias("initial"))
    pieces = rows.groupBy("conv_id", "piece").agg(F.min("pos").alias("first"), F.sort_array(F.collect_list(turn)).alias("_t")).select(
        "conv_id", "piece", "first", F.array_join("_t.letter", "").alias("turns"), F.array_join("_t.initial", "").alias("initials")).checkpoint()

    tables = _mapped(pieces, lambda r: (r.conv_id, r.piece, piece_costs(r.turns), r.initials[0], r.initials[-1], _illegal_pairs(r)),
                     "conv_id long, piece int, costs array<long>, head string, tail string, illegal long")
    joined = F.sort_array(F.collect_list(F.struct("piece", "costs", "head", "tail", "illegal"))).alias("pieces")
    costs = _mapped(tables.groupBy("conv_id").agg(joined), _chained_costs,
                    "conv_id long, illegal long, cost long, piece array<int>, after array<array<long>>, last array<boolean>").checkpoint()
    after = costs.select("conv_id", F.inline(F.arrays_zip("piece", "after", "last")))
    walks = _mapped(pieces.join(after, ["conv_id", "piece"]), lambda r: (r.conv_id, r.piece, r.first, *piece_walks(r.turns, tuple(map(int, r.after)), bool(r.last))),
                    "conv_id long, piece int, first long, states array<int>, edits array<string>, roles array<string>").checkpoint()
    joined = F.sort_array(F.collect_list(F.struct("piece", "states"))).alias("pieces")
    states = _mapped(walks.groupBy("conv_id").agg(joined), _chained_states, "conv_id long, piece array<int>, state array<int>")
    chosen = walks.join(states.select("conv_id", F.inline(F.arrays_zip("piece", "state"))), ["conv_id", "piece"])
    chosen = chosen.select("conv_id", "piece", "first", F.get("edits", "state").alias("edits"), F.get("roles", "state").alias("roles"))

    steps = chosen.where("edits != ''").mapInPandas(_steps, "conv_id long, piece int, place int, edit string, new string, pos long").checkpoint()
    role = F.when(F.col("new") == "u", "user").when(F.col("new") == "a", "assistant")
    edited = steps.where("edit != 'I'").join(rows.select("pos", "role", "text"), "pos").select(
        "conv_id", "piece", "place", "edit", F.coalesce(role, F.col("role")).alias("role"), "text")
    inserted = steps.where("edit = 'I'").select("conv_id", "piece", "place", "edit", role.alias("role"), F.lit("").alias("text"))

    counts = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    numbers = rows.groupBy("conv_id", "turn").agg(*counts).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"), *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")])
    return edited.union(inserted), numbers.join(costs.select("conv_id", "illegal", "cost"), "conv_id")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The summary of ``repair`` with all edits as a string, and a digest of the repaired text.

    There is one row for every conv_id of ``conversations``; those without turns have zeros and an empty repair.
    The digest is over 'role:text' of the turns left, joined by newlines, so it holds one conversation's text at a time.
    """
    repaired, summary = repair(turns)
    line = F.when(F.col("edit") != "D", F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit(""))))
    ordered = repaired.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("piece", "place", "edit", line.alias("line")))).alias("_t"))
    digests = ordered.select("conv_id", F.array_join("_t.edit", "").alias("audit"), F.sha2(F.array_join("_t.line", "\n"), 256).alias("repaired_sha256"))
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = conversations.select("conv_id").distinct().join(summary, "conv_id", "left").join(digests, "conv_id", "left")
    return found.select("conv_id", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names], F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
