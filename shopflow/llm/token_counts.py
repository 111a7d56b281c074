"""Token counts of whole texts by a tokenizer compiled into a finite-state transducer.

A byte-pair tokenizer splits a word in one way only, and that split can be
followed byte by byte: a state remembers, for every place where a token could
still be open, the token before it and the tokens counted since. Each transition
carries the change of the count. States are built when first met. When the table is
full, even within a text, it starts anew with the states in use, so its memory is bounded.

A block of texts is cut into equal chunks that advance together, one byte at a
time. A word boundary resets the state, so a chunk maps every entering state to
the same leaving state except for its open head, the bytes before its first
boundary. Chunk maps are then composed, all heads at once: each runs from the
leaving state of the chunk before it, and only until it meets a state that the
chunk went through before, from where on nothing changes. A chunk inside a long
word that leaves in another state than before passes it on to the next one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.deploy import ship_to_workers
from shopflow.llm.bpe_tables import (
    BLANK,
    NUMBER,
    OTHER,
    SPACE,
    BpeFile,
    byte_characters,
    character_starts,
    contraction_lengths,
    read_bpe,
)
from shopflow.llm.textblocks import text_blocks

COUNT_SCHEMA = "n_bytes long, n_tokens long"
TABLE_BITS = 21
_NEVER = 1 << 40


class CountingTransducer:
    """Transitions (state, byte) -> (state, change of the token count), built on demand."""

    def __init__(self, bpe: BpeFile, table_bits: int = TABLE_BITS):
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        self.rank = {(int(a), int(b)): r for r, (a, b) in enumerate(bpe.pairs)}
        self.made = {int(t): (int(a), int(b), r) for r, ((a, b), t) in enumerate(zip(bpe.pairs, bpe.merged, strict=True))}
        self.edges: dict[int, int] = {}
        self.token_at = [-1]
        self.parent = [False]
        self._left: dict[int, list] = {}
        self._right: dict[int, list] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        self.renewals = 0
        for token, text in enumerate(bpe.tokens):
            if text in bpe.special or not text or not self._reachable(token):
                continue
            node = 0
            for b in (byte_of[c] for c in text):
                self.parent[node] = True
                key = node << 8 | b
                if key not in self.edges:
                    self.edges[key] = len(self.token_at)
                    self.token_at.append(-1)
                    self.parent.append(False)
                node = self.edges[key]
            self.token_at[node] = token
        self.bits = table_bits
        self._clear()

    def _clear(self) -> None:
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.next = np.zeros(1 << self.bits, np.int32)
        self.delta = np.zeros(1 << self.bits, np.int16)
        self.used = 0
        start = ((0, -1, 0),)
        self.states, self.ids = [start], {start: 0}

    def _edge(self, token: int, side: int, cache: dict) -> list[tuple[int, int]]:
        """The tokens that stand at one end of ``token`` while it forms, with the rank that absorbs each."""
        if token not in cache:
            out, now, absorbed = [], token, _NEVER
            while True:
                out.append((now, absorbed))
                if now not in self.made:
                    break
                absorbed, now = self.made[now][2], self.made[now][side]
            cache[token] = out
        return cache[token]

    def _apart(self, a: int, b: int, before: int) -> bool:
        """Whether no merge crosses the border of ``a`` and ``b`` before the given rank.

        Equal pairs merge from the left, so a pair inside ``a`` goes first and
        one inside ``b`` goes last.
        """
        for x, x_ends in self._edge(a, 1, self._right):
            for y, y_ends in self._edge(b, 0, self._left):
                r = self.rank.get((x, y))
                if r is not None and r < before and r < x_ends and r <= y_ends:
                    return False
        return True

    def _reachable(self, token: int) -> bool:
        if token not in self.made:
            return True
        a, b, r = self.made[token]
        return self._apart(a, b, r)

    def _follows(self, a: int, b: int) -> bool:
        if a < 0:
            return True
        key = (a, b)
        if key not in self._fits:
            if len(self._fits) > 1_000_000:
                self._fits.clear()
            self._fits[key] = self._apart(a, b, _NEVER)
        return self._fits[key]

    def _step(self, state: int, byte: int) -> tuple[tuple, int]:
        still, last, delta = [], -1, 0
        for node, before, since in self.states[state]:
            child = self.edges.get(node << 8 | byte)
            if child is None:
                continue
            token = self.token_at[child]
            if last < 0 <= token and self._follows(before, token):
                last, delta = token, 1 - since
            if self.parent[child]:
                still.append((child, before, since))
        return (*((n, t, s + delta) for n, t, s in still), (0, last, 0)), delta

    def _add(self, key: int) -> None:
        after, delta = self._step(key >> 8, key & 255)
        if after not in self.ids:
            self.ids[after] = len(self.states)
            self.states.append(after)
        at = int(self._slots(np.array([key], np.int64))[0])
        while self.keys[at] != -1:
            at = (at + 1) & (len(self.keys) - 1)
        self.keys[at], self.next[at], self.delta[at] = key, self.ids[after], delta
        self.used += 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _renewed(self, states: np.ndarray) -> np.ndarray:
        """Empty the table, with room for a step of all ``states``, and return their new numbers."""
        old, where = np.unique(states, return_inverse=True)
        kept = [self.states[i] for i in old.tolist()]
        while len(states) > 1 << self.bits - 1:
            self.bits += 1
        self._clear()
        self.renewals += 1
        return self._numbers(kept)[where]

    def _numbers(self, states: list[tuple]) -> np.ndarray:
        for state in states:
            if state not in self.ids:
                self.ids[state] = len(self.states)
                self.states.append(state)
        return np.array([self.ids[state] for state in states], np.int64)

    def advance(self, states: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One byte for every state at once: the new states and the changes of the counts.

        States from before the call may not be used after it: the table may have started anew.
        """
        if self.used + len(states) > len(self.keys) // 2:
            states = self._renewed(states)
        keys = (states << 8) | data
        at = self._slots(keys)
        wrong = np.flatnonzero(self.keys[at] != keys)
        while len(wrong):
            found = self.keys[at[wrong]]
            missing = found == -1
            if missing.any():
                for key in np.unique(keys[wrong[missing]]).tolist():
                    self._add(key)
                found = self.keys[at[wrong]]
            wrong = wrong[found != keys[wrong]]
            at[wrong] = (at[wrong] + 1) & (len(self.keys) - 1)
            wrong = wrong[self.keys[at[wrong]] != keys[wrong]]
        return self.next[at].astype(np.int64), self.delta[at]

    def changes(self, data: np.ndarray, opens: np.ndarray, lanes: int) -> np.ndarray:
        """The change of the token count at every byte; ``opens`` marks first bytes of words."""
        if not len(data):
            return np.zeros(0, np.int16)
        lanes = max(1, min(lanes, len(data) // 64))
        steps = -(-len(data) // lanes)
        size = steps * lanes
        rows = np.zeros(size, np.uint8)
        rows[:len(data)] = data
        keep = np.zeros(size, np.uint8)
        keep[:len(data)] = ~opens
        rows, keep = (np.ascontiguousarray(x.reshape(lanes, steps).T) for x in (rows, keep))
        out = np.zeros((steps, lanes), np.int16)
        seen = np.full((steps, lanes), -1, np.int32)
        states = np.zeros(lanes, np.int64)
        for i in range(steps):
            renewals = self.renewals
            states, out[i] = self.advance(states * keep[i], rows[i].astype(np.int64))
            if self.renewals != renewals:
                seen[:i] = -1
            seen[i] = states
        out = np.ascontiguousarray(out.T).reshape(-1)[:len(data)]
        self._heads(data, opens, seen, out)
        return out

    def _heads(self, data: np.ndarray, opens: np.ndarray, seen: np.ndarray, out: np.ndarray) -> None:
        """Run the open heads of all chunks from the states that enter them, until all of these are right.

        ``seen`` has the state after every byte, a column per chunk; -1 where it is not known any more.
        Chunks inside one word map the state that enters to the one that leaves. What is known of
        these maps is composed before each run, so equal chunks do not have to wait for each other.
        """
        steps = len(seen)
        begins, cuts = np.append(np.flatnonzero(opens), len(data)), np.arange(0, len(data), steps)
        heads = np.minimum(begins[np.searchsorted(begins, cuts)] - cuts, steps)
        ended = [self.states[s] for s in seen[-1].tolist()]
        leaving, entered = list(ended), [self.states[0]] * len(cuts)
        inner = {c: data[cuts[c]:cuts[c] + steps].tobytes() for c in np.flatnonzero(heads == steps).tolist()}
        maps = {(part, self.states[0]): ended[c] for c, part in inner.items()}
        after = [c + 1 for c in inner if c + 1 < len(cuts) and heads[c + 1]]
        todo = np.flatnonzero(heads).tolist()
        while todo:
            for c in todo:
                entered[c] = leaving[c - 1]
            chunks, states = np.array(todo), self._numbers([entered[c] for c in todo])
            for i in range(steps):
                inside = heads[chunks] > i
                chunks, states = chunks[inside], states[inside]
                if not len(chunks):
                    break
                at, renewals = cuts[chunks] + i, self.renewals
                states, out[at] = self.advance(states, data[at].astype(np.int64))
                if self.renewals != renewals:
                    seen[:] = -1
                new = seen[i, chunks] != states
                seen[i, chunks] = states
                chunks, states = chunks[new], states[new]
            for c, s in zip(chunks.tolist(), states.tolist(), strict=True):
                ended[c] = self.states[s]
            maps.update(((inner[c], entered[c]), ended[c]) for c in todo if c in inner)
            for c, part in inner.items():
                leaving[c] = maps.get((part, leaving[c - 1]), ended[c])
            todo = [c for c in after if leaving[c - 1] != entered[c]]


def word_openings(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """First bytes of the pieces that byte-level tokenizers encode on their own.

    A piece is a contraction, or a run of letters, digits or other characters with
    at most one blank before it, or white space that is not such a blank.
    """
    at, points, kind = character_starts(data, classes)
    bounds = np.searchsorted(at, offsets)
    fresh = np.zeros(len(at) + 1, bool)
    fresh[bounds] = True
    gap = kind >= BLANK
    before = np.concatenate([[0], kind[:-1]]) if len(kind) else kind
    before[fresh[:-1]] = 0
    was_gap = before >= BLANK
    solid_next = np.append(~gap[1:], False) & ~fresh[1:]
    opens = np.where(gap, ~was_gap | solid_next, (before != kind) & (before != BLANK)) | fresh[:-1]
    quotes = np.flatnonzero(opens & (points == 0x27))
    if len(quotes):
        limit = bounds[np.searchsorted(bounds, quotes, side="right")]
        found, length = contraction_lengths(points, quotes, limit)
        opens[found + 1] = False
        after = found + length
        opens[after[after < len(opens)]] = True
    out = np.zeros(len(data), bool)
    out[at[opens]] = True
    return out


def cut_special(data: np.ndarray, offsets: np.ndarray, special: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the texts and of special strings inside them, and which pieces are special.

    The leftmost string counts, the longer one where two begin together.
    """
    raw, found = data.tobytes(), []
    for word in special:
        i = raw.find(word)
        while i >= 0:
            text = np.searchsorted(offsets, i, side="right")
            if i + len(word) <= offsets[text]:
                found.append((i, -len(word)))
            i = raw.find(word, i + 1)
    spans, end = [], 0
    for i, size in sorted(found):
        if i >= end:
            end = i - size
            spans += [(i, end)]
    if not spans:
        return offsets, np.zeros(0, np.int64)
    return np.unique(np.concatenate([offsets, np.array(spans).ravel()])), np.array(spans)


_MACHINES: dict[str, CountingTransducer] = {}


def _count(shared, name: str, text: str, keep: list[str], lanes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.value
        if name not in _MACHINES:
            _MACHINES.clear()
            _MACHINES[name] = CountingTransducer(bpe)
        machine, special = _MACHINES[name], [s.encode() for s in bpe.special]
        for batch in batches:
            column, sizes, counts = batch.column(text), [], []
            for _, _, data, offsets in text_blocks(column):
                bounds, spans = cut_special(data, offsets, special)
                changes = machine.changes(data, word_openings(data, bounds, bpe.classes), lanes)
                for a, b in spans:
                    changes[a:b] = 0
                    changes[a] = 1
                sums = np.zeros(len(data) + 1, np.int64)
                np.cumsum(changes, out=sums[1:])
                sizes.append(np.diff(offsets))
                counts.append(np.diff(sums[offsets]))
            none = [np.zeros(0, np.int64)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in keep), pa.array(np.concatenate(sizes or none)), pa.array(np.concatenate(counts or none))],
                names=[*keep, "n_bytes", "n_tokens"])
    return run


def token_counts(docs: DataFrame, tokenizer: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 lanes: int = 8192) -> DataFrame:
    """UTF-8 bytes and tokens of every whole text, one row per input row.

    ``tokenizer`` is a ``tokenizers`` JSON file with a byte-level BPE model and no
    normaliser. Counts equal the library's without added special tokens; special
    strings inside a text count as one token, its default. NULL and empty texts
    have 0 tokens. Only the columns ``keep`` are carried along.
    """
    spark = docs.sparkSession
    ship_to_workers(spark)
    shared = spark.sparkContext.broadcast(read_bpe(tokenizer))
    rows = docs.select(*keep, F.col(text).alias("_text"))
    schema = ", ".join([*(f"`{n}` {t}" for n, t in docs.select(*keep).dtypes), COUNT_SCHEMA])
    return rows.mapInArrow(_count(shared, tokenizer, "_text", list(keep), lanes), schema)


def token_lengths(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes, n_tokens and whether a text has more than ``limit`` tokens."""
    return token_counts(docs, tokenizer).withColumn("over_limit", F.col("n_tokens") > limit)
