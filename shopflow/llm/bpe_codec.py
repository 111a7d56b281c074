"""Encoding and decoding of whole texts with a byte-level BPE vocabulary that marks word ends.

The distinct words of a group of texts are encoded together. An index holds, for
every pair of neighbouring tokens that can merge, all its positions in those
words. Ranks are applied in ascending order: the pair of the current rank is
merged at all its positions at once, and the pairs that this makes are added to
the lists of their own, later ranks.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.deploy import ship_to_workers
from shopflow.llm.bpe_tables import (
    BLANK,
    NUMBER,
    BpeFile,
    byte_characters,
    character_starts,
    contraction_lengths,
    read_bpe,
)
from shopflow.llm.textblocks import range_hashes, text_blocks

WORD_END = "</w>"
#: Text that is encoded together, and the part of it that is cut into words at a time.
GROUP_BYTES, BLOCK_BYTES = 2 << 20, 1 << 19
CODEC_SCHEMA = "n_tokens long, packed_ids binary, decoded string"


def flat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class PairIndexEncoder:
    """Byte-pair encoding of many words at once."""

    def __init__(self, bpe: BpeFile):
        ids = {t: i for i, t in enumerate(bpe.tokens)}
        self.inner = np.array([ids[c] for c in byte_characters()], np.int64)
        self.final = np.array([ids[c + WORD_END] for c in byte_characters()], np.int64)
        self.width = len(bpe.tokens)
        made = {int(t): r for r, t in enumerate(bpe.merged)}
        if any(made.get(int(x), -1) >= r for r, pair in enumerate(bpe.pairs) for x in pair):
            raise ValueError("a merge uses a token that only a later merge makes")
        self.pairs, self.merged = bpe.pairs.tolist(), bpe.merged.tolist()
        keys = bpe.pairs[:, 0] * self.width + bpe.pairs[:, 1]
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)

    @staticmethod
    def _file(index: dict[int, list[np.ndarray]], ranks: np.ndarray, at: np.ndarray) -> None:
        """Add positions to the lists of their ranks."""
        known = ranks >= 0
        ranks, at = ranks[known], at[known]
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, at = ranks[order], at[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        begins = [0, *cuts.tolist()]
        for rank, a, b in zip(ranks[begins].tolist(), begins, [*begins[1:], len(at)], strict=True):
            index.setdefault(rank, []).append(at[a:b])

    def encode(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and the number of ids of each. ``data`` holds the words' bytes."""
        size = len(data)
        if not size:
            return np.zeros(0, np.int64), np.zeros(len(lengths), np.int64)
        ends = np.cumsum(lengths)
        token = np.full(size + 1, -1, np.int64)
        token[:size] = self.inner[data]
        token[ends - 1] = self.final[data[ends - 1]]
        after = np.arange(1, size + 2)
        after[ends - 1] = size
        before = np.arange(-1, size)
        before[ends - lengths] = size
        index: dict[int, list[np.ndarray]] = {}
        inside = np.flatnonzero(after[:size] < size)
        self._file(index, self._ranks(token[inside], token[inside + 1]), inside)
        for rank, (a, b) in enumerate(self.pairs):
            lists = index.pop(rank, None)
            if lists is None:
                continue
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            at = at[(token[at] == a) & (token[after[at]] == b)]
            if a == b and len(at) > 1:  # in a run of equal tokens every second pair merges
                row = np.arange(len(at))
                begins = np.append(True, at[1:] != after[at[:-1]])
                at = at[(row - np.maximum.accumulate(np.where(begins, row, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            token[at], token[gone] = self.merged[rank], -1
            after[at] = after[gone]
            before[after[at]] = at
            where = np.concatenate([before[at], at])
            where = where[(where < size)]
            where = where[after[where] < size]
            self._file(index, self._ranks(token[where], token[after[where]]), where)
        alive = token[:size] >= 0
        return token[:size][alive], np.add.reduceat(alive, ends - lengths, dtype=np.int64)


def word_ranges(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word: a contraction, letters, one digit, or other characters."""
    at, points, kind = character_starts(data, classes)
    bounds = np.searchsorted(at, offsets)
    fresh = np.zeros(len(at) + 1, bool)
    fresh[bounds] = True
    before = np.concatenate([[0], kind[:-1]]) if len(kind) else kind
    opens = (before != kind) | (kind == NUMBER) | fresh[:-1]
    quotes = np.flatnonzero(opens & (points == 0x27))
    if len(quotes):
        found, length = contraction_lengths(points, quotes, bounds[np.searchsorted(bounds, quotes, side="right")])
        opens[found + 1] = False
        after = found + length
        opens[after[after < len(opens)]] = True
    begins = np.flatnonzero(opens)
    stops = np.append(begins[1:], len(at))
    word = kind[begins] < BLANK
    return at[begins[word]], np.append(at, len(data))[stops[word]]


_BEYOND_LATIN = re.compile("[^\x00-\u024F]")


def _normalized(text: str, normalizer) -> str:
    """The file's own normalisation, which for composed Latin text is lower-casing."""
    if text.isascii() or not _BEYOND_LATIN.search(text) and unicodedata.is_normalized("NFC", text):
        return text.lower()
    return normalizer.normalize_str(text)


def _pieces(text: str, special: re.Pattern, normalizer) -> list[str]:
    """Normalised pieces of a text; every second one is a special string."""
    parts = special.split(text) if "<" in text else [text]
    for i in range(0, len(parts), 2):
        parts[i] = _normalized(parts[i], normalizer)
    return parts


class Codec:
    """Encodes and decodes groups of texts as the tokenizers library does with the same file."""

    def __init__(self, bpe: BpeFile, normalizer):
        self.bpe, self.normalizer, self.encoder = bpe, normalizer, PairIndexEncoder(bpe)
        strings = sorted(bpe.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, strings)) + ")")

    def _decoded(self, ids: list[int]) -> bytes:
        return " ".join(self.bpe.tokens[i] for i in ids).encode()

    def encode_group(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """For each text its ids as little-endian 32-bit integers, and the text decoded from them."""
        pieces = [_pieces(t, self.special, self.normalizer) for t in texts]
        plain = pa.array([p for parts in pieces for p in parts[::2]], pa.large_string())
        occurrences, counts, words = [], [], []
        for _, _, data, offsets in text_blocks(plain, BLOCK_BYTES):
            starts, ends = word_ranges(data, offsets, self.bpe.classes)
            found = range_hashes(data, starts, ends)
            some, first, which = np.unique(found, return_index=True, return_inverse=True)
            lengths = (ends - starts)[first]
            words.append((some, lengths, data[flat_ranges(starts[first], lengths)]))
            occurrences.append(which)
            counts.append(np.diff(np.searchsorted(starts, offsets)))
        if not occurrences:
            return
        known, first = np.unique(np.concatenate([w[0] for w in words]), return_index=True)
        sizes = np.concatenate([w[1] for w in words])
        begins = np.cumsum(sizes) - sizes
        data = np.concatenate([w[2] for w in words])
        ids, numbers = self.encoder.encode(data[flat_ranges(begins[first], sizes[first])], sizes[first])
        ends = np.cumsum(numbers)
        spans = list(zip((ends - numbers).tolist(), ends.tolist(), strict=True))
        packed, listed = ids.astype("<u4").tobytes(), ids.tolist()
        coded = [packed[4 * a:4 * b] for a, b in spans]
        decoded = [self._decoded(listed[a:b]) for a, b in spans]
        which = np.concatenate([np.searchsorted(known, w[0])[o] for w, o in zip(words, occurrences, strict=True)])
        word = iter(np.split(which, np.cumsum(np.concatenate(counts))[:-1]))
        for parts in pieces:
            out, back = [], []
            for i, part in enumerate(parts):
                if i % 2:
                    special = self.bpe.special[part]
                    out.append(np.uint32(special).astype("<u4").tobytes())
                    back.append(self._decoded([special]))
                else:
                    at = next(word).tolist()
                    out += [coded[k] for k in at]
                    back += [decoded[k] for k in at]
            yield b"".join(out), b" ".join(back)


_CODECS: dict[str, Codec] = {}


def _run(shared, name: str, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _CODECS:
            _CODECS.clear()
            _CODECS[name] = Codec(*shared.value)
        codec = _CODECS[name]
        for batch in batches:
            for a, b, _, _ in text_blocks(batch.column("_text"), GROUP_BYTES):
                part = batch.slice(a, b - a)
                pairs = list(codec.encode_group([t or "" for t in part.column("_text").to_pylist()]))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(k) for k in keep), pa.array([len(p[0]) // 4 for p in pairs], pa.int64()),
                     pa.array([p[0] for p in pairs], pa.binary()), pa.array([p[1] for p in pairs], pa.binary()).cast(pa.string())],
                    names=[*keep, "n_tokens", "packed_ids", "decoded"])
    return run


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Token ids of every whole text and the text decoded from them, one row per input row.

    ``tokenizer`` is a ``tokenizers`` JSON file with a byte-level BPE model that marks
    word ends and has no decoder. ``packed_ids`` holds the ids as little-endian
    32-bit integers, the form that training jobs map into memory; ``decoded`` is what
    the library decodes from them, special tokens kept. Special strings inside a text
    become their own ids. NULL and empty texts have no ids and decode to ''.
    """
    spark = docs.sparkSession
    ship_to_workers(spark)
    shared = spark.sparkContext.broadcast((read_bpe(tokenizer), Tokenizer.from_file(tokenizer).normalizer))
    schema = ", ".join([*(f"`{n}` {t}" for n, t in docs.select(*keep).dtypes), CODEC_SCHEMA])
    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(_run(shared, tokenizer, list(keep)), schema)


def encoding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, token count, and SHA-256 of the packed ids and of the decoded text."""
    return encode_texts(docs, tokenizer).select(
        "doc_id", "n_tokens", F.sha2("packed_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
