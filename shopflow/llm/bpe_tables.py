"""Tables of a byte-pair tokenizer file, read once on the driver and sent to the tasks."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from tokenizers import Regex, pre_tokenizers

LETTER, NUMBER, OTHER, BLANK, SPACE = 1, 2, 3, 4, 5
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


@lru_cache(maxsize=1)
def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point (BLANK is the plain space), as the tokenizers library sees it.

    The library follows its own Unicode version, so the classes are asked of it
    instead of Python's tables.
    """
    points = np.array([c for c in range(0x110000) if not 0xD800 <= c < 0xE000])
    text = "".join(map(chr, points))
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for _, (a, b) in pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(text):
            classes[points[a:b]] = kind
    classes[0x20] = BLANK
    return classes


@dataclass
class BpeFile:
    """Merges as pairs of token ids in rank order; ``merged`` holds the id each one makes."""

    tokens: list[str]
    pairs: np.ndarray
    merged: np.ndarray
    special: dict[str, int]
    classes: np.ndarray


def read_bpe(path: str) -> BpeFile:
    """Read a ``tokenizers`` JSON file with a byte-level BPE model."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, vocab = spec["model"], spec["model"]["vocab"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [""] * (1 + max([*vocab.values(), *special.values()]))
    for text, i in [*vocab.items(), *special.items()]:
        tokens[i] = text
    pairs = np.array([(vocab[a], vocab[b]) for a, b in model["merges"]], np.int64).reshape(-1, 2)
    merged = np.array([vocab[a + b] for a, b in model["merges"]], np.int64)
    return BpeFile(tokens, pairs, merged, special, character_classes())


def character_starts(data: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte position, code point and class of every character of a UTF-8 block."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    return at, points, classes[points]


def contraction_lengths(points: np.ndarray, opens: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where an apostrophe of ``opens`` begins an English contraction, and its length.

    ``limit`` is the end of the text that holds each of ``opens``.
    """
    padded = np.concatenate([points, np.zeros(2, points.dtype)])
    one, two = padded[opens + 1], padded[opens + 2]
    length = np.zeros(len(opens), np.int64)
    for c in CONTRACTIONS:
        fits = one == ord(c[1])
        if len(c) == 3:
            fits &= two == ord(c[2])
        length[fits & (opens + len(c) <= limit)] = len(c)
    found = length > 0
    return opens[found], length[found]
