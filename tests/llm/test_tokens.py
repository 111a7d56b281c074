"""Token counts and codec against the tokenizers library, over made-up texts."""

import hashlib
import os
import struct

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopflow.llm.bpe_codec import encoding_digests
from shopflow.llm.bpe_tables import read_bpe
from shopflow.llm.token_counts import CountingTransducer, token_lengths, word_openings

TEXTS = ["", None, "don't 's ''s I'll 're!'s", "   ", "a  b\n\n c  ", "hi<|endoftext|> there<|endoftext|>", "aaaa" * 3000, "日本 １２ ٣ 🎉 é É ΑΣ İ",
         " x y", "-" * 300, " " * 333 + "x", "abc'sdef 0000", "plain words, twice", "plain words, twice", "\x1c a <| b"]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def test_counts_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_lengths(docs, path).collect()}
    for i, text in enumerate(TEXTS):
        number = len(library.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (len((text or "").encode()), number, number > 1024)


def test_a_text_with_more_transitions_than_the_table_holds():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    bpe = read_bpe(path)
    text = "".join(np.random.default_rng(2).choice(list("abcdefghijklmnopqrstuvwxyzABCDEFG0123 "), 20_000))
    data = np.frombuffer(text.encode(), np.uint8)
    opens = word_openings(data, np.array([0, len(data)]), bpe.classes)
    number = len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)
    for bits, lanes in ((10, 64), (4, 64), (10, 1)):
        assert CountingTransducer(bpe, bits).changes(data, opens, lanes).sum() == number


def test_ids_and_decoded_text_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: tuple(r)[1:] for r in encoding_digests(docs, path).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        assert got[i] == (len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest())


def test_empty_tables(docs):
    folder = os.environ["TOKENIZER_DIR"]
    none = docs.where("doc_id < 0")
    assert token_lengths(none, os.path.join(folder, "byte_bpe_50k.json")).count() == 0
    assert encoding_digests(none, os.path.join(folder, "word_bpe_49k.json")).count() == 0


def test_long_unbroken_words():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    bpe, library, draw = read_bpe(path), Tokenizer.from_file(path), np.random.default_rng(4)
    machine = CountingTransducer(bpe)
    for text in ("a" * 20_001, "ab" * 9000, "-" * 7001 + " x", "".join(draw.choice(list("ACGT"), 30_000)), "".join(draw.choice(list("etaoin"), 9000))):
        data = np.frombuffer(text.encode(), np.uint8)
        opens = word_openings(data, np.array([0, len(data)]), bpe.classes)
        assert machine.changes(data, opens, 8192).sum() == len(library.encode(text, add_special_tokens=False).ids)
