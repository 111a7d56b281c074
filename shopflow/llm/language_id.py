"""Language identification with a string kernel.

Two passages are alike by the character sequences of one to four bytes that both
hold (presence only). Landmark passages turn this kernel into a few features
(Nystroem approximation), and a ridge regression per language, one against the
rest, is fitted on them. Texts of any length are scored in passages of equal size,
by products of whole matrices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.deploy import ship_to_workers
from shopflow.llm.textblocks import text_blocks

UNKNOWN = "und"
FEATURES = 4096
PASSAGE = 1024
GRAMS = (1, 2, 3, 4)
SAMPLE_CHARS = 4000
#: Text that a task lower-cases and scores at a time.
BLOCK_BYTES = 1 << 20


@dataclass
class LanguageModel:
    """``landmarks`` are rows of presence features over their norm; ``weights`` has a column
    per language and a last row that is added to every score."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def passages(data: np.ndarray, offsets: np.ndarray, size: int = PASSAGE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of passages of at most ``size`` bytes that cover every text evenly."""
    lengths = np.diff(offsets)
    number = -(-lengths // size)
    text = np.repeat(np.arange(len(lengths)), number)
    order = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    start = offsets[text] + lengths[text] * order // number[text]
    return start, offsets[text] + lengths[text] * (order + 1) // number[text], text


def presence(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which hashed byte sequences each passage holds, a row per passage."""
    out = np.zeros((len(starts), FEATURES), np.float32)
    if not len(starts):
        return out
    part = data[starts[0]:ends[-1]].astype(np.uint32)
    row = np.repeat(np.arange(len(starts)), ends - starts)
    flat, code = out.reshape(-1), np.zeros(len(part), np.uint32)
    for n in range(1, max(GRAMS) + 1):
        code = (code[:len(part) - n + 1] << np.uint32(8)) | part[n - 1:]
        if not len(code):
            break
        if n in GRAMS:
            slot = ((code + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - 12)
            inside = row[:len(code)] == row[n - 1:]
            flat[(row[:len(code)] * FEATURES + slot)[inside]] = 1
    return out


def kernel(presence_rows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    norm = np.sqrt(presence_rows.sum(1, keepdims=True))
    return (presence_rows @ landmarks.T) / np.maximum(norm, 1)


def fit(texts: list[str], labels: list[str], landmarks: int = 192, ridge: float = 1e-2) -> LanguageModel:
    """Fit on labelled passages, given in an order that does not depend on the labels' rows."""
    languages = sorted(set(labels))
    rows, target = [], []
    for text, label in zip(texts, labels, strict=True):
        data = np.frombuffer(text.lower().encode(), np.uint8)
        if len(data):
            start, end, _ = passages(data, np.array([0, len(data)]))
            rows.append(presence(data, start, end))
            target += [languages.index(label)] * len(start)
    if not rows:
        return LanguageModel([], np.zeros((0, FEATURES), np.float32), np.zeros((0, 0), np.float32))
    x, target = np.concatenate(rows), np.array(target)
    each = -(-landmarks // len(languages))
    chosen = np.concatenate([np.flatnonzero(target == k)[:each] for k in range(len(languages))])
    marks = x[chosen] / np.maximum(np.sqrt(x[chosen].sum(1, keepdims=True)), 1)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    root = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 1e-6))) @ vectors.T
    z = kernel(x, marks).astype(np.float64) @ root
    y = np.where(target[:, None] == np.arange(len(languages)), 1.0, -1.0)
    balance = (len(target) / (len(languages) * np.maximum(np.bincount(target, minlength=len(languages)), 1)))[target][:, None]
    z1 = np.column_stack([z, np.ones(len(z))])
    w = np.linalg.solve(z1.T @ (balance * z1) + ridge * len(z) / 100 * np.eye(z1.shape[1]), z1.T @ (balance * y))
    return LanguageModel(languages, marks.astype(np.float32), np.vstack([root @ w[:-1], w[-1:]]).astype(np.float32))


def predict(model: LanguageModel, data: np.ndarray, offsets: np.ndarray, rows: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Best language of each text and its score, the mean over the text's passages."""
    starts, ends, text = passages(data, offsets)
    total = np.zeros((len(offsets) - 1, len(model.languages)))
    for a in range(0, len(starts), rows):
        cut = slice(a, a + rows)
        got = kernel(presence(data, starts[cut], ends[cut]), model.landmarks) @ model.weights[:-1] + model.weights[-1]
        np.add.at(total, text[cut], got * (ends - starts)[cut, None])
    mean = total / np.maximum(np.diff(offsets), 1)[:, None]
    best = mean.argmax(1)
    return best, np.clip((mean[np.arange(len(best)), best] + 1) / 2, 0, 1)


def _lowered(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``text_blocks`` of the lower-cased texts, of which only a block is held at a time."""
    for a, b, _, _ in text_blocks(texts, BLOCK_BYTES):
        lower = pa.array([t and t.lower() for t in texts.slice(a, b - a).to_pylist()], pa.large_string())
        for first, end, data, offsets in text_blocks(lower, BLOCK_BYTES):
            yield a + first, a + end, data, offsets


def _predictions(shared):
    def run(texts: pa.Array, lettered: pa.Array) -> pa.Array:
        model = shared.value
        named, scores = [], []
        for a, b, data, offsets in _lowered(texts):
            ok = np.array(lettered.slice(a, b - a).to_pylist(), bool)
            if model.languages:
                best, score = predict(model, data, offsets)
                named += [model.languages[k] if yes else UNKNOWN for k, yes in zip(best, ok, strict=True)]
                scores += np.where(ok, score, 0.0).tolist()
            else:
                named += [UNKNOWN] * len(ok)
                scores += [0.0] * len(ok)
        return pa.StructArray.from_arrays([pa.array(named, pa.string()), pa.array(scores, pa.float64())], names=["lang_pred", "score"])
    return run


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents that no model is fitted on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, per_language: int = 400) -> LanguageModel:
    """Fit on a bounded sample: ``per_language`` documents of each language, one passage of each.

    Documents held out, without doc_id, label or any letter are not used. The sample is the documents
    whose hashed ids are smallest, so it does not depend on the order of rows.

    Counts per language tell below which hash about twice as many documents as needed lie. Only of
    these is the text looked at, and only their passages are shuffled.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / float(1 << 52)
    shares = known.groupBy("lang").agg((2 * per_language / F.count(F.lit(1))).alias("_share"))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1).cast("int") + 1
    rows = known.select("doc_id", "lang", "text", draw.alias("_draw")).join(F.broadcast(shares), "lang")
    rows = rows.where(F.when(F.col("_draw") <= F.col("_share"), has_letter("text")).otherwise(False))
    rows = rows.select("doc_id", "lang", "_draw", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("part"))
    order = Window.partitionBy("lang").orderBy("_draw", "doc_id", "part")
    rows = rows.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_language)
    found = sorted((r.lang, r._n, r.part) for r in rows.select("lang", "_n", "part").collect())
    return fit([r[2] for r in found], [r[0] for r in found])


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Predicted language and score (0 to 1) of every whole text.

    Texts that are NULL, empty or without any letter are ``und`` with score 0. Only the text is
    looked at and sent to Python; the columns ``keep`` are carried along in Spark.
    """
    spark = docs.sparkSession
    ship_to_workers(spark)
    shared = spark.sparkContext.broadcast(model)
    # Else a later filter on the language would have Spark predict it twice.
    found = F.arrow_udf(_predictions(shared), "lang_pred string, score double").asNondeterministic()
    rows = docs.select(*keep, found(F.col(text), has_letter(text)).alias("_found"))
    return rows.select(*keep, "_found.lang_pred", "_found.score")


def language_report(docs: DataFrame) -> DataFrame:
    """doc_id, whether it was held out from fitting, the predicted language and its score."""
    return identify(docs, train(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
