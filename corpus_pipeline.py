"""From raw documents to packed token ids for training, in five stages.

Each stage takes (spark, docs, base_dir), works on all documents that the stage before it
kept, and is written before the next one reads it. All but the last return the columns
of the documents table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import bpe_codec, jaccard_join, language_id, line_dedup, source_mix
from shopflow.llm.runs import tokenizer_file
from shopflow.plans.workspace import new_work_dir


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in any language; only those predicted ``und`` go: NULL, empty and without any letter.

    The predicted language fills a missing ``lang``; labels stay as they are. Without labels to learn
    languages from, the same documents stay.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(language_id.has_letter("text"))
    rows = docs.select(F.struct("*").alias("doc"), "text")
    found = language_id.identify(rows, model, keep=("doc",))
    doc = F.col("doc").withField("lang", F.coalesce("doc.lang", "lang_pred")).alias("doc")
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select(doc).select("doc.*")


def unrepeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those of which only blank lines are left go."""
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"), "doc_id", "text")
    kept = line_dedup.drop_repeated_lines(rows)
    own = F.col("text").rlike(r"(?U)\S")
    doc = F.col("doc").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long"))
    return kept.where((F.col("n_dropped") == 0) | own).select(doc.alias("doc")).select("doc.*").select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "text")
    return jaccard_join.one_per_group(rows).select("doc.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, up to three times each; rows without doc_id once."""
    mix = source_mix.mix_sources(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    times = mix.where("times > 0 and doc_id is not null").groupBy("doc_id").agg(F.max("times").alias("_times"))
    rows = docs.where("doc_id is not null").select("doc_id", F.struct("*").alias("doc")).join(times, "doc_id")
    taken = rows.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_times")))).select("doc.*")
    return taken.union(docs.where("doc_id is null"))


def packed_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """doc_id, number of tokens and packed token ids of every document of the mix."""
    return bpe_codec.encode_texts(docs, tokenizer_file("word_bpe_49k.json")).drop("decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", known_language),
    ("line dedup", unrepeated_lines),
    ("n-gram Jaccard join", one_of_near_duplicates),
    ("mixing sources", mixed_sources),
    ("BPE encoding", packed_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``base_dir`` and return the last one's rows."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
