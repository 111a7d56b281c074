"""Runners: each applies one operator to a whole table under a folder.

Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopflow.llm import (
    bpe_codec,
    fingerprints,
    importance_sample,
    jaccard_join,
    language_id,
    license_scan,
    line_dedup,
    metric_search,
    personal_data,
    simhash,
    source_mix,
    source_reports,
    token_counts,
)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_token_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    return token_counts.token_lengths(_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def run_license_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return license_scan.license_report(_table(spark, base_dir, "documents"))


def run_encoding_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    return bpe_codec.encoding_digests(_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def run_edit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return fingerprints.edit_report(_table(spark, base_dir, "documents"))


def run_nearest_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return metric_search.nearest_by_product(metric_search.scaled_vectors(_table(spark, base_dir, "embeddings")))


def run_near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return jaccard_join.near_duplicate_groups(_table(spark, base_dir, "documents"), words=3, percent=90)


def run_language_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return language_id.language_report(_table(spark, base_dir, "documents"))


def run_drop_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def run_mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return source_mix.mix_sources(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def run_personal_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return personal_data.personal_report(_table(spark, base_dir, "documents"))


def run_fingerprint_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return simhash.simhash_groups(_table(spark, base_dir, "documents"))


def run_resembling_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return importance_sample.resembling_sample(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def run_near_duplicate_group_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return source_reports.near_duplicate_group_sizes(_table(spark, base_dir, "documents"))


def run_license_report_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return source_reports.license_report_by_source(_table(spark, base_dir, "documents"))
