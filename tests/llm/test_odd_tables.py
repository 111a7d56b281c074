"""Every corpus operator on empty tables, on NULLs alone, and with extra columns named like its own."""

import os

import pytest
from pyspark.sql import functions as F

from shopflow.llm.bpe_codec import encoding_digests
from shopflow.llm.conversation_repair import repair_report
from shopflow.llm.fingerprints import edit_report
from shopflow.llm.importance_sample import resembling_sample
from shopflow.llm.jaccard_join import near_duplicate_groups
from shopflow.llm.language_id import language_report
from shopflow.llm.license_scan import license_report
from shopflow.llm.line_dedup import drop_repeated_lines
from shopflow.llm.metric_search import nearest_by_product, scaled_vectors
from shopflow.llm.personal_data import personal_report
from shopflow.llm.simhash import simhash_groups
from shopflow.llm.source_mix import mix_sources
from shopflow.llm.token_counts import token_lengths

EXTRA = ("_text", "_key", "_row", "_n", "_doc", "_maybe", "size", "bucket", "label", "labels", "score", "n", "h", "hash", "line", "word", "words",
         "kind", "spans", "rank", "fp", "node", "weight", "target", "v", "vid", "piece", "pos", "fault", "component_id", "lang_pred")
# Texts and the address are made up for the test.
TEXTS = ["Under the MIT license, write to me@site.example", "one line that stands in two of these texts\nown words", "one line that stands in two of these texts",
         "", None, " \n", "a b c d e f g h " * 40, "a b c d e f g h " * 40]
OPERATORS = {
    "token lengths": lambda d: token_lengths(d, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
    "encodings": lambda d: encoding_digests(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
    "licenses": license_report,
    "fingerprints": edit_report,
    "near duplicates": near_duplicate_groups,
    "languages": language_report,
    "repeated lines": lambda d: drop_repeated_lines(d).select("doc_id", "text", "n_dropped"),
    "source mix": mix_sources,
    "personal data": personal_report,
    "simhash": simhash_groups,
    "resembling sample": lambda d: resembling_sample(d, d.select("text")),
}


def documents(spark):
    rows = [(i, t, ("en", None)[i % 2], ("web", None)[i % 3 == 0]) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def with_extras(table):
    return table.select("*", *[F.lit("x").alias(name) for name in EXTRA if name not in table.columns])


def rows_of(table):
    return sorted(map(str, table.collect()))


@pytest.mark.parametrize("name", OPERATORS)
def test_documents(spark, name):
    docs, operator = documents(spark), OPERATORS[name]
    assert operator(docs.where("doc_id < 0")).collect() == []
    nulls = docs.select("doc_id", *[F.lit(None).cast("string").alias(c) for c in docs.columns[1:]])
    assert operator(nulls).count() == len(TEXTS)
    plain = rows_of(operator(docs))
    assert len(plain) == len(TEXTS) and rows_of(operator(with_extras(docs))) == plain


def test_vectors(spark):
    table = spark.createDataFrame([(i * 25, [0.1 * i, 1.0]) for i in range(6)], "vec_id long, embedding array<double>")
    plain = rows_of(nearest_by_product(scaled_vectors(table)))
    assert len(plain) == 15 and rows_of(nearest_by_product(scaled_vectors(with_extras(table)))) == plain
    for none in (table.where("vec_id < 0"), table.withColumn("embedding", F.lit(None).cast("array<double>"))):
        assert nearest_by_product(scaled_vectors(none)).collect() == []


def test_conversations(spark):
    # Turns are made up for the test.
    turns = spark.createDataFrame([(1, 1, "user", "Hi."), (1, 2, "user", None), (2, None, None, "x")], "conv_id long, turn int, role string, text string")
    turns = turns.fillna(" ", ["role", "text"])
    plain = rows_of(repair_report(turns, turns))
    assert len(plain) == 2 and rows_of(repair_report(with_extras(turns), with_extras(turns))) == plain
    assert repair_report(turns.where("turn < 0"), turns.where("turn < 0")).collect() == []


def test_a_document_longer_than_the_rest_does_not_use_it_up(spark):
    rows = [(i, "w " * (5 + i % 11), "abc"[i % 3]) for i in range(600)] + [(1000 + i, "w " * 900, "abc"[i % 3]) for i in range(6)]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    got = mix.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert len(got) == 3 and all(abs(r.taken - r.target) <= 450 for r in got)
