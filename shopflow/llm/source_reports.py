"""Reports on where documents come from: how much each source repeats, and under which licenses it stands."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.jaccard_join import near_duplicate_groups

#: Labels and the phrases that carry them.
LICENSE_PHRASES = {
    "apache": "apache license",
    "mit": "mit license",
    "gpl": "general public license",
    "cc_by_nc": "cc by-nc",
    "all_rights_reserved": "all rights reserved",
}


def near_duplicate_group_sizes(docs: DataFrame) -> DataFrame:
    """Per source and size of near-duplicate groups, the number of such groups and of the source's documents in them.

    Two documents are near duplicates if they share at least 80 % of their five-word runs, whatever
    the case and white space. Documents without text are alone. Rows with equal doc_id count once; those without are left out.
    """
    plain = docs.where("doc_id is not null").select("doc_id", F.lower(F.regexp_replace("text", r"(?U)\s+", " ")).alias("text"))
    groups = near_duplicate_groups(plain, words=5, percent=80).groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    sources = docs.groupBy("doc_id").agg(F.min("source").alias("source"))
    # Large groups are counted per source before they meet.
    shares = groups.join(sources, "doc_id").groupBy("component_id", "source").agg(F.count(F.lit(1)).alias("documents"))
    sized = shares.withColumn("group_size", F.sum("documents").over(Window.partitionBy("component_id")))
    return sized.groupBy("source", "group_size").agg(F.count(F.lit(1)).alias("groups"), F.sum("documents").alias("documents"))


def license_report_by_source(docs: DataFrame) -> DataFrame:
    """Per source and license label, the documents whose text holds the label's phrase, and their share of the source.

    Case and the kind of white space don't matter; a letter or digit next to the phrase does.
    Documents without any phrase have the label 'none'.
    """
    def pattern(phrase: str) -> str:
        return r"(?iU)(?<![\p{L}\p{N}])" + phrase.replace(" ", r"\s+") + r"(?![\p{L}\p{N}])"

    held = docs.select("source", *[F.coalesce(F.col("text").rlike(pattern(p)), F.lit(False)).alias(k) for k, p in LICENSE_PHRASES.items()])
    held = held.withColumn("none", ~F.greatest(*LICENSE_PHRASES))
    labels = [*LICENSE_PHRASES, "none"]
    counts = held.groupBy("source").agg(F.count(F.lit(1)).alias("_all"), *[F.count_if(F.col(k)).alias(k) for k in labels])
    each = F.inline(F.array(*[F.struct(F.lit(k).alias("label"), F.col(k).alias("documents")) for k in labels]))
    return counts.select("source", "_all", each).where("documents > 0").select("source", "label", "documents", (F.col("documents") / F.col("_all")).alias("share"))


#: The same report as DuckDB SQL.
LICENSE_REPORT_BY_SOURCE_SQL = r"""
WITH phrases(label, phrase) AS (VALUES ('apache', 'apache\s+license'), ('mit', 'mit\s+license'), ('gpl', 'general\s+public\s+license'),
                                       ('cc_by_nc', 'cc\s+by-nc'), ('all_rights_reserved', 'all\s+rights\s+reserved')),
     held AS (SELECT d.doc_id, d.source, p.label FROM documents d JOIN phrases p
              ON regexp_matches(lower(d.text), '(^|[^\p{L}\p{N}])' || p.phrase || '($|[^\p{L}\p{N}])')),
     labels AS (SELECT * FROM held UNION ALL SELECT doc_id, source, 'none' FROM documents WHERE doc_id NOT IN (SELECT doc_id FROM held)),
     totals AS (SELECT source, count(*) AS n FROM documents GROUP BY 1)
SELECT l.source, l.label, count(*) AS documents, count(*) / any_value(t.n) AS share
FROM labels l JOIN totals t ON l.source IS NOT DISTINCT FROM t.source GROUP BY 1, 2"""
