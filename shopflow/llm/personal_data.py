"""Personal data in documents, and the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their form.
A word can reveal such an entity as well: a name that only ever stands in documents with one
address, for example. How much it reveals is the pointwise mutual information of word and
entity over whole documents, as a share of the information that the entity itself carries.
Words above a threshold, with enough documents to show it, are marked too, wherever they stand, to be generalised like the entities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.bitmaps import maybe_among
from shopflow.plans.workspace import checkpoint_root

MARK, OTHER_MARK = "\x01", "\x02"
DISCLOSURE = 0.8
WORD_CHAR = r"\p{L}\p{M}\p{N}"
#: Documents that a word and an entity must share before their company counts.
EVIDENCE = 3
SEEN = "array<struct<kind:int,i:int,size:int,found:string>>"

#: Kind, a character that every match holds (a pattern), and the pattern. Possessive
#: quantifiers and the look-behinds only save steps that cannot lead to another match.
KINDS = (
    ("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", r"[0-9][ -]?[0-9]", r"[0-9](?:[\x20-]?[0-9])++"),
    ("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
)
TERM = "term"


def _pieces(text: str, kind: int) -> Column:
    """Text between and in the matches of a kind, in order; matches have odd numbers. Empty if there is none."""
    _, hint, pattern = KINDS[kind]
    parts = F.split(F.regexp_replace(F.translate(text, MARK, OTHER_MARK), pattern, MARK + "$0" + MARK), MARK)
    rows = F.transform(parts, lambda p, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), F.length(p).alias("size"), F.when(i % 2 == 1, p).alias("found")))
    return F.when(F.col(text).rlike(hint), rows).otherwise(F.array().cast(SEEN))


def _is_real() -> Column:
    """Whether a match is what its form suggests."""
    digits = F.regexp_replace("found", "[^0-9]", "")
    octets = F.forall(F.split("found", r"\."), lambda p: F.coalesce(F.regexp_replace(p, "^0+(?=.)", "").try_cast("int") <= 255, F.lit(False)))
    return (F.when(F.col("kind") == 0, True).when(F.col("kind") == 1, octets)
            .when(F.col("kind") == 2, F.length(digits).between(12, 19) & F.call_function("luhn_check", digits))
            .otherwise(F.length(digits).between(9, 15)))


def _document(text: str) -> Column:
    """A key of the document that does not depend on when its row is read."""
    return F.xxhash64(F.col("doc_id"), F.col(text)).alias("doc")


def entity_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """row_id, doc_id, doc (a key of the document), kind (by number), start, finish and entity.

    Every input row has at least one row; the one without kind stands for the row itself.
    Positions are code points, the end exclusive.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", _document(text), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    own = F.array(F.struct(*[F.lit(None).cast(t).alias(n) for n, t in (("kind", "int"), ("i", "int"), ("size", "int"), ("found", "string"))]))
    pieces = rows.select("row_id", "doc_id", "doc", F.inline(F.concat(own, *[_pieces("_text", k) for k in range(len(KINDS))])))
    so_far = Window.partitionBy("row_id", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    placed = pieces.withColumn("finish", F.sum("size").over(so_far).cast("long"))
    found = placed.where(F.col("kind").isNull() | (F.col("found").isNotNull() & _is_real()))
    return found.select("row_id", "doc_id", "doc", "kind", (F.col("finish") - F.col("size")).alias("start"), "finish", F.col("found").alias("entity"))


def _words(text: str | Column) -> Column:
    """The different words of a text in lower case: runs of letters and digits with a letter."""
    runs = F.array_distinct(F.split(F.lower(text), f"[^{WORD_CHAR}]+"))
    return F.filter(runs, lambda w: w.rlike(r"\p{L}"))


def revealing_words(spans: DataFrame, docs: DataFrame, text: str = "text", disclosure: float = DISCLOSURE, evidence: int = EVIDENCE) -> DataFrame:
    """Lower-cased words that disclose an entity.

    With N documents, of which n(e) hold the entity, n(w) the word and n(w, e) both, a word
    discloses log(N n(w, e) / (n(w) n(e))) / log(N / n(e)) of it. That is at least ``disclosure``
    if n(w, e) / n(w) is at least (n(e) / N) ** (1 - disclosure).

    A rare word beside a rare entity would pass by chance alone: about as many pairs are tried as
    there are pairs of documents. So a pair must either share ``evidence`` documents, or the
    word must be part of the entity itself, as a name is of the e-mail address before the @.
    """
    total = F.lit(max(spans.where("kind is null").count(), 1))
    near = spans.where("kind is not null")
    counts = near.groupBy("entity").agg(F.count_distinct("row_id").alias("with_entity")).where(F.col("with_entity") < total).checkpoint()

    own = counts.select(F.explode(_words(F.substring_index("entity", "@", 1))).alias("word"), "with_entity", F.col("with_entity").alias("both"))
    held = near.select("row_id", "doc", "entity").distinct().join(counts.where(F.col("with_entity") >= evidence), "entity")
    held = held.groupBy("doc", "entity", "with_entity").agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    holders = held.groupBy("doc").agg(F.max("copies").alias("copies"))
    texts = maybe_among(docs.select(_document(text), F.col(text).alias("_text")), "doc", holders).dropDuplicates(["doc"]).join(holders, "doc")
    beside = texts.select("doc", F.xxhash64("_text").alias("body"), "copies", F.explode(_words("_text")).alias("word")).checkpoint()

    def together(rows: DataFrame, *keys: str) -> DataFrame:
        """Documents in which ``keys`` meet; copies of one text are no more evidence than that text."""
        bodies = rows.groupBy(*keys, "body").agg(F.sum("copies").alias("copies"))
        found = bodies.groupBy(*keys).agg(F.sum("copies").alias("both"), F.count(F.lit(1)).alias("bodies"))
        return found.where(F.col("bodies") >= evidence).drop("bodies")

    repeated = together(beside, "word").checkpoint()
    seen = repeated.select("word").union(own.select("word")).distinct().checkpoint()
    said = docs.select(F.explode(_words(text)).alias("word"))
    known = maybe_among(said, "word", seen).groupBy("word").agg(F.count(F.lit(1)).alias("with_word"))
    known = known.join(seen, "word").checkpoint()

    def enough(with_entity: Column) -> Column:
        return F.col("both") / F.col("with_word") >= F.pow(with_entity / total, F.lit(1 - disclosure))

    # Words that are frequent elsewhere can't disclose even the rarest entity that counts here.
    telling = repeated.join(known, "word").where(enough(F.lit(evidence))).select("word", "with_word")
    pairs = maybe_among(beside, "word", telling).join(telling, "word").join(held.drop("copies"), "doc")
    shared = together(pairs, "word", "with_word", "entity", "with_entity")
    columns = ("word", "with_word", "with_entity", "both")
    return shared.select(*columns).union(own.join(known, "word").select(*columns)).where(
        enough(F.col("with_entity"))).select("word").distinct()


def word_places(words: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """doc, start and finish of every place where one of the lower-cased ``words`` stands.

    Texts that hold any are cut into words once, and each word is looked up by a join.
    """
    rows = docs.select(_document(text), F.col(text).alias("_text"))
    held = maybe_among(rows.select("doc", F.explode(_words("_text")).alias("word")), "word", words)
    holders = held.join(words, "word", "left_semi").select("doc").distinct().checkpoint()
    texts = maybe_among(rows, "doc", holders).dropDuplicates(["doc"]).join(holders, "doc")
    marked = F.regexp_replace(F.translate("_text", MARK, OTHER_MARK), f"[{WORD_CHAR}]++", MARK + "$0" + MARK)
    pieces = texts.select("doc", F.posexplode(F.split(marked, MARK)).alias("i", "piece"))
    so_far = Window.partitionBy("doc").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    placed = pieces.select("doc", "i", F.lower("piece").alias("word"), F.length("piece").alias("size")).withColumn("finish", F.sum("size").over(so_far))
    return placed.where("i % 2 = 1").join(words, "word", "left_semi").select("doc", (F.col("finish") - F.col("size")).alias("start"), "finish")


def personal_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per input row its doc_id and ``spans``: structs of start, kind (by number), finish, in order.

    Kinds are numbered as in ``KINDS``; the next number marks revealing words. NULL and empty
    texts have no spans. Rows with equal doc_id are looked at one by one.
    """
    checkpoint_root(docs.sparkSession)
    spans = entity_spans(docs, text).checkpoint()
    places = word_places(revealing_words(spans, docs, text).checkpoint(), docs, text).withColumn("kind", F.lit(len(KINDS)))
    terms = spans.where("kind is null").select("row_id", "doc_id", "doc").join(places, "doc").drop("doc")
    both = spans.select("row_id", "doc_id", "start", "kind", "finish").unionByName(terms)
    # Words inside an entity are marked with it.
    before = Window.partitionBy("row_id").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, 0)
    hidden = F.max(F.when(F.col("kind") < len(KINDS), F.col("finish"))).over(before) > F.col("start")
    both = both.withColumn("_hidden", (F.col("kind") == len(KINDS)) & hidden).where("_hidden is null or not _hidden")
    span = F.when(F.col("kind").isNotNull(), F.struct("start", "kind", "finish"))
    return both.groupBy("row_id", "doc_id").agg(F.sort_array(F.collect_list(span)).alias("spans")).drop("row_id")


def redacted(text: str, spans: str) -> Column:
    """The text with every span generalised to its kind, such as <EMAIL>; words are removed.

    Where spans overlap, the one that starts first hides the rest.
    """
    labels = F.array(*[F.lit(f"<{k.upper()}>") for k, _, _ in KINDS], F.lit(""))
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(state, span):
        gap = F.substring(F.col(text), (state.at + 1).cast("int"), (span.start - state.at).cast("int"))
        return F.when(span.start < state.at, F.struct(state.done.alias("done"), F.greatest(state.at, span.finish).alias("at"))).otherwise(
            F.struct(F.concat(state.done, gap, F.get(labels, span.kind)).alias("done"), span.finish.alias("at")))

    return F.aggregate(spans, start, step, lambda s: F.concat(s.done, F.substring(F.col(text), (s.at + 1).cast("int"), F.length(text))))


def personal_report(docs: DataFrame) -> DataFrame:
    """Per document: counts by kind, a digest of the entities' places, and all spans as kind:start:end."""
    names = F.array(*[F.lit(k) for k, _, _ in KINDS], F.lit(TERM))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.finish)), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind))

    base = F.filter("spans", lambda s: s.kind < len(KINDS))
    counts = [count(k).cast("long").alias(f"n_{name}") for k, (name, _, _) in enumerate(KINDS)]
    return personal_spans(docs).select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
