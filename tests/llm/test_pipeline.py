"""Which documents the stages of the corpus pipeline keep, over made-up texts."""

from corpus_pipeline import known_language, unrepeated_lines

HEADER = "this header stands at the top of several documents"
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t in enumerate(texts)], COLUMNS)


def test_short_lines_outlive_a_repeated_header(spark):
    docs = documents(spark, [HEADER, f"{HEADER}\nroses are red", f"{HEADER}\n 　\n"])
    got = {r.doc_id: (r.text, r.n_chars) for r in unrepeated_lines(spark, docs, "").collect()}
    assert got == {0: (HEADER, len(HEADER)), 1: ("roses are red", 13)}


def test_documents_without_labels_stay(spark):
    docs = documents(spark, ["some words", "123 !", None, "", "日本"], lang=None)
    assert sorted(r.doc_id for r in known_language(spark, docs, "").collect()) == [0, 4]
