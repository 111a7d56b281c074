"""Licenses, personal data, languages, fingerprints, mixing and search, over made-up rows."""

import hashlib
import re

import numpy as np

from shopflow.llm.fingerprints import edit_report, fingerprints, likeness
from shopflow.llm.language_id import identify, language_report, train
from shopflow.llm.license_scan import license_report
from shopflow.llm.metric_search import nearest_by_product, scaled_vectors
from shopflow.llm.personal_data import personal_report, personal_spans, redacted
from shopflow.llm.source_mix import mix_sources
from shopflow.llm.textblocks import range_hashes

MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this fine software"


def test_license_places_and_labels(spark):
    rows = [(1, "Used under the MIT License, under the MIT license."), (2, MIT), (3, None), (4, "cc-by-nc"), (5, "under the mit"), (1, "x")]
    got = sorted(tuple(r)[:7] for r in license_report(spark.createDataFrame(rows, "doc_id long, text string")).fillna(-1).collect())
    assert got == [(1, 1, 0, -1, -1, "", ""), (1, 9, 2, 1, 5, "mit", "mit"), (2, 17, 0, -1, -1, "", "mit"), (3, 0, 0, -1, -1, "", ""),
                   (4, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc"), (5, 3, 0, -1, -1, "", "")]


def test_only_the_best_matching_license_counts(spark):
    kinds = {"": "cc-by", "-NonCommercial": "cc-by-nc", "-ShareAlike": "cc-by-sa", "-NonCommercial-ShareAlike": "cc-by-nc,cc-by-sa"}
    rows = [(i, f"x. Licensed under a Creative Commons Attribution{k} 4.0 International License. All rights reserved.") for i, k in enumerate(kinds)]
    rows += [(9, "all rights reserved " * 200), (10, "creative commons attribution " * 9)]
    got = {r.doc_id: r.labels for r in license_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: f"{label},reserved" for i, label in enumerate(kinds.values())} | {9: "reserved", 10: ""}


def test_personal_data(spark):
    # Addresses and numbers are made up for the test.
    rows = [(1, "é a@b.example 4111 1111 1111 1111"), (2, "call +1 (555) 010-9999 or 10.0.0.300 or 10.0.0.30"), (3, None), (4, " 1" * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in personal_report(docs).collect()}
    assert got[1].spans == "email:2:13,card:14:33" and got[1].base_sha256 == hashlib.sha256(got[1].spans.encode()).hexdigest()
    assert (got[2].n_phone, got[2].n_ip, got[3].spans, got[4].n_card) == (1, 1, "", 0)
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone) == (1, 0, 1, 0)
    hidden = docs.join(personal_spans(docs), "doc_id").where("doc_id = 1").select(redacted("text", "spans")).first()[0]
    assert hidden == "é <EMAIL> <CARD>"


def test_a_word_that_only_stands_beside_one_address_is_marked(spark):
    # Names and addresses are made up for the test.
    rows = [(i, f"{x} zorblax me@site.example {x}") for i, x in enumerate(("one", "two", "three", "four"))]
    rows += [(10 + i, f"nothing of note in number {i}") for i in range(40)]
    got = {r.doc_id: r.spans for r in personal_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] == "term:4:11,email:12:27" and got[11] == ""


def test_telling_words_are_marked_wherever_they_stand(spark):
    # Names and addresses are made up for the test.
    rows = [(1, "Zorblax wrote this. " + "nothing of note " * 20 + "zorblax@site.example"), (2, "note by ZORBLAX, nothing (zorblaxes)"), (3, None)]
    rows += [(10 + i, f"nothing of note wrote this, number {i}") for i in range(60)]
    got = {r.doc_id: r.spans for r in personal_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {r[0]: "" for r in rows} | {1: "term:0:7,email:340:360", 2: "term:8:15"}


def test_chance_company_reveals_nothing_and_planted_names_are_found(spark):
    # Names and addresses are made up for the test: each person has an address that stands in four texts.
    draw = np.random.default_rng(5)
    people = [f"{a}{b}" for a in ("zor", "qui", "wex", "ny") for b in ("blax", "ffle", "mont")] + ["\u674e\u96f7"]
    rows = []
    for i in range(600):
        words = [f"w{n}" for n in draw.zipf(1.3, 60)]
        if i < 4 * len(people):
            words[20:20] = [people[i // 4], "wrote", f"user{i // 4}@site.example"]
        elif i < 100:
            words[5:5] = [f"once{i}@site.example"]
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, "copied rareword copy@site.example") for i in range(5)]
    marked = {i: [t[int(a):int(b)] for k, a, b in (s.split(":") for s in r.spans.split(",") if s) if k == "term"]
              for r in personal_report(spark.createDataFrame(rows, "doc_id long, text string")).collect() for i, t in [(r.doc_id, dict(rows)[r.doc_id])]}
    found = [(i, w) for i, words in marked.items() for w in words]
    planted = {(i, people[i // 4]) for i in range(4 * len(people))}
    print(f"precision {len(planted & set(found)) / max(len(found), 1):.3f}, recall {len(planted & set(found)) / len(planted):.3f}")
    assert planted <= set(found) and len(found) <= 1.1 * len(planted)


def test_languages_of_held_out_documents(spark):
    words = {"aa": "lorem dolor amet", "bb": "xyzzy quux frobnicate"}
    rows = [(i, " ".join(np.random.default_rng(i).permutation((words[k] + " ") .split() * 5)), k) for i in range(80) for k in [("aa", "bb")[i % 2]]]
    rows += [(100, None, "aa"), (101, "123 !", "bb"), (102, "lorem", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    truth = {r[0]: r[2] for r in rows}
    got = {r.doc_id: r for r in language_report(docs).collect()}
    assert all(got[i].lang_pred == truth[i] for i in range(80)) and any(r.held_out for r in got.values())
    assert (got[100].lang_pred, got[101].lang_pred, got[102].lang_pred) == ("und", "und", "aa")


def test_language_id_sends_only_texts_to_python(spark):
    rows = [(i, ["the cat and the dog", "der Hund und die Katze"][i % 2], ["en", "de"][i % 2], "kept") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, note string")
    found = identify(docs, train(docs), keep=("doc_id", "note")).where("lang_pred != 'und'")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan and plan.count("ArrowEvalPython [") == 1
    assert {(r.doc_id, r.lang_pred, r.note) for r in found.collect()} == {(i, lang, note) for i, _, lang, note in rows}


def test_hashes_of_equal_words_agree_in_blocks_of_any_size():
    small, large = (np.frombuffer(b"word" + b" " * n + b"word", np.uint8) for n in (10, 3 << 16))
    found = [range_hashes(x, np.array([0, len(x) - 4]), np.array([4, len(x)])).tolist() for x in (small, large, small)]
    assert len({h for pair in found for h in pair}) == 1


def test_fingerprints_add_up_and_edits_follow_the_next_document(spark):
    a, b = fingerprints(["one two three\nfour five", "four five\none two three"]), fingerprints(["one two three", "four five"])
    assert (a[0][0] == a[0][1]).all() and (a[0][0] == b[0][0] + b[0][1]).all() and (a[1][0] == b[1][0] + b[1][1]).all()
    texts = {1: "abcdé", 2: None, 5: "xyz", 9: "abcdé"}
    got = {r.doc_id: r for r in edit_report(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    edited = {1: "abc", 2: "", 5: "xya", 9: "abcab"}
    assert {i: r.edited_sha256 for i, r in got.items()} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in edited.items()}
    assert got[1].fingerprint == got[9].fingerprint and got[9].near_next == 1.0


def test_half_of_a_very_repetitive_text_is_alike():
    whole, half = fingerprints(["a b c\n" * 70_000]), fingerprints(["a b c\n" * 35_000])
    assert likeness(whole, half)[0] > 0.99


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 3] if i % 10 else None) for i in range(3000)] + [(9999, None, "a")]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    got = mix.groupBy("source_size", "target").agg({"taken": "sum", "times": "max"}).collect()
    total = sum(len(re.findall("w", t or "")) for _, t, _ in rows)
    assert mix.count() == len(rows) and abs(sum(r.target for r in got) - total) < 1e-6 * total
    assert all(abs(r["sum(taken)"] - r.target) <= 7 and r["max(times)"] <= 3 for r in got)


def test_search_equals_brute_force(spark):
    pick = np.random.default_rng(1)
    rows = [(i, pick.normal(size=8).round(2).tolist()) for i in range(300)]
    rows += [(i, [0.5] * 8) for i in range(300, 420)] + [(420, None), (421, [None] * 8), (422, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = np.floor(256 * np.array([r[1] for r in rows[:420]])).astype(int)
    expected = set()
    for q in range(0, 420, 50):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(420), -scores)) if i != q][:5]
        expected |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)}
    assert {tuple(r) for r in nearest_by_product(scaled_vectors(table)).collect()} == expected
