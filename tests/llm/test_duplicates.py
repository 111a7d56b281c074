"""Near duplicates and repeated lines against brute force, over made-up texts."""

import random

from shopflow.llm.jaccard_join import SMALL_GROUP, _crowded, _rare_shingles, _usual_differences, near_duplicate_groups, one_per_group
from shopflow.llm.line_dedup import drop_repeated_lines, repeated_lines


def made_up_documents():
    pick, rows = random.Random(5), []
    for _ in range(30):
        size = pick.choice([1, 2, 3, 8, 12, 30, 80])
        base = [f"w{pick.randrange(50)}" for _ in range(size)]
        for _ in range(pick.choice([1, 3, 12])):
            words = list(base)
            for _ in range(pick.choice([0, 1, 2])):
                words[pick.randrange(size)] = f"w{pick.randrange(50)}"
            rows.append((len(rows) * 7 % 1009, " ".join(words)))
    return [*rows, (2000, None), (2001, ""), (2002, " \n")]


def expected_groups(rows, words, percent):
    sets = {}
    for i, text in rows:
        parts = (text or "").lower().split()
        sets[i] = {tuple(parts[k:k + words]) for k in range(max(1, len(parts) - words + 1))} if parts else set()
    group = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            if (group[a], group[b]) != (least, least):
                group[a] = group[b] = least
                changed = True
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_equal_brute_force(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for words, percent in ((3, 90), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, words, percent).collect()}
        assert got == expected_groups(rows, words, percent)


def test_large_groups_of_near_copies_equal_brute_force(spark):
    pick, rows = random.Random(11), []
    for size, copies in ((60, 70), (150, 70), (400, 40)):
        base = [f"w{pick.randrange(5000)}" for _ in range(size)]
        for _ in range(copies):
            words = list(base)
            for _ in range(pick.randrange(size // 12)):
                words[pick.randrange(size)] = f"w{pick.randrange(5000)}"
            rows.append((len(rows) * 7 % 1009, " ".join(words)))
    # Texts that share nothing but a long passage.
    passage = " ".join(f"p{i}" for i in range(60))
    rows += [(2000 + i, " ".join([passage, *(f"w{pick.randrange(5000)}" for _ in range(200))])) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == expected_groups(rows, 5, 80)


def test_sets_that_share_too_few_keys_for_a_near_duplicate_are_left_out(spark):
    n = SMALL_GROUP + 1
    rows = [(i, 0, 4, n) for i in range(n)] + [(i, key, 4, 2) for i in (3, 5) for key in (1, 2, 3)]
    met = spark.createDataFrame(rows, "set_id long, key long, least int, n long")
    assert sorted(r.set_id for r in _crowded(met).collect()) == [3, 5]


def test_edited_copies_are_compared_with_their_original(spark):
    copies = [(i, 20, [k for k in range(1, 21) if k != i] + [1000 + i]) for i in range(1, 20)]
    sets = spark.createDataFrame([*copies, (100, 20, list(range(1, 21)))], "set_id long, size long, set array<long>")
    assert {r.centre for r in _rare_shingles(sets, 80).collect()} == {100}


def test_members_far_from_the_centre_do_not_set_the_reference(spark):
    near, far = [(0, i, 100, [1, 2 + i]) for i in range(3)], [(0, 10 + i, 100, list(range(50, 150))) for i in range(9)]
    stars = spark.createDataFrame(near + far, "centre long, node long, size long, diff array<long>")
    assert [(r.centre, r.usual) for r in _usual_differences(stars, 80).collect()] == [(0, [1])]


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "other words"), (None, "a b c d e f"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id or 0 for r in one_per_group(docs).collect()) == [0, 1, 2, 4]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_repeated_lines_equal_brute_force(spark):
    pick = random.Random(3)
    bases = ["".join(pick.choice("abc ") for _ in range(n)) for n in (30, 31, 33, 40)]
    rows = []
    for i in range(30):
        lines = []
        for _ in range(3):
            line = list(pick.choice(bases))
            for _ in range(pick.choice([0, 1, 2, 3])):
                k = pick.randrange(len(line))
                line[k:k + 1] = pick.choice([["é"], [], ["a", line[k]]])
            lines.append("".join(line))
        rows.append((i, "\n".join(lines)))
    seen, expected = [], set()
    for i, text in rows:
        for n, line in enumerate(text.split("\n")):
            if any(line == other or min(len(line), len(other)) >= 30 and edits(line, other) <= 2 for other in seen):
                expected.add((i, n))
            seen.append(line)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.n) for r in repeated_lines(docs).collect()} == expected


def test_near_lines_among_many_that_share_a_part_equal_brute_force(spark):
    pick, lines = random.Random(9), []
    for i in range(300):
        kind = i % 3
        body = "".join(pick.choice("abcdefgh") for _ in range(12)) if kind < 2 else "one of a family of near lines"
        line = list((" " * 30, "Order shipped on day ", "")[kind] + body)
        lines.append("".join(line))
        if i % 5 == 0 or kind == 2:
            for _ in range(pick.choice([1, 2, 3])):
                k = pick.randrange(len(line))
                line[k:k + 1] = pick.choice([["x"], [], ["y", line[k]]])
            lines.append("".join(line))
    expected = {i for i, line in enumerate(lines) if any(line == o or min(len(line), len(o)) >= 30 and abs(len(line) - len(o)) <= 2 and edits(line, o) <= 2 for o in lines[:i])}
    got = repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert {r.doc_id for r in got.collect()} == expected


def test_first_copy_of_a_line_stays(spark):
    line, other = "this passage stands in two documents", "while this one stands in only one of them"
    docs = spark.createDataFrame([(1, line), (2, f"{other}\n{line}"), (3, None), (4, ""), (None, line)], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_dropped) for r in drop_repeated_lines(docs).collect()}
    assert got == {1: (line, 0), 2: (other, 1), 3: (None, 0), 4: ("", 0), None: (line, 0)}


def test_short_lines_go_only_if_they_are_equal(spark):
    rows = [(1, "All rights reserved.\n\n}"), (2, "a\n\nAll rights reserved.\n}\nb\n"), (3, "All rights reserved!\n \na")]
    got = {r.doc_id: (r.text, r.n_dropped) for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("a\n\nb\n", 2), 3: ("All rights reserved!\n ", 1)}
