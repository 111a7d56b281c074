"""Repetition and licenses per source."""

import duckdb
import numpy as np
import pytest

from shopflow.llm import runs
from shopflow.llm.source_reports import LICENSE_REPORT_BY_SOURCE_SQL, license_report_by_source, near_duplicate_group_sizes
from tests.compare import assert_same, data_dir

SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_licenses_equal_sql(spark, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir(folder)}/documents.parquet')")
    assert_same(runs.run_license_report_by_source(spark, data_dir(folder)), con, LICENSE_REPORT_BY_SOURCE_SQL)


def test_license_phrases(spark):
    rows = [(1, "The MIT \n License. All Rights reserved", "a"), (2, "permit license, mit licenses", "a"), (3, None, None), (4, "(CC BY-NC)", None)]
    got = {(r.source, r.label): (r.documents, r.share) for r in license_report_by_source(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {("a", "mit"): (1, 0.5), ("a", "all_rights_reserved"): (1, 0.5), ("a", "none"): (1, 0.5), (None, "none"): (1, 0.5), (None, "cc_by_nc"): (1, 0.5)}
    assert license_report_by_source(spark.createDataFrame([], SCHEMA)).count() == 0


def test_group_sizes_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    rows, base = [(900, None, "a"), (901, " ", "b"), (902, "Two Words", None), (903, "two\n words ", "a")], None
    for i in range(80):
        words = [f"W{n}" for n in draw.integers(0, 500, 60)] if i % 5 == 0 else list(base)
        base = words
        if i % 3 == 0:
            words[int(draw.integers(0, 60))] = "changed"
        rows.append((i, (" ", "\t")[i % 2].join(words).swapcase() if i % 4 == 0 else " ".join(words), [None, "a", "b"][i % 3]))

    def runs_of(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    sets, root = {i: runs_of(t) for i, t, _ in rows}, {i: i for i, _, _ in rows}

    def top(i):
        return i if root[i] == i else top(root[i])
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[max(top(a), top(b))] = min(top(a), top(b))
    members = {}
    for i, _, source in rows:
        members.setdefault(top(i), []).append(source)
    expected = {}
    for sources in members.values():
        for s in set(sources):
            g, d = expected.get((s, len(sources)), (0, 0))
            expected[s, len(sources)] = (g + 1, d + sources.count(s))
    got = {(r.source, r.group_size): (r.groups, r.documents) for r in near_duplicate_group_sizes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected and any(size > 2 for _, size in got)
