"""Near-duplicate documents against an exhaustive comparison of shingle sets."""

from __future__ import annotations

import re
from collections import defaultdict

from ledgerwatch.llm import groups, near_duplicates as N


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def expected(docs):
    """``{id: (set size, smallest id reachable)}`` by comparing every pair that shares a shingle."""
    sets = {i: shingles(t) for i, t in docs}
    holders, label = defaultdict(list), {i: i for i in sets}
    for i in sorted(sets):
        for s in sets[i]:
            holders[s].append(i)

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in sorted(sets):
        for j in {j for s in sets[i] for j in holders[s] if j < i}:
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                label[b] = a
    return {i: (len(sets[i]), top(i)) for i in sets}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_all_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    want = expected([(r.doc_id, r.text) for r in docs.collect()])
    rows = N.document_near_duplicates(spark, f"{data_dir}/sf0.01").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(40))
    rows = [(1, None, "x"), (2, "", "x"), (3, " \t\n", None), (4, "one two", "x"), (5, "ONE  two\n", "x"),
            (6, "one two three four five", "x"), (7, long, "x"), (8, long + " end", "x"), (8, long + " end", "x"),
            (None, long, "x"), (9, "É é", "x"), (10, "é é", "x"), (11, "long " * 50_000, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, label string")
    got = N.near_duplicates(df).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got} == {
        1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 7, None: None, 9: 9, 10: 10, 11: 11}
    assert [r.kept for r in got if r.doc_id is None] == [True]
    kept = N.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 7, 9, 10, 11]
    assert N.near_duplicates(df.limit(0)).count() == 0


def test_a_repeated_id_loses_only_the_copied_text(spark):
    a, b = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    df = spark.createDataFrame([(3, a), (5, a), (5, b), (7, b)], "doc_id long, text string")
    assert sorted(tuple(r) for r in N.drop_near_duplicates(df).collect()) == [(3, a), (5, b)]


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    """A group far over the limit, and documents that link with just one of its members."""
    monkeypatch.setattr(N, "LEAF", 8)
    monkeypatch.setattr(N, "SET_BLOCK", 400)
    base = [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(base[:i] + [f"x{i}"] + base[i + 1:])) for i in range(5, 55)]
    docs += [(100 + i, " ".join(base[:i] + [f"x{i}"] + base[i + 1:50] + [f"y{i}"])) for i in (5, 20, 40)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert result(N.near_duplicates(df)) == expected(docs)


def test_spanning_edges_skip_connected_rows():
    asked = []

    def near(i, others):
        asked.append(len(others))
        return others % 2 == i % 2

    found = groups.spanning_edges(near, 1000)
    assert sum(len(hits) for _, hits in found) == 998
    assert sum(asked) < 3000 + 500 * 500
