"""The mix against targets worked out by repeated resharing."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from ledgerwatch.llm import mixture as M


def targets(sizes):
    """Share the total by weight; while a target is above three times its source, stop it and reshare."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, stopped = sum(sizes.values()), set()
    while True:
        rest = total - sum(3 * sizes[s] for s in stopped)
        free = sum(weight[s] for s in order if s not in stopped)
        out = {s: 3 * sizes[s] if s in stopped else rest * weight[s] / free for s in order}
        above = {s for s in order if out[s] > 3 * sizes[s]}
        if not above:
            return out
        stopped |= above


def check(df, near):
    rows = {r.doc_id: r for r in df.collect()}
    got = M.mixture(df).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows.values():
        sizes[r.source] += len(re.findall(M.WORD, r.text or ""))
    want = targets(sizes)
    for r in got:
        source = rows[r.doc_id].source
        assert r.size == len(re.findall(M.WORD, rows[r.doc_id].text or ""))
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source])
        assert r.taken <= 3 * r.size
        taken[source] += r.taken
    assert len(got) == len(rows)
    for s in sizes:
        assert abs(taken[s] - want[s]) <= near * max(want[s], 1), (s, taken[s], want[s])
    assert sorted(got) == sorted(M.mixture(df).collect())


def test_all_documents(spark, data_dir):
    check(spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").filter("doc_id is not null"), 0.1)


def test_small_and_null_sources(spark):
    rows = [(i, "a b " * (i % 7), ["x", "y", None, "é", "tiny"][i % 5 if i % 50 else 4]) for i in range(2000)]
    rows += [(5000, None, "void"), (5001, "one", "one word")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    check(df.filter("source is null or source != 'one word'"), 0.05)
    clashing = ["copies", "row", "col", "_id", "_copies", "_copy"]
    mixed = M.mix_documents(df.select("*", *[df.doc_id.alias(c) for c in clashing]))
    assert mixed.columns == ["doc_id", "text", "source", *clashing] and mixed.filter("doc_id <> _copy").isEmpty()
    assert mixed.count() == M.mixture(df).agg({"copies": "sum"}).first()[0]
    assert M.mixture(df.limit(0)).count() == 0
    assert M.mixture(df.filter("source = 'void'")).first().taken == 0
