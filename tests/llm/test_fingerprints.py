"""Fingerprint likeness against the true similarity of shingle sets."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerwatch.llm import fingerprints as P


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def test_likeness_is_near_the_true_similarity(spark):
    base = [f"w{i}" for i in range(400)]
    rows = [(n, k, " ".join(base[:n]), " ".join(base[:n - k] + [f"x{i}" for i in range(k)])) for n in (3, 8, 40, 120, 400) for k in (0, 1, n // 4, n // 2, n)]
    df = spark.createDataFrame(rows, "n int, k int, a string, b string")
    got = df.select("*", P.likeness(P.fingerprint(F.col("a")), P.fingerprint(F.col("b"))).alias("near")).collect()
    errors = [r.near - len(shingles(r.a) & shingles(r.b)) / len(shingles(r.a) | shingles(r.b)) for r in got]
    assert max(map(abs, errors)) < 0.25 and abs(sum(errors) / len(errors)) < 0.05
    assert all(r.near == 1 for r in got if r.k == 0)


def test_odd_rows(spark):
    rows = [(None, "x"), ("", "x"), (" \n", "x"), ("one", "x"), ("one", "y"), ("one\n", "y"), ("long " * 200_000, "x")]
    df = spark.createDataFrame(rows, "text string, fingerprint string")
    got = [r.fingerprint for r in P.document_fingerprints(df).collect()]
    assert got[:3] == ["", "", ""] and got[3] == got[4] == got[5] and len(got[3]) == len(got[6]) == P.BINS
    assert P.document_fingerprints(df.limit(0)).count() == 0
    plan = P.document_fingerprints(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
