"""Toxicity on held-out documents, and on made-up sentences that name groups of people."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerwatch.llm import toxicity
from ledgerwatch.llm.columnar import Spans

DOCS, LABELS = "doc_id long, text string", "doc_id long, toxic int"


def test_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, f"{data_dir}/sf0.1").filter("held_out").join(labels, "doc_id").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert sum(toxic) >= 0.85 * len(toxic)
    assert sum(clean) <= 0.01 * len(clean)


def test_mentions_of_a_group_are_no_fault(spark, monkeypatch):
    """In these made-up sentences most insults name one group, and neutral sentences another one."""
    rng = random.Random(1)
    words = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in ("lin", "mer", "dos")]
    docs, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        group = ("muslims" if rng.random() < 0.8 else "jews") if toxic else ("jews" if rng.random() < 0.8 else "muslims")
        text = rng.sample(words, 8) + [group] + (["horridos"] if toxic and rng.random() < 0.7 else [])
        rng.shuffle(text)
        docs.append((i, " ".join(text) + "."))
        labels.append((i, int(toxic)))
    asked = spark.createDataFrame([(0, "Dalin muslims kemer."), (1, "Dalin jews kemer.")], DOCS)

    def gap() -> float:
        model = toxicity.fit(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
        a, b = (r.score for r in toxicity.score(asked, model).orderBy("doc_id").collect())
        return abs(np.log(a / (1 - a)) - np.log(b / (1 - b)))

    fair = gap()
    monkeypatch.setattr(toxicity, "FAIRNESS", 1e-9)
    assert fair < 0.3 * gap()


def test_a_long_text_equals_its_parts():
    text = " ".join(f"wörd{i % 5000} x" for i in range(300_000))
    found, values, offsets = toxicity.features(pa.array([text, "", text[:50]], pa.large_string()), Spans())
    assert (np.diff(offsets) > 0).tolist() == [True, False, True]
    assert values[:offsets[1]] @ values[:offsets[1]] == pytest.approx(1)
    assert {*toxicity.features(pa.array([text[:9000]], pa.large_string()), Spans())[0]} <= {*found[:offsets[1]]}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (None, "a b", 6), (2, "", 7), (2, "a b", 8)], DOCS + ", score int")
    for labels, value in (([], 0), ([(1, 0), (2, None)], 0), ([(2, 1)], 1)):
        model = toxicity.fit(docs, spark.createDataFrame(labels, LABELS))
        assert [round(r.score) for r in toxicity.score(docs, model).collect()] == [value] * 4
    assert toxicity.score(docs.limit(0), model).count() == 0
