"""Co-trained quality scores on labelled documents that training is not given."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerwatch.llm import quality as Q


def test_held_out_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    aside = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    model = Q.fit(docs, labels.filter(~aside), 2_000)
    rows = Q.score(docs, model).drop("n_chars").join(labels.filter(aside).withColumnRenamed("quality", "label"), "doc_id").collect()
    bad, good = ([r for r in rows if r.label == k] for k in (0, 1))
    assert len(bad) > 100
    assert sum(r.quality < Q.REJECT for r in bad) >= 0.9 * len(bad)
    assert sum(r.quality >= Q.REJECT for r in good) >= 0.99 * len(good)


def test_odd_rows(spark):
    rows = [(1, None, "s", 1.0), (2, "", None, None), (3, "plain words here", None, 0.0), (3, "plain words here", None, 0.0), (None, "x " * 300_000, "é", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, quality double")
    labels = spark.createDataFrame([(1, None), (3, 1), (9, 0), (None, 0)], "doc_id long, quality int")
    model = Q.fit(docs, labels)
    assert model.views is None
    assert [r.quality for r in Q.score(docs, model).collect()] == [0, 0, 1, 1, 1]
    kept = Q.keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 3
    assert Q.score(docs.limit(0), model).count() == 0


def test_every_unlabelled_document_takes_part(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    views = {"text": (Q.np.zeros(Q.PAIRS + Q.REPEATS), 9.0), "meta": (Q.np.zeros(Q.LAYOUT + Q.SOURCES), -9.0)}
    sums = Q._pseudo_labelled(docs, views)
    n = docs.count()
    # Each view learns what the other one is sure of: here the text view that all are bad, the other that all are good.
    assert [[s[-1, -1] for s in sums[v]] for v in Q.VIEWS] == [[n, 0], [0, n]]
    x = Q.np.array([r.meta for r in Q._features(docs).select("meta").collect()])
    assert Q.np.allclose(sums["meta"][1], Q._products(x), rtol=1e-4)
