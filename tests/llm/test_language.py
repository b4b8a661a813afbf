"""Language identification on documents that training never reads."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerwatch.llm import language as L


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = L.document_languages(spark, f"{data_dir}/sf0.01").join(docs, "doc_id").filter("held_out and lang is not null").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_same_as_one_text_at_a_time(spark, data_dir):
    """Scores don't depend on what else is in the batch, and are the plain sum over n-grams."""
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    model = L.fit(docs)
    for r in L.predict(docs, model).collect():
        data = L.np.frombuffer((r.text or "").encode(), L.np.uint8)
        total = sum(model.weights[f].sum(0, dtype=float) for f in L.features(data))
        assert r.lang_pred == model.languages[int(L.np.argmax(total))]


def test_odd_rows(spark, data_dir):
    model = L.fit(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"))
    rows = [(1, None, "x"), (2, "", None), (3, "12 !? \n", "x"), (4, "a", "x"), (None, "the and of " * 100_000, "x"), (4, "a", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = L.predict(df, model).collect()
    assert [r.lang_pred == "und" for r in got] == [True, True, True, False, False, False]
    assert [r.score for r in got[:3]] == [0, 0, 0] and got[3] == got[5]
    assert L.predict(df.limit(0), model).count() == 0
    empty = L.fit(df.select("doc_id", "text", F.lit(None).cast("string").alias("lang")))
    assert {r.lang_pred for r in L.predict(df, empty).collect()} == {"und"}
    kept = L.keep_identified(spark.createDataFrame(
        [(i, "the cat and the dog" if i % 2 else "der hund und die katze", "en" if i % 2 else "de", "s") for i in range(40)]
        + [(99, "?!", None, "s")], "doc_id long, text string, lang string, score string"))
    assert kept.columns == ["doc_id", "text", "lang", "score"] and kept.count() == 40


def test_characters_of_many_bytes_and_long_texts(spark):
    """The texts are made up: two languages whose characters share most of their bytes."""
    one, two = "的一是不了在人有我他", "的是在有他們這來說個"
    rows = [(i, "".join(one[(i + k) % 10] if i % 2 else two[(i * 3 + k) % 10] for k in range(12)), "odd" if i % 2 else "even") for i in range(200)]
    model = L.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    long = [(0, "".join(two[(k * 7) % 10] + two[(k * 7 + 1) % 10] for k in range(400_000))), (1, one), (2, "1 2"), (3, None)]
    got = L.predict(spark.createDataFrame(long, "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["even", "odd", "und", "und"]
