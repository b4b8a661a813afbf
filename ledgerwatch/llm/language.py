"""Language identification by multinomial naive Bayes over hashed character n-grams.

The n-grams are runs of one to three characters (code points) of any script, A-Z in
lower case. Long texts are read in pieces. Training counts the n-grams of a bounded sample of the
labelled rows; the log-probability matrix (n-gram hash by language) is broadcast and
texts of any length are scored by summing its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import columnar as C

GRAMS = (1, 2, 3)
BITS = 16              # the n-grams are hashed into 2 ** BITS features
SAMPLE = 5_000         # labelled rows per language that training reads, at most about
UNKNOWN = "und"
SURE = 0.5             # texts are kept if their language has at least this probability
TRAINERS = 8           # tasks that count n-grams
PIECE = 1 << 18        # bytes of text that are scored at once


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # log-probability of each feature in each language
    priors: np.ndarray


def features(data: np.ndarray) -> Iterator[np.ndarray]:
    """For each n, the feature of the n-gram that starts at each character of a UTF-8 text (fewer than all by n - 1)."""
    points = np.frombuffer(C.lowered(data).tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    for n in GRAMS:
        gram = np.full(max(len(points) - n + 1, 0), n, np.uint32)
        for k in range(n if len(gram) else 0):
            gram = (gram ^ points[k:k + len(gram)]) * np.uint32(0x9E3779B1)
            gram ^= gram >> np.uint32(15)
        yield (gram * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BITS)


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from the rows of ``doc_id, text, lang``; rows without text or language are ignored.

    About ``sample`` rows of each language are used, chosen by a hash of the id.
    """
    rows = labelled.filter("text is not null and lang is not null").select("doc_id", "text", F.col("lang").cast("string"))
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return Model([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0, np.float32))
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample / counts[k]))]), F.col("lang"))
    chosen = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((len(languages), 1 << BITS), np.int64)
        for batch in batches:
            for text, name in zip(C.as_text(batch.column(0)), batch.column(1).to_pylist()):
                for _, data, _ in C.pieces(pa.array([text.as_py()], pa.large_string())):
                    for found in features(data):
                        table[languages.index(name)] += np.bincount(found, minlength=1 << BITS)
        yield pa.RecordBatch.from_arrays([pa.array([table.tobytes()], pa.binary())], names=["counts"])

    total = np.zeros((len(languages), 1 << BITS), np.int64)
    for row in chosen.select("text", "lang").repartition(TRAINERS).mapInArrow(count, "counts binary").toLocalIterator():
        total += np.frombuffer(row.counts, np.int64).reshape(total.shape)
    smoothed = total + 0.5
    weights = np.log(smoothed / smoothed.sum(1, keepdims=True)).T.astype(np.float32)
    return Model(languages, np.ascontiguousarray(weights), np.zeros(len(languages), np.float32))


def predict(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    Only the text counts. A null text, one without a letter, or a model without
    languages gives ``und`` with score 0. Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = C.as_text(batch.column(at))
            names, scores = [], []
            total = np.tile(model.priors.astype(np.float64), (len(texts), 1))
            for first, data, offsets in C.pieces(texts, PIECE) if model.languages else ():
                at_point = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
                for n, found in zip(GRAMS, features(data)):
                    # An n-gram belongs to the text it starts in, if it also ends there.
                    starts, stops = at_point[:-1], np.maximum(at_point[1:] - n + 1, at_point[:-1])
                    rows = np.flatnonzero(stops > starts)
                    bounds = np.stack([starts[rows], stops[rows]], 1).ravel()
                    values = np.concatenate([model.weights[found], np.zeros((1, len(model.languages)), np.float32)])
                    total[first + rows] += np.add.reduceat(values, bounds, dtype=np.float64)[::2] if len(rows) else 0
            for text, score in zip(texts, total):
                if not model.languages or not any(map(str.isalpha, text.as_py())):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                best = int(score.argmax())
                names.append(model.languages[best])
                scores.append(float(1 / np.exp(score - score[best]).sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, lang_pred string, score double")


def held_out() -> Column:
    """A third of the documents, by their id, that training never reads."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is surely in one of the languages that the rows name.

    Without any named language there is nothing to learn from and all rows stay.
    """
    model = fit(docs.filter(~held_out()))
    if not model.languages:
        return docs
    return predict(docs, model).filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= SURE)).select(*docs.columns)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of the table ``documents`` in folder ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit(docs.filter(~held_out()))
    return predict(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
