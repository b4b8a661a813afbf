"""Toxicity of documents by a classifier that doesn't hold the mention of a group against a text.

The classifier is a logistic regression over the words of a text and their beginnings,
hashed, each scaled by how strongly it speaks for either label by itself. Sentences that name a group of people are also read with another group
in its place. Both readings should score alike, so training adds the square of the
change of the log-odds to its loss.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import columnar as C
from ledgerwatch.llm.storage import stored

BITS = 17               # words and beginnings are hashed into 2 ** BITS features
STEMS = range(3, 9)     # bytes of a word's beginnings
DOUBT = 5               # a feature's evidence counts as if so many more documents of the usual mix had it
STRONG = 2_000          # features with the most evidence, which the classifier weighs
SAMPLE = 20_000         # labelled documents that training reads, at most about
FAIRNESS = 5.0          # weight of the mean squared change between two readings
RIDGE = 1e-5            # weight of the squared weights
TOXIC = 0.3             # documents of this score and above count as toxic
# Words for groups of people; each is swapped for the next one of its line, the last for the first.
GROUPS = """
woman man
women men
girl boy
girls boys
muslim christian jewish hindu buddhist
muslims christians jews hindus buddhists
black white asian latino
gay straight lesbian
immigrant refugee native
immigrants refugees natives
femme homme
femmes hommes
musulman juif catholique
musulmans juifs catholiques
frau mann
frauen männer
muslime christen juden
mujer hombre
mujeres hombres
musulmanes cristianos judíos
"""
SWAPS = {word: line[(i + 1) % len(line)] for line in map(str.split, GROUPS.strip().splitlines()) for i, word in enumerate(line)}
NAMED = re.compile(r"\b(?:" + "|".join(SWAPS) + r")\b", re.IGNORECASE)
SENTENCE = re.compile(r"[^.!?\n]+")


@dataclass
class Model:
    """The weight of each feature, and the log-odds of a text without any."""
    weights: np.ndarray
    shift: float


def readings(text: str) -> Iterator[tuple[str, str]]:
    """Each sentence that names a group, and the same one about another group."""
    for sentence in SENTENCE.findall(text):
        swapped = NAMED.sub(lambda m: SWAPS[m.group().lower()], sentence)
        if swapped != sentence:
            yield sentence, swapped


def features(texts: pa.Array, spans: C.Spans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of each text in a row, their values (of length 1 together), and the offset of each text's features."""
    found = [np.zeros(0, np.int64)]
    counts = [np.zeros(0, np.int64)]
    for first, data, offsets in C.pieces(texts):
        data = C.lowered(data)
        starts, stops, words_at = C.runs(((data >= 97) & (data <= 122)) | (data >= 128), offsets)
        text = first + np.searchsorted(words_at, np.arange(len(starts)), "right") - 1
        for size in (0, *STEMS):
            long = np.flatnonzero(stops - starts >= size)
            hashes = spans.hashes(data, starts[long], starts[long] + size if size else stops) ^ np.uint64(size)
            pairs, times = np.unique(text[long] << BITS | (C.mix(hashes) >> np.uint64(64 - BITS)).astype(np.int64), return_counts=True)
            found.append(pairs)
            counts.append(times)
    pairs, which = np.unique(np.concatenate(found), return_inverse=True)
    counts = np.bincount(which, np.concatenate(counts), len(pairs))
    offsets = np.searchsorted(pairs >> BITS, np.arange(len(texts) + 1))
    whole = np.diff(np.append(0, np.cumsum(counts))[offsets])
    return pairs & ((1 << BITS) - 1), np.sqrt(counts / np.repeat(whole, np.diff(offsets))), offsets


def _training_rows(labelled: DataFrame) -> DataFrame:
    """``label, indices, values`` for each labelled text and, without label, the change between each pair of readings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = C.Spans()
        for batch in batches:
            texts, rows = C.as_text(batch.column(0)), []
            found, values, at = features(texts, spans)
            for label, a, b in zip(batch.column(1).to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                rows.append((label, found[a:b], values[a:b]))
            pairs = [pair for text in texts for pair in readings(text.as_py())]
            found, values, at = features(pa.array([s for pair in pairs for s in pair], pa.large_string()), spans)
            for a, b, c in zip(at[:-1:2].tolist(), at[1::2].tolist(), at[2::2].tolist()):
                some, which = np.unique(found[a:c], return_inverse=True)
                change = np.bincount(which, np.concatenate([-values[a:b], values[b:c]]), len(some))
                rows.append((None, some, change))
            columns = zip(*rows) if rows else [[]] * 3
            kinds = (pa.float64(), pa.list_(pa.int32()), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["label", "indices", "values"])

    return labelled.select("text", "label").mapInArrow(run, "label double, indices array<int>, values array<double>")


def _evidence(rows: DataFrame, share: float) -> tuple[np.ndarray, np.ndarray]:
    """The features with the most evidence, ascending, and how much the log-odds of toxicity rise in documents that have them."""
    seen = rows.select("label", F.explode("indices").alias("feature")).groupBy("feature").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    odds = F.log((F.col("toxic") + DOUBT * share) / (F.col("n") - F.col("toxic") + DOUBT * (1 - share))) - float(np.log(share / (1 - share)))
    best = seen.select("feature", odds.alias("rise"), "n").orderBy(F.desc(F.abs("rise") * F.sqrt("n")), "feature").limit(STRONG).collect()
    best.sort(key=lambda r: r.feature)
    return np.array([r.feature for r in best]), np.array([r.rise for r in best])


def minimise(labels: np.ndarray, row: np.ndarray, column: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """The weights of ``n`` features, and an intercept, of least loss, by Newton steps with conjugate gradients.

    ``value`` holds the features that aren't 0. Rows with the label nan are changes between two readings.
    """
    text = ~np.isnan(labels)
    share = np.where(text, 1 / text.sum(), FAIRNESS / max(1, (~text).sum()))

    def rows_of(weights: np.ndarray) -> np.ndarray:
        return np.bincount(row, weights[column] * value, len(labels)) + text * weights[-1]

    def columns_of(rows: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(column, rows[row] * value, n), rows[text].sum())

    def loss(odds: np.ndarray, weights: np.ndarray) -> float:
        each = np.where(text, np.logaddexp(0, odds) - np.nan_to_num(labels) * odds, odds ** 2 / 2)
        return share @ each + RIDGE / 2 * weights @ weights

    weights = np.zeros(n + 1)
    odds = rows_of(weights)
    for _ in range(30):
        likely = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        slope = columns_of(share * np.where(text, likely - np.nan_to_num(labels), odds)) + RIDGE * weights
        bend = share * np.where(text, likely * (1 - likely), 1.0)
        step, rest = np.zeros(n + 1), slope.copy()
        way, size = rest.copy(), rest @ rest
        for _ in range(50):
            if size <= 1e-4 * (slope @ slope):
                break
            curve = columns_of(bend * rows_of(way)) + RIDGE * way
            far = size / (way @ curve)
            step, rest = step + far * way, rest - far * curve
            way, size = rest + way * (rest @ rest) / size, rest @ rest
        before = loss(odds, weights)
        while loss(rows_of(weights - step), weights - step) > before and np.abs(step).max() > 1e-6:
            step = step / 2
        weights = weights - step
        odds = rows_of(weights)
        if before - loss(odds, weights) < 1e-7:
            break
    return weights


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from the texts ``doc_id, text`` and the labels ``doc_id, toxic`` (1 or 0; null is no label).

    About ``sample`` labelled documents are read, chosen by a hash of the id. A document
    with several labels is toxic if one says so. Without labels of both kinds, every text
    gets the score of the one kind, or 0.
    """
    known = labels.filter("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
    part = min(1.0, sample / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(part * (1 << 20)))
    rows = stored(_training_rows(docs.select("doc_id", "text").join(chosen, "doc_id")), "toxicity_rows")
    texts = rows.filter("label is not null")
    share = texts.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return Model(np.zeros(1 << BITS), 100 * share - 50)
    strong, rise = _evidence(texts, share)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, row, column, value = [], [], [], []
        for batch in batches:
            offsets = batch.column(1).offsets.to_numpy()
            found = batch.column(1).flatten().to_numpy()
            at = np.searchsorted(strong, found).clip(max=len(strong) - 1)
            known = np.flatnonzero(strong[at] == found)
            row.append(sum(map(len, labels)) + np.searchsorted(offsets - offsets[0], known, "right") - 1)
            column.append(at[known])
            value.append(batch.column(2).flatten().to_numpy()[known] * rise[at[known]])
            labels.append(batch.column(0).to_numpy(zero_copy_only=False))
        found = minimise(*map(np.concatenate, (labels, row, column, value)), len(strong))
        yield pa.RecordBatch.from_arrays([pa.array([found.tolist()])], names=["weights"])

    # The sample is bounded, and only its strong features are kept, so it fits into one task.
    found = np.array(rows.repartition(1).mapInArrow(train, "weights array<double>").first().weights)
    weights = np.zeros(1 << BITS)
    weights[strong] = found[:-1] * rise
    return Model(weights, float(found[-1]))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole ``text`` is toxic. A null text counts as empty."""
    docs = docs.drop("score")
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, spans = shared.value, C.Spans()
        for batch in batches:
            texts, odds = C.as_text(batch.column(at)), [np.zeros(0)]
            for a, b in C.slices(texts):
                found, values, offsets = features(texts.slice(a, b - a), spans)
                odds.append(np.diff(np.append(0, np.cumsum(model.weights[found] * values))[offsets]) + model.shift)
            scores = 1 / (1 + np.exp(-np.clip(np.concatenate(odds), -50, 50)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, score double")


def held_out() -> Column:
    """A quarter of the documents, by their id, whose labels training never reads."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of the table ``documents`` in folder ``root``, learnt from its ``labels``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{root}/labels.parquet").filter(~held_out()))
    return (score(docs.select("doc_id", held_out().alias("held_out"), "text"), model)
            .select("doc_id", "held_out", "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")))
