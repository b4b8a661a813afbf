"""Document quality by co-training two views of a page.

One classifier sees the text's characters (hashed pairs of bytes) and how its words repeat,
the other the page's metadata: source, size and layout figures. In each round either classifier
reads all unlabelled documents and labels those it is sure of, and the other one learns from them.
Both are linear discriminants, which need no more of the documents than sums, so a round is one
pass over the table. They are calibrated on labelled documents that no classifier has learnt
from, and their calibrated log-odds are added to score every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import columnar as C
from ledgerwatch.llm.storage import stored

PAIRS = 512         # hashed pairs of bytes in the text view
REPEATS = 2         # figures on repeated words in the text view
SOURCES = 16        # hashed sources in the metadata view
LAYOUT = 9          # layout figures in the metadata view
ROUNDS = 3
SURE = 0.98         # a classifier passes on labels that it holds at least this probable
SAMPLE = 12_000     # labelled documents whose labels training uses, at most about
RIDGE = 0.05        # added to the features' correlations, so that rare ones don't take over
REJECT = 0.3        # documents below this probability of good quality are rejected
VIEWS = ("text", "meta")


@dataclass
class Model:
    """Calibrated weights of both views, or None if the labels are of one class; the share of good labels."""
    views: dict[str, tuple[np.ndarray, float]] | None
    prior: float


def views_of(texts: pa.Array, sources: list[str | None], spans: C.Spans) -> tuple[np.ndarray, np.ndarray]:
    """The feature rows of both views."""
    n = len(texts)
    pairs = np.zeros((n, PAIRS + REPEATS), np.float32)
    meta = np.zeros((n, LAYOUT + SOURCES), np.float32)
    kinds, sizes, words, again = np.zeros((5, n)), np.zeros(n), np.zeros(n), np.zeros(n)
    seen: list[list[np.ndarray]] = [[] for _ in range(n)]
    for row, data, offsets in C.pieces(texts):  # a long text comes in several pieces
        here = slice(row, row + len(offsets) - 1)
        sizes[here] += np.diff(offsets)
        for k, kind in enumerate(((data >= 65) & (data <= 90), (data >= 48) & (data <= 57), data == 10, data == 32,
                                  ((data > 32) & (data < 48)) | ((data > 57) & (data < 65)) | ((data > 90) & (data < 97)) | ((data > 122) & (data < 127)))):
            kinds[k, here] += np.diff(np.append(0, np.cumsum(kind, dtype=np.int32))[offsets])
        wide = data.astype(np.uint32)
        hashed = ((wide[:-1] << 8 | wide[1:]) * np.uint32(0x9E3779B1)) >> np.uint32(23)
        starts, stops, first = C.words(data, offsets)
        hashes = spans.hashes(data, starts, stops)
        for i, (a, b, c, d) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), first[:-1].tolist(), first[1:].tolist()), row):
            if b - a > 1:
                pairs[i, :PAIRS] += np.bincount(hashed[a:b - 1], minlength=PAIRS)
            words[i] += d - c
            again[i] += (hashes[c + 1:d] == hashes[c:d - 1]).sum() if d - c > 1 else 0
            seen[i].append(np.unique(hashes[c:d]))
    shares = kinds / np.maximum(sizes, 1)
    pairs[:, :PAIRS] = np.sqrt(pairs[:, :PAIRS] / np.maximum(sizes - 1, 1)[:, None])
    for i in np.flatnonzero(words > 1):
        distinct = seen[i][0] if len(seen[i]) == 1 else np.unique(np.concatenate(seen[i]))
        pairs[i, PAIRS:] = again[i] / (words[i] - 1), 1 - len(distinct) / words[i]
    lines = kinds[2] + 1
    meta[:, :5] = shares.T
    meta[:, 5:LAYOUT] = np.stack([np.log1p(sizes), np.log1p(lines), np.log1p(sizes / lines), np.log1p(sizes / (kinds[3] + 1))], 1)
    for i, source in enumerate(sources):
        meta[i, LAYOUT + sum((source or "").encode()) % SOURCES] = 1
    return pairs, meta


def _features(docs: DataFrame) -> DataFrame:
    """``doc_id, text, meta`` with both views as arrays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = C.Spans()
        for batch in batches:
            texts = C.as_text(batch.column(1))
            for a, b in C.slices(texts):
                rows = views_of(texts.slice(a, b - a), batch.column(2).slice(a, b - a).to_pylist(), spans)
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(v.ravel()), v.shape[1]).cast(pa.list_(pa.float32())) for v in rows]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), *lists], names=["doc_id", *VIEWS])

    return docs.select(F.col("doc_id").cast("long"), "text", F.col("source").cast("string")).mapInArrow(
        run, "doc_id long, text array<float>, meta array<float>")


def _products(x: np.ndarray) -> np.ndarray:
    """Sums over the rows: of the products of any two features, of each feature (last row and column), and their number (corner)."""
    x = np.concatenate([x, np.ones((len(x), 1), x.dtype)], 1)
    return (x.T @ x).astype(np.float64)


def _separate(bad: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and shift of the linear discriminant between two classes, each given by its sums of products."""
    means = [s[-1, :-1] / s[-1, -1] for s in (bad, good)]
    within = sum(s[:-1, :-1] / s[-1, -1] - np.outer(m, m) for s, m in zip((bad, good), means)) / 2
    scale = np.sqrt(np.maximum(np.diag(within), 1e-8))
    weights = np.linalg.solve(within / np.outer(scale, scale) + RIDGE * np.eye(len(scale)), (means[1] - means[0]) / scale) / scale
    return weights, -float(weights @ (means[0] + means[1])) / 2


def _calibrate(weights: np.ndarray, shift: float, x: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
    """The weights and shift scaled so that they give the log-odds of a good document, by logistic regression on the score."""
    raw = x @ weights + shift
    spread = max(float(raw.std()), 1e-9)
    z = np.stack([raw / spread, np.ones(len(raw))], 1)
    # Targets just short of 0 and 1 keep the slope finite where the classes don't overlap.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    line = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(z @ line, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + 1e-3 * np.eye(2), z.T @ (target - p) - 1e-3 * line)
        line += step / max(1.0, float(np.abs(step).max()))
    return weights * line[0] / spread, shift * line[0] / spread + line[1]


def _pseudo_labelled(docs: DataFrame, views: dict[str, tuple[np.ndarray, float]]) -> dict[str, list[np.ndarray]]:
    """For each view, the sums of products over all documents that the other view is sure are bad, and good.

    Every task adds up its own documents, so only sums are shuffled, about 1 MB a task.
    """
    sizes = [len(views[v][0]) + 1 for v in VIEWS]
    corners = [np.triu_indices(n) for n in sizes]
    least = np.log(SURE / (1 - SURE))

    def add_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans, sums = C.Spans(), [np.zeros((2, n, n)) for n in sizes]
        for batch in batches:
            texts = C.as_text(batch.column(0))
            for a, b in C.slices(texts):
                rows = views_of(texts.slice(a, b - a), batch.column(1).slice(a, b - a).to_pylist(), spans)
                odds = [x @ w + c for x, (w, c) in zip(rows, (views[v] for v in VIEWS))]
                for own, x, other in zip(sums, rows, odds[::-1]):
                    own[0] += _products(x[other <= -least])
                    own[1] += _products(x[other >= least])
        packed = np.concatenate([s[k][c] for s, c in zip(sums, corners) for k in (0, 1)])
        yield pa.RecordBatch.from_pydict({"sums": [packed.astype(np.float32).tobytes()]})

    def add_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for batch in batches:
            for sums in batch.column(0):
                total += np.frombuffer(sums.as_buffer(), np.float32)
        yield pa.RecordBatch.from_pydict({"sums": [total.astype(np.float32).tobytes()]})

    width = 2 * sum(len(c[0]) for c in corners)
    some = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = docs.select("text", F.col("source").cast("string")).mapInArrow(add_documents, "sums binary")
    found = parts.repartition(some).mapInArrow(add_sums, "sums binary").repartition(1).mapInArrow(add_sums, "sums binary").collect()
    packed = sum((np.frombuffer(r.sums, np.float32) for r in found), np.zeros(width))
    out, at = {}, 0
    for view, n, corner in zip(VIEWS, sizes, corners):
        out[view] = []
        for _ in range(2):
            full = np.zeros((n, n))
            full[corner] = packed[at:at + len(corner[0])]
            out[view].append(full + np.triu(full, 1).T)
            at += len(corner[0])
    return out


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from ``doc_id, text, source`` and the labels ``doc_id, quality`` (1 good, 0 bad; null is no label).

    At most about ``sample`` labelled documents are used with their labels, chosen by a hash of the
    id. All others count as unlabelled, and each round reads every one of them. A document with
    several labels takes the lowest.
    """
    known = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("known"))
    known = stored(known.join(docs.select("doc_id"), "doc_id", "left_semi"), "labelled_ids")
    share = min(1.0, sample / max(1, known.count()))
    chosen = F.broadcast(stored(known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))), "training_ids"))
    aside = (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0).alias("aside")  # a fifth calibrates the classifiers
    rows = _features(docs.join(chosen, "doc_id", "left_semi")).join(chosen, "doc_id").select("known", aside, *VIEWS).toArrow()
    good, held = rows["known"].to_numpy() == 1, rows["aside"].to_numpy()
    if not len(good) or good.all() or not good.any():
        return Model(None, 0.0 if len(good) and not good.any() else 1.0)
    if any(good[part].all() or not good[part].any() for part in (held, ~held)):
        held = np.zeros(len(good), bool)  # too few labels to set some aside
    tests = held if held.any() else ~held
    x = {v: rows[v].combine_chunks().flatten().to_numpy().reshape(len(good), -1) for v in VIEWS}
    labelled = {v: [_products(x[v][~held & (good == k)]) for k in (False, True)] for v in VIEWS}
    learnt = lambda sums: {v: _calibrate(*_separate(*sums[v]), x[v][tests], good[tests]) for v in VIEWS}
    views = learnt(labelled)
    others = docs.filter("text != ''").join(chosen, "doc_id", "left_anti")
    for _ in range(ROUNDS - 1):
        given = _pseudo_labelled(others, views)
        views = learnt({v: [a + b for a, b in zip(labelled[v], given[v])] for v in VIEWS})
    return Model(views, float(good.mean()))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``quality``, the probability that a document is good; null or empty texts get 0."""
    docs = docs.drop("quality")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text_at, source_at = docs.columns.index("text"), docs.columns.index("source")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, spans = shared.value, C.Spans()
        for batch in batches:
            texts = C.as_text(batch.column(text_at))
            sources = batch.column(source_at).cast(pa.string())
            found = [np.zeros(0)]
            for a, b in C.slices(texts):
                part = texts.slice(a, b - a)
                if model.views is None:
                    good = np.full(b - a, model.prior)
                else:
                    rows = views_of(part, sources.slice(a, b - a).to_pylist(), spans)
                    odds = sum(x @ w + c for x, (w, c) in zip(rows, (model.views[v] for v in VIEWS)))
                    # Both views hold the prior; it counts once.
                    odds -= (len(VIEWS) - 1) * np.log(model.prior / (1 - model.prior))
                    good = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
                found.append(np.where(np.diff(C.utf8(part)[1]) > 0, good, 0.0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found))], names=[*batch.schema.names, "quality"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, quality double")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier does not reject."""
    return score(docs, fit(docs, labels)).filter(F.col("quality") >= REJECT).select(*docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, quality, kept`` for each row of the table ``documents`` in folder ``root``, learnt from its ``labels``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score(docs.select("doc_id", "text", "source"), model).select("doc_id", "quality", (F.col("quality") >= REJECT).alias("kept"))
