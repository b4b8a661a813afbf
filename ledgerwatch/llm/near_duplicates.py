"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct five-word shingles. Equal sets fall into
one class first. Each class then walks down several independent trees: a node
branches its documents by the minwise token at the tree's chosen coordinates, so
two sets with Jaccard similarity J stay together with probability J for each
choice. Small nodes are compared exhaustively on signatures, larger ones branch
again. The candidates that come out connected are finally compared on their full
shingle sets, and only confirmed links count.

With eight trees a pair at the threshold of 0.75 is missed by all trees with
probability 0.25 ** 8, or 0.000015.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import columnar as C
from ledgerwatch.llm.groups import link_groups
from ledgerwatch.llm.storage import stored
from ledgerwatch.operators.components import component_labels

SHINGLE = 5          # words in a shingle
SIMILAR = (75, 100)  # links have intersection / union of at least this fraction
TREES = 8
COORDINATES = 64     # minwise values in a signature, 16 bits each
BRANCHING = 24       # coordinates whose values are also kept whole, for branching
LIKELY = 0.5         # share of equal coordinates that makes a candidate: 4.6 deviations below 0.75
LEAF = 4096          # documents of a node that are compared exhaustively
BRANCHES = 4         # coordinates that a larger node branches on
DEPTH = 2            # levels of branching; nodes still larger are compared in blocks
SET_BLOCK = 1 << 22  # shingles of the full sets that are compared in one task


def _factors(n: int, seed: int) -> np.ndarray:
    """Odd 64-bit multipliers."""
    rng = random.Random(seed)
    return np.array([rng.getrandbits(64) | 1 for _ in range(n)], np.uint64)


def shingle_sets(texts: pa.Array, spans: C.Spans) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, in a row, and the offset of each text's set."""
    data, offsets = C.utf8(texts)
    data = C.lowered(data)
    starts, stops, first = C.words(data, offsets)
    hashes = np.concatenate([spans.hashes(data, starts, stops), np.zeros(SHINGLE, np.uint64)])
    factors = _factors(SHINGLE, 5)
    n = len(starts)
    rolled = sum(hashes[k:n + k] * factors[k] for k in range(SHINGLE)) if n else np.zeros(0, np.uint64)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SHINGLE:
            sets.append(np.unique(C.mix(rolled[a:b - SHINGLE + 1])))
        elif b > a:  # the whole short sequence is one shingle, unlike any of five words
            sets.append(C.mix((hashes[a:b] * factors[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    sizes = np.array([len(s) for s in sets], np.int64)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), np.concatenate([[0], np.cumsum(sizes)])


def describe(docs: DataFrame) -> DataFrame:
    """``id, text_hash, n_shingles, set_a, set_b, tokens, signature`` of each row of ``id, text``.

    ``text_hash`` tells apart rows that repeat an id; ``set_a`` and ``set_b`` identify the
    set; ``tokens`` and ``signature`` hold minwise values of four and two bytes and are
    null for an empty set.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans, factors = C.Spans(), _factors(COORDINATES, 6)
        for batch in batches:
            texts = C.as_text(batch.column(1))
            for a, b in C.slices(texts):
                tokens, offsets = shingle_sets(texts.slice(a, b - a), spans)
                sizes = np.diff(offsets)
                full = np.flatnonzero(sizes)
                at = offsets[:-1][full]
                marks = np.zeros((2, b - a), np.uint64)
                low = np.zeros((b - a, COORDINATES), np.uint32)
                if len(full):
                    for k, seed in enumerate((11, 13)):
                        marks[k, full] = np.add.reduceat(C.mix(tokens + np.uint64(seed)), at)
                    for k, factor in enumerate(factors):
                        low[full, k] = np.minimum.reduceat((tokens * factor) >> np.uint64(32), at)
                packed = [pa.array([row.tobytes() if n else None for row, n in zip(rows, sizes)], pa.binary())
                          for rows in (low[:, :BRANCHING], low.astype(np.uint16))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), batch.column(2).slice(a, b - a), pa.array(sizes), pa.array(marks[0].view(np.int64)),
                     pa.array(marks[1].view(np.int64)), *packed],
                    names=["id", "text_hash", "n_shingles", "set_a", "set_b", "tokens", "signature"])

    return docs.select("id", "text", F.xxhash64("text")).mapInArrow(
        run, "id long, text_hash long, n_shingles long, set_a long, set_b long, tokens binary, signature binary")


def _signatures_alike(bodies: pa.Array):
    n = len(bodies)
    rows = np.frombuffer(b"".join(bodies.to_pylist()), np.uint16).reshape(n, COORDINATES)
    return lambda i, others: (rows[others] == rows[i]).sum(1) >= LIKELY * COORDINATES


def _sets_alike(bodies: pa.Array):
    texts, spans, parts = C.as_text(bodies), C.Spans(), []
    for a, b in C.slices(texts):
        tokens, offsets = shingle_sets(texts.slice(a, b - a), spans)
        parts += [tokens[i:j] for i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    sizes = np.array([len(p) for p in parts], np.int64)
    starts = np.cumsum(sizes) - sizes
    # Numbered shingles make an intersection a lookup in a table of flags.
    _, numbered = np.unique(np.concatenate(parts), return_inverse=True)
    numbered = numbered.astype(np.int32)
    own = np.zeros(len(numbered), bool)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        # Sets of too different sizes can't reach the threshold.
        fits = SIMILAR[1] * np.minimum(sizes[others], sizes[i]) >= SIMILAR[0] * np.maximum(sizes[others], sizes[i])
        hit, some = np.zeros(len(others), bool), others[fits]
        if len(some):
            mine = numbered[starts[i]:starts[i] + sizes[i]]
            own[mine] = True
            if 8 * sizes[some].sum() > len(numbered):
                common = np.add.reduceat(own[numbered], starts, dtype=np.int64)[some]
            else:
                common = np.add.reduceat(own[numbered[C.ranges(starts[some], sizes[some])]],
                                         np.cumsum(sizes[some]) - sizes[some], dtype=np.int64)
            own[mine] = False
            hit[fits] = SIMILAR[1] * common >= SIMILAR[0] * (sizes[some] + sizes[i] - common)
        return hit

    return near


def candidate_edges(sets: DataFrame) -> DataFrame:
    """Edges that connect the documents ``id, tokens, signature`` which some tree finds alike."""
    rng = random.Random(7)

    def branch(coordinates: list[int], *path: str):
        part = [F.xxhash64(*path, F.lit(c), F.substring("tokens", 4 * c + 1, 4)) for c in coordinates]
        return F.explode(F.array(*part)).alias("grp")

    rows = sets.select("id", branch(rng.sample(range(BRANCHING), TREES)))
    leaves = None
    for depth in range(DEPTH + 1):
        sizes = rows.groupBy("grp").agg(F.count("*").alias("n")).filter("n > 1")
        rows = stored(rows.join(sizes, "grp"), "tree_nodes")
        small = rows if depth == DEPTH else rows.filter(F.col("n") <= LEAF)
        leaves = small if leaves is None else leaves.unionByName(small)
        large = rows.filter(F.col("n") > LEAF).select("grp", "id")
        if depth == DEPTH or large.isEmpty():
            break
        rows = large.join(sets, "id").select("id", branch(rng.sample(range(BRANCHING), BRANCHES), "grp"))
    nodes = leaves.select("grp", "id", F.lit(1).cast("long").alias("size"))
    return link_groups(nodes, sets.select("id", F.col("signature").alias("body")), _signatures_alike, LEAF)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Words are runs without ASCII white space, A-Z lower-cased. A text of one to
    four words is one shingle; a null text or one without words has an empty set
    and links with nothing. ``component_id`` is the smallest id reachable over
    links, and the document with that id is kept. Rows that repeat an id count as
    one document for linking and are all returned. A row with a null id links with
    nothing, has a null component and is kept. No rows give no rows.
    """
    return _judged(docs, id_col, text_col).drop("text_hash")


def _judged(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The columns of ``near_duplicates``, and the ``text_hash`` of each row."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = stored(describe(texts), "shingle_sets")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = stored(sets.filter("n_shingles > 0 and id is not null").groupBy(*same_set)
                     .agg(F.min("id").alias("id"), F.min_by("tokens", "id").alias("tokens"), F.min_by("signature", "id").alias("signature")), "set_classes")
    likely = component_labels(stored(candidate_edges(classes), "likely_links")).withColumnRenamed("vertex", "id")
    groups = stored(likely.join(classes, "id").select(F.col("label").alias("grp"), "id", F.col("n_shingles").alias("size")), "likely_groups")
    bodies = texts.select("id", F.col("text").alias("body"))
    found = component_labels(stored(link_groups(groups, bodies, _sets_alike, SET_BLOCK), "links"))
    labelled = (classes.join(found.select(F.col("vertex").alias("id"), "label"), "id", "left")
                .select(*same_set, F.coalesce("label", "id").alias("label")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("label", "id"))
    return (sets.drop("tokens", "signature").join(labelled, same_set, "left")
            .select(F.col("id").alias("doc_id"), "text_hash", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that a near copy with a smaller id stands for.

    Rows that repeat both id and text stay once. Of rows that repeat an id with different
    texts, only those go whose own text is the copy.
    """
    gone = _judged(docs, id_col, text_col).filter("not kept").select("doc_id", "text_hash").distinct()
    copy = (docs[id_col] == gone.doc_id) & (F.xxhash64(docs[text_col]) == gone.text_hash)
    return docs.join(gone, copy, "left_anti").dropDuplicates([id_col, text_col])


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the table ``documents`` in folder ``root``."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
