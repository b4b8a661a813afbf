"""Near-duplicate embeddings through small-world graphs, one per shard.

Equal vectors of a label fall into one class first. A label's classes are dealt
into shards of bounded size and each shard gets a graph. Every shard is searched
with the classes of every shard of its label. A search whose beam holds only
links is repeated with a wider beam, and an audit against all vectors of the
shard widens every beam until it finds no missing link. If links are still missing
when the beam is as wide as the shard, all its vectors are compared. Pairs are
confirmed by their cosine in double precision, and the links are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.groups import spanning_edges
from ledgerwatch.llm.hnsw import NONE, Graph
from ledgerwatch.llm.storage import stored
from ledgerwatch.operators.components import component_labels

SIMILAR = 0.93
SHARD = 8192   # vectors of a graph
BEAM = 48      # first beam width
AUDITED = 512  # searches of a shard that are held against all its vectors
BLOCK = 1024   # searches that are compared with a whole shard together
SLACK = 1e-4   # single-precision similarities this far below the threshold are checked in double precision

SHARDS = "space string, shard int, dim int, ids binary, counts binary, vectors binary, nodes int, layers array<binary>"


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One graph per row of packed vectors."""
    for batch in batches:
        for row in batch.to_pylist():
            vectors = np.array(row["vectors"], np.float64)
            graph, order = Graph.build(_unit(vectors))
            yield pa.RecordBatch.from_pylist([{
                "space": row["space"], "shard": row["shard"], "dim": vectors.shape[1],
                "ids": np.array(row["ids"], np.int64)[order].tobytes(),
                "counts": np.array(row["counts"], np.int64)[order].tobytes(),
                "vectors": vectors[order].tobytes(), "nodes": len(order),
                "layers": [layer.tobytes() for layer in graph.layers]}], schema=pa.schema([
                    ("space", pa.string()), ("shard", pa.int32()), ("dim", pa.int32()), ("ids", pa.binary()),
                    ("counts", pa.binary()), ("vectors", pa.binary()), ("nodes", pa.int32()),
                    ("layers", pa.list_(pa.binary()))]))


class Shard:
    """A shard read back from its row."""

    def __init__(self, row: dict):
        self.ids, self.counts = (np.frombuffer(row[k], np.int64) for k in ("ids", "counts"))
        self.vectors = np.frombuffer(row["vectors"], np.float64).reshape(row["nodes"], row["dim"])
        self.norms = np.linalg.norm(self.vectors, axis=1)
        layers = [np.frombuffer(x, np.int32) for x in row["layers"]]
        widths = [32] + [16] * (len(layers) - 1)
        self.graph = Graph(_unit(self.vectors), [x.reshape(-1, w) for x, w in zip(layers, widths)])


def found_links(graph: Graph, queries: np.ndarray, similar: float) -> np.ndarray:
    """Which vectors of the graph (columns) the search finds for each query (rows)."""
    n, beam, least = len(graph.vectors), BEAM, similar - SLACK
    found = np.zeros((len(queries), n), bool)
    while True:
        rows, width = np.arange(len(queries)), beam
        while len(rows):
            ids, sims = graph.search(queries[rows], width)
            at, column = np.nonzero((sims >= least) & (ids != NONE))
            found[rows[at], ids[at, column]] = True
            full = (sims >= least).all(1)
            rows, width = (rows[full], width * 4) if width < n else (rows[:0], width)
        # Half of the audit goes to queries with links, where there is something to miss.
        linked = np.flatnonzero(found.any(1))
        audit = np.unique(np.concatenate([np.arange(0, len(queries), 1 + 2 * len(queries) // AUDITED),
                                          linked[::1 + 2 * len(linked) // AUDITED]]))
        if not ((queries[audit] @ graph.vectors.T >= least) & ~found[audit]).any():
            return found
        if beam >= n:  # vectors that no neighbour list holds stay out of reach of any beam
            for k in range(0, len(queries), BLOCK):
                found[k:k + BLOCK] |= queries[k:k + BLOCK] @ graph.vectors.T >= least
            return found
        beam *= 2


def _confirm(found: np.ndarray, a: Shard, b: Shard, similar: float) -> np.ndarray:
    """The found pairs whose cosine in double precision reaches the threshold."""
    i, j = np.nonzero(found)
    for k in range(0, len(i), 1 << 15):
        x, y = i[k:k + (1 << 15)], j[k:k + (1 << 15)]
        cosine = np.einsum("ij,ij->i", a.vectors[x], b.vectors[y]) / (a.norms[x] * b.norms[y])
        found[x, y] = cosine >= similar
    return found


def _links(similar: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                a = Shard(row["a"])
                if row["a"]["shard"] == row["b"]["shard"]:
                    b, found = a, found_links(a.graph, a.graph.vectors, similar)
                    found |= found.T
                    np.fill_diagonal(found, False)
                else:
                    b = Shard(row["b"])
                    found = found_links(b.graph, a.graph.vectors, similar)
                    found |= found_links(a.graph, b.graph.vectors, similar).T
                found = _confirm(found, a, b, similar)
                counts, own = found @ b.counts, np.arange(len(a.ids))
                linked = np.flatnonzero(counts)
                ids, links = a.ids[linked], counts[linked]
                if a is b:
                    near = lambda i, others: found[linked[i], linked[others]]
                else:
                    back = a.counts @ found
                    other = np.flatnonzero(back)
                    ids, links = np.concatenate([ids, b.ids[other]]), np.concatenate([links, back[other]])
                    m = len(linked)
                    sub = found[np.ix_(linked, other)]

                    def near(i, others):
                        across = (others >= m) if i < m else (others < m)
                        hit = np.zeros(len(others), bool)
                        hit[across] = sub[i, others[across] - m] if i < m else sub[others[across], i - m]
                        return hit
                to = ids.copy()
                src, dst = [ids], [to]
                for at, hits in spanning_edges(near, len(ids)) if len(ids) else []:
                    src.append(np.full(len(hits), ids[at]))
                    dst.append(ids[hits])
                n = np.concatenate([links, np.zeros(sum(map(len, src)) - len(links), np.int64)])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(src)), pa.array(np.concatenate(dst)),
                                                  pa.array(n)], names=["src", "dst", "links"])

    return run


def embedding_duplicates(vectors: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vec_id, embedding, label``.

    Vectors link when their labels are equal and their cosine is at least
    ``similar``. ``n_links`` counts the other rows linked directly and
    ``component_id`` is the smallest id reachable. A row whose label is null, or
    whose vector is null, empty, all zero or holds a null or non-finite value, has
    no links and is its own component; vectors of different lengths never link. A
    row with a null id is counted as a link of others but has itself a null component.
    Rows that repeat an id are linked each by its own vector and label.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False))
    space = F.concat_ws(":", F.size("v").cast("string"), "label").alias("space")
    classes = stored(rows.filter(usable).groupBy(space, "v")
                     .agg(F.min("id").alias("low"), F.count("*").alias("copies"))
                     .withColumn("rep", F.monotonically_increasing_id()), "vector_classes")
    sizes = classes.groupBy("space").agg(F.ceil(F.count("*") / F.lit(SHARD)).cast("int").alias("shards"))
    packed = (classes.join(sizes, "space").withColumn("shard", F.pmod(F.xxhash64("v"), "shards").cast("int"))
              .groupBy("space", "shard").agg(F.collect_list(F.struct("rep", "copies", "v")).alias("x"))
              .select("space", "shard", F.col("x.rep").alias("ids"), F.col("x.copies").alias("counts"),
                      F.col("x.v").alias("vectors")))
    shards = stored(packed.mapInArrow(_build, SHARDS), "graphs")
    a = shards.select("space", F.struct(*[c for c in shards.columns if c != "space"]).alias("a"))
    pairs = a.join(a.withColumnRenamed("a", "b"), "space").filter("a.shard <= b.shard")
    links = stored(pairs.repartition("space", "a.shard", "b.shard").select("a", "b")
                   .mapInArrow(_links(similar), "src long, dst long, links long"), "vector_links")
    labels = component_labels(links.filter("src != dst"))
    counts = links.groupBy(F.col("src").alias("rep")).agg(F.sum("links").alias("links"))
    members = classes.join(labels.withColumnRenamed("vertex", "rep"), "rep", "left").withColumn("group", F.coalesce("label", "rep"))
    lowest = members.groupBy("group").agg(F.min("low").alias("component"))
    found = (members.join(counts, "rep", "left").join(lowest, "group")
             .select("space", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component"))
    keyed = rows.select("id", F.when(usable, space).alias("space"), "v")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (keyed.join(found, ["space", "v"], "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def table_embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the table ``embeddings`` in folder ``root``."""
    return embedding_duplicates(spark.read.parquet(f"{root}/embeddings.parquet"))
