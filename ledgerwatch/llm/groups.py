"""Links inside groups of rows, for groups of any size.

A group's rows are compared in one task while their sizes sum up to ``limit`` at most. Comparisons
between rows that are already connected are skipped, so a group of thousands of
near copies costs about one comparison a row. A larger group is cut into blocks
that all hold a common pivot row; the rows that the blocks leave unconnected to
the group's largest component are then compared with every block, in blocks of
their own. So every pair that could still join two components is compared,
while no task ever holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import stored
from ledgerwatch.operators.components import component_labels

# Given the bodies of a group's rows, returns near(i, others) -> which others link with row i.
Compare = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]
EDGES = "src long, dst long"


def spanning_edges(near: Callable[[int, np.ndarray], np.ndarray], n: int) -> list[tuple[int, np.ndarray]]:
    """A spanning forest of the links between rows 0..n-1, by breadth-first search over the rows left."""
    found, queue, left = [], [0], np.arange(1, n)
    while len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
            continue
        at = queue.pop()
        hit = near(at, left)
        if hit.any():
            found.append((at, left[hit]))
            queue.extend(left[hit].tolist())
            left = left[~hit]
    return found


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no group is cut between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = [batch.slice(last)]
        elif held and held[-1].column(0)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = [batch]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _link_sorted(members: DataFrame, bodies: DataFrame, compare: Compare) -> DataFrame:
    """Spanning edges of each ``key`` of ``key, id``, whose bodies are compared."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            keys, ids = table.column(0).to_numpy(), table.column(1).to_numpy()
            bodies = table.column(2).combine_chunks()
            cuts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1, append=keys[-1] + 1))
            src, dst = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if b - a > 1:
                    for at, hits in spanning_edges(compare(bodies.slice(a, b - a)), b - a):
                        src.append(np.full(len(hits), ids[a + at]))
                        dst.append(ids[a + hits])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(src)), pa.array(np.concatenate(dst))],
                                             names=["src", "dst"])

    rows = members.select("key", "id").join(bodies.select("id", "body"), "id").select("key", "id", "body")
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(link, EDGES)


def link_groups(members: DataFrame, bodies: DataFrame, compare: Compare, limit: int) -> DataFrame:
    """Edges ``src, dst`` that connect, within each ``grp``, exactly the ids that links connect.

    ``members`` has ``grp``, ``id`` and ``size``, all long, and ``bodies`` the rows ``id, body``;
    an id with several bodies links by any of them. ``members`` is read several times, ``bodies`` once, or twice if a group is over
    the limit. Groups of one row give no edge. An id may stand in several groups.
    """
    sizes = stored(members.groupBy("grp").agg(F.sum("size").alias("all"), F.count("*").alias("n")).filter(F.col("all") > limit), "large_groups")
    if sizes.isEmpty():
        return _link_sorted(members.withColumn("key", F.col("grp")), bodies, compare)

    blocks = F.least(F.ceil(F.col("all") / F.lit(limit)), F.col("n")).cast("int")
    rows = members.join(sizes.select("grp", blocks.alias("blocks")), "grp", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    pivots = (rows.filter("blocks > 1").groupBy("grp", "blocks").agg(F.min_by("id", F.xxhash64("id")).alias("id"))
              .select("grp", "id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")))
    cut = rows.select("grp", "id", "block").unionByName(pivots).distinct().withColumn("key", F.xxhash64("grp", "block"))
    edges = stored(_link_sorted(cut, bodies, compare), "block_edges")

    # In each large group, the rows outside its largest component may still link with rows of other blocks.
    labels = component_labels(edges)
    inner = (rows.filter("blocks > 1").join(labels.withColumnRenamed("vertex", "id"), "id", "left")
             .select("grp", "id", "size", "block", "blocks", F.coalesce("label", "id").alias("label")))
    most = (inner.groupBy("grp", "label").agg(F.sum("size").alias("part")).groupBy("grp")
            .agg(F.max_by("label", F.struct("part", "label")).alias("most"), (F.sum("part") - F.max("part")).alias("rest")))
    inner = stored(inner.join(most.select("grp", "most", F.ceil(F.col("rest") / F.lit(limit)).cast("int").alias("parts")).filter("parts > 0"), "grp"),
                   "large_members")
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts")).cast("int")
    outside = inner.filter("label != most").select(
        "grp", "id", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    inside = inner.select("grp", "id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "block")
    again = outside.unionByName(inside).distinct().withColumn("key", F.xxhash64("grp", "block", "part"))
    return edges.unionByName(_link_sorted(again, bodies, compare))
