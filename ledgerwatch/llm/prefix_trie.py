"""Shared beginnings of conversations as a trie, with totals over every subtree.

A node stands for the first d turns of the conversations that start alike. Totals are
rolled up by centroid decomposition: a piece of the tree is split at its centroid, the
node with more than half of the piece below it and no child of which has that. What lies
below the centroid is added up once and added to all nodes from there to the piece's
top; the parts then go on alone. Every split at least halves a piece, so a trie as deep
as its longest conversation takes a logarithmic number of steps. Large pieces are split
by Spark, all at once; pieces that fit into a task are finished there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.groups import whole_groups
from ledgerwatch.llm.ordered import in_order, joined_sha256, positioned
from ledgerwatch.llm.storage import stored

PIECE = 200_000  # nodes of a piece that one task finishes
BLOCK = 512      # conversation ids that are joined before they are hashed


def finish_pieces(parent: np.ndarray, below: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each node, the sums of ``values`` (one row per total) over its subtree within its piece.

    ``parent`` is an index, or -1 at a piece's top. ``below`` is larger at a parent than
    all its children together.
    """
    n = len(parent)
    below, sums, own = below.copy(), np.zeros_like(values), np.arange(len(parent))
    up = np.where(parent < 0, own, parent)  # tops point to themselves
    top = _tops(up)
    while len(path := np.flatnonzero(2 * below > below[top])):
        # The nodes with more than half of a piece below them are a path from its top; the lowest one is the centroid.
        path = path[np.lexsort((below[path], top[path]))]
        lowest = path[np.append(True, top[path[1:]] != top[path[:-1]])]
        centre = np.full(n, -1)
        centre[top[lowest]] = lowest
        at = centre[top]
        up[(up == at) & (own != at)] = own[(up == at) & (own != at)]  # the centroid's children become tops
        moved = _tops(up)
        under = np.flatnonzero((own == at) | (moved != top))
        for row, value in zip(sums, values):
            total = np.zeros(n, np.int64)
            np.add.at(total, at[under], value[under])
            row[path] += total[at[path]]
        below[path] -= below[at[path]]  # 0 at the centroid, which is done
        up[lowest] = lowest
        top = moved
        top[lowest] = lowest
    return sums


def _tops(up: np.ndarray) -> np.ndarray:
    """The top above each node, by pointer doubling."""
    while not np.array_equal(up, higher := up[up]):
        up = higher
    return up.copy()


def _split(rows: DataFrame, steps: DataFrame, values: list[str]) -> DataFrame:
    """Split each piece of ``rows`` at its centroid, which is marked by ``below`` = 0."""
    rows = rows.join(rows.groupBy("piece").agg(F.max("below").alias("whole")), "piece")
    path = 2 * F.col("below") > F.col("whole")
    lowest = rows.filter(path).groupBy("piece").agg(F.max_by(F.struct("node", "depth", "below"), "depth").alias("centre"))
    rows = rows.join(lowest, "piece")
    # The turn that a node's conversation takes after the centroid's depth tells whether, and in which child, the node lies below.
    after = steps.select(F.col("conv_id").alias("_conv"), F.col("depth").alias("_depth"), F.col("node").alias("child"), F.col("parent").alias("_from"))
    deeper = F.when(F.col("depth") > F.col("centre.depth"), F.col("centre.depth") + 1)
    rows = (rows.withColumn("_next", deeper).join(after, (F.col("conv_id") == F.col("_conv")) & (F.col("_next") == F.col("_depth")), "left")
            .withColumn("child", F.when(F.col("_from") == F.col("centre.node"), F.col("child"))))
    rows = stored(rows.drop("_conv", "_depth", "_next", "_from"), "trie_sides")
    under = (F.col("node") == F.col("centre.node")) | F.col("child").isNotNull()
    totals = rows.filter(under).groupBy("piece").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    rows = rows.join(totals, "piece")
    return rows.select(
        F.coalesce("child", "piece").alias("piece"), "node", "parent", "conv_id", "depth",
        F.when(F.col("node") == F.col("centre.node"), 0).when(path, F.col("below") - F.col("centre.below")).otherwise(F.col("below")).alias("below"),
        *values, *[F.when(path, F.col(f"sum_{v}") + F.col(f"_{v}")).otherwise(F.col(f"sum_{v}")).alias(f"sum_{v}") for v in values])


def rollup(nodes: DataFrame, steps: DataFrame, values: list[str], piece: int = PIECE) -> DataFrame:
    """``node`` and ``sum_…`` for each of ``values`` over the node's subtree.

    ``nodes`` is one tree: ``node, parent, conv_id, depth, below`` and the values, all long.
    ``below`` is a size that a parent has in excess of its children's sum. ``steps`` says which
    node (and parent) each conversation passes at each depth; it is read only if the tree
    has more than ``piece`` nodes.
    """
    rows = nodes.select(F.lit(-1).cast("long").alias("piece"), "node", "parent", "conv_id", "depth", "below", *values,
                        *[F.lit(0).cast("long").alias(f"sum_{v}") for v in values])
    out = ["node", *[f"sum_{v}" for v in values]]
    small = rows
    if nodes.count() > piece:
        large, small = stored(rows, "trie_pieces"), rows.limit(0)
        while not large.isEmpty():
            split = stored(_split(large, steps, values), "trie_pieces")
            sizes = split.filter("below > 0").groupBy("piece").agg(F.count("*").alias("n"))
            split = split.join(sizes, "piece", "left")
            more = (F.col("below") > 0) & (F.col("n") > piece)
            small = small.unionByName(split.filter(~more).drop("n"))
            large = stored(split.filter(more).drop("n"), "trie_pieces")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            group, node, below = (table.column(c).to_numpy() for c in ("piece", "node", "below"))
            above = table.column("parent").fill_null(-1).to_numpy()
            order = np.argsort(node)
            at = np.minimum(np.searchsorted(node[order], above), len(node) - 1)
            parent = order[at]
            inside = (node[parent] == above) & (group[parent] == group) & (below[parent] > 0) & (below > 0)
            sums = finish_pieces(np.where(inside, parent, -1), below, np.stack([table.column(v).to_numpy() for v in values]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(node), *[pa.array(table.column(f"sum_{v}").to_numpy() + s) for v, s in zip(values, sums)]], names=out)

    return (small.select("piece", "node", "parent", "below", *values, *out[1:]).repartition("piece").sortWithinPartitions("piece")
            .mapInArrow(finish, ", ".join(f"{c} long" for c in out)))


def passed_prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, a, b, before_a, before_b, bytes`` for each turn of ``conv_id, turn, role, text``.

    ``a`` and ``b`` identify the conversation's turns up to this one: 128 bits, combined from
    hashes of each turn with its position. ``before_a`` and ``before_b`` do so without it.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).dropna(subset=["conv_id"])
    narrow = in_order(rows, "conv_id", "turn", "role", "text").select(
        "conv_id", "at", F.octet_length("text").cast("long").alias("bytes"),
        F.xxhash64("role", "text").alias("x"), F.xxhash64(F.lit("other"), "text", "role").alias("y"))
    rows = positioned(stored(narrow, "trie_turns"), "conv_id").withColumnRenamed("position", "depth")
    rows = rows.withColumns({"x": F.xxhash64("depth", "x", "y"), "y": F.xxhash64("y", "depth", "x")})
    whole = rows.groupBy("conv_id", "part").agg(F.bit_xor("x").alias("px"), F.bit_xor("y").alias("py"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = whole.select("conv_id", "part", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in ("px", "py")])
    inside = Window.partitionBy("conv_id", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.join(whole, ["conv_id", "part"])
    a, b = (F.bit_xor(c).over(inside).bitwiseXOR(F.col(p)) for c, p in (("x", "px"), ("y", "py")))
    return (rows.withColumns({"a": a, "b": b})
            .select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("before_a"),
                    F.col("b").bitwiseXOR(F.col("y")).alias("before_b"), "bytes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, piece: int = PIECE) -> DataFrame:
    """One row for each distinct beginning of the conversations ``conv_id, turn, role, text``.

    Turns are ordered by ``turn``, then role and text, nulls first; a null role or text is
    empty. ``conversations`` may name further ``conv_id`` that have no turns. A node is named
    by its smallest conversation ``conv_id`` and its ``depth``; the root has depth 0.
    ``n_convs``: conversations that start so; ``n_children``; ``n_leaves``: nodes without
    children in the subtree; ``saved_tokens``: bytes of text that the subtree's nodes
    share, each counted once less than it is used; ``ends_sha256``: SHA-256 of the ids, in
    order and joined by commas, of conversations that end here. Rows without ``conv_id``
    belong to no conversation. Without conversations there are no nodes.
    """
    steps = stored(passed_prefixes(turns), "trie_steps")
    lengths = steps.groupBy("conv_id").agg(F.max("depth").alias("length"), F.max_by(F.struct("a", "b"), "depth").alias("last"))
    every = lengths if conversations is None else lengths.join(
        conversations.select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct(), "conv_id", "full")
    every = stored(every.select("conv_id", F.coalesce("length", F.lit(0)).alias("length"), F.coalesce("last.a", F.lit(0)).alias("a"),
                                F.coalesce("last.b", F.lit(0)).alias("b")), "trie_ends")
    same = ["depth", "a", "b"]
    inner = (steps.join(lengths.select("conv_id", "length"), "conv_id").groupBy(*same)
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
                  F.sum(F.col("length") - F.col("depth") + 1).alias("below"), F.min("before_a").alias("before_a"), F.min("before_b").alias("before_b")))
    zero = F.lit(0).cast("long")
    root = (every.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), (F.sum("length") + 1).alias("below")).filter("n_convs > 0")
            .select(*[zero.alias(c) for c in same], "conv_id", "n_convs", zero.alias("bytes"), "below",
                    *[F.lit(None).cast("long").alias(c) for c in ("before_a", "before_b")]))
    nodes = stored(inner.unionByName(root).withColumn("node", F.monotonically_increasing_id()), "trie_nodes")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"),
                         F.col("a").alias("before_a"), F.col("b").alias("before_b"))
    nodes = stored(nodes.join(above, ["depth", "before_a", "before_b"], "left"), "trie_edges")
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", zero))
    nodes = nodes.withColumns({"leaf": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("bytes")})
    passes = steps.join(nodes.select(*same, "node", "parent"), same).select("conv_id", "depth", "node", "parent")
    totals = rollup(nodes, passes, ["leaf", "saved"], piece)

    ending = every.select("conv_id", F.col("length").alias("depth"), "a", "b").join(nodes.select(*same, "node"), same)
    ending = positioned(stored(in_order(ending.select("node", "conv_id"), "node", "conv_id"), "trie_members"), "node")
    blocks = (ending.groupBy(F.col("node").alias("key"), F.floor((F.col("position") - 1) / BLOCK).alias("at"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("piece")))
    ends = joined_sha256(blocks, ",").withColumnRenamed("key", "node")
    return (nodes.join(totals, "node").join(ends, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("sum_leaf").alias("n_leaves"),
                    F.col("sum_saved").alias("saved_tokens"), F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
