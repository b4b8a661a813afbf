"""Connected components of an edge DataFrame by iterated min-label joins.

Every vertex starts with its own id as label; each round a vertex takes the
smallest label among itself and its neighbours, then the label of that label
(pointer jumping), so label chains halve and the rounds grow with the log of
the diameter. Rounds go on until no label changes. Lineage is cut with
``checkpoint()`` into the shared checkpoint folder in every round, so a long run
survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.session import checkpoint_root


def component_labels(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row ``vertex, label`` per vertex of ``edges``; the label is the smallest
    vertex reachable. Repeated edges, loops and either direction are accepted;
    edges with a null end are ignored. No edges give no rows."""
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(F.col(src).alias("v"), F.col(dst).alias("u")).dropna()
    both = pairs.unionByName(pairs.select(F.col("u").alias("v"), F.col("v").alias("u"))).distinct().checkpoint()
    # The first round needs no join: the smallest neighbour is known from the edges.
    labels = both.groupBy("v").agg(F.min("u").alias("low")).select("v", F.least("v", "low").alias("label"))
    while True:
        near = (both.join(labels.select(F.col("v").alias("u"), F.col("label").alias("ul")), "u")
                .groupBy("v").agg(F.min("ul").alias("low")))
        step = labels.join(near, "v").select("v", F.col("label").alias("old"), F.least("label", "low").alias("l1"))
        # A label is a vertex of the same component, so its own label is a valid, smaller one.
        hop = step.select(F.col("v").alias("l1"), F.col("l1").alias("l2"))
        new = (step.join(hop, "l1").select("v", F.least("l1", "l2").alias("label"),
                                           (F.least("l1", "l2") < F.col("old")).alias("changed")).checkpoint())
        labels = new.select("v", "label")
        if new.filter("changed").isEmpty():
            return labels.select(F.col("v").alias("vertex"), "label")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``customer_id`` with ``component_id`` = smallest id in the component."""
    return component_labels(edges, src, dst).select(F.col("vertex").alias("customer_id"),
                                                    F.col("label").alias("component_id"))
