"""Rows in order within groups of any size.

A group may hold a third of all rows. Rows are therefore ordered by range partitions,
which cut a large group into parts; what a task has to know of earlier parts is one row
for each part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_BITS = 33  # Spark's ids hold the partition above this bit


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` sorted by ``order`` (nulls first), with ``at``: unique and rising in that order.

    The ids belong to one run of the plan, so the caller stores the result.
    """
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())


def part() -> Column:
    """The part that a row of ``in_order`` lies in."""
    return F.shiftright("at", PART_BITS)


def positioned(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` of ``in_order``, sorted by ``key`` first, with ``part`` and ``position``: 1, 2, … within each key."""
    rows = rows.withColumn("part", part())
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy(key, "part").agg(F.min("at").alias("_first"), F.count("*").alias("_n"))
             .select(key, "part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift")))
    return rows.join(parts, [key, "part"]).withColumn("position", F.col("at") + F.col("_shift")).drop("_shift")


def joined_sha256(pieces: DataFrame, separator: str) -> DataFrame:
    """``key, sha256`` (lowercase hex) of the texts ``piece`` of each ``key``, joined in the order of ``at``.

    ``pieces`` holds ``key, at, piece``, the key and the order as long. The texts are
    hashed as they pass, so a group of any size takes no more memory than one batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest, between = None, None, separator.encode()
        for batch in batches:
            keys, sums = [], []
            for name, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is not None and name == key:
                    digest.update(between)
                else:
                    if digest is not None:
                        keys.append(key)
                        sums.append(digest.hexdigest())
                    key, digest = name, hashlib.sha256()
                digest.update(piece.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sums, pa.string())], names=["key", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.int64()), pa.array([digest.hexdigest()])], names=["key", "sha256"])

    return (pieces.select("key", "piece", "at").repartition("key").sortWithinPartitions("key", "at")
            .mapInArrow(run, "key long, sha256 string"))
