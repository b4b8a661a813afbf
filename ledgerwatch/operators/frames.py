"""Sums over trailing time frames per key, in linear time and balanced when one key is hot.

Each row is added at its time t and taken off again at t + width, so the frame
(t − width, t] is a running sum over these signed events. Time is cut into
buckets, and a bucket starts with the total of the key's earlier buckets. So a
hot key spreads over as many tasks as it has buckets, and the cost of a frame
doesn't depend on how many rows it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import epoch_micros

HOUR_US = 3_600 * 1_000_000


def trailing_sums(df: DataFrame, key: str, ts: str, widths_us: dict[str, int], values: dict[str, Column],
                  bucket_us: int = HOUR_US) -> DataFrame:
    """Add, for every row, the sum of each value over the key's rows in (t − width, t].

    The new columns are named by value and width: ``values`` ``n`` and ``widths_us`` ``60``
    give ``n60``. Values are integers or decimals, so that the sums are exact; null counts as
    0. Rows with equal times see each other, rows without a time are left out, and rows
    with a null key share their frames.
    """
    sums = {f"{v}{w}": (v, us) for w, us in widths_us.items() for v in values}
    rows = df.filter(F.col(ts).isNotNull()).select(
        F.col(key).alias("key"), epoch_micros(ts).alias("t"), F.struct("*").alias("row"),
        *[F.coalesce(value, F.lit(0)).alias(v) for v, value in values.items()],
        F.explode(F.array(*[F.lit(us).cast("long") for us in (0, *widths_us.values())])).alias("after"))
    added = F.col("after") == 0
    signed = [F.when(added, F.col(v)).when(F.col("after") == us, -F.col(v)).otherwise(0).alias(s) for s, (v, us) in sums.items()]
    events = (rows.select("key", (F.col("t") + F.col("after")).alias("t"), F.when(added, F.col("row")).alias("row"), *signed)
              .withColumn("bucket", F.floor(F.col("t") / bucket_us).cast("long")))
    totals = events.groupBy("key", "bucket").agg(*[F.sum(s).alias(s) for s in sums])
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("key", (F.col("bucket") * bucket_us).alias("t"), "bucket", *[F.sum(s).over(earlier).alias(s) for s in sums])
    running = Window.partitionBy("key", "bucket").orderBy("t").rangeBetween(Window.unboundedPreceding, 0)
    return (events.unionByName(carried, allowMissingColumns=True)
            .select("row", *[F.sum(s).over(running).alias(s) for s in sums])
            .filter("row is not null").select("row.*", *sums))
