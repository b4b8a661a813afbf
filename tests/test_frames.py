"""Trailing sums per key against a plain loop over made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerwatch.operators.frames import trailing_sums

DAY_US = 86_400_000_000
D2 = Decimal("2.50")


def test_trailing_sums_equal_a_plain_loop(spark):
    rng = random.Random(5)
    start = dt.datetime(2024, 3, 1)
    # One key holds most rows, many of them at equal times and on the borders of frames and buckets.
    rows = [(i, rng.choice(["hot"] * 8 + ["a", None]), start + dt.timedelta(minutes=10 * rng.randrange(400)), rng.choice([None, D2, -3 * D2]))
            for i in range(1500)]
    df = spark.createDataFrame([*rows, (-1, "hot", None, D2)], "key int, k string, t timestamp_ntz, x decimal(15,2)")
    got = trailing_sums(df, "k", "t", {"60": 3_600_000_000, "1440": DAY_US}, {"n": F.lit(1), "s": F.col("x")})
    assert got.columns == ["key", "k", "t", "x", "n60", "s60", "n1440", "s1440"]
    found = {r.key: tuple(r)[4:] for r in got.collect()}
    want = {}
    for i, k, t, _ in rows:
        frames = [[x or 0 for _, k2, t2, x in rows if k2 == k and t - dt.timedelta(minutes=m) < t2 <= t] for m in (60, 1440)]
        want[i] = tuple(v for f in frames for v in (len(f), sum(f)))
    assert found == want
