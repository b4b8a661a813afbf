"""Table maintenance: daily partitions, idempotent appends, upserts and updates.

Plain Parquet has no MERGE, so an update is a join that yields the next
snapshot, written to a new location; a path being read is never overwritten.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerwatch.session import run_folder


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    if not _exists(spark, path):
        return None
    try:
        return spark.read.option("mergeSchema", "true").format(fmt).load(path)
    except AnalysisException:
        return None


def write_daily(df: DataFrame, path: str, partition_col: str = "process_date",
                fmt: str = "parquet", days: list | None = None) -> None:
    """Write daily rows; a rerun replaces only the partitions it writes.

    With ``days``, exactly these days are replaced, also by nothing: a day without
    rows becomes an empty partition, so its earlier rows go and readers find the columns.
    """
    spark = df.sparkSession
    if days is not None and len(days) > 1:  # computed once, however many days there are
        stage = run_folder(spark, "daily_rows")
        df.filter(F.col(partition_col).isin(days)).write.parquet(stage)
        df = spark.read.schema(df.schema).parquet(stage)
        filled = {r[0] for r in df.select(partition_col).distinct().collect()}
        days = [day for day in days if day not in filled]
        write_daily(df, path, partition_col, fmt)
    if days is None:
        (df.hint("rebalance", partition_col).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).format(fmt).save(path))
        return
    for day in days:
        (df.filter(F.col(partition_col) == F.lit(day)).drop(partition_col).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").format(fmt).save(os.path.join(path, f"{partition_col}={day}")))


def append_partitioned(df: DataFrame, path: str, by: list[str], fmt: str = "parquet") -> None:
    """Append rows in a folder per value of ``by``; a large folder is written by several tasks."""
    df.hint("rebalance", *by).write.mode("append").partitionBy(*by).format(fmt).save(path)


def append_new(spark: SparkSession, df: DataFrame, path: str, keys: list[str],
               fmt: str = "parquet", partition_by: list[str] | None = None) -> int:
    """``INSERT … SELECT`` without repeats: append the rows whose key is not yet present.

    Returns the number of rows added. Running it again with the same rows adds none.
    """
    existing = read_if_exists(spark, path, fmt)
    rows = df.dropDuplicates(keys)
    # Jobs with other columns may share the table; rows without a key column can't repeat one of these.
    if existing is not None and set(keys) <= set(existing.columns):
        rows = rows.join(existing.select(*keys).distinct(), keys, "left_anti")
    rows = rows.persist()
    try:
        added = rows.count()
        if added or existing is None:
            writer = rows.write.mode("append").format(fmt)
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.save(path)
    finally:
        rows.unpersist()
    return added


def upsert(target: DataFrame, rows: DataFrame, keys: list[str],
           update: list[str] | None = None) -> DataFrame:
    """Next snapshot of ``target``: new keys are inserted; on a key conflict only the
    ``update`` columns (all non-key columns by default) take the new values.

    A presence marker, not ``coalesce``, decides, so a new NULL wins.
    """
    cols = target.columns
    update = [c for c in (update or [c for c in cols if c not in keys]) if c not in keys]
    t = target.withColumn("__t", F.lit(True))
    r = rows.select(*keys, *[F.col(c).alias(f"__n_{c}") for c in cols if c not in keys
                             and c in rows.columns]).withColumn("__r", F.lit(True))
    joined = t.join(r, keys, "full_outer")
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c in update and c in rows.columns:
            out.append(F.when(F.col("__r").isNotNull(), F.col(f"__n_{c}")).otherwise(F.col(c)).alias(c))
        elif c in rows.columns:
            out.append(F.when(F.col("__t").isNotNull(), F.col(c)).otherwise(F.col(f"__n_{c}")).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def insert_new(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``ON CONFLICT DO NOTHING``: the target plus rows whose key it lacks."""
    fresh = rows.dropDuplicates(keys).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh, allowMissingColumns=True)


def update_from(target: DataFrame, source: DataFrame, keys: list[str],
                assignments: dict[str, Column], matched_flag: str | None = None) -> DataFrame:
    """``UPDATE target SET … FROM source``: matched rows take the assignments,
    which may refer to source columns prefixed ``src_``; other rows stay as they are."""
    src = source.select(*keys, *[F.col(c).alias(f"src_{c}") for c in source.columns if c not in keys]) \
        .withColumn("__m", F.lit(True))
    joined = target.join(src, keys, "left")
    matched = F.col("__m").isNotNull()
    out = [F.when(matched, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments
           else F.col(c) for c in target.columns]
    if matched_flag:
        out.append(matched.alias(matched_flag))
    return joined.select(*out)


def write_snapshot(df: DataFrame, folder: str, name: str, fmt: str = "parquet") -> str:
    """Write a run's snapshot of a table and return its location; a rerun in the same folder replaces it."""
    path = os.path.join(folder, name)
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def upsert_table(spark: SparkSession, rows: DataFrame, path: str, keys: list[str],
                 fmt: str = "parquet") -> str:
    """Keyed upsert of a small summary table stored as numbered versions below ``path``.

    Reads the newest version, merges ``rows`` and writes the next version, so
    readers of the old version are never disturbed. Returns the new version's path.
    """
    version = 0
    current = None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        names = [s.getPath().getName() for s in fs.listStatus(hpath)]
        versions = sorted(int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit())
        if versions:
            version = versions[-1] + 1
            current = spark.read.format(fmt).load(os.path.join(path, f"v={versions[-1]}"))
    nxt = rows if current is None else upsert(current, rows.select(*current.columns), keys)
    out = os.path.join(path, f"v={version}")
    nxt.write.mode("errorifexists").format(fmt).save(out)
    return out
