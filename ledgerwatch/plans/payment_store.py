"""The stored table of clean payments, kept up to date batch by batch.

Deliveries arrive in batches. Each one is validated, and its payments replace what the
store holds of the same ids if they were delivered later. The store is partitioned by
payment day; a batch looks up its ids in the store's id column, reads the days where they
stand, and rewrites only days that it changes. With the table in place as
``clean_payments`` next to the raw tables, all jobs read their days from it
instead of cleaning the history again.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from ledgerwatch.functions.columns import clean_upper, date_lit, in_days
from ledgerwatch.plans import payments as pay
from ledgerwatch.session import run_folder
from ledgerwatch.sources import sinks
from ledgerwatch.sources.tables import SCHEMAS, file_status, read_table

# The codes as delivered decide between deliveries that are equal in all else before them.
AS_DELIVERED = {"currency": "delivered_currency", "location_country": "delivered_country"}
STORED = [*pay.CLEAN_COLUMNS, *AS_DELIVERED.values()]


def _latest(deliveries: DataFrame) -> DataFrame:
    """Per id the winning delivery (as in ``payments.dedup_latest``), and the day and row that the store has now."""
    order = ["ingest_timestamp", "transaction_amount", "transaction_timestamp"]
    row = F.struct(*order, *[F.col(AS_DELIVERED.get(c, c)).alias(c) for c in pay.CLEAN_COLUMNS if c not in ("transaction_id", *order)])
    return (deliveries.groupBy("transaction_id").agg(F.max(row).alias("new"), F.max(F.when(F.col("held"), row)).alias("old"))
            .select("transaction_id", "new.*", F.to_date("new.transaction_timestamp").alias("payment_date"),
                    F.to_date("old.transaction_timestamp").alias("old_date"), (~F.col("new").eqNullSafe(F.col("old"))).alias("changed")))


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored payments; no rows if nothing is stored yet."""
    kinds = {f.name: f.dataType for f in SCHEMAS["payment_events"]}
    schema = StructType([StructField(c, kinds.get(c, StringType())) for c in STORED]
                        + [StructField(c, DateType()) for c in ("last_batch", "payment_date")])
    return spark.createDataFrame([], schema) if file_status(spark, store) is None else spark.read.schema(schema).parquet(store)


def apply_batch(spark: SparkSession, deliveries: DataFrame, store: str, batch: dt.date, quarantine: str | None = None) -> list[dt.date]:
    """Bring the table at ``store`` up to date with one batch; returns the payment days that changed.

    A batch that is applied again changes nothing. Invalid deliveries go with their
    reasons to ``quarantine``, where a repeated batch replaces its own rows. Only one
    batch may be applied at a time.
    """
    validated = pay.validate(deliveries)
    if quarantine:
        validated.filter("not is_valid").write.mode("overwrite").parquet(os.path.join(quarantine, f"batch={batch}"))
    given = {new: F.col(old) for old, new in AS_DELIVERED.items()}
    fresh = validated.filter("is_valid").select(*pay.CLEAN_COLUMNS).withColumns(given).withColumn("held", F.lit(False))
    if file_status(spark, store) is not None:
        held = read_store(spark, store)
        ids = fresh.select("transaction_id", F.to_date("transaction_timestamp").alias("day"))
        days = ids.select("day").union(held.select("transaction_id", "payment_date").join(ids, "transaction_id", "left_semi").select("payment_date"))
        days = [r.day for r in days.distinct().collect()]
        fresh = fresh.unionByName(held.filter(F.col("payment_date").isin(days)).select(*STORED).withColumn("held", F.lit(True)))
    stage = run_folder(spark, "payment_batch")
    _latest(fresh).write.parquet(stage)
    merged = spark.read.parquet(stage)
    # A changed payment touches the day where it was and the one where it is now.
    seen = F.explode(F.array(F.struct(F.col("payment_date").alias("day"), F.lit(True).alias("stays")),
                             F.struct(F.col("old_date").alias("day"), F.lit(False).alias("stays"))))
    days = merged.select("changed", seen.alias("d")).groupBy("d.day").agg(F.max("changed").alias("changed"), F.max("d.stays").alias("stays")).dropna()
    touched = {r.day: r.stays for r in days.filter("changed").collect()}
    if touched:
        raw = {new: F.col(old) for old, new in AS_DELIVERED.items()}
        rows = (merged.filter(F.col("payment_date").isin(list(touched))).withColumns(raw)
                .withColumns({c: clean_upper(c) for c in AS_DELIVERED}).withColumn("last_batch", date_lit(batch))
                .select(*STORED, "last_batch", "payment_date"))
        sinks.write_daily(rows, store, "payment_date")
        for day in (d for d, stays in touched.items() if not stays):  # it lost its only payments
            sinks.write_daily(rows.limit(0), store, "payment_date", days=[day])
    return sorted(touched)


def store_summary(stored: DataFrame) -> DataFrame:
    """Per payment day: payments, their amount, those delivered on a later day, and the last batch that changed the day."""
    return stored.groupBy("payment_date").agg(
        F.count("*").alias("payments"), F.sum("transaction_amount").cast("decimal(25,2)").alias("total_amount"),
        F.count_if(F.to_date("ingest_timestamp") > F.col("payment_date")).alias("late_payments"), F.max("last_batch").alias("last_batch"))


def store_job(spark: SparkSession, root: str, out: str | None = None, first=None, last=None) -> DataFrame:
    """Take in the table ``payment_events``, one batch per arrival day (UTC), and return the store's summary.

    Writes below ``out``: the table ``clean_payments`` and ``quarantine``. ``first`` and ``last``
    bound the arrival days, for a daily run into the same ``out``.
    """
    out = out or run_folder(spark, "payment_store")
    store = os.path.join(out, pay.STORE)
    raw = read_table(spark, root, "payment_events")
    if first is not None:
        raw = raw.filter(in_days("ingest_timestamp", first, last or first))
    # Dealt out by arrival day once, so that a batch reads its own deliveries and not the whole table.
    arrived = run_folder(spark, "payment_arrivals")
    (raw.withColumn("arrival_date", F.to_date("ingest_timestamp")).hint("rebalance", "arrival_date")
     .write.partitionBy("arrival_date").parquet(arrived))
    staged = spark.read.schema(StructType([*raw.schema.fields, StructField("arrival_date", DateType())])).parquet(arrived)
    for day in sorted(r.arrival_date for r in staged.select("arrival_date").distinct().collect()):
        apply_batch(spark, staged.filter(F.col("arrival_date") == date_lit(day)).drop("arrival_date"), store, day, os.path.join(out, "quarantine"))
    return store_summary(read_store(spark, store))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# The state after each batch is the latest valid delivery so far; a day changes with a batch
# if the rows of that day before and after it differ.
STORE_SQL = f"""WITH {pay.CLEAN_PAYMENTS_CTE},
state AS (
  SELECT *, lag(CAST(transaction_timestamp AS DATE)) OVER (PARTITION BY transaction_id ORDER BY batch) AS old_day
  FROM (SELECT *, CAST(ingest_timestamp AS DATE) AS batch FROM payment_events WHERE {pay.VALID_PAYMENT_SQL}
        QUALIFY row_number() OVER (PARTITION BY transaction_id, batch
                                   ORDER BY ingest_timestamp DESC, transaction_amount DESC, transaction_timestamp DESC) = 1)),
touched AS (SELECT CAST(transaction_timestamp AS DATE) AS day, batch FROM state UNION ALL SELECT old_day, batch FROM state),
last AS (SELECT day, max(batch) AS last_batch FROM touched GROUP BY day)
SELECT CAST(transaction_timestamp AS DATE) AS payment_date, count(*) AS payments, CAST(sum(transaction_amount) AS DECIMAL(25,2)) AS total_amount,
       count(*) FILTER (WHERE CAST(ingest_timestamp AS DATE) > CAST(transaction_timestamp AS DATE)) AS late_payments, any_value(last_batch) AS last_batch
FROM clean JOIN last ON day = CAST(transaction_timestamp AS DATE) GROUP BY 1"""
