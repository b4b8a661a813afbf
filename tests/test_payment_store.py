"""The stored table of clean payments: any cut into batches, repeated batches, and jobs that read it."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerwatch.plans import aml, payment_store, payments
from tests.conftest import normalized

D = dt.date(2024, 3, 5)


@pytest.fixture(scope="module")
def deliveries(spark, data_dir):
    """Some payments of the table, and made-up redeliveries: a later and an earlier one, and one that moves to another day."""
    some = spark.read.parquet(f"{data_dir}/sf0.001/payment_events.parquet").filter(F.dayofmonth("transaction_timestamp") < 4)
    valid = payments.clean_payments(some).orderBy("transaction_id").limit(30)
    hour, day = F.expr("interval 1 hour"), F.expr("interval 9 days")
    later = valid.withColumns({"ingest_timestamp": F.col("ingest_timestamp") + hour, "transaction_amount": F.lit(7).cast("decimal(15,2)")})
    earlier = valid.withColumns({"ingest_timestamp": F.col("ingest_timestamp") - hour, "transaction_amount": F.lit(8).cast("decimal(15,2)")})
    moved = valid.limit(9).withColumns({c: F.col(c) + day for c in ("ingest_timestamp", "transaction_timestamp")})
    path = tempfile.mkdtemp(prefix="deliveries-") + "/t"
    rows = some
    for more in (later, earlier, moved):
        rows = rows.unionByName(more.select(*some.columns))
    rows.write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("batches", [1, 3])
def test_any_cut_gives_the_clean_payments(spark, deliveries, batches):
    store = tempfile.mkdtemp(prefix="store-") + "/clean"
    cut = [deliveries.filter(F.pmod(F.xxhash64("ingest_timestamp", "transaction_id"), F.lit(batches)) == i) for i in range(batches)]
    changed = [payment_store.apply_batch(spark, one, store, D + dt.timedelta(days=i)) for i, one in enumerate(cut)]
    assert all(changed)
    stored = payment_store.read_store(spark, store)
    assert normalized(stored.select(*payments.CLEAN_COLUMNS).collect()) == normalized(payments.clean_payments(deliveries).collect())
    before = normalized(stored.collect())
    assert [payment_store.apply_batch(spark, one, store, D) for one in cut] == [[]] * batches
    assert normalized(payment_store.read_store(spark, store).collect()) == before


def test_a_day_that_loses_its_only_payment(spark, deliveries):
    store, quarantine = (tempfile.mkdtemp(prefix="store-") + name for name in ("/clean", "/bad"))
    one = payments.clean_payments(deliveries).limit(1).withColumn("transaction_timestamp", F.lit("2024-03-01 10:00").cast("timestamp_ntz")).persist()
    moved = one.withColumns({"transaction_timestamp": F.lit("2024-03-03 10:00").cast("timestamp_ntz"), "ingest_timestamp": F.col("ingest_timestamp") + F.expr("interval 1 day")})
    bad = one.withColumn("channel", F.lit(None).cast("string"))
    assert payment_store.apply_batch(spark, one.unionByName(bad), store, D, quarantine) == [dt.date(2024, 3, 1)]
    assert payment_store.apply_batch(spark, moved, store, D, quarantine) == [dt.date(2024, 3, 1), dt.date(2024, 3, 3)]
    rows = payment_store.store_summary(payment_store.read_store(spark, store)).collect()
    assert [(r.payment_date, r.payments, r.last_batch) for r in rows] == [(dt.date(2024, 3, 3), 1, D)]
    assert [r.reasons for r in spark.read.parquet(quarantine).collect()] == []  # the second batch of the same date had none


def test_jobs_read_the_days_they_need(spark, data_dir):
    raw = f"{data_dir}/sf0.001"
    root = tempfile.mkdtemp(prefix="root-")
    for name in os.listdir(raw):
        os.symlink(os.path.join(raw, name), os.path.join(root, name))
    deliveries = spark.read.parquet(f"{raw}/payment_events.parquet")
    payment_store.apply_batch(spark, deliveries, os.path.join(root, payments.STORE), D)
    assert normalized(aml.run_daily_alerts(spark, root).collect()) == normalized(aml.run_daily_alerts(spark, raw).collect())
    day = payments.load_clean(spark, root, D, D + dt.timedelta(days=1)).select("customer_id", "transaction_amount")
    plan = day._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(payment_date" in plan and "merchant_id" not in plan.split("ReadSchema")[-1]
    assert day.count() == payments.load_clean(spark, raw, D, D + dt.timedelta(days=1)).count()
