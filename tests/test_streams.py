"""Streams that get their payments in several batches, some of them late. The payments are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerwatch.streaming import payments as streams
from tests.conftest import normalized

START = dt.datetime(2024, 3, 1, 12)


def deliver(spark, data_dir, root, payments):
    """Add one file of payments ``(id, customer, hours after START)`` of 10.00 each to the raw table."""
    like = spark.read.parquet(f"{data_dir}/sf0.001/payment_events.parquet")
    valid = streams.pay.validate(like).filter("is_valid").select(*like.columns).limit(1)
    made = spark.createDataFrame([(i, c, START + dt.timedelta(hours=h)) for i, c, h in payments], "i string, c string, t timestamp_ntz")
    (valid.crossJoin(made).withColumns({"transaction_id": F.col("i"), "customer_id": F.col("c"), "transaction_timestamp": F.col("t"),
                                        "ingest_timestamp": F.col("t"), "transaction_amount": F.lit(10).cast("decimal(15,2)")})
     .select(*like.columns).coalesce(1).write.mode("append").parquet(f"{root}/payment_events.parquet"))


def test_counters_take_late_payments(spark, data_dir):
    root, out = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="late-out-")
    batches = [[("T1", "A", 0), ("T2", "A", 40), ("T3", "B", 41), ("T4", "C", 0)],
               [("T5", "A", 39), ("T6", "B", 30), ("T2", "A", 40)],
               [("T7", "A", 20), ("T8", "B", 5)]]  # T7 joins two counters of A; T8 stays apart from B's
    for payments in batches:
        deliver(spark, data_dir, root, payments)
        streams.start_first_deliveries(spark, root, out)
        streams.start_counters(spark, out)
    at = lambda h: START + dt.timedelta(hours=h)
    want = normalized([("A", at(0), at(40), 4, Decimal(40)), ("B", at(30), at(41), 2, Decimal(20))])
    columns = ["customer_id", "counter_start", "last_event", "transaction_count", "total_amount"]
    assert normalized(streams.read_counters(spark, out).select(columns).collect()) == want
    assert normalized(streams.run_velocity_counters(spark, root).select(columns).collect()) == want


def test_patterns_score_every_payment(spark, data_dir):
    root, out = tempfile.mkdtemp(prefix="patterns-"), tempfile.mkdtemp(prefix="patterns-out-")
    predictions = spark.createDataFrame(
        [("A", "v1", 0.9, 0.8, 0.7, ["ISOLATION_FOREST"], "ISOLATION_FOREST")],
        "customer_id string, model_version string, fraud_probability double, anomaly_score double, confidence_score double, "
        "risk_factors array<string>, pattern_type string")
    for payments in ([("T1", "A", 40), ("T2", "B", 41)], [("T3", "A", 0), ("T4", "B", 1), ("T1", "A", 40)]):
        deliver(spark, data_dir, root, payments)
        streams.start_first_deliveries(spark, root, out)
        streams.start_patterns(spark, out, predictions)
    got = spark.read.parquet(f"{out}/stream_predictions").select(
        "transaction_id", "model_version", "fraud_probability", "anomaly_score", "confidence_score", "risk_factors", "pattern_type")
    scored, unknown = ("v1", 0.9, 0.8, 0.7, ["ISOLATION_FOREST"], "ISOLATION_FOREST"), ("none", None, None, 0.0, [], "UNKNOWN")
    assert normalized(got.collect()) == normalized([("T1", *scored), ("T2", *unknown), ("T3", *scored), ("T4", *unknown)])


def test_first_delivery_stands_after_restarts_and_bad_rows_go_aside(spark, data_dir):
    root, out = tempfile.mkdtemp(prefix="first-"), tempfile.mkdtemp(prefix="first-out-")
    # Ids come again in one batch, in the next and after a gap, under other customers; one has no customer.
    for payments in ([("T1", "A", 5), ("T1", "B", 4), ("T2", "A", 1), ("T9", None, 1)], [("T2", "C", 0), ("T3", "C", 2)],
                     [("T3", "D", 0)], [("T1", "E", 0), ("T2", "E", 0), ("T4", "E", 0)]):
        deliver(spark, data_dir, root, payments)
        streams.start_first_deliveries(spark, root, out)
    streams.start_first_deliveries(spark, root, out)  # nothing new
    clean = spark.read.parquet(f"{out}/stream_clean")
    assert sorted((r.transaction_id, r.customer_id) for r in clean.collect()) == [("T1", "B"), ("T2", "A"), ("T3", "C"), ("T4", "E")]
    assert [r.transaction_id for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["T9"]
