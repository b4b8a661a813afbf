"""Whole jobs run twice in one folder, on an empty day, and over tables of several files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerwatch.plans import access, behavior, pattern, threat
from ledgerwatch.sources import sinks
from ledgerwatch.streaming import payments as streams
from tests.conftest import normalized
NO_ROWS = dt.date(2031, 1, 1)


def test_security_jobs_share_one_alert_table(spark, data_dir):
    out, root = tempfile.mkdtemp(prefix="alerts-"), f"{data_dir}/sf0.01"
    counts = []
    for _ in range(2):
        for job in (access.pattern_job, threat.intel_job, behavior.profile_job):
            job(spark, root, out=out)
        counts.append(sinks.read_if_exists(spark, os.path.join(out, "security_alerts")).count())
    assert counts[0] == counts[1]


def test_empty_rerun_replaces_the_day(spark):
    path = tempfile.mkdtemp(prefix="daily-") + "/t"
    days = [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    df = spark.createDataFrame([(d, i) for d in days for i in range(3)], "process_date date, n int")
    sinks.write_daily(df, path, days=days)
    sinks.write_daily(df.limit(0), path, days=days[:1])
    assert {(r.process_date, r.n) for r in spark.read.parquet(path).collect()} == {(days[1], i) for i in range(3)}


def test_stream_reads_tables_of_several_files(spark, data_dir):
    root = tempfile.mkdtemp(prefix="parts-")
    for t in ("payment_events", "bank_customers"):
        spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet").repartition(3).write.parquet(f"{root}/{t}.parquet")
    want = normalized(streams.run_stream_fraud_alerts(spark, f"{data_dir}/sf0.001").drop("alert_timestamp").collect())
    assert want and normalized(streams.run_stream_fraud_alerts(spark, root).drop("alert_timestamp").collect()) == want


def test_week_without_fraud(spark):
    rows = [(f"C{i}", *[float(i % 5)] * len(pattern.SCALED)) for i in range(30)]
    scaled = spark.createDataFrame(rows, ["customer_id", *pattern.SCALED])
    labels = scaled.select("customer_id", F.lit(0).alias("label"))
    assert {(r.forest_score, r.boosted_score) for r in pattern.classifier_scores(scaled, labels).collect()} == {(0.0, 0.0)}
    assert pattern.logistic_scores(scaled, labels).filter("logistic_score = 0").count() == 30
