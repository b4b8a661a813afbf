"""What keeps a job's time and memory in proportion to its tables: what is read, sent and sorted. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from ledgerwatch.plans import fraud, pattern, payment_store, payments, sanctions
from ledgerwatch.sources.tables import read_table
from ledgerwatch.streaming import payments as streams
from tests.conftest import normalized
from tests.test_streams import deliver


def plan(df, kind="executedPlan") -> str:
    return getattr(df._jdf.queryExecution(), kind)().toString()


def test_a_stored_batch_reads_only_its_arrivals(spark, monkeypatch, data_dir):
    root, read = tempfile.mkdtemp(prefix="arrivals-"), []
    deliver(spark, data_dir, root, [("T1", "A", 0), ("T2", "A", 30), ("T3", "B", 31)])
    apply = payment_store.apply_batch
    monkeypatch.setattr(payment_store, "apply_batch", lambda s, rows, *rest: read.append(rows) or apply(s, rows, *rest))
    days = payment_store.store_job(spark, root).orderBy("payment_date").collect()
    assert [(d.payment_date.day, d.payments, d.last_batch.day) for d in days] == [(1, 1, 1), (2, 2, 2)]
    assert len(read) == 2 and all("PartitionFilters: [isnotnull(arrival_date" in plan(rows) for rows in read)


def test_velocity_windows_are_read_without_a_shuffle_until_corrected(spark, data_dir):
    root, out = tempfile.mkdtemp(prefix="velocity-"), tempfile.mkdtemp(prefix="velocity-out-")
    baselines = spark.createDataFrame([("A", 1)], "customer_id string, avg_daily_transactions int")
    deliver(spark, data_dir, root, [("T1", "A", 0), ("T2", "B", 1)])
    streams.start_velocity(spark, root, out, baselines)
    assert "Exchange" not in plan(streams.read_velocity(spark, out))
    deliver(spark, data_dir, root, [("T3", "A", 0), ("T4", "C", 30)])
    streams.start_velocity(spark, root, out, baselines)
    got = streams.read_velocity(spark, out)
    want = fraud.velocity_scores(fraud.velocity_windows(spark.read.parquet(f"{out}/stream_clean")), baselines)
    assert normalized(got.select(want.columns).collect()) == normalized(want.collect())


def test_velocity_windows_dealt_out_to_tasks_are_the_same(spark, data_dir):
    clean = payments.load_clean(spark, f"{data_dir}/sf0.001")
    for sizes in (None, [7, 2880]):
        dealt = fraud.velocity_windows(clean, sizes, tasks=5)
        assert plan(dealt).count("Exchange hashpartitioning(customer_id") == 1
        assert normalized(dealt.collect()) == normalized(fraud.velocity_windows(clean, sizes).collect())


def test_the_velocity_job_writes_a_large_day_in_small_tasks(spark, monkeypatch, data_dir):
    root, out = tempfile.mkdtemp(prefix="velocity-job-"), tempfile.mkdtemp(prefix="velocity-job-out-")
    deliver(spark, data_dir, root, [(f"T{i}", f"C{i}", 0) for i in range(24)])
    monkeypatch.setattr(streams, "PAYMENTS_PER_TASK", 4, raising=False)
    got = streams.velocity_check_job(spark, root, out=out)
    assert max(Counter(os.path.dirname(file) for file in got.inputFiles()).values()) > 1
    clean = spark.read.parquet(f"{out}/stream_clean")
    want = fraud.velocity_scores(fraud.velocity_windows(clean), spark.read.parquet(f"{out}/baselines"))
    assert normalized(got.select(want.columns).collect()) == normalized(want.collect())


def test_deliveries_are_shuffled_by_id_before_they_are_sorted(spark, data_dir):
    root, out = tempfile.mkdtemp(prefix="deliveries-"), tempfile.mkdtemp(prefix="deliveries-out-")
    deliver(spark, data_dir, root, [("T1", "A", 0), ("T2", "A", 30), ("T1", "A", 0)])
    batch = payments.load_clean(spark, root)
    stream = streams.start_first_deliveries(spark, root, out)._jsq.explainInternal(False)
    assert [r.transaction_id for r in batch.union(spark.read.parquet(f"{out}/stream_clean").drop("batch_id")).orderBy("transaction_id").collect()] == ["T1", "T1", "T2", "T2"]
    for steps in (plan(batch), stream):
        above, below = steps.split("Exchange hashpartitioning(transaction_id")
        assert "Sort" in above and "Sort" not in below


def test_payments_of_a_range_are_cleaned_in_one_shuffle(spark, data_dir):
    some = spark.read.parquet(f"{data_dir}/sf0.001/payment_events.parquet")
    moved = (payments.clean_payments(some).filter(F.dayofmonth("transaction_timestamp") < 9)
             .withColumns({c: F.col(c) + F.expr("interval 9 days") for c in ("ingest_timestamp", "transaction_timestamp")}))
    rows = some.unionByName(moved.select(some.columns))
    start, end = dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 12)
    got = payments.clean_payments_between(rows, start, end)
    in_range = F.col("transaction_timestamp").between(start, end - dt.timedelta(microseconds=1))
    assert normalized(got.collect()) == normalized(payments.clean_payments(rows).filter(in_range).collect())
    one = payments.clean_payments_between(some, start, end)
    assert "Join" not in plan(one) and plan(one).count("Exchange hashpartitioning") == 1


def test_pieces_of_names_are_not_sent_to_every_task(spark):
    names = spark.createDataFrame([("ann smith",), ("ann smyth",), ("bob jones",)], "nf string")
    pairs = sanctions.similar_names(names, names)
    assert "BroadcastHashJoin" not in plan(pairs) and "SortMergeJoin" in plan(pairs)
    assert sorted((r.a, r.b) for r in pairs.collect() if r.a < r.b) == [("ann smith", "ann smyth")]


def test_screening_counts_sort_the_pieces_of_names(spark):
    customers = spark.createDataFrame([("C1", "Ann Smyth", "INDIVIDUAL"), ("C2", "Bob Jones", "INDIVIDUAL")],
                                      "customer_id string, full_name string, entity_type string")
    listed = spark.createDataFrame([("Smith, Ann", "UN", "INDIVIDUAL", ["A. Smith"]), ("Carl Young", "UN", "INDIVIDUAL", None)],
                                   "entity_name string, list_source string, entity_type string, aliases array<string>")
    day = dt.date(2024, 3, 31)
    counts = sanctions.run_metrics(sanctions.screening(customers, sanctions.name_matches(customers, listed), day), day)
    assert [tuple(r) for r in counts.collect()] == [(day, 2, 1, 0, 0)]
    assert "SortMergeJoin [length" in plan(counts) and "BroadcastHashJoin [length" not in plan(counts)


def test_matches_are_dealt_out_before_they_are_sorted(spark):
    customers = spark.createDataFrame([("C1", "Ann Smyth"), ("C2", "Ann Smyth")], "customer_id string, full_name string")
    listed = spark.createDataFrame([("Ann Smith", s, "INDIVIDUAL", ["Ann Smyth"]) for s in ("EU", "UN")],
                                   "entity_name string, list_source string, entity_type string, aliases array<string>")
    matches = sanctions.name_matches(customers, listed)
    assert sorted((r.customer_id, r.list_source, r.match_score) for r in matches.collect()) == [(c, s, 100.0) for c in ("C1", "C2") for s in ("EU", "UN")]
    above, below = plan(sanctions.name_matches(customers, listed)).split("Exchange hashpartitioning(customer_id", 1)
    assert "partial_first(list_entity_type" in above and "partial_first(list_entity_type" not in below


def test_scaling_reads_features_that_are_kept(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    run = pattern._run(spark, root)
    assert "InMemoryTableScan" in plan(run.scaled, "optimizedPlan")
    clean = payments.load_clean(spark, root)
    features = pattern.customer_features(clean, read_table(spark, root, "bank_customers"), run.as_of)
    assert normalized(run.features.collect()) == normalized(features.collect())
