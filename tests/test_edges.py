"""Hand-made rows for thresholds, NULLs, ties and boundaries.

All names, ids and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerwatch.functions.text import _normal_name
from ledgerwatch.plans import aml, fraud, kyc, pattern, payments, sanctions
from ledgerwatch.sources import sinks
from ledgerwatch.sources.tables import SCHEMAS
from ledgerwatch.streaming import payments as streams

D = dt.date(2024, 3, 30)


def payment(tx, customer, amount, ts, ingest=None, **extra):
    row = {c: None for c in SCHEMAS["payment_events"].fieldNames()}
    row.update(transaction_id=tx, customer_id=customer, account_id=f"A-{customer}",
               transaction_amount=Decimal(amount) if amount is not None else None, currency="USD",
               transaction_timestamp=ts, ingest_timestamp=ingest or ts + dt.timedelta(seconds=2),
               transaction_type="PURCHASE", channel="POS", process_flag="PROCESSED")
    row.update(extra)
    return row


def payments_df(spark, rows):
    schema = SCHEMAS["payment_events"]
    return spark.createDataFrame([tuple(r[c] for c in schema.fieldNames()) for r in rows], schema)


def at(day, h, m=0, s=0):
    return dt.datetime(day.year, day.month, day.day, h, m, s)


def test_threshold_and_structuring_boundaries(spark):
    prev = D - dt.timedelta(days=1)
    rows = [
        payment("T1", "C1", "3000.00", at(prev, 23)),
        payment("T2", "C1", "3500.00", at(D, 0, 30)),
        payment("T3", "C1", "3600.00", at(D, 1)),
        payment("T4", "C1", "9999.99", at(D, 10)),
        payment("T5", "C1", "10000.00", at(D, 11)),
        payment("T6", "C2", "9999.99", at(D, 12)),
    ]
    clean = payments.clean_payments(payments_df(spark, rows))
    got = {(r.transaction_id, r.alert_type) for r in aml.rule_alerts(clean, D).collect()}
    assert got == {("T3", "STRUCTURING"), ("T4", "STRUCTURING"), ("T5", "THRESHOLD")}


def test_validation_reasons_and_latest_delivery(spark):
    t = at(D, 9)
    rows = [
        payment("V1", "C1", "10.00", t, currency=" usd"),
        payment("V1", "C1", "12.00", t, ingest=t + dt.timedelta(minutes=5)),
        payment("V2", None, "-5.00", t, currency="US$"),
        payment("V3", "C1", None, t, currency=None),
        payment("V4", "C1", "1.00", t, currency="XXX"),
    ]
    checked = {r.transaction_id + str(r.ingest_timestamp): r.reasons
               for r in payments.validate(payments_df(spark, rows)).collect()}
    reasons = sorted(checked.values())
    assert [] in reasons
    assert ["MISSING_CUSTOMER_ID", "AMOUNT_RANGE", "BAD_CURRENCY"] in reasons
    assert ["MISSING_AMOUNT"] in reasons
    assert ["BAD_CURRENCY"] in reasons
    clean = {r.transaction_id: r for r in payments.clean_payments(payments_df(spark, rows)).collect()}
    assert set(clean) == {"V1"}
    assert clean["V1"].transaction_amount == Decimal("12.00")


def test_lateness_routes(spark):
    t = at(D, 8)
    rows = [payment(f"L{s}", "C1", "1.00", t, ingest=t + dt.timedelta(seconds=s)) for s in (-5, 45, 46, 300, 301)]
    routes = {r.transaction_id: r.route for r in payments.route_lateness(payments_df(spark, rows)).collect()}
    assert routes == {"L-5": "ON_TIME", "L45": "ON_TIME", "L46": "LATE", "L300": "LATE", "L301": "TOO_LATE"}


def test_queue_advance_is_idempotent(spark):
    now = at(D, 18)
    rows = [payment("Q1", "C1", "1.00", at(D, 17, 50), process_flag="PENDING"),
            payment("Q2", "C1", "1.00", at(D, 17, 59), ingest=at(D, 17, 59), process_flag="PENDING"),
            payment("Q3", "C1", "1.00", at(D, 17), process_flag="pending")]
    once = payments.advance_pending(payments_df(spark, rows), now, 5)
    twice = payments.advance_pending(once.drop("picked"), now, 5)
    first = {r.transaction_id: (r.process_flag, r.picked) for r in once.collect()}
    assert first == {"Q1": ("PROCESSED", True), "Q2": ("PENDING", False), "Q3": ("pending", False)}
    assert not any(r.picked for r in twice.collect())


def test_upsert_new_null_wins_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k int, a string, b string")
    rows = spark.createDataFrame([(1, None, "z"), (3, "c", "w")], "k int, a string, b string")
    once = sinks.upsert(target, rows, ["k"], update=["a"])
    twice = sinks.upsert(once, rows, ["k"], update=["a"])
    expected = {(1, None, "x"), (2, "b", "y"), (3, "c", "w")}
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in twice.collect()} == expected


def test_insert_new_keeps_existing_rows(spark):
    target = spark.createDataFrame([(1, "old")], "k int, v string")
    rows = spark.createDataFrame([(1, "new"), (2, "new")], "k int, v string")
    assert {tuple(r) for r in sinks.insert_new(target, rows, ["k"]).collect()} == {(1, "old"), (2, "new")}


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("threshold", [85, 70, 60])
def test_blocked_name_match_equals_brute_force(spark, threshold):
    rng = random.Random(7)
    letters = "abcdefghijklmnopqrstuvwxyz"
    base = ["".join(rng.choice(letters) for _ in range(rng.randint(3, 9))) + " "
            + "".join(rng.choice(letters) for _ in range(rng.randint(3, 11))) for _ in range(40)]
    names = list(base)
    for n in base:
        chars = list(n)
        for _ in range(rng.randint(0, 100 // 12 * (100 - threshold) // 15)):
            i = rng.randrange(len(chars))
            chars[i] = rng.choice(letters) + rng.choice(["", "", rng.choice(letters)]) if rng.random() < 0.8 else ""
        names.append("".join(chars))
        names.append(" ".join(reversed(n.split())).upper())
    names += ["José Núñez", "jose  NUNEZ", "Ab", "", "!!!"]
    left = spark.createDataFrame([(n,) for n in names], "name string").select(
        F.udf(_normal_name)("name").alias("nf"))
    got = {(r.a, r.b) for r in sanctions.similar_names(left, left, threshold).collect()}
    normal = {_normal_name(n) for n in names} - {""}
    want = set()
    for a, b in itertools.product(normal, normal):
        longer = max(len(a), len(b))
        if 100 * (longer - _levenshtein(a, b)) >= threshold * longer:
            want.add((a, b))
    assert got == want


def test_kyc_overdue_description_needs_a_date(spark):
    status = spark.createDataFrame(
        [("C1", "INCOMPLETE", dt.date(2024, 3, 1), dt.date(2024, 3, 31), D),
         ("C2", "PENDING", dt.date(2024, 3, 1), None, D),
         ("C3", "INCOMPLETE", D, D, D),
         ("C4", "COMPLETE", dt.date(2024, 1, 1), D, D)],
        "customer_id string, kyc_status string, next_review_date date, last_screening_date date, process_date date")
    got = {r.customer_id: r.description for r in kyc.overdue_notifications(status, D).collect()}
    assert got == {"C1": "KYC refresh overdue. Last update: 2024-03-31", "C2": None}


def test_isolation_forest_ranks_planted_outliers_first(spark):
    rng = random.Random(3)
    rows = [(f"N{i}", *[rng.gauss(0, 1) for _ in pattern.SCALED]) for i in range(400)]
    rows += [(f"X{i}", *[rng.gauss(0, 1) + 12 for _ in pattern.SCALED]) for i in range(5)]
    scaled = spark.createDataFrame(rows, ["customer_id", *pattern.SCALED])
    top = [r.customer_id for r in pattern.isolation_scores(scaled).orderBy(F.desc("isolation_score")).limit(5).collect()]
    assert sorted(top) == [f"X{i}" for i in range(5)]


def test_kmeans_result_is_a_fixed_point(spark):
    rng = random.Random(5)
    rows = [(f"C{i}", *[rng.gauss((i % 3) * 4, 1) for _ in pattern.SCALED]) for i in range(300)]
    scaled = spark.createDataFrame(rows, ["customer_id", *pattern.SCALED])
    out = {r.customer_id: (r.cluster_id, r.distance) for r in pattern.kmeans_clusters(scaled, k=3).collect()}
    points = {r[0]: r[1:] for r in rows}
    centres = {}
    for cid in {c for c, _ in out.values()}:
        members = [points[k] for k, (c, _) in out.items() if c == cid]
        centres[cid] = [sum(col) / len(members) for col in zip(*members)]
    for key, (cid, distance) in out.items():
        dists = {c: sum((a - b) ** 2 for a, b in zip(points[key], centre)) ** 0.5 for c, centre in centres.items()}
        assert abs(dists[cid] - distance) < 1e-6
        assert dists[cid] <= min(dists.values()) + 1e-9


def test_merchant_graph_matches_union_find(spark):
    h = at(D, 10)
    visits = [("C1", "M1", h), ("C2", "M1", h + dt.timedelta(minutes=30)), ("C3", "M1", h + dt.timedelta(hours=1)),
              ("C3", "M2", h), ("C4", "M2", h + dt.timedelta(minutes=5)), ("C5", "M3", h), ("C6", "M4", h)]
    visits += [(f"H{i}", "HUB", h) for i in range(60)] + [("C5", "HUB", h)]
    rows = [payment(f"G{i}", c, "5.00", t, merchant_id=m) for i, (c, m, t) in enumerate(visits)]
    got = {r.customer_id: (r.degree, r.component_id, r.component_size)
           for r in pattern.merchant_links(payments.clean_payments(payments_df(spark, rows)), D).collect()}
    assert got == {"C1": (1, "C1", 2), "C2": (1, "C1", 2), "C3": (1, "C3", 2), "C4": (1, "C3", 2)}


def test_stream_equals_batch_and_survives_restart(spark, data_dir):
    """Deliveries arrive in three files in ingest order; the stream is stopped
    after two and restarted when the third lands. The result must equal the
    batch rules over the first valid delivery of each id."""
    source = tempfile.mkdtemp(prefix="lw-stream-")
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "payment_events.parquet"))
    cuts = raw.selectExpr("percentile(unix_micros(cast(ingest_timestamp as timestamp)), array(0.33, 0.66))").first()[0]
    micros = F.unix_micros(F.col("ingest_timestamp").cast("timestamp"))
    part = F.when(micros < cuts[0], 0).when(micros < cuts[1], 1).otherwise(2)
    folder = os.path.join(source, "payment_events")
    customers = spark.read.parquet(os.path.join(data_dir, "sf0.001", "bank_customers.parquet"))
    customers.write.parquet(os.path.join(source, "bank_customers.parquet"))
    out = tempfile.mkdtemp(prefix="lw-stream-out-")
    for p in range(3):
        raw.filter(part == p).coalesce(1).write.mode("append").parquet(folder)
        if p >= 1:
            streams.start_fraud_alerts(spark, source, out, max_files_per_trigger=1)
    got = [(r.transaction_id, r.fraud_score, r.triggered_rules) for r in streams.read_alerts(spark, out).collect()]
    assert len(got) == len({t for t, _, _ in got})
    valid = payments.validate(raw).filter("is_valid")
    first = (valid.groupBy("transaction_id")
             .agg(F.min(F.struct("ingest_timestamp", (-F.col("transaction_amount")).alias("n"), "transaction_timestamp"))
                  .alias("k")))
    firsts = valid.join(first, "transaction_id").filter(
        (F.col("ingest_timestamp") == F.col("k.ingest_timestamp")) & (-F.col("transaction_amount") == F.col("k.n"))
    ).dropDuplicates(["transaction_id"]).select(*payments.CLEAN_COLUMNS) \
        .withColumn("currency", F.upper(F.trim("currency"))) \
        .withColumn("location_country", F.upper(F.trim("location_country")))
    expected = fraud.alerts_from_hits(fraud.rule_hits(firsts, customers))
    assert sorted(got) == sorted((r.transaction_id, r.fraud_score, r.triggered_rules) for r in expected.collect())


@pytest.mark.parametrize("value, expected", [(9999.99, False), (10000.0, True)])
def test_high_amount_rule_boundary(spark, value, expected):
    rows = [payment("R1", "C1", f"{value:.2f}", at(D, 12))]
    hit = fraud.rule_hits(payments.clean_payments(payments_df(spark, rows)),
                          spark.createDataFrame([], SCHEMAS["bank_customers"])).first()
    assert ("HIGH_AMOUNT" in hit.triggered_rules) is expected


def test_enforce_schema_casts_and_flags(spark):
    from pyspark.sql import types as T

    from ledgerwatch.operators.quality import enforce_schema

    declared = T.StructType([T.StructField("id", T.StringType(), False),
                             T.StructField("amount", T.DecimalType(15, 2), True),
                             T.StructField("ts", T.TimestampNTZType(), False)])
    raw = spark.createDataFrame([("a", "12.50", "2024-03-30 10:00:00"), (None, "x", None), ("b", None, "bad")],
                                "id string, amount string, ts string")
    got = {r.id: r.reasons for r in enforce_schema(raw, declared).collect()}
    assert got["a"] == []
    assert got[None] == ["MISSING_ID", "BAD_TYPE_AMOUNT", "MISSING_TS"]
    assert got["b"] == ["BAD_TYPE_TS"]


def test_stream_velocity_equals_batch_scores(spark, data_dir):
    """Windows built batch by batch (late rows included) equal the batch scores
    over the first deliveries, for windows of every day."""
    source = tempfile.mkdtemp(prefix="lw-vel-")
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "payment_events.parquet"))
    folder = os.path.join(source, "payment_events")
    part = F.pmod(F.hash("transaction_id", "ingest_timestamp"), F.lit(3))
    for p in range(3):
        raw.filter(part == p).coalesce(1).write.mode("append").parquet(folder)
    out = tempfile.mkdtemp(prefix="lw-vel-out-")
    day = dt.date(2024, 3, 31)
    baselines = fraud.velocity_baselines(payments.clean_payments(raw), day)
    streams.start_velocity(spark, source, out, baselines, max_files_per_trigger=1)
    got = streams.read_velocity(spark, out)
    clean = spark.read.parquet(os.path.join(out, "stream_clean")).drop("batch_id")
    expected = fraud.velocity_scores(fraud.velocity_windows(clean), baselines)
    cols = ["customer_id", "time_window_minutes", "window_start", "transaction_count", "total_amount",
            "unique_merchants", "velocity_score"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in expected.select(*cols).collect())


def test_append_new_adds_no_repeats_on_rerun(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="lw-append-"), "alerts")
    rows = spark.createDataFrame([("C1", D), ("C2", D)], "customer_id string, alert_date date")
    assert sinks.append_new(spark, rows, path, ["customer_id", "alert_date"]) == 2
    assert sinks.append_new(spark, rows, path, ["customer_id", "alert_date"]) == 0
    assert spark.read.parquet(path).count() == 2


def test_write_daily_replaces_only_its_day(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="lw-daily-"), "daily")
    other = D - dt.timedelta(days=1)
    sinks.write_daily(spark.createDataFrame([("a", other), ("b", D)], "k string, process_date date"), path)
    sinks.write_daily(spark.createDataFrame([("c", D)], "k string, process_date date"), path)
    got = {(r.k, r.process_date) for r in spark.read.parquet(path).collect()}
    assert got == {("a", other), ("c", D)}
