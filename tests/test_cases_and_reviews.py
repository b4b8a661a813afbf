"""Cases, reviews and customer snapshots on made-up rows, and the laws that their results keep."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgerwatch.plans import aml, cases, customers, declared_checks, payments, reviews, sar
from ledgerwatch.sources.tables import SCHEMAS
from tests.conftest import normalized

AT = dt.datetime(2024, 3, 10, 12)
REVIEWS = "review_id string, alert_source string, customer_id string, alert_type string, alert_date date, outcome string, reviewed_at timestamp_ntz"


def test_latest_review_counts(spark):
    day = dt.date(2024, 3, 9)
    made = [("R1", "A", "CONFIRMED", 0), ("R3", "A", "false positive ", 1), ("R2", "A", "CONFIRMED", 1), ("R4", "A", None, 2),
            ("R5", "B", "INCONCLUSIVE", 0), ("R6", "B", "CONFIRMED", 24 * 30)]
    rows = spark.createDataFrame([(i, "AML", c, "THRESHOLD", day, o, AT + dt.timedelta(hours=h)) for i, c, o, h in made], REVIEWS)
    got = reviews.latest_outcomes(rows, "AML", reviews.ALERT_KEYS, dt.date(2024, 3, 30))
    assert {(r.customer_id, r.outcome) for r in got.collect()} == {("A", "FALSE_POSITIVE"), ("B", "INCONCLUSIVE")}


def test_sliding_rate(spark):
    days = [(dt.date(2024, 1, 1), "FALSE_POSITIVE"), (dt.date(2024, 1, 31), "OPEN"), (dt.date(2024, 2, 1), "OPEN"), (dt.date(2024, 2, 1), "FALSE_POSITIVE")]
    rows = reviews.with_false_positive_rate(spark.createDataFrame(days, "process_date date, investigation_status string"))
    assert {(str(r.process_date), r.false_positive_rate) for r in rows.collect()} == {("2024-01-01", 100.0), ("2024-01-31", 50.0), ("2024-02-01", 33.33)}


def test_alert_history_equals_single_days(spark, data_dir):
    root, out = f"{data_dir}/sf0.01", tempfile.mkdtemp(prefix="history-")
    first, last = dt.date(2024, 3, 11), dt.date(2024, 3, 13)
    got = reviews.history_job(spark, root, first, last, out)
    last_rows = got.filter(F.col("process_date") == F.lit(last)).count()
    rows = normalized(got.drop("false_positive_rate", "investigation_status").collect())
    alone = [aml.run_daily_alerts(spark, root, first + dt.timedelta(days=i)).drop("investigation_status") for i in range(3)]
    assert rows == normalized([r for df in alone for r in df.collect()]) and rows
    assert reviews.history_job(spark, root, last, last, out).count() == last_rows
    stored = spark.read.parquet(os.path.join(out, "daily_aml_alerts"))
    assert stored.count() == len(rows)


def test_case_history(spark, data_dir):
    made = [("1", "C1", "open", 0), ("2", "C1", "Under Review", 24), ("3", "C1", "under review", 30), ("5", "C1", "CLOSED", 48), ("4", "C1", "ESCALATED", 48),
            ("6", "C1", "OPEN", 72), ("7", "C9", "OPEN", 0), ("8", None, "OPEN", 0), ("9", "C1", "REOPENED?", 0), ("10", "C1", "CLOSED", 24 * 60)]
    changes = spark.createDataFrame([(i, c, s, AT + dt.timedelta(hours=h), None) for i, c, s, h in made], SCHEMAS["case_status_changes"])
    files = spark.createDataFrame([(c, "X", "AML", s, None, "HIGH", dt.date(2024, 1, 2), None, None) for c, s in (("C1", "OPEN"), ("C2", "closed"), ("C3", None))],
                                  SCHEMAS["case_files"])
    checked = cases.checked_changes(changes, files)
    assert {r.change_id: r.reasons for r in checked.filter("size(reasons) > 0").collect()} == {"7": ["UNKNOWN_CASE"], "8": ["MISSING_CASE_ID"], "9": ["BAD_STATUS"]}
    periods = cases.status_periods(checked.filter("size(reasons) = 0"), sar.DEFAULT_DAY)
    assert [r.status for r in periods.orderBy("since", "until").collect()] == ["OPEN", "UNDER_REVIEW", "ESCALATED", "CLOSED", "OPEN"]
    got = {r.case_id: (r.current_status, r.status_changes, r.reopened, r.review_days, r.deadline_breached) for r in cases.case_state(files, periods, sar.DEFAULT_DAY).collect()}
    assert got == {"C1": ("OPEN", 5, True, 1.0, True), "C2": ("CLOSED", 0, False, 0.0, False), "C3": (None, 0, False, 0.0, True)}


def test_case_job_reruns_and_snapshot_has_all_columns(spark, data_dir):
    out, root = tempfile.mkdtemp(prefix="cases-"), f"{data_dir}/sf0.001"
    first = normalized(cases.management_job(spark, root, out=out).collect())
    history = normalized(spark.read.parquet(f"{out}/case_status_history").collect())
    assert normalized(cases.management_job(spark, root, out=out).collect()) == first
    assert normalized(spark.read.parquet(f"{out}/case_status_history").collect()) == history
    assert spark.read.parquet(f"{out}/case_files").schema == SCHEMAS["case_files"]


def test_customer_snapshot_can_replace_its_table(spark, data_dir):
    raw, root, out = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="root-"), tempfile.mkdtemp(prefix="master-")
    first = customers.master_job(spark, raw, out=out)
    assert first.schema == SCHEMAS["bank_customers"]
    for name in os.listdir(raw):
        if not name.startswith("bank_customers"):
            os.symlink(os.path.join(raw, name), os.path.join(root, name))
    os.symlink(os.path.join(out, "bank_customers"), os.path.join(root, "bank_customers"))
    assert normalized(customers.master_job(spark, root).collect()) == normalized(first.collect())


def test_quality_report_of_declared_inputs(spark, data_dir):
    out = tempfile.mkdtemp(prefix="checks-")
    failing = declared_checks.checks_job(spark, f"{data_dir}/odd", out=out).groupBy("job", "table_name").count().collect()
    report = {(r.job, r.table_name): r for r in spark.read.parquet(f"{out}/quality_report").collect()}
    assert len(report) == 6
    for r in failing:
        whole = report[r.job, r.table_name]
        assert whole.clean_pct == round(100 * (whole.rows - r["count"]) / whole.rows, 2)
        assert {"reasons"} < set(spark.read.parquet(f"{out}/quarantine/{r.job}/{r.table_name}").columns)
