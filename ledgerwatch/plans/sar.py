"""Suspicious activity reports: backlog, the daily candidate table tested
against the filing threshold with AML and KYC results, filing packages,
compliance reports and run metrics."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import as_date, date_lit, status_code
from ledgerwatch.plans import aml, kyc
from ledgerwatch.plans import payments as pay
from ledgerwatch.session import run_folder
from ledgerwatch.sources import sinks
from ledgerwatch.sources.tables import read_table

DEFAULT_DAY = dt.date(2024, 3, 31)
FILING_DAYS = 60
ESCALATION_LEVEL = 3


def cases_clean(cases: DataFrame) -> DataFrame:
    return (cases.withColumn("case_status", status_code("case_status"))
            .withColumn("priority_level", status_code("priority_level")))


def case_flags(cases: DataFrame) -> DataFrame:
    """Each non-NULL flag entry as a row, tied to its case's customer."""
    return (cases.select("case_id", "customer_id", F.explode("flags").alias("f"))
            .filter(F.col("f").isNotNull())
            .select("case_id", "customer_id", "f.*")
            .withColumn("investigation_status", status_code("investigation_status")))


def backlog(cases: DataFrame, run_date) -> DataFrame:
    r = as_date(run_date)
    c = cases_clean(cases)
    flags = case_flags(c).agg(F.count_if((F.col("investigation_status") == "UNDER_REVIEW")
                                         & (F.col("escalation_level") >= ESCALATION_LEVEL))
                              .alias("escalated_flags_under_review"))
    per_case = c.agg(
        F.count_if((F.col("priority_level") == "HIGH") & (F.col("case_status") == "UNDER_REVIEW"))
        .alias("high_priority_under_review"),
        F.count_if((F.col("case_status") != "CLOSED") & (F.col("created_date") <= date_lit(r - dt.timedelta(days=45))))
        .alias("aged_open_cases"))
    return flags.crossJoin(per_case).select(date_lit(r).alias("run_date"), "escalated_flags_under_review",
                                            "high_priority_under_review", "aged_open_cases")


def candidates(cases: DataFrame, aml_alerts: DataFrame, kyc_status: DataFrame, run_date) -> DataFrame:
    """Open cases with the filing threshold, activity type, deadline, priority,
    status and documentation."""
    r = as_date(run_date)
    c = cases_clean(cases)
    flags = case_flags(c)
    escalated = (flags.groupBy("customer_id")
                 .agg(F.max((F.col("investigation_status") == "UNDER_REVIEW")
                            & (F.col("escalation_level") >= ESCALATION_LEVEL)).alias("escalated")))
    indicators = (flags.filter(F.col("suspicious_indicator").isNotNull())
                  .groupBy("customer_id", "suspicious_indicator").agg(F.count(F.lit(1)).alias("n")))
    per_customer = (indicators.groupBy("customer_id")
                    .agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("suspicious_indicator").alias("v")))["v"]
                         .alias("top_indicator"),
                         F.array_join(F.array_sort(F.collect_list("suspicious_indicator")), ", ")
                         .alias("documentation")))
    high_aml = aml_alerts.filter(F.col("alert_severity") == "HIGH").select("customer_id").distinct() \
        .withColumn("high_aml", F.lit(True))
    risky_kyc = kyc_status.filter(F.col("risk_assessment_score") >= 80).select("customer_id").distinct() \
        .withColumn("risky_kyc", F.lit(True))
    aml_branch = F.coalesce(F.col("high_aml") & F.col("risky_kyc"), F.lit(False))
    met = F.coalesce(F.col("escalated"), F.lit(False)) | aml_branch
    deadline = F.date_add(F.col("created_date"), FILING_DAYS)
    left = F.datediff(F.col("regulatory_deadline"), date_lit(r))
    return (c.filter(F.col("case_status").isNotNull() & (F.col("case_status") != "CLOSED"))
            .join(escalated, "customer_id", "left").join(per_customer, "customer_id", "left")
            .join(high_aml, "customer_id", "left").join(risky_kyc, "customer_id", "left")
            .withColumn("sar_threshold_met", met)
            .withColumn("regulatory_deadline", deadline)
            .select("customer_id", "case_id",
                    F.coalesce(F.col("top_indicator"), F.when(aml_branch, F.lit("AML_ALERT")))
                    .alias("suspicious_activity_type"),
                    "sar_threshold_met", "regulatory_deadline",
                    F.when(F.col("sar_threshold_met") & F.col("assigned_analyst").isNotNull(), "READY")
                    .otherwise("PENDING").alias("sar_status"),
                    F.when(left <= 7, "URGENT").when(left <= 15, "HIGH").otherwise("NORMAL").alias("filing_priority"),
                    F.when(F.col("documentation") != "", F.col("documentation")).alias("required_documentation"),
                    date_lit(r).alias("process_date")))


def regulatory_packages(cands: DataFrame, run_date) -> DataFrame:
    r = as_date(run_date)
    body = F.struct("customer_id", "case_id", F.col("suspicious_activity_type").alias("activity_type"),
                    F.col("required_documentation").alias("documentation"),
                    F.col("filing_priority").alias("priority"),
                    F.date_format("regulatory_deadline", "yyyy-MM-dd").alias("deadline"))
    return (cands.filter((F.col("process_date") == date_lit(r)) & F.col("sar_threshold_met")
                         & (F.col("sar_status") == "READY"))
            .select("customer_id", "case_id", F.lit("READY_FOR_FILING").alias("filing_status"),
                    date_lit(r).alias("filing_date"),
                    F.to_json(body, {"ignoreNullFields": "false"}).alias("package_data")))


def compliance_reports(cands: DataFrame, run_date) -> DataFrame:
    """One XML report per candidate case, marked when its deadline has passed."""
    r = as_date(run_date)
    rows = cands.filter(F.col("process_date") == date_lit(r)) \
        .withColumn("past_deadline", F.col("regulatory_deadline") < date_lit(r))
    body = F.struct("case_id", "customer_id", F.col("suspicious_activity_type").alias("activity_type"),
                    "sar_threshold_met", F.date_format("regulatory_deadline", "yyyy-MM-dd").alias("deadline"),
                    "filing_priority", "sar_status", F.col("required_documentation").alias("documentation"),
                    "past_deadline", F.lit(r.isoformat()).alias("report_date"))
    return rows.select("case_id", "customer_id", date_lit(r).alias("report_date"), "past_deadline",
                       F.to_xml(body, {"rowTag": "SuspiciousActivityReport"}).alias("report_xml"))


def run_metrics(cands: DataFrame, run_date) -> DataFrame:
    r = as_date(run_date)
    return (cands.filter(F.col("process_date") == date_lit(r))
            .agg(F.count(F.lit(1)).alias("candidates"), F.count_if("sar_threshold_met").alias("threshold_met"),
                 F.count_if(F.col("filing_priority") == "URGENT").alias("urgent"),
                 F.count_if(F.col("regulatory_deadline") <= date_lit(r + dt.timedelta(days=7)))
                 .alias("due_within_7_days"))
            .select(date_lit(r).alias("process_date"), "*"))


# ---------------------------------------------------------------- queries

def build_candidates(spark: SparkSession, root: str, run_date=DEFAULT_DAY) -> DataFrame:
    r = as_date(run_date)
    aml_rows = aml.build_daily_alerts(pay.load_clean(spark, root, r - dt.timedelta(days=2), r), r - dt.timedelta(days=1))
    status = kyc.build_status(spark, root, r)
    return candidates(read_table(spark, root, "case_files"), aml_rows, status, r)


def run_backlog(spark: SparkSession, root: str, run_date=DEFAULT_DAY) -> DataFrame:
    return backlog(read_table(spark, root, "case_files"), run_date)


def run_candidates(spark: SparkSession, root: str, run_date=DEFAULT_DAY) -> DataFrame:
    return build_candidates(spark, root, run_date)


def run_packages(spark: SparkSession, root: str, run_date=DEFAULT_DAY) -> DataFrame:
    return regulatory_packages(build_candidates(spark, root, run_date), run_date)


def run_compliance_reports(spark: SparkSession, root: str, run_date=DEFAULT_DAY) -> DataFrame:
    return compliance_reports(build_candidates(spark, root, run_date), run_date)


def run_run_metrics(spark: SparkSession, root: str, run_date=DEFAULT_DAY) -> DataFrame:
    return run_metrics(build_candidates(spark, root, run_date), run_date)


def generation_job(spark: SparkSession, root: str, run_date=DEFAULT_DAY, aml_alerts: DataFrame | None = None,
                   kyc_status: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """The whole daily job (after AML and KYC); returns the candidate rows of R."""
    r = as_date(run_date)
    out = out or run_folder(spark, "sar")
    cases = read_table(spark, root, "case_files")
    sinks.write_daily(backlog(cases, r), os.path.join(out, "sar_backlog"), "run_date", days=[r])
    if aml_alerts is None:
        aml_alerts = aml.build_daily_alerts(pay.load_clean(spark, root, r - dt.timedelta(days=2), r),
                                            r - dt.timedelta(days=1))
    if kyc_status is None:
        kyc_status = kyc.build_status(spark, root, r)
    daily_path = os.path.join(out, "daily_sar_candidates")
    sinks.write_daily(candidates(cases, aml_alerts, kyc_status, r), daily_path, days=[r])
    cands = spark.read.parquet(daily_path).filter(F.col("process_date") == date_lit(r))
    sinks.append_new(spark, regulatory_packages(cands, r), os.path.join(out, "sar_filings"), ["case_id"])
    compliance_reports(cands, r).write.mode("overwrite").parquet(os.path.join(out, "compliance_reports"))
    sinks.write_daily(run_metrics(cands, r), os.path.join(out, "sar_run_metrics"), days=[r])
    return cands.select(*candidates(cases, aml_alerts, kyc_status, r).columns)


# ---------------------------------------------------------------- reference SQL (DuckDB), R = 2024-03-31

BACKLOG_SQL = """
WITH c AS (
  SELECT *, regexp_replace(upper(trim(case_status)), '\\s+', '_', 'g') AS st,
    regexp_replace(upper(trim(priority_level)), '\\s+', '_', 'g') AS pr FROM case_files),
f AS (SELECT unnest(flags) AS f FROM case_files)
SELECT DATE '2024-03-31' AS run_date,
  (SELECT count(*) FROM f WHERE f IS NOT NULL
     AND regexp_replace(upper(trim(f.investigation_status)), '\\s+', '_', 'g') = 'UNDER_REVIEW'
     AND f.escalation_level >= 3) AS escalated_flags_under_review,
  (SELECT count(*) FROM c WHERE pr = 'HIGH' AND st = 'UNDER_REVIEW') AS high_priority_under_review,
  (SELECT count(*) FROM c WHERE st <> 'CLOSED' AND created_date <= DATE '2024-02-15') AS aged_open_cases"""

CANDIDATES_SQL = f"""WITH {aml._RULE_ALERTS_CTE}, {kyc._STATUS_CTE},
c AS (SELECT *, regexp_replace(upper(trim(case_status)), '\\\\s+', '_', 'g') AS st FROM case_files),
fl AS (SELECT customer_id, unnest(flags) AS f FROM case_files),
flags AS (SELECT customer_id, f.suspicious_indicator AS ind, f.escalation_level AS lvl,
            regexp_replace(upper(trim(f.investigation_status)), '\\\\s+', '_', 'g') AS ist FROM fl WHERE f IS NOT NULL),
esc AS (SELECT customer_id, bool_or(ist = 'UNDER_REVIEW' AND lvl >= 3) AS escalated FROM flags GROUP BY customer_id),
ind AS (SELECT customer_id, ind, count(*) AS n FROM flags WHERE ind IS NOT NULL GROUP BY ALL),
top AS (SELECT customer_id, arg_min(ind, (-n, ind)) AS top_ind, string_agg(ind, ', ' ORDER BY ind) AS docs
        FROM ind GROUP BY customer_id),
high_aml AS (SELECT DISTINCT customer_id FROM daily_table WHERE alert_severity = 'HIGH'),
risky AS (SELECT DISTINCT customer_id FROM kyc_status WHERE risk_assessment_score >= 80),
cand AS (
  SELECT c.*, coalesce(e.escalated, false) AS escalated,
    (h.customer_id IS NOT NULL AND r.customer_id IS NOT NULL) AS aml_branch, t.top_ind, t.docs,
    c.created_date + INTERVAL 60 DAY AS deadline
  FROM c LEFT JOIN esc e USING (customer_id) LEFT JOIN top t USING (customer_id)
  LEFT JOIN high_aml h USING (customer_id) LEFT JOIN risky r USING (customer_id)
  WHERE c.st IS NOT NULL AND c.st <> 'CLOSED')
SELECT customer_id, case_id,
  coalesce(top_ind, CASE WHEN aml_branch THEN 'AML_ALERT' END) AS suspicious_activity_type,
  escalated OR aml_branch AS sar_threshold_met, CAST(deadline AS DATE) AS regulatory_deadline,
  CASE WHEN (escalated OR aml_branch) AND assigned_analyst IS NOT NULL THEN 'READY' ELSE 'PENDING' END AS sar_status,
  CASE WHEN datediff('day', DATE '2024-03-31', CAST(deadline AS DATE)) <= 7 THEN 'URGENT'
       WHEN datediff('day', DATE '2024-03-31', CAST(deadline AS DATE)) <= 15 THEN 'HIGH' ELSE 'NORMAL' END
    AS filing_priority,
  docs AS required_documentation, DATE '2024-03-31' AS process_date
FROM cand"""

PACKAGES_SQL = f"""WITH cand AS ({CANDIDATES_SQL})
SELECT customer_id, case_id, 'READY_FOR_FILING' AS filing_status, DATE '2024-03-31' AS filing_date,
  json_object('customer_id', customer_id, 'case_id', case_id, 'activity_type', suspicious_activity_type,
              'documentation', required_documentation, 'priority', filing_priority,
              'deadline', strftime(regulatory_deadline, '%Y-%m-%d'))::VARCHAR AS package_data
FROM cand WHERE sar_threshold_met AND sar_status = 'READY'"""

RUN_METRICS_SQL = f"""WITH cand AS ({CANDIDATES_SQL})
SELECT DATE '2024-03-31' AS process_date, count(*) AS candidates,
  count(*) FILTER (WHERE sar_threshold_met) AS threshold_met,
  count(*) FILTER (WHERE filing_priority = 'URGENT') AS urgent,
  count(*) FILTER (WHERE regulatory_deadline <= DATE '2024-04-07') AS due_within_7_days
FROM cand"""
