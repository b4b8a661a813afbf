"""Know-your-customer daily job: document checks, backlog, completeness,
verification level, refresh dates, risk, alerts, overdue notices, risk-rating
updates, run metrics and the dashboard."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import as_date, clean_upper, date_lit, pct, split_list, tier
from ledgerwatch.operators.quality import date_order_check, enum_check, null_check, with_reasons
from ledgerwatch.plans import sanctions as sn
from ledgerwatch.session import run_folder
from ledgerwatch.sources import sinks
from ledgerwatch.sources.tables import read_table

DEFAULT_DAY = dt.date(2024, 3, 31)
STATUSES = ["VERIFIED", "PENDING", "REJECTED", "EXPIRED"]
HIGH_RISK = 80


def document_checks(documents: DataFrame) -> DataFrame:
    return with_reasons(documents, [
        null_check("customer_id", "MISSING_CUSTOMER_ID"),
        null_check("document_type", "MISSING_DOCUMENT_TYPE"),
        enum_check(clean_upper("verification_status"), STATUSES, "BAD_STATUS"),
        date_order_check("verification_date", "expiry_date", "DATE_ORDER"),
    ])


def current_documents(documents: DataFrame) -> DataFrame:
    """Valid documents, one per id (latest upload, then later verification), statuses cleaned."""
    valid = document_checks(documents).filter("is_valid").drop("is_valid", "reasons")
    rest = [c for c in valid.columns if c not in ("document_id", "uploaded_at", "verification_date")]
    return (valid.groupBy("document_id")
            .agg(F.max(F.struct("uploaded_at", "verification_date", *rest)).alias("b"))
            .select("document_id", "b.*")
            .withColumn("verification_status", clean_upper("verification_status")))


def backlog(current: DataFrame, customers: DataFrame, run_date) -> DataFrame:
    r = as_date(run_date)
    docs = current.agg(F.count_if(F.col("verification_status").isin("PENDING", "EXPIRED")
                                  | (F.col("expiry_date") <= date_lit(r + dt.timedelta(days=30))))
                       .alias("document_backlog"))
    pep = customers.agg(F.count_if(clean_upper(F.col("identity.pep_check_status")) == "PENDING").alias("pep_pending"))
    return docs.crossJoin(pep).select(date_lit(r).alias("run_date"), "document_backlog", "pep_pending")


def _points(flag) -> F.Column:
    return F.when(F.coalesce(flag, F.lit(False)), 25).otherwise(0)


def kyc_status(current: DataFrame, customers: DataFrame, screening: DataFrame, day) -> DataFrame:
    """Per customer with a current document or an identity record: completeness,
    status, verification score and level, review date, refresh need and risk."""
    r = as_date(day)
    verified = F.col("verification_status") == "VERIFIED"
    docs = (current.groupBy("customer_id")
            .agg(F.max(verified & (F.col("expiry_date").isNull() | (F.col("expiry_date") >= date_lit(r))))
                 .alias("good_doc"),
                 F.count_if(F.col("verification_status") == "PENDING").alias("pending"),
                 F.min(F.when(verified, F.col("expiry_date"))).alias("first_expiry"),
                 F.max(F.when(verified, F.col("verification_date"))).alias("last_verified")))
    flags = (current.select("customer_id", F.explode(split_list("risk_flags")).alias("flag")).distinct()
             .groupBy("customer_id").agg(F.count(F.lit(1)).alias("flags")))
    docs = docs.join(flags, "customer_id", "left")
    ident = customers.filter(F.col("identity").isNotNull()).select("customer_id", "identity")
    j = docs.join(ident, "customer_id", "full_outer")
    completeness = (_points(F.col("good_doc")) + _points(F.col("identity.address_verified"))
                    + _points(F.col("identity.income_verified")) + _points(F.col("identity.source_of_funds_verified")))
    pending = F.coalesce(F.col("pending"), F.lit(0))
    status = (F.when(F.col("completeness_score") >= 100, "COMPLETE").when(pending > 0, "PENDING")
              .otherwise("INCOMPLETE"))
    ident_score = F.col("identity.identity_score")
    verification = F.when(ident_score.isNull(), F.col("completeness_score")) \
        .otherwise((ident_score + F.col("completeness_score")) / 2.0)
    review = F.least(F.col("first_expiry"), F.date_add(F.col("last_verified"), 365))
    pep = F.coalesce(clean_upper(F.col("identity.pep_check_status")) == "MATCH", F.lit(False))
    risk = F.least(F.lit(100.0), F.lit(100.0) - F.col("verification_score") + F.when(pep, 30).otherwise(0)
                   + F.lit(10) * F.coalesce(F.col("flags"), F.lit(0)))
    return (j.withColumn("completeness_score", completeness.cast("double"))
            .withColumn("verification_score", verification.cast("double"))
            .withColumn("next_review_date", review)
            .join(screening.select("customer_id", "last_screening_date"), "customer_id", "left")
            .select("customer_id", status.alias("kyc_status"), "completeness_score", "verification_score",
                    tier(F.col("verification_score"), [(85, "ENHANCED"), (60, "STANDARD")], "BASIC")
                    .alias("verification_level"),
                    pending.cast("int").alias("documents_pending"),
                    F.coalesce(F.col("next_review_date") <= date_lit(r + dt.timedelta(days=30)), F.lit(False))
                    .alias("refresh_required"),
                    risk.cast("double").alias("risk_assessment_score"), "next_review_date",
                    "last_screening_date", date_lit(r).alias("process_date")))


def run_metrics(status: DataFrame, day) -> DataFrame:
    d = as_date(day)
    return (status.filter(F.col("process_date") == date_lit(d))
            .agg(F.count(F.lit(1)).alias("total_profiles"),
                 F.count_if(F.col("kyc_status") != "COMPLETE").alias("not_complete"),
                 F.count_if(F.col("documents_pending") > 0).alias("with_pending_documents"),
                 F.count_if("refresh_required").alias("refresh_required"),
                 F.count_if(F.col("risk_assessment_score") >= HIGH_RISK).alias("high_risk"),
                 pct(F.count_if(F.col("kyc_status") == "COMPLETE"), F.count(F.lit(1))).alias("completion_rate"))
            .select(date_lit(d).alias("process_date"), "*"))


def alerts(status: DataFrame, day) -> DataFrame:
    d = as_date(day)
    rows = status.filter((F.col("process_date") == date_lit(d))
                         & ((F.col("kyc_status") != "COMPLETE") | F.col("refresh_required")
                            | (F.col("risk_assessment_score") >= HIGH_RISK)))
    kind = (F.when(F.col("kyc_status") == "INCOMPLETE", "INCOMPLETE_KYC")
            .when(F.col("refresh_required"), "KYC_REFRESH_REQUIRED")
            .when(F.col("risk_assessment_score") >= HIGH_RISK, "HIGH_RISK_KYC")
            .otherwise("DOCUMENT_PENDING"))
    return rows.select("customer_id", kind.alias("alert_type"), F.col("risk_assessment_score").alias("risk_score"),
                       date_lit(d).alias("alert_date"), F.col("next_review_date").alias("due_date"),
                       F.lit("OPEN").alias("status"))


def overdue_notifications(status: DataFrame, day) -> DataFrame:
    d = as_date(day)
    return (status.filter((F.col("process_date") == date_lit(d)) & (F.col("next_review_date") < date_lit(d))
                          & (F.col("kyc_status") != "COMPLETE"))
            .select(F.lit("KYC_OVERDUE").alias("notification_type"), "customer_id", date_lit(d).alias("issue_date"),
                    F.lit("HIGH").alias("priority"),
                    F.concat(F.lit("KYC refresh overdue. Last update: "),
                             F.date_format("last_screening_date", "yyyy-MM-dd")).alias("description")))


def risk_rating_update(customers: DataFrame, status: DataFrame, day) -> DataFrame:
    d = as_date(day)
    s = status.filter(F.col("process_date") == date_lit(d)).select(
        "customer_id", "risk_assessment_score", "kyc_status", F.lit(True).alias("matched"))
    rating = (F.when(F.col("risk_assessment_score") >= HIGH_RISK, "HIGH")
              .when(F.col("risk_assessment_score") >= 60, "MEDIUM")
              .when(F.col("kyc_status") == "COMPLETE", "LOW").otherwise("PENDING"))
    m = F.col("matched").isNotNull()
    return (customers.select("customer_id", "risk_rating", "last_kyc_update").join(s, "customer_id", "left")
            .select("customer_id", F.when(m, rating).otherwise(F.col("risk_rating")).alias("risk_rating"),
                    F.when(m, date_lit(d)).otherwise(F.col("last_kyc_update")).alias("last_kyc_update"),
                    m.alias("updated")))


def dashboard(metrics: DataFrame, day) -> DataFrame:
    return metrics.select(date_lit(day).alias("metric_date"), "total_profiles",
                          (F.col("total_profiles") - F.col("not_complete")).alias("complete_kyc"),
                          F.col("not_complete").alias("incomplete_kyc"),
                          F.col("with_pending_documents").alias("pending_documents"), "completion_rate",
                          F.col("high_risk").alias("high_risk_profiles"))


# ---------------------------------------------------------------- queries

def build_status(spark: SparkSession, root: str, day=DEFAULT_DAY, screening: DataFrame | None = None) -> DataFrame:
    customers = read_table(spark, root, "bank_customers")
    screening = screening if screening is not None else sn.build_screening(spark, root, day)
    return kyc_status(current_documents(read_table(spark, root, "kyc_documents")), customers, screening, day)


def run_document_checks(spark: SparkSession, root: str) -> DataFrame:
    return document_checks(read_table(spark, root, "kyc_documents")).select(
        "document_id", "uploaded_at", "is_valid", "reasons")


def run_backlog(spark: SparkSession, root: str, run_date=DEFAULT_DAY) -> DataFrame:
    return backlog(current_documents(read_table(spark, root, "kyc_documents")),
                   read_table(spark, root, "bank_customers"), run_date)


def run_status(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return build_status(spark, root, day)


def run_run_metrics(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return run_metrics(build_status(spark, root, day), day)


def run_alerts(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return alerts(build_status(spark, root, day), day)


def run_overdue(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return overdue_notifications(build_status(spark, root, day), day)


def run_rating_update(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return risk_rating_update(read_table(spark, root, "bank_customers"), build_status(spark, root, day), day)


def run_dashboard(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return dashboard(run_run_metrics(spark, root, day), day)


def verification_job(spark: SparkSession, root: str, run_date=DEFAULT_DAY, screening: DataFrame | None = None,
                     out: str | None = None) -> DataFrame:
    """The whole daily job (D = R, after the sanctions job); returns the status rows of D."""
    d = as_date(run_date)
    out = out or run_folder(spark, "kyc")
    docs = read_table(spark, root, "kyc_documents")
    customers = read_table(spark, root, "bank_customers")
    checked = document_checks(docs)
    checked.filter(~F.col("is_valid")).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    current = current_documents(docs)
    sinks.write_daily(backlog(current, customers, d), os.path.join(out, "kyc_backlog"), "run_date", days=[d])
    screening = screening if screening is not None else sn.build_screening(spark, root, d)
    daily_path = os.path.join(out, "daily_kyc_status")
    sinks.write_daily(kyc_status(current, customers, screening, d), daily_path, days=[d])
    status = spark.read.parquet(daily_path).filter(F.col("process_date") == date_lit(d))
    metrics = run_metrics(status, d)
    sinks.write_daily(metrics, os.path.join(out, "kyc_run_metrics"), days=[d])
    sinks.append_new(spark, alerts(status, d), os.path.join(out, "kyc_alerts"), ["customer_id", "alert_date"])
    sinks.append_new(spark, overdue_notifications(status, d), os.path.join(out, "regulatory_notifications"),
                     ["notification_type", "customer_id", "issue_date"])
    rated = sinks.update_from(customers, risk_rating_update(customers, status, d), ["customer_id"],
                              {c: F.col(f"src_{c}") for c in ("risk_rating", "last_kyc_update")})
    sinks.write_snapshot(rated, out, "bank_customers")
    sinks.upsert_table(spark, dashboard(metrics, d), os.path.join(out, "kyc_dashboard"), ["metric_date"])
    return status.select(*kyc_status(current, customers, screening, d).columns)


# ---------------------------------------------------------------- reference SQL (DuckDB), R = 2024-03-31

DOCUMENT_CHECKS_SQL = """
SELECT document_id, uploaded_at, len(reasons) = 0 AS is_valid, reasons FROM (
  SELECT *, list_filter([
    CASE WHEN customer_id IS NULL THEN 'MISSING_CUSTOMER_ID' END,
    CASE WHEN document_type IS NULL THEN 'MISSING_DOCUMENT_TYPE' END,
    CASE WHEN upper(trim(verification_status)) NOT IN ('VERIFIED', 'PENDING', 'REJECTED', 'EXPIRED') THEN 'BAD_STATUS' END,
    CASE WHEN verification_date > expiry_date THEN 'DATE_ORDER' END], lambda x: x IS NOT NULL) AS reasons
  FROM kyc_documents)"""

BACKLOG_SQL = """
WITH valid AS (
  SELECT * REPLACE (upper(trim(verification_status)) AS verification_status) FROM kyc_documents
  WHERE customer_id IS NOT NULL AND document_type IS NOT NULL
    AND (verification_status IS NULL
         OR upper(trim(verification_status)) IN ('VERIFIED', 'PENDING', 'REJECTED', 'EXPIRED'))
    AND NOT coalesce(verification_date > expiry_date, false)),
current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY document_id
      ORDER BY uploaded_at DESC, verification_date DESC NULLS LAST) AS rn FROM valid) WHERE rn = 1)
SELECT DATE '2024-03-31' AS run_date,
  (SELECT count(*) FROM current WHERE verification_status IN ('PENDING', 'EXPIRED')
     OR expiry_date <= DATE '2024-04-30') AS document_backlog,
  (SELECT count(*) FROM bank_customers WHERE upper(trim(identity.pep_check_status)) = 'PENDING') AS pep_pending"""

_STATUS_CTE = """kyc_valid AS (
  SELECT * REPLACE (upper(trim(verification_status)) AS verification_status) FROM kyc_documents
  WHERE customer_id IS NOT NULL AND document_type IS NOT NULL
    AND (verification_status IS NULL
         OR upper(trim(verification_status)) IN ('VERIFIED', 'PENDING', 'REJECTED', 'EXPIRED'))
    AND NOT coalesce(verification_date > expiry_date, false)),
kyc_current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY document_id
      ORDER BY uploaded_at DESC, verification_date DESC NULLS LAST) AS rn FROM kyc_valid) WHERE rn = 1),
kyc_docs AS (
  SELECT customer_id,
    bool_or(verification_status = 'VERIFIED' AND (expiry_date IS NULL OR expiry_date >= DATE '2024-03-31')) AS good,
    count(*) FILTER (WHERE verification_status = 'PENDING') AS pending,
    min(expiry_date) FILTER (WHERE verification_status = 'VERIFIED') AS first_expiry,
    max(verification_date) FILTER (WHERE verification_status = 'VERIFIED') AS last_verified
  FROM kyc_current GROUP BY customer_id),
kyc_flags AS (
  SELECT customer_id, count(DISTINCT flag) AS flags FROM (
    SELECT customer_id, trim(unnest(string_split(risk_flags, ','))) AS flag FROM kyc_current) WHERE flag <> ''
  GROUP BY customer_id),
kyc_ident AS (SELECT customer_id, identity FROM bank_customers WHERE identity IS NOT NULL),
kyc_base AS (
  SELECT coalesce(d.customer_id, i.customer_id) AS customer_id, d.*, i.identity,
    (CASE WHEN coalesce(d.good, false) THEN 25 ELSE 0 END
     + CASE WHEN coalesce(i.identity.address_verified, false) THEN 25 ELSE 0 END
     + CASE WHEN coalesce(i.identity.income_verified, false) THEN 25 ELSE 0 END
     + CASE WHEN coalesce(i.identity.source_of_funds_verified, false) THEN 25 ELSE 0 END)::DOUBLE AS completeness
  FROM kyc_docs d FULL OUTER JOIN kyc_ident i ON d.customer_id = i.customer_id),
kyc_scored AS (
  SELECT *, CASE WHEN identity.identity_score IS NULL THEN completeness
                 ELSE (identity.identity_score + completeness) / 2.0 END AS verification,
    CASE WHEN first_expiry IS NULL THEN last_verified + INTERVAL 365 DAY
         WHEN last_verified IS NULL THEN first_expiry
         ELSE least(first_expiry, last_verified + INTERVAL 365 DAY) END AS review
  FROM kyc_base),
kyc_status AS (
  SELECT s.customer_id,
    CASE WHEN completeness >= 100 THEN 'COMPLETE' WHEN coalesce(pending, 0) > 0 THEN 'PENDING' ELSE 'INCOMPLETE' END
      AS kyc_status,
    completeness AS completeness_score, verification AS verification_score,
    CASE WHEN verification >= 85 THEN 'ENHANCED' WHEN verification >= 60 THEN 'STANDARD' ELSE 'BASIC' END
      AS verification_level,
    coalesce(pending, 0)::INT AS documents_pending,
    coalesce(CAST(review AS DATE) <= DATE '2024-04-30', false) AS refresh_required,
    least(100.0, 100.0 - verification
                 + CASE WHEN upper(trim(s.identity.pep_check_status)) = 'MATCH' THEN 30 ELSE 0 END
                 + 10 * coalesce(f.flags, 0)) AS risk_assessment_score,
    CAST(review AS DATE) AS next_review_date,
    CASE WHEN b.customer_id IS NOT NULL THEN DATE '2024-03-31' END AS last_screening_date,
    DATE '2024-03-31' AS process_date
  FROM kyc_scored s LEFT JOIN kyc_flags f ON f.customer_id = s.customer_id
  LEFT JOIN bank_customers b ON b.customer_id = s.customer_id)"""

STATUS_SQL = f"WITH {_STATUS_CTE} SELECT * FROM kyc_status"

RUN_METRICS_SQL = f"""WITH {_STATUS_CTE}
SELECT DATE '2024-03-31' AS process_date, count(*) AS total_profiles,
  count(*) FILTER (WHERE kyc_status <> 'COMPLETE') AS not_complete,
  count(*) FILTER (WHERE documents_pending > 0) AS with_pending_documents,
  count(*) FILTER (WHERE refresh_required) AS refresh_required,
  count(*) FILTER (WHERE risk_assessment_score >= 80) AS high_risk,
  round(100.0 * count(*) FILTER (WHERE kyc_status = 'COMPLETE') / nullif(count(*), 0), 2) AS completion_rate
FROM kyc_status"""

ALERTS_SQL = f"""WITH {_STATUS_CTE}
SELECT customer_id,
  CASE WHEN kyc_status = 'INCOMPLETE' THEN 'INCOMPLETE_KYC' WHEN refresh_required THEN 'KYC_REFRESH_REQUIRED'
       WHEN risk_assessment_score >= 80 THEN 'HIGH_RISK_KYC' ELSE 'DOCUMENT_PENDING' END AS alert_type,
  risk_assessment_score AS risk_score, DATE '2024-03-31' AS alert_date, next_review_date AS due_date, 'OPEN' AS status
FROM kyc_status WHERE kyc_status <> 'COMPLETE' OR refresh_required OR risk_assessment_score >= 80"""

OVERDUE_SQL = f"""WITH {_STATUS_CTE}
SELECT 'KYC_OVERDUE' AS notification_type, customer_id, DATE '2024-03-31' AS issue_date, 'HIGH' AS priority,
  'KYC refresh overdue. Last update: ' || strftime(last_screening_date, '%Y-%m-%d') AS description
FROM kyc_status WHERE next_review_date < DATE '2024-03-31' AND kyc_status <> 'COMPLETE'"""

RATING_UPDATE_SQL = f"""WITH {_STATUS_CTE}
SELECT b.customer_id,
  CASE WHEN s.customer_id IS NULL THEN b.risk_rating WHEN s.risk_assessment_score >= 80 THEN 'HIGH'
       WHEN s.risk_assessment_score >= 60 THEN 'MEDIUM' WHEN s.kyc_status = 'COMPLETE' THEN 'LOW' ELSE 'PENDING' END
    AS risk_rating,
  CASE WHEN s.customer_id IS NULL THEN b.last_kyc_update ELSE DATE '2024-03-31' END AS last_kyc_update,
  s.customer_id IS NOT NULL AS updated
FROM bank_customers b LEFT JOIN kyc_status s ON s.customer_id = b.customer_id"""

DASHBOARD_SQL = f"""WITH m AS ({RUN_METRICS_SQL})
SELECT DATE '2024-03-31' AS metric_date, total_profiles, total_profiles - not_complete AS complete_kyc,
  not_complete AS incomplete_kyc, with_pending_documents AS pending_documents, completion_rate,
  high_risk AS high_risk_profiles FROM m"""
