"""One row per customer: the next master snapshot, and all current risk results side by side."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import as_date, in_days, status_code
from ledgerwatch.plans import aml, fraud, kyc, sanctions, sentiment
from ledgerwatch.plans import payments as pay
from ledgerwatch.session import run_folder
from ledgerwatch.sources import sinks
from ledgerwatch.sources.tables import read_table

DEFAULT_DAY = dt.date(2024, 3, 31)
ALERT_DAYS = 30


def stored_screening(spark: SparkSession, root: str, run_date, out: str) -> DataFrame:
    """The sanctions screening of the day, written once because several results need it."""
    return spark.read.parquet(sinks.write_snapshot(sanctions.build_screening(spark, root, run_date), out, "screening"))


def master_job(spark: SparkSession, root: str, run_date=DEFAULT_DAY, out: str | None = None) -> DataFrame:
    """Apply the day's sanctions and KYC results to the customer profiles.

    Writes ``bank_customers`` below ``out`` with all columns of the table read, which stays as
    it is, and returns it. Customers without results keep their values.
    """
    out = out or run_folder(spark, "customer_master")
    customers = read_table(spark, root, "bank_customers")
    screening = stored_screening(spark, root, run_date, out)
    status = kyc.build_status(spark, root, run_date, screening)
    screened = sinks.update_from(customers, sanctions.status_update(customers, screening, run_date), ["customer_id"],
                                 {"sanction_status": F.col("src_sanction_status")})
    rated = sinks.update_from(screened, kyc.risk_rating_update(customers, status, run_date), ["customer_id"],
                              {c: F.col(f"src_{c}") for c in ("risk_rating", "last_kyc_update")})
    return spark.read.parquet(sinks.write_snapshot(rated, out, "bank_customers"))


def risk_overview(customers: DataFrame, fraud_alerts: DataFrame, aml_alerts: DataFrame, screening: DataFrame, kyc_status: DataFrame,
                  cases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each customer with its results; each kind of result is first reduced to one row per customer."""
    key = "customer_id"
    is_open = F.coalesce(status_code("case_status") != "CLOSED", F.lit(False))
    found = [
        fraud_alerts.groupBy(key).agg(F.count("*").alias("fraud_alerts"), F.max("fraud_score").alias("highest_fraud_score")),
        aml_alerts.groupBy(key).agg(F.array_sort(F.collect_set("alert_type")).alias("aml_alert_types")),
        screening.select(key, "sanction_risk_level"),
        kyc_status.select(key, "kyc_status", F.col("risk_assessment_score").alias("kyc_risk_score")),
        cases.filter(is_open).groupBy(key).agg(F.count("*").alias("open_cases")),
        profiles.select(key, F.col("risk_level").alias("sentiment_risk_level")),
    ]
    rows = customers.select(key)
    for one in found:
        rows = rows.join(one, key, "left")
    none = F.array().cast("array<string>")
    return rows.select(key, F.coalesce("fraud_alerts", F.lit(0)).cast("long").alias("fraud_alerts"), "highest_fraud_score",
                       F.coalesce("aml_alert_types", none).alias("aml_alert_types"), "sanction_risk_level", "kyc_status", "kyc_risk_score",
                       F.coalesce("open_cases", F.lit(0)).cast("long").alias("open_cases"), "sentiment_risk_level")


def overview_job(spark: SparkSession, root: str, run_date=DEFAULT_DAY, out: str | None = None) -> DataFrame:
    """The risk overview of ``run_date``: alerts of 30 days, AML and sentiment results of the day before, the rest of the day itself."""
    r = as_date(run_date)
    out = out or run_folder(spark, "customer_overview")
    day = dt.timedelta(days=1)
    customers = read_table(spark, root, "bank_customers")
    clean = pay.load_clean(spark, root, r - ALERT_DAYS * day, r + day)
    alerts = fraud.alerts_from_hits(fraud.rule_hits(clean, customers)).filter(in_days("alert_timestamp", r - ALERT_DAYS * day, r))
    screening = stored_screening(spark, root, r, out)
    rows = risk_overview(customers, alerts, aml.run_daily_alerts(spark, root, r - day), screening, kyc.build_status(spark, root, r, screening),
                         read_table(spark, root, "case_files"), sentiment.run_profiles(spark, root, r - day))
    return spark.read.parquet(sinks.write_snapshot(rows, out, "customer_risk_overview"))


# ---------------------------------------------------------------- reference SQL (DuckDB), R = 2024-03-31

MASTER_SQL = f"""SELECT c.customer_id, c.full_name, c.entity_type, c.segment, c.home_country, c.opened_date, k.last_kyc_update, k.risk_rating, s.sanction_status, c.identity
FROM bank_customers c JOIN ({sanctions.STATUS_UPDATE_SQL}) s ON s.customer_id = c.customer_id
JOIN ({kyc.RATING_UPDATE_SQL}) k ON k.customer_id = c.customer_id"""

OVERVIEW_SQL = f"""WITH f AS (SELECT customer_id, count(*) AS n, max(fraud_score) AS s FROM ({fraud.ALERTS_SQL})
  WHERE alert_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' GROUP BY 1),
a AS (SELECT customer_id, list_sort(list(DISTINCT alert_type)) AS types FROM ({aml.DAILY_ALERTS_SQL}) GROUP BY 1),
o AS (SELECT customer_id, count(*) AS n FROM case_files WHERE regexp_replace(upper(trim(case_status)), '\\s+', '_', 'g') <> 'CLOSED' GROUP BY 1)
SELECT c.customer_id, coalesce(f.n, 0) AS fraud_alerts, f.s AS highest_fraud_score, coalesce(a.types, []) AS aml_alert_types, s.sanction_risk_level,
  k.kyc_status, k.risk_assessment_score AS kyc_risk_score, coalesce(o.n, 0) AS open_cases, p.risk_level AS sentiment_risk_level
FROM bank_customers c LEFT JOIN f USING (customer_id) LEFT JOIN a USING (customer_id) LEFT JOIN ({sanctions.SCREENING_SQL}) s USING (customer_id)
LEFT JOIN ({kyc.STATUS_SQL}) k USING (customer_id) LEFT JOIN o USING (customer_id) LEFT JOIN ({sentiment.PROFILES_SQL}) p USING (customer_id)"""
