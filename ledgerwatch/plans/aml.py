"""Anti-money-laundering daily job: input profile, THRESHOLD and STRUCTURING
rules, transaction patterns, risk scores, the daily alert table, run metrics,
threshold transaction reports and the false-positive rate.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import (
    as_date, clean_upper, date_lit, in_days, on_day, pct, split_list, tier,
)
from ledgerwatch.operators.frames import trailing_sums
from ledgerwatch.plans import payments as pay
from ledgerwatch.session import run_folder
from ledgerwatch.sources import sinks
from ledgerwatch.sources.tables import read_table

DEFAULT_DAY = dt.date(2024, 3, 30)
THRESHOLD = 10_000
STRUCTURING_MIN_COUNT = 3
DAY_US = 86_400 * 1_000_000


def input_profile(payments: DataFrame, customers: DataFrame, day) -> DataFrame:
    """Raw transactions on ``day`` (repeats and invalid rows included) and customers
    with a KYC update in the last 30 days."""
    d = as_date(day)
    tx = payments.filter(on_day("transaction_timestamp", d)).agg(F.count(F.lit(1)).alias("transactions"))
    active = (customers.filter(F.col("last_kyc_update") >= date_lit(d - dt.timedelta(days=30)))
              .agg(F.count_distinct("customer_id").alias("active_customers")))
    return tx.crossJoin(active).select(date_lit(d).alias("process_date"), "transactions", "active_customers")


def rule_alerts(clean: DataFrame, day, threshold: float = THRESHOLD,
                min_count: int = STRUCTURING_MIN_COUNT, window_us: int = DAY_US, last=None) -> DataFrame:
    """THRESHOLD (amount >= threshold) and STRUCTURING (a smaller amount whose
    trailing 24 hours of smaller amounts, itself included, count >= min_count and
    total >= threshold) for payments on the days from ``day`` to ``last``."""
    d = as_date(day)
    days = in_days("transaction_timestamp", d, last or d)
    cols = ["transaction_id", "customer_id", "transaction_amount", "transaction_timestamp"]
    big = (clean.filter(days & (F.col("transaction_amount") >= threshold))
           .select(*cols).withColumn("alert_type", F.lit("THRESHOLD")))
    small = clean.filter((F.col("transaction_amount") < threshold)
                         & in_days("transaction_timestamp", d - dt.timedelta(days=1), last or d)).select(*cols)
    framed = trailing_sums(small, "customer_id", "transaction_timestamp", {"24": window_us},
                           {"n": F.lit(1), "s": F.col("transaction_amount")})
    structuring = (framed.filter(days & (F.col("n24") >= min_count) & (F.col("s24") >= threshold))
                   .select(*cols).withColumn("alert_type", F.lit("STRUCTURING")))
    return big.unionByName(structuring).select(
        "transaction_id", "customer_id", "alert_type", "transaction_amount", "transaction_timestamp")


def transaction_patterns(clean: DataFrame, day, last=None) -> DataFrame:
    """FAN_OUT (>= 5 counterparties), MULTI_ORIGIN (>= 3 origins), ROUND_AMOUNTS
    (at least half are multiples of 100), else NORMAL, per customer and ``process_date``."""
    per = (clean.filter(in_days("transaction_timestamp", day, last or day))
           .groupBy("customer_id", F.to_date("transaction_timestamp").alias("process_date"))
           .agg(F.count(F.lit(1)).alias("payments"),
                F.count_distinct("counterparty_id").alias("counterparties"),
                F.count_distinct(clean_upper("geographic_origin")).alias("origins"),
                F.count_if(F.col("transaction_amount") % 100 == 0).alias("round_payments")))
    pattern = (F.when(F.col("counterparties") >= 5, "FAN_OUT")
               .when(F.col("origins") >= 3, "MULTI_ORIGIN")
               .when(F.col("round_payments") * 2 >= F.col("payments"), "ROUND_AMOUNTS")
               .otherwise("NORMAL"))
    return per.select("customer_id", pattern.alias("transaction_pattern"), "payments",
                      "counterparties", "origins", "round_payments", "process_date")


def daily_alerts(alerts: DataFrame, patterns: DataFrame, clean: DataFrame, day, last=None) -> DataFrame:
    """The daily alert table: one row per customer, alert type and day from ``day`` to ``last``."""
    keys = ["customer_id", "process_date"]
    on = F.to_date("transaction_timestamp").alias("process_date")
    indicators = (clean.filter(in_days("transaction_timestamp", day, last or day))
                  .groupBy("customer_id", on)
                  .agg(F.max(F.size(split_list("risk_indicators")) > 0).alias("has_indicator")))
    per_type = (alerts.groupBy("customer_id", on, "alert_type")
                .agg(F.max("transaction_amount").alias("transaction_amount")))
    per_customer = (alerts.groupBy("customer_id", on)
                    .agg(F.max(F.col("alert_type") == "THRESHOLD").alias("has_threshold"),
                         F.max(F.col("alert_type") == "STRUCTURING").alias("has_structuring")))
    scored = (per_type.join(per_customer, keys)
              .join(patterns.select(*keys, "transaction_pattern"), keys, "left")
              .join(indicators, keys, "left"))
    risk = F.least(F.lit(100.0),
                   F.when(F.col("has_threshold"), 40).otherwise(0)
                   + F.when(F.col("has_structuring"), 50).otherwise(0)
                   + F.when(F.coalesce(F.col("transaction_pattern") != "NORMAL", F.lit(False)), 20).otherwise(0)
                   + F.when(F.coalesce(F.col("has_indicator"), F.lit(False)), 10).otherwise(0)).cast("double")
    severity = tier(F.col("risk_score"), [(80, "HIGH"), (50, "MEDIUM")], "LOW")
    return (scored.withColumn("risk_score", risk)
            .withColumn("alert_severity", severity)
            .select("customer_id", "alert_type", "alert_severity", "transaction_pattern", "risk_score",
                    F.lit("OPEN").alias("investigation_status"),
                    ((F.col("alert_type") == "THRESHOLD") | (F.col("alert_severity") == "HIGH"))
                    .alias("regulatory_reportable"),
                    F.col("process_date").alias("alert_date"),
                    F.col("transaction_amount").cast("decimal(15,2)").alias("transaction_amount"),
                    "process_date"))


def run_metrics(daily: DataFrame, day) -> DataFrame:
    d = as_date(day)
    return (daily.filter(F.col("process_date") == date_lit(d))
            .agg(F.count(F.lit(1)).alias("total_alerts"),
                 F.count_if(F.col("alert_severity") == "HIGH").alias("high_severity"),
                 F.count_if(F.col("regulatory_reportable")).alias("reportable"),
                 F.count_if(F.col("alert_type") == "STRUCTURING").alias("structuring"))
            .select(date_lit(d).alias("process_date"), "*"))


def threshold_reports(daily: DataFrame, day, run_date=None, threshold: float = THRESHOLD) -> DataFrame:
    """One TTR per customer with a THRESHOLD alert of at least ``threshold`` on ``day``."""
    d = as_date(day)
    r = as_date(run_date) if run_date else d + dt.timedelta(days=1)
    return (daily.filter((F.col("process_date") == date_lit(d)) & (F.col("alert_type") == "THRESHOLD")
                         & (F.col("transaction_amount") >= threshold))
            .groupBy("customer_id").agg(F.max("transaction_amount").alias("transaction_amount"))
            .select(F.lit("TTR").alias("report_type"), "customer_id",
                    F.col("transaction_amount").cast("decimal(15,2)").alias("transaction_amount"),
                    date_lit(r).alias("report_date"),
                    date_lit(r + dt.timedelta(days=10)).alias("due_date"),
                    F.lit("PENDING").alias("status")))


def false_positive_rate(history: DataFrame, day, days: int = 30) -> DataFrame:
    """100 × FALSE_POSITIVE / all alerts with process_date in [day − days, day]."""
    d = as_date(day)
    recent = history.filter((F.col("process_date") >= date_lit(d - dt.timedelta(days=days)))
                            & (F.col("process_date") <= date_lit(d)))
    return recent.agg(pct(F.count_if(F.col("investigation_status") == "FALSE_POSITIVE"),
                          F.count(F.lit(1))).alias("false_positive_rate")) \
        .select(date_lit(d).alias("process_date"), "false_positive_rate")


# ---------------------------------------------------------------- queries

def _day_inputs(spark: SparkSession, root: str, day):
    """Clean payments of the day and the day before (the structuring look-back)."""
    d = as_date(day)
    return pay.load_clean(spark, root, d - dt.timedelta(days=1), d + dt.timedelta(days=1))


def run_input_profile(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return input_profile(read_table(spark, root, "payment_events"),
                         read_table(spark, root, "bank_customers"), day)


def run_rule_alerts(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return rule_alerts(_day_inputs(spark, root, day), day)


def run_transaction_patterns(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return transaction_patterns(_day_inputs(spark, root, day), day).drop("process_date")


def build_daily_alerts(clean: DataFrame, day, last=None) -> DataFrame:
    return daily_alerts(rule_alerts(clean, day, last=last), transaction_patterns(clean, day, last), clean, day, last)


def run_daily_alerts(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return build_daily_alerts(_day_inputs(spark, root, day), day)


def run_run_metrics(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return run_metrics(run_daily_alerts(spark, root, day), day)


def run_threshold_reports(spark: SparkSession, root: str, day=DEFAULT_DAY, run_date=None) -> DataFrame:
    return threshold_reports(run_daily_alerts(spark, root, day), day, run_date)


def run_false_positive_rate(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return false_positive_rate(run_daily_alerts(spark, root, day), day)


def monitoring_job(spark: SparkSession, root: str, run_date=None, out: str | None = None) -> DataFrame:
    """The whole daily job for D = R − 1; returns the daily alert rows of D.

    Writes below ``out`` (a fresh folder under the shared checkpoint folder by
    default): quarantine, daily table, run metrics, threshold reports (no
    repeats on rerun) and the false-positive rate. An empty day writes nothing.
    """
    r = as_date(run_date) if run_date else DEFAULT_DAY + dt.timedelta(days=1)
    d = r - dt.timedelta(days=1)
    out = out or run_folder(spark, "aml")
    raw = read_table(spark, root, "payment_events")
    profile = input_profile(raw, read_table(spark, root, "bank_customers"), d).first()
    if profile["transactions"] == 0:
        return spark.createDataFrame([], build_daily_alerts(pay.clean_payments(raw), d).schema)
    validated = pay.validate(raw)
    validated.filter(~F.col("is_valid")).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    clean = pay.dedup_latest(validated.filter("is_valid").select(*pay.CLEAN_COLUMNS))
    daily_path = os.path.join(out, "daily_aml_alerts")
    sinks.write_daily(build_daily_alerts(clean, d), daily_path, days=[d])
    daily = spark.read.parquet(daily_path)
    day_rows = daily.filter(F.col("process_date") == date_lit(d))
    sinks.write_daily(run_metrics(day_rows, d), os.path.join(out, "aml_run_metrics"), days=[d])
    sinks.append_new(spark, threshold_reports(day_rows, d, r), os.path.join(out, "regulatory_reports"),
                     ["report_type", "customer_id", "report_date"])
    sinks.write_daily(false_positive_rate(daily, d), os.path.join(out, "aml_false_positive_rate"), days=[d])
    return day_rows.select(*build_daily_alerts(clean, d).columns)


# ---------------------------------------------------------------- reference SQL (DuckDB), D = 2024-03-30

INPUT_PROFILE_SQL = """
SELECT DATE '2024-03-30' AS process_date,
  (SELECT count(*) FROM payment_events WHERE transaction_timestamp >= TIMESTAMP '2024-03-30'
     AND transaction_timestamp < TIMESTAMP '2024-03-31') AS transactions,
  (SELECT count(DISTINCT customer_id) FROM bank_customers WHERE last_kyc_update >= DATE '2024-02-29') AS active_customers
"""

# Rule alerts through a self-join over the trailing 24 hours, independent of the window plan.
_RULE_ALERTS_CTE = f"""{pay.CLEAN_PAYMENTS_CTE},
small AS (SELECT * FROM clean WHERE transaction_amount < 10000),
alerts AS (
  SELECT transaction_id, customer_id, 'THRESHOLD' AS alert_type, transaction_amount, transaction_timestamp
  FROM clean WHERE transaction_amount >= 10000
    AND transaction_timestamp >= TIMESTAMP '2024-03-30' AND transaction_timestamp < TIMESTAMP '2024-03-31'
  UNION ALL
  SELECT s.transaction_id, s.customer_id, 'STRUCTURING', s.transaction_amount, s.transaction_timestamp
  FROM small s JOIN small o ON o.customer_id = s.customer_id
    AND o.transaction_timestamp > s.transaction_timestamp - INTERVAL 24 HOUR
    AND o.transaction_timestamp <= s.transaction_timestamp
  WHERE s.transaction_timestamp >= TIMESTAMP '2024-03-30' AND s.transaction_timestamp < TIMESTAMP '2024-03-31'
  GROUP BY s.transaction_id, s.customer_id, s.transaction_amount, s.transaction_timestamp
  HAVING count(*) >= 3 AND sum(o.transaction_amount) >= 10000),
patterns AS (
  SELECT customer_id,
    CASE WHEN count(DISTINCT counterparty_id) >= 5 THEN 'FAN_OUT'
         WHEN count(DISTINCT upper(trim(geographic_origin))) >= 3 THEN 'MULTI_ORIGIN'
         WHEN 2 * count(*) FILTER (WHERE transaction_amount % 100 = 0) >= count(*) THEN 'ROUND_AMOUNTS'
         ELSE 'NORMAL' END AS transaction_pattern,
    count(*) AS payments, count(DISTINCT counterparty_id) AS counterparties,
    count(DISTINCT upper(trim(geographic_origin))) AS origins,
    count(*) FILTER (WHERE transaction_amount % 100 = 0) AS round_payments
  FROM clean WHERE transaction_timestamp >= TIMESTAMP '2024-03-30' AND transaction_timestamp < TIMESTAMP '2024-03-31'
  GROUP BY customer_id),
indicators AS (
  SELECT customer_id, bool_or(len(list_filter(list_transform(string_split(coalesce(risk_indicators, ''), ','),
                                                             lambda x: trim(x)), lambda x: x <> '')) > 0) AS has_indicator
  FROM clean WHERE transaction_timestamp >= TIMESTAMP '2024-03-30' AND transaction_timestamp < TIMESTAMP '2024-03-31'
  GROUP BY customer_id),
scored AS (
  SELECT a.customer_id, a.alert_type, max(a.transaction_amount) AS transaction_amount
  FROM alerts a GROUP BY a.customer_id, a.alert_type),
per_customer AS (
  SELECT customer_id, bool_or(alert_type = 'THRESHOLD') AS has_threshold,
         bool_or(alert_type = 'STRUCTURING') AS has_structuring
  FROM alerts GROUP BY customer_id),
daily AS (
  SELECT s.customer_id, s.alert_type, p.transaction_pattern, s.transaction_amount,
    least(100, CASE WHEN c.has_threshold THEN 40 ELSE 0 END + CASE WHEN c.has_structuring THEN 50 ELSE 0 END
               + CASE WHEN coalesce(p.transaction_pattern <> 'NORMAL', false) THEN 20 ELSE 0 END
               + CASE WHEN coalesce(i.has_indicator, false) THEN 10 ELSE 0 END)::DOUBLE AS risk_score
  FROM scored s JOIN per_customer c USING (customer_id)
  LEFT JOIN patterns p USING (customer_id) LEFT JOIN indicators i USING (customer_id)),
daily_table AS (
  SELECT customer_id, alert_type,
    CASE WHEN risk_score >= 80 THEN 'HIGH' WHEN risk_score >= 50 THEN 'MEDIUM' ELSE 'LOW' END AS alert_severity,
    transaction_pattern, risk_score, 'OPEN' AS investigation_status,
    alert_type = 'THRESHOLD' OR risk_score >= 80 AS regulatory_reportable,
    DATE '2024-03-30' AS alert_date, transaction_amount, DATE '2024-03-30' AS process_date
  FROM daily)"""

RULE_ALERTS_SQL = f"WITH {_RULE_ALERTS_CTE} SELECT * FROM alerts"
TRANSACTION_PATTERNS_SQL = f"WITH {_RULE_ALERTS_CTE} SELECT * FROM patterns"
DAILY_ALERTS_SQL = f"WITH {_RULE_ALERTS_CTE} SELECT * FROM daily_table"
RUN_METRICS_SQL = f"""WITH {_RULE_ALERTS_CTE}
SELECT DATE '2024-03-30' AS process_date, count(*) AS total_alerts,
  count(*) FILTER (WHERE alert_severity = 'HIGH') AS high_severity,
  count(*) FILTER (WHERE regulatory_reportable) AS reportable,
  count(*) FILTER (WHERE alert_type = 'STRUCTURING') AS structuring
FROM daily_table"""
THRESHOLD_REPORTS_SQL = f"""WITH {_RULE_ALERTS_CTE}
SELECT 'TTR' AS report_type, customer_id, max(transaction_amount) AS transaction_amount,
  DATE '2024-03-31' AS report_date, DATE '2024-04-10' AS due_date, 'PENDING' AS status
FROM daily_table WHERE alert_type = 'THRESHOLD' AND transaction_amount >= 10000 GROUP BY customer_id"""
FALSE_POSITIVE_RATE_SQL = f"""WITH {_RULE_ALERTS_CTE}
SELECT DATE '2024-03-30' AS process_date,
  round(100.0 * count(*) FILTER (WHERE investigation_status = 'FALSE_POSITIVE') / nullif(count(*), 0), 2)
    AS false_positive_rate
FROM daily_table"""
