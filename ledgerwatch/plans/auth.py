"""Authentication analytics: login checks, per-user daily metrics with the
address-spread flag, and failure anomalies against a 30-day baseline."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import as_date, clean_upper, date_lit, in_days, on_day
from ledgerwatch.operators.quality import null_check, range_check, with_reasons
from ledgerwatch.session import run_folder
from ledgerwatch.sources import sinks
from ledgerwatch.sources.tables import read_table

DEFAULT_DAY = dt.date(2024, 3, 30)
BASELINE_DAYS = 30


def login_checks(logs: DataFrame) -> DataFrame:
    """AUTH rows with the declared checks: user present, risk score within 0..100."""
    return with_reasons(logs.filter(F.col("log_type") == "AUTH"), [
        null_check("user_id", "MISSING_USER_ID"),
        range_check("risk_score", 0, 100, "RISK_SCORE_RANGE"),
    ])


def valid_logins(logs: DataFrame) -> DataFrame:
    return login_checks(logs).filter("is_valid").withColumn("auth_result", clean_upper("auth_result"))


def daily_metrics(logins: DataFrame, day) -> DataFrame:
    """Per user on ``day``: attempts, successes, failures, mean risk, devices,
    more than one /16 address prefix, failure rate."""
    d = as_date(day)
    failed = F.col("auth_result").isin("FAILURE", "LOCKED")
    return (logins.filter(on_day("event_time", d)).groupBy("user_id")
            .agg(F.count(F.lit(1)).cast("int").alias("total_attempts"),
                 F.count_if(F.col("auth_result") == "SUCCESS").cast("int").alias("successful_auths"),
                 F.count_if(failed).cast("int").alias("failed_auths"),
                 F.avg("risk_score").alias("avg_risk_score"),
                 F.count_distinct("device_fingerprint").cast("int").alias("unique_devices"),
                 (F.count_distinct(F.substring_index("ip_address", ".", 2)) > 1).alias("geo_variance_flag"))
            .withColumn("failure_rate", F.col("failed_auths") / F.col("total_attempts"))
            .withColumn("process_date", date_lit(d)))


def failure_anomalies(logins: DataFrame, day, days: int = BASELINE_DAYS) -> DataFrame:
    """Failures on ``day`` above the mean + 3 sample deviations of the previous
    ``days`` daily counts (days without logins count 0)."""
    d = as_date(day)
    failed = F.col("auth_result").isin("FAILURE", "LOCKED")
    today = logins.filter(on_day("event_time", d)).groupBy("user_id") \
        .agg(F.count_if(failed).cast("int").alias("failed_auths"))
    history = (logins.filter(in_days("event_time", d - dt.timedelta(days=days), d - dt.timedelta(days=1)))
               .groupBy("user_id", F.to_date("event_time").alias("day")).agg(F.count_if(failed).alias("f"))
               .groupBy("user_id").agg(F.sum("f").alias("s"), F.sum(F.col("f") * F.col("f")).alias("q")))
    s, q = F.coalesce(F.col("s"), F.lit(0)).cast("double"), F.coalesce(F.col("q"), F.lit(0)).cast("double")
    mean = s / days
    std = F.sqrt(F.greatest(F.lit(0.0), (q - s * s / days) / (days - 1)))
    return (today.join(history, "user_id", "left")
            .select("user_id", "failed_auths", mean.alias("baseline_mean"), std.alias("baseline_stddev"))
            .withColumn("is_anomaly", F.col("failed_auths") > F.col("baseline_mean") + 3 * F.col("baseline_stddev")))


# ---------------------------------------------------------------- queries

def run_daily(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return daily_metrics(valid_logins(read_table(spark, root, "security_logs")), day)


def run_anomalies(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return failure_anomalies(valid_logins(read_table(spark, root, "security_logs")), day)


def analytics_job(spark: SparkSession, root: str, run_date=None, out: str | None = None) -> DataFrame:
    """The whole daily job for D = R − 1; returns the daily rows of D."""
    r = as_date(run_date) if run_date else DEFAULT_DAY + dt.timedelta(days=1)
    d = r - dt.timedelta(days=1)
    out = out or run_folder(spark, "auth")
    checked = login_checks(read_table(spark, root, "security_logs"))
    checked.filter(~F.col("is_valid")).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    day_rows = checked.filter(on_day("event_time", d))
    day_rows.agg(F.count(F.lit(1)).alias("record_count"),
                 F.round(F.try_divide(F.count_if("is_valid") * F.lit(100.0), F.count(F.lit(1)).cast("double")), 2)
                 .alias("clean_pct")).withColumn("process_date", date_lit(d)) \
        .write.mode("overwrite").parquet(os.path.join(out, "quality_report"))
    logins = checked.filter("is_valid").withColumn("auth_result", clean_upper("auth_result"))
    daily_path = os.path.join(out, "daily_auth_analytics")
    sinks.write_daily(daily_metrics(logins, d), daily_path, days=[d])
    failure_anomalies(logins, d).write.mode("overwrite").parquet(os.path.join(out, "auth_failure_anomalies"))
    return spark.read.parquet(daily_path).filter(F.col("process_date") == date_lit(d)) \
        .select(*daily_metrics(logins, d).columns)


# ---------------------------------------------------------------- reference SQL (DuckDB), D = 2024-03-30

_AUTH_CTE = """a AS (
  SELECT *, upper(trim(auth_result)) AS ar FROM security_logs
  WHERE log_type = 'AUTH' AND user_id IS NOT NULL AND (risk_score IS NULL OR risk_score BETWEEN 0 AND 100)),
today AS (
  SELECT user_id, count(*)::INT AS total_attempts, count(*) FILTER (WHERE ar = 'SUCCESS')::INT AS successful_auths,
    count(*) FILTER (WHERE ar IN ('FAILURE', 'LOCKED'))::INT AS failed_auths, avg(risk_score) AS avg_risk_score,
    count(DISTINCT device_fingerprint)::INT AS unique_devices,
    count(DISTINCT split_part(ip_address, '.', 1) || '.' || split_part(ip_address, '.', 2)) > 1 AS geo_variance_flag
  FROM a WHERE event_time >= TIMESTAMP '2024-03-30' AND event_time < TIMESTAMP '2024-03-31' GROUP BY user_id)"""

DAILY_SQL = f"""WITH {_AUTH_CTE}
SELECT *, failed_auths / total_attempts AS failure_rate, DATE '2024-03-30' AS process_date FROM today"""

# Thirty daily counts per user, zeros filled in, with the sample deviation.
ANOMALIES_SQL = f"""WITH {_AUTH_CTE},
days AS (SELECT CAST(unnest(range(DATE '2024-02-29', DATE '2024-03-30', INTERVAL 1 DAY)) AS DATE) AS d),
hist AS (
  SELECT user_id, CAST(event_time AS DATE) AS d, count(*) FILTER (WHERE ar IN ('FAILURE', 'LOCKED')) AS f
  FROM a WHERE event_time >= TIMESTAMP '2024-02-29' AND event_time < TIMESTAMP '2024-03-30' GROUP BY ALL),
series AS (
  SELECT t.user_id, coalesce(h.f, 0) AS f FROM today t CROSS JOIN days LEFT JOIN hist h ON h.user_id = t.user_id AND h.d = days.d),
stats AS (SELECT user_id, avg(f) AS m, stddev_samp(f) AS s FROM series GROUP BY user_id)
SELECT t.user_id, t.failed_auths, s.m AS baseline_mean, s.s AS baseline_stddev, t.failed_auths > s.m + 3 * s.s AS is_anomaly
FROM today t JOIN stats s USING (user_id)"""
