"""Access patterns: resource categories, per user and category daily metrics,
unusual-access and privilege-escalation flags, run metrics and alerts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import as_date, date_lit, epoch_micros, in_days, on_day, ts_lit
from ledgerwatch.session import run_folder
from ledgerwatch.sources import sinks
from ledgerwatch.sources.tables import read_table

DEFAULT_DAY = dt.date(2024, 3, 30)
# Middle part of a resource id (RS-<part>-nnn) and the category it belongs to.
RESOURCE_CATEGORIES = {
    "DB": "DATA", "CORE": "CORE_BANKING", "HR": "HR", "TREASURY": "FINANCE",
    "SWIFT": "PAYMENTS", "CRM": "CUSTOMER_DATA", "ADMIN": "ADMINISTRATION",
}


def categorize(logs: DataFrame, categories: dict[str, str] | None = None) -> DataFrame:
    """ACCESS rows with a user and a resource, with their resource category (OTHER by default)."""
    categories = categories or RESOURCE_CATEGORIES
    part = F.regexp_extract("resource_id", r"^RS-(.*)-[^-]*$", 1)
    lookup = F.create_map(*[x for k, v in categories.items() for x in (F.lit(k), F.lit(v))])
    return (logs.filter((F.col("log_type") == "ACCESS") & F.col("user_id").isNotNull()
                        & F.col("resource_id").isNotNull())
            .withColumn("resource_category", F.coalesce(lookup[part], F.lit("OTHER"))))


def access_patterns(access: DataFrame, day, history_days: int = 30) -> DataFrame:
    """Per user and category on ``day``: frequency, mean session, off-hours count,
    unusual access (category unseen in the previous 30 days) and escalation
    (a granted privilege above every earlier granted one of the user)."""
    d = as_date(day)
    today = access.filter(on_day("event_time", d))
    granted = F.when(F.col("access_granted"), F.col("privilege_level"))
    prior_max = (access.filter(F.col("event_time") < ts_lit(d)).groupBy("user_id")
                 .agg(F.max(granted).alias("prior_max")))
    # Earlier rows of the same day, split by hour so a busy account spreads over
    # 24 tasks: the maximum of earlier hours (a prefix over at most 24 hourly
    # rows) and a running maximum over strictly earlier times within the hour.
    today = today.withColumn("hour", F.hour("event_time"))
    hourly = today.groupBy("user_id", "hour").agg(F.max(granted).alias("hour_max"))
    before_hour = hourly.withColumn("earlier_hours", F.max("hour_max").over(
        Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)))
    w = (Window.partitionBy("user_id", "hour").orderBy(epoch_micros("event_time"))
         .rangeBetween(Window.unboundedPreceding, -1))
    flagged = (today.withColumn("in_hour", F.max(granted).over(w))
               .join(before_hour.select("user_id", "hour", "earlier_hours"), ["user_id", "hour"], "left")
               .join(prior_max, "user_id", "left")
               .withColumn("earlier", F.greatest("prior_max", "earlier_hours", "in_hour"))
               .withColumn("escalates", F.coalesce(F.col("access_granted") & (F.col("privilege_level") > F.col("earlier")),
                                                   F.lit(False))))
    seen = (access.filter(in_days("event_time", d - dt.timedelta(days=history_days), d - dt.timedelta(days=1)))
            .select("user_id", "resource_category").distinct().withColumn("seen", F.lit(True)))
    off_hours = (F.dayofweek("event_time").isin(1, 7) | (F.hour("event_time") < 8) | (F.hour("event_time") >= 18))
    return (flagged.groupBy("user_id", "resource_category")
            .agg(F.count(F.lit(1)).cast("int").alias("access_frequency"),
                 F.avg("session_duration").alias("avg_session_duration"),
                 F.max("escalates").alias("privilege_escalation_flag"),
                 F.count_if(off_hours).cast("int").alias("off_hours_access_count"))
            .join(seen, ["user_id", "resource_category"], "left")
            .select("user_id", "resource_category", "access_frequency", "avg_session_duration",
                    F.col("seen").isNull().alias("unusual_access_flag"), "privilege_escalation_flag",
                    "off_hours_access_count", date_lit(d).alias("process_date")))


def run_metrics(logs: DataFrame, patterns: DataFrame, day) -> DataFrame:
    d = as_date(day)
    src = logs.filter((F.col("log_type") == "ACCESS") & on_day("event_time", d)) \
        .agg(F.count(F.lit(1)).alias("source_events"))
    res = patterns.filter(F.col("process_date") == date_lit(d)) \
        .agg(F.count(F.lit(1)).alias("result_rows"), F.count_if("unusual_access_flag").alias("unusual_rows"))
    return src.crossJoin(res).select(date_lit(d).alias("process_date"), "source_events", "result_rows", "unusual_rows")


def escalation_alerts(patterns: DataFrame, day, run_date=None) -> DataFrame:
    d = as_date(day)
    r = as_date(run_date) if run_date else d + dt.timedelta(days=1)
    return (patterns.filter((F.col("process_date") == date_lit(d)) & F.col("privilege_escalation_flag"))
            .select(F.lit("PRIVILEGE_ESCALATION").alias("alert_type"), F.col("user_id").alias("customer_id"),
                    "resource_category", date_lit(r).alias("alert_date"),
                    F.lit("access_pattern_job").alias("source_job")))


# ---------------------------------------------------------------- queries

def build_patterns(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return access_patterns(categorize(read_table(spark, root, "security_logs")), day)


def run_patterns(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return build_patterns(spark, root, day)


def run_run_metrics(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return run_metrics(read_table(spark, root, "security_logs"), build_patterns(spark, root, day), day)


def run_escalation_alerts(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return escalation_alerts(build_patterns(spark, root, day), day)


def pattern_job(spark: SparkSession, root: str, run_date=None, out: str | None = None) -> DataFrame:
    """The whole daily job for D = R − 1; returns the daily rows of D."""
    r = as_date(run_date) if run_date else DEFAULT_DAY + dt.timedelta(days=1)
    d = r - dt.timedelta(days=1)
    out = out or run_folder(spark, "access")
    logs = read_table(spark, root, "security_logs")
    daily_path = os.path.join(out, "daily_access_patterns")
    sinks.write_daily(access_patterns(categorize(logs), d), daily_path, days=[d])
    patterns = spark.read.parquet(daily_path).filter(F.col("process_date") == date_lit(d))
    sinks.write_daily(run_metrics(logs, patterns, d), os.path.join(out, "access_run_metrics"), days=[d])
    sinks.append_new(spark, escalation_alerts(patterns, d, r), os.path.join(out, "security_alerts"),
                     ["alert_type", "customer_id", "resource_category", "alert_date"])
    return patterns.select(*access_patterns(categorize(logs), d).columns)


# ---------------------------------------------------------------- reference SQL (DuckDB), D = 2024-03-30

_ACCESS_CTE = """acc AS (
  SELECT *, CASE regexp_extract(resource_id, '^RS-(.*)-[^-]*$', 1) WHEN 'DB' THEN 'DATA' WHEN 'CORE' THEN 'CORE_BANKING'
      WHEN 'HR' THEN 'HR' WHEN 'TREASURY' THEN 'FINANCE' WHEN 'SWIFT' THEN 'PAYMENTS' WHEN 'CRM' THEN 'CUSTOMER_DATA'
      WHEN 'ADMIN' THEN 'ADMINISTRATION' ELSE 'OTHER' END AS resource_category
  FROM security_logs WHERE log_type = 'ACCESS' AND user_id IS NOT NULL AND resource_id IS NOT NULL),
today AS (
  SELECT t.*, coalesce(t.access_granted AND t.privilege_level > (
      SELECT max(e.privilege_level) FROM acc e
      WHERE e.user_id = t.user_id AND e.access_granted AND e.event_time < t.event_time), false) AS esc
  FROM acc t WHERE t.event_time >= TIMESTAMP '2024-03-30' AND t.event_time < TIMESTAMP '2024-03-31'),
patterns AS (
  SELECT user_id, resource_category, count(*)::INT AS access_frequency, avg(session_duration) AS avg_session_duration,
    NOT EXISTS (SELECT 1 FROM acc h WHERE h.user_id = today.user_id AND h.resource_category = today.resource_category
                AND h.event_time >= TIMESTAMP '2024-02-29' AND h.event_time < TIMESTAMP '2024-03-30') AS unusual_access_flag,
    bool_or(esc) AS privilege_escalation_flag,
    count(*) FILTER (WHERE dayofweek(event_time) IN (0, 6) OR hour(event_time) < 8 OR hour(event_time) >= 18)::INT
      AS off_hours_access_count,
    DATE '2024-03-30' AS process_date
  FROM today GROUP BY user_id, resource_category)"""

PATTERNS_SQL = f"WITH {_ACCESS_CTE} SELECT * FROM patterns"
RUN_METRICS_SQL = f"""WITH {_ACCESS_CTE}
SELECT DATE '2024-03-30' AS process_date,
  (SELECT count(*) FROM security_logs WHERE log_type = 'ACCESS' AND event_time >= TIMESTAMP '2024-03-30'
     AND event_time < TIMESTAMP '2024-03-31') AS source_events,
  (SELECT count(*) FROM patterns) AS result_rows,
  (SELECT count(*) FROM patterns WHERE unusual_access_flag) AS unusual_rows"""
ESCALATION_ALERTS_SQL = f"""WITH {_ACCESS_CTE}
SELECT 'PRIVILEGE_ESCALATION' AS alert_type, user_id AS customer_id, resource_category, DATE '2024-03-31' AS alert_date,
  'access_pattern_job' AS source_job FROM patterns WHERE privilege_escalation_flag"""
