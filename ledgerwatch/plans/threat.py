"""Threat intelligence: indicator feed load, incident categories with severity,
new vectors, mitigation and trend, correlation with access anomalies, critical
alerts, run metrics and the landscape summary."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import as_date, clean_upper, date_lit, in_days, on_day, ts_lit
from ledgerwatch.plans import access as ac
from ledgerwatch.session import run_folder
from ledgerwatch.sources import sinks
from ledgerwatch.sources.tables import read_table

DEFAULT_DAY = dt.date(2024, 3, 30)
# Severity labels and their numeric weight.
SEVERITY = {"LOW": 2.5, "MEDIUM": 5.0, "HIGH": 7.5, "CRITICAL": 10.0}
INDICATOR_SCHEMA = ("struct<indicators: array<struct<indicator_id: string, threat_vector: string, "
                    "confidence_score: double, first_seen: string>>>")


def load_indicators(payloads: DataFrame) -> DataFrame:
    """One current row per indicator: the entry of the latest payload (fetched_at,
    fetch_id, then last position). Unparsable bodies are skipped."""
    entries = (payloads.filter(F.col("source") == "THREAT_INTEL")
               .select("fetched_at", "fetch_id", F.from_json("payload", INDICATOR_SCHEMA).alias("j"))
               .select("fetched_at", "fetch_id", F.posexplode("j.indicators").alias("pos", "e"))
               .filter(F.col("e.indicator_id").isNotNull()))
    best = F.max(F.struct("fetched_at", "fetch_id", "pos", "e"))
    return (entries.groupBy(F.col("e.indicator_id").alias("indicator_id")).agg(best.alias("b"))
            .select("indicator_id", F.col("b.e.threat_vector").alias("threat_vector"),
                    F.col("b.e.confidence_score").alias("confidence_score"),
                    F.col("b.e.first_seen").try_cast("timestamp").cast("timestamp_ntz").alias("first_seen")))


def daily_intelligence(incidents: DataFrame, indicators: DataFrame, access_metrics: DataFrame, day) -> DataFrame:
    """Per threat category with incidents on ``day``; ``access_metrics`` holds the
    access job's run metrics, whose unusual-row count is attached to every row."""
    d = as_date(day)
    inc = incidents.withColumn("threat_category", F.coalesce(clean_upper("threat_vector"), F.lit("UNKNOWN")))
    weight = F.create_map(*[x for k, v in SEVERITY.items() for x in (F.lit(k), F.lit(v))])
    today = (inc.filter(on_day("detected_at", d)).groupBy("threat_category")
             .agg(F.count(F.lit(1)).cast("int").alias("incident_count"),
                  F.avg(weight[clean_upper("severity_level")]).alias("avg_severity"),
                  F.count_if(clean_upper("mitigation_status") == "MITIGATED").alias("mitigated")))
    before = (inc.filter(F.col("detected_at") < ts_lit(d)).select("threat_category").distinct()
              .withColumn("seen_before", F.lit(True)))
    week = (inc.filter(in_days("detected_at", d - dt.timedelta(days=7), d - dt.timedelta(days=1)))
            .groupBy("threat_category").agg(F.count(F.lit(1)).alias("week_count")))
    confident = (indicators.filter((F.col("confidence_score") >= 80) & (F.col("first_seen") < ts_lit(d + dt.timedelta(days=1))))
                 .groupBy(F.coalesce(clean_upper("threat_vector"), F.lit("UNKNOWN")).alias("threat_category"))
                 .agg(F.count(F.lit(1)).cast("int").alias("high_confidence_indicators")))
    m = F.coalesce(F.col("week_count"), F.lit(0)) / 7.0
    return (today.join(before, "threat_category", "left").join(week, "threat_category", "left")
            .join(confident, "threat_category", "left")
            .select("threat_category", "incident_count", "avg_severity",
                    F.coalesce(F.col("high_confidence_indicators"), F.lit(0)).alias("high_confidence_indicators"),
                    F.when(F.col("seen_before").isNull(), 1).otherwise(0).cast("int").alias("new_threat_vectors"),
                    (F.lit(100.0) * F.col("mitigated") / F.col("incident_count")).alias("mitigation_effectiveness"),
                    F.when(m > 0, F.lit(100.0) * (F.col("incident_count") - m) / m).alias("trend_score"),
                    date_lit(d).alias("process_date"))
            .join(F.broadcast(access_metrics.select("process_date", F.col("unusual_rows").cast("long")
                                                    .alias("unusual_access_count"))), "process_date", "left")
            .select("threat_category", "incident_count", "avg_severity", "high_confidence_indicators",
                    "new_threat_vectors", "mitigation_effectiveness", "trend_score", "unusual_access_count",
                    "process_date"))


def run_metrics(incidents: DataFrame, indicators: DataFrame, daily: DataFrame, day) -> DataFrame:
    d = as_date(day)
    inc = incidents.filter(on_day("detected_at", d)).agg(F.count(F.lit(1)).alias("incidents"))
    ind = indicators.filter(on_day("first_seen", d)).agg(F.count(F.lit(1)).alias("new_indicators"))
    res = daily.filter(F.col("process_date") == date_lit(d)).agg(
        F.count(F.lit(1)).alias("result_rows"), F.count_if(F.col("avg_severity") >= 8).alias("severe_rows"),
        F.count_if(F.col("new_threat_vectors") > 0).alias("rows_with_new_vectors"))
    return inc.crossJoin(ind).crossJoin(res).select(date_lit(d).alias("process_date"), "incidents", "new_indicators",
                                                    "result_rows", "severe_rows", "rows_with_new_vectors")


def critical_alerts(daily: DataFrame, day, run_date=None) -> DataFrame:
    d = as_date(day)
    r = as_date(run_date) if run_date else d + dt.timedelta(days=1)
    return (daily.filter((F.col("process_date") == date_lit(d)) & (F.col("avg_severity") >= 9))
            .select(F.lit("CRITICAL_THREAT").alias("alert_type"), "threat_category",
                    F.lit("CRITICAL").alias("severity_level"), date_lit(r).alias("alert_date"),
                    F.lit("threat_intel_job").alias("source_job")))


def landscape_summary(daily: DataFrame, day) -> DataFrame:
    d = as_date(day)
    rows = daily.filter(F.col("process_date") == date_lit(d))
    n = F.count(F.lit(1))
    return rows.agg(n.alias("total_threats"),
                    F.when(n > 0, F.count_if(F.col("avg_severity") >= 8)).alias("critical_threats"),
                    F.sum("new_threat_vectors").cast("long").alias("new_vectors"),
                    F.avg("trend_score").alias("trend_score")) \
        .select(date_lit(d).alias("summary_date"), "total_threats", "critical_threats", "new_vectors", "trend_score")


# ---------------------------------------------------------------- queries

def _inputs(spark: SparkSession, root: str, day):
    logs = read_table(spark, root, "security_logs")
    access_metrics = ac.run_metrics(logs, ac.access_patterns(ac.categorize(logs), day), day)
    return (read_table(spark, root, "threat_incidents"),
            load_indicators(read_table(spark, root, "feed_payloads")), access_metrics)


def build_daily(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    incidents, indicators, access_metrics = _inputs(spark, root, day)
    return daily_intelligence(incidents, indicators, access_metrics, day)


def run_indicator_load(spark: SparkSession, root: str) -> DataFrame:
    return load_indicators(read_table(spark, root, "feed_payloads"))


def run_daily(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return build_daily(spark, root, day)


def run_run_metrics(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    incidents, indicators, access_metrics = _inputs(spark, root, day)
    return run_metrics(incidents, indicators, daily_intelligence(incidents, indicators, access_metrics, day), day)


def run_critical_alerts(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return critical_alerts(build_daily(spark, root, day), day)


def run_landscape(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return landscape_summary(build_daily(spark, root, day), day)


def intel_job(spark: SparkSession, root: str, run_date=None, access_metrics: DataFrame | None = None,
              out: str | None = None) -> DataFrame:
    """The whole daily job for D = R − 1; returns the daily rows of D. A missing
    or unparsable feed leaves an empty indicator set and the job goes on."""
    r = as_date(run_date) if run_date else DEFAULT_DAY + dt.timedelta(days=1)
    d = r - dt.timedelta(days=1)
    out = out or run_folder(spark, "threat")
    incidents, indicators, default_metrics = _inputs(spark, root, d)
    access_metrics = access_metrics if access_metrics is not None else default_metrics
    ind_path = sinks.write_snapshot(indicators, out, "threat_indicators")
    indicators = spark.read.parquet(ind_path)
    daily_path = os.path.join(out, "daily_threat_intelligence")
    sinks.write_daily(daily_intelligence(incidents, indicators, access_metrics, d), daily_path, days=[d])
    daily = spark.read.parquet(daily_path).filter(F.col("process_date") == date_lit(d))
    sinks.write_daily(run_metrics(incidents, indicators, daily, d), os.path.join(out, "threat_run_metrics"), days=[d])
    sinks.append_new(spark, critical_alerts(daily, d, r), os.path.join(out, "security_alerts"),
                     ["alert_type", "threat_category", "alert_date"])
    sinks.upsert_table(spark, landscape_summary(daily, d), os.path.join(out, "threat_landscape_summary"),
                       ["summary_date"])
    return daily.select(*daily_intelligence(incidents, indicators, access_metrics, d).columns)


# ---------------------------------------------------------------- reference SQL (DuckDB)

INDICATOR_LOAD_SQL = """
WITH p AS (SELECT * FROM feed_payloads WHERE source = 'THREAT_INTEL' AND json_valid(payload)),
e AS (SELECT fetched_at, fetch_id, generate_subscripts(x, 1) AS pos, unnest(x) AS e FROM (
  SELECT *, from_json(json_extract(payload, '$.indicators'),
    '[{"indicator_id": "VARCHAR", "threat_vector": "VARCHAR", "confidence_score": "DOUBLE", "first_seen": "VARCHAR"}]')
    AS x FROM p))
SELECT e.indicator_id, e.threat_vector, e.confidence_score,
  try_cast(rtrim(e.first_seen, 'Z') AS TIMESTAMP) AS first_seen
FROM (SELECT *, row_number() OVER (PARTITION BY e.indicator_id ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS rn
      FROM e WHERE e.indicator_id IS NOT NULL)
WHERE rn = 1"""

DAILY_SQL = f"""WITH {ac._ACCESS_CTE},
p AS (SELECT * FROM feed_payloads WHERE source = 'THREAT_INTEL' AND json_valid(payload)),
e AS (SELECT fetched_at, fetch_id, generate_subscripts(x, 1) AS pos, unnest(x) AS e FROM (
  SELECT *, from_json(json_extract(payload, '$.indicators'),
    '[{{"indicator_id": "VARCHAR", "threat_vector": "VARCHAR", "confidence_score": "DOUBLE", "first_seen": "VARCHAR"}}]')
    AS x FROM p)),
ind AS (SELECT e.threat_vector, e.confidence_score, try_cast(rtrim(e.first_seen, 'Z') AS TIMESTAMP) AS first_seen
        FROM (SELECT *, row_number() OVER (PARTITION BY e.indicator_id ORDER BY fetched_at DESC, fetch_id DESC, pos DESC)
              AS rn FROM e WHERE e.indicator_id IS NOT NULL) WHERE rn = 1),
inc AS (SELECT *, coalesce(upper(trim(threat_vector)), 'UNKNOWN') AS cat,
          CASE upper(trim(severity_level)) WHEN 'LOW' THEN 2.5 WHEN 'MEDIUM' THEN 5.0 WHEN 'HIGH' THEN 7.5
            WHEN 'CRITICAL' THEN 10.0 END AS sev FROM threat_incidents),
inc_today AS (SELECT cat, count(*) AS n, avg(sev) AS avg_severity,
            count(*) FILTER (WHERE upper(trim(mitigation_status)) = 'MITIGATED') AS mitigated
          FROM inc WHERE detected_at >= TIMESTAMP '2024-03-30' AND detected_at < TIMESTAMP '2024-03-31' GROUP BY cat),
week AS (SELECT cat, count(*) / 7.0 AS m FROM inc
         WHERE detected_at >= TIMESTAMP '2024-03-23' AND detected_at < TIMESTAMP '2024-03-30' GROUP BY cat)
SELECT t.cat AS threat_category, t.n::INT AS incident_count, t.avg_severity,
  (SELECT count(*) FROM ind WHERE coalesce(upper(trim(ind.threat_vector)), 'UNKNOWN') = t.cat
     AND ind.confidence_score >= 80 AND ind.first_seen < TIMESTAMP '2024-03-31')::INT AS high_confidence_indicators,
  CASE WHEN EXISTS (SELECT 1 FROM inc i WHERE i.cat = t.cat AND i.detected_at < TIMESTAMP '2024-03-30') THEN 0 ELSE 1 END
    AS new_threat_vectors,
  100.0 * t.mitigated / t.n AS mitigation_effectiveness,
  CASE WHEN coalesce(w.m, 0) > 0 THEN 100.0 * (t.n - w.m) / w.m END AS trend_score,
  (SELECT count(*) FROM patterns WHERE unusual_access_flag) AS unusual_access_count,
  DATE '2024-03-30' AS process_date
FROM inc_today t LEFT JOIN week w USING (cat)"""

RUN_METRICS_SQL = f"""WITH daily AS ({DAILY_SQL}), ind AS ({INDICATOR_LOAD_SQL})
SELECT DATE '2024-03-30' AS process_date,
  (SELECT count(*) FROM threat_incidents WHERE detected_at >= TIMESTAMP '2024-03-30'
     AND detected_at < TIMESTAMP '2024-03-31') AS incidents,
  (SELECT count(*) FROM ind WHERE first_seen >= TIMESTAMP '2024-03-30' AND first_seen < TIMESTAMP '2024-03-31')
    AS new_indicators,
  (SELECT count(*) FROM daily) AS result_rows,
  (SELECT count(*) FROM daily WHERE avg_severity >= 8) AS severe_rows,
  (SELECT count(*) FROM daily WHERE new_threat_vectors > 0) AS rows_with_new_vectors"""

LANDSCAPE_SQL = f"""WITH daily AS ({DAILY_SQL})
SELECT DATE '2024-03-30' AS summary_date, count(*) AS total_threats,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE avg_severity >= 8) END AS critical_threats,
  sum(new_threat_vectors)::BIGINT AS new_vectors, avg(trend_score) AS trend_score
FROM daily"""

CRITICAL_ALERTS_SQL = f"""WITH daily AS ({DAILY_SQL})
SELECT 'CRITICAL_THREAT' AS alert_type, threat_category, 'CRITICAL' AS severity_level, DATE '2024-03-31' AS alert_date,
  'threat_intel_job' AS source_job FROM daily WHERE avg_severity >= 9"""
