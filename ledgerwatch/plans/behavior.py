"""Behaviour profiles: 30-day baselines of typical hours, places and amounts,
daily deviation scores, risk categories and actions, alerts, baseline refresh
and the shared security alert feed."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import as_date, date_lit, in_days, on_day, tier
from ledgerwatch.plans import access as ac
from ledgerwatch.plans import threat as th
from ledgerwatch.session import run_folder
from ledgerwatch.sources import sinks
from ledgerwatch.sources.tables import read_table

DEFAULT_DAY = dt.date(2024, 3, 30)
TYPICAL_SHARE = 0.10
BASELINE_DAYS = 30


def activities(logs: DataFrame) -> DataFrame:
    return (logs.filter((F.col("log_type") == "ACTIVITY") & F.col("user_id").isNotNull())
            .withColumn("hour", F.hour("event_time"))
            .withColumn("place", F.trim("location")))


def _typical(rows: DataFrame, share: float = TYPICAL_SHARE) -> DataFrame:
    """Per user: hours and places holding at least ``share`` of the user's rows."""
    n = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    hours = (rows.groupBy("user_id", "hour").agg(F.count(F.lit(1)).alias("c")).join(n, "user_id")
             .filter(F.col("c") >= F.lit(share) * F.col("n"))
             .groupBy("user_id").agg(F.array_sort(F.collect_list("hour")).alias("typical_hours")))
    places = (rows.filter(F.col("place").isNotNull())
              .groupBy("user_id", "place").agg(F.count(F.lit(1)).alias("c")).join(n, "user_id")
              .filter(F.col("c") >= F.lit(share) * F.col("n"))
              .groupBy("user_id").agg(F.array_sort(F.collect_list("place")).alias("typical_locations")))
    empty_int, empty_str = F.array().cast("array<int>"), F.array().cast("array<string>")
    return (n.join(hours, "user_id", "left").join(places, "user_id", "left")
            .select("user_id", "n", F.coalesce("typical_hours", empty_int).alias("typical_hours"),
                    F.coalesce("typical_locations", empty_str).alias("typical_locations")))


def baselines(acts: DataFrame, day, days: int = BASELINE_DAYS) -> DataFrame:
    """Per user over the previous ``days`` days: typical hours and places, amount
    mean and sample deviation, event count."""
    d = as_date(day)
    hist = acts.filter(in_days("event_time", d - dt.timedelta(days=days), d - dt.timedelta(days=1)))
    amounts = hist.groupBy("user_id").agg(F.avg(F.col("transaction_amount").cast("double")).alias("amount_mean"),
                                          F.stddev_samp(F.col("transaction_amount").cast("double"))
                                          .alias("amount_stddev"))
    return (_typical(hist).join(amounts, "user_id")
            .select("user_id", date_lit(d).alias("baseline_date"), "typical_hours", "typical_locations",
                    "amount_mean", "amount_stddev", F.col("n").cast("int").alias("event_count")))


def profiles(acts: DataFrame, base: DataFrame, day) -> DataFrame:
    """Per user active on ``day``: deviation from the baseline and what to do about it."""
    d = as_date(day)
    today = acts.filter(on_day("event_time", d))
    b = base.select("user_id", F.col("typical_hours").alias("b_hours"), F.col("typical_locations").alias("b_places"),
                    "amount_mean", "amount_stddev", "event_count", F.lit(True).alias("has_base"))
    rows = today.join(b, "user_id", "left")
    odd_hour = ~F.coalesce(F.array_contains("b_hours", F.col("hour")), F.lit(False))
    odd_place = F.col("place").isNotNull() & ~F.coalesce(F.array_contains("b_places", F.col("place")), F.lit(False))
    per = (rows.groupBy("user_id")
           .agg(F.avg(odd_hour.cast("double")).alias("h"), F.avg(odd_place.cast("double")).alias("l"),
                F.avg(F.col("transaction_amount").cast("double")).alias("day_amount"),
                F.first("amount_mean").alias("amount_mean"), F.first("amount_stddev").alias("amount_stddev"),
                F.first("event_count").alias("event_count"), F.max("has_base").alias("has_base")))
    z = F.coalesce(F.abs(F.col("day_amount") - F.col("amount_mean"))
                   / F.when(F.col("amount_stddev") != 0, F.col("amount_stddev")), F.lit(0.0))
    score = F.lit(35.0) * F.col("h") + F.lit(35.0) * F.col("l") + F.lit(10.0) * F.least(F.lit(3.0), F.col("z"))
    indicators = F.array_compact(F.array(F.when(F.col("h") > 0, F.lit("UNUSUAL_HOURS")),
                                         F.when(F.col("l") > 0, F.lit("UNUSUAL_LOCATION")),
                                         F.when(F.col("z") >= 2, F.lit("AMOUNT_DEVIATION"))))
    category = tier(F.col("deviation_score"), [(80, "HIGH"), (50, "MEDIUM")], "LOW")
    changed = F.col("deviation_score") >= 60
    action = (F.when(F.col("risk_category") == "HIGH", "INVESTIGATE")
              .when(F.col("risk_category") == "MEDIUM", "STEP_UP_AUTH")
              .when(F.col("behavior_change_flag"), "REVIEW_BASELINE").otherwise("NONE"))
    own = _typical(today).select("user_id", "typical_hours", "typical_locations")
    return (per.withColumn("z", z).withColumn("deviation_score", score)
            .withColumn("risk_category", category).withColumn("behavior_change_flag", changed)
            .join(own, "user_id", "left")
            .select("user_id", "deviation_score", indicators.alias("anomaly_indicators"), "risk_category",
                    "behavior_change_flag",
                    F.when(F.col("has_base").isNotNull(), F.least(F.lit(100.0), F.lit(2.0) * F.col("event_count")))
                    .otherwise(F.lit(0.0)).alias("profile_confidence"),
                    action.alias("recommended_action"), "typical_hours", "typical_locations",
                    date_lit(d).alias("process_date")))


def run_metrics(logs: DataFrame, base: DataFrame, daily: DataFrame, day) -> DataFrame:
    d = as_date(day)
    acts = logs.filter((F.col("log_type") == "ACTIVITY") & on_day("event_time", d)) \
        .agg(F.count(F.lit(1)).alias("activities"))
    bases = base.agg(F.count_if(F.col("baseline_date") <= date_lit(d)).alias("baselines"))
    prof = daily.filter(F.col("process_date") == date_lit(d)).agg(
        F.count(F.lit(1)).alias("profiles"), F.count_if(F.col("deviation_score") >= 80).alias("high_deviation"),
        F.count_if("behavior_change_flag").alias("changed"),
        F.count_if(F.col("risk_category") == "HIGH").alias("high_risk"),
        F.round(F.avg("profile_confidence"), 2).alias("mean_confidence"))
    return acts.crossJoin(bases).crossJoin(prof).select(date_lit(d).alias("process_date"), "*")


def behavioral_alerts(daily: DataFrame, day, run_date=None) -> DataFrame:
    d = as_date(day)
    r = as_date(run_date) if run_date else d + dt.timedelta(days=1)
    return (daily.filter((F.col("process_date") == date_lit(d))
                         & ((F.col("deviation_score") >= 85) | (F.col("risk_category") == "HIGH")))
            .select(F.lit("BEHAVIORAL_ANOMALY").alias("alert_type"), F.col("user_id").alias("customer_id"),
                    F.col("deviation_score").alias("risk_score"), date_lit(r).alias("alert_date"),
                    F.lit("behavior_profile_job").alias("source_job"), "recommended_action"))


def refresh_baselines(base: DataFrame, daily: DataFrame, day, run_date=None, min_confidence: float = 90) -> DataFrame:
    d = as_date(day)
    r = as_date(run_date) if run_date else d + dt.timedelta(days=1)
    changed = (daily.filter((F.col("process_date") == date_lit(d)) & F.col("behavior_change_flag")
                            & (F.col("profile_confidence") >= min_confidence))
               .select("user_id", F.col("typical_hours").alias("p_hours"),
                       F.col("typical_locations").alias("p_places"), F.lit(True).alias("hit")))
    j = base.join(changed, "user_id", "left")
    hit = F.col("hit").isNotNull()
    return j.select("user_id", F.when(hit, date_lit(r)).otherwise(F.col("baseline_date")).alias("baseline_date"),
                    F.when(hit, F.col("p_hours")).otherwise(F.col("typical_hours")).alias("typical_hours"),
                    F.when(hit, F.col("p_places")).otherwise(F.col("typical_locations")).alias("typical_locations"),
                    hit.alias("refreshed"))


ALERT_COLUMNS = ["alert_type", "customer_id", "resource_category", "threat_category", "severity_level",
                 "risk_score", "recommended_action", "alert_date", "source_job"]


def security_alert_feed(*alert_sets: DataFrame) -> DataFrame:
    """The shared alert table: every alert row by column name, missing columns NULL."""
    out = None
    for rows in alert_sets:
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    for c, t in [("resource_category", "string"), ("threat_category", "string"), ("severity_level", "string"),
                 ("risk_score", "double"), ("recommended_action", "string"), ("customer_id", "string")]:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast(t))
    return out.select(*ALERT_COLUMNS)


# ---------------------------------------------------------------- queries

def _acts(spark, root):
    return activities(read_table(spark, root, "security_logs"))


def run_baselines(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return baselines(_acts(spark, root), day)


def build_profiles(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    acts = _acts(spark, root)
    return profiles(acts, baselines(acts, day), day)


def run_profiles(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return build_profiles(spark, root, day)


def run_run_metrics(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    logs = read_table(spark, root, "security_logs")
    acts = activities(logs)
    base = baselines(acts, day)
    return run_metrics(logs, base, profiles(acts, base, day), day)


def run_alerts(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return behavioral_alerts(build_profiles(spark, root, day), day)


def run_refresh(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    acts = _acts(spark, root)
    base = baselines(acts, day)
    return refresh_baselines(base, profiles(acts, base, day), day)


def run_alert_feed(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return security_alert_feed(ac.escalation_alerts(ac.build_patterns(spark, root, day), day),
                               th.critical_alerts(th.build_daily(spark, root, day), day),
                               behavioral_alerts(build_profiles(spark, root, day), day))


def profile_job(spark: SparkSession, root: str, run_date=None, out: str | None = None) -> DataFrame:
    """The whole daily job for D = R − 1; returns the profile rows of D."""
    r = as_date(run_date) if run_date else DEFAULT_DAY + dt.timedelta(days=1)
    d = r - dt.timedelta(days=1)
    out = out or run_folder(spark, "behavior")
    logs = read_table(spark, root, "security_logs")
    acts = activities(logs)
    base_path = sinks.write_snapshot(baselines(acts, d), out, "behavioral_baselines")
    base = spark.read.parquet(base_path)
    daily_path = os.path.join(out, "daily_behavior_profiles")
    sinks.write_daily(profiles(acts, base, d), daily_path, days=[d])
    daily = spark.read.parquet(daily_path).filter(F.col("process_date") == date_lit(d))
    sinks.write_daily(run_metrics(logs, base, daily, d), os.path.join(out, "behavior_run_metrics"), days=[d])
    sinks.append_new(spark, behavioral_alerts(daily, d, r), os.path.join(out, "security_alerts"),
                     ["alert_type", "customer_id", "alert_date"])
    taken = {c: F.col(f"src_{c}") for c in ("baseline_date", "typical_hours", "typical_locations")}
    sinks.write_snapshot(sinks.update_from(base, refresh_baselines(base, daily, d, r), ["user_id"], taken), out, "behavioral_baselines_next")
    return daily.select(*profiles(acts, base, d).columns)


# ---------------------------------------------------------------- reference SQL (DuckDB), D = 2024-03-30

BASELINES_SQL = """WITH acts AS (
  SELECT user_id, hour(event_time) AS h, trim(location) AS place, transaction_amount::DOUBLE AS amount
  FROM security_logs WHERE log_type = 'ACTIVITY' AND user_id IS NOT NULL
    AND event_time >= TIMESTAMP '2024-02-29' AND event_time < TIMESTAMP '2024-03-30'),
n AS (SELECT user_id, count(*) AS n, avg(amount) AS amount_mean, stddev_samp(amount) AS amount_stddev
      FROM acts GROUP BY user_id),
hours AS (SELECT user_id, list_sort(list(h)) AS typical_hours FROM (
  SELECT user_id, h, count(*) AS c FROM acts GROUP BY ALL) JOIN n USING (user_id) WHERE c >= 0.1 * n GROUP BY user_id),
places AS (SELECT user_id, list_sort(list(place)) AS typical_locations FROM (
  SELECT user_id, place, count(*) AS c FROM acts WHERE place IS NOT NULL GROUP BY ALL) JOIN n USING (user_id)
  WHERE c >= 0.1 * n GROUP BY user_id)
SELECT user_id, DATE '2024-03-30' AS baseline_date, coalesce(typical_hours, []) AS typical_hours,
  coalesce(typical_locations, []) AS typical_locations, amount_mean, amount_stddev, n::INT AS event_count
FROM n LEFT JOIN hours USING (user_id) LEFT JOIN places USING (user_id)"""

PROFILES_SQL = """WITH acts AS (
  SELECT user_id, event_time, hour(event_time) AS h, trim(location) AS place, transaction_amount::DOUBLE AS amount
  FROM security_logs WHERE log_type = 'ACTIVITY' AND user_id IS NOT NULL),
hist AS (SELECT * FROM acts WHERE event_time >= TIMESTAMP '2024-02-29' AND event_time < TIMESTAMP '2024-03-30'),
today AS (SELECT * FROM acts WHERE event_time >= TIMESTAMP '2024-03-30' AND event_time < TIMESTAMP '2024-03-31'),
bn AS (SELECT user_id, count(*) AS n, avg(amount) AS mean, stddev_samp(amount) AS sd FROM hist GROUP BY user_id),
bh AS (SELECT user_id, list(h) AS hours FROM (SELECT user_id, h, count(*) AS c FROM hist GROUP BY ALL)
       JOIN bn USING (user_id) WHERE c >= 0.1 * n GROUP BY user_id),
bl AS (SELECT user_id, list(place) AS places FROM (SELECT user_id, place, count(*) AS c FROM hist
       WHERE place IS NOT NULL GROUP BY ALL) JOIN bn USING (user_id) WHERE c >= 0.1 * n GROUP BY user_id),
tn AS (SELECT user_id, count(*) AS n FROM today GROUP BY user_id),
th AS (SELECT user_id, list_sort(list(h)) AS hours FROM (SELECT user_id, h, count(*) AS c FROM today GROUP BY ALL)
       JOIN tn USING (user_id) WHERE c >= 0.1 * n GROUP BY user_id),
tl AS (SELECT user_id, list_sort(list(place)) AS places FROM (SELECT user_id, place, count(*) AS c FROM today
       WHERE place IS NOT NULL GROUP BY ALL) JOIN tn USING (user_id) WHERE c >= 0.1 * n GROUP BY user_id),
per AS (
  SELECT t.user_id,
    avg(CASE WHEN list_contains(coalesce(bh.hours, []), t.h) THEN 0.0 ELSE 1.0 END) AS hs,
    avg(CASE WHEN t.place IS NOT NULL AND NOT list_contains(coalesce(bl.places, []), t.place) THEN 1.0 ELSE 0.0 END)
      AS ls,
    avg(t.amount) AS day_amount, any_value(bn.mean) AS mean, any_value(bn.sd) AS sd, any_value(bn.n) AS n
  FROM today t LEFT JOIN bn USING (user_id) LEFT JOIN bh USING (user_id) LEFT JOIN bl USING (user_id)
  GROUP BY t.user_id),
z AS (SELECT *, coalesce(abs(day_amount - mean) / nullif(sd, 0), 0.0) AS z FROM per),
s AS (SELECT *, 35.0 * hs + 35.0 * ls + 10.0 * least(3.0, z) AS score FROM z)
SELECT s.user_id, score AS deviation_score,
  list_filter([CASE WHEN hs > 0 THEN 'UNUSUAL_HOURS' END, CASE WHEN ls > 0 THEN 'UNUSUAL_LOCATION' END,
               CASE WHEN z >= 2 THEN 'AMOUNT_DEVIATION' END], lambda x: x IS NOT NULL) AS anomaly_indicators,
  CASE WHEN score >= 80 THEN 'HIGH' WHEN score >= 50 THEN 'MEDIUM' ELSE 'LOW' END AS risk_category,
  score >= 60 AS behavior_change_flag,
  CASE WHEN n IS NULL THEN 0.0 ELSE least(100.0, 2.0 * n) END AS profile_confidence,
  CASE WHEN score >= 80 THEN 'INVESTIGATE' WHEN score >= 50 THEN 'STEP_UP_AUTH'
       WHEN score >= 60 THEN 'REVIEW_BASELINE' ELSE 'NONE' END AS recommended_action,
  coalesce(th.hours, []) AS typical_hours, coalesce(tl.places, []) AS typical_locations, DATE '2024-03-30' AS process_date
FROM s LEFT JOIN th USING (user_id) LEFT JOIN tl USING (user_id)"""

RUN_METRICS_SQL = f"""WITH p AS ({PROFILES_SQL}), b AS ({BASELINES_SQL})
SELECT DATE '2024-03-30' AS process_date,
  (SELECT count(*) FROM security_logs WHERE log_type = 'ACTIVITY' AND event_time >= TIMESTAMP '2024-03-30'
     AND event_time < TIMESTAMP '2024-03-31') AS activities,
  (SELECT count(*) FROM b WHERE baseline_date <= DATE '2024-03-30') AS baselines,
  (SELECT count(*) FROM p) AS profiles,
  (SELECT count(*) FROM p WHERE deviation_score >= 80) AS high_deviation,
  (SELECT count(*) FROM p WHERE behavior_change_flag) AS changed,
  (SELECT count(*) FROM p WHERE risk_category = 'HIGH') AS high_risk,
  (SELECT round(avg(profile_confidence), 2) FROM p) AS mean_confidence"""

ALERTS_SQL = f"""WITH p AS ({PROFILES_SQL})
SELECT 'BEHAVIORAL_ANOMALY' AS alert_type, user_id AS customer_id, deviation_score AS risk_score,
  DATE '2024-03-31' AS alert_date, 'behavior_profile_job' AS source_job, recommended_action
FROM p WHERE deviation_score >= 85 OR risk_category = 'HIGH'"""

REFRESH_SQL = f"""WITH p AS ({PROFILES_SQL}), b AS ({BASELINES_SQL})
SELECT b.user_id,
  CASE WHEN p.user_id IS NOT NULL THEN DATE '2024-03-31' ELSE b.baseline_date END AS baseline_date,
  CASE WHEN p.user_id IS NOT NULL THEN p.typical_hours ELSE b.typical_hours END AS typical_hours,
  CASE WHEN p.user_id IS NOT NULL THEN p.typical_locations ELSE b.typical_locations END AS typical_locations,
  p.user_id IS NOT NULL AS refreshed
FROM b LEFT JOIN (SELECT * FROM p WHERE behavior_change_flag AND profile_confidence >= 90) p USING (user_id)"""

ALERT_FEED_SQL = f"""SELECT * FROM ({ac.ESCALATION_ALERTS_SQL})
UNION ALL BY NAME SELECT * FROM ({th.CRITICAL_ALERTS_SQL})
UNION ALL BY NAME SELECT * FROM ({ALERTS_SQL})"""
