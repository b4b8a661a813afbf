"""Real-time fraud rules and alerts, velocity baselines, windows and scores,
and the hourly rate monitors.

The rules are data: ``(name, predicate, weight)``. A payment's score is the
capped sum of the weights of the rules it triggers.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import (
    as_date, clean_upper, date_lit, epoch_micros, hour_floor, on_day, tier, ts_lit,
)
from ledgerwatch.plans import payments as pay
from ledgerwatch.sources.tables import read_table

DEFAULT_DAY = dt.date(2024, 3, 31)
RISKY_CATEGORIES = ["GAMBLING", "CRYPTO", "JEWELRY", "MONEY_TRANSFER"]
SCORE_BANDS = [(0.95, "CRITICAL"), (0.8, "HIGH"), (0.6, "MEDIUM"), (0.3, "LOW")]
WINDOW_MINUTES = [5, 15, 30, 60, 120, 1440]


def is_risky_merchant() -> Column:
    return F.coalesce(clean_upper("merchant_category").isin(*RISKY_CATEGORIES), F.lit(False))


def is_foreign() -> Column:
    """Payment country differs from the customer's home country, both present."""
    return F.coalesce(clean_upper("location_country") != clean_upper("home_country"), F.lit(False))


def default_rules(high_amount: float = 10_000) -> list[tuple[str, Column, float]]:
    return [
        ("HIGH_AMOUNT", F.coalesce(F.col("transaction_amount") >= high_amount, F.lit(False)), 0.5),
        ("RISKY_MERCHANT", is_risky_merchant(), 0.3),
        ("FOREIGN_LOCATION", is_foreign(), 0.2),
        ("NIGHT_TIME", F.coalesce(F.hour("transaction_timestamp") < 6, F.lit(False)), 0.1),
    ]


def with_home_country(clean: DataFrame, customers: DataFrame) -> DataFrame:
    return clean.join(customers.select("customer_id", "home_country"), "customer_id", "left")


def rule_hits(clean: DataFrame, customers: DataFrame, rules=None) -> DataFrame:
    """Triggered rules (in rule order) and score = min(1, sum of weights), per payment."""
    rules = rules or default_rules()
    enriched = with_home_country(clean, customers)
    names = F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred, _ in rules]))
    score = sum((F.when(pred, F.lit(weight)).otherwise(F.lit(0.0)) for _, pred, weight in rules), F.lit(0.0))
    return enriched.select("*", names.alias("triggered_rules"),
                           F.round(F.least(F.lit(1.0), score), 2).alias("fraud_score"))


def alerts_from_hits(hits: DataFrame) -> DataFrame:
    """Alert rows for payments with at least one triggered rule."""
    return (hits.filter(F.size("triggered_rules") > 0)
            .select(F.concat(F.lit("FA-"), F.sha2(F.col("transaction_id"), 256).substr(1, 24)).alias("alert_id"),
                    "transaction_id", "customer_id",
                    F.col("transaction_timestamp").alias("alert_timestamp"),
                    F.to_date("transaction_timestamp").alias("alert_date"),
                    "fraud_score",
                    tier(F.col("fraud_score"), SCORE_BANDS, "NONE").alias("severity_level"),
                    "triggered_rules", "transaction_amount", "merchant_id",
                    F.lit("OPEN").alias("alert_status")))


def fraud_run_metrics(alerts: DataFrame, day) -> DataFrame:
    d = as_date(day)
    return (alerts.filter(F.col("alert_date") == date_lit(d))
            .agg(F.count(F.lit(1)).alias("total_alerts"),
                 F.count_if(F.col("fraud_score") >= 0.8).alias("high_score_alerts"))
            .select(date_lit(d).alias("process_date"), "total_alerts", "high_score_alerts"))


# ---------------------------------------------------------------- velocity

def velocity_baselines(clean: DataFrame, day) -> DataFrame:
    """Per-customer history before ``day``: mean daily count and amount, peak hourly
    count and typical daily merchant count (means over active days)."""
    d = as_date(day)
    hist = clean.filter(F.col("transaction_timestamp") < ts_lit(d))
    daily = (hist.groupBy("customer_id", F.to_date("transaction_timestamp").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("transaction_amount").alias("amount"),
                  F.count_distinct("merchant_id").alias("merchants")))
    hourly = (hist.groupBy("customer_id", hour_floor("transaction_timestamp").alias("hour"))
              .agg(F.count(F.lit(1)).alias("n"))
              .groupBy("customer_id").agg(F.max("n").alias("max_hourly")))
    per = (daily.groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("days"), F.sum("n").alias("n"),
                F.sum("amount").alias("amount"), F.sum("merchants").alias("merchants")))
    avg_daily = F.round(F.col("n") / F.col("days"), 0).cast("int")
    return (per.join(hourly, "customer_id")
            .select("customer_id",
                    avg_daily.alias("avg_daily_transactions"),
                    F.round(F.col("amount") / F.col("days").cast("decimal(20,0)"), 2)
                    .cast("decimal(15,2)").alias("avg_daily_amount"),
                    F.col("max_hourly").cast("int").alias("max_hourly_transactions"),
                    F.round(F.col("merchants") / F.col("days"), 0).cast("int").alias("typical_merchant_count"),
                    # Share of a busy day that its peak hour holds, in 0..1.
                    (F.col("max_hourly") / (F.col("max_hourly") + F.col("n") / F.col("days")))
                    .alias("velocity_score_baseline"),
                    ts_lit(d).alias("last_updated")))


def window_start(ts: Column, minutes: Column) -> Column:
    """Start of the tumbling window of ``minutes`` holding ``ts``, aligned to UTC midnight."""
    size_us = minutes.cast("long") * F.lit(60_000_000)
    start = F.floor(epoch_micros(ts) / size_us) * size_us
    return F.timestamp_micros(start).cast("timestamp_ntz")


def velocity_windows(clean: DataFrame, sizes=None, tasks: int | None = None, more: dict[str, Column] | None = None) -> DataFrame:
    """Count, amount and distinct merchants per customer in tumbling windows of every
    size, from one scan (each payment is expanded once per window size).

    ``tasks`` deals the payments out to that many tasks before they are expanded, which
    bounds what one task holds. ``more`` names further aggregates of the payments' columns."""
    sizes, more = sizes or WINDOW_MINUTES, more or {}
    keys = ["customer_id", "time_window_minutes"]
    if tasks:
        # No window of any size crosses the borders of these spans, so each one lies in one task.
        clean = clean.withColumn("span", window_start(F.col("transaction_timestamp"), F.lit(math.lcm(*sizes)))) \
            .repartition(tasks, "customer_id", "span")
        keys.append("span")
    return (clean.withColumn("time_window_minutes", F.explode(F.array(*[F.lit(s) for s in sizes])))
            .groupBy(*keys, window_start(F.col("transaction_timestamp"), F.col("time_window_minutes")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("transaction_amount").cast("decimal(15,2)").alias("total_amount"),
                 F.count_distinct("merchant_id").alias("unique_merchants"), *[c.alias(name) for name, c in more.items()])
            .select("customer_id", F.col("time_window_minutes").cast("int").alias("time_window_minutes"), "window_start",
                    "transaction_count", "total_amount", "unique_merchants", *more))


def velocity_scores(windows: DataFrame, baselines: DataFrame, *more: str) -> DataFrame:
    """Score each window, under its own date, against the customer's baseline scaled to the window.
    ``more`` names further columns of the windows to keep."""
    expected = F.coalesce(F.col("avg_daily_transactions"), F.lit(0)) * F.col("time_window_minutes") / F.lit(1440.0)
    ratio = F.col("transaction_count") / F.greatest(F.lit(1.0), expected)
    score = F.greatest(F.lit(0.0), F.lit(1.0) - F.lit(1.0) / F.col("r"))
    breach = F.col("velocity_score") >= 0.8
    return (windows.join(baselines.select("customer_id", "avg_daily_transactions"), "customer_id", "left")
            .withColumn("r", ratio)
            .withColumn("velocity_score", score)
            .select("customer_id", "time_window_minutes", "window_start",
                    F.to_date("window_start").alias("analysis_date"),
                    "transaction_count", "total_amount", "unique_merchants", "velocity_score",
                    tier(F.col("velocity_score"), SCORE_BANDS, "NONE").alias("velocity_risk_level"),
                    (F.col("r") - 1.0).alias("baseline_deviation"),
                    breach.alias("velocity_breach_flag"),
                    F.when(breach, F.array(F.concat(F.lit("VELOCITY_"), F.col("time_window_minutes").cast("string"),
                                                    F.lit("M"))))
                    .otherwise(F.array().cast("array<string>")).alias("triggered_rules"), *more))


def velocity_run_metrics(scores: DataFrame, day) -> DataFrame:
    d = as_date(day)
    return (scores.filter(F.col("analysis_date") == date_lit(d))
            .agg(F.count(F.lit(1)).alias("total_rows"), F.count_if("velocity_breach_flag").alias("breach_rows"))
            .select(date_lit(d).alias("process_date"), "total_rows", "breach_rows"))


def rate_monitors(clean_day: DataFrame, alerts: DataFrame, scores: DataFrame,
                  fraud_limit: float = 0.05, velocity_limit: float = 0.02,
                  delay_limit_s: float = 300) -> DataFrame:
    """Hourly fraud rate, 60-minute velocity alert rate and worst delay of the day."""
    hours = (clean_day.join(alerts.select("transaction_id", "fraud_score"), "transaction_id", "left")
             .groupBy(hour_floor("transaction_timestamp").alias("window_start"))
             .agg(F.count(F.lit(1)).alias("payments"),
                  F.count_if(F.col("fraud_score") >= 0.8).alias("high_alerts"),
                  F.max(F.floor((epoch_micros("ingest_timestamp") - epoch_micros("transaction_timestamp"))
                                / F.lit(1e6))).cast("long").alias("max_delay_seconds")))
    vel = (scores.filter(F.col("time_window_minutes") == 60)
           .groupBy(hour_floor("window_start").alias("window_start"))
           .agg(F.count(F.lit(1)).alias("vel_rows"), F.count_if("velocity_breach_flag").alias("vel_breaches")))
    out = hours.join(vel, "window_start", "left")
    fraud_rate = F.col("high_alerts") / F.col("payments")
    vel_rate = F.try_divide(F.col("vel_breaches").cast("double"), F.col("vel_rows").cast("double"))
    return out.select("window_start", "payments", fraud_rate.alias("fraud_rate"),
                      vel_rate.alias("velocity_alert_rate"), "max_delay_seconds",
                      (fraud_rate > fraud_limit).alias("fraud_rate_breach"),
                      F.coalesce(vel_rate > velocity_limit, F.lit(False)).alias("velocity_rate_breach"),
                      (F.col("max_delay_seconds") > delay_limit_s).alias("delay_breach"))


# ---------------------------------------------------------------- queries

def _clean(spark, root):
    return pay.load_clean(spark, root)


def run_rule_hits(spark: SparkSession, root: str) -> DataFrame:
    return rule_hits(_clean(spark, root), read_table(spark, root, "bank_customers")).select(
        "transaction_id", "customer_id", "triggered_rules", "fraud_score")


def build_alerts(clean: DataFrame, customers: DataFrame) -> DataFrame:
    return alerts_from_hits(rule_hits(clean, customers))


def run_alerts(spark: SparkSession, root: str) -> DataFrame:
    return build_alerts(_clean(spark, root), read_table(spark, root, "bank_customers"))


def run_fraud_metrics(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return fraud_run_metrics(run_alerts(spark, root), day)


def run_velocity_baselines(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return velocity_baselines(pay.load_clean(spark, root, None, as_date(day)), day)


def _day(spark, root, day):
    d = as_date(day)
    return pay.load_clean(spark, root, d, d + dt.timedelta(days=1))


def run_velocity_windows(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return velocity_windows(_day(spark, root, day))


def build_velocity_scores(clean: DataFrame, day, clean_day: DataFrame | None = None) -> DataFrame:
    """Scores of the day's windows; ``clean`` must cover the history before the day."""
    day_rows = clean_day if clean_day is not None else clean.filter(on_day("transaction_timestamp", day))
    return velocity_scores(velocity_windows(day_rows), velocity_baselines(clean, day))


def run_velocity_scores(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    d = as_date(day)
    return build_velocity_scores(pay.load_clean(spark, root, None, d), d, _day(spark, root, d))


def run_velocity_metrics(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return velocity_run_metrics(run_velocity_scores(spark, root, day), day)


def run_rate_monitors(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    d = as_date(day)
    customers = read_table(spark, root, "bank_customers")
    clean_day = _day(spark, root, d)
    scores = build_velocity_scores(pay.load_clean(spark, root, None, d), d, clean_day)
    return rate_monitors(clean_day, build_alerts(clean_day, customers), scores)


def rule_performance(hits: DataFrame, rules=None) -> DataFrame:
    """How each rule, and any of them, does against confirmed fraud. ``hits`` are the rows of ``rule_hits``.

    All counts come from one pass. A payment's outcome is known if its chargeback flag is set either way."""
    names = [name for name, _, _ in rules or default_rules()]
    known, fraud, only = F.col("chargeback_flag").isNotNull(), F.coalesce(F.col("chargeback_flag"), F.lit(False)), F.size("triggered_rules") == 1
    counts = []
    for i, name in enumerate([*names, "ANY"]):
        hit = F.array_contains("triggered_rules", name) if name != "ANY" else F.size("triggered_rules") > 0
        amount = F.coalesce(F.sum(F.when(hit & fraud, F.col("transaction_amount"))), F.lit(0)).cast("decimal(25,2)")
        counts.append(F.struct(F.lit(name).alias("rule"), F.count_if(hit).alias("hits"), F.count_if(hit & known).alias("known_hits"),
                               F.count_if(hit & fraud).alias("fraud_hits"), F.count_if(hit & fraud & only).alias("sole_frauds"), amount.alias("fraud_amount")))
    rows = hits.agg(F.array(*counts).alias("r"), F.count_if(fraud).alias("frauds")).select("frauds", F.inline("r"))
    return rows.select("rule", "hits", "known_hits", "fraud_hits", F.try_divide("fraud_hits", "known_hits").alias("precision"),
                       F.try_divide("fraud_hits", "frauds").alias("recall"), "sole_frauds", "fraud_amount")


def run_rule_performance(spark: SparkSession, root: str) -> DataFrame:
    return rule_performance(rule_hits(pay.load_clean(spark, root), read_table(spark, root, "bank_customers")))


# ---------------------------------------------------------------- reference SQL (DuckDB), D = 2024-03-31

_RISKY = ", ".join(f"'{c}'" for c in RISKY_CATEGORIES)
_HITS_CTE = f"""{pay.CLEAN_PAYMENTS_CTE},
flags AS (
  SELECT c.*, coalesce(c.transaction_amount >= 10000, false) AS r1,
    coalesce(upper(trim(c.merchant_category)) IN ({_RISKY}), false) AS r2,
    coalesce(c.location_country <> upper(trim(b.home_country)), false) AS r3,
    coalesce(hour(c.transaction_timestamp) < 6, false) AS r4
  FROM clean c LEFT JOIN bank_customers b USING (customer_id)),
hits AS (
  SELECT *, list_filter([CASE WHEN r1 THEN 'HIGH_AMOUNT' END, CASE WHEN r2 THEN 'RISKY_MERCHANT' END,
                         CASE WHEN r3 THEN 'FOREIGN_LOCATION' END, CASE WHEN r4 THEN 'NIGHT_TIME' END],
                        lambda x: x IS NOT NULL) AS triggered_rules,
    round(least(1.0, 0.0 + CASE WHEN r1 THEN 0.5 ELSE 0.0 END + CASE WHEN r2 THEN 0.3 ELSE 0.0 END
                     + CASE WHEN r3 THEN 0.2 ELSE 0.0 END + CASE WHEN r4 THEN 0.1 ELSE 0.0 END), 2) AS fraud_score
  FROM flags),
alerts AS (
  SELECT 'FA-' || substr(sha256(transaction_id), 1, 24) AS alert_id, transaction_id, customer_id,
    transaction_timestamp AS alert_timestamp, CAST(transaction_timestamp AS DATE) AS alert_date, fraud_score,
    CASE WHEN fraud_score >= 0.95 THEN 'CRITICAL' WHEN fraud_score >= 0.8 THEN 'HIGH'
         WHEN fraud_score >= 0.6 THEN 'MEDIUM' WHEN fraud_score >= 0.3 THEN 'LOW' ELSE 'NONE' END AS severity_level,
    triggered_rules, transaction_amount, merchant_id, 'OPEN' AS alert_status
  FROM hits WHERE len(triggered_rules) > 0)"""

RULE_HITS_SQL = f"WITH {_HITS_CTE} SELECT transaction_id, customer_id, triggered_rules, fraud_score FROM hits"
ALERTS_SQL = f"WITH {_HITS_CTE} SELECT * FROM alerts"
FRAUD_RUN_METRICS_SQL = f"""WITH {_HITS_CTE}
SELECT DATE '2024-03-31' AS process_date, count(*) AS total_alerts,
       count(*) FILTER (WHERE fraud_score >= 0.8) AS high_score_alerts
FROM alerts WHERE alert_date = DATE '2024-03-31'"""

# Baselines with half-up rounding done in integers (cents), windows by epoch arithmetic.
_VELOCITY_CTE = f"""{pay.CLEAN_PAYMENTS_CTE},
hist AS (SELECT * FROM clean WHERE transaction_timestamp < TIMESTAMP '2024-03-31'),
per_day AS (
  SELECT customer_id, CAST(transaction_timestamp AS DATE) AS d, count(*) AS n,
         sum(transaction_amount * 100)::BIGINT AS cents, count(DISTINCT merchant_id) AS m
  FROM hist GROUP BY ALL),
per_hour AS (
  SELECT customer_id, max(n) AS max_hourly FROM (
    SELECT customer_id, date_trunc('hour', transaction_timestamp) AS h, count(*) AS n FROM hist GROUP BY ALL)
  GROUP BY customer_id),
baselines AS (
  SELECT customer_id,
    CAST(floor((2 * sum(n) + count(*)) / (2 * count(*))) AS INTEGER) AS avg_daily_transactions,
    CAST(sign(sum(cents)) * floor((2 * abs(sum(cents)) + count(*)) / (2 * count(*))) / 100 AS DECIMAL(15,2))
      AS avg_daily_amount,
    CAST(any_value(max_hourly) AS INTEGER) AS max_hourly_transactions,
    CAST(floor((2 * sum(m) + count(*)) / (2 * count(*))) AS INTEGER) AS typical_merchant_count,
    any_value(max_hourly) / (any_value(max_hourly) + sum(n) / count(*)) AS velocity_score_baseline,
    TIMESTAMP '2024-03-31' AS last_updated
  FROM per_day JOIN per_hour USING (customer_id) GROUP BY customer_id),
windows AS (
  SELECT customer_id, w AS time_window_minutes,
    make_timestamp(CAST(floor(epoch_us(transaction_timestamp) / (w::BIGINT * 60000000)) AS BIGINT) * w::BIGINT * 60000000)
      AS window_start,
    count(*) AS transaction_count, CAST(sum(transaction_amount) AS DECIMAL(15,2)) AS total_amount,
    count(DISTINCT merchant_id) AS unique_merchants
  FROM clean, (SELECT unnest([5, 15, 30, 60, 120, 1440]) AS w)
  WHERE transaction_timestamp >= TIMESTAMP '2024-03-31' AND transaction_timestamp < TIMESTAMP '2024-04-01'
  GROUP BY ALL),
scores AS (
  SELECT w.*, CAST(w.window_start AS DATE) AS analysis_date,
    w.transaction_count / greatest(1.0, coalesce(b.avg_daily_transactions, 0) * w.time_window_minutes / 1440.0) AS r
  FROM windows w LEFT JOIN baselines b USING (customer_id)),
scored AS (
  SELECT customer_id, time_window_minutes, window_start, analysis_date, transaction_count, total_amount,
    unique_merchants, greatest(0.0, 1.0 - 1.0 / r) AS velocity_score, r - 1.0 AS baseline_deviation
  FROM scores),
final AS (
  SELECT customer_id, time_window_minutes, window_start, analysis_date, transaction_count, total_amount,
    unique_merchants, velocity_score,
    CASE WHEN velocity_score >= 0.95 THEN 'CRITICAL' WHEN velocity_score >= 0.8 THEN 'HIGH'
         WHEN velocity_score >= 0.6 THEN 'MEDIUM' WHEN velocity_score >= 0.3 THEN 'LOW' ELSE 'NONE' END
      AS velocity_risk_level,
    baseline_deviation, velocity_score >= 0.8 AS velocity_breach_flag,
    CASE WHEN velocity_score >= 0.8 THEN ['VELOCITY_' || time_window_minutes || 'M'] ELSE [] END AS triggered_rules
  FROM scored)"""

VELOCITY_BASELINES_SQL = f"WITH {_VELOCITY_CTE} SELECT * FROM baselines"
VELOCITY_WINDOWS_SQL = f"WITH {_VELOCITY_CTE} SELECT * FROM windows"
VELOCITY_SCORES_SQL = f"WITH {_VELOCITY_CTE} SELECT * FROM final"
VELOCITY_RUN_METRICS_SQL = f"""WITH {_VELOCITY_CTE}
SELECT DATE '2024-03-31' AS process_date, count(*) AS total_rows,
       count(*) FILTER (WHERE velocity_breach_flag) AS breach_rows FROM final"""

RATE_MONITORS_SQL = f"""WITH {_HITS_CTE}, {_VELOCITY_CTE.split(pay.CLEAN_PAYMENTS_CTE + ",", 1)[1]},
day AS (SELECT * FROM clean WHERE transaction_timestamp >= TIMESTAMP '2024-03-31'
        AND transaction_timestamp < TIMESTAMP '2024-04-01'),
h AS (
  SELECT date_trunc('hour', d.transaction_timestamp) AS window_start, count(*) AS payments,
    count(*) FILTER (WHERE a.fraud_score >= 0.8) AS high,
    max(floor((epoch_us(d.ingest_timestamp) - epoch_us(d.transaction_timestamp)) / 1e6))::BIGINT AS max_delay_seconds
  FROM day d LEFT JOIN alerts a USING (transaction_id) GROUP BY 1),
v AS (SELECT date_trunc('hour', window_start) AS window_start, count(*) AS n,
        count(*) FILTER (WHERE velocity_breach_flag) AS b FROM final WHERE time_window_minutes = 60 GROUP BY 1)
SELECT h.window_start, h.payments, h.high / h.payments AS fraud_rate, v.b / nullif(v.n, 0) AS velocity_alert_rate,
  h.max_delay_seconds, h.high / h.payments > 0.05 AS fraud_rate_breach,
  coalesce(v.b / nullif(v.n, 0) > 0.02, false) AS velocity_rate_breach, h.max_delay_seconds > 300 AS delay_breach
FROM h LEFT JOIN v USING (window_start)"""

RULE_PERFORMANCE_SQL = f"""WITH h AS ({RULE_HITS_SQL}), {pay.CLEAN_PAYMENTS_CTE},
x AS (SELECT h.triggered_rules AS t, c.chargeback_flag AS f, c.transaction_amount AS a FROM clean c LEFT JOIN h USING (transaction_id)),
n AS (SELECT unnest(['HIGH_AMOUNT', 'RISKY_MERCHANT', 'FOREIGN_LOCATION', 'NIGHT_TIME', 'ANY']) AS rule),
y AS (SELECT rule, f, a, len(t) AS k, coalesce(CASE WHEN rule = 'ANY' THEN len(t) > 0 ELSE list_contains(t, rule) END, false) AS hit FROM n, x)
SELECT n.rule, count(*) FILTER (WHERE hit) AS hits, count(*) FILTER (WHERE hit AND f IS NOT NULL) AS known_hits, count(*) FILTER (WHERE hit AND f) AS fraud_hits,
  count(*) FILTER (WHERE hit AND f) / nullif(count(*) FILTER (WHERE hit AND f IS NOT NULL), 0) AS precision,
  count(*) FILTER (WHERE hit AND f) / nullif(count(*) FILTER (WHERE f), 0) AS recall, count(*) FILTER (WHERE hit AND f AND k = 1) AS sole_frauds,
  CAST(coalesce(sum(a) FILTER (WHERE hit AND f), 0) AS DECIMAL(25,2)) AS fraud_amount
FROM n LEFT JOIN y ON y.rule = n.rule GROUP BY n.rule"""
