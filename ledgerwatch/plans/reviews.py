"""Analysts' reviews of alerts: outcomes of sanctions matches and of the history of AML alerts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import as_date, pct, status_code, ts_lit
from ledgerwatch.plans import aml, sanctions
from ledgerwatch.plans import payments as pay
from ledgerwatch.session import run_folder
from ledgerwatch.sources import sinks
from ledgerwatch.sources.tables import read_table

DEFAULT_FIRST, DEFAULT_LAST = dt.date(2024, 3, 1), dt.date(2024, 3, 30)
MATCH_KEYS, ALERT_KEYS = ["customer_id", "entity_name", "list_source"], ["customer_id", "alert_type", "alert_date"]
RATE_DAYS = 30


def latest_outcomes(reviews: DataFrame, source: str, keys: list[str], day) -> DataFrame:
    """The outcome and time of the latest review of each alert up to the end of ``day``; reviews without outcome don't count."""
    end = ts_lit(as_date(day) + dt.timedelta(days=1))
    counted = reviews.filter((F.col("alert_source") == source) & (F.col("reviewed_at") < end) & F.col("outcome").isNotNull())
    latest = F.max_by(F.struct(status_code("outcome").alias("outcome"), "reviewed_at"), F.struct("reviewed_at", "review_id"))
    return counted.groupBy(*keys).agg(latest.alias("r")).select(*keys, "r.*")


def reviewed_matches(customers: DataFrame, matches: DataFrame, reviews: DataFrame, day) -> DataFrame:
    """Sanctions matches with their review; those confirmed stay live, those reviewed as false positives are cleared."""
    found = (matches.join(customers.select("customer_id", "entity_type"), "customer_id")
             .join(latest_outcomes(reviews, "SANCTIONS", MATCH_KEYS, day), MATCH_KEYS, "left")
             .withColumn("review_status", F.coalesce("outcome", F.lit("PENDING"))))
    cleared = (F.col("review_status") == "FALSE_POSITIVE") | ((F.col("review_status") != "CONFIRMED") & sanctions.auto_cleared())
    return found.select(*MATCH_KEYS, "match_score", "review_status", "reviewed_at", cleared.alias("auto_cleared"))


def review_job(spark: SparkSession, root: str, day=sanctions.DEFAULT_DAY, out: str | None = None) -> DataFrame:
    """Attach reviews to all sanctions matches and return them with the share of false positives.

    Writes below ``out`` the live matches and the cleared ones as separate tables.
    """
    out = out or run_folder(spark, "sanctions_reviews")
    customers = read_table(spark, root, "bank_customers")
    matches = sanctions.name_matches(customers, sanctions.load_snapshot(spark, root))
    path = sinks.write_snapshot(reviewed_matches(customers, matches, read_table(spark, root, "alert_reviews"), day), out, "reviewed_matches")
    rows = spark.read.parquet(path)
    sinks.write_snapshot(rows.filter("not auto_cleared"), out, "live_matches")
    sinks.write_snapshot(rows.filter("auto_cleared"), out, "cleared_matches")
    rate = rows.agg(pct(F.count_if(F.col("review_status") == "FALSE_POSITIVE"), F.count("*"))).first()[0]
    return rows.withColumn("false_positive_rate", F.lit(rate).cast("double"))


def with_false_positive_rate(alerts: DataFrame) -> DataFrame:
    """Alerts with the share of false positives, in percent, among those of their process date and the 30 days before it."""
    per_day = alerts.groupBy("process_date").agg(F.count("*").alias("n"), F.count_if(F.col("investigation_status") == "FALSE_POSITIVE").alias("wrong"))
    # One row per day, so one task orders them.
    recent = Window.orderBy(F.unix_date("process_date")).rangeBetween(-RATE_DAYS, 0)
    rates = per_day.select("process_date", pct(F.sum("wrong").over(recent), F.sum("n").over(recent)).alias("false_positive_rate"))
    return alerts.join(rates, "process_date")


def alert_history(clean: DataFrame, reviews: DataFrame, first, last) -> DataFrame:
    """The AML alerts of all process dates from ``first`` to ``last`` in one plan, with their reviews."""
    alerts = aml.build_daily_alerts(clean, first, last)
    outcomes = latest_outcomes(reviews, "AML", ALERT_KEYS, last).select(*ALERT_KEYS, "outcome")
    status = F.coalesce("outcome", F.lit("OPEN")).alias("investigation_status")
    return alerts.join(outcomes, ALERT_KEYS, "left").select(*[status if c == "investigation_status" else c for c in alerts.columns])


def history_job(spark: SparkSession, root: str, first=DEFAULT_FIRST, last=DEFAULT_LAST, out: str | None = None) -> DataFrame:
    """Fill the AML alert table for many dates: one partition per process date below ``out``; a rerun replaces the dates it covers."""
    first, last = as_date(first), as_date(last)
    path = os.path.join(out or run_folder(spark, "aml_history"), "daily_aml_alerts")
    clean = pay.load_clean(spark, root, first - dt.timedelta(days=1), last + dt.timedelta(days=1))
    rows = alert_history(clean, read_table(spark, root, "alert_reviews"), first, last)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    sinks.write_daily(rows, path, days=days)
    stored = spark.read.parquet(path).filter(F.col("process_date").isin(days))
    return with_false_positive_rate(stored).select(*rows.columns, "false_positive_rate")


# ---------------------------------------------------------------- reference SQL (DuckDB)

SANCTIONS_REVIEWS_SQL = f"""WITH m AS ({sanctions.NAME_MATCHES_SQL}),
r AS (SELECT *, regexp_replace(upper(trim(outcome)), '\\s+', '_', 'g') AS o FROM alert_reviews
      WHERE alert_source = 'SANCTIONS' AND outcome IS NOT NULL AND reviewed_at < TIMESTAMP '2024-04-01'
      QUALIFY row_number() OVER (PARTITION BY customer_id, entity_name, list_source ORDER BY reviewed_at DESC, review_id DESC) = 1),
j AS (SELECT m.customer_id, m.entity_name, m.list_source, m.match_score, coalesce(r.o, 'PENDING') AS review_status, r.reviewed_at,
        m.match_score < 90 AND NOT coalesce((c.entity_type = 'INDIVIDUAL' AND m.list_entity_type = 'INDIVIDUAL')
                                            OR (c.entity_type = 'ORGANIZATION' AND m.list_entity_type = 'ENTITY'), false) AS rule
      FROM m JOIN bank_customers c USING (customer_id)
      LEFT JOIN r ON r.customer_id = m.customer_id AND r.entity_name = m.entity_name AND r.list_source = m.list_source)
SELECT * EXCLUDE (rule), review_status = 'FALSE_POSITIVE' OR (review_status <> 'CONFIRMED' AND rule) AS auto_cleared,
  round(100.0 * count(*) FILTER (WHERE review_status = 'FALSE_POSITIVE') OVER () / count(*) OVER (), 2) AS false_positive_rate FROM j"""
