"""Customer feedback: response checks, input profile, the daily summary per
survey type and customer segment, metrics, top issues, alerts, customer
segments, theme trends and the dashboard."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import as_date, date_lit, on_day, pct, seconds_between, ts_lit
from ledgerwatch.functions.text import (
    SQL_WEIGHTS, THEMES, labels_present, sentiment_category, sentiment_score, sql_labels, word_tokens,
)
from ledgerwatch.operators.quality import null_check, with_reasons
from ledgerwatch.plans import interaction as ix
from ledgerwatch.session import run_folder
from ledgerwatch.sources import sinks
from ledgerwatch.sources.tables import read_table

DEFAULT_DAY = dt.date(2024, 3, 30)
MAX_TEXT = 2000


def response_checks(responses: DataFrame) -> DataFrame:
    text_len = F.char_length("response_text")
    return with_reasons(responses, [
        null_check("customer_id", "MISSING_CUSTOMER_ID"),
        null_check("survey_id", "MISSING_SURVEY_ID"),
        ("VALUE_RANGE", F.coalesce(~F.col("response_value").between(1, 10), F.lit(False))),
        ("TEXT_LENGTH", F.coalesce(text_len > MAX_TEXT, F.lit(False))),
    ])


def input_profile(responses: DataFrame, surveys: DataFrame, day) -> DataFrame:
    d = as_date(day)
    rows = responses.filter(on_day("submission_date", d)).agg(
        F.count(F.lit(1)).alias("responses"), F.count_distinct("customer_id").alias("respondents"))
    active = surveys.filter((F.col("active_period_start") <= date_lit(d)) & (F.col("active_period_end") >= date_lit(d))) \
        .agg(F.count(F.lit(1)).alias("active_surveys"), F.sum("response_target").alias("targets"))
    rate = F.when(F.col("targets") > 0, F.round(F.col("responses") * F.lit(100.0) / F.col("targets"), 2))
    return rows.crossJoin(active).select(date_lit(d).alias("process_date"), "responses", "respondents",
                                         "active_surveys", rate.alias("response_rate"))


def latest_responses(responses: DataFrame) -> DataFrame:
    """Valid responses, one per id: latest submission, then larger value."""
    valid = response_checks(responses).filter("is_valid").drop("is_valid", "reasons")
    rest = [c for c in valid.columns if c not in ("response_id", "submission_date", "response_value")]
    return (valid.groupBy("response_id")
            .agg(F.max(F.struct("submission_date", "response_value", *rest)).alias("b"))
            .select("response_id", "b.*"))


def _top_labels(per_label: DataFrame, keys: list[str], count_col: str, k: int = 3) -> DataFrame:
    """The ``k`` labels with the highest counts per group, ties alphabetical, in order."""
    w = Window.partitionBy(*keys).orderBy(F.desc(count_col), "label")
    return (per_label.filter(F.col(count_col) > 0).withColumn("rk", F.row_number().over(w))
            .filter(F.col("rk") <= k)
            .groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("rk", "label"))).alias("top"))
            .select(*keys, F.transform("top", lambda s: s["label"]).alias("labels")))


def feedback_summary(responses: DataFrame, surveys: DataFrame, customers: DataFrame, days) -> DataFrame:
    """Per day, survey type and customer segment: count, satisfaction, NPS,
    sentiment split, key themes and detractor improvement areas."""
    days = [as_date(x) for x in (days if isinstance(days, (list, tuple)) else [days])]
    in_any = None
    for d in days:
        cond = on_day("submission_date", d)
        in_any = cond if in_any is None else in_any | cond
    tokens = word_tokens(F.col("response_text"))
    rows = (latest_responses(responses).filter(in_any & F.col("response_value").isNotNull())
            .join(surveys.select("survey_id", "survey_type"), "survey_id", "left")
            .join(customers.select("customer_id", F.col("segment").alias("customer_segment")), "customer_id", "left")
            .select(F.to_date("submission_date").alias("process_date"),
                    F.coalesce("survey_type", F.lit("UNKNOWN")).alias("survey_type"),
                    F.coalesce("customer_segment", F.lit("UNKNOWN")).alias("customer_segment"),
                    "response_value",
                    sentiment_category(sentiment_score(tokens)).alias("sentiment"),
                    labels_present(tokens, THEMES).alias("themes")))
    keys = ["process_date", "survey_type", "customer_segment"]
    per = (rows.groupBy(*keys)
           .agg(F.count(F.lit(1)).cast("int").alias("response_count"),
                F.avg("response_value").alias("avg_satisfaction_score"),
                F.count_if(F.col("response_value") >= 9).alias("promoters"),
                F.count_if(F.col("response_value") <= 6).alias("detractors"),
                F.count_if(F.col("sentiment") == "POSITIVE").alias("positive"),
                F.count_if(F.col("sentiment") == "NEGATIVE").alias("negative")))
    themes = (rows.select(*keys, (F.col("response_value") <= 6).alias("detractor"), F.explode("themes").alias("label"))
              .groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n"), F.count_if("detractor").alias("nd")))
    key_themes = _top_labels(themes, keys, "n").withColumnRenamed("labels", "key_themes")
    areas = _top_labels(themes, keys, "nd").withColumnRenamed("labels", "areas")
    return (per.join(key_themes, keys, "left").join(areas, keys, "left")
            .select("survey_type", "customer_segment", "response_count", "avg_satisfaction_score",
                    (F.lit(100.0) * (F.col("promoters") - F.col("detractors")) / F.col("response_count"))
                    .alias("nps_score"),
                    F.to_json(F.struct(F.col("positive").cast("int").alias("positive"),
                                       F.col("negative").cast("int").alias("negative"))).alias("sentiment_breakdown"),
                    F.coalesce("key_themes", F.array().cast("array<string>")).alias("key_themes"),
                    F.when(F.size("areas") > 0, F.array_join("areas", ", ")).alias("improvement_areas"),
                    "process_date"))


def run_metrics(summary: DataFrame, day) -> DataFrame:
    d = as_date(day)
    neg = F.get_json_object("sentiment_breakdown", "$.negative").cast("long")
    pos = F.get_json_object("sentiment_breakdown", "$.positive").cast("long")
    return (summary.filter(F.col("process_date") == date_lit(d))
            .agg(F.count(F.lit(1)).alias("summary_rows"), F.round(F.avg("nps_score"), 2).alias("avg_nps"),
                 F.round(F.avg("avg_satisfaction_score"), 2).alias("avg_satisfaction"),
                 F.coalesce(F.sum(F.when(neg > pos, F.col("response_count"))), F.lit(0)).cast("long")
                 .alias("negative_responses"))
            .select(date_lit(d).alias("process_date"), "*"))


def top_values(rows: DataFrame, col: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``col`` (ties ascending) joined by ', '; NULL if none."""
    counts = rows.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), "v").limit(k)
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("k"), "v")))
    return top.agg(F.when(F.count(F.lit(1)) > 0, F.array_join(F.transform(ordered, lambda s: s["v"]), ", "))
                   .alias("top"))


def top_improvement_areas(summary: DataFrame, day) -> DataFrame:
    d = as_date(day)
    return top_values(summary.filter(F.col("process_date") == date_lit(d)), "improvement_areas", 3) \
        .select(date_lit(d).alias("process_date"), F.col("top").alias("top_issues"))


def feedback_alerts(summary: DataFrame, day, run_date=None) -> DataFrame:
    d = as_date(day)
    r = as_date(run_date) if run_date else d + dt.timedelta(days=1)
    nps, sat, n = F.col("nps_score"), F.col("avg_satisfaction_score"), F.col("response_count")
    kind = (F.when(nps <= -20, "POOR_NPS").when(sat <= 5, "LOW_SATISFACTION").when(n <= 10, "LOW_RESPONSE_RATE")
            .otherwise("NEGATIVE_TREND"))
    severity = (F.when((nps <= -20) | (sat <= 4), "HIGH").when((nps <= 0) | (sat <= 6), "MEDIUM").otherwise("LOW"))
    return (summary.filter((F.col("process_date") == date_lit(d)) & ((nps <= 10) | (sat <= 7) | (n <= 20)))
            .select("survey_type", "customer_segment", kind.alias("alert_type"), severity.alias("severity"),
                    "nps_score", "avg_satisfaction_score", "response_count", date_lit(r).alias("alert_date")))


def customer_segments(responses: DataFrame, day) -> DataFrame:
    """Per customer on ``day`` over the rows as delivered: frequency, NPS-style
    mean, satisfaction level and engagement."""
    d = as_date(day)
    v = F.col("response_value")
    nps_point = F.when(v >= 9, 1).when(v <= 6, -1).otherwise(0)
    per = (responses.filter(on_day("submission_date", d) & F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("n"), F.avg(nps_point).alias("nps"), F.avg(v).alias("v")))
    level = F.when(F.col("v") >= 8, "HIGH").when(F.col("v") >= 6, "MEDIUM").otherwise("LOW")
    return per.select("customer_id", date_lit(d).alias("segment_date"), F.col("n").cast("int").alias("feedback_frequency"),
                      F.round("nps", 2).alias("avg_nps"), level.alias("satisfaction_level"),
                      F.round(F.col("n") * F.col("v"), 2).alias("engagement_score"))


def feedback_trends(summary: DataFrame, day, lookback: int = 7) -> DataFrame:
    d = as_date(day)
    today = summary.filter(F.col("process_date") == date_lit(d))
    base = summary.filter(F.col("process_date") == date_lit(d - dt.timedelta(days=lookback))) \
        .agg(F.avg("avg_satisfaction_score").alias("baseline"))
    per = (today.select(F.explode("key_themes").alias("topic_category"), "avg_satisfaction_score")
           .groupBy("topic_category")
           .agg(F.count(F.lit(1)).alias("mention_count"), F.avg("avg_satisfaction_score").alias("sentiment_score")))
    direction = (F.when(F.col("baseline").isNull(), "STABLE").when(F.col("sentiment_score") > F.col("baseline"), "IMPROVING")
                 .when(F.col("sentiment_score") < F.col("baseline"), "DECLINING").otherwise("STABLE"))
    return per.crossJoin(base).select(date_lit(d).alias("trend_date"), "topic_category", "mention_count",
                                      "sentiment_score", direction.alias("trend_direction"),
                                      (F.col("mention_count") * F.col("sentiment_score")).alias("impact_score"))


def dashboard(profile: DataFrame, metrics: DataFrame, top: DataFrame, day) -> DataFrame:
    return (profile.crossJoin(metrics.drop("process_date")).crossJoin(top.drop("process_date"))
            .select(date_lit(day).alias("metric_date"), F.col("responses").alias("total_responses"),
                    F.col("respondents").alias("unique_respondents"), F.col("avg_nps").alias("nps_score"),
                    "avg_satisfaction", "response_rate",
                    pct(F.col("negative_responses"), F.when(F.col("responses") > 0, F.col("responses")))
                    .alias("negative_feedback_pct"),
                    "top_issues"))


# ---------------------------------------------------------------- queries

def _tables(spark, root):
    return (read_table(spark, root, "survey_responses"), read_table(spark, root, "surveys"),
            read_table(spark, root, "bank_customers"))


def build_summary(spark: SparkSession, root: str, days) -> DataFrame:
    responses, surveys, customers = _tables(spark, root)
    return feedback_summary(responses, surveys, customers, days)


def run_input_checks(spark: SparkSession, root: str) -> DataFrame:
    return response_checks(read_table(spark, root, "survey_responses")).select(
        "response_id", "submission_date", "is_valid", "reasons")


def run_input_profile(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return input_profile(read_table(spark, root, "survey_responses"), read_table(spark, root, "surveys"), day)


def run_summary(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return build_summary(spark, root, day)


def run_run_metrics(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return run_metrics(build_summary(spark, root, day), day)


def run_top_areas(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return top_improvement_areas(build_summary(spark, root, day), day)


def run_alerts(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return feedback_alerts(build_summary(spark, root, day), day)


def run_segments(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return customer_segments(read_table(spark, root, "survey_responses"), day)


def run_trends(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    d = as_date(day)
    return feedback_trends(build_summary(spark, root, [d, d - dt.timedelta(days=7)]), d)


def run_dashboard(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    summary = build_summary(spark, root, day)
    return dashboard(run_input_profile(spark, root, day), run_metrics(summary, day),
                     top_improvement_areas(summary, day), day)


def aggregation_job(spark: SparkSession, root: str, run_date=None, out: str | None = None) -> DataFrame:
    """The whole daily job for D = R − 1; returns the summary rows of D."""
    r = as_date(run_date) if run_date else DEFAULT_DAY + dt.timedelta(days=1)
    d = r - dt.timedelta(days=1)
    out = out or run_folder(spark, "feedback")
    responses, surveys, customers = _tables(spark, root)
    checked = response_checks(responses)
    checked.filter(~F.col("is_valid")).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    profile = input_profile(responses, surveys, d)
    daily_path = os.path.join(out, "daily_feedback_summary")
    sinks.write_daily(feedback_summary(responses, surveys, customers, [d, d - dt.timedelta(days=7)]), daily_path, days=[d, d - dt.timedelta(days=7)])
    summary = spark.read.parquet(daily_path)
    today = summary.filter(F.col("process_date") == date_lit(d))
    metrics = run_metrics(today, d)
    sinks.write_daily(metrics, os.path.join(out, "feedback_run_metrics"), days=[d])
    top = top_improvement_areas(today, d)
    sinks.write_daily(top, os.path.join(out, "top_improvement_areas"), days=[d])
    sinks.append_new(spark, feedback_alerts(today, d, r), os.path.join(out, "feedback_alerts"),
                     ["survey_type", "customer_segment", "alert_date"])
    sinks.upsert_table(spark, customer_segments(responses, d), os.path.join(out, "customer_feedback_segments"),
                       ["customer_id", "segment_date"])
    sinks.upsert_table(spark, feedback_trends(summary, d), os.path.join(out, "feedback_trends"),
                       ["trend_date", "topic_category"])
    sinks.upsert_table(spark, dashboard(profile, metrics, top, d), os.path.join(out, "feedback_dashboard"),
                       ["metric_date"])
    return today.select(*feedback_summary(responses, surveys, customers, d).columns)


def latest_before(rows: DataFrame, events: DataFrame, key: str, at: str, event_at: str, columns: list[str]) -> DataFrame:
    """``rows`` with ``event``: the greatest ``(event_at, *columns)`` of the same ``key`` that is not after ``at``; null if there is none.

    Times are compared within (key, day) only. What earlier days hold is one row for each day
    of a key, so a key with very many events is spread over its days."""
    event = F.struct(event_at, *columns)
    found = events.select(key, F.to_date(event_at).alias("_day"), F.col(event_at).alias("_at"), event.alias("event"))
    asked = rows.select(key, F.to_date(at).alias("_day"), F.col(at).alias("_at"), F.struct(*rows.columns).alias("row"))
    days = found.groupBy(key, "_day").agg(F.max("event").alias("last")).join(asked.select(key, "_day").distinct(), [key, "_day"], "full")
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "_day", F.max("last").over(earlier).alias("earlier"))
    today = Window.partitionBy(key, "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = asked.unionByName(found, allowMissingColumns=True).withColumn("today", F.max("event").over(today)).filter("row is not null")
    return both.join(days, [key, "_day"], "left").select("row.*", F.coalesce("today", "earlier").alias("event"))


def contact_context(responses: DataFrame, clean_events: DataFrame) -> DataFrame:
    """Each valid response (its latest version) with the customer's last contact before it."""
    best = F.min_by(F.struct("customer_id", "survey_id", "submission_date", "response_value"), F.struct(
        -F.unix_micros(F.col("submission_date").cast("timestamp")), -F.coalesce("response_value", F.lit(0)), "customer_id", "survey_id"))
    current = response_checks(responses).filter("is_valid").groupBy("response_id").agg(best.alias("r")).select("response_id", "r.*")
    given = ["channel", "interaction_type", "resolution_status", "agent_id"]
    rows = latest_before(current, clean_events, "customer_id", "submission_date", "event_time", ["sequence_number", "event_id", *given])
    return rows.select(*current.columns[:4], "response_value", *[f"event.{c}" for c in ("event_id", *given)],
                       (seconds_between(F.col("submission_date"), F.col("event.event_time")) / 3600.0).alias("hours_since_contact"))


def run_contact_context(spark: SparkSession, root: str) -> DataFrame:
    return contact_context(read_table(spark, root, "survey_responses"), ix.load_clean(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB), D = 2024-03-30

INPUT_CHECKS_SQL = """
SELECT response_id, submission_date, len(reasons) = 0 AS is_valid, reasons FROM (
  SELECT *, list_filter([
    CASE WHEN customer_id IS NULL THEN 'MISSING_CUSTOMER_ID' END,
    CASE WHEN survey_id IS NULL THEN 'MISSING_SURVEY_ID' END,
    CASE WHEN response_value < 1 OR response_value > 10 THEN 'VALUE_RANGE' END,
    CASE WHEN length(response_text) > 2000 THEN 'TEXT_LENGTH' END], lambda x: x IS NOT NULL) AS reasons
  FROM survey_responses)"""

INPUT_PROFILE_SQL = """
WITH r AS (SELECT * FROM survey_responses
           WHERE submission_date >= TIMESTAMP '2024-03-30' AND submission_date < TIMESTAMP '2024-03-31'),
s AS (SELECT count(*) AS active_surveys, sum(response_target) AS targets FROM surveys
      WHERE active_period_start <= DATE '2024-03-30' AND active_period_end >= DATE '2024-03-30')
SELECT DATE '2024-03-30' AS process_date, (SELECT count(*) FROM r) AS responses,
  (SELECT count(DISTINCT customer_id) FROM r) AS respondents, active_surveys,
  CASE WHEN targets > 0 THEN round(100.0 * (SELECT count(*) FROM r) / targets, 2) END AS response_rate
FROM s"""

SEGMENTS_SQL = """
SELECT customer_id, DATE '2024-03-30' AS segment_date, count(*)::INT AS feedback_frequency,
  round(avg(CASE WHEN response_value >= 9 THEN 1 WHEN response_value <= 6 THEN -1 ELSE 0 END), 2) AS avg_nps,
  CASE WHEN avg(response_value) >= 8 THEN 'HIGH' WHEN avg(response_value) >= 6 THEN 'MEDIUM' ELSE 'LOW' END
    AS satisfaction_level,
  round(count(*) * avg(response_value), 2) AS engagement_score
FROM survey_responses
WHERE submission_date >= TIMESTAMP '2024-03-30' AND submission_date < TIMESTAMP '2024-03-31' AND customer_id IS NOT NULL
GROUP BY customer_id"""


# The summary written with the lexicon rules spelled out in SQL.
SUMMARY_SQL = f"""WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY response_id
      ORDER BY submission_date DESC, response_value DESC NULLS LAST) AS rn
    FROM survey_responses
    WHERE customer_id IS NOT NULL AND survey_id IS NOT NULL
      AND (response_value IS NULL OR response_value BETWEEN 1 AND 10)
      AND (response_text IS NULL OR length(response_text) <= {MAX_TEXT})) WHERE rn = 1),
tok AS (
  SELECT *, regexp_extract_all(lower(coalesce(response_text, '')), '[a-z]+') AS tokens FROM v
  WHERE submission_date >= TIMESTAMP '2024-03-30' AND submission_date < TIMESTAMP '2024-03-31'
    AND response_value IS NOT NULL),
w AS (SELECT *, {SQL_WEIGHTS} AS weights FROM tok),
r AS (
  SELECT coalesce(s.survey_type, 'UNKNOWN') AS survey_type, coalesce(b.segment, 'UNKNOWN') AS customer_segment,
    w.response_value,
    CASE WHEN len(weights) = 0 THEN 'NEUTRAL' WHEN list_sum(weights) / len(weights) >= 0.05 THEN 'POSITIVE'
         WHEN list_sum(weights) / len(weights) <= -0.05 THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS category,
    {sql_labels(THEMES)} AS themes
  FROM w LEFT JOIN surveys s USING (survey_id) LEFT JOIN bank_customers b USING (customer_id)),
g AS (
  SELECT survey_type, customer_segment, count(*)::INT AS response_count, avg(response_value) AS avg_satisfaction_score,
    100.0 * (count(*) FILTER (WHERE response_value >= 9) - count(*) FILTER (WHERE response_value <= 6)) / count(*)
      AS nps_score,
    '{{"positive":' || count(*) FILTER (WHERE category = 'POSITIVE') || ',"negative":'
      || count(*) FILTER (WHERE category = 'NEGATIVE') || '}}' AS sentiment_breakdown
  FROM r GROUP BY ALL),
th AS (
  SELECT survey_type, customer_segment, theme, count(*) AS n, count(*) FILTER (WHERE response_value <= 6) AS nd
  FROM (SELECT survey_type, customer_segment, response_value, unnest(themes) AS theme FROM r) GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY survey_type, customer_segment ORDER BY n DESC, theme) AS rk,
    row_number() OVER (PARTITION BY survey_type, customer_segment ORDER BY nd DESC, theme) AS rkd FROM th)
SELECT g.*,
  coalesce((SELECT list(theme ORDER BY rk) FROM ranked k WHERE k.survey_type = g.survey_type
            AND k.customer_segment = g.customer_segment AND rk <= 3), []) AS key_themes,
  (SELECT string_agg(theme, ', ' ORDER BY rkd) FROM ranked k WHERE k.survey_type = g.survey_type
     AND k.customer_segment = g.customer_segment AND rkd <= 3 AND nd > 0) AS improvement_areas,
  DATE '2024-03-30' AS process_date
FROM g"""

RUN_METRICS_SQL = f"""WITH s AS ({SUMMARY_SQL})
SELECT DATE '2024-03-30' AS process_date, count(*) AS summary_rows, round(avg(nps_score), 2) AS avg_nps,
  round(avg(avg_satisfaction_score), 2) AS avg_satisfaction,
  coalesce(sum(response_count) FILTER (WHERE CAST(json_extract(sentiment_breakdown, '$.negative') AS BIGINT)
                                       > CAST(json_extract(sentiment_breakdown, '$.positive') AS BIGINT)), 0)::BIGINT
    AS negative_responses
FROM s"""

TOP_AREAS_SQL = f"""WITH s AS ({SUMMARY_SQL}),
c AS (SELECT improvement_areas AS v, count(*) AS n FROM s WHERE improvement_areas IS NOT NULL GROUP BY 1),
t AS (SELECT * FROM c ORDER BY n DESC, v LIMIT 3)
SELECT DATE '2024-03-30' AS process_date, string_agg(v, ', ' ORDER BY n DESC, v) AS top_issues FROM t"""

ALERTS_SQL = f"""WITH s AS ({SUMMARY_SQL})
SELECT survey_type, customer_segment,
  CASE WHEN nps_score <= -20 THEN 'POOR_NPS' WHEN avg_satisfaction_score <= 5 THEN 'LOW_SATISFACTION'
       WHEN response_count <= 10 THEN 'LOW_RESPONSE_RATE' ELSE 'NEGATIVE_TREND' END AS alert_type,
  CASE WHEN nps_score <= -20 OR avg_satisfaction_score <= 4 THEN 'HIGH'
       WHEN nps_score <= 0 OR avg_satisfaction_score <= 6 THEN 'MEDIUM' ELSE 'LOW' END AS severity,
  nps_score, avg_satisfaction_score, response_count, DATE '2024-03-31' AS alert_date
FROM s WHERE nps_score <= 10 OR avg_satisfaction_score <= 7 OR response_count <= 20"""

# The same summary for the day a week earlier.
SUMMARY_WEEK_BEFORE_SQL = (SUMMARY_SQL.replace("TIMESTAMP '2024-03-30'", "TIMESTAMP '2024-03-23'")
                           .replace("TIMESTAMP '2024-03-31'", "TIMESTAMP '2024-03-24'")
                           .replace("DATE '2024-03-30'", "DATE '2024-03-23'"))

TRENDS_SQL = f"""WITH s AS ({SUMMARY_SQL}),
b AS (SELECT avg(avg_satisfaction_score) AS baseline FROM ({SUMMARY_WEEK_BEFORE_SQL})),
t AS (SELECT theme, count(*) AS mention_count, avg(avg_satisfaction_score) AS sentiment_score
      FROM (SELECT unnest(key_themes) AS theme, avg_satisfaction_score FROM s) GROUP BY theme)
SELECT DATE '2024-03-30' AS trend_date, theme AS topic_category, mention_count, sentiment_score,
  CASE WHEN baseline IS NULL THEN 'STABLE' WHEN sentiment_score > baseline THEN 'IMPROVING'
       WHEN sentiment_score < baseline THEN 'DECLINING' ELSE 'STABLE' END AS trend_direction,
  mention_count * sentiment_score AS impact_score
FROM t, b"""

DASHBOARD_SQL = f"""WITH i AS ({INPUT_PROFILE_SQL}), m AS ({RUN_METRICS_SQL}), t AS ({TOP_AREAS_SQL})
SELECT DATE '2024-03-30' AS metric_date, responses AS total_responses, respondents AS unique_respondents,
  avg_nps AS nps_score, avg_satisfaction, response_rate,
  round(100.0 * negative_responses / nullif(responses, 0), 2) AS negative_feedback_pct, top_issues
FROM i, m, t"""

CONTACT_CONTEXT_SQL = f"""WITH {ix.CLEAN_EVENTS_CTE},
r AS (SELECT s.* FROM survey_responses s WHERE customer_id IS NOT NULL AND survey_id IS NOT NULL AND coalesce(response_value BETWEEN 1 AND 10, true)
        AND coalesce(length(response_text) <= 2000, true)
      QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY submission_date DESC, response_value DESC NULLS LAST, customer_id, survey_id) = 1)
SELECT r.response_id, r.customer_id, r.survey_id, r.submission_date, r.response_value, e.event_id, e.channel, e.interaction_type, e.resolution_status, e.agent_id,
  (epoch_us(r.submission_date) - epoch_us(e.event_time)) / 3600e6 AS hours_since_contact
FROM r LEFT JOIN clean e ON e.customer_id = r.customer_id AND e.event_time <= r.submission_date
QUALIFY row_number() OVER (PARTITION BY r.response_id ORDER BY e.event_time DESC, e.sequence_number DESC, e.event_id DESC) = 1"""
