"""Sentiment analysis: social feed ingestion, lexicon scoring of customer
messages, the daily table per customer and channel, metrics, alerts,
customer profiles, channel-topic trends and the dashboard."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import as_date, date_lit, in_days, on_day, pct
from ledgerwatch.functions.text import (
    EMOTIONS, SQL_WEIGHTS, THEMES, labels_present, sentiment_category, sentiment_score, sql_labels, word_tokens,
)
from ledgerwatch.session import run_folder
from ledgerwatch.sources import sinks
from ledgerwatch.sources.tables import read_table

DEFAULT_DAY = dt.date(2024, 3, 30)
ALERT_THRESHOLD = -0.3
MAX_MESSAGE = 5000
FEED_SCHEMA = "struct<data: array<string>>"
MENTION_COLUMNS = ["platform", "content", "post_timestamp", "author_handle", "reach_metrics",
                   "engagement_metrics", "mention_type"]


def _iso_time(col) -> F.Column:
    return col.try_cast("timestamp").cast("timestamp_ntz")


def social_mentions(payloads: DataFrame) -> DataFrame:
    """Twitter and Facebook posts as mention rows; the first entry of each
    (platform, content, post_timestamp) key wins, in feed order."""
    entries = (payloads.filter(F.col("source").isin("TWITTER", "FACEBOOK"))
               .select("source", "fetched_at", "fetch_id", F.from_json("payload", FEED_SCHEMA).alias("j"))
               .select("source", "fetched_at", "fetch_id", F.posexplode("j.data").alias("pos", "e")))

    def js(path: str) -> F.Column:
        return F.get_json_object("e", path)

    is_tw = F.col("source") == "TWITTER"
    likes = F.coalesce(js("$.likes.summary.total_count").cast("long"), F.lit(0))
    rows = entries.select(
        "fetched_at", "fetch_id", "pos",
        F.col("source").alias("platform"),
        F.when(is_tw, js("$.text")).otherwise(F.coalesce(js("$.message"), F.lit(""))).alias("content"),
        _iso_time(F.when(is_tw, js("$.created_at")).otherwise(js("$.created_time"))).alias("post_timestamp"),
        F.when(is_tw, F.coalesce(js("$.username"), F.lit("unknown"))).alias("author_handle"),
        F.when(is_tw, F.coalesce(js("$.public_metrics"), F.lit("{}")))
        .otherwise(F.to_json(F.struct(likes.alias("likes")))).alias("reach_metrics"),
        F.when(is_tw, F.coalesce(js("$.public_metrics"), F.lit("{}"))).alias("engagement_metrics"),
        F.lit("MENTION").alias("mention_type"))
    keys = ["platform", "content", "post_timestamp"]
    first = F.min(F.struct("fetched_at", "fetch_id", "pos", "author_handle", "reach_metrics", "engagement_metrics"))
    return (rows.filter(F.col("post_timestamp").isNotNull())
            .groupBy(*keys).agg(first.alias("f"))
            .select(*keys, "f.author_handle", "f.reach_metrics", "f.engagement_metrics",
                    F.lit("MENTION").alias("mention_type")))


def message_checks(messages: DataFrame) -> DataFrame:
    length = F.char_length("message_content")
    return messages.withColumn("is_valid", F.col("customer_id").isNotNull() & F.col("message_content").isNotNull()
                               & length.between(1, MAX_MESSAGE))


def score_texts(messages: DataFrame) -> DataFrame:
    """Valid messages with score, category, emotions and topics."""
    tokens = word_tokens(F.col("message_content"))
    return (message_checks(messages).filter("is_valid")
            .withColumn("tokens", tokens)
            .select("message_id", "customer_id", "channel", "sent_at",
                    sentiment_score(F.col("tokens")).alias("sentiment_score"),
                    sentiment_category(sentiment_score(F.col("tokens"))).alias("sentiment_category"),
                    labels_present(F.col("tokens"), EMOTIONS).alias("emotion_indicators"),
                    labels_present(F.col("tokens"), THEMES).alias("topic_categories")))


def input_profile(messages: DataFrame, mentions: DataFrame, day) -> DataFrame:
    d = as_date(day)
    comms = messages.filter(on_day("sent_at", d)).agg(F.count(F.lit(1)).alias("communications"))
    ment = mentions.filter(on_day("post_timestamp", d)).agg(F.count(F.lit(1)).alias("mentions"))
    return comms.crossJoin(ment).select(date_lit(d).alias("process_date"), "communications", "mentions",
                                        (F.col("communications") + F.col("mentions")).alias("total"))


def _label_flags(col: str, vocabulary: dict, prefix: str) -> list[F.Column]:
    """One boolean aggregate per label: does any row list it? (a set union
    without collecting lists)."""
    return [F.bool_or(F.array_contains(col, label)).alias(prefix + label) for label in sorted(vocabulary)]


def _labels_from_flags(vocabulary: dict, prefix: str) -> F.Column:
    return F.array_compact(F.array(*[F.when(F.col(prefix + label), F.lit(label)) for label in sorted(vocabulary)]))


def daily_sentiment(scores: DataFrame, days, threshold: float = ALERT_THRESHOLD, trend_days: int = 7) -> DataFrame:
    """Per day, customer and channel: mean score, category, emotion and topic
    unions, trend against the previous ``trend_days`` days, alert flag."""
    days = sorted(as_date(x) for x in (days if isinstance(days, (list, tuple)) else [days]))
    first, last = days[0] - dt.timedelta(days=trend_days), days[-1]
    keys = ["customer_id", "channel"]
    per_day = (scores.filter(in_days("sent_at", first, last))
               .groupBy(*keys, F.to_date("sent_at").alias("process_date"))
               .agg(F.sum("sentiment_score").alias("s"), F.count(F.lit(1)).alias("n"),
                    *_label_flags("emotion_indicators", EMOTIONS, "e_"), *_label_flags("topic_categories", THEMES, "t_"))
               .withColumn("emotions", _labels_from_flags(EMOTIONS, "e_"))
               .withColumn("topics", _labels_from_flags(THEMES, "t_")))
    w = (Window.partitionBy(*keys).orderBy(F.unix_date("process_date"))
         .rangeBetween(-trend_days, -1))
    with_prev = per_day.withColumn("ps", F.sum("s").over(w)).withColumn("pn", F.sum("n").over(w))
    score = F.col("s") / F.col("n")
    diff = F.col("sentiment_score") - F.col("ps") / F.col("pn")
    trend = (F.when(F.col("pn").isNull(), "STABLE").when(diff > 0.05, "IMPROVING").when(diff < -0.05, "DECLINING")
             .otherwise("STABLE"))
    return (with_prev.filter(F.col("process_date").isin(*days))
            .withColumn("sentiment_score", score)
            .select(*keys, "sentiment_score", sentiment_category(F.col("sentiment_score")).alias("sentiment_category"),
                    F.col("emotions").alias("emotion_indicators"), F.col("topics").alias("topic_categories"),
                    trend.alias("trend_direction"), (F.col("sentiment_score") <= threshold).alias("alert_threshold_met"),
                    "process_date"))


def run_metrics(daily: DataFrame, day) -> DataFrame:
    d = as_date(day)
    n = F.count(F.lit(1))

    def share(c: F.Column) -> F.Column:
        return F.coalesce(pct(c, n), F.lit(0.0))

    neg = F.count_if(F.col("sentiment_category") == "NEGATIVE")
    pos = F.count_if(F.col("sentiment_category") == "POSITIVE")
    return (daily.filter(F.col("process_date") == date_lit(d))
            .agg(n.alias("total_rows"), neg.alias("negative"), pos.alias("positive"),
                 F.count_if("alert_threshold_met").alias("flagged"), F.round(F.avg("sentiment_score"), 3).alias("mean_score"),
                 share(neg).alias("negative_pct"), share(pos).alias("positive_pct"))
            .select(date_lit(d).alias("process_date"), "*"))


def sentiment_alerts(daily: DataFrame, day, run_date=None, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    d = as_date(day)
    r = as_date(run_date) if run_date else d + dt.timedelta(days=1)
    s, flagged = F.col("sentiment_score"), F.col("alert_threshold_met")
    kind = (F.when(s <= -0.7, "EXTREMELY_NEGATIVE").when(s <= -0.4, "HIGHLY_NEGATIVE")
            .when((F.col("trend_direction") == "DECLINING") & (s <= -0.2), "NEGATIVE_TREND")
            .otherwise("ATTENTION_REQUIRED"))
    severity = F.when(s <= -0.7, "CRITICAL").when((s <= -0.4) | flagged, "HIGH").otherwise("MEDIUM")
    action = (F.when(s <= -0.7, "IMMEDIATE_ESCALATION").when(s <= -0.4, "PROACTIVE_OUTREACH")
              .otherwise("MONITOR_CLOSELY"))
    return (daily.filter((F.col("process_date") == date_lit(d)) & ((s <= threshold) | flagged))
            .select("customer_id", "channel", "sentiment_score", kind.alias("alert_type"), severity.alias("severity"),
                    action.alias("recommended_action"), date_lit(r).alias("alert_date")))


def customer_profiles(daily: DataFrame, day) -> DataFrame:
    d = as_date(day)
    rows = daily.filter(F.col("process_date") == date_lit(d))
    per = rows.groupBy("customer_id").agg(F.avg("sentiment_score").alias("mean"),
                                          F.round(F.stddev_samp("sentiment_score"), 3).alias("sentiment_volatility"))
    emotions = (rows.select("customer_id", F.explode("emotion_indicators").alias("e"))
                .groupBy("customer_id", "e").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("customer_id").agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("e").alias("v")))["v"]
                                            .alias("dominant_emotion")))
    risk = F.when(F.col("mean") <= -0.5, "HIGH").when(F.col("mean") <= -0.2, "MEDIUM").otherwise("LOW")
    return (per.join(emotions, "customer_id", "left")
            .select("customer_id", date_lit(d).alias("profile_date"), F.round("mean", 3).alias("avg_sentiment"), "sentiment_volatility",
                    "dominant_emotion", risk.alias("risk_level")))


def sentiment_trends(daily: DataFrame, day) -> DataFrame:
    d = as_date(day)
    today = daily.filter(F.col("process_date") == date_lit(d))
    week = (daily.filter(F.col("process_date") == date_lit(d - dt.timedelta(days=7)))
            .groupBy("channel").agg(F.avg("sentiment_score").alias("week_mean")))
    yesterday = (daily.filter(F.col("process_date") == date_lit(d - dt.timedelta(days=1)))
                 .groupBy("channel").agg(F.count(F.lit(1)).alias("prev_rows")))
    per = (today.select("channel", F.explode("topic_categories").alias("topic"), "sentiment_score", "alert_threshold_met")
           .groupBy("channel", "topic")
           .agg(F.count(F.lit(1)).alias("mention_count"), F.avg("sentiment_score").alias("avg_score"),
                F.bool_or("alert_threshold_met").alias("alert_flag")))
    movement = (F.when(F.col("week_mean").isNull(), "STABLE").when(F.col("avg_score") > F.col("week_mean"), "IMPROVING")
                .when(F.col("avg_score") < F.col("week_mean"), "DECLINING").otherwise("STABLE"))
    return (per.join(week, "channel", "left").join(yesterday, "channel", "left")
            .select(date_lit(d).alias("trend_date"), "channel", "topic", "mention_count", "avg_score",
                    movement.alias("movement"),
                    (F.col("mention_count") - F.coalesce(F.col("prev_rows"), F.lit(0))).alias("volume_change"),
                    "alert_flag"))


def dashboard(profile: DataFrame, metrics: DataFrame, day) -> DataFrame:
    return profile.crossJoin(metrics.drop("process_date")).select(
        date_lit(day).alias("metric_date"), "communications", "mentions", "total", "total_rows", "negative",
        "positive", "flagged", "mean_score", "negative_pct", "positive_pct")


# ---------------------------------------------------------------- queries

def build_scores(spark: SparkSession, root: str) -> DataFrame:
    return score_texts(read_table(spark, root, "customer_messages"))


def build_daily(spark: SparkSession, root: str, days) -> DataFrame:
    return daily_sentiment(build_scores(spark, root), days)


def run_mentions(spark: SparkSession, root: str) -> DataFrame:
    return social_mentions(read_table(spark, root, "feed_payloads"))


def run_scores(spark: SparkSession, root: str) -> DataFrame:
    return build_scores(spark, root)


def run_input_profile(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return input_profile(read_table(spark, root, "customer_messages"), run_mentions(spark, root), day)


def run_daily(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return build_daily(spark, root, day)


def run_run_metrics(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return run_metrics(build_daily(spark, root, day), day)


def run_alerts(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return sentiment_alerts(build_daily(spark, root, day), day)


def run_profiles(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return customer_profiles(build_daily(spark, root, day), day)


def run_trends(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    d = as_date(day)
    return sentiment_trends(build_daily(spark, root, [d, d - dt.timedelta(days=1), d - dt.timedelta(days=7)]), d)


def run_dashboard(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return dashboard(run_input_profile(spark, root, day), run_run_metrics(spark, root, day), day)


def analysis_job(spark: SparkSession, root: str, run_date=None, out: str | None = None) -> DataFrame:
    """The whole daily job for D = R − 1; returns the daily rows of D."""
    r = as_date(run_date) if run_date else DEFAULT_DAY + dt.timedelta(days=1)
    d = r - dt.timedelta(days=1)
    out = out or run_folder(spark, "sentiment")
    messages = read_table(spark, root, "customer_messages")
    mentions_path = os.path.join(out, "social_media_mentions")
    existing = sinks.read_if_exists(spark, mentions_path)
    fresh = social_mentions(read_table(spark, root, "feed_payloads"))
    if existing is None:
        fresh.write.mode("overwrite").parquet(os.path.join(mentions_path))
    else:
        sinks.append_new(spark, fresh, mentions_path, ["platform", "content", "post_timestamp"])
    mentions = spark.read.parquet(mentions_path)
    profile = input_profile(messages, mentions, d)
    if profile.first()["total"] == 0:
        return spark.createDataFrame([], daily_sentiment(score_texts(messages), d).schema)
    message_checks(messages).filter(~F.col("is_valid")).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    daily_path = os.path.join(out, "daily_sentiment_analysis")
    days = [d, d - dt.timedelta(days=1), d - dt.timedelta(days=7)]
    sinks.write_daily(daily_sentiment(score_texts(messages), days), daily_path, days=days)
    daily = spark.read.parquet(daily_path)
    today = daily.filter(F.col("process_date") == date_lit(d))
    metrics = run_metrics(today, d)
    sinks.write_daily(metrics, os.path.join(out, "sentiment_run_metrics"), days=[d])
    sinks.append_new(spark, sentiment_alerts(today, d, r), os.path.join(out, "sentiment_alerts"),
                     ["customer_id", "channel", "alert_date"])
    sinks.upsert_table(spark, customer_profiles(today, d), os.path.join(out, "customer_sentiment_profiles"),
                       ["customer_id", "profile_date"])
    sinks.upsert_table(spark, sentiment_trends(daily, d), os.path.join(out, "sentiment_trends"),
                       ["trend_date", "channel", "topic"])
    sinks.upsert_table(spark, dashboard(profile, metrics, d), os.path.join(out, "sentiment_dashboard"), ["metric_date"])
    return today.select(*daily_sentiment(score_texts(messages), d).columns)


def mention_sentiment(mentions: DataFrame) -> DataFrame:
    """Mentions, mean score and share of negative ones per day, platform and topic (``NONE`` if a mention has no topic)."""
    rows = mentions.withColumn("tokens", word_tokens(F.col("content"))).withColumn("score", sentiment_score(F.col("tokens")))
    topics = labels_present(F.col("tokens"), THEMES)
    rows = rows.select(F.to_date("post_timestamp").alias("mention_date"), "platform", "score", sentiment_category(F.col("score")).alias("category"),
                       F.explode(F.when(F.size(topics) > 0, topics).otherwise(F.array(F.lit("NONE")))).alias("topic"))
    return (rows.groupBy("mention_date", "platform", "topic")
            .agg(F.count("*").alias("mentions"), F.avg("score").alias("avg_score"), F.count_if(F.col("category") == "NEGATIVE").alias("negative_mentions"))
            .withColumn("negative_pct", F.round(F.lit(100.0) * F.col("negative_mentions") / F.col("mentions"), 2)))


def run_mention_sentiment(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sentiment of all mentions; those that are empty or too long go to ``quarantine`` below ``out``."""
    out = out or run_folder(spark, "mention_sentiment")
    mentions = spark.read.parquet(sinks.write_snapshot(social_mentions(read_table(spark, root, "feed_payloads")), out, "mentions"))
    fits = F.coalesce(F.char_length("content").between(1, MAX_MESSAGE), F.lit(False))
    sinks.write_snapshot(mentions.filter(~fits), out, "quarantine")
    return mention_sentiment(mentions.filter(fits))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SCORES_SQL = f"""
WITH m AS (
  SELECT *, regexp_extract_all(lower(coalesce(message_content, '')), '[a-z]+') AS tokens FROM customer_messages
  WHERE customer_id IS NOT NULL AND message_content IS NOT NULL AND length(message_content) BETWEEN 1 AND {MAX_MESSAGE}),
w AS (
  SELECT *, {SQL_WEIGHTS} AS weights FROM m),
s AS (SELECT *, CASE WHEN len(weights) > 0 THEN list_sum(weights) / len(weights) ELSE 0.0 END AS score FROM w)
SELECT message_id, customer_id, channel, sent_at, score AS sentiment_score,
  CASE WHEN score >= 0.05 THEN 'POSITIVE' WHEN score <= -0.05 THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS sentiment_category,
  {sql_labels(EMOTIONS)} AS emotion_indicators, {sql_labels(THEMES)} AS topic_categories
FROM s"""

MENTIONS_SQL = """
WITH p AS (SELECT * FROM feed_payloads WHERE source IN ('TWITTER', 'FACEBOOK') AND json_valid(payload)),
e AS (SELECT source, fetched_at, fetch_id, generate_subscripts(x, 1) AS pos, unnest(x) AS e
      FROM (SELECT *, CAST(json_extract(payload, '$.data') AS JSON[]) AS x FROM p)),
r AS (
  SELECT source AS platform, fetched_at, fetch_id, pos,
    CASE WHEN source = 'TWITTER' THEN e ->> 'text' ELSE coalesce(e ->> 'message', '') END AS content,
    try_cast(rtrim(CASE WHEN source = 'TWITTER' THEN e ->> 'created_at' ELSE e ->> 'created_time' END, 'Z')
             AS TIMESTAMP) AS post_timestamp,
    CASE WHEN source = 'TWITTER' THEN coalesce(e ->> 'username', 'unknown') END AS author_handle,
    CASE WHEN source = 'TWITTER' THEN coalesce(CAST(json_extract(e, '$.public_metrics') AS VARCHAR), '{}')
         ELSE '{"likes":' || coalesce(CAST(json_extract(e, '$.likes.summary.total_count') AS BIGINT), 0) || '}'
    END AS reach_metrics,
    CASE WHEN source = 'TWITTER' THEN coalesce(CAST(json_extract(e, '$.public_metrics') AS VARCHAR), '{}') END
      AS engagement_metrics
  FROM e)
SELECT platform, content, post_timestamp, author_handle, reach_metrics, engagement_metrics, 'MENTION' AS mention_type
FROM (SELECT *, row_number() OVER (PARTITION BY platform, content, post_timestamp
                                   ORDER BY fetched_at, fetch_id, pos) AS rn
      FROM r WHERE post_timestamp IS NOT NULL)
WHERE rn = 1"""

def _daily_sql(day) -> str:
    """Reference SQL of the daily table for one day."""
    d = as_date(day)
    nxt, week = d + dt.timedelta(days=1), d - dt.timedelta(days=7)
    return f"""WITH scores AS ({SCORES_SQL}),
d AS (SELECT customer_id, channel, avg(sentiment_score) AS score,
        list_sort(list_distinct(flatten(list(emotion_indicators)))) AS emotions,
        list_sort(list_distinct(flatten(list(topic_categories)))) AS topics
      FROM scores WHERE sent_at >= TIMESTAMP '{d}' AND sent_at < TIMESTAMP '{nxt}' GROUP BY ALL),
h AS (SELECT customer_id, channel, avg(sentiment_score) AS prev FROM scores
      WHERE sent_at >= TIMESTAMP '{week}' AND sent_at < TIMESTAMP '{d}' GROUP BY ALL)
SELECT customer_id, channel, score AS sentiment_score,
  CASE WHEN score >= 0.05 THEN 'POSITIVE' WHEN score <= -0.05 THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS sentiment_category,
  emotions AS emotion_indicators, topics AS topic_categories,
  CASE WHEN prev IS NULL THEN 'STABLE' WHEN score - prev > 0.05 THEN 'IMPROVING'
       WHEN score - prev < -0.05 THEN 'DECLINING' ELSE 'STABLE' END AS trend_direction,
  score <= -0.3 AS alert_threshold_met, DATE '{d}' AS process_date
FROM d LEFT JOIN h USING (customer_id, channel)"""


DAILY_SQL = _daily_sql(DEFAULT_DAY)

TRENDS_SQL = f"""WITH today AS ({_daily_sql(DEFAULT_DAY)}),
yesterday AS ({_daily_sql(DEFAULT_DAY - dt.timedelta(days=1))}),
week AS ({_daily_sql(DEFAULT_DAY - dt.timedelta(days=7))}),
t AS (SELECT channel, topic, count(*) AS mention_count, avg(sentiment_score) AS avg_score,
        bool_or(alert_threshold_met) AS alert_flag
      FROM (SELECT channel, unnest(topic_categories) AS topic, sentiment_score, alert_threshold_met FROM today)
      GROUP BY ALL),
w AS (SELECT channel, avg(sentiment_score) AS wm FROM week GROUP BY channel),
y AS (SELECT channel, count(*) AS yn FROM yesterday GROUP BY channel)
SELECT DATE '{DEFAULT_DAY}' AS trend_date, t.channel, t.topic, t.mention_count, t.avg_score,
  CASE WHEN w.wm IS NULL THEN 'STABLE' WHEN t.avg_score > w.wm THEN 'IMPROVING'
       WHEN t.avg_score < w.wm THEN 'DECLINING' ELSE 'STABLE' END AS movement,
  t.mention_count - coalesce(y.yn, 0) AS volume_change, t.alert_flag
FROM t LEFT JOIN w USING (channel) LEFT JOIN y USING (channel)"""

RUN_METRICS_SQL = f"""WITH d AS ({DAILY_SQL})
SELECT DATE '2024-03-30' AS process_date, count(*) AS total_rows,
  count(*) FILTER (WHERE sentiment_category = 'NEGATIVE') AS negative,
  count(*) FILTER (WHERE sentiment_category = 'POSITIVE') AS positive,
  count(*) FILTER (WHERE alert_threshold_met) AS flagged, round(avg(sentiment_score), 3) AS mean_score,
  coalesce(round(100.0 * count(*) FILTER (WHERE sentiment_category = 'NEGATIVE') / nullif(count(*), 0), 2), 0.0)
    AS negative_pct,
  coalesce(round(100.0 * count(*) FILTER (WHERE sentiment_category = 'POSITIVE') / nullif(count(*), 0), 2), 0.0)
    AS positive_pct
FROM d"""

ALERTS_SQL = f"""WITH d AS ({DAILY_SQL})
SELECT customer_id, channel, sentiment_score,
  CASE WHEN sentiment_score <= -0.7 THEN 'EXTREMELY_NEGATIVE' WHEN sentiment_score <= -0.4 THEN 'HIGHLY_NEGATIVE'
       WHEN trend_direction = 'DECLINING' AND sentiment_score <= -0.2 THEN 'NEGATIVE_TREND'
       ELSE 'ATTENTION_REQUIRED' END AS alert_type,
  CASE WHEN sentiment_score <= -0.7 THEN 'CRITICAL' WHEN sentiment_score <= -0.4 OR alert_threshold_met THEN 'HIGH'
       ELSE 'MEDIUM' END AS severity,
  CASE WHEN sentiment_score <= -0.7 THEN 'IMMEDIATE_ESCALATION' WHEN sentiment_score <= -0.4 THEN 'PROACTIVE_OUTREACH'
       ELSE 'MONITOR_CLOSELY' END AS recommended_action,
  DATE '2024-03-31' AS alert_date
FROM d WHERE sentiment_score <= -0.3 OR alert_threshold_met"""

PROFILES_SQL = f"""WITH d AS ({DAILY_SQL}),
e AS (SELECT customer_id, e, count(*) AS n FROM (SELECT customer_id, unnest(emotion_indicators) AS e FROM d)
      GROUP BY ALL),
dom AS (SELECT customer_id, arg_min(e, (-n, e)) AS dominant FROM e GROUP BY customer_id)
SELECT customer_id, DATE '2024-03-30' AS profile_date, round(avg(sentiment_score), 3) AS avg_sentiment,
  round(stddev_samp(sentiment_score), 3) AS sentiment_volatility, any_value(dom.dominant) AS dominant_emotion,
  CASE WHEN avg(sentiment_score) <= -0.5 THEN 'HIGH' WHEN avg(sentiment_score) <= -0.2 THEN 'MEDIUM'
       ELSE 'LOW' END AS risk_level
FROM d LEFT JOIN dom USING (customer_id) GROUP BY customer_id"""

INPUT_PROFILE_SQL = f"""WITH m AS ({MENTIONS_SQL})
SELECT DATE '2024-03-30' AS process_date, c.n AS communications, k.n AS mentions, c.n + k.n AS total
FROM (SELECT count(*) AS n FROM customer_messages WHERE sent_at >= TIMESTAMP '2024-03-30'
        AND sent_at < TIMESTAMP '2024-03-31') c,
     (SELECT count(*) AS n FROM m WHERE post_timestamp >= TIMESTAMP '2024-03-30'
        AND post_timestamp < TIMESTAMP '2024-03-31') k"""

DASHBOARD_SQL = f"""WITH i AS ({INPUT_PROFILE_SQL}), r AS ({RUN_METRICS_SQL})
SELECT DATE '2024-03-30' AS metric_date, communications, mentions, total, total_rows, negative, positive, flagged,
  mean_score, negative_pct, positive_pct FROM i, r"""

MENTION_SENTIMENT_SQL = f"""WITH m AS (SELECT *, regexp_extract_all(lower(content), '[a-z]+') AS tokens FROM ({MENTIONS_SQL})
  WHERE length(content) BETWEEN 1 AND {MAX_MESSAGE}),
w AS (SELECT *, {SQL_WEIGHTS} AS weights, {sql_labels(THEMES)} AS topics FROM m),
s AS (SELECT CAST(post_timestamp AS DATE) AS mention_date, platform, CASE WHEN len(weights) > 0 THEN list_sum(weights) / len(weights) ELSE 0.0 END AS score,
        unnest(CASE WHEN len(topics) > 0 THEN topics ELSE ['NONE'] END) AS topic FROM w)
SELECT mention_date, platform, topic, count(*) AS mentions, avg(score) AS avg_score, count(*) FILTER (WHERE score <= -0.05) AS negative_mentions,
  round(100.0 * count(*) FILTER (WHERE score <= -0.05) / count(*), 2) AS negative_pct FROM s GROUP BY ALL"""
