"""Sanctions screening: list feed merge, fuzzy name matching of every customer
against sanctioned names and aliases, the daily screening table, alerts,
status updates, run metrics and the dashboard.

The name match is an exact similarity join, not a cross product: names are
reduced to distinct normal forms and cut into one part more than the threshold
allows edits. Edits can't touch every part, so a matching name holds one of them
unchanged and near its place, and only such pairs are compared. No match is
lost; each candidate is then scored with Spark's ``levenshtein``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import as_date, date_lit, pct, tier
from ledgerwatch.functions.text import normal_name
from ledgerwatch.session import run_folder
from ledgerwatch.sources import sinks
from ledgerwatch.sources.tables import read_table

DEFAULT_DAY = dt.date(2024, 3, 31)
MATCH_THRESHOLD = 85
ESCALATION_SCORE = 90

OFAC_SCHEMA = "struct<entities: array<struct<name: string, type: string, date: string, sanction_type: string>>>"
UN_SCHEMA = "struct<results: array<struct<name: string, listed_on: string>>>"

LIST_COLUMNS = ["entity_name", "list_source", "list_id", "entity_type", "aliases", "jurisdiction",
                "sanction_type", "effective_date", "confidence_score"]


def feed_entries(payloads: DataFrame) -> DataFrame:
    """OFAC and UN feed entries in feed order (fetched_at, fetch_id, position);
    unparsable bodies and entries without a name are skipped."""
    ofac = (payloads.filter(F.col("source") == "OFAC")
            .select("fetched_at", "fetch_id", F.from_json("payload", OFAC_SCHEMA).alias("j"))
            .select("fetched_at", "fetch_id", F.posexplode("j.entities").alias("pos", "e"))
            .select("fetched_at", "fetch_id", "pos", F.col("e.name").alias("entity_name"),
                    F.lit("OFAC").alias("list_source"), F.col("e.type").alias("entity_type"),
                    F.col("e.sanction_type").alias("sanction_type"),
                    F.try_to_date(F.col("e.date")).alias("effective_date")))
    un = (payloads.filter(F.col("source") == "UN")
          .select("fetched_at", "fetch_id", F.from_json("payload", UN_SCHEMA).alias("j"))
          .select("fetched_at", "fetch_id", F.posexplode("j.results").alias("pos", "e"))
          .select("fetched_at", "fetch_id", "pos", F.col("e.name").alias("entity_name"),
                  F.lit("UN").alias("list_source"), F.lit("INDIVIDUAL").alias("entity_type"),
                  F.lit("ASSET_FREEZE").alias("sanction_type"),
                  F.try_to_date(F.col("e.listed_on")).alias("effective_date")))
    return ofac.unionByName(un).filter(F.col("entity_name").isNotNull())


def unparsable_payloads(payloads: DataFrame) -> DataFrame:
    lists = payloads.filter(F.col("source").isin("OFAC", "UN"))
    parsed = F.when(F.col("source") == "OFAC", F.from_json("payload", OFAC_SCHEMA)["entities"].isNotNull()) \
        .otherwise(F.from_json("payload", UN_SCHEMA)["results"].isNotNull())
    return lists.filter(~F.coalesce(parsed, F.lit(False))).select("fetch_id", "source", "fetched_at")


def load_feeds(lists: DataFrame, payloads: DataFrame) -> DataFrame:
    """Next list snapshot keyed on (entity_name, list_source): the last feed date
    wins (a NULL too); other attributes stay the target's, or the first feed entry's."""
    keys = ["entity_name", "list_source"]
    target = (lists.filter(F.col("entity_name").isNotNull())
              .groupBy(*keys).agg(F.min(F.struct("list_id", *[c for c in LIST_COLUMNS if c not in keys
                                                              and c != "list_id"])).alias("t"))
              .select(*keys, "t.*"))
    order = F.struct("fetched_at", "fetch_id", "pos")
    feed = (feed_entries(payloads).groupBy(*keys)
            .agg(F.max(F.struct(order.alias("o"), F.col("effective_date").alias("d")))["d"].alias("feed_date"),
                 F.min(F.struct(order.alias("o"), "entity_type", "sanction_type")).alias("first"))
            .select(*keys, "feed_date", F.col("first.entity_type").alias("f_type"),
                    F.col("first.sanction_type").alias("f_sanction"), F.lit(True).alias("in_feed")))
    joined = target.withColumn("in_target", F.lit(True)).join(feed, keys, "full_outer")
    old = F.col("in_target").isNotNull()
    return joined.select(
        *keys, "list_id",
        F.when(old, F.col("entity_type")).otherwise(F.col("f_type")).alias("entity_type"),
        "aliases", "jurisdiction",
        F.when(old, F.col("sanction_type")).otherwise(F.col("f_sanction")).alias("sanction_type"),
        F.when(F.col("in_feed").isNotNull(), F.col("feed_date")).otherwise(F.col("effective_date"))
        .alias("effective_date"),
        "confidence_score")


def input_profile(snapshot: DataFrame, customers: DataFrame, run_date) -> DataFrame:
    r = as_date(run_date)
    recent = snapshot.agg(F.count_if(F.col("effective_date") >= date_lit(r - dt.timedelta(days=7)))
                          .alias("recent_entries"))
    return recent.crossJoin(customers.agg(F.count(F.lit(1)).alias("customers_to_screen"))) \
        .select(date_lit(r).alias("run_date"), "recent_entries", "customers_to_screen")


# ---------------------------------------------------------------- fuzzy match

def _edits(length: Column, threshold: float) -> Column:
    """The most edits that a pair may differ by whose longer name has this length."""
    return F.floor(length * F.lit((100.0 - threshold) / 100.0) + F.lit(1e-9)).cast("int")


def _longest(length: Column, threshold: float) -> Column:
    """The longest name that can still match one of this length."""
    return F.floor(length * F.lit(100.0 / threshold) + F.lit(1e-9)).cast("int")


def _segment(length: Column, edits: Column, i: Column) -> tuple[Column, Column]:
    """Start (from 0) and size of part ``i`` of a name cut into ``edits + 1`` parts, the longer ones last."""
    size, short = F.floor(length / (edits + 1)), edits + 1 - length % (edits + 1)
    return (i * size + F.greatest(i - short, F.lit(0))).cast("int"), (size + (i >= short).cast("int")).cast("int")


def name_segments(names: DataFrame, threshold: float) -> DataFrame:
    """``a, length, edits, part, piece``: each name cut into one part more than it may have edits."""
    n = F.length("a")
    cut = names.select("a", n.alias("length"), F.explode(F.sequence(_edits(n, threshold), _edits(_longest(n, threshold), threshold))).alias("edits"))
    start, size = _segment(F.col("length"), F.col("edits"), F.col("part"))
    return cut.select("*", F.explode(F.sequence(F.lit(0), "edits")).alias("part")).withColumn("piece", F.substring("a", start + 1, size))


def name_pieces(names: DataFrame, threshold: float) -> DataFrame:
    """``b, length, edits, part, piece``: the pieces of each name that can equal a part of a name of another length.

    Some part of a matching name is unchanged, with at most as many edits before it as there are
    parts before it, and after it likewise. That bounds how far the piece can have moved.
    """
    n = F.length("b")
    least = F.ceil(n * F.lit(threshold / 100.0) - F.lit(1e-9)).cast("int")
    lengths = names.select("b", n.alias("own"), F.explode(F.sequence(least, _longest(n, threshold))).alias("length"))
    lengths = lengths.withColumn("edits", _edits(F.greatest("own", "length"), threshold))
    start, size = _segment(F.col("length"), F.col("edits"), F.col("part"))
    placed = lengths.select("*", F.explode(F.sequence(F.lit(0), "edits")).alias("part")).withColumns({"start": start, "size": size})
    moved, after = F.col("own") - F.col("length"), F.col("edits") - F.col("part")
    first = F.greatest(F.lit(0), F.col("start") - F.col("part"), F.col("start") + moved - after)
    last = F.least(F.col("own") - F.col("size"), F.col("start") + F.col("part"), F.col("start") + moved + after)
    return (placed.withColumns({"first": first, "last": last}).filter("first <= last")
            .select("b", "length", "edits", "part", "size", F.explode(F.sequence("first", "last")).alias("at"))
            .select("b", "length", "edits", "part", F.substring("b", F.col("at") + 1, F.col("size")).alias("piece")))


def similar_names(left: DataFrame, right: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """All pairs of normal forms (column ``nf`` on both sides) with score >= threshold.

    Score = 100 × (1 − edit distance / longer length). Exact for any threshold above 0:
    the candidates hold every such pair, and each is verified. ``right`` should be the
    smaller side, as its names give more pieces than those of ``left`` have parts."""
    distinct = lambda names, to: names.select(F.col("nf").alias(to)).filter(F.length("nf") > 0).distinct()
    # Each name has many pieces, so a side that looks small enough to be sent to every task isn't: both are sorted.
    cand = (name_segments(distinct(left, "a"), threshold)
            .join(name_pieces(distinct(right, "b"), threshold).hint("merge"), ["length", "edits", "part", "piece"]).select("a", "b", "edits"))
    longer = F.greatest(F.length("a"), F.length("b"))
    # The limit lets the distance stop early; it gives -1 beyond it. A pair may share several parts: it is
    # compared for each, so that only the few pairs that match have to be held to tell repeats.
    scored = cand.filter(F.col("edits") == _edits(longer, threshold)).withColumn("d", F.expr("levenshtein(a, b, edits)"))
    return scored.filter("d >= 0").select("a", "b", (F.lit(100.0) * (longer - F.col("d")) / longer).alias("score")).distinct()


def list_names(snapshot: DataFrame) -> DataFrame:
    """Every name of each list entry: its entity name and its aliases."""
    names = F.concat(F.array(F.col("entity_name")), F.coalesce(F.col("aliases"), F.array().cast("array<string>")))
    return (snapshot.select("entity_name", "list_source", F.col("entity_type").alias("list_entity_type"),
                            F.explode(names).alias("name"))
            .filter(F.col("name").isNotNull())
            .withColumn("nf", normal_name(F.col("name"))))


def name_matches(customers: DataFrame, snapshot: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Customer and list entry pairs whose best name score is >= threshold."""
    parties = (customers.filter(F.col("full_name").isNotNull())
               .select("customer_id", normal_name(F.col("full_name")).alias("nf")))
    names = list_names(snapshot)
    pairs = similar_names(parties, names, threshold)
    # A few names can stand for many customers and entries: their matches are dealt out before they are sorted.
    return (parties.join(pairs.withColumnRenamed("a", "nf"), "nf")
            .join(names.withColumnRenamed("nf", "b"), "b")
            .repartition("customer_id")
            .groupBy("customer_id", "entity_name", "list_source")
            .agg(F.first("list_entity_type").alias("list_entity_type"), F.max("score").alias("score"))
            .select("customer_id", "entity_name", "list_source", "list_entity_type",
                    F.round("score", 2).alias("match_score")))


# ---------------------------------------------------------------- daily table

def auto_cleared() -> Column:
    """A match with a score below the escalation score whose customer and list entry are of different kinds."""
    fits = (((F.col("entity_type") == "INDIVIDUAL") & (F.col("list_entity_type") == "INDIVIDUAL"))
            | ((F.col("entity_type") == "ORGANIZATION") & (F.col("list_entity_type") == "ENTITY")))
    return (F.col("match_score") < ESCALATION_SCORE) & ~F.coalesce(fits, F.lit(False))


def screening(customers: DataFrame, matches: DataFrame, day) -> DataFrame:
    """One row per customer: matches, auto-cleared ones, best score and flags."""
    d = as_date(day)
    m = matches.join(customers.select("customer_id", "entity_type"), "customer_id").withColumn("cleared", auto_cleared())
    per = (m.groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("total_matches"),
                F.count_if("cleared").alias("auto_cleared_matches"),
                F.max("match_score").alias("highest_match_score"),
                F.max(~F.col("cleared") & (F.col("match_score") >= MATCH_THRESHOLD)).alias("review"),
                F.max(~F.col("cleared") & (F.col("match_score") >= ESCALATION_SCORE)).alias("escalate")))
    best = F.coalesce(F.col("highest_match_score"), F.lit(0.0))
    return (customers.select("customer_id").join(per, "customer_id", "left")
            .select("customer_id",
                    F.coalesce(F.col("total_matches"), F.lit(0)).cast("int").alias("total_matches"),
                    best.alias("highest_match_score"),
                    tier(best, [(90, "HIGH_RISK"), (70, "MEDIUM_RISK")], "LOW_RISK").alias("sanction_risk_level"),
                    F.coalesce(F.col("review"), F.lit(False)).alias("requires_manual_review"),
                    F.coalesce(F.col("auto_cleared_matches"), F.lit(0)).cast("int").alias("auto_cleared_matches"),
                    F.coalesce(F.col("escalate"), F.lit(False)).alias("escalation_required"),
                    date_lit(d).alias("last_screening_date"), date_lit(d).alias("process_date")))


def run_metrics(daily: DataFrame, day) -> DataFrame:
    d = as_date(day)
    return (daily.filter(F.col("process_date") == date_lit(d))
            .agg(F.count(F.lit(1)).alias("screened"),
                 F.count_if("requires_manual_review").alias("review_required"),
                 F.count_if(F.col("highest_match_score") >= 90).alias("high_scores"),
                 F.count_if(F.col("auto_cleared_matches") > 0).alias("with_auto_cleared"))
            .select(date_lit(d).alias("process_date"), "*"))


def alerts(daily: DataFrame, day, run_date=None) -> DataFrame:
    d = as_date(day)
    r = as_date(run_date) if run_date else d
    return (daily.filter((F.col("process_date") == date_lit(d)) & (F.col("highest_match_score") >= MATCH_THRESHOLD)
                         & F.col("requires_manual_review"))
            .select("customer_id", F.col("highest_match_score").alias("match_score"),
                    F.lit("MULTIPLE").alias("sanction_list"), date_lit(r).alias("alert_date"),
                    F.lit("PENDING").alias("review_status"), "escalation_required"))


def false_positive_rate(alert_history: DataFrame, day, days: int = 30) -> DataFrame:
    d = as_date(day)
    recent = alert_history.filter((F.col("alert_date") >= date_lit(d - dt.timedelta(days=days)))
                                  & (F.col("alert_date") <= date_lit(d)))
    return recent.agg(pct(F.count_if(F.col("review_status") == "FALSE_POSITIVE"), F.count(F.lit(1)))
                      .alias("false_positive_rate")).select(date_lit(d).alias("process_date"), "false_positive_rate")


def status_update(customers: DataFrame, history: DataFrame, day, days: int = 30) -> DataFrame:
    d = as_date(day)
    best = (history.filter((F.col("process_date") >= date_lit(d - dt.timedelta(days=days)))
                           & (F.col("process_date") <= date_lit(d)))
            .groupBy("customer_id").agg(F.max("highest_match_score").alias("max_score")))
    level = tier(F.col("max_score"), [(90, "HIGH_RISK"), (70, "MEDIUM_RISK")], "LOW_RISK")
    j = customers.select("customer_id", "sanction_status").join(best, "customer_id", "left")
    seen = F.col("max_score").isNotNull()
    return j.select("customer_id", F.when(seen, level).otherwise(F.col("sanction_status")).alias("sanction_status"),
                    seen.alias("updated"))


def dashboard(metrics: DataFrame, fp_rate: DataFrame, day) -> DataFrame:
    return metrics.crossJoin(fp_rate.select("false_positive_rate")).select(
        date_lit(day).alias("metric_date"), F.col("screened").alias("customers_screened"),
        F.col("review_required").alias("matches_found"), F.col("review_required").alias("manual_reviews_required"),
        F.col("with_auto_cleared").alias("auto_cleared"), "false_positive_rate")


# ---------------------------------------------------------------- queries

def load_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return load_feeds(read_table(spark, root, "watchlist_entries"), read_table(spark, root, "feed_payloads"))


def build_screening(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    customers = read_table(spark, root, "bank_customers")
    return screening(customers, name_matches(customers, load_snapshot(spark, root)), day)


def run_feed_load(spark: SparkSession, root: str) -> DataFrame:
    return load_snapshot(spark, root)


def run_input_profile(spark: SparkSession, root: str, run_date=DEFAULT_DAY) -> DataFrame:
    return input_profile(load_snapshot(spark, root), read_table(spark, root, "bank_customers"), run_date)


def run_name_matches(spark: SparkSession, root: str) -> DataFrame:
    return name_matches(read_table(spark, root, "bank_customers"), load_snapshot(spark, root))


def run_screening(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return build_screening(spark, root, day)


def run_run_metrics(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return run_metrics(build_screening(spark, root, day), day)


def run_alerts(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return alerts(build_screening(spark, root, day), day)


def run_false_positive_rate(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return false_positive_rate(run_alerts(spark, root, day), day)


def run_status_update(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    return status_update(read_table(spark, root, "bank_customers"), build_screening(spark, root, day), day)


def run_dashboard(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    daily = build_screening(spark, root, day).persist()
    return dashboard(run_metrics(daily, day), false_positive_rate(alerts(daily, day), day), day)


def screening_job(spark: SparkSession, root: str, run_date=DEFAULT_DAY, out: str | None = None) -> DataFrame:
    """The whole daily job (D = R); returns the screening rows of D.

    Writes the next list snapshot (an unusable feed leaves the list as it was),
    the daily table, run metrics, alerts without repeats, the false-positive
    rate, the next customer snapshot with sanction status and the dashboard row.
    """
    d = as_date(run_date)
    out = out or run_folder(spark, "sanctions")
    lists = read_table(spark, root, "watchlist_entries")
    payloads = read_table(spark, root, "feed_payloads")
    customers = read_table(spark, root, "bank_customers")
    unparsable_payloads(payloads).write.mode("overwrite").parquet(os.path.join(out, "unparsable_payloads"))
    snapshot_path = sinks.write_snapshot(load_feeds(lists, payloads), out, "sanctions_list")
    snapshot = spark.read.parquet(snapshot_path)
    daily_path = os.path.join(out, "daily_sanctions_screening")
    sinks.write_daily(screening(customers, name_matches(customers, snapshot), d), daily_path, days=[d])
    history = spark.read.parquet(daily_path)
    day_rows = history.filter(F.col("process_date") == date_lit(d))
    metrics = run_metrics(day_rows, d)
    sinks.write_daily(metrics, os.path.join(out, "sanctions_run_metrics"), days=[d])
    alerts_path = os.path.join(out, "sanctions_alerts")
    sinks.append_new(spark, alerts(day_rows, d), alerts_path, ["customer_id", "alert_date"])
    fp = false_positive_rate(spark.read.parquet(alerts_path), d)
    status = sinks.update_from(customers, status_update(customers, history, d), ["customer_id"], {"sanction_status": F.col("src_sanction_status")})
    sinks.write_snapshot(status, out, "bank_customers")
    sinks.upsert_table(spark, dashboard(metrics, fp, d), os.path.join(out, "sanctions_dashboard"), ["metric_date"])
    return day_rows.select(*screening(customers, name_matches(customers, snapshot), d).columns)


# ---------------------------------------------------------------- reference SQL (DuckDB)

FEED_LOAD_SQL = """
WITH t AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY entity_name, list_source ORDER BY list_id) AS rn
                              FROM watchlist_entries WHERE entity_name IS NOT NULL) WHERE rn = 1),
p AS (SELECT * FROM feed_payloads WHERE source IN ('OFAC', 'UN') AND json_valid(payload)),
ofac AS (SELECT fetched_at, fetch_id, generate_subscripts(x, 1) AS pos, unnest(x) AS e FROM (
  SELECT *, from_json(json_extract(payload, '$.entities'),
    '[{"name": "VARCHAR", "type": "VARCHAR", "date": "VARCHAR", "sanction_type": "VARCHAR"}]') AS x
  FROM p WHERE source = 'OFAC')),
un AS (SELECT fetched_at, fetch_id, generate_subscripts(x, 1) AS pos, unnest(x) AS e FROM (
  SELECT *, from_json(json_extract(payload, '$.results'), '[{"name": "VARCHAR", "listed_on": "VARCHAR"}]') AS x
  FROM p WHERE source = 'UN')),
f AS (
  SELECT fetched_at, fetch_id, pos, e.name AS entity_name, 'OFAC' AS list_source, e.type AS entity_type,
    e.sanction_type, try_cast(e.date AS DATE) AS d FROM ofac
  UNION ALL
  SELECT fetched_at, fetch_id, pos, e.name, 'UN', 'INDIVIDUAL', 'ASSET_FREEZE', try_cast(e.listed_on AS DATE) FROM un),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entity_name, list_source
                                                     ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS rn
                        FROM f WHERE entity_name IS NOT NULL) WHERE rn = 1),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entity_name, list_source
                                                      ORDER BY fetched_at, fetch_id, pos) AS rn
                         FROM f WHERE entity_name IS NOT NULL) WHERE rn = 1)
SELECT coalesce(t.entity_name, l.entity_name) AS entity_name, coalesce(t.list_source, l.list_source) AS list_source,
  t.list_id, CASE WHEN t.entity_name IS NOT NULL THEN t.entity_type ELSE fi.entity_type END AS entity_type,
  t.aliases, t.jurisdiction,
  CASE WHEN t.entity_name IS NOT NULL THEN t.sanction_type ELSE fi.sanction_type END AS sanction_type,
  CASE WHEN l.entity_name IS NOT NULL THEN l.d ELSE t.effective_date END AS effective_date, t.confidence_score
FROM t FULL OUTER JOIN last l ON t.entity_name = l.entity_name AND t.list_source = l.list_source
LEFT JOIN first fi ON fi.entity_name = coalesce(t.entity_name, l.entity_name)
  AND fi.list_source = coalesce(t.list_source, l.list_source)"""


def _sql_normal(col: str) -> str:
    """SQL for the normal form of a name (accents stripped, other non-ASCII dropped)."""
    return ("array_to_string(list_sort(list_filter(string_split(regexp_replace(lower(regexp_replace("
            f"strip_accents({col}), '[^\\x00-\\x7F]', '', 'g')), '[^a-z0-9]', ' ', 'g'), ' '), "
            "lambda t: t <> '')), ' ')")


# Brute force: every customer name against every list name.
_SCREENING_CTE = f"""snapshot AS ({FEED_LOAD_SQL}),
names AS (SELECT entity_name, list_source, entity_type AS list_entity_type,
            unnest(list_prepend(entity_name, coalesce(aliases, []))) AS name FROM snapshot),
nn AS (SELECT *, {_sql_normal("name")} AS nf FROM names WHERE name IS NOT NULL),
parties AS (SELECT customer_id, {_sql_normal("full_name")} AS nf FROM bank_customers WHERE full_name IS NOT NULL),
pairs AS (
  SELECT p.customer_id, n.entity_name, n.list_source, n.list_entity_type,
    greatest(length(p.nf), length(n.nf)) AS l, levenshtein(p.nf, n.nf) AS d
  FROM parties p CROSS JOIN nn n WHERE length(p.nf) > 0 AND length(n.nf) > 0),
matches AS (
  SELECT customer_id, entity_name, list_source, any_value(list_entity_type) AS list_entity_type,
    round(max(100.0 * (l - d) / l), 2) AS match_score
  FROM pairs WHERE 100 * (l - d) >= 85 * l GROUP BY customer_id, entity_name, list_source),
m2 AS (
  SELECT m.*, m.match_score < 90 AND NOT coalesce((b.entity_type = 'INDIVIDUAL' AND m.list_entity_type = 'INDIVIDUAL')
                                                  OR (b.entity_type = 'ORGANIZATION' AND m.list_entity_type = 'ENTITY'),
                                                  false) AS cleared
  FROM matches m JOIN bank_customers b USING (customer_id)),
per AS (
  SELECT customer_id, count(*) AS total, count(*) FILTER (WHERE cleared) AS cleared_n, max(match_score) AS best,
    bool_or(NOT cleared AND match_score >= 85) AS review, bool_or(NOT cleared AND match_score >= 90) AS escalate
  FROM m2 GROUP BY customer_id),
screening AS (
  SELECT b.customer_id, coalesce(p.total, 0)::INT AS total_matches, coalesce(p.best, 0.0) AS highest_match_score,
    CASE WHEN coalesce(p.best, 0) >= 90 THEN 'HIGH_RISK' WHEN coalesce(p.best, 0) >= 70 THEN 'MEDIUM_RISK'
         ELSE 'LOW_RISK' END AS sanction_risk_level,
    coalesce(p.review, false) AS requires_manual_review, coalesce(p.cleared_n, 0)::INT AS auto_cleared_matches,
    coalesce(p.escalate, false) AS escalation_required, DATE '2024-03-31' AS last_screening_date,
    DATE '2024-03-31' AS process_date
  FROM bank_customers b LEFT JOIN per p USING (customer_id)),
alerts AS (
  SELECT customer_id, highest_match_score AS match_score, 'MULTIPLE' AS sanction_list, DATE '2024-03-31' AS alert_date,
    'PENDING' AS review_status, escalation_required
  FROM screening WHERE highest_match_score >= 85 AND requires_manual_review),
metrics AS (
  SELECT DATE '2024-03-31' AS process_date, count(*) AS screened,
    count(*) FILTER (WHERE requires_manual_review) AS review_required,
    count(*) FILTER (WHERE highest_match_score >= 90) AS high_scores,
    count(*) FILTER (WHERE auto_cleared_matches > 0) AS with_auto_cleared FROM screening),
fp AS (
  SELECT DATE '2024-03-31' AS process_date,
    round(100.0 * count(*) FILTER (WHERE review_status = 'FALSE_POSITIVE') / nullif(count(*), 0), 2)
      AS false_positive_rate FROM alerts)"""

NAME_MATCHES_SQL = f"WITH {_SCREENING_CTE} SELECT * FROM matches"
SCREENING_SQL = f"WITH {_SCREENING_CTE} SELECT * FROM screening"
ALERTS_SQL = f"WITH {_SCREENING_CTE} SELECT * FROM alerts"
RUN_METRICS_SQL = f"WITH {_SCREENING_CTE} SELECT * FROM metrics"
FALSE_POSITIVE_RATE_SQL = f"WITH {_SCREENING_CTE} SELECT * FROM fp"
STATUS_UPDATE_SQL = f"""WITH {_SCREENING_CTE}
SELECT b.customer_id,
  CASE WHEN s.customer_id IS NULL THEN b.sanction_status WHEN s.highest_match_score >= 90 THEN 'HIGH_RISK'
       WHEN s.highest_match_score >= 70 THEN 'MEDIUM_RISK' ELSE 'LOW_RISK' END AS sanction_status,
  s.customer_id IS NOT NULL AS updated
FROM bank_customers b LEFT JOIN screening s USING (customer_id)"""
DASHBOARD_SQL = f"""WITH {_SCREENING_CTE}
SELECT DATE '2024-03-31' AS metric_date, screened AS customers_screened, review_required AS matches_found,
  review_required AS manual_reviews_required, with_auto_cleared AS auto_cleared, fp.false_positive_rate
FROM metrics, fp"""
INPUT_PROFILE_SQL = f"""WITH snapshot AS ({FEED_LOAD_SQL})
SELECT DATE '2024-03-31' AS run_date,
  (SELECT count(*) FROM snapshot WHERE effective_date >= DATE '2024-03-24') AS recent_entries,
  (SELECT count(*) FROM bank_customers) AS customers_to_screen"""
