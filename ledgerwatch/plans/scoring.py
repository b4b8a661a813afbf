"""Risk scoring: blend ensemble, boosted and logistic scores into the final
customer risk, publish high-risk messages and report run metrics."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import as_date, as_datetime, date_lit, tier
from ledgerwatch.plans import fraud as fr
from ledgerwatch.plans import pattern as pt
from ledgerwatch.plans import payments as pay
from ledgerwatch.session import run_folder
from ledgerwatch.sources import sinks
from ledgerwatch.sources.tables import read_table

DEFAULT_DAY = dt.date(2024, 3, 31)
MESSAGE_NOW = dt.datetime(2024, 3, 31, 6, 0)
WEIGHTS = {"ensemble": 0.5, "gradient_boosting": 0.3, "logistic_regression": 0.2}
CATEGORY_BANDS = [(0.9, "CRITICAL"), (0.8, "HIGH"), (0.6, "MEDIUM")]
ACTIONS = {"CRITICAL": ["BLOCK_ACCOUNT", "MANUAL_REVIEW"], "HIGH": ["MANUAL_REVIEW"],
           "MEDIUM": ["MONITOR"], "LOW": []}


def blend_risk(predictions: DataFrame, logistic: DataFrame, day, model_version: str = "v1") -> DataFrame:
    """final = 0.5 × ensemble + 0.3 × boosted + 0.2 × logistic, with category,
    component map, factors (components >= 0.8) and recommended actions."""
    comp = {"ensemble": F.col("fraud_probability"), "gradient_boosting": F.col("boosted_score"),
            "logistic_regression": F.col("logistic_score")}
    final = sum((F.lit(w) * comp[k] for k, w in WEIGHTS.items()), F.lit(0.0))
    category = tier(F.col("final_risk_score"), CATEGORY_BANDS, "LOW")
    actions = F.when(F.col("risk_category") == "CRITICAL", F.array(*[F.lit(a) for a in ACTIONS["CRITICAL"]])) \
        .when(F.col("risk_category") == "HIGH", F.array(*[F.lit(a) for a in ACTIONS["HIGH"]])) \
        .when(F.col("risk_category") == "MEDIUM", F.array(*[F.lit(a) for a in ACTIONS["MEDIUM"]])) \
        .otherwise(F.array().cast("array<string>"))
    return (predictions.join(logistic, "customer_id", "left")
            .withColumn("final_risk_score", final)
            .withColumn("risk_category", category)
            .select("customer_id", date_lit(day).alias("scoring_date"), "final_risk_score", "risk_category",
                    F.lit(model_version).alias("model_version"),
                    F.create_map(*[x for k in WEIGHTS for x in (F.lit(k), comp[k])]).alias("component_scores"),
                    F.array_compact(F.array(*[F.when(comp[k] >= 0.8, F.lit(k)) for k in WEIGHTS]))
                    .alias("risk_factors"),
                    actions.alias("recommended_actions")))


def risk_run_metrics(scores: DataFrame, day) -> DataFrame:
    d = as_date(day)
    return (scores.filter(F.col("scoring_date") == date_lit(d))
            .agg(F.count(F.lit(1)).alias("total_scores"),
                 F.count_if(F.col("final_risk_score") >= 0.9).alias("critical_scores"),
                 F.round(F.avg("final_risk_score"), 3).alias("mean_score"))
            .select(date_lit(d).alias("process_date"), "*"))


def high_risk_messages(scores: DataFrame, day, now=MESSAGE_NOW, threshold: float = 0.8) -> DataFrame:
    """Kafka-ready ``key``/``value`` rows: a JSON object per customer scored >= threshold."""
    stamp = as_datetime(now).strftime("%Y-%m-%dT%H:%M:%SZ")
    return (scores.filter((F.col("scoring_date") == date_lit(day)) & (F.col("final_risk_score") >= threshold))
            .select(F.col("customer_id").alias("key"),
                    F.to_json(F.struct("customer_id", F.col("final_risk_score").alias("risk_score"),
                                       F.lit(stamp).alias("timestamp"))).alias("value")))


def publish(messages: DataFrame, target: str, fmt: str = "json", **options) -> None:
    """Publish messages to a Kafka topic (``fmt='kafka'``, ``target`` the topic) or a folder."""
    if fmt == "kafka":
        writer = messages.write.format("kafka").option("topic", target)
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.save()
    else:
        messages.write.mode("append").format(fmt).save(target)


# ---------------------------------------------------------------- queries

def build_risk_scores(run: pt.PatternRun, model_version: str = "v1") -> DataFrame:
    logistic = pt.logistic_scores(run.scaled, run.labels)
    return blend_risk(run.predictions(model_version), logistic, run.as_of.date(), model_version)


def run_risk_scores(spark: SparkSession, root: str, as_of=pt.DEFAULT_AS_OF) -> DataFrame:
    return build_risk_scores(pt._run(spark, root, as_of))


def run_risk_metrics(spark: SparkSession, root: str, as_of=pt.DEFAULT_AS_OF) -> DataFrame:
    return risk_run_metrics(run_risk_scores(spark, root, as_of), as_datetime(as_of).date())


def run_high_risk_messages(spark: SparkSession, root: str, as_of=pt.DEFAULT_AS_OF, now=MESSAGE_NOW) -> DataFrame:
    return high_risk_messages(run_risk_scores(spark, root, as_of), as_datetime(as_of).date(), now)


def scoring_job(spark: SparkSession, root: str, as_of=pt.DEFAULT_AS_OF, model_version: str = "v1",
                now=MESSAGE_NOW, out: str | None = None) -> DataFrame:
    """The whole risk-scoring job; returns the score rows of the scoring date.

    Appends scores partitioned by scoring_date and risk_category (a rerun
    replaces the date's partition), publishes identical high-risk messages on a
    rerun, writes run metrics and rate monitors, and advances the queue (lag 5)."""
    out = out or run_folder(spark, "scoring")
    run = pt._run(spark, root, as_of)
    day = run.as_of.date()
    scores_path = os.path.join(out, "customer_risk_scores")
    (build_risk_scores(run, model_version).repartition("scoring_date", "risk_category").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("scoring_date", "risk_category").parquet(scores_path))
    scores = spark.read.parquet(scores_path).filter(F.col("scoring_date") == date_lit(day))
    high_risk_messages(scores, day, now).write.mode("overwrite").json(os.path.join(out, "high_risk_messages",
                                                                                   day.isoformat()))
    sinks.write_daily(risk_run_metrics(scores, day), os.path.join(out, "risk_run_metrics"), days=[day])
    # The models see payments up to as_of only; the monitors cover the whole day against all history.
    fr.run_rate_monitors(spark, root, day).write.mode("overwrite").parquet(os.path.join(out, "rate_monitors"))
    sinks.write_snapshot(pay.advance_pending(read_table(spark, root, "payment_events"), now, 5), out,
                         "payment_queue_next")
    return scores.select(*blend_risk(run.predictions(model_version), pt.logistic_scores(run.scaled, run.labels),
                                     day, model_version).columns)
